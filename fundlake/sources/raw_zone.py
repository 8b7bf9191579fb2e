"""Header-aware access to decoded raw files.

Headers differ between files (names, order, case, a byte-order mark, aliases),
so columns are found by name per file rather than by position. The decoded
records are written once to a work table below the checkpoint folder, which cuts
the lineage (a lost executor costs a re-read of that table, not a re-decode) and
lets every consumer - headers, data records, counts - scan it instead of
decoding again. The per-file header table (one row per file) is written too; it
is joined to the data records with a broadcast when its counted size is small,
and with a shuffled join beyond that.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F

from fundlake.functions.text import normalize_header_name
from fundlake.session import broadcast_if_small, new_work_dir
from fundlake.sources.records import (
    CHUNK_LINES,
    has_quotes,
    null_if_na,
    null_na_fields,
    record_texts,
    spanning_lines,
    unquoted_fields,
    with_fields,
)

# Id column names of daily-report files, in order of preference.
REPORT_ID_CANDIDATES = ("CNPJ_FUNDO", "CNPJ_FUNDO_CLASSE", "CNPJ_FUNDO_EXCL")
REPORT_MEASURES = ("VL_TOTAL", "VL_QUOTA", "VL_PATRIM_LIQ", "CAPTC_DIA", "RESG_DIA", "NR_COTST")
REGISTRY_COLUMNS = (
    "CNPJ_FUNDO", "DENOM_SOCIAL", "CLASSE", "TP_FUNDO", "PUBLICO_ALVO",
    "ADMIN", "GESTOR", "SG_UF", "MUNICIPIO",
)


class RawFiles:
    """The decoded records of one raw line table, with its per-file headers.

    ``lines`` has ``file_name, line_no, line, landed_at``. ``work_dir`` is where the
    decoded records are written; by default a fresh folder below the session's
    checkpoint root. Nothing runs until the records are first used. ``stored_lines`` tells
    that ``lines`` are read from files as they are: without quotes they are then split at
    each use, which is cheaper than writing them once more.
    """

    def __init__(self, lines: DataFrame, work_dir: str | None = None, chunk_lines: int = CHUNK_LINES, stored_lines: bool = False):
        self.lines = lines
        self.spark = lines.sparkSession
        self._work_dir = work_dir
        self.chunk_lines = chunk_lines
        self.stored_lines = stored_lines
        self._fields: DataFrame | None = None
        self._files: DataFrame | None = None
        self._file_count: int | None = None

    def _dir(self) -> str:
        if self._work_dir is None:
            self._work_dir = new_work_dir(self.spark, "raw-records")
        return self._work_dir

    def _written(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self._dir()}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @property
    def stored(self) -> DataFrame:
        """Every record (headers included) with its field texts, from the work table.

        The few lines of records that span several are found and written first. Spark then
        knows their size, and takes them out of the lines without shuffling these. Where no
        line has quotes, none can span.
        """
        if self._fields is None:
            if has_quotes(self.lines):
                spans = self._written(spanning_lines(self.lines, self.chunk_lines), "spanning_lines")
                self._fields = self._written(with_fields(record_texts(self.lines, spans)), "records")
            else:
                records = unquoted_fields(self.lines)
                self._fields = records if self.stored_lines else self._written(records, "records")
        return self._fields

    @property
    def files(self) -> DataFrame:
        """One row per file: ``file_name, landed_at, header_line, raw_names, names``."""
        if self._files is None:
            # line numbers alone are compared first: comparing whole records would sort them all
            starts = self._written(self.stored.groupBy("file_name").agg(F.min("line_no").alias("line_no")), "first_lines")
            headers = self.stored.join(starts, ["file_name", "line_no"])
            first = headers.groupBy("file_name").agg(F.min(F.struct("line_no", "fields", "landed_at")).alias("h"))
            self._files = self._written(first.select(
                "file_name",
                F.col("h.landed_at").alias("landed_at"),
                F.col("h.line_no").alias("header_line"),
                F.col("h.fields").alias("raw_names"),
                F.transform("h.fields", normalize_header_name).alias("names"),
            ), "files")
        return self._files

    @property
    def file_count(self) -> int:
        if self._file_count is None:
            self._file_count = self.files.count()
        return self._file_count

    def _with_header_line(self) -> DataFrame:
        small = broadcast_if_small(self.files.select("file_name", "header_line"), self.file_count)
        return self.stored.join(small, "file_name", "inner")

    @property
    def records(self) -> DataFrame:
        """``file_name, line_no, landed_at, is_header, fields``; data cells with NA tokens are null."""
        r = self._with_header_line()
        is_header = F.col("line_no") == F.col("header_line")
        return r.select(
            "file_name", "line_no", "landed_at", is_header.alias("is_header"),
            F.when(is_header, F.col("fields")).otherwise(null_na_fields(F.col("fields"))).alias("fields"),
        )

    def headers(self) -> DataFrame:
        """One row per file: ``file_name, landed_at, raw_names, names`` (normalised)."""
        return self.files.select("file_name", "landed_at", "raw_names", "names")

    def data(self) -> DataFrame:
        """Data records (every record but its file's header): ``file_name, line_no, landed_at, fields``."""
        r = self._with_header_line().where(F.col("line_no") != F.col("header_line"))
        return r.select("file_name", "line_no", "landed_at", null_na_fields(F.col("fields")).alias("fields"))

    def positions(self, wanted: Mapping[str, Sequence[str]]) -> DataFrame:
        """Per file, the 1-based position of each wanted column, or null when absent.

        ``wanted`` maps an output name to the header names that may hold it, in
        order of preference; the first one present wins for the whole file.
        """
        cols = [F.col("file_name"), F.col("header_line"), F.col("names")]
        for out, candidates in wanted.items():
            found = [F.when(F.array_position("names", c) > 0, F.array_position("names", c)) for c in candidates]
            cols.append((found[0] if len(found) == 1 else F.coalesce(*found)).cast("int").alias(f"pos_{out}"))
        return self.files.select(*cols)

    def columns(self, wanted: Mapping[str, Sequence[str]]) -> DataFrame:
        """Data records with one text column per wanted name, plus ``has_<name>`` flags.

        Output: ``file_name, line_no, landed_at``, then for each wanted name its cell
        (null when the file lacks the column or the record is short) and whether the
        file's header has it.
        """
        pos = broadcast_if_small(self.positions(wanted).drop("names"), self.file_count)
        joined = self.stored.join(pos, "file_name", "inner").where(F.col("line_no") != F.col("header_line"))
        out = [F.col("file_name"), F.col("line_no"), F.col("landed_at")]
        for name in wanted:
            p = F.col(f"pos_{name}")
            cell = null_if_na(F.get(F.col("fields"), p - 1))
            out.append(F.when(p.isNotNull(), cell).alias(name))
            out.append(p.isNotNull().alias(f"has_{name}"))
        return joined.select(*out)
