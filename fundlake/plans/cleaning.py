"""Raw-zone cleaning jobs: fund registry and daily reports, with their diagnostics.

Every job starts from a ``RawFiles`` (decoded records plus per-file headers) and
ends in a DataFrame; nothing is collected except per-file header metadata for the
required-column check.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from fundlake.functions.dates import ISO_FORMAT, parse_date
from fundlake.functions.ids import is_valid_cnpj, normalize_cnpj
from fundlake.functions.numbers import MEASURE_TYPE, measure_parses, parse_measure
from fundlake.functions.text import PLACEHOLDER
from fundlake.operators.conform import computed_once, drop_null_keys, fill_text_nulls, filter_valid_cnpj, raise_for_missing, resolve_class
from fundlake.operators.dedup import first_per_key, losers
from fundlake.session import broadcast_if_small
from fundlake.sources.raw_zone import REGISTRY_COLUMNS, REPORT_ID_CANDIDATES, REPORT_MEASURES, RawFiles

DAILY_COLUMNS = [
    "CNPJ_FUNDO", "DT_COMPTC", "VL_TOTAL", "VL_QUOTA", "VL_PATRIM_LIQ",
    "CAPTC_DIA", "RESG_DIA", "NR_COTST", "CAPT_LIQUIDA_DIA",
]
DAILY_MEASURES = DAILY_COLUMNS[2:]

REPORT_WANTED = {
    "CNPJ_FUNDO": REPORT_ID_CANDIDATES,
    "DT_COMPTC": ("DT_COMPTC",),
    **{m: (m,) for m in REPORT_MEASURES},
    "ID_SUBCLASSE": ("ID_SUBCLASSE",),
}
REGISTRY_WANTED = {c: (c,) for c in REGISTRY_COLUMNS}


# ---------------------------------------------------------------------------
# Header diagnostics
# ---------------------------------------------------------------------------


def header_names(rf: RawFiles) -> DataFrame:
    """One row per header field: ``file_name, position, raw_name, name``."""
    return rf.headers().select(
        "file_name",
        F.posexplode(F.arrays_zip(F.col("raw_names").alias("raw"), F.col("names").alias("norm"))).alias("p", "z"),
    ).select(
        "file_name",
        (F.col("p") + 1).cast("int").alias("position"),
        F.col("z.raw").alias("raw_name"),
        F.col("z.norm").alias("name"),
    )


def resolve_id_column(rf: RawFiles) -> DataFrame:
    """Per report file, the header column used as fund id and its 1-based position."""
    pos = rf.positions({c: (c,) for c in REPORT_ID_CANDIDATES})
    name = F.coalesce(*[F.when(F.col(f"pos_{c}").isNotNull(), F.lit(c)) for c in REPORT_ID_CANDIDATES])
    position = F.coalesce(*[F.col(f"pos_{c}") for c in REPORT_ID_CANDIDATES])
    return pos.select("file_name", name.alias("id_column"), position.cast("int").alias("position"))


def _renamed_names(names, id_column):
    return F.transform(names, lambda n: F.when((n == id_column) & id_column.isNotNull(), F.lit("CNPJ_FUNDO")).otherwise(n))


def missing_columns(report: RawFiles | None, registry: RawFiles | None) -> DataFrame:
    """Files lacking a column cleaning needs: ``file_name, missing, present``.

    Registry files need ``CNPJ_FUNDO``; report files need an id column (renamed
    ``CNPJ_FUNDO``) and ``DT_COMPTC``. Files that have all they need give no row.
    """
    parts = []
    if registry is not None:
        h = registry.headers()
        parts.append(
            h.select(
                "file_name",
                F.when(~F.array_contains("names", "CNPJ_FUNDO"), F.array(F.lit("CNPJ_FUNDO")))
                .otherwise(F.array().cast("array<string>"))
                .alias("missing"),
                F.col("names").alias("present"),
            )
        )
    if report is not None:
        ids = resolve_id_column(report).select("file_name", "id_column")
        h = report.headers().join(ids, "file_name")
        present = _renamed_names(F.col("names"), F.col("id_column"))
        missing = F.filter(
            F.array(
                F.when(F.col("id_column").isNull(), F.lit("CNPJ_FUNDO")),
                F.when(~F.array_contains("names", "DT_COMPTC"), F.lit("DT_COMPTC")),
            ),
            lambda x: x.isNotNull(),
        )
        parts.append(h.select("file_name", missing.alias("missing"), present.alias("present")))
    out = reduce(DataFrame.unionByName, parts)
    return out.where(F.size("missing") > 0)


def check_required_columns(report: RawFiles | None = None, registry: RawFiles | None = None) -> None:
    """Raise ``MissingColumnsError`` naming missing and present columns per file."""
    raise_for_missing(missing_columns(report, registry).collect())


def discover_report_headers(rf: RawFiles) -> DataFrame:
    """Per report file: normalised header, data-record count and a shared-header group id."""
    h = rf.headers().select("file_name", "landed_at", F.col("names").alias("columns"))
    counts = rf.data().groupBy("file_name").agg(F.count(F.lit(1)).alias("data_records"))
    groups = h.groupBy("columns").agg(F.min("file_name").alias("first_file"))
    groups = groups.withColumn("group_id", F.dense_rank().over(Window.orderBy("first_file")).cast("int"))
    return (
        h.join(broadcast_if_small(counts, rf.file_count), "file_name", "left")
        .join(groups.select("columns", "group_id"), "columns")
        .select(
            "file_name",
            "landed_at",
            "columns",
            F.coalesce("data_records", F.lit(0)).cast("long").alias("data_records"),
            "group_id",
        )
    )


# ---------------------------------------------------------------------------
# Cell diagnostics
# ---------------------------------------------------------------------------


def raw_report_cells(rf: RawFiles) -> DataFrame:
    """Report data records with their id, date, measure and sub-class cells by name."""
    return rf.columns(REPORT_WANTED)


def raw_registry_cells(rf: RawFiles) -> DataFrame:
    """Registry data records with their named cells."""
    return rf.columns(REGISTRY_WANTED)


def normalize_cnpj_values(report: RawFiles, registry: RawFiles) -> DataFrame:
    """Every distinct raw id text of both raw tables, normalised and validated."""
    ids = raw_report_cells(report).select(F.col("CNPJ_FUNDO").alias("raw_id")).unionByName(
        raw_registry_cells(registry).select(F.col("CNPJ_FUNDO").alias("raw_id"))
    )
    cnpj = normalize_cnpj(F.col("raw_id"))
    return ids.distinct().select("raw_id", cnpj.alias("cnpj"), is_valid_cnpj(cnpj).alias("valid"))


def parse_report_dates(rf: RawFiles, formats: Sequence[str] = (ISO_FORMAT,)) -> DataFrame:
    """Every distinct raw report-date text with its parsed date (null when not valid)."""
    raw = raw_report_cells(rf).select(F.col("DT_COMPTC").alias("raw_date")).distinct()
    return raw.select("raw_date", parse_date(F.col("raw_date"), formats).alias("dt_comptc"))


def coerced_measures(rf: RawFiles) -> DataFrame:
    """Per report file and measure present: cells, null cells and cells coerced to zero.

    One map-side-combined aggregation per file, then a small unpivot. A file without
    data records has zero counts.
    """
    cells = raw_report_cells(rf)
    aggs = [F.count(F.lit(1)).alias("cells")]
    for m in REPORT_MEASURES:
        aggs += [
            F.count_if(F.col(m).isNull()).alias(f"nulls_{m}"),
            F.count_if(F.col(m).isNotNull() & ~F.coalesce(measure_parses(F.col(m)), F.lit(False))).alias(f"bad_{m}"),
        ]
    counts = cells.groupBy("file_name").agg(*aggs)
    per_file = rf.positions({m: (m,) for m in REPORT_MEASURES}).join(counts, "file_name", "left").na.fill(0, counts.columns[1:])
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"pos_{m}").isNotNull().alias("present"),
                F.col(f"nulls_{m}").alias("nulls"),
                F.col(f"bad_{m}").alias("coerced"),
            )
            for m in REPORT_MEASURES
        ]
    )
    return (
        per_file.select("file_name", "cells", F.explode(rows).alias("r"))
        .where("r.present")
        .select(
            "file_name",
            F.col("r.measure").alias("measure"),
            F.col("cells").cast("long"),
            F.col("r.nulls").cast("long").alias("nulls"),
            F.col("r.coerced").cast("long").alias("coerced"),
        )
    )


def resolve_fund_class(rf: RawFiles) -> DataFrame:
    """Every registry record's class, the fund type standing in for a missing one."""
    c = rf.columns({"CLASSE": ("CLASSE",), "TP_FUNDO": ("TP_FUNDO",)})
    return c.select(
        "file_name",
        "line_no",
        F.col("CLASSE").alias("classe_raw"),
        F.col("TP_FUNDO").alias("tp_fundo_raw"),
        resolve_class(F.col("CLASSE"), F.col("TP_FUNDO"), F.col("has_CLASSE"), F.col("has_TP_FUNDO")).alias("classe"),
    )


# ---------------------------------------------------------------------------
# Daily reports
# ---------------------------------------------------------------------------


def typed_report_rows(rf: RawFiles, formats: Sequence[str] = (ISO_FORMAT,)) -> DataFrame:
    """Every report data record typed, before any filtering.

    Columns: ``file_name, line_no, landed_at, raw_id, raw_date, ID_SUBCLASSE``, the
    cleaned columns and ``valid_id``. Absent measures are 0; unparseable ones too.
    """
    c = raw_report_cells(rf)
    measures = {
        m: F.when(F.col(f"has_{m}"), parse_measure(F.col(m))).otherwise(F.lit(0).cast(MEASURE_TYPE))
        for m in REPORT_MEASURES
    }
    cnpj = normalize_cnpj(F.col("CNPJ_FUNDO"))
    typed = c.select(
        "file_name",
        "line_no",
        "landed_at",
        F.col("CNPJ_FUNDO").alias("raw_id"),
        F.col("DT_COMPTC").alias("raw_date"),
        "ID_SUBCLASSE",
        cnpj.alias("CNPJ_FUNDO"),
        parse_date(F.col("DT_COMPTC"), formats).alias("DT_COMPTC"),
        *[v.alias(m) for m, v in measures.items()],
    )
    return typed.withColumn(
        "CAPT_LIQUIDA_DIA", (F.col("CAPTC_DIA") - F.col("RESG_DIA")).try_cast(MEASURE_TYPE)
    ).withColumn("valid_id", is_valid_cnpj(F.col("CNPJ_FUNDO")))


def clean_daily_tagged(rf: RawFiles, formats: Sequence[str] = (ISO_FORMAT,), check: bool = True) -> DataFrame:
    """Cleaned daily rows tagged with ``file_name, line_no, landed_at``.

    Rows with no date or an invalid id are dropped; per file, fund and date the
    row with the smallest line number stays. Repeats across files are kept.
    """
    if check:
        check_required_columns(report=rf)
    return with_measures(first_per_key(keyed_report_rows(rf, formats), ["file_name", "CNPJ_FUNDO", "DT_COMPTC"], ["line_no"]))


def keyed_report_rows(rf: RawFiles, formats: Sequence[str] = (ISO_FORMAT,)) -> DataFrame:
    """Report records with a date and a valid id; their measures are still text.

    Columns: ``file_name, line_no, landed_at, CNPJ_FUNDO, DT_COMPTC`` and the six measures,
    '0' where the file lacks one. De-duplicating these rows first leaves fewer amounts to
    parse. A winner chosen by an order that starts with the file (or its landing) and ends
    with the line number is also its file's first row, so one pass replaces two.
    """
    cells = raw_report_cells(rf)
    rows = computed_once(cells.select(
        "file_name", "line_no", "landed_at",
        normalize_cnpj(F.col("CNPJ_FUNDO")).alias("CNPJ_FUNDO"), parse_date(F.col("DT_COMPTC"), formats).alias("DT_COMPTC"),
        *[F.when(F.col(f"has_{m}"), F.col(m)).otherwise("0").alias(m) for m in REPORT_MEASURES],
    ))
    return filter_valid_cnpj(drop_null_keys(rows, ["CNPJ_FUNDO", "DT_COMPTC"]))


def with_measures(rows: DataFrame) -> DataFrame:
    """``keyed_report_rows`` with their measures as numbers, and the net flow."""
    typed = rows.withColumns({m: parse_measure(F.col(m)) for m in REPORT_MEASURES})
    net = (F.col("CAPTC_DIA") - F.col("RESG_DIA")).try_cast(MEASURE_TYPE)
    return typed.withColumn("CAPT_LIQUIDA_DIA", net).select("file_name", "line_no", "landed_at", *DAILY_COLUMNS)


def reported_values(rf: RawFiles) -> DataFrame:
    """Valid report rows with the values that were really reported.

    A measure is null where the file lacks its column, or the cell is missing or no number;
    cleaning puts 0 there. Columns: ``file_name, line_no, landed_at, CNPJ_FUNDO, DT_COMPTC``
    and the six measures.
    """
    cells = raw_report_cells(rf)
    rows = cells.select(
        "file_name", "line_no", "landed_at",
        normalize_cnpj(F.col("CNPJ_FUNDO")).alias("CNPJ_FUNDO"), parse_date(F.col("DT_COMPTC")).alias("DT_COMPTC"),
        *[F.when(measure_parses(F.col(m)), parse_measure(F.col(m))).alias(m) for m in REPORT_MEASURES],
    )
    return filter_valid_cnpj(drop_null_keys(rows, ["CNPJ_FUNDO", "DT_COMPTC"]))


def clean_daily_reports(rf: RawFiles, formats: Sequence[str] = (ISO_FORMAT,)) -> DataFrame:
    """Typed fund-day rows of all report files; first row per fund and date within each file."""
    return clean_daily_tagged(rf, formats).select(*DAILY_COLUMNS)


def classify_report_records(rf: RawFiles, formats: Sequence[str] = (ISO_FORMAT,)) -> DataFrame:
    """Every report data record with ``reason``: null when kept, else why it is dropped."""
    typed = typed_report_rows(rf, formats)
    kept = clean_daily_tagged(rf, formats, check=False).select("file_name", "line_no")
    valid = typed.where(F.col("DT_COMPTC").isNotNull() & F.col("valid_id"))
    dup = losers(valid, kept, ["file_name", "line_no"]).select("file_name", "line_no").withColumn("dup", F.lit(True))
    reason = (
        F.when(F.col("DT_COMPTC").isNull(), F.lit("invalid_date"))
        .when(~F.col("valid_id"), F.lit("invalid_id"))
        .when(F.col("dup"), F.lit("duplicate"))
    )
    return typed.join(dup, ["file_name", "line_no"], "left").withColumn("reason", reason)


def quarantine_rejected_reports(rf: RawFiles, formats: Sequence[str] = (ISO_FORMAT,)) -> DataFrame:
    """Every report data record that cleaning drops, with the reason."""
    return classify_report_records(rf, formats).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "raw_id", "raw_date", "reason"
    )


def cross_file_duplicates(rf: RawFiles) -> DataFrame:
    """Fund-days that survive per-file cleaning in more than one report file."""
    rows = clean_daily_tagged(rf)
    values = F.struct(*[F.col(m) for m in DAILY_MEASURES])
    g = rows.groupBy("CNPJ_FUNDO", "DT_COMPTC").agg(
        F.array_sort(F.collect_set("file_name")).alias("files"),
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.min(values).alias("lo"),
        F.max(values).alias("hi"),
    )
    return g.where(F.size("files") >= 2).select(
        F.col("CNPJ_FUNDO").alias("cnpj_fundo"),
        F.col("DT_COMPTC").alias("dt_comptc"),
        "files",
        "copies",
        F.col("lo").eqNullSafe(F.col("hi")).alias("same_values"),
    )


def late_report_rows(rf: RawFiles) -> DataFrame:
    """Cleaned rows dated before the greatest date of the files that landed before theirs.

    The per-file table is as small as the number of files; ordering it needs one
    task, and it is broadcast back to the rows after a count check.
    """
    rows = clean_daily_tagged(rf)
    files = rows.groupBy("file_name", "landed_at").agg(F.max("DT_COMPTC").alias("file_max"))
    order = Window.orderBy("landed_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    marks = files.select("file_name", F.max("file_max").over(order).alias("watermark"))
    joined = rows.join(broadcast_if_small(marks, rf.file_count), "file_name")
    return joined.where(F.col("DT_COMPTC") < F.col("watermark")).select(
        "file_name",
        "line_no",
        F.col("CNPJ_FUNDO").alias("cnpj_fundo"),
        F.col("DT_COMPTC").alias("dt_comptc"),
        "watermark",
        F.datediff("watermark", "DT_COMPTC").cast("int").alias("days_late"),
    )


def subclass_report_counts(rf: RawFiles) -> DataFrame:
    """Per fund class and day with several valid records: records, files and sub-classes."""
    rows = computed_once(raw_report_cells(rf).select(
        "file_name", "ID_SUBCLASSE",
        normalize_cnpj(F.col("CNPJ_FUNDO")).alias("CNPJ_FUNDO"), parse_date(F.col("DT_COMPTC")).alias("DT_COMPTC"),
    ))
    valid = filter_valid_cnpj(drop_null_keys(rows, ["CNPJ_FUNDO", "DT_COMPTC"]))
    # Most fund-days have one record. Counting by the short key first leaves few records for the
    # distinct counts, which keep each one three times in memory. The hash join holds only the
    # keys found. Distinct counts are planned as two aggregation rounds keyed by the counted
    # value, so a fund-day holding a large share of all records is still spread over tasks.
    keys = ["CNPJ_FUNDO", "DT_COMPTC"]
    several = valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("records")).where("records > 1").select(*keys)
    g = valid.join(several.hint("shuffle_hash"), keys, "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("file_name").cast("int").alias("files"),
        F.count_distinct("ID_SUBCLASSE").cast("long").alias("subclasses"),
    )
    return g.select(
        F.col("CNPJ_FUNDO").alias("cnpj_fundo"),
        F.col("DT_COMPTC").alias("dt_comptc"),
        "records",
        "files",
        "subclasses",
    )


def class_totals_from_subclasses(rf: RawFiles) -> DataFrame:
    """Assets, flows and holders of each fund and day, added up over its sub-classes.

    The first record of each sub-class counts, in the order of files and lines; records
    that name none are one sub-class together. A fund that reports most of the records is
    spread over tasks by its sub-classes, and then summed where the rows are.
    """
    typed = typed_report_rows(rf).where(F.col("DT_COMPTC").isNotNull() & F.col("valid_id"))
    first = first_per_key(typed, ["CNPJ_FUNDO", "DT_COMPTC", "ID_SUBCLASSE"], ["file_name", "line_no"])
    summed = {m: F.col(m) for m in REPORT_MEASURES if m != "VL_QUOTA"} | {"CAPT_LIQUIDA_DIA": F.col("CAPTC_DIA") - F.col("RESG_DIA")}
    return first.groupBy(F.col("CNPJ_FUNDO").alias("cnpj_fundo"), F.col("DT_COMPTC").alias("dt_comptc")).agg(
        F.count(F.lit(1)).alias("subclasses"),
        *[F.sum(v).cast("decimal(38,12)").alias(m.lower()) for m, v in summed.items()],
    )


# ---------------------------------------------------------------------------
# Fund registry
# ---------------------------------------------------------------------------


def typed_registry_rows(rf: RawFiles) -> DataFrame:
    """Every registry data record with its nine columns conformed and its id normalised.

    Absent ``SG_UF`` is 'ND', absent ``MUNICIPIO`` the placeholder, ``CLASSE`` as in
    ``resolve_class``; other absent columns are null. Columns: ``file_name, line_no,
    raw_id``, the nine registry columns and ``valid_id``.
    """
    c = raw_registry_cells(rf)
    cols = {}
    for name in REGISTRY_COLUMNS:
        cols[name] = F.col(name)
    cols["SG_UF"] = F.when(F.col("has_SG_UF"), F.col("SG_UF")).otherwise(F.lit("ND"))
    cols["MUNICIPIO"] = F.when(F.col("has_MUNICIPIO"), F.col("MUNICIPIO")).otherwise(F.lit(PLACEHOLDER))
    cols["CLASSE"] = resolve_class(F.col("CLASSE"), F.col("TP_FUNDO"), F.col("has_CLASSE"), F.col("has_TP_FUNDO"))
    cols["CNPJ_FUNDO"] = normalize_cnpj(F.col("CNPJ_FUNDO"))
    out = c.select(
        "file_name", "line_no", F.col("CNPJ_FUNDO").alias("raw_id"), *[v.alias(k) for k, v in cols.items()]
    )
    return out.withColumn("valid_id", is_valid_cnpj(F.col("CNPJ_FUNDO")))


def clean_registry_tagged(rf: RawFiles, check: bool = True) -> DataFrame:
    """Cleaned registry rows tagged with the ``file_name, line_no`` of the kept record."""
    if check:
        check_required_columns(registry=rf)
    rows = filter_valid_cnpj(typed_registry_rows(rf)).select("file_name", "line_no", *REGISTRY_COLUMNS)
    kept = first_per_key(rows, ["CNPJ_FUNDO"], ["file_name", "line_no"])
    return fill_text_nulls(kept, PLACEHOLDER, REGISTRY_COLUMNS)


def clean_fund_registry(rf: RawFiles) -> DataFrame:
    """One row per valid fund id with the nine dimension columns; first record wins."""
    return clean_registry_tagged(rf).select(*REGISTRY_COLUMNS)


def classify_registry_records(rf: RawFiles) -> DataFrame:
    """Every registry data record with ``reason``: null when kept, else why it is dropped."""
    typed = typed_registry_rows(rf)
    kept = clean_registry_tagged(rf, check=False).select("file_name", "line_no")
    dup = losers(typed.where("valid_id"), kept, ["file_name", "line_no"]).select("file_name", "line_no")
    dup = dup.withColumn("dup", F.lit(True))
    reason = F.when(~F.col("valid_id"), F.lit("invalid_id")).when(F.col("dup"), F.lit("duplicate"))
    return typed.join(dup, ["file_name", "line_no"], "left").withColumn("reason", reason)


def quarantine_rejected_registry(rf: RawFiles) -> DataFrame:
    """Every registry record that cleaning drops, with its normalised id and the reason."""
    return classify_registry_records(rf).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "raw_id", F.col("CNPJ_FUNDO").alias("cnpj"), "reason"
    )


# ---------------------------------------------------------------------------
# Audit
# ---------------------------------------------------------------------------


def stage_audit(registry: RawFiles, report: RawFiles) -> DataFrame:
    """Rows per dataset and cleaning stage: read, dropped per reason, cleaned, coerced cells."""
    spark = registry.lines.sparkSession

    def per_reason(classified: DataFrame, dataset: str, reasons: list[str]) -> DataFrame:
        counts = classified.agg(
            F.count(F.lit(1)).alias("read"),
            *[F.count_if(F.col("reason") == r).alias(r) for r in reasons],
            F.count_if(F.col("reason").isNull()).alias("cleaned"),
        )
        stages = ["read", *reasons, "cleaned"]
        rows = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("rows")) for s in stages])
        return counts.select(F.lit(dataset).alias("dataset"), F.explode(rows).alias("r")).select("dataset", "r.stage", "r.rows")

    reg = per_reason(classify_registry_records(registry), "registry", ["invalid_id", "duplicate"])
    daily = per_reason(classify_report_records(report), "daily", ["invalid_id", "invalid_date", "duplicate"])
    coerced = coerced_measures(report).agg(F.coalesce(F.sum("coerced"), F.lit(0)).cast("long").alias("rows")).select(
        F.lit("daily").alias("dataset"), F.lit("coerced_cells").alias("stage"), "rows"
    )
    return reg.unionByName(daily).unionByName(coerced)


# ---------------------------------------------------------------------------
# Per-file date-format guess
# ---------------------------------------------------------------------------

# Candidate formats, tried in order on a file's first date text; the first that fits wins.
GUESS_FORMATS = [
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
    ("yyyy-M-d H:m:s", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"),
    ("yyyy/M/d", r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"),
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("yyyyMMdd", r"^[0-9]{8}$"),
]


def _parse_with(text, fmt):
    ts = F.try_to_timestamp(F.regexp_replace(text, "T", " "), F.lit(fmt))
    return F.to_date(ts)


def infer_date_format_per_file(rf: RawFiles) -> DataFrame:
    """Dates parsed with one format per file, guessed from the file's first date text.

    This mirrors a lenient reader that settles on a format per file and accepts a
    trailing time: the first non-null date cell (by line number) picks the first
    candidate format that parses it; every date of the file is then parsed with it.
    """
    cells = raw_report_cells(rf).select("file_name", "line_no", F.col("DT_COMPTC").alias("raw_date"))
    first = cells.where(F.col("raw_date").isNotNull()).groupBy("file_name").agg(
        F.min(F.struct("line_no", "raw_date")).alias("f")
    )
    guess = F.lit(None).cast("string")
    for fmt, pattern in reversed(GUESS_FORMATS):
        fits = F.col("f.raw_date").rlike(pattern) & _parse_with(F.col("f.raw_date"), fmt).isNotNull()
        guess = F.when(fits, F.lit(fmt)).otherwise(guess)
    formats = first.select("file_name", guess.alias("date_format"))
    joined = cells.join(broadcast_if_small(formats, rf.file_count), "file_name", "left")
    parsed = F.coalesce(*[F.when(F.col("date_format") == fmt, _parse_with(F.col("raw_date"), fmt)) for fmt, _ in GUESS_FORMATS])
    return joined.select("file_name", "line_no", "raw_date", "date_format", parsed.alias("dt_comptc"))
