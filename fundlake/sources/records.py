"""Decode raw CSV lines into records of text fields.

The raw zone stores every landed CSV file as one row per physical line
(``file_name``, ``line_no``, ``line`` bytes, ``landed_at``). A record may span
lines when a quoted field holds a line break, so whether a line starts inside
quotes depends on the parity of all quote characters before it in its file.

The text of the lines is never shuffled, however large a file is. What is shuffled are
line numbers and quote states, and only of lines that can change the state:

1. ``_turning_lines`` finds how a line with quotes ends, inside them or not, for both ways
   it may start. Lines that end as they start, such as all without quotes, drop out;
2. windows over (file, chunk), a chunk being ``chunk_lines`` consecutive line numbers, and
   then over each file's chunks chain the states, so no task holds more than a chunk;
3. ``spanning_lines`` gives the lines of records that span several lines, which are few.
   They are taken out of the lines by a join with that small table and put together.

Fields are then split with one linear regular expression per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fundlake.functions.text import NA_TOKENS

CHUNK_LINES = 1 << 16
ENCODING = "ISO-8859-1"
SEPARATOR = ";"
QUOTE = '"'

# One field: a text wrapped in quotes (doubled quotes inside) or a run of non-separators,
# starting at the beginning of the record or right after a separator.
QUOTED = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?<=^|;)("{QUOTED}"(?=;|\z)|[^;]*)'

# The rest of a line, from the start of a field, that ends inside a quoted one.
OPENS = rf'(?:(?:"{QUOTED}"[^;]*+|[^";][^;]*+)?;)*+"{QUOTED}\z'
OPEN_FROM_OUTSIDE = rf"\A{OPENS}"
OPEN_FROM_INSIDE = rf'\A{QUOTED}(?:\z|"[^;]*+;{OPENS})'


def decode_line(line: Column) -> Column:
    """Bytes as ISO-8859-1 text, with one trailing carriage return removed."""
    text = F.decode(line, ENCODING)
    return F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def _chained(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Chains ``if_out`` and ``if_in``, each row's end state by how it starts, along ``order``.

    They become the state after the row by how the first row of ``keys`` starts, and
    ``start_if_out`` and ``start_if_in`` the state before it. The last row whose end does
    not depend on its start settles the state; rows after it keep it or turn it around.
    """
    along = Window.partitionBy(*keys).orderBy(order)
    upto = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turned = df.withColumn("turns", F.sum(F.when(F.col("if_out") > F.col("if_in"), 1).otherwise(0)).over(upto))
    settled = F.when(F.col("if_out") == F.col("if_in"), F.struct("if_out", "turns"))
    last = turned.withColumn("settled", F.last(settled, ignorenulls=True).over(upto))
    after = lambda start: F.pmod(F.coalesce(F.col("settled.if_out") + F.col("turns") - F.col("settled.turns"), F.col("turns") + start), F.lit(2)).cast("int")
    states = last.withColumns({"if_out": after(0), "if_in": after(1)}).drop("turns", "settled")
    return states.withColumns({f"start_{c}": F.lag(c, 1, default).over(along) for c, default in (("if_out", 0), ("if_in", 1))})


def split_tokens(text: Column) -> Column:
    """The record's fields in order, each as written (quoted fields keep their quotes)."""
    return F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)


def unquote(token: Column) -> Column:
    """A field's text: wrapping double quotes removed and each '""' read as one quote."""
    quoted = token.startswith(QUOTE) & token.endswith(QUOTE) & (F.length(token) >= 2)
    inner = F.replace(F.substring(token, F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(token)


def null_if_na(cell: Column) -> Column:
    """Null when the cell is exactly a missing-value token."""
    return F.when(~cell.isin(NA_TOKENS), cell)


def split_fields(text: Column) -> Column:
    """The record's field texts in order, without wrapping quotes; most records have none and are just split."""
    return F.when(F.contains(text, F.lit(QUOTE)), F.transform(split_tokens(text), unquote)).otherwise(F.split(text, SEPARATOR))


def null_na_fields(fields: Column) -> Column:
    """A cell that is exactly a missing-value token becomes null, quoted or not."""
    return F.transform(fields, null_if_na)


def has_quotes(lines: DataFrame) -> bool:
    """Whether any line holds a quote character."""
    return lines.where(F.contains("line", F.lit(QUOTE.encode()))).limit(1).count() > 0


def _turning_lines(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Lines that do not always end in the state they start in, with the states chained along their chunk."""
    with_quotes = lines.where(F.contains("line", F.lit(QUOTE.encode())))
    quoted = with_quotes.select("file_name", "line_no", F.decode("line", ENCODING).alias("text"))
    plain = F.regexp_replace("text", "\r\\z", "")
    states = quoted.select(
        "file_name", "line_no", F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long").alias("chunk"),
        plain.rlike(OPEN_FROM_OUTSIDE).cast("int").alias("if_out"), plain.rlike(OPEN_FROM_INSIDE).cast("int").alias("if_in"),
    )
    return _chained(states.where("if_out = 1 OR if_in = 0"), ["file_name", "chunk"], "line_no")


def chunk_entries(states: DataFrame) -> DataFrame:
    """Per (file, chunk): the quote state at its first line, chained over the earlier chunks."""
    last = states.groupBy("file_name", "chunk").agg(F.max(F.struct("line_no", "if_out", "if_in")).alias("last"))
    chunks = last.select("file_name", "chunk", "last.if_out", "last.if_in")
    return _chained(chunks, ["file_name"], "chunk").select("file_name", "chunk", F.col("start_if_out").alias("entry"))


def spanning_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Lines of records that span several: ``file_name, line_no``, and the record's first line ``record_start``.

    A quote that is never closed makes one record of the rest of its file.
    """
    states = _turning_lines(lines, chunk_lines)
    inside = F.col("entry") == 1
    resolved = states.join(chunk_entries(states), ["file_name", "chunk"]).select(
        "file_name", "line_no",
        F.when(inside, F.col("start_if_in")).otherwise(F.col("start_if_out")).alias("starts"),
        F.when(inside, F.col("if_in")).otherwise(F.col("if_out")).alias("ends"),
    )
    # lines that open a record and lines that close one take turns
    turns = resolved.where("starts <> ends").withColumn("closes", F.lead("line_no").over(Window.partitionBy("file_name").orderBy("line_no")))
    ends = lines.groupBy("file_name").agg(F.max("line_no").alias("last_line"))
    spans = turns.where("ends = 1").join(ends, "file_name")
    return spans.select("file_name", F.col("line_no").alias("record_start"), F.explode(F.sequence("line_no", F.coalesce("closes", "last_line"))).alias("line_no"))


def record_texts(lines: DataFrame, spanning: DataFrame) -> DataFrame:
    """Records ``file_name, line_no`` (the first line)``, landed_at, text``, from lines and their ``spanning_lines``.

    Lines that are empty outside quotes are skipped; a record's lines are joined by a line
    feed.
    """
    decoded = lines.select("file_name", "line_no", "landed_at", decode_line(F.col("line")).alias("text"))
    whole = decoded.join(spanning, ["file_name", "line_no"], "left_anti").where(F.length("text") > 0)
    parts = decoded.join(spanning, ["file_name", "line_no"]).groupBy("file_name", "record_start").agg(
        F.min("landed_at").alias("landed_at"), F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts")
    )
    joined = F.array_join(F.transform("parts", lambda p: p["text"]), "\n")
    return whole.unionByName(parts.select("file_name", F.col("record_start").alias("line_no"), "landed_at", joined.alias("text")))


def with_fields(records: DataFrame) -> DataFrame:
    """Records with their field texts: ``file_name, line_no, landed_at, fields``."""
    return records.select("file_name", "line_no", "landed_at", split_fields(F.col("text")).alias("fields"))


def unquoted_fields(lines: DataFrame) -> DataFrame:
    """What ``decode_fields`` gives for lines without quotes: each one that is not empty is a record."""
    filled = lines.where(~F.col("line").isin(F.lit(b""), F.lit(b"\r")))
    return filled.select("file_name", "line_no", "landed_at", F.split(decode_line(F.col("line")), SEPARATOR).alias("fields"))


def decode_fields(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Every record with its field texts (``fields``), in one plan."""
    return with_fields(record_texts(lines, spanning_lines(lines, chunk_lines)))
