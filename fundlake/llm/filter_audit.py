"""Tells what each corpus filter removes in every order in which the filters can run.

Documents are measured once and counted by source and by the set of filters that they
fail. Orders are then enumerated over those sets, not over documents.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, functions as F

from fundlake.llm.staging import WorkTables

GAP = r"[\x20\x09-\x0D]+"
AUDIT_SQL = (Path(__file__).parent / "sql" / "filter_orders.sql").read_text(encoding="utf-8")


def failed_filters(text: Column) -> Column:
    """Bits of the filters A to D that a text fails.

    A: fewer than 50 words. B: under 65% of the words differ. C: over 5% of the characters
    are capitals A-Z. D: any of ``#$%&*|``. A word is a run of characters other than space,
    tab, line feed, vertical tab, form feed and carriage return.
    """
    words = F.filter(F.split(text, GAP), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    measured = F.transform(F.array(F.struct(words.alias("w"), capitals.alias("c"))), lambda m: (
        (F.size(m.w) < 50).cast("int")
        + F.when(100 * F.size(F.array_distinct(m.w)) < 65 * F.size(m.w), 2).otherwise(0)
        + F.when(100 * m.c > 5 * F.length(text), 4).otherwise(0)
        + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)
    ))
    return measured[0]


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by source and failed filters: ``part, mask, docs, good, toxic``.

    The fifth filter, E, is failed by a text that a document with a smaller ``doc_id``
    has too. Null texts count as empty and a null source as ''. A document without an id
    never fails E. Labels that name a document several times count if any of them does;
    other columns of both tables are ignored. Texts are compared by their 256-bit digest.
    """
    work = WorkTables(docs.sparkSession, "filter-audit")
    text = F.coalesce(docs["text"], F.lit(""))
    measured = work.write("measured", docs.select(
        "doc_id", F.coalesce(docs["source"], F.lit("")).alias("part"),
        failed_filters(text).alias("mask"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    ))
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    known = measured.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    copy = F.when(F.col("doc_id").isNotNull() & F.col("first").isNull(), 16).otherwise(0)
    return known.groupBy("part", (F.col("mask") + copy).alias("mask")).agg(
        F.count(F.lit(1)).alias("docs"),
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
    )


def audit_orders(cells: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, for each source, zeros included.

    One row for each source, order of the five filters and step. ``kept`` documents are
    left after the step and ``removed`` ones go in it; ``redundant`` ones fail the step's
    filter but went earlier, and ``unique_fails`` fail it alone. ``good_lost`` and
    ``toxic_lost`` are the labelled ones among the removed. ``shapley`` sums what the
    step's filter removes over all orders. An empty table gives no rows.
    """
    return cells.sparkSession.sql(AUDIT_SQL, cells=cells)


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_orders`` of documents and their quality and toxicity labels."""
    work = WorkTables(docs.sparkSession, "filter-cells")
    return audit_orders(work.write("cells", failure_cells(docs, labels)))
