"""Samples of labelled texts, in which a text counts once however many copies it has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fundlake.llm.staging import WorkTables


def different_texts(labelled: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict]:
    """A pseudorandom choice of about ``per_class`` different texts of each class, and the rows of each class.

    ``labelled`` has the columns ``text`` and ``label``, without nulls.
    """
    key = F.xxhash64("text")
    copies = labelled.groupBy(label, key.alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    drawn, counts = _drawn(copies, key, label, per_class)
    return labelled.where(drawn).distinct(), counts


def _drawn(copies: DataFrame, key: Column, label: str, per_class: int) -> tuple[Column, dict]:
    """Whether a text is chosen, by its hash ``key`` and label, and the rows of each class.

    ``copies`` has the number of ``rows`` of each different text of each class.
    """
    classes = copies.groupBy(label).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("texts")).collect()
    if not classes:
        return F.lit(False), {}
    share = F.create_map(*[F.lit(x) for r in classes for x in (r[label], min(1.0, per_class / r.texts))])
    draw = F.pmod(key, F.lit(1 << 20)) / float(1 << 20)
    return draw < share[F.col(label)], {r[label]: r.rows for r in classes}


def different_documents(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict]:
    """As ``different_texts``, for labels in a table of their own that names documents by ``doc_id``.

    Ids and text hashes alone are joined with the labels. The texts of the chosen
    documents, about ``per_class`` for each class, are fetched afterwards.
    """
    work = WorkTables(docs.sparkSession, "labelled-sample")
    key = F.xxhash64("text").alias("key")
    known = docs.where("text is not null").select("doc_id", key).join(labels.where(F.col(label).isNotNull()).select("doc_id", label), "doc_id")
    copies = work.write("copies", known.groupBy(label, "key").agg(F.count(F.lit(1)).alias("rows"), F.min("doc_id").alias("doc_id")))
    drawn, counts = _drawn(copies, F.col("key"), label, per_class)
    chosen = F.broadcast(copies.where(drawn).select("doc_id", "key", label))
    return docs.select("doc_id", "text", key).join(chosen, ["doc_id", "key"]).select("text", label).distinct(), counts
