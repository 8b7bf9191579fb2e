"""Passages that occur more than once in a corpus, found with a sparse suffix array.

Only suffixes at minimiser positions are kept: positions that the words around them
select, so that equal passages select the same ones. The suffixes are sorted over the
cluster and neighbours compared by their first words. A match is then extended to the
left and right, to every whole passage around it, which is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fundlake.llm.staging import WorkTables
from fundlake.llm.words import slices, span_hashes, words_of

SEED_WORDS = 8
SPANS = "array<struct<first_word: bigint, n_words: bigint>>"


def _running(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each window of ``width`` values, in about log2(width) passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def minimisers(words: np.ndarray, window: int) -> np.ndarray:
    """Positions whose seed hash is the least of some ``window`` successive seeds."""
    n = len(words) - SEED_WORDS + 1
    if n < window:
        return np.empty(0, np.int64)
    at = np.arange(n)
    seeds = span_hashes(words, at, at + SEED_WORDS)
    least = _running(seeds, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    return np.flatnonzero(seeds == _running(np.concatenate([edge, least, edge]), window, np.maximum))


def _anchors(window: int, head: int):
    """Suffixes at minimiser positions: a hash of their first ``head`` words, and where they start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            at = minimisers(words.hashes, window)
            doc = np.searchsorted(words.offsets, at, "right") - 1
            inside = at + head <= words.offsets[doc + 1]
            at, doc = at[inside], doc[inside]
            yield pa.record_batch(
                [pa.array(span_hashes(words.hashes, at, at + head).view(np.int64)), batch.column("doc_id").take(pa.array(doc)), pa.array((at - words.offsets[doc]).astype(np.int64))],
                names=["head", "doc_id", "word"],
            )

    return run


def _with_equal_neighbour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted suffixes that begin like the one before or after them.

    The first and last suffix of a partition are kept too, as their neighbour is elsewhere.
    """
    held, before = None, None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        head = rows.column("head").to_numpy()
        same = head[1:] == head[:-1]
        keep = np.concatenate([[before is None or before == head[0]], same])[:-1] | same
        yield from rows.slice(0, len(rows) - 1).filter(pa.array(keep)).select(["doc_id", "word"]).to_batches()
        held = rows.slice(len(rows) - 1).to_batches()[0]
        before = head[-2] if len(head) > 1 else before
    if held is not None:
        yield held.select(["doc_id", "word"])


def _passages(length: int, window: int):
    """Every passage of ``length`` words that holds a matched suffix among its first ``window`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            marks = np.zeros(len(words.hashes) + 1, np.int64)
            for i, at in enumerate(batch.column("words")):
                at = at.values.to_numpy() + words.offsets[i]
                at = at[at < words.offsets[i + 1]]
                np.add.at(marks, np.maximum(at - window + 1, words.offsets[i]), 1)
                np.add.at(marks, at + 1, -1)
            starts = np.flatnonzero(np.cumsum(marks) > 0)
            doc = np.searchsorted(words.offsets, starts, "right") - 1
            inside = starts + length <= words.offsets[doc + 1]
            starts, doc = starts[inside], doc[inside]
            yield pa.record_batch(
                [pa.array(span_hashes(words.hashes, starts, starts + length).view(np.int64)), batch.column("doc_id").take(pa.array(doc)), pa.array((starts - words.offsets[doc]).astype(np.int64))],
                names=["passage", "doc_id", "word"],
            )

    return run


def _spans(starts: np.ndarray, length: int) -> list[dict]:
    """Merges passages that overlap or touch into spans of words."""
    starts = np.unique(starts)
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > length)
    first, last = starts[np.concatenate([[0], breaks + 1])], starts[np.concatenate([breaks, [-1]])]
    return [{"first_word": int(a), "n_words": int(b - a + length)} for a, b in zip(first, last)]


def _merged(length: int):
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [pa.array([_spans(x.values.to_numpy(), length) for x in batch.column(c)], kind) for c in ("repeated", "surplus")]
            yield pa.record_batch([batch.column("doc_id"), *spans], names=["doc_id", "repeated", "surplus"])

    return run


def repeated_passages(docs: DataFrame, length: int = 50, window: int = 32) -> DataFrame:
    """Finds every passage of ``length`` or more words that occurs at two places or more.

    Returns one row per ``doc_id`` of ``docs(doc_id, text)`` that holds one: ``repeated``,
    the spans of words that such passages cover, and ``surplus``, the part of them that
    occurs earlier in the corpus, by ``doc_id`` and position. Words must match exactly;
    white space may differ. Repeats within a document count. Rows that repeat a
    ``doc_id`` count as one document. Null or short texts, rows without ``doc_id`` and
    other columns take no part; a corpus without repeats gives no rows.

    ``window`` is the spacing of the suffixes kept: a larger one keeps fewer, but
    compares them by fewer words, ``length - window + 1``.
    """
    if length - window + 1 < SEED_WORDS:
        raise ValueError(f"window must leave at least {SEED_WORDS} words to compare")
    work = WorkTables(docs.sparkSession, "repeated-passages")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    anchors = work.write("suffixes", docs.mapInArrow(_anchors(window, length - window + 1), "head long, doc_id long, word long"))
    in_order = anchors.repartitionByRange("head", "doc_id", "word").sortWithinPartitions("head", "doc_id", "word")
    matched = in_order.mapInArrow(_with_equal_neighbour, "doc_id long, word long").groupBy("doc_id").agg(F.collect_set("word").alias("words"))
    matches = work.write("matches", matched)
    work.drop("suffixes")
    passages = work.write("passages", docs.join(matches, "doc_id").mapInArrow(_passages(length, window), "passage long, doc_id long, word long"))
    places = passages.groupBy("passage").agg(F.min(F.struct("doc_id", "word")).alias("first"), F.max(F.struct("doc_id", "word")).alias("last"))
    found = passages.join(places.where("first < last"), "passage")
    later = F.when(F.struct("doc_id", "word") > F.col("first"), F.col("word"))
    return (
        found.groupBy("doc_id")
        .agg(F.collect_list("word").alias("repeated"), F.collect_list(later).alias("surplus"))
        .mapInArrow(_merged(length), f"doc_id long, repeated {SPANS}, surplus {SPANS}")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = words_of(batch.column("text"))
        texts = batch.column("text").to_pylist()
        for i, spans in enumerate(batch.column("surplus").to_pylist()):
            if spans:
                begin, end = words.text_offsets[i], words.text_offsets[i + 1]
                at, own = begin, range(words.offsets[i], words.offsets[i + 1])
                kept = []
                for span in spans:
                    after = span["first_word"] + span["n_words"]
                    kept.append(words.data[at : words.starts[own[span["first_word"]]]])
                    at = words.starts[own[after]] if after < len(own) else end
                left = np.concatenate([*kept, words.data[at:end]]).tobytes().decode()
                texts[i] = left if left.strip() else None
        yield batch.drop_columns(["surplus"]).set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def without_repeats(docs: DataFrame, length: int = 50, window: int = 32) -> DataFrame:
    """``docs`` with all but the first occurrence of each repeated passage cut out.

    Other columns are kept, except that an ``n_chars`` column is set to the new length.
    Documents of which nothing is left are dropped; all others stay, changed or not.
    """
    found = repeated_passages(docs, length, window).where(F.size("surplus") > 0).select("doc_id", F.col("surplus").alias("surplus"))
    return cut_spans(docs, found)


def cut_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Cuts the ``surplus`` spans of ``found(doc_id, surplus)`` out of the texts of ``docs``."""
    own = docs.select(*[F.col(f"`{c}`").alias(f"_{i}") if c not in ("doc_id", "text") else F.col(c) for i, c in enumerate(docs.columns)])
    joined = own.join(found, "doc_id", "left").select(*own.columns, "surplus")
    whole = joined.where("surplus is null").drop("surplus")
    cut = joined.where("surplus is not null").mapInArrow(_cut, own.schema).where("text is not null")
    both = whole.union(cut).toDF(*docs.columns)
    return both.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else both
