"""Near-duplicate documents by an exact Jaccard join on word shingles.

Documents are compared as sets of five-word shingles. The join is size-aware: small
sets are matched through shared subsets of a fixed size, large ones through inverted
lists of their rarest shingles. Copies are joined once per distinct set, and documents
already known to belong together are not compared again, so that a group of copies
costs about as much as its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fundlake.llm.components import connected_components
from fundlake.llm.staging import WorkTables
from fundlake.llm.words import mix, slices, span_hashes, words_of


# The first filter reads one more shingle of a set for every so many that it has, and
# asks that as many more be shared.
SLACK = 12

# Shingles are counted and ranked in so many parts, one after the other, so that only one
# part's shuffle files take up disk at a time.
PARTS = 4


def _needed(sizes: int, percent: int) -> int:
    """Least overlap of two linked sets whose sizes add up to ``sizes``."""
    return -(-percent * sizes // (100 + percent))


def _own(n: int, percent: int) -> int:
    """Least overlap of a set of ``n`` with any set it is linked to."""
    return -(-percent * n // 100)


def _partners(n: int, percent: int) -> range:
    """Sizes that a set linked to one of size ``n`` can have."""
    return range(_own(n, percent), 100 * n // percent + 1)


def _slack(n: int) -> int:
    """Shared shingles that the first filter asks of a set of ``n`` beyond the first."""
    return n // SLACK


def subset_count(n: int, percent: int) -> int:
    """Subsets that a set of ``n`` shingles is matched by on the light side."""
    return sum(comb(n, _needed(n + m, percent)) for m in _partners(n, percent))


def light_boundary(percent: int, list_length: float) -> int:
    """The largest size for which subsets cost less than scanning inverted lists.

    A subset costs one row to hash and shuffle. On the heavy side each shingle of the
    prefix costs a row and a comparison with the ``list_length`` members of its list.
    """
    n = 0
    while n < 20 and subset_count(n + 1, percent) <= (n + 2 - _own(n + 1, percent)) * (1 + list_length) + 8:
        n += 1
    return n


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; one shorter shingle for a short text."""
    words = words_of(texts, fold_case=True)
    at, upto = words.offsets[:-1], words.offsets[1:]
    starts = np.arange(max(len(words.hashes) - width + 1, 0))
    full = span_hashes(words.hashes, starts, starts + width)
    short = span_hashes(words.hashes, at, upto)
    for i in range(len(at)):
        n = upto[i] - at[i]
        yield np.unique(full[at[i] : upto[i] - width + 1]) if n >= width else short[i : i + 1] if n else full[:0]


def _set_id(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _signatures(width: int, percent: int):
    """Per document: set size, set id, and the prefix of shingles in hash order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, ids, prefixes = [], [], []
            for s in shingle_sets(batch.column("text"), width):
                n = len(s)
                sizes.append(n)
                ids.append(_set_id(s))
                prefixes.append(s[: n - _own(n, percent) + 1 + _slack(n)] if n else s)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), _lists(prefixes)],
                names=["doc_id", "n_shingles", "set_id", "prefix"],
            )

    return run


def _wanted_sets(width: int):
    """The whole set of each text whose set is the one wanted of its document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), width))
            wanted = batch.column("set_id").to_pylist()
            keep = [i for i, s in enumerate(sets) if _set_id(s) == wanted[i]]
            yield pa.record_batch(
                [pa.array([wanted[i] for i in keep], pa.int64()), _lists([sets[i] for i in keep])], names=["set_id", "shingles"]
            )

    return run


def _subsets(percent: int, boundary: int):
    """Keys of the fixed-size subsets of small sets: (smaller size, larger size, subset)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"set_id": [], "n": [], "low": [], "high": [], "subset": []}
            for set_id, shingles in zip(batch.column("set_id").to_pylist(), batch.column("shingles")):
                values = shingles.values.to_numpy().view(np.uint64)
                n = len(values)
                for m in _partners(n, percent):
                    if m <= boundary:
                        keep = np.array(list(combinations(range(n), _needed(n + m, percent))))
                        keys = mix(mix(values)[keep].sum(axis=1))
                        out["subset"] += keys.view(np.int64).tolist()
                        for name, value in (("set_id", set_id), ("n", n), ("low", min(n, m)), ("high", max(n, m))):
                            out[name] += [value] * len(keys)
            yield pa.record_batch([pa.array(x, pa.int64()) for x in out.values()], names=list(out))

    return run


def _linked(percent: int):
    """Of candidate pairs with both sets, those whose Jaccard similarity reaches the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    sides = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    return sides.select("a", "b", "x", "y").mapInArrow(_linked(percent), "a long, b long")


def _own_column(n: str, percent: int) -> str:
    return f"(({percent} * {n} + 99) div 100)"


def _needed_column(sizes: str, percent: int) -> str:
    return f"(({percent} * ({sizes}) + {99 + percent}) div {100 + percent})"


def _in_parts(work: WorkTables, name: str, build: Callable[[Callable[[Column], Column]], DataFrame]) -> DataFrame:
    """All rows that ``build`` gives for each part of a hashed key, which it is handed a test for."""

    def part(i: int) -> DataFrame:
        return work.write(f"{name}-{i}", build(lambda key: F.pmod(key, F.lit(PARTS)) == i))

    return reduce(DataFrame.union, map(part, range(PARTS)))


def _possible_sets(signatures: DataFrame, work: WorkTables, percent: int) -> DataFrame:
    """Distinct sets, by one document each, that share enough of their prefix with others.

    Two linked sets share more than ``_slack`` of the smaller one among the first
    shingles of each, in any order common to all. Most documents fail that at once.
    """
    known = signatures.where("doc_id is not null and set_id is not null")
    first = work.write("first", known.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))

    def shared(in_part: Callable[[Column], Column]) -> DataFrame:
        some = known.select("set_id", "doc_id", "n_shingles", F.filter("prefix", in_part).alias("prefix"))
        entries = some.join(first, ["set_id", "doc_id"], "left_semi").select("set_id", "n_shingles", F.explode("prefix").alias("shingle"))
        common = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
        return entries.join(common, "shingle", "left_semi").groupBy("set_id", "n_shingles").agg(F.count(F.lit(1)).alias("hits"))

    hits = _in_parts(work, "hits", shared).groupBy("set_id", "n_shingles").agg(F.sum("hits").alias("hits"))
    return hits.where(f"hits > {_own_column('n_shingles', percent)} div {SLACK}").join(first, "set_id").select("set_id", "doc_id")


def _rarest_shingles(sets: DataFrame, work: WorkTables, percent: int) -> DataFrame:
    """Inverted-list entries of each set's prefix, with the rarest shingles first.

    ``shared`` counts the shingles, from this one on, that any other set has too. It
    bounds the overlap with a set for which this is the first in common, and a set with
    too few is linked to nothing.
    """
    entries = sets.select("set_id", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    common = work.write("common", entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"))
    own = _own_column("n", percent)

    def prefixes(in_part: Callable[[Column], Column]) -> DataFrame:
        ranked = (
            entries.where(in_part(F.col("set_id")))
            .join(common, "shingle")
            .groupBy("set_id", "n")
            .agg(F.sort_array(F.collect_set(F.struct("sets", "shingle"))).alias("ranked"))
            .withColumn("shared", F.size("ranked").cast("long"))
        )
        return ranked.where(f"shared >= {own}").selectExpr(
            "set_id", "n", "shared", f"posexplode(slice(ranked.shingle, 1, int(shared - {own} + 1))) as (place, shingle)"
        ).selectExpr("set_id", "n", "shared - place as shared", "shingle")

    return _in_parts(work, "entries", prefixes)


def _bounded(pairs: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs whose sizes and shared shingles still allow a link."""
    return pairs.where(f"least(shared_a, shared_b) >= {_needed_column('n_a + n_b', percent)}").select("a", "b").distinct()


def _light_links(small: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Links between small sets that share a subset of the needed size."""
    keys = small.mapInArrow(_subsets(percent, boundary), "set_id long, n long, low long, high long, subset long")
    first = keys.groupBy("low", "high", "subset").agg(F.min(F.struct("n", "set_id")).alias("first"))
    return keys.join(first.where("first.n = low"), ["low", "high", "subset"]).select(F.col("first.set_id").alias("a"), F.col("set_id").alias("b")).where("a <> b")


def _link(sets: DataFrame, work: WorkTables, percent: int) -> DataFrame:
    """Roots of the linked sets.

    Each inverted list first compares its members with one of them only, the one whose
    shingles are shared most. Members of different groups that remain are then compared
    with each other.
    """
    entries = _rarest_shingles(sets, work, percent)
    lengths = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("c")).agg(F.sum(F.col("c") * F.col("c")) / F.sum("c")).first()[0]
    boundary = light_boundary(percent, lengths or 0)
    light = work.write("light", _light_links(sets.where(F.size("shingles") <= boundary), percent, boundary))

    heavy = entries.where(F.col("n") >= _own(boundary + 1, percent))
    centres = heavy.groupBy("shingle").agg(F.min(F.struct((1 - F.col("shared") / F.col("n")).alias("alone"), "n", "shared", "set_id")).alias("c"))
    near = heavy.join(centres, "shingle").selectExpr(
        "c.set_id as a", "set_id as b", "c.n as n_a", "n as n_b", "c.shared as shared_a", "shared as shared_b"
    )
    pairs = work.write("pairs", _bounded(near.where("a <> b"), percent))
    links = work.write("links", light.union(_verified(pairs, sets, percent)))
    roots = connected_components(links, work, "near")

    grouped = heavy.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    mixed = grouped.groupBy("shingle").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    open_lists = work.write("open", grouped.join(mixed, "shingle", "left_semi"))
    left, right = (open_lists.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "n", "shared", "root")]) for side in "ab")
    apart = left.join(right, "shingle").where("root_a < root_b").withColumnsRenamed({"set_id_a": "a", "set_id_b": "b"})
    rest = _verified(_bounded(apart.where(f"least(shared_a, shared_b) >= {_needed_column('n_a + n_b', percent)}"), percent), sets, percent)
    found = work.write("late", rest)
    if found.isEmpty():
        return roots
    return connected_components(roots.toDF("a", "b").union(found), work, "groups")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs(doc_id, text)``: ``doc_id``, ``n_shingles`` (the
    set's size) and ``component_id``, the smallest ``doc_id`` reachable over links.
    Texts are compared without regard to the case of A-Z. A text of fewer than
    ``width`` words is one shingle. Null, empty and blank texts have an empty set and
    stand alone. Rows that repeat a ``doc_id`` are grouped by their own text each. Rows
    without ``doc_id`` link nothing; they are kept, with the component of their text's
    copies or else a null one. Other columns are ignored.

    Sets are identified by 64-bit hashes of their content. Every filter is a bound
    that no linked pair can break, so no link between different sets is lost.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signatures = work.write(
        "signatures",
        docs.mapInArrow(_signatures(width, percent), "doc_id long, n_shingles long, set_id long, prefix array<long>"),
    )
    survivors = work.write("survivors", _possible_sets(signatures, work, percent))
    nodes = work.write("nodes", signatures.select("doc_id", "n_shingles", "set_id"))
    work.drop("signatures")
    sets = work.write("sets", docs.join(survivors, "doc_id").select("set_id", "text").mapInArrow(_wanted_sets(width), "set_id long, shingles array<long>"))
    roots = _link(sets, work, percent)

    nodes = nodes.join(roots.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "set_id"))
    lowest = nodes.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("low"))
    return nodes.join(lowest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("low")).alias("component_id")
    )
