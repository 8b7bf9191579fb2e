"""Nearest neighbours by cosine, over randomly rotated one-bit codes.

Vectors are scaled to unit length and rotated at random, and one bit per dimension is
kept, with a scalar that corrects the inner products estimated from the bits. Short
vectors are rotated several times, and the estimates averaged. Their error has a bound
that depends on the scalars. Only vectors whose upper bound
reaches the k-th best lower bound are looked up and ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from fundlake.llm.staging import WorkTables

CODES = "vec_id long, dim int, code binary, scales array<float>"
CODE_BITS = 512
BOUNDS = "query_id long, vec_id long, low float, high float"


def rotations(dim: int) -> list[np.ndarray]:
    """Random orthogonal matrices, the same on every executor, for ``CODE_BITS`` bits or more."""
    draw = np.random.default_rng(dim)
    pairs = (np.linalg.qr(draw.standard_normal((dim, dim))) for _ in range(-(-CODE_BITS // dim)))
    return [q * np.sign(np.diag(r)) for q, r in pairs]


def _rotated(vectors: list[np.ndarray]) -> np.ndarray:
    """Unit vectors under each rotation: (vectors, rotations, dimensions)."""
    units = np.stack(vectors).astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    return np.stack([units @ r for r in rotations(units.shape[1])], axis=1)


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [v.values.to_numpy() for v in batch.column("embedding")]
        dims = np.array([len(v) for v in vectors])
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            units = _rotated([vectors[i] for i in rows])
            codes = np.packbits(units.reshape(len(rows), -1) > 0, axis=1)
            scales = (np.abs(units).sum(axis=2) / np.sqrt(dim)).astype(np.float32)
            yield pa.record_batch(
                [batch.column("vec_id").take(pa.array(rows)), pa.array(np.full(len(rows), dim, np.int32)), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(list(scales), pa.list_(pa.float32()))],
                names=["vec_id", "dim", "code", "scales"],
            )


def _bounds(k: int, confidence: float):
    """Of one block of queries and one of codes, the pairs that may be among the k nearest."""

    def run(queries: pa.Table, codes: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(codes):
            dim, ids = codes.column("dim")[0].as_py(), codes.column("vec_id").to_numpy()
            targets = _rotated([v.values.to_numpy() for v in queries.column("embedding")]).astype(np.float32)
            scales = np.stack([v.values.to_numpy() for v in codes.column("scales")])
            times = scales.shape[1]
            bits = np.unpackbits(np.frombuffer(b"".join(codes.column("code").to_pylist()), np.uint8).reshape(len(codes), -1), axis=1, count=times * dim)
            signs = (bits.astype(np.float32) * 2 - 1).reshape(len(codes), times, dim) / (scales * np.float32(np.sqrt(dim) * times))[:, :, None]
            estimates = signs.reshape(len(codes), -1) @ targets.reshape(len(targets), -1).T
            error = confidence * np.sqrt((np.maximum(1 - scales**2, 0) / scales**2).mean(axis=1) / (max(dim - 1, 1) * times)) + 1e-6
            for query_id, estimate in zip(queries.column("query_id").to_pylist(), estimates.T):
                low = np.where(ids == query_id, -np.inf, estimate - error)
                least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                keep = np.flatnonzero((estimate + error >= least) & (ids != query_id))
                found.append(pa.table([np.full(len(keep), query_id), ids[keep], low[keep].astype(np.float32), (estimate + error)[keep].astype(np.float32)], names=["query_id", "vec_id", "low", "high"]))
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("low", pa.float32()), ("high", pa.float32())])
        return pa.concat_tables(found).cast(schema) if found else schema.empty_table()

    return run


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = ((x.values.to_numpy().astype(np.float64), y.values.to_numpy().astype(np.float64)) for x, y in zip(batch.column("x"), batch.column("y")))
        scores = [float(x @ y / np.sqrt((x @ x) * (y @ y))) for x, y in pairs]
        yield pa.record_batch([batch.column("query_id"), batch.column("vec_id"), pa.array(scores, pa.float64())], names=["query_id", "vec_id", "score"])


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that have a direction; one row per ``vec_id``, the least vector where several differ."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(values, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & finite & some).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, confidence: float = 1.9, rows_per_block: int = 1 << 14, queries_per_block: int = 1 << 10) -> DataFrame:
    """The ``k`` vectors nearest to each query by cosine: ``query_id, rank, vec_id, score``.

    ``vectors(vec_id, embedding)`` are searched for each row of ``queries`` of the same
    form. A vector is not its own neighbour. Equal scores go by the smaller ``vec_id``.
    Vectors that are null, zero, or hold a null or non-finite value take no part, nor do
    vectors of another length than the query. Rows that repeat a ``vec_id`` count once.
    Other columns are ignored.

    ``confidence`` is the width of the error bound in standard deviations. Every query is
    compared with all codes, in blocks of bounded size.
    """
    spark = vectors.sparkSession
    work = WorkTables(spark, "nearest")
    vectors = work.write("vectors", usable(vectors))
    queries = work.write("queries", usable(queries))
    # Of equal vectors, only the first k and the query itself can be among a query's k nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    codes = work.write("codes", distinct.select("vec_id", "embedding").mapInArrow(_encoded, CODES))
    row_blocks, query_blocks = (max(1, -(-df.count() // size)) for df, size in ((codes, rows_per_block), (queries, queries_per_block)))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select(F.col("vec_id").alias("query_id"), "embedding", F.size("embedding").alias("dim"), F.pmod(F.hash("vec_id"), F.lit(query_blocks)).alias("q"), each(row_blocks).alias("r"))
    right = codes.select("*", F.pmod(F.hash("vec_id"), F.lit(row_blocks)).alias("r"), each(query_blocks).alias("q"))
    blocks = left.groupBy("dim", "q", "r").cogroup(right.groupBy("dim", "q", "r"))
    bounds = work.write("bounds", blocks.applyInArrow(_bounds(k, confidence), BOUNDS))

    best = Window.partitionBy("query_id").orderBy(F.col("low").desc(), "vec_id")
    least = bounds.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).groupBy("query_id").agg(F.min("low").alias("least"), F.count(F.lit(1)).alias("n"))
    chosen = bounds.join(least, "query_id").where((F.col("high") >= F.col("least")) | (F.col("n") < k)).select("query_id", "vec_id")
    sides = chosen.join(queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("x")), "query_id").join(vectors.select("vec_id", F.col("embedding").alias("y")), "vec_id")
    exact = sides.select("query_id", "vec_id", "x", "y").mapInArrow(_cosines, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return exact.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
