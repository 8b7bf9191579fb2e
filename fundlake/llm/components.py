"""Connected components of an edge table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fundlake.llm.staging import WorkTables


def connected_components(edges: DataFrame, work: WorkTables, name: str = "components") -> DataFrame:
    """The smallest node that each node of ``edges(a, b)`` can reach, as ``(node, root)``.

    Each round links the larger neighbours of a node, and then the smaller ones, to the
    smallest node known around it, until only stars are left. That takes about log(n)
    rounds for n nodes. A node with many neighbours is aggregated and never collected.
    Each round is written to a work table. Edges with a null end, or from a node to
    itself, are ignored; nodes that have no other edge are not returned.
    """
    ends = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = work.write(f"{name}-0", ends.distinct())
    step, before = 0, None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        stars = large.join(smallest, "a")
        small = stars.select("a", "low").union(stars.where("b <> low").select("b", "low")).toDF("a", "b").distinct()
        step += 1
        pairs = work.write(f"{name}-{step}", small)
        work.drop(f"{name}-{step - 1}")
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long")), F.sum(F.hash("b", "a").cast("long"))).first()
        if state == before:
            break
        before = state
    centres = pairs.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(centres)
