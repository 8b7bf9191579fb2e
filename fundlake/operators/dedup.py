"""First-row-wins de-duplication that stays cheap on hot keys.

The winner of each key is the row numbered 1 in the key's order. Spark plans this
filter as a group limit on both sides of the shuffle: each task keeps only its
best row per key before sending, so a key holding a large share of all rows
ships one row per task, not all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _best(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], descending: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` values, all columns kept.

    ``order`` must make rows unique within a key (e.g. file name and line number);
    ``descending`` takes the greatest instead. Helper columns named ``_*`` are dropped.
    """
    best = _best(df, keys, [F.col(c).desc() if descending else F.col(c).asc() for c in order])
    return best.drop(*[c for c in order if c.startswith("_")])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values."""
    return _best(df, keys, [F.col(c).desc() for c in order])


def losers(df: DataFrame, winners: DataFrame, row_id: Sequence[str]) -> DataFrame:
    """Rows of ``df`` that are not winners, matched on a unique row id (no hot keys)."""
    return df.join(winners.select(*row_id), list(row_id), "left_anti")
