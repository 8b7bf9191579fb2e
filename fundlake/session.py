"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

# A side is broadcast only when it is known to hold at most this many rows.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its counted size is within ``max_rows``.

    Beyond the bound the side is left to a shuffled join, which adaptive
    execution may still turn into a broadcast from runtime statistics.
    """
    return F.broadcast(df) if rows <= max_rows else df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Work tables and streaming checkpoints live under it, so they survive the loss
    of any executor. When the session names none, the folder ``_checkpoints``
    below the session's table warehouse (``spark.sql.warehouse.dir``, shared by
    the cluster's tables) is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the configured root when it is not yet set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
