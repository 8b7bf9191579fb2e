"""Star-schema operators: versions, referential joins, keys, calendar and SCD type 2."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fundlake.functions.dates import date_key, date_parts
from fundlake.operators.conform import lowercase_columns
from fundlake.operators.dedup import last_per_key
from fundlake.session import broadcast_if_small, new_work_dir
from fundlake.sinks.parquet import stage

DIM_FUND_ATTRIBUTES = ["denom_social", "classe", "tp_fundo", "publico_alvo", "admin", "gestor", "sg_uf", "municipio"]


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a dimension-sized side, broadcast when its counted rows are within the bound."""
    return big.join(broadcast_if_small(small, small.count()), on, how)


def current_versions(dim: DataFrame) -> DataFrame:
    """Rows flagged current; ``valid_to`` plays no part and several per fund may stay."""
    return dim.where(F.col("is_current"))


def fund_attributes(dim: DataFrame) -> DataFrame:
    """Per fund, its current version with the greatest surrogate key."""
    return last_per_key(current_versions(dim), ["cnpj_fundo"], ["fund_sk"])


def known_funds(facts: DataFrame, dim: DataFrame, key: str = "cnpj_fundo") -> DataFrame:
    """Facts whose fund has any version, current or expired, each given once (semi join)."""
    ids = dim.select(F.col("cnpj_fundo").alias(key)).distinct()
    return facts.join(broadcast_if_small(ids, ids.count()), key, "left_semi")


def unknown_funds(facts: DataFrame, dim: DataFrame, key: str = "cnpj_fundo") -> DataFrame:
    """Rows whose fund has no version at all (anti join)."""
    ids = dim.select(F.col("cnpj_fundo").alias(key)).distinct()
    return facts.join(broadcast_if_small(ids, ids.count()), key, "left_anti")


def max_key(df: DataFrame, key: str) -> int:
    """The greatest stored key, 0 for an empty table."""
    v = df.agg(F.max(key)).first()[0]
    return int(v) if v is not None else 0


def assign_keys(rows: DataFrame, order: Sequence[str], base: int, key: str, work_dir: str | None = None) -> DataFrame:
    """Keys ``base+1, base+2, ...`` in ``order``, gap-free, without a single-task window.

    Rows are range-partitioned on ``order``, their only shuffle, and numbered as they are
    sorted within their partition; that numbering is written once (so a recomputation after a lost executor cannot pick
    other range bounds), each partition's offset is the running sum of the sizes of
    the partitions before it (one row per partition), and the key is base + offset +
    number.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # the lower 33 bits of this id count the rows of a partition from 0
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = ranged.withColumns({"_part": F.spark_partition_id(), "_rn": place + 1})
    numbered = stage(numbered, work_dir or new_work_dir(rows.sparkSession, "keys"), "numbered")
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    keyed = numbered.join(F.broadcast(offsets), "_part")
    return keyed.withColumn(key, (F.lit(base) + F.col("_off") + F.col("_rn")).cast("long")).drop("_part", "_rn", "_off")


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included; none if reversed."""
    s, e = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    days = spark.range(1).select(F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>")).alias("d"))
    return days.select(F.explode("d").alias("full_date"))


def build_dim_date(spark: SparkSession, start: str | dt.date = "2024-01-01", end: str | dt.date = "2024-12-31") -> DataFrame:
    """The calendar dimension: key yyyyMMdd, date, day, month, English month name, quarter, year."""
    d = date_spine(spark, start, end)
    parts = date_parts(F.col("full_date"))
    return d.select(date_key(F.col("full_date")).alias("date_id"), "full_date", *[v.alias(k) for k, v in parts.items()])


def registry_as_dimension(registry: DataFrame) -> DataFrame:
    """Cleaned registry columns in lower case, with the state placeholder read as 'ND'."""
    lower = lowercase_columns(registry)
    return lower.withColumn("sg_uf", F.when(F.col("sg_uf") == "NÃO INFORMADO", F.lit("ND")).otherwise(F.col("sg_uf")))


def tracked_differ(a: str, b: str, columns: Sequence[str] = DIM_FUND_ATTRIBUTES) -> Column:
    """True when any tracked column differs between prefixes ``a`` and ``b`` (null equals null)."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(f"{a}{c}").eqNullSafe(F.col(f"{b}{c}"))
    return cond
