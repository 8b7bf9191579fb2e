"""Warehouse jobs over the stored fund dimension and fact table.

``fund_versions`` plays ``dim_fund`` and ``fund_daily`` plays
``fact_informe_diario``. The dimension is bounded by the number of funds, so
joins against it broadcast after a row count; the fact table is never shuffled
for a dimension lookup.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from fundlake.functions.dates import month_key
from fundlake.functions.numbers import MEASURE_TYPE
from fundlake.operators import quality
from fundlake.operators.conform import lowercase_columns
from fundlake.operators.dedup import first_per_key, last_per_key
from fundlake.operators.warehouse import (
    DIM_FUND_ATTRIBUTES,
    assign_keys,
    build_dim_date,
    current_versions,
    fund_attributes,
    known_funds,
    max_key,
    registry_as_dimension,
    tracked_differ,
    unknown_funds,
)
from fundlake.schemas import FACT_CASTS, LENGTH_LIMITS, NOT_NULL, PRIMARY_KEYS, UNIQUE
from fundlake.session import broadcast_if_small


def orphan_facts(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Stored facts whose fund has no version at all; expired-only funds are not orphans."""
    return unknown_funds(fact.select("informe_id", "cnpj_fundo", "dt_comptc"), dim).select(
        "informe_id", "cnpj_fundo", "dt_comptc"
    )


def multiple_current_versions(dim: DataFrame) -> DataFrame:
    """Funds whose number of current versions is not exactly one."""
    g = dim.groupBy("cnpj_fundo").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_current")).alias("current_rows"),
        F.max(F.when(F.col("is_current"), F.col("fund_sk"))).alias("latest_sk"),
    )
    return g.where(F.col("current_rows") != 1).select(
        "cnpj_fundo", F.col("versions").cast("long"), F.col("current_rows").cast("long"), F.col("latest_sk").cast("long")
    )


def point_in_time_fund_join(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every fact with the version valid on its date (greatest key), null when none is.

    The dimension is broadcast after a count; the range condition is checked inside
    the hash join; the few facts matching several versions are resolved by one
    aggregation on the unique fact id.
    """
    v = dim.select(
        F.col("cnpj_fundo").alias("v_cnpj"), "fund_sk", "denom_social", "valid_from", "valid_to"
    )
    cond = (
        (F.col("cnpj_fundo") == F.col("v_cnpj"))
        & (F.col("valid_from") <= F.col("dt_comptc"))
        & (F.col("valid_to").isNull() | (F.col("dt_comptc") <= F.col("valid_to")))
    )
    facts = fact.select("informe_id", "cnpj_fundo", "dt_comptc")
    joined = facts.join(broadcast_if_small(v, v.count()), cond, "left")
    best = joined.groupBy("informe_id", "cnpj_fundo", "dt_comptc").agg(
        F.max(F.when(F.col("fund_sk").isNotNull(), F.struct("fund_sk", "denom_social"))).alias("b")
    )
    return best.select("informe_id", "cnpj_fundo", "dt_comptc", F.col("b.fund_sk").alias("fund_sk"), F.col("b.denom_social").alias("denom_social"))


def history_as_of(dim: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each fund's version that was valid on ``as_of``, as stored now; of several, the greatest key."""
    day = F.lit(str(as_of)).cast("date")
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day))
    return last_per_key(dim.where(valid), ["cnpj_fundo"], ["fund_sk"]).drop("_rank")


def check_constraints(spark: SparkSession, dim: DataFrame, fact: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Not-null, key, uniqueness and length violations of the stored star schema, zeros included."""
    tables = {"dim_fund": dim, "fact_informe_diario": fact}
    if dates is not None:
        tables["dim_date"] = dates
    return quality.check_constraints(spark, tables, NOT_NULL, PRIMARY_KEYS, LENGTH_LIMITS, UNIQUE)


def calendar_gaps(spark: SparkSession, fact: DataFrame, start="2024-01-01", end="2024-12-31") -> DataFrame:
    """Report dates of stored facts that the calendar ``[start, end]`` does not cover."""
    per_day = fact.groupBy("dt_comptc").agg(F.count(F.lit(1)).cast("long").alias("facts"))
    cal = build_dim_date(spark, start, end).select(F.col("full_date").alias("dt_comptc"))
    return per_day.join(F.broadcast(cal), "dt_comptc", "left_anti") if _days(start, end) <= 200_000 else per_day.join(cal, "dt_comptc", "left_anti")


def _days(start, end) -> int:
    s, e = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    return max((e - s).days + 1, 0)


def new_funds(registry: DataFrame, dim: DataFrame) -> DataFrame:
    """Cleaned registry funds whose id equals no stored version's id, in lower-case names."""
    return unknown_funds(lowercase_columns(registry), dim)


def known_fund_facts(daily: DataFrame, dim: DataFrame) -> DataFrame:
    """Processed daily rows whose fund has any stored version (semi join), lower-case names."""
    return known_funds(lowercase_columns(daily), dim)


def assign_surrogate_keys(new: DataFrame, dim: DataFrame, order: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Keys above the stored maximum for the new funds, in the order of their kept record."""
    return assign_keys(new, list(order), max_key(dim, "fund_sk"), "fund_sk")


def cast_to_warehouse(daily: DataFrame) -> DataFrame:
    """Processed daily values coerced to the fact table's types (ANSI: overflow fails)."""
    cols = []
    for c in daily.columns:
        name = c.lower()
        if name in FACT_CASTS:
            cols.append(FACT_CASTS[name](F.col(c)).alias(name))
        else:
            cols.append(F.col(c).alias(name))
    return daily.select(*cols)


def cast_overflow_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """Cleaned values whose rounded form does not fit its warehouse column type.

    ``sources`` maps a source name to cleaned daily rows (upper-case columns).
    """
    parts = []
    for source, df in sources.items():
        checks = []
        for c, fn in FACT_CASTS.items():
            up = c.upper()
            if up not in df.columns:
                continue
            fits = fn(F.col(up), safe=True).isNotNull() | F.col(up).isNull()
            checks.append(F.when(~fits, F.struct(F.lit(up).alias("column_name"), F.col(up).cast(MEASURE_TYPE).alias("value"))))
        bad = df.select(
            F.lit(source).alias("source"),
            F.col("CNPJ_FUNDO").alias("cnpj_fundo"),
            F.col("DT_COMPTC").alias("dt_comptc"),
            F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("b"),
        )
        parts.append(bad.select("source", "cnpj_fundo", "dt_comptc", "b.column_name", "b.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def registry_changes(registry: DataFrame, dim: DataFrame) -> DataFrame:
    """How the cleaned registry differs from the stored dimension, column by column."""
    reg = registry_as_dimension(registry).select("cnpj_fundo", *DIM_FUND_ATTRIBUTES)
    latest = fund_attributes(dim).select("cnpj_fundo", *[F.col(c).alias(f"s_{c}") for c in DIM_FUND_ATTRIBUTES])
    stored_ids = dim.select("cnpj_fundo").distinct().withColumn("stored", F.lit(True))
    r = reg.select("cnpj_fundo", *[F.col(c).alias(f"n_{c}") for c in DIM_FUND_ATTRIBUTES]).withColumn("in_reg", F.lit(True))
    both = r.join(latest.withColumn("has_current", F.lit(True)), "cnpj_fundo", "full").join(stored_ids, "cnpj_fundo", "left")
    change = (
        F.when(F.col("in_reg") & F.col("stored").isNull(), F.lit("new"))
        .when(F.col("in_reg") & F.col("has_current").isNull(), F.lit("reopened"))
        .when(F.col("in_reg").isNull() & F.col("has_current"), F.lit("gone"))
    )
    whole = both.where(change.isNotNull()).select(
        "cnpj_fundo", change.alias("change"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("stored_value"),
        F.lit(None).cast("string").alias("new_value"),
    )
    diffs = F.array(*[
        F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"n_{c}")),
               F.struct(F.lit(c).alias("column_name"), F.col(f"s_{c}").alias("stored_value"), F.col(f"n_{c}").alias("new_value")))
        for c in DIM_FUND_ATTRIBUTES
    ])
    changed = both.where(F.col("in_reg") & F.col("has_current")).select(
        "cnpj_fundo", F.explode(F.filter(diffs, lambda x: x.isNotNull())).alias("d")
    ).select("cnpj_fundo", F.lit("changed").alias("change"), "d.column_name", "d.stored_value", "d.new_value")
    return whole.unionByName(changed)


def scd2_apply(registry_tagged: DataFrame, dim: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The dimension after applying the registry as type-2 versions on ``as_of``.

    Changed funds have all current rows closed (``valid_to`` = as_of - 1, not current)
    and get a new current row; so do reopened and new funds. Other rows stay.
    ``registry_tagged`` carries the kept record's ``file_name, line_no`` for key order.
    """
    as_of_c = F.lit(str(as_of)).cast("date")
    reg = registry_as_dimension(registry_tagged)
    latest = fund_attributes(dim).select(
        "cnpj_fundo", F.lit(True).alias("has_latest"), *[F.col(c).alias(f"s_{c}") for c in DIM_FUND_ATTRIBUTES]
    )
    r = reg.select("cnpj_fundo", "file_name", "line_no", *[F.col(c).alias(f"n_{c}") for c in DIM_FUND_ATTRIBUTES])
    joined = r.join(broadcast_if_small(latest, latest.count()), "cnpj_fundo", "left")
    differs = F.col("has_latest") & tracked_differ("s_", "n_")
    # a version opens for new and reopened funds (no current row) and for changed ones
    opens = joined.where(F.col("has_latest").isNull() | differs)
    opening = opens.select("cnpj_fundo", "file_name", "line_no", *[F.col(f"n_{c}").alias(c) for c in DIM_FUND_ATTRIBUTES])
    closing_ids = joined.where(differs).select("cnpj_fundo").withColumn("_close", F.lit(True))
    closed = dim.join(closing_ids, "cnpj_fundo", "left").select(
        *[
            (F.when(F.col("_close") & F.col("is_current"), F.date_sub(as_of_c, 1)).otherwise(F.col("valid_to")).alias("valid_to")
             if c == "valid_to" else
             F.when(F.col("_close") & F.col("is_current"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current")
             if c == "is_current" else F.col(c))
            for c in dim.columns
        ]
    )
    keyed = assign_keys(opening, ["file_name", "line_no"], max_key(dim, "fund_sk"), "fund_sk")
    new_rows = keyed.select(
        "fund_sk", "cnpj_fundo", *DIM_FUND_ATTRIBUTES,
        as_of_c.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
    )
    return closed.select(*new_rows.columns).unionByName(new_rows)


def layout_fact_frame(fact: DataFrame) -> DataFrame:
    """The fact table with ``month`` (yyyyMM), range-partitioned and sorted for writing.

    Range partitioning on (month, fund) splits large months over several tasks, so no
    month lands in a single task; each file is sorted by fund then date.
    """
    return (
        fact.withColumn("month", month_key(F.col("dt_comptc")))
        .repartitionByRange("month", "cnpj_fundo")
        .sortWithinPartitions("month", "cnpj_fundo", "dt_comptc")
    )


def dedup_facts(fact: DataFrame) -> DataFrame:
    """One fact per fund and day: the smallest surrogate id wins; rows unchanged."""
    return first_per_key(fact, ["cnpj_fundo", "dt_comptc"], ["informe_id"])


def reconcile(fact: DataFrame, daily: DataFrame) -> DataFrame:
    """Measures that differ between stored facts and processed rows for fund-days in both.

    Stored fund-days with several rows use the smallest surrogate id; processed values
    are cast to the warehouse types first; values are compared and shown as text.
    """
    stored = dedup_facts(fact).select("cnpj_fundo", "dt_comptc", *[F.col(c).alias(f"s_{c}") for c in FACT_CASTS])
    proc = daily.select(
        F.col("CNPJ_FUNDO").alias("cnpj_fundo"),
        F.col("DT_COMPTC").alias("dt_comptc"),
        *[fn(F.col(c.upper()), safe=True).alias(f"p_{c}") for c, fn in FACT_CASTS.items()],
    )
    both = stored.join(proc, ["cnpj_fundo", "dt_comptc"], "inner")
    diffs = F.array(*[
        F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"p_{c}")),
               F.struct(F.lit(c).alias("column_name"), F.col(f"s_{c}").cast("string").alias("stored_value"),
                        F.col(f"p_{c}").cast("string").alias("processed_value")))
        for c in FACT_CASTS
    ])
    return both.select("cnpj_fundo", "dt_comptc", F.explode(F.filter(diffs, lambda x: x.isNotNull())).alias("d")).select(
        "cnpj_fundo", "dt_comptc", "d.column_name", "d.stored_value", "d.processed_value"
    )
