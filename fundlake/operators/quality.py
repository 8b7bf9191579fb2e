"""Quality gates and constraint checks, each one aggregation over the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

REGISTRY_DATASET = "Cadastro Fundos"
DAILY_DATASET = "Informe Diário"

GATE_SCHEMA = "dataset string, records bigint, null_keys bigint, duplicate_keys bigint, passed boolean, first_failure string"


def gate(df: DataFrame, dataset: str, key: str | Column, check_duplicates: bool | None = None) -> DataFrame:
    """The quality gate as a one-row DataFrame.

    ``duplicate_keys`` is records minus distinct keys, a null counting as one key.
    The first failure of 'empty', 'null_keys' and 'duplicate_keys' (checked only for
    the registry dataset unless ``check_duplicates`` says otherwise) is reported.
    """
    k = F.col(key) if isinstance(key, str) else key
    if check_duplicates is None:
        check_duplicates = dataset == REGISTRY_DATASET
    counts = df.select(k.alias("k")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("k").isNull()).alias("null_keys"),
        (F.count_distinct("k") + F.max(F.col("k").isNull()).cast("long")).alias("distinct_keys"),
    )
    dup = F.col("records") - F.coalesce(F.col("distinct_keys"), F.lit(0))
    failure = (
        F.when(F.col("records") == 0, F.lit("empty"))
        .when(F.col("null_keys") > 0, F.lit("null_keys"))
        .when(F.lit(check_duplicates) & (dup > 0), F.lit("duplicate_keys"))
    )
    return counts.select(
        F.lit(dataset).alias("dataset"),
        F.col("records").cast("long"),
        F.col("null_keys").cast("long"),
        dup.cast("long").alias("duplicate_keys"),
        failure.isNull().alias("passed"),
        failure.alias("first_failure"),
    )


def check_constraints(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    not_null: Mapping[str, Sequence[str]],
    primary_keys: Mapping[str, str],
    max_lengths: Mapping[str, Mapping[str, int]],
    unique: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Violations per table, rule and column, zero counts included.

    'not_null' counts null cells; 'primary_key' counts rows whose key is null or shared
    with another row; 'unique' counts rows that share a value, nulls apart; 'max_length'
    counts values longer than the limit in characters. One aggregation checks the cell
    rules of a table, and one each key.
    """
    parts = []
    for table, df in tables.items():
        rows = []
        for c in not_null.get(table, ()):
            rows.append(F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"),
                                 F.count_if(F.col(c).isNull()).cast("long").alias("violations")))
        for c, n in max_lengths.get(table, {}).items():
            rows.append(F.struct(F.lit("max_length").alias("rule"), F.lit(c).alias("column_name"),
                                 F.count_if(F.length(F.col(c)) > n).cast("long").alias("violations")))
        cells = df.agg(F.array(*rows).alias("r")).select(F.lit(table).alias("table_name"), F.explode("r").alias("r"))
        parts.append(cells.select("table_name", "r.rule", "r.column_name", "r.violations"))
        keys = [("primary_key", primary_keys[table])] if table in primary_keys else []
        for rule, c in keys + [("unique", c) for c in (unique or {}).get(table, ())]:
            shared = (F.col("n") > 1) & F.col(c).isNotNull() if rule == "unique" else (F.col("n") > 1) | F.col(c).isNull()
            bad = df.groupBy(c).agg(F.count(F.lit(1)).alias("n")).agg(F.coalesce(F.sum(F.when(shared, F.col("n"))), F.lit(0)).cast("long").alias("violations"))
            parts.append(bad.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
