"""Star-schema export to a relational warehouse over JDBC.

Rows are appended by column name from parallel tasks in batches (``numPartitions``
writers, ``batchsize`` rows per round trip); read-backs use the ``query`` option
so that counting happens inside the database, or a partitioned ``dbtable`` read
on a numeric key for large tables. The target tables are declared with
``star_schema_ddl`` before the first load.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fundlake.schemas import LENGTH_LIMITS, TABLES

_SQL_TYPES = {"bigint": "BIGINT", "int": "INT", "date": "DATE", "boolean": "BOOLEAN"}


def star_schema_ddl() -> list[str]:
    """``CREATE TABLE`` statements for the three warehouse tables, in portable SQL types."""
    out = []
    for table, schema in TABLES.items():
        cols = []
        for f in schema.fields:
            t = f.dataType.simpleString()
            if t == "string":
                n = LENGTH_LIMITS.get(table, {}).get(f.name, 255)
                sql = f"VARCHAR({n})"
            elif t.startswith("decimal"):
                sql = t.upper()
            else:
                sql = _SQL_TYPES[t]
            cols.append(f"{f.name} {sql}{'' if f.nullable else ' NOT NULL'}")
        out.append(f"CREATE TABLE {table} ({', '.join(cols)})")
    return out


def append_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                 writers: int = 8, batch_rows: int = 10_000) -> int:
    """Append ``df`` to ``table`` by column name from ``writers`` parallel tasks; returns rows written."""
    rows = df.count()
    opts = {"batchsize": str(batch_rows), "numPartitions": str(writers), **(properties or {})}
    df.repartition(writers).write.format("jdbc").option("url", url).option("dbtable", table).options(**opts).mode("append").save()
    return rows


def read_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """A query result computed by the database (e.g. a count), read over JDBC."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**(properties or {})).load()


def read_partitioned(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                     readers: int = 8, properties: Mapping[str, str] | None = None) -> DataFrame:
    """A large table read by ``readers`` tasks, each taking one range of a numeric key."""
    return (
        spark.read.format("jdbc").option("url", url).option("dbtable", table)
        .option("partitionColumn", key).option("lowerBound", lower).option("upperBound", upper)
        .option("numPartitions", readers).options(**(properties or {})).load()
    )


def export_star_schema(spark: SparkSession, dim: DataFrame, fact: DataFrame, url: str,
                       properties: Mapping[str, str] | None = None) -> DataFrame:
    """Append the fund dimension and the facts, then read back rows and distinct funds per table."""
    out = []
    for table, df in (("dim_fund", dim), ("fact_informe_diario", fact)):
        written = append_table(df, url, table, properties)
        r = read_query(spark, url, f"SELECT COUNT(*) AS n, COUNT(DISTINCT cnpj_fundo) AS f FROM {table}", properties).first()
        out.append((table, written, int(r[0]), int(r[1])))
    return spark.createDataFrame(out, "table_name string, rows_written bigint, rows_read bigint, funds_read bigint")
