"""Parquet tables of the raw zone and the warehouse, read by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("registry_lines", "report_lines", "archive_files")
WAREHOUSE_TABLES = ("fund_versions", "fund_daily")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, uri: str) -> DataFrame:
    """Read a processed dataset from any Hadoop URI."""
    return spark.read.parquet(uri)
