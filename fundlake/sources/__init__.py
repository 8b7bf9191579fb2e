"""Readers: raw CSV lines to records, ZIP archives, Parquet tables and JDBC."""
