"""fundlake: investment-fund ETL and analytics as Spark DataFrame jobs.

The package turns the regulator's raw fund registry and daily-report files
(landed as lines of bytes, or inside ZIP archives) into cleaned, typed,
de-duplicated datasets, loads them into a star schema stored as Parquet
tables, and computes fund analytics (daily returns, moving averages of net
flow, drawdowns, monthly summaries) over the stored facts.

Layout:

* ``functions``  -- ``Column -> Column`` building blocks (ids, dates, numbers).
* ``sources``    -- readers: raw lines to CSV records, ZIP archives, tables, JDBC.
* ``sinks``      -- writers: Parquet replacement, fact layout, publishing, JDBC.
* ``operators``  -- ``DataFrame -> DataFrame`` steps (conforming, de-duplication,
  quality gates, windows, warehouse joins and keys).
* ``plans``      -- the jobs composed from them; ``plans.jobs`` holds one
  ``(spark, tables_dir)`` function per job.
* ``streaming``  -- incremental ingestion with Structured Streaming.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
