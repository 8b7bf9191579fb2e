"""Land CSV files from any Hadoop folder as a raw line table.

Files are read as lines of bytes, which keeps their encoding and lets Spark split a large
file over many tasks. Each split numbers its own lines. A small table with the number of
lines of each split, summed up along the file, then gives every line its place in the file.
The result has the raw zone's layout: ``file_name, line_no, line, landed_at`` (the file's
modification time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def matching_files(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Paths of the files directly below ``folder`` whose names match ``glob``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{glob}")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(str(f.getPath()) for f in found if f.isFile())


def land_csv_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame | None:
    """Every file of ``folder`` that matches ``glob`` as raw lines; None if there is none.

    A line ends at a line feed. An empty file has no lines.
    """
    if not matching_files(spark, folder, glob):
        return None
    # the folder is listed by Spark, so that many files need no long list of paths
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", glob).text(folder).select(
        F.col("value").cast("binary").alias("line"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.monotonically_increasing_id().alias("id"),
    )
    splits = lines.groupBy("file_name", "split").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("file_name", "split", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("id") - F.col("first") + 1
    return lines.join(before, ["file_name", "split"]).select("file_name", number.alias("line_no"), "line", "landed_at")
