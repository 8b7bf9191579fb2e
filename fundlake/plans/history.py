"""Every value reported for a fund and day, with the time from which and until which it was known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fundlake.functions.dates import month_key
from fundlake.operators.dedup import first_per_key
from fundlake.plans import cleaning
from fundlake.plans.pipelines import LoadRejected
from fundlake.session import new_work_dir
from fundlake.sinks.parquet import current_version, read_dataset, replace_months, stage
from fundlake.sources.raw_zone import RawFiles

KEY = ["CNPJ_FUNDO", "DT_COMPTC"]
COLUMNS = [*cleaning.DAILY_COLUMNS, "FILE_NAME", "KNOWN_FROM", "KNOWN_TO"]


def reported_versions(report: RawFiles) -> DataFrame:
    """One row per fund, day and landing time, cleaned; of files that landed together the greatest name counts."""
    rows = cleaning.keyed_report_rows(report).withColumn("_neg_line", -F.col("line_no"))
    first = first_per_key(rows, [*KEY, "landed_at"], ["file_name", "_neg_line"], descending=True)
    # members of one name are told apart by their archive's name, which is no part of the file's
    name = F.regexp_replace("file_name", r"@[^@/]*\.zip$", "").alias("FILE_NAME")
    return cleaning.with_measures(first).select(*cleaning.DAILY_COLUMNS, name, F.col("landed_at").alias("KNOWN_FROM"))


def chain_versions(rows: DataFrame) -> DataFrame:
    """``rows`` that change a measure of their fund and day, each known until the next one.

    A value that changes and changes back makes three versions. A fund and day has at most
    one row per landing time, so its versions are few.
    """
    in_order = Window.partitionBy(*KEY).orderBy("KNOWN_FROM")
    values = F.struct(*cleaning.DAILY_MEASURES)
    changed = rows.withColumn("same", F.lag(values).over(in_order).eqNullSafe(values)).where("NOT same")
    return changed.withColumn("KNOWN_TO", F.lead("KNOWN_FROM").over(in_order)).select(*COLUMNS)


def record_report_values(spark: SparkSession, path: str, lines: DataFrame) -> list[str]:
    """Takes the report files of ``lines`` that are new into the history at ``path``; returns their names.

    The history records the files together with its rows, so a stopped run changes nothing
    and no file counts twice. Only months that the new files report are written. Files must
    come in the order of landing: one that landed no later than a recorded one raises
    ``LoadRejected``, since repeated values in between are not kept.
    """
    version = current_version(spark, path)
    known = set(version.applied if version else ())
    landed = F.col("landed_at").cast("string")
    files = sorted(tuple(r) for r in lines.select(landed, "file_name").distinct().collect())
    new = [(at, name) for at, name in files if f"{at} {name}" not in known]
    if not new:
        return []
    if known:
        last = max(known)
        late = [name for at, name in new if f"{at} {name}" < last or last.startswith(f"{at} ")]
        if late:
            raise LoadRejected(f"{late[0]} landed before files that the history already holds")
    report = RawFiles(lines.where(landed >= new[0][0]))
    cleaning.check_required_columns(report=report)
    rows = stage(reported_versions(report), new_work_dir(spark, "report-values"), "versions")
    month = month_key(F.col("DT_COMPTC"))
    months = [r.month for r in rows.select(month.alias("month")).distinct().collect()]
    versions = chain_versions(rows)
    if version:
        stored = read_dataset(spark, path, months).select(*COLUMNS)
        still_open = stored.where("KNOWN_TO IS NULL").drop("KNOWN_TO")
        versions = stored.where("KNOWN_TO IS NOT NULL").unionByName(chain_versions(still_open.unionByName(rows)))
    replace_months(versions.withColumn("month", month), path, months, [f"{at} {name}" for at, name in new])
    return [name for _, name in new]


def known_at(history: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """The daily dataset as it was known at ``moment``, with the file that each row came from."""
    at = F.lit(str(moment)).cast(history.schema["KNOWN_FROM"].dataType)
    open_then = (F.col("KNOWN_FROM") <= at) & (F.col("KNOWN_TO").isNull() | (F.col("KNOWN_TO") > at))
    return history.where(open_then).select(*cleaning.DAILY_COLUMNS, "FILE_NAME")
