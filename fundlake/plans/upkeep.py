"""Changes to stored warehouse tables: restated facts, a longer calendar, replayed registries.

Each change is worked out and checked first and then becomes current in one step, so that
a failure or a stop leaves the table as it was. Running a job again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from fundlake.functions.dates import month_key
from fundlake.operators import quality
from fundlake.operators.warehouse import build_dim_date
from fundlake.plans import cleaning
from fundlake.plans.pipelines import LoadRejected, latest_landed
from fundlake.plans.warehouse import layout_fact_frame, scd2_apply
from fundlake.schemas import DIM_DATE, FACT_CASTS, LENGTH_LIMITS, NOT_NULL, PRIMARY_KEYS, UNIQUE
from fundlake.session import new_work_dir
from fundlake.sinks.parquet import append, by_month, current_version, dataset_exists, read_dataset, replace_dataset, replace_months, stage
from fundlake.sources.raw_zone import REPORT_MEASURES, RawFiles


def restated_rows(facts: DataFrame, reported: DataFrame) -> DataFrame:
    """``facts`` with the values of ``reported`` for the same fund and day, and two flags.

    A null reported value leaves the stored one. Net flow follows from the new flows.
    ``changed`` tells whether any value differs from the stored one, and ``misfit`` whether
    one does not fit its column. All fact rows stay, repeated ones too.
    """
    new = reported.select(
        F.col("CNPJ_FUNDO").alias("cnpj_fundo"), F.col("DT_COMPTC").alias("dt_comptc"), F.lit(True).alias("found"),
        *[F.col(m).alias(f"new_{m.lower()}") for m in REPORT_MEASURES],
    )
    joined = facts.join(new, ["cnpj_fundo", "dt_comptc"], "left")
    measures = [m.lower() for m in REPORT_MEASURES]
    fitted = {m: FACT_CASTS[m](F.col(f"new_{m}"), safe=True) for m in measures}
    misfit = F.greatest(*[F.col(f"new_{m}").isNotNull() & fitted[m].isNull() for m in measures])
    values = joined.withColumn("misfit", misfit).withColumns({f"new_{m}": F.coalesce(fitted[m], F.col(m)) for m in measures})
    flow = F.col("new_captc_dia") - F.col("new_resg_dia")
    net = F.when(F.col("found"), flow.try_cast("decimal(18,2)")).otherwise(F.col("capt_liquida_dia"))
    values = values.withColumn("misfit", F.col("misfit") | (F.col("found").isNotNull() & flow.isNotNull() & net.isNull()))
    values = values.withColumn("new_capt_liquida_dia", net)
    measures.append("capt_liquida_dia")
    changed = F.greatest(*[~F.col(f"new_{m}").eqNullSafe(F.col(m)) for m in measures])
    return values.select(*[F.col(f"new_{c}").alias(c) if c in measures else F.col(c) for c in facts.columns], changed.alias("changed"), "misfit")


def restate_stored_facts(spark: SparkSession, path: str, report: RawFiles) -> list[int]:
    """Carries the latest reported values into the fact dataset at ``path``; returns the months rewritten.

    Per fund and day the latest-landed file's record counts. Rows are neither added nor
    removed. Raises ``LoadRejected`` and changes nothing if a value does not fit its
    column. Only months in which a value changes are written; the first run also lays the
    facts out by month.
    """
    cleaning.check_required_columns(report=report)
    reported = stage(latest_landed(cleaning.reported_values(report)), new_work_dir(spark, "restate"), "reported")
    month = month_key(F.col("dt_comptc")).alias("month")
    found = restated_rows(read_dataset(spark, path), reported).where("changed OR misfit").groupBy(month).agg(
        F.count_if("misfit").alias("misfits"), F.max(F.when(F.col("misfit"), F.concat_ws(" on ", "cnpj_fundo", "dt_comptc"))).alias("example")
    ).collect()
    for r in found:
        if r.misfits:
            raise LoadRejected(f"{r.misfits} reported values of {r.month} do not fit their columns, such as those of fund {r.example}")
    months = sorted(r.month for r in found)
    if months:
        stored = read_dataset(spark, path, months if by_month(spark, path) else None)
        replace_months(layout_fact_frame(restated_rows(stored, reported).drop("changed", "misfit")), path, months)
    return months


def extend_calendar(spark: SparkSession, path: str, facts: DataFrame, start: str = "2024-01-01", end: str = "2024-12-31") -> int:
    """Adds the days that the calendar at ``path`` lacks; returns their number.

    It then runs from ``start``, or the first report date if earlier, to ``end``, or the
    last one if later. A missing calendar is started. Raises ``LoadRejected`` and writes
    nothing if the resulting calendar, old rows included, breaks a rule.
    """
    first, last = facts.agg(F.min("dt_comptc"), F.max("dt_comptc")).first()
    begin, finish = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = build_dim_date(spark, min(begin, first or begin), max(finish, last or finish))
    stored = read_dataset(spark, path) if dataset_exists(spark, path) else spark.createDataFrame([], DIM_DATE)
    missing = days.join(stored.select("full_date"), "full_date", "left_anti").select(*DIM_DATE.fieldNames())
    broken = quality.check_constraints(
        spark, {"dim_date": stored.unionByName(missing)}, NOT_NULL, PRIMARY_KEYS, LENGTH_LIMITS, UNIQUE
    ).where("violations > 0").collect()
    if broken:
        raise LoadRejected("calendar rules fail: " + ", ".join(f"{r.column_name} {r.rule}: {r.violations}" for r in broken))
    added = missing.count()
    if added:
        append(missing, path)
    return added


def replay_registry_snapshots(spark: SparkSession, path: str, lines: DataFrame) -> list[str]:
    """Carries the fund dimension at ``path`` through registry snapshots; returns the dates applied now.

    Registry files that landed on one date are a snapshot. Each is cleaned on its own and
    applied to what its predecessor left, in the order of dates. The dimension records the
    dates together with the rows, so a run that stops goes on after the last whole
    snapshot, and none is applied twice.
    """
    version = current_version(spark, path)
    known = set(version.applied if version else ())
    landed = F.to_date("landed_at")
    dates = sorted(str(r.day) for r in lines.select(landed.alias("day")).distinct().collect())
    new = [day for day in dates if f"registry {day}" not in known]
    for day in new:
        snapshot = cleaning.clean_registry_tagged(RawFiles(lines.where(landed == F.lit(day).cast("date"))))
        replace_dataset(scd2_apply(snapshot, read_dataset(spark, path), day), path, applied=f"registry {day}")
    return new
