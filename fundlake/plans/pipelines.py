"""End-to-end jobs: process the raw zone, publish, load the star schema, backfill,
merge corrections and refresh the whole warehouse.

Each job returns a small status DataFrame (one row per dataset, table, month or
stage); the data itself moves only between Spark tasks and the file system.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from fundlake.functions.dates import month_key
from fundlake.operators.dedup import first_per_key
from fundlake.operators.quality import DAILY_DATASET, REGISTRY_DATASET, gate
from fundlake.operators.warehouse import assign_keys, build_dim_date, known_funds, max_key, registry_as_dimension, unknown_funds
from fundlake.plans import cleaning
from fundlake.plans.warehouse import cast_overflow_rows, cast_to_warehouse, check_constraints
from fundlake.schemas import DIM_DATE, DIM_FUND, FACT_INFORME
from fundlake.session import new_work_dir
from fundlake.sinks.parquet import adopt, append, append_staged, dataset_exists, exists, list_names, publish_staged, read_dataset, replace_dataset, stage, stage_version
from fundlake.sources.landing import land_csv_files
from fundlake.sources.raw_zone import RawFiles

log = logging.getLogger("fundlake")

REGISTRY_FILE = "cad_fi_processed.parquet"
DAILY_FILE = "inf_diario_processed.parquet"
DEFAULT_PREFIX = "processed/cvm"

PROCESS_SCHEMA = "dataset string, records_read bigint, rows_written bigint, passed boolean, first_failure string, error string"
LOAD_SCHEMA = "table_name string, rows_before bigint, rows_added bigint, rows_after bigint"


class LoadRejected(RuntimeError):
    """The load would break a warehouse rule; nothing was written."""


# ---------------------------------------------------------------------------
# Raw zone to processed datasets
# ---------------------------------------------------------------------------


def processed_daily_tagged(report: RawFiles) -> DataFrame:
    """One cleaned row per fund and day over all files, with its ``file_name, line_no, landed_at``.

    The smallest file name wins and, within that file, its first row, as in per-file
    cleaning; one shuffle does both.
    """
    cleaning.check_required_columns(report=report)
    rows = cleaning.keyed_report_rows(report)
    return cleaning.with_measures(first_per_key(rows, ["CNPJ_FUNDO", "DT_COMPTC"], ["file_name", "line_no"]))


def processed_daily(report: RawFiles) -> DataFrame:
    """The rows of ``processed_daily_tagged`` with the dataset's own columns."""
    return processed_daily_tagged(report).select(*cleaning.DAILY_COLUMNS)


def _gated_write(spark: SparkSession, cleaned: Callable[[], DataFrame], dataset: str, target: str, records_read: Callable[[], int]) -> tuple:
    read = None
    try:
        df = cleaned()
        read = records_read()
        staged = stage_version(df, target)
        g = gate(spark.read.parquet(staged), dataset, "CNPJ_FUNDO").first()
        if not g["passed"]:
            return (dataset, read, 0, False, g["first_failure"], None)
        publish_staged(spark, target, staged)
        return (dataset, read, g["records"], True, None, None)
    except Exception as exc:  # the status reports the failure; the other dataset still runs
        return (dataset, read, 0, False, None, f"{type(exc).__name__}: {exc}")


def process_raw_zone(spark: SparkSession, registry: RawFiles, report: RawFiles, processed_dir: str) -> DataFrame:
    """Clean, gate and publish the registry and the daily reports as processed Parquet.

    Each dataset is written, gated on what was written, and becomes current only when it
    passes; a failure of one does not stop the other.
    """
    out = processed_dir.rstrip("/")
    rows = [
        _gated_write(spark, lambda: cleaning.clean_fund_registry(registry), REGISTRY_DATASET, f"{out}/{REGISTRY_FILE}", lambda: registry.data().count()),
        _gated_write(spark, lambda: processed_daily(report), DAILY_DATASET, f"{out}/{DAILY_FILE}", lambda: report.data().count()),
    ]
    return spark.createDataFrame(rows, PROCESS_SCHEMA)


def process_csv_folder(spark: SparkSession, folder: str, processed_dir: str) -> DataFrame:
    """Clean, gate and publish the registry and report files of ``folder``, with counts per file.

    Files named ``cad_fi*.csv`` are registry files and ``inf_diario_fi_*.csv`` daily reports;
    all others, and subfolders, are passed over. A kind without files is logged as a
    warning and its dataset stays as it is. Returns ``file_name, dataset, records_read,
    rows_written``; the latter counts the dataset's rows that came from the file, and is 0
    where the dataset was not written.
    """
    work, out = new_work_dir(spark, "csv-folder"), processed_dir.rstrip("/")
    kinds = [
        (REGISTRY_DATASET, "cad_fi*.csv", REGISTRY_FILE, cleaning.clean_registry_tagged, cleaning.REGISTRY_COLUMNS),
        (DAILY_DATASET, "inf_diario_fi_*.csv", DAILY_FILE, processed_daily_tagged, cleaning.DAILY_COLUMNS),
    ]
    parts = []
    for dataset, glob, name, clean, columns in kinds:
        lines = land_csv_files(spark, folder, glob)
        if lines is None:
            log.warning("%s has no files named %s; the dataset %s stays as it is", folder, glob, dataset)
            continue
        files, kept = RawFiles(lines), []

        def cleaned() -> DataFrame:
            kept.append(stage(clean(files), work, name))
            return kept[0].select(*columns)

        status = _gated_write(spark, cleaned, dataset, f"{out}/{name}", lambda: files.data().count())
        if not status[3]:
            log.error("%s was not written: %s", dataset, status[5] or status[4])
        read = files.data().groupBy("file_name").agg(F.count(F.lit(1)).alias("records_read"))
        counts = files.headers().select("file_name").join(read, "file_name", "left")
        if status[3]:
            counts = counts.join(kept[0].groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_written")), "file_name", "left")
        else:
            counts = counts.withColumn("rows_written", F.lit(0).cast("long"))
        parts.append(counts.select("file_name", F.lit(dataset).alias("dataset"), "records_read", "rows_written").na.fill(0))
    if not parts:
        return spark.createDataFrame([], "file_name string, dataset string, records_read bigint, rows_written bigint")
    return reduce(DataFrame.unionByName, parts)


def publish_datasets(spark: SparkSession, processed_dir: str, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Copy every ``*.parquet`` dataset of ``processed_dir`` to ``root/prefix/name``.

    A copy is ok when its row count and an order-free fingerprint of its rows (sum of
    row hashes) equal the source's; a failed copy does not stop the others.
    """
    if not exists(spark, processed_dir):
        raise FileNotFoundError(f"processed folder {processed_dir} does not exist")
    clean_prefix = prefix.strip("/")
    rows = []
    for name in list_names(spark, processed_dir):
        if not name.endswith(".parquet"):
            continue
        target = f"{clean_prefix}/{name}"
        try:
            if not dataset_exists(spark, f"{processed_dir.rstrip('/')}/{name}"):
                continue
            src = read_dataset(spark, f"{processed_dir.rstrip('/')}/{name}")
            dst_path = f"{root.rstrip('/')}/{target}"
            replace_dataset(src, dst_path)
            dst = read_dataset(spark, dst_path)
            a, b = _fingerprint(src), _fingerprint(dst)
            rows.append((name, target, int(b[0]), a == b))
        except Exception:  # reported as a failed copy
            rows.append((name, target, None, False))
    return spark.createDataFrame(rows, "dataset string, target string, rows bigint, ok boolean")


def _fingerprint(df: DataFrame) -> tuple:
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    r = df.agg(F.count(F.lit(1)), F.sum(h)).first()
    return (r[0], r[1])


# ---------------------------------------------------------------------------
# Star schema
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class Warehouse:
    """The star schema stored as Parquet tables below ``root``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        schema = {"dim_fund": DIM_FUND, "dim_date": DIM_DATE, "fact_informe_diario": FACT_INFORME}[table]
        if dataset_exists(spark, self.path(table)):
            return read_dataset(spark, self.path(table))
        return spark.createDataFrame([], schema)

    def has_table(self, spark: SparkSession, table: str) -> bool:
        return dataset_exists(spark, self.path(table))


def seed_warehouse(spark: SparkSession, wh: Warehouse, fund_versions: DataFrame, fund_daily: DataFrame) -> None:
    """Write stored dimension and fact tables into the warehouse (replacing them)."""
    replace_dataset(fund_versions, wh.path("dim_fund"))
    replace_dataset(fund_daily, wh.path("fact_informe_diario"))


def open_warehouse(spark: SparkSession, root: str, fund_versions: str, fund_daily: str | None = None) -> Warehouse:
    """A warehouse at ``root`` that starts from tables stored elsewhere, without copying them.

    Loads add their own files below ``root``; the stored tables never change.
    """
    wh = Warehouse(root)
    adopt(spark, fund_versions, wh.path("dim_fund"))
    if fund_daily:
        adopt(spark, fund_daily, wh.path("fact_informe_diario"))
    return wh


def _dimension_rows(registry_tagged: DataFrame, dim: DataFrame, as_of) -> DataFrame:
    reg = registry_as_dimension(registry_tagged)
    new = unknown_funds(reg, dim)
    keyed = assign_keys(new, ["file_name", "line_no"], max_key(dim, "fund_sk"), "fund_sk")
    return keyed.select(
        "fund_sk", "cnpj_fundo", "denom_social", "classe", "tp_fundo", "publico_alvo", "admin", "gestor",
        "sg_uf", "municipio",
        F.lit(str(as_of)).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def _fact_rows(daily: DataFrame, dim_after: DataFrame, fact: DataFrame) -> DataFrame:
    """Processed rows of known funds whose fund-day is not stored yet (stored rows win).

    Stored keys are read only for the incoming date range, a filter that reaches the
    fact scan (and prunes month partitions when the table is laid out by month).
    """
    known = known_funds(daily, dim_after.select("cnpj_fundo"), key="CNPJ_FUNDO")
    lo, hi = daily.agg(F.min("DT_COMPTC"), F.max("DT_COMPTC")).first()
    if lo is None:
        return known
    stored = fact.where(F.col("dt_comptc").between(lo, hi)).select(
        F.col("cnpj_fundo").alias("CNPJ_FUNDO"), F.col("dt_comptc").alias("DT_COMPTC")
    )
    return known.join(stored, ["CNPJ_FUNDO", "DT_COMPTC"], "left_anti")


def load_star_schema(
    spark: SparkSession,
    registry_tagged: DataFrame | None,
    daily: DataFrame,
    wh: Warehouse,
    work_dir: str,
    as_of: dt.date | str | None = None,
    calendar: tuple[str, str] = ("2024-01-01", "2024-12-31"),
    stored_checked: bool = False,
) -> DataFrame:
    """Append new funds, the calendar (into an empty table only) and new facts.

    ``registry_tagged`` is the cleaned registry with the ``file_name, line_no`` of each
    kept record (the key order); ``daily`` is the processed daily dataset. New rows
    are staged first, constraints are checked on the tables as they would be after
    the load, and only then is anything appended. A rerun adds nothing.

    ``stored_checked`` says that the stored tables hold to the constraints, as they do after
    a load. Then only new rows are checked: their keys are above all stored ones, and a
    calendar is new as a whole.
    """
    as_of = as_of or dt.date.today().isoformat()
    dim = wh.read(spark, "dim_fund")
    fact = wh.read(spark, "fact_informe_diario")
    dates_exist = wh.has_table(spark, "dim_date")
    dates = wh.read(spark, "dim_date")
    before = {"dim_fund": dim.count(), "dim_date": dates.count(), "fact_informe_diario": fact.count()}

    if registry_tagged is not None:
        new_dim = stage(_dimension_rows(registry_tagged, dim, as_of), work_dir, "new_funds")
    else:
        new_dim = spark.createDataFrame([], DIM_FUND)
    dim_after = dim.unionByName(new_dim)

    new_dates = build_dim_date(spark, *calendar) if before["dim_date"] == 0 else spark.createDataFrame([], DIM_DATE)
    new_dates = stage(new_dates, work_dir, "new_dates")

    fresh = stage(_fact_rows(daily, dim_after, fact), work_dir, "fresh_facts")
    overflow = cast_overflow_rows({"new_facts": fresh}).limit(1).collect()
    if overflow:
        r = overflow[0]
        raise LoadRejected(f"value {r['value']} of {r['column_name']} ({r['cnpj_fundo']}, {r['dt_comptc']}) does not fit its column")
    typed = cast_to_warehouse(fresh)
    keyed = assign_keys(typed, ["cnpj_fundo", "dt_comptc"], max_key(fact, "informe_id"), "informe_id")
    # no part of the fact table until the version that names the folder is published
    facts_folder = stage_version(keyed.select(*FACT_INFORME.fieldNames()), wh.path("fact_informe_diario"))
    new_facts = spark.read.parquet(facts_folder)

    if stored_checked:
        checked = check_constraints(spark, new_dim, new_facts, new_dates)
    else:
        checked = check_constraints(spark, dim_after, fact.unionByName(new_facts), dates.unionByName(new_dates))
    violations = checked.where(F.col("violations") > 0).collect()
    if violations:
        text = ", ".join(f"{v['table_name']}.{v['column_name']} {v['rule']}: {v['violations']}" for v in violations)
        raise LoadRejected(f"constraints fail: {text}")

    added = {"dim_fund": new_dim.count(), "dim_date": new_dates.count(), "fact_informe_diario": new_facts.count()}
    if added["dim_fund"]:
        append(new_dim, wh.path("dim_fund"))
    if added["dim_date"] or not dates_exist:
        append(new_dates, wh.path("dim_date"))
    if added["fact_informe_diario"]:
        append_staged(spark, wh.path("fact_informe_diario"), facts_folder)
    rows = [(t, before[t], added[t], before[t] + added[t]) for t in ("dim_fund", "dim_date", "fact_informe_diario")]
    return spark.createDataFrame(rows, LOAD_SCHEMA)


def backfill_by_month(
    spark: SparkSession,
    registry_tagged: DataFrame | None,
    daily: DataFrame,
    wh: Warehouse,
    work_dir: str,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Load the processed daily rows one calendar month at a time, in ascending order.

    New funds are loaded with the first month. Stored fund-days are skipped by every
    load, so that a repeated backfill adds late rows and nothing else. The first load checks
    the stored tables; later ones check what they add.
    """
    months = [r[0] for r in daily.select(month_key(F.col("DT_COMPTC")).alias("m")).distinct().orderBy("m").collect()]
    out = []
    for i, m in enumerate(months):
        first = dt.date(m // 100, m % 100, 1)
        after = (first + dt.timedelta(days=32)).replace(day=1)
        part = daily.where((F.col("DT_COMPTC") >= F.lit(first)) & (F.col("DT_COMPTC") < F.lit(after)))
        status = load_star_schema(spark, registry_tagged if i == 0 else None, part, wh, work_dir, as_of, stored_checked=i > 0)
        fact_row = status.where(F.col("table_name") == "fact_informe_diario").first()
        out.append((m, int(fact_row["rows_added"]), int(fact_row["rows_after"])))
    return spark.createDataFrame(out, "month int, facts_added bigint, facts_total bigint")


# ---------------------------------------------------------------------------
# Corrections
# ---------------------------------------------------------------------------


def latest_landed(rows: DataFrame) -> DataFrame:
    """Per fund and day, the row of the latest-landed file (ties: greater name), and within it the first line."""
    return first_per_key(
        rows.withColumn("_neg_line", -F.col("line_no")),
        ["CNPJ_FUNDO", "DT_COMPTC"], ["landed_at", "file_name", "_neg_line"], descending=True,
    )


def merge_report_corrections(spark: SparkSession, report: RawFiles, target: str) -> DataFrame:
    """Upsert cleaned rows into the dataset at ``target``: the latest-landed file wins.

    The target keeps ``FILE_NAME`` and ``LANDED_AT`` of each winning row, so merges
    can run file by file in any order and repeat without changing the result.
    """
    cleaning.check_required_columns(report=report)
    latest = cleaning.with_measures(latest_landed(cleaning.keyed_report_rows(report)))
    incoming = latest.select(
        *cleaning.DAILY_COLUMNS, F.col("file_name").alias("FILE_NAME"), F.col("landed_at").alias("LANDED_AT")
    )
    if dataset_exists(spark, target):
        current = read_dataset(spark, target)
        both = current.unionByName(incoming)
    else:
        both = incoming
    # within a file the first row per pair already won in cleaning
    best = both.groupBy("CNPJ_FUNDO", "DT_COMPTC").agg(
        F.max(F.struct("LANDED_AT", "FILE_NAME", *cleaning.DAILY_MEASURES)).alias("w")
    )
    merged = best.select(
        "CNPJ_FUNDO", "DT_COMPTC", *[F.col(f"w.{m}").alias(m) for m in cleaning.DAILY_MEASURES],
        F.col("w.FILE_NAME").alias("FILE_NAME"), F.col("w.LANDED_AT").alias("LANDED_AT"),
    )
    replace_dataset(merged, target)
    return read_dataset(spark, target).drop("LANDED_AT")


# ---------------------------------------------------------------------------
# Everything at once
# ---------------------------------------------------------------------------


def refresh_warehouse(
    spark: SparkSession,
    registry_lines: DataFrame,
    report_lines: DataFrame,
    archive_files: DataFrame,
    wh: Warehouse,
    work_dir: str,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Expand archives, process the raw zone with the archive members, then load.

    A load that would put a value into a column too small for it fails cleanly: its
    stage reports the error, no rows are added, and the stored tables are unchanged.
    """
    from fundlake.sources.archives import expand_archives, member_lines

    stages = []
    expanded = stage(expand_archives(archive_files), work_dir, "expanded")
    lines = expanded.where(F.col("error").isNull()).count()
    stages.append(("expand", True, lines, None))

    all_lines = report_lines.select("file_name", "line_no", "line", "landed_at").unionByName(
        member_lines(expanded).withColumn("landed_at", F.col("landed_at").cast(report_lines.schema["landed_at"].dataType))
    )
    registry, report = RawFiles(registry_lines), RawFiles(all_lines)
    processed_dir = f"{work_dir.rstrip('/')}/processed"
    status = process_raw_zone(spark, registry, report, processed_dir).collect()
    daily_status = [s for s in status if s["dataset"] == DAILY_DATASET][0]
    errors = "; ".join(s["error"] or s["first_failure"] or "" for s in status if not s["passed"]) or None
    stages.append(("process", all(s["passed"] for s in status), daily_status["rows_written"], errors))

    try:
        daily = read_dataset(spark, f"{processed_dir}/{DAILY_FILE}")
        registry_tagged = cleaning.clean_registry_tagged(registry)
        load = load_star_schema(spark, registry_tagged, daily, wh, work_dir, as_of).collect()
        facts = [r for r in load if r["table_name"] == "fact_informe_diario"][0]["rows_added"]
        stages.append(("load", True, facts, None))
    except Exception as exc:  # reported in the stage row; nothing was appended
        stages.append(("load", False, 0, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(stages, "stage string, ok boolean, rows bigint, error string")
