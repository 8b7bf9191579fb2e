"""Every job as a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is a folder holding the raw line tables (``registry_lines``,
``report_lines``, ``archive_files``) and the stored warehouse tables
(``fund_versions``, ``fund_daily``) as ``<name>.parquet``. Jobs that write
(processing, loading, layout, streaming) work in a fresh folder below the
session's ``spark.checkpoint.dir``, so stored inputs are never altered.
The date ranges and fund lists these functions use are the module constants
below; the DataFrame-level functions they call take any others.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from fundlake.operators.quality import DAILY_DATASET, REGISTRY_DATASET, gate
from fundlake.operators.warehouse import current_versions
from fundlake.plans import cleaning, history, metrics, performance, pipelines, upkeep, warehouse
from fundlake.session import new_work_dir
from fundlake.sinks.parquet import read_dataset, replace_dataset, stage
from fundlake.sources.archives import archive_errors, expand_archives, member_lines
from fundlake.sources.raw_zone import RawFiles
from fundlake.sources.tables import read_table, table_path

log = logging.getLogger("fundlake")

# Date range used by the period jobs: the first quarter of 2024.
PERIOD_START = "2024-01-01"
PERIOD_END = "2024-03-31"
# The day on which the dimension's history is shown.
HISTORY_DATE = "2024-01-31"
# Funds looked up by the lookup job, written in the three ways the raw files write ids
# (punctuated, bare digits, leading zeros lost).
LOOKUP_FUNDS = ("98.765.432/0001-95", "00.000.745/0001-53", "10011690000137", "812000138")


def _fact(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "fund_daily")


def _dim(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "fund_versions")


def _reports(spark: SparkSession, d: str) -> RawFiles:
    return RawFiles(read_table(spark, d, "report_lines"))


def _registry(spark: SparkSession, d: str) -> RawFiles:
    return RawFiles(read_table(spark, d, "registry_lines"))


# --- analytics over stored facts -------------------------------------------------


def daily_return_sma(spark: SparkSession, d: str) -> DataFrame:
    return metrics.daily_return_sma(_fact(spark, d), _dim(spark, d))


def drawdown(spark: SparkSession, d: str) -> DataFrame:
    return metrics.drawdown(_fact(spark, d))


def daily_return_sma_period(spark: SparkSession, d: str) -> DataFrame:
    return metrics.daily_return_sma_period(_fact(spark, d), _dim(spark, d), PERIOD_START, PERIOD_END)


def drawdown_period(spark: SparkSession, d: str) -> DataFrame:
    return metrics.drawdown_period(_fact(spark, d), PERIOD_START, PERIOD_END)


def max_drawdown_per_fund(spark: SparkSession, d: str) -> DataFrame:
    return metrics.max_drawdown_per_fund(_fact(spark, d))


def cumulative_return(spark: SparkSession, d: str) -> DataFrame:
    return metrics.cumulative_return(_fact(spark, d))


def monthly_fund_summary(spark: SparkSession, d: str) -> DataFrame:
    return metrics.monthly_fund_summary(_fact(spark, d))


def top_funds_by_return(spark: SparkSession, d: str) -> DataFrame:
    return metrics.top_funds_by_return(_fact(spark, d), _dim(spark, d))


def class_daily_flows(spark: SparkSession, d: str) -> DataFrame:
    return metrics.class_daily_flows(_fact(spark, d), _dim(spark, d))


def net_assets_by_admin(spark: SparkSession, d: str) -> DataFrame:
    return metrics.net_assets_by_admin(_fact(spark, d), _dim(spark, d))


def latest_fund_snapshot(spark: SparkSession, d: str) -> DataFrame:
    return metrics.latest_fund_snapshot(_fact(spark, d), _dim(spark, d))


def approx_funds_per_day(spark: SparkSession, d: str) -> DataFrame:
    return metrics.approx_funds_per_day(_fact(spark, d))


def approx_return_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return metrics.approx_return_quantiles(_fact(spark, d))


def report_gaps(spark: SparkSession, d: str) -> DataFrame:
    return metrics.report_gaps(_fact(spark, d))


def fund_lookup(spark: SparkSession, d: str) -> DataFrame:
    return metrics.fund_lookup(_fact(spark, d), LOOKUP_FUNDS, PERIOD_START, None)


def duplicate_fact_keys(spark: SparkSession, d: str) -> DataFrame:
    return metrics.duplicate_fact_keys(_fact(spark, d))


# --- raw-zone diagnostics and cleaning ------------------------------------------


def scan_csv_latin1(spark: SparkSession, d: str) -> DataFrame:
    cols = ["file_name", "line_no", "is_header", "fields"]
    return _registry(spark, d).records.select(*cols).unionByName(_reports(spark, d).records.select(*cols))


def normalize_headers(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.header_names(_registry(spark, d)).unionByName(cleaning.header_names(_reports(spark, d)))


def discover_report_headers(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.discover_report_headers(_reports(spark, d))


def resolve_id_column(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.resolve_id_column(_reports(spark, d))


def require_columns(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.missing_columns(_reports(spark, d), _registry(spark, d))


def normalize_cnpj(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.normalize_cnpj_values(_reports(spark, d), _registry(spark, d))


def parse_report_dates(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.parse_report_dates(_reports(spark, d))


def coerced_measures(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.coerced_measures(_reports(spark, d))


def resolve_fund_class(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.resolve_fund_class(_registry(spark, d))


def clean_fund_registry(spark: SparkSession, d: str) -> DataFrame:
    """The cleaned registry, written once; logs the data records read and the rows kept."""
    rf = _registry(spark, d)
    cleaned = stage(cleaning.clean_fund_registry(rf), new_work_dir(spark, "clean-registry"), "registry")
    log.info("registry: %d records read, %d rows kept", rf.data().count(), cleaned.count())
    return cleaned


def clean_daily_reports(spark: SparkSession, d: str) -> DataFrame:
    """The cleaned daily rows, written once; logs records read and rows kept per file."""
    rf = _reports(spark, d)
    tagged = stage(cleaning.clean_daily_tagged(rf), new_work_dir(spark, "clean-daily"), "daily")
    read = rf.data().groupBy("file_name").agg(F.count(F.lit(1)).alias("read"))
    kept = tagged.groupBy("file_name").agg(F.count(F.lit(1)).alias("kept"))
    for r in read.join(kept, "file_name", "left").orderBy("file_name").collect():
        log.info("daily report %s: %d records read, %d rows kept", r["file_name"], r["read"], r["kept"] or 0)
    return tagged.select(*cleaning.DAILY_COLUMNS)


def quarantine_rejected_reports(spark: SparkSession, d: str) -> DataFrame:
    """The report records that cleaning drops, written to a dataset of their own."""
    return stage(cleaning.quarantine_rejected_reports(_reports(spark, d)), new_work_dir(spark, "quarantine"), "rejected_reports")


def quarantine_rejected_registry(spark: SparkSession, d: str) -> DataFrame:
    """The registry records that cleaning drops, written to a dataset of their own."""
    return stage(cleaning.quarantine_rejected_registry(_registry(spark, d)), new_work_dir(spark, "quarantine"), "rejected_registry")


def cross_file_duplicates(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.cross_file_duplicates(_reports(spark, d))


def late_report_rows(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.late_report_rows(_reports(spark, d))


def subclass_report_counts(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.subclass_report_counts(_reports(spark, d))


# --- warehouse checks over stored tables ------------------------------------------


def orphan_facts(spark: SparkSession, d: str) -> DataFrame:
    return warehouse.orphan_facts(_fact(spark, d), _dim(spark, d))


def current_fund_versions(spark: SparkSession, d: str) -> DataFrame:
    return current_versions(_dim(spark, d))


def multiple_current_versions(spark: SparkSession, d: str) -> DataFrame:
    return warehouse.multiple_current_versions(_dim(spark, d))


def point_in_time_fund_join(spark: SparkSession, d: str) -> DataFrame:
    return warehouse.point_in_time_fund_join(_fact(spark, d), _dim(spark, d))


def check_constraints(spark: SparkSession, d: str) -> DataFrame:
    return warehouse.check_constraints(spark, _dim(spark, d), _fact(spark, d))


def calendar_gaps(spark: SparkSession, d: str) -> DataFrame:
    return warehouse.calendar_gaps(spark, _fact(spark, d))


def dedup_fact_history(spark: SparkSession, d: str) -> DataFrame:
    """Repairs the facts of a warehouse and returns the repaired table."""
    wh = _warehouse(spark, d, "dedup-fact-history")
    path = wh.path("fact_informe_diario")
    replace_dataset(warehouse.dedup_facts(read_dataset(spark, path)), path)
    return read_dataset(spark, path)


def layout_fact(spark: SparkSession, d: str) -> DataFrame:
    """Writes the facts partitioned by month, sorted by fund and date, and reads them back."""
    path = f"{new_work_dir(spark, 'layout-fact')}/fact_informe_diario"
    replace_dataset(warehouse.layout_fact_frame(_fact(spark, d)), path, partition_by=["month"])
    return read_dataset(spark, path)


# --- loading ----------------------------------------------------------------------


def load_date(spark: SparkSession, d: str) -> str:
    """The load date: the day the latest registry file landed."""
    return str(read_table(spark, d, "registry_lines").agg(F.max("landed_at")).first()[0].date())


def new_funds(spark: SparkSession, d: str) -> DataFrame:
    return warehouse.new_funds(cleaning.clean_fund_registry(_registry(spark, d)), _dim(spark, d))


def known_fund_facts(spark: SparkSession, d: str) -> DataFrame:
    return warehouse.known_fund_facts(pipelines.processed_daily(_reports(spark, d)), _dim(spark, d))


def assign_surrogate_keys(spark: SparkSession, d: str) -> DataFrame:
    dim = _dim(spark, d)
    new = warehouse.new_funds(cleaning.clean_registry_tagged(_registry(spark, d)), dim)
    return warehouse.assign_surrogate_keys(new, dim).select("cnpj_fundo", "fund_sk")


def cast_overflow_rows(spark: SparkSession, d: str) -> DataFrame:
    archived = RawFiles(member_lines(expand_archives(read_table(spark, d, "archive_files"))))
    return warehouse.cast_overflow_rows(
        {
            "report_lines": cleaning.clean_daily_reports(_reports(spark, d)),
            "archive_files": cleaning.clean_daily_reports(archived),
        }
    )


def registry_changes(spark: SparkSession, d: str) -> DataFrame:
    return warehouse.registry_changes(cleaning.clean_fund_registry(_registry(spark, d)), _dim(spark, d))


def scd2_apply_registry(spark: SparkSession, d: str) -> DataFrame:
    """Applies the registry to a warehouse's dimension, replacing it in one step."""
    wh = _warehouse(spark, d, "scd2", facts=False)
    path = wh.path("dim_fund")
    applied = warehouse.scd2_apply(cleaning.clean_registry_tagged(_registry(spark, d)), read_dataset(spark, path), load_date(spark, d))
    replace_dataset(applied, path)
    return read_dataset(spark, path)


def reconcile_stored_facts(spark: SparkSession, d: str) -> DataFrame:
    return warehouse.reconcile(_fact(spark, d), pipelines.processed_daily(_reports(spark, d)))


def validate_dataset(spark: SparkSession, d: str) -> DataFrame:
    reg = cleaning.raw_registry_cells(_registry(spark, d))
    rep = cleaning.raw_report_cells(_reports(spark, d))
    return gate(reg, REGISTRY_DATASET, "CNPJ_FUNDO").unionByName(gate(rep, DAILY_DATASET, "CNPJ_FUNDO"))


def stage_audit(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.stage_audit(_registry(spark, d), _reports(spark, d))


def infer_date_format_per_file(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.infer_date_format_per_file(_reports(spark, d))


def process_raw_zone(spark: SparkSession, d: str) -> DataFrame:
    out = f"{new_work_dir(spark, 'process-raw-zone')}/processed"
    return pipelines.process_raw_zone(spark, _registry(spark, d), _reports(spark, d), out)


def publish_datasets(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "publish")
    processed = f"{work}/processed"
    pipelines.process_raw_zone(spark, _registry(spark, d), _reports(spark, d), processed).collect()
    return pipelines.publish_datasets(spark, processed, f"{work}/lake")


def load_star_schema(spark: SparkSession, d: str) -> DataFrame:
    wh = _warehouse(spark, d, "load-star-schema")
    registry, report = _registry(spark, d), _reports(spark, d)
    processed = f"{wh.root}/processed"
    pipelines.process_raw_zone(spark, registry, report, processed).collect()
    daily = read_dataset(spark, f"{processed}/{pipelines.DAILY_FILE}")
    return pipelines.load_star_schema(
        spark, cleaning.clean_registry_tagged(registry), daily, wh, f"{wh.root}/work", load_date(spark, d)
    )


def backfill_by_month(spark: SparkSession, d: str) -> DataFrame:
    wh = _warehouse(spark, d, "backfill")
    registry, report = _registry(spark, d), _reports(spark, d)
    processed = f"{wh.root}/processed"
    pipelines.process_raw_zone(spark, registry, report, processed).collect()
    daily = read_dataset(spark, f"{processed}/{pipelines.DAILY_FILE}")
    return pipelines.backfill_by_month(
        spark, cleaning.clean_registry_tagged(registry), daily, wh, f"{wh.root}/work", load_date(spark, d)
    )


def merge_report_corrections(spark: SparkSession, d: str) -> DataFrame:
    target = f"{new_work_dir(spark, 'merge')}/inf_diario_merged.parquet"
    return pipelines.merge_report_corrections(spark, _reports(spark, d), target)


def expand_report_archives(spark: SparkSession, d: str) -> DataFrame:
    return expand_archives(read_table(spark, d, "archive_files")).drop("landed_at")


def load_report_archives(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned rows of the CSV members of readable archives; unreadable archives are logged."""
    expanded = stage(expand_archives(read_table(spark, d, "archive_files")), new_work_dir(spark, "archives"), "expanded")
    for r in archive_errors(expanded).collect():
        log.warning("archive %s cannot be read: %s", r["archive"], r["error"])
    return cleaning.clean_daily_reports(RawFiles(member_lines(expanded)))


def refresh_warehouse(spark: SparkSession, d: str) -> DataFrame:
    wh = _warehouse(spark, d, "refresh")
    return pipelines.refresh_warehouse(
        spark,
        read_table(spark, d, "registry_lines"),
        read_table(spark, d, "report_lines"),
        read_table(spark, d, "archive_files"),
        wh,
        f"{wh.root}/work",
        load_date(spark, d),
    )


def _warehouse(spark: SparkSession, d: str, name: str, facts: bool = True) -> pipelines.Warehouse:
    """A new warehouse below the checkpoint root that starts from the stored tables, which stay as they are."""
    return pipelines.open_warehouse(
        spark, new_work_dir(spark, name), table_path(d, "fund_versions"), table_path(d, "fund_daily") if facts else None
    )


# --- further fund analytics -------------------------------------------------------


def quota_reversals(spark: SparkSession, d: str) -> DataFrame:
    return metrics.quota_reversals(_fact(spark, d))


def monthly_organic_growth(spark: SparkSession, d: str) -> DataFrame:
    return metrics.monthly_organic_growth(_fact(spark, d))


def fund_flow_outliers(spark: SparkSession, d: str) -> DataFrame:
    return metrics.fund_flow_outliers(_fact(spark, d))


def fund_risk_vs_class(spark: SparkSession, d: str) -> DataFrame:
    return metrics.fund_risk_vs_class(_fact(spark, d), _dim(spark, d))


def monthly_asset_bridge(spark: SparkSession, d: str) -> DataFrame:
    return performance.monthly_asset_bridge(_fact(spark, d), _dim(spark, d))


def class_return_index(spark: SparkSession, d: str) -> DataFrame:
    return performance.class_return_index(_fact(spark, d), _dim(spark, d))


def investor_returns(spark: SparkSession, d: str) -> DataFrame:
    return performance.investor_returns(_fact(spark, d))


def class_totals_from_subclasses(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.class_totals_from_subclasses(_reports(spark, d))


# --- upkeep of stored tables ------------------------------------------------------


def registry_history_as_of(spark: SparkSession, d: str) -> DataFrame:
    return warehouse.history_as_of(_dim(spark, d), HISTORY_DATE)


def restate_stored_facts(spark: SparkSession, d: str) -> DataFrame:
    """Carries corrected report values into a warehouse's facts and returns the table."""
    path = _warehouse(spark, d, "restate-facts").path("fact_informe_diario")
    months = upkeep.restate_stored_facts(spark, path, _reports(spark, d))
    log.info("months restated: %s", months)
    return read_dataset(spark, path)


def extend_calendar(spark: SparkSession, d: str) -> DataFrame:
    """Extends a warehouse's calendar over all report dates and returns it."""
    path = pipelines.Warehouse(new_work_dir(spark, "calendar")).path("dim_date")
    upkeep.extend_calendar(spark, path, _fact(spark, d))
    return read_dataset(spark, path)


def replay_registry_snapshots(spark: SparkSession, d: str) -> DataFrame:
    """Carries a warehouse's dimension through all registry snapshots and returns it."""
    path = _warehouse(spark, d, "replay", facts=False).path("dim_fund")
    lines = read_table(spark, d, "registry_lines").unionByName(read_table(spark, d, "registry_updates"))
    upkeep.replay_registry_snapshots(spark, path, lines)
    return read_dataset(spark, path)


def report_value_history(spark: SparkSession, d: str) -> DataFrame:
    """Records all values of report files and readable archives, and returns the history."""
    work = new_work_dir(spark, "value-history")
    expanded = stage(expand_archives(read_table(spark, d, "archive_files")), work, "expanded")
    for r in archive_errors(expanded).collect():
        log.warning("archive %s cannot be read: %s", r["archive"], r["error"])
    files = read_table(spark, d, "report_lines").select("file_name", "line_no", "line", "landed_at")
    history.record_report_values(spark, f"{work}/history", files.unionByName(member_lines(expanded)))
    return read_dataset(spark, f"{work}/history").select(*history.COLUMNS)
