"""Fund analytics over the stored daily facts and the fund dimension.

Each fund's facts form one time series. The window specs here partition by fund
only: a fund has at most a handful of rows per calendar day, so a partition is
bounded by the length of the calendar whatever the size of the table. Ratios are
computed in decimal arithmetic and rounded half away from zero before the final
cast to double.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from fundlake.functions.dates import month_key
from fundlake.functions.ids import normalize_cnpj_text
from fundlake.functions.numbers import ratio_pct
from fundlake.operators.dedup import first_per_key, last_per_key
from fundlake.operators.warehouse import current_versions, fund_attributes, join_small
from fundlake.session import broadcast_if_small

FACT_MEASURES = ["vl_total", "vl_quota", "vl_patrim_liq", "captc_dia", "resg_dia", "nr_cotst", "capt_liquida_dia"]


def fund_series(order_extra: Sequence[str] = ()) -> Window:
    """Per fund, facts ordered by report date, then surrogate id (then ``order_extra``)."""
    return Window.partitionBy("cnpj_fundo").orderBy("dt_comptc", "informe_id", *order_extra)


def with_previous_quota(fact: DataFrame) -> DataFrame:
    """Adds ``previous``: the fund's previous row's quota, whatever the gap in days."""
    return fact.withColumn("previous", F.lag("vl_quota").over(fund_series()))


def daily_return_sma_rows(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily return and 7-row moving average of net flow, with the ordering columns kept.

    Previous quotas are taken over all facts; the facts then join every current
    version of their fund (inner), rows without a previous quota are dropped, and
    the average runs over the remaining rows of the fund, so a fund's first flow
    never enters it.
    """
    lagged = with_previous_quota(fact.select("informe_id", "cnpj_fundo", "dt_comptc", "vl_quota", "capt_liquida_dia"))
    current = current_versions(dim).select("cnpj_fundo", "fund_sk", "denom_social")
    joined = join_small(lagged, current, "cnpj_fundo", "inner")
    kept = joined.where(F.col("previous").isNotNull())
    frame = fund_series(["fund_sk"]).rowsBetween(-6, Window.currentRow)
    return kept.select(
        "denom_social",
        "cnpj_fundo",
        "dt_comptc",
        "informe_id",
        "fund_sk",
        "vl_quota",
        ratio_pct(F.col("vl_quota"), F.col("previous"), 4).alias("retorno_diario_pct"),
        F.round(F.avg("capt_liquida_dia").over(frame), 2).alias("media_movel_captacao_7d"),
    )


def daily_return_sma(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """The flagship query: one row per remaining (fact, current version) pair; order is open."""
    return daily_return_sma_rows(fact, dim).select(
        "denom_social",
        "cnpj_fundo",
        "dt_comptc",
        "vl_quota",
        F.col("retorno_diario_pct").cast("double"),
        F.col("media_movel_captacao_7d").cast("double"),
    )


def daily_return_sma_period(fact: DataFrame, dim: DataFrame, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    """The flagship rows whose date lies in ``[start, end]``; windows still see earlier rows.

    The previous quota and the 6-row frame only look back, so facts after ``end`` are
    dropped before the windows (a filter the scan receives); ``start`` applies after.
    """
    return _date_range(daily_return_sma(_date_range(fact, None, end), dim), start, end)


def drawdown_rows(fact: DataFrame) -> DataFrame:
    """Every fact with its running peak quota and drawdown, unsorted.

    ``peak_date`` is the earliest date on which the running peak was reached,
    from the same window pass (a running max over (quota, -day)).
    """
    running = fund_series().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.max(F.when(F.col("vl_quota").isNotNull(), F.struct(F.col("vl_quota").alias("q"), (-F.unix_date("dt_comptc")).alias("d")))).over(running)
    rows = fact.select("cnpj_fundo", "dt_comptc", "informe_id", "vl_quota").withColumn("best", best)
    return rows.select(
        "cnpj_fundo",
        "dt_comptc",
        "informe_id",
        "vl_quota",
        F.col("best.q").alias("cota_maxima_historica"),
        F.date_from_unix_date(-F.col("best.d")).alias("peak_date"),
        ratio_pct(F.col("vl_quota"), F.col("best.q"), 2).alias("drawdown_pct"),
    )


def _sorted_drawdown(rows: DataFrame) -> DataFrame:
    return rows.orderBy(F.col("drawdown_pct").asc_nulls_last(), "cnpj_fundo", "dt_comptc", "informe_id").select(
        "cnpj_fundo", "dt_comptc", "vl_quota", "cota_maxima_historica", F.col("drawdown_pct").cast("double")
    )


def drawdown(fact: DataFrame) -> DataFrame:
    """Each fact's fall from the fund's highest quota so far, worst first, nulls last."""
    return _sorted_drawdown(drawdown_rows(fact))


def drawdown_period(fact: DataFrame, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    """Drawdown rows dated in ``[start, end]``; the peak still spans the whole earlier history.

    The running peak only looks back, so facts after ``end`` are dropped at the scan.
    """
    return _sorted_drawdown(_date_range(drawdown_rows(_date_range(fact, None, end)), start, end))


def _date_range(df: DataFrame, start, end) -> DataFrame:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("dt_comptc") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("dt_comptc") <= F.lit(end).cast("date"))
    return df.where(cond)


def max_drawdown_per_fund(fact: DataFrame) -> DataFrame:
    """Deepest fall per fund with its trough date, the peak quota and when it was reached."""
    rows = drawdown_rows(fact).where(F.col("drawdown_pct").isNotNull())
    worst = rows.groupBy("cnpj_fundo").agg(
        F.min(F.struct("drawdown_pct", "dt_comptc", "informe_id", "cota_maxima_historica", "peak_date")).alias("w")
    )
    return worst.select(
        "cnpj_fundo",
        F.col("w.drawdown_pct").cast("double").alias("max_drawdown_pct"),
        F.col("w.dt_comptc").alias("trough_date"),
        F.col("w.cota_maxima_historica").alias("peak_quota"),
        F.col("w.peak_date").alias("peak_date"),
    )


def cumulative_return(fact: DataFrame) -> DataFrame:
    """Return from each fund's first to its last positive quota."""
    pos = fact.where(F.col("vl_quota") > 0)
    g = pos.groupBy("cnpj_fundo").agg(
        F.min(F.struct("dt_comptc", "informe_id", "vl_quota")).alias("first"),
        F.max(F.struct(F.col("dt_comptc"), (-F.col("informe_id")).alias("neg_id"), F.col("vl_quota"))).alias("last"),
        F.count_distinct("dt_comptc").alias("reports"),
    )
    return g.select(
        "cnpj_fundo",
        F.col("first.dt_comptc").alias("first_date"),
        F.col("first.vl_quota").alias("first_quota"),
        F.col("last.dt_comptc").alias("last_date"),
        F.col("last.vl_quota").alias("last_quota"),
        F.col("reports").cast("long"),
        ratio_pct(F.col("last.vl_quota"), F.col("first.vl_quota"), 4).cast("double").alias("cumulative_return_pct"),
    )


def one_fact_per_day(fact: DataFrame) -> DataFrame:
    """One fact per fund and day: the row with the smallest surrogate id."""
    return first_per_key(fact, ["cnpj_fundo", "dt_comptc"], ["informe_id"])


def monthly_fund_summary(fact: DataFrame) -> DataFrame:
    """Per fund and month: days, net flow, closing quota and net assets, month return."""
    daily = one_fact_per_day(fact.select("informe_id", "cnpj_fundo", "dt_comptc", "vl_quota", "vl_patrim_liq", "capt_liquida_dia"))
    g = daily.groupBy("cnpj_fundo", month_key(F.col("dt_comptc")).alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("capt_liquida_dia").alias("net_flow"),
        F.max(F.struct("dt_comptc", "vl_quota", "vl_patrim_liq")).alias("last"),
    )
    base = F.lag("last.vl_quota").over(Window.partitionBy("cnpj_fundo").orderBy("month"))
    return g.select(
        "cnpj_fundo",
        "month",
        F.col("days").cast("long"),
        F.col("net_flow").cast("decimal(28,2)"),
        F.col("last.dt_comptc").alias("last_date"),
        F.col("last.vl_quota").alias("last_quota"),
        F.col("last.vl_patrim_liq").alias("last_net_assets"),
        ratio_pct(F.col("last.vl_quota"), base, 4).cast("double").alias("month_return_pct"),
    )


def top_funds_by_return(fact: DataFrame, dim: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best funds by monthly return within each class and month."""
    monthly = monthly_fund_summary(fact)
    attrs = fund_attributes(dim).select("cnpj_fundo", "denom_social", "classe")
    rows = join_small(monthly, attrs, "cnpj_fundo", "left").where(
        F.col("month_return_pct").isNotNull() & F.col("classe").isNotNull()
    )
    rank = F.row_number().over(Window.partitionBy("month", "classe").orderBy(F.col("month_return_pct").desc(), "cnpj_fundo"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "month", "classe", F.col("rank").cast("int"), "cnpj_fundo", "denom_social", "month_return_pct"
    )


def class_daily_flows(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily net flow and net assets summed per fund class (null is one class)."""
    daily = one_fact_per_day(fact.select("informe_id", "cnpj_fundo", "dt_comptc", "vl_patrim_liq", "capt_liquida_dia"))
    attrs = fund_attributes(dim).select("cnpj_fundo", "classe")
    rows = join_small(daily, attrs, "cnpj_fundo", "left")
    return rows.groupBy("dt_comptc", "classe").agg(
        F.count(F.lit(1)).cast("long").alias("funds"),
        F.sum("capt_liquida_dia").cast("decimal(28,2)").alias("net_flow"),
        F.sum("vl_patrim_liq").cast("decimal(28,2)").alias("net_assets"),
    )


def net_assets_by_admin(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Month-end net assets and fund counts per administrator (null is one value)."""
    daily = one_fact_per_day(fact.select("informe_id", "cnpj_fundo", "dt_comptc", "vl_patrim_liq"))
    closing = daily.groupBy("cnpj_fundo", month_key(F.col("dt_comptc")).alias("month")).agg(
        F.max(F.struct("dt_comptc", "vl_patrim_liq")).alias("c")
    )
    attrs = fund_attributes(dim).select("cnpj_fundo", "admin")
    rows = join_small(closing, attrs, "cnpj_fundo", "left")
    return rows.groupBy("admin", "month").agg(
        F.count(F.lit(1)).cast("long").alias("funds"),
        F.sum("c.vl_patrim_liq").cast("decimal(28,2)").alias("net_assets"),
    )


def latest_fund_snapshot(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each fund's most recent stored report with its current name and class."""
    daily = one_fact_per_day(fact.select("informe_id", "cnpj_fundo", "dt_comptc", "vl_quota", "vl_patrim_liq", "nr_cotst"))
    latest = last_per_key(daily, ["cnpj_fundo"], ["dt_comptc"])
    attrs = fund_attributes(dim).select("cnpj_fundo", "denom_social", "classe")
    return join_small(latest, attrs, "cnpj_fundo", "left").select(
        "cnpj_fundo", "dt_comptc", "vl_quota", "vl_patrim_liq", "nr_cotst", "denom_social", "classe"
    )


def approx_funds_per_day(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct funds per report date by HyperLogLog++ (relative standard error ``rsd``)."""
    return fact.groupBy("dt_comptc").agg(F.approx_count_distinct("cnpj_fundo", rsd).cast("double").alias("funds_approx"))


def approx_return_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per report date: the number of daily returns and their approximate 1st, 50th and 99th percentiles."""
    lagged = with_previous_quota(fact.select("informe_id", "cnpj_fundo", "dt_comptc", "vl_quota"))
    r = F.try_divide((F.col("vl_quota") - F.col("previous")) * F.lit(100), F.when(F.col("previous") != 0, F.col("previous")))
    rets = lagged.select("dt_comptc", r.cast("double").alias("r")).where(F.col("r").isNotNull())
    q = F.percentile_approx("r", [0.01, 0.5, 0.99], accuracy)
    g = rets.groupBy("dt_comptc").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("dt_comptc", F.col("n").cast("long"), F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99"))


def report_gaps(fact: DataFrame) -> DataFrame:
    """Consecutive report dates of a fund with market days strictly between them.

    Market days (distinct dates over all funds) are numbered once; the calendar
    table is bounded by the number of distinct days and broadcast after a count.
    """
    days = fact.select("dt_comptc").distinct()
    n_days = days.count()
    numbered = days.withColumn("idx", F.row_number().over(Window.orderBy("dt_comptc")))
    fund_days = fact.select("cnpj_fundo", "dt_comptc").distinct()
    fund_days = fund_days.withColumn("prev_date", F.lag("dt_comptc").over(Window.partitionBy("cnpj_fundo").orderBy("dt_comptc")))
    small = broadcast_if_small(numbered, n_days)
    cur = fund_days.join(small, "dt_comptc")
    prev = cur.join(small.select(F.col("dt_comptc").alias("prev_date"), F.col("idx").alias("prev_idx")), "prev_date")
    return prev.select(
        "cnpj_fundo", "prev_date", "dt_comptc", (F.col("idx") - F.col("prev_idx") - 1).cast("int").alias("missing_days")
    ).where(F.col("missing_days") > 0)


def fund_lookup(fact: DataFrame, funds: Sequence[str], start=None, end=None) -> DataFrame:
    """Stored facts of the given funds (ids normalised) over ``[start, end]``, either end open.

    The id list and the dates become plain predicates, so they reach the Parquet scan
    as pushed filters (and prune month partitions when the table is laid out by month).
    """
    ids = sorted({normalize_cnpj_text(f) for f in funds})
    if not ids:
        return fact.where(F.lit(False))
    out = fact.where(F.col("cnpj_fundo").isin(ids))
    return _date_range(out, start, end)


def duplicate_fact_keys(fact: DataFrame) -> DataFrame:
    """Fund-days stored more than once, with their ids and whether the values agree."""
    values = F.struct(*[F.col(m) for m in FACT_MEASURES])
    g = fact.groupBy("cnpj_fundo", "dt_comptc").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.array_sort(F.collect_list("informe_id")).alias("informe_ids"),
        F.min(values).alias("lo"),
        F.max(values).alias("hi"),
    )
    return g.where(F.col("copies") >= 2).select(
        "cnpj_fundo", "dt_comptc", "copies", "informe_ids", F.col("lo").eqNullSafe(F.col("hi")).alias("same_values")
    )


def dedup_fact_history(fact: DataFrame) -> DataFrame:
    """One row per fund and date, the smallest surrogate id winning; rows unchanged."""
    return one_fact_per_day(fact)


def quota_reversals(fact: DataFrame, threshold_pct: int = 20, back_within_pct: int = 1) -> DataFrame:
    """Quota moves of at least ``threshold_pct`` that the next report undoes.

    A row is flagged when its daily return (as in the flagship, exact, 4 places) is at
    least ``threshold_pct`` in absolute value and the fund's next quota lies within
    ``back_within_pct`` percent of the previous one: the mark of a mistyped or zero
    quota rather than a real move. Lag and lead share one window pass per fund.
    """
    w = fund_series()
    rows = fact.select("informe_id", "cnpj_fundo", "dt_comptc", "vl_quota").select(
        "cnpj_fundo", "dt_comptc", "vl_quota",
        F.lag("vl_quota").over(w).alias("previous_quota"),
        F.lead("vl_quota").over(w).alias("next_quota"),
    )
    ret = ratio_pct(F.col("vl_quota"), F.col("previous_quota"), 4)
    back = F.abs(F.col("next_quota") - F.col("previous_quota")) * 100 <= F.abs(F.col("previous_quota")) * back_within_pct
    return rows.withColumn("retorno_diario_pct", ret).where(
        (F.abs(F.col("retorno_diario_pct")) >= threshold_pct) & back
    ).select(
        "cnpj_fundo", "dt_comptc", "previous_quota", "vl_quota", "next_quota",
        F.col("retorno_diario_pct").cast("double"),
    )


def monthly_organic_growth(fact: DataFrame) -> DataFrame:
    """Per fund and month: net flow as a share of the previous month's closing net assets.

    One fact per fund and day counts (smallest id). The base is the closing
    ``vl_patrim_liq`` of the fund's previous month present; the share is exact,
    rounded half away from zero to 4 places, null for the first month or a zero or
    null base.
    """
    daily = one_fact_per_day(fact.select("informe_id", "cnpj_fundo", "dt_comptc", "vl_patrim_liq", "capt_liquida_dia"))
    g = daily.groupBy("cnpj_fundo", month_key(F.col("dt_comptc")).alias("month")).agg(
        F.sum("capt_liquida_dia").alias("net_flow"),
        F.max(F.struct("dt_comptc", "vl_patrim_liq")).alias("last"),
    )
    base = F.lag("last.vl_patrim_liq").over(Window.partitionBy("cnpj_fundo").orderBy("month"))
    rows = g.select("cnpj_fundo", "month", F.col("net_flow").cast("decimal(28,2)").alias("net_flow"), base.alias("base_net_assets"))
    # a flow that fits decimal(20,2) leaves the division 14 fractional digits before rounding
    # (the wide sum type would leave 7); the wide form stays for flows beyond that
    base_nz = F.when(F.col("base_net_assets") != 0, F.col("base_net_assets"))
    narrow = F.try_divide(F.col("net_flow").try_cast("decimal(20,2)") * F.lit(100), base_nz)
    wide = F.try_divide(F.col("net_flow") * F.lit(100), base_nz)
    share = F.coalesce(F.round(narrow, 4), F.round(wide, 4))
    return rows.select("cnpj_fundo", "month", "net_flow", "base_net_assets", share.cast("double").alias("organic_growth_pct"))


def fund_flow_outliers(fact: DataFrame, rows: int = 60, least: int = 20, threshold: float = 10.0) -> DataFrame:
    """Fund-days whose net flow is far outside the fund's own range over the ``rows`` before it.

    One fact per fund and day counts (smallest id), and rows without a flow are left out.
    The range is the median and 1.4826 times the median deviation from it or, where that is
    0, 1.2533 times the mean deviation. Rows with fewer than ``least`` before them are not
    judged. Medians are exact: amounts are whole cents, doubled so that halves stay whole.
    Where all earlier flows are equal, any other flow is an outlier without a score.
    """
    cents = (F.col("capt_liquida_dia") * 100).cast("long")
    flows = one_fact_per_day(fact.select("informe_id", "cnpj_fundo", "dt_comptc", "capt_liquida_dia")).where("capt_liquida_dia IS NOT NULL")
    before = Window.partitionBy("cnpj_fundo").orderBy("dt_comptc").rowsBetween(-rows, -1)
    middle_two = lambda values: F.get(values, F.floor((F.size(values) - 1) / 2).cast("int")) + F.get(values, F.floor(F.size(values) / 2).cast("int"))
    # inline() settles values once that later steps use for each element of an array
    settle = lambda df, **values: df.select("*", F.inline(F.array(F.struct(*[v.alias(k) for k, v in values.items()]))))
    framed = flows.withColumn("cents", cents).withColumn("earlier", F.collect_list("cents").over(before)).where(F.size("earlier") >= least)
    centred = settle(settle(framed, ordered=F.array_sort("earlier")), middle=middle_two(F.col("ordered")))
    apart = settle(centred, apart=F.array_sort(F.transform("earlier", lambda x: F.abs(2 * x - F.col("middle")))))
    measured = settle(apart, typical=middle_two(F.col("apart")), mean=F.aggregate("apart", F.lit(0.0), lambda total, x: total + x) / F.greatest(F.size("apart"), F.lit(1)))
    scored = measured.select(
        "cnpj_fundo", "dt_comptc", "capt_liquida_dia", (F.col("middle") / 200).alias("median_flow"),
        F.when(F.col("typical") > 0, 1.4826 * F.col("typical") / 400).otherwise(1.2533 * F.col("mean") / 200).alias("spread"),
        (2 * F.col("cents") != F.col("middle")).alias("moved"),
    ).withColumn("score", F.try_divide(F.col("capt_liquida_dia").cast("double") - F.col("median_flow"), F.when(F.col("spread") > 0, F.col("spread"))))
    return scored.where((F.abs("score") > threshold) | ((F.col("spread") == 0) & F.col("moved"))).drop("moved")


def fund_risk_vs_class(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each fund's yearly volatility, and how its daily returns follow the mean of its class.

    One fact per fund and day counts (smallest id), and rows without a positive quota are
    left out. A return is over the fund's previous remaining row. The class is that of the
    current version with the greatest key; funds without one give no row, nor do funds with
    fewer than two returns. The mean of a class and day is summed up before it is shuffled,
    so a class that holds most funds stays spread. ``beta`` is null where the class mean
    never moved on the fund's days.
    """
    quotas = one_fact_per_day(fact.select("informe_id", "cnpj_fundo", "dt_comptc", "vl_quota")).where("vl_quota > 0")
    quota = F.col("vl_quota").cast("double")
    change = quota / F.lag(quota).over(Window.partitionBy("cnpj_fundo").orderBy("dt_comptc")) - 1
    classes = fund_attributes(dim).where("classe IS NOT NULL").select("cnpj_fundo", "classe")
    returns = quotas.withColumn("change", change).where("change IS NOT NULL").join(classes, "cnpj_fundo").select("cnpj_fundo", "classe", "dt_comptc", "change")
    market = returns.groupBy("classe", "dt_comptc").agg(F.avg("change").alias("market"))
    yearly = lambda column: F.round(F.stddev_samp(column) * 252**0.5 * 100, 4)
    beta = F.when(F.max("market") > F.min("market"), F.covar_pop("change", "market") / F.var_pop("market"))
    return returns.join(market, ["classe", "dt_comptc"]).groupBy("cnpj_fundo", "classe").agg(
        F.count(F.lit(1)).alias("returns"), yearly("change").alias("volatility_pct"),
        yearly(F.col("change") - F.col("market")).alias("tracking_error_pct"), F.round(beta, 4).alias("beta"),
    ).where("returns >= 2")
