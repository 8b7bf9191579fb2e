"""Where growth came from: flows, the market, or funds that came and went.

All functions take one fact per fund and day, the one with the smallest surrogate id. A
fund's facts, and a class's daily totals, are bounded by the length of the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType

from fundlake.functions.dates import month_key
from fundlake.operators.dedup import last_per_key
from fundlake.operators.warehouse import fund_attributes
from fundlake.plans.metrics import one_fact_per_day


def monthly_asset_bridge(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """How each class's net assets went from one month's close to the next.

    A fund closes a month with its last known net assets there. Months are compared with the
    one before them in ``fact``. Funds that close only one of the two have entered or departed;
    for the others, what flows do not explain is the market's effect. Funds without a current
    version form one class, null.
    """
    month = month_key(F.col("dt_comptc")).alias("month")
    daily = one_fact_per_day(fact.select("informe_id", "cnpj_fundo", "dt_comptc", "vl_patrim_liq", "capt_liquida_dia"))
    so_far = F.sum(F.coalesce("capt_liquida_dia", F.lit(0))).over(Window.partitionBy("cnpj_fundo").orderBy("dt_comptc"))
    closes = daily.withColumn("flows", so_far).where("vl_patrim_liq IS NOT NULL").groupBy("cnpj_fundo", month).agg(
        F.max_by(F.struct(F.col("vl_patrim_liq").alias("assets"), "flows"), "dt_comptc").alias("close")
    )
    # one row a month, so its size is bounded by the calendar
    in_order = Window.orderBy("month")
    months = fact.select(month).distinct().select("month", F.lead("month").over(in_order).alias("next"), F.lag("month").over(in_order).alias("previous"))
    as_later = F.struct(F.when(F.col("previous").isNotNull(), F.col("month")).alias("month"), F.lit(None).alias("opened"), F.col("close").alias("closed"))
    as_earlier = F.struct(F.col("next").alias("month"), F.col("close").alias("opened"), F.lit(None).alias("closed"))
    sides = closes.join(F.broadcast(months), "month").select("cnpj_fundo", F.inline(F.array(as_later, as_earlier))).where("month IS NOT NULL")
    funds = sides.groupBy("cnpj_fundo", "month").agg(F.max("opened").alias("opened"), F.max("closed").alias("closed"))
    total = lambda value, only=F.lit(True): F.coalesce(F.sum(F.when(only, value)), F.lit(0)).cast("decimal(28,2)")
    opened, closed = F.col("opened.assets"), F.col("closed.assets")
    sums = funds.join(fund_attributes(dim).select("cnpj_fundo", "classe"), "cnpj_fundo", "left").groupBy("classe", "month").agg(
        total(opened).alias("opening_assets"), total(closed, opened.isNull()).alias("entered_assets"),
        total(opened, closed.isNull()).alias("departed_assets"),
        total(F.col("closed.flows") - F.col("opened.flows")).alias("net_flow"), total(closed).alias("closing_assets"),
    )
    rest = F.expr("closing_assets - opening_assets - entered_assets + departed_assets - net_flow").cast("decimal(28,2)")
    return sums.select(
        "classe", "month", "opening_assets", "departed_assets", "entered_assets", "net_flow", rest.alias("market_effect"), "closing_assets"
    )


def class_return_index(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """A return index of each class, 100 on its first day, weighted by net assets.

    Facts without a positive quota and positive net assets are passed over. A fund's return is
    over its previous remaining fact and weighs as much as the net assets there. The class is
    that of the fund's newest version, current or not, so that closed funds still count; funds
    without a class are left out. ``funds`` counts the returns of the day.
    """
    daily = one_fact_per_day(fact.select("informe_id", "cnpj_fundo", "dt_comptc", "vl_quota", "vl_patrim_liq")).where("vl_quota > 0 AND vl_patrim_liq > 0")
    series = Window.partitionBy("cnpj_fundo").orderBy("dt_comptc")
    weight = F.lag(F.col("vl_patrim_liq").cast("double")).over(series)
    quota = F.col("vl_quota").cast("double")
    returns = daily.select("cnpj_fundo", "dt_comptc", weight.alias("weight"), (quota / F.lag(quota).over(series)).alias("growth"))
    classes = last_per_key(dim.select("cnpj_fundo", "fund_sk", "classe"), ["cnpj_fundo"], ["fund_sk"]).where("classe IS NOT NULL")
    days = returns.join(classes, "cnpj_fundo").groupBy("classe", "dt_comptc").agg(
        F.count("growth").alias("funds"), (F.sum(F.col("weight") * F.col("growth")) / F.sum("weight")).alias("growth")
    )
    index = 100 * F.product(F.coalesce("growth", F.lit(1.0))).over(Window.partitionBy("classe").orderBy("dt_comptc"))
    return days.select("classe", "dt_comptc", "funds", index.alias("index_value"))


def money_weighted_growth(start: np.ndarray, end: np.ndarray, gaps: np.ndarray, flows: np.ndarray) -> np.ndarray:
    """Growth of money at the constant daily rate that leads from ``start`` to ``end``; NaN if none does.

    Row ``i`` of ``gaps`` and ``flows`` holds the days before each flow of balance ``i`` and
    its amount. Balances may not fall below 0. A higher rate raises every balance, so the
    rate is found by halving a range that holds all growth of amounts of up to 20 digits.
    """

    def balances(rate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        balance, lowest, highest = start.copy(), start.copy(), start.copy()
        for gap, flow in zip(gaps.T, flows.T):
            balance = balance * np.exp(rate * gap) + flow
            lowest, highest = np.minimum(lowest, balance), np.maximum(highest, balance)
        return balance, lowest, highest

    low, high = np.full(len(start), -50.0), np.full(len(start), 50.0)
    with np.errstate(over="ignore"):
        for _ in range(64):
            middle = (low + high) / 2
            balance, lowest, _ = balances(middle)
            short = (lowest < 0) | (balance < end)
            low, high = np.where(short, middle, low), np.where(short, high, middle)
        balance, _, highest = balances(high)
        return np.where(np.abs(balance - end) <= 1e-9 * highest, np.exp(high * gaps.sum(axis=1)), np.nan)


@F.pandas_udf(DoubleType())
def _money_growth(start: pd.Series, end: pd.Series, days: pd.Series, flows: pd.Series) -> pd.Series:
    # padding with gaps and flows of 0 leaves a balance as it is
    gaps, amounts = np.zeros((2, len(start), max(map(len, days), default=0)))
    for i, (at, amount) in enumerate(zip(days, flows)):
        gaps[i, : len(at)], amounts[i, : len(at)] = np.diff(at, prepend=0), amount
    return pd.Series(money_weighted_growth(start.to_numpy(), end.to_numpy(), gaps, amounts))


def investor_returns(fact: DataFrame) -> DataFrame:
    """What investors' money earned in each fund, next to the growth of its quota.

    Both run from the fund's first to its last fact with a positive quota and positive net
    assets; funds with fewer than two give no row. ``money_growth`` is at the money-weighted
    rate: the constant daily rate at which the first net assets and all later flows end as
    the last net assets. It is null where no rate does this without a debt on the way.
    """
    daily = one_fact_per_day(fact.select("informe_id", "cnpj_fundo", "dt_comptc", "vl_quota", "vl_patrim_liq", "capt_liquida_dia"))
    whole = F.when((F.col("vl_quota") > 0) & (F.col("vl_patrim_liq") > 0), F.struct("dt_comptc", "vl_quota", "vl_patrim_liq"))
    flow = F.when(F.col("capt_liquida_dia") != 0, F.struct("dt_comptc", F.col("capt_liquida_dia").cast("double").alias("flow")))
    funds = daily.groupBy("cnpj_fundo").agg(F.min(whole).alias("first"), F.max(whole).alias("last"), F.collect_list(flow).alias("flows"))
    between = F.filter("flows", lambda x: (x["dt_comptc"] > F.col("first.dt_comptc")) & (x["dt_comptc"] <= F.col("last.dt_comptc")))
    end = F.struct(F.col("last.dt_comptc").alias("dt_comptc"), F.lit(0.0).alias("flow"))
    steps = funds.where("first.dt_comptc < last.dt_comptc").withColumn("steps", F.array_sort(F.concat(between, F.array(end))))
    amount = lambda column: F.col(column).cast("double")
    return steps.select(
        "cnpj_fundo", F.col("first.dt_comptc").alias("first_date"), F.col("last.dt_comptc").alias("last_date"),
        (amount("last.vl_quota") / amount("first.vl_quota")).alias("quota_growth"),
        _money_growth(
            amount("first.vl_patrim_liq"), amount("last.vl_patrim_liq"),
            F.transform("steps", lambda x: F.date_diff(x["dt_comptc"], F.col("first.dt_comptc")).cast("double")), F.col("steps.flow"),
        ).alias("money_growth"),
    )
