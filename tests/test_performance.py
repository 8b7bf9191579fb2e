"""Class indices and investors' returns against plain Python, on stored and on odd facts."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundlake.plans import performance
from fundlake.sources.tables import read_table

DATA = os.environ["TEST_DATA_DIR"]
FACT = "informe_id long, cnpj_fundo string, dt_comptc date, vl_quota decimal(18,6), vl_patrim_liq decimal(18,2), capt_liquida_dia decimal(18,2)"


@pytest.fixture(params=["sf0.01", "odd"])
def stored(request, spark):
    return [read_table(spark, os.path.join(DATA, request.param), name) for name in ("fund_daily", "fund_versions")]


def fund_days(fact):
    """Each fund's first-loaded (day, quota, net assets, flow), in order of days."""
    days = {}
    for r in sorted(fact.select("informe_id", "cnpj_fundo", "dt_comptc", "vl_quota", "vl_patrim_liq", "capt_liquida_dia").collect(), key=lambda r: r[0]):
        days.setdefault((r.cnpj_fundo, r.dt_comptc), tuple(float(v or 0) for v in r[3:]))
    funds = defaultdict(list)
    for (fund, day), values in sorted(days.items()):
        funds[fund].append((day, *values))
    return funds


def test_class_index(stored):
    fact, dim = stored
    classes = {r.cnpj_fundo: r.classe for r in sorted(dim.collect(), key=lambda r: r.fund_sk)}
    returns = defaultdict(list)
    for fund, days in fund_days(fact).items():
        if classes.get(fund) is not None:
            before = None
            for day, quota, assets, _ in days:
                if quota > 0 and assets > 0:
                    returns[classes[fund], day] += [(before[1], quota / before[0] - 1)] if before else []
                    before = quota, assets
    expected, last = {}, {}
    for (classe, day), found in sorted(returns.items()):
        mean = sum(w * x for w, x in found) / sum(w for w, _ in found) if found else 0
        last[classe] = last[classe] * (1 + mean) if classe in last else 100
        expected[classe, day] = (len(found), last[classe])
    got = {(r.classe, r.dt_comptc): (r.funds, r.index_value) for r in performance.class_return_index(fact, dim).collect()}
    assert set(got) == set(expected) and got
    for key, values in expected.items():
        assert got[key] == pytest.approx(values)


def test_investor_returns_lead_from_first_to_last_assets(stored):
    expected = {}
    for fund, days in fund_days(stored[0]).items():
        whole = [d for d in days if d[1] > 0 and d[2] > 0]
        if len(whole) > 1:
            expected[fund] = whole[0], whole[-1], [d for d in days if whole[0][0] < d[0] <= whole[-1][0]]
    got = {r.cnpj_fundo: r for r in performance.investor_returns(stored[0]).collect()}
    assert set(got) == set(expected) and any(r.money_growth for r in got.values())
    for fund, (first, last, later) in expected.items():
        r = got[fund]
        assert (r.first_date, r.last_date, r.quota_growth) == (first[0], last[0], pytest.approx(last[1] / first[1]))

        def balances(growth):
            kept, day = [first[2]], first[0]
            for d in later:
                kept.append(kept[-1] * growth ** ((d[0] - day).days / (last[0] - first[0]).days) + d[3])
                day = d[0]
            return kept

        if r.money_growth is not None:
            assert balances(r.money_growth)[-1] == pytest.approx(last[2], rel=1e-6) and min(balances(r.money_growth)) > -1e-3
        else:
            tried = [balances(10 ** (k / 50)) for k in range(-400, 400)]
            assert not any(min(a) >= 0 and min(b) >= 0 and (a[-1] - last[2]) * (b[-1] - last[2]) <= 0 for a, b in zip(tried, tried[1:]))


def test_investor_returns_of_single_funds(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    rows = [
        (1, "no flows", day(0), 1, 100, 5), (2, "no flows", day(9), 2, 150, None),
        (3, "lost, then refilled", day(0), 1, 100, 0), (4, "lost, then refilled", day(1), 1, 50, 80),
        (5, "doubled before the money came", day(0), 1, 100, 0), (6, "doubled before the money came", day(10), 2, 1200, 1000),
        (7, "doubled before the money came", day(20), 2, 1200, 0), (8, "doubled before the money came", day(20), 2, 9999, 0),
        (9, "one day", day(0), 1, 100, 0), (10, "no quota", day(0), None, 100, 0), (11, "no quota", day(1), 0, 100, 0),
    ]
    fact = spark.createDataFrame([(*r[:3], *[None if v is None else Decimal(v) for v in r[3:]]) for r in rows], FACT)
    got = {r.cnpj_fundo: (r.quota_growth, r.money_growth) for r in performance.investor_returns(fact).collect()}
    assert got["no flows"] == pytest.approx((2, 1.5)) and got["lost, then refilled"] == (1, None)
    assert got["doubled before the money came"][0] == 2 and 1 < got["doubled before the money came"][1] < 1.3 and len(got) == 3
    assert performance.investor_returns(fact.limit(0)).count() == 0


def test_bridge_adds_up_and_ignores_later_copies(stored):
    fact, dim = stored
    rows = performance.monthly_asset_bridge(fact, dim)
    assert rows.where("opening_assets + entered_assets - departed_assets + net_flow + market_effect <> closing_assets").count() == 0
    copies = fact.withColumn("informe_id", F.col("informe_id") + 10**12).withColumn("vl_patrim_liq", F.lit(1).cast("decimal(18,2)"))
    assert sorted(map(str, performance.monthly_asset_bridge(fact.unionByName(copies), dim).collect())) == sorted(map(str, rows.collect()))
