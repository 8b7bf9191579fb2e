"""Flow outliers, risk against the class, and the dimension's history, against plain Python."""

import datetime as dt
import os
from collections import defaultdict
from fractions import Fraction
from statistics import mean, median, stdev

import pytest
from pyspark.sql import functions as F

from fundlake.plans import metrics, warehouse
from fundlake.sources.tables import read_table

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["sf0.01", "sf0.001"])
def stored(request, spark):
    return [read_table(spark, os.path.join(DATA, request.param), name) for name in ("fund_daily", "fund_versions")]


def per_fund(fact, column):
    """Each fund's first-loaded value of each day, in order of days."""
    days = {}
    for r in sorted(fact.select("informe_id", "cnpj_fundo", "dt_comptc", column).collect()):
        days.setdefault((r.cnpj_fundo, r.dt_comptc), r[column])
    funds = defaultdict(list)
    for (fund, day), value in sorted(days.items()):
        funds[fund].append((day, value))
    return funds


def test_flow_outliers(stored):
    expected = {}
    for fund, days in per_fund(stored[0], "capt_liquida_dia").items():
        flows = [(day, Fraction(v)) for day, v in days if v is not None]
        for i, (day, flow) in enumerate(flows):
            before = [v for _, v in flows[max(0, i - 60) : i]]
            if len(before) < 20:
                continue
            middle = median(before)
            apart = [abs(v - middle) for v in before]
            spread = 1.4826 * float(median(apart)) or 1.2533 * float(mean(apart))
            score = float(flow - middle) / spread if spread else None
            if (abs(score) > 10) if spread else flow != middle:
                expected[fund, day] = (float(middle), spread, score)
    found = {(r.cnpj_fundo, r.dt_comptc): (r.median_flow, r.spread, r.score) for r in metrics.fund_flow_outliers(stored[0]).collect()}
    assert expected and set(found) == set(expected)
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)


def test_turned_flows_only_change_signs(stored):
    fact = stored[0]
    rows = {(r.cnpj_fundo, r.dt_comptc): (r.spread, r.score) for r in metrics.fund_flow_outliers(fact).collect()}
    turned = fact.withColumn("capt_liquida_dia", (-F.col("capt_liquida_dia")).cast("decimal(18,2)"))
    assert {(r.cnpj_fundo, r.dt_comptc): (r.spread, r.score and -r.score) for r in metrics.fund_flow_outliers(turned).collect()} == rows


def test_risk_against_the_class(stored):
    fact, dim = stored
    classes = {}
    for r in sorted(dim.where("is_current").collect()):
        classes[r.cnpj_fundo] = r.classe
    returns = {}
    for fund, days in per_fund(fact, "vl_quota").items():
        quotas = [(day, float(v)) for day, v in days if v is not None and v > 0]
        if classes.get(fund) is not None:
            returns[fund] = [(day, v / before - 1) for (_, before), (day, v) in zip(quotas, quotas[1:])]
    market = defaultdict(list)
    for fund, rows in returns.items():
        for day, x in rows:
            market[classes[fund], day].append(x)
    found = {r.cnpj_fundo: r for r in metrics.fund_risk_vs_class(fact, dim).collect()}
    assert set(found) == {fund for fund, rows in returns.items() if len(rows) > 1} and found
    for fund, r in found.items():
        own, other = [x for _, x in returns[fund]], [mean(market[classes[fund], day]) for day, _ in returns[fund]]
        scale = 252**0.5 * 100
        assert (r.classe, r.returns) == (classes[fund], len(own))
        assert r.volatility_pct == pytest.approx(stdev(own) * scale, abs=1e-4)
        assert r.tracking_error_pct == pytest.approx(stdev(a - b for a, b in zip(own, other)) * scale, abs=1e-4)
        a, b = mean(own), mean(other)
        variance = sum((y - b) ** 2 for y in other)
        assert r.beta == pytest.approx(sum((x - a) * (y - b) for x, y in zip(own, other)) / variance, abs=1e-4)


def test_history_agrees_with_the_join_by_date(spark, stored):
    fact, dim = stored
    day = dt.date(2024, 1, 31)
    shown = {r.cnpj_fundo: r.fund_sk for r in warehouse.history_as_of(dim, day).collect()}
    joined = warehouse.point_in_time_fund_join(fact.where(F.col("dt_comptc") == F.lit(day)), dim).collect()
    assert joined and all(r.fund_sk == shown.get(r.cnpj_fundo) for r in joined)
    assert warehouse.history_as_of(dim, "1999-01-01").count() == 0 and set(warehouse.history_as_of(dim, day).columns) == set(dim.columns)
