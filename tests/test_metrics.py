"""Hand-worked return, moving-average and drawdown cases."""

import datetime as dt
from decimal import Decimal

import pytest

from fundlake.plans import metrics

# Made-up funds: A has a current and an expired version, B a current one, C only an expired one.
FACTS = [
    ("A", 2, "100", "1000"), ("A", 3, "110", "10"), ("A", 4, "99", "20"), ("A", 5, "99", "-30"), ("A", 8, "0", "40"),
    ("A", 9, "120", "50"), ("A", 10, "90", "60"), ("A", 11, "120", "70"), ("A", 12, "126", "80"),
    ("B", 2, "0", "0"), ("C", 2, "800", "0"), ("C", 3, "799", "0"),
]
VERSIONS = [(1, "A", "Fund A", True), (2, "A", "Fund A old", False), (3, "B", "Fund B", True), (4, "C", "Fund C", False)]


@pytest.fixture(scope="module")
def tables(spark):
    fact = spark.createDataFrame(
        [(i + 1, f, dt.date(2024, 1, d), Decimal(q), Decimal(n)) for i, (f, d, q, n) in enumerate(FACTS)],
        "informe_id bigint, cnpj_fundo string, dt_comptc date, vl_quota decimal(18,6), capt_liquida_dia decimal(18,2)",
    )
    dim = spark.createDataFrame(VERSIONS, "fund_sk bigint, cnpj_fundo string, denom_social string, is_current boolean")
    return fact, dim


def test_daily_return_sma(tables):
    fact, dim = tables
    got = {(r["cnpj_fundo"], r["dt_comptc"].day): (r["retorno_diario_pct"], r["media_movel_captacao_7d"])
           for r in metrics.daily_return_sma(fact, dim).collect()}
    assert got == {
        ("A", 3): (10.0, 10.0), ("A", 4): (-10.0, 15.0), ("A", 5): (0.0, 0.0), ("A", 8): (-100.0, 10.0),
        ("A", 9): (None, 18.0), ("A", 10): (-25.0, 25.0), ("A", 11): (33.3333, 31.43), ("A", 12): (5.0, 41.43),
    }


def test_drawdown(tables):
    fact, _ = tables
    rows = metrics.drawdown(fact).collect()
    got = {(r["cnpj_fundo"], r["dt_comptc"].day): (float(r["cota_maxima_historica"]), r["drawdown_pct"]) for r in rows}
    assert got[("A", 8)] == (110.0, -100.0) and got[("A", 10)] == (120.0, -25.0) and got[("C", 3)] == (800.0, -0.13)
    assert got[("B", 2)] == (0.0, None) and rows[-1]["cnpj_fundo"] == "B"
    assert rows[0]["drawdown_pct"] == -100.0


def test_max_drawdown_per_fund(tables):
    fact, _ = tables
    got = {r["cnpj_fundo"]: r.asDict() for r in metrics.max_drawdown_per_fund(fact).collect()}
    assert got["A"]["max_drawdown_pct"] == -100.0 and got["A"]["trough_date"].day == 8
    assert got["A"]["peak_quota"] == Decimal("110") and got["A"]["peak_date"].day == 3
    assert "B" not in got and got["C"]["max_drawdown_pct"] == -0.13


def test_period_keeps_earlier_rows_in_windows(tables):
    fact, dim = tables
    whole = {(r["cnpj_fundo"], r["dt_comptc"]): tuple(r) for r in metrics.daily_return_sma(fact, dim).collect()}
    part = metrics.daily_return_sma_period(fact, dim, "2024-01-09", "2024-01-11").collect()
    assert {(r["cnpj_fundo"], r["dt_comptc"]): tuple(r) for r in part} == {
        k: v for k, v in whole.items() if dt.date(2024, 1, 9) <= k[1] <= dt.date(2024, 1, 11)
    }
