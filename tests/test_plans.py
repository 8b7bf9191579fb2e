"""Plan shapes: shuffles, pushed filters and no Python operators in the analytics."""

import re

import pytest

from fundlake.operators import warehouse
from fundlake.plans import jobs
from fundlake.sources.records import record_texts, spanning_lines, split_fields, with_fields
from fundlake.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_shuffles_once_for_both_windows(spark, sf001):
    p = plan(jobs.daily_return_sma(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 1
    assert "BroadcastHashJoin" in p


def test_period_filters_reach_the_scan(spark, sf001):
    p = plan(jobs.drawdown_period(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(dt_comptc", p)
    lookup = plan(jobs.fund_lookup(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*In\(cnpj_fundo", lookup)


@pytest.mark.parametrize("name", [
    "daily_return_sma", "drawdown", "max_drawdown_per_fund", "monthly_fund_summary", "top_funds_by_return",
    "class_daily_flows", "point_in_time_fund_join", "report_gaps", "approx_return_quantiles",
])
def test_no_python_in_analytics(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "Python" not in p and "ArrowEval" not in p


def test_decoding_shuffles_no_text(spark, sf001, work):
    lines = read_table(spark, sf001, "registry_lines")
    spanning_lines(lines).write.parquet(f"{work}/spans")
    spans = spark.read.parquet(f"{work}/spans")
    assert spans.count() > 0
    whole = plan(with_fields(record_texts(lines, spans))).split("Union")[1].split("HashAggregate")[0]
    assert "BroadcastHashJoin" in whole and "Exchange hashpartitioning" not in whole


def test_keys_are_assigned_in_one_shuffle(spark, work, monkeypatch):
    plans = []
    monkeypatch.setattr(warehouse, "stage", lambda df, *_: plans.append(plan(df)) or df.cache())
    keyed = warehouse.assign_keys(spark.range(5000).selectExpr("(id * 7919) % 5000 AS x", "id"), ["x"], 100, "key", work)
    assert [(r.x, r.key) for r in keyed.orderBy("x").collect()] == [(i, 101 + i) for i in range(5000)]
    assert plans[0].count("Exchange") == plans[0].count("Exchange rangepartitioning") == 1


def test_distinct_counts_take_only_repeated_fund_days(spark, sf001):
    p = plan(jobs.subclass_report_counts(spark, sf001))
    assert "LeftSemi" in p.split("Expand")[1]


def test_fields_without_quotes_are_split_plainly(spark):
    texts = ["a;b", ";", "a;;b;", "x", 'a;"b;""c"', 'a"b;c', "é; 1 "]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    fields = df.select(split_fields(df["text"]).alias("f"))
    assert [r.f for r in fields.collect()] == [["a", "b"], ["", ""], ["a", "", "b", ""], ["x"], ["a", 'b;"c'], ['a"b', "c"], ["é", " 1 "]]
    assert "split(text" in plan(fields)
