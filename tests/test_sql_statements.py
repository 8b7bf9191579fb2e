"""Each job with an SQL statement returns exactly what DuckDB computes from the same tables."""

import duckdb
import pytest

from fundlake.plans import jobs, sql_statements
from helpers import multiset

from conftest import DATA_ROOT


def duck(sf_dir, sql):
    con = duckdb.connect()
    for t in ("fund_daily", "fund_versions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sql_statements.names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_its_sql(spark, name, scale):
    d = f"{DATA_ROOT}/{scale}"
    expected = duck(d, sql_statements.load(name))
    got = getattr(jobs, name)(spark, d).collect()
    assert multiset(got) == multiset(expected)


def test_drawdown_is_sorted_worst_first_nulls_last(spark, sf001):
    vals = [r["drawdown_pct"] for r in jobs.drawdown(spark, sf001).collect()]
    present = [v for v in vals if v is not None]
    assert present == sorted(present)
    assert all(v is None for v in vals[len(present):])
    assert all(v <= 0 for v in present)
    assert not any(str(v) == "-0.0" for v in present)
