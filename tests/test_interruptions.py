"""Inputs and stops that must not lose rows: interrupted replacements, incomplete files."""

import pytest
from fundlake.plans.cleaning import coerced_measures
from fundlake.plans.pipelines import merge_report_corrections
from fundlake.sinks import parquet
from fundlake.sources.raw_zone import RawFiles
from helpers import lines_table, multiset

# made-up fund rows for the tests
HEADER = "CNPJ_FUNDO;DT_COMPTC;VL_QUOTA\n"
FIRST = HEADER + "12345678000190;2024-01-02;1\n12345678000190;2024-01-03;1\n"
CORRECTION = HEADER + "12345678000190;2024-01-03;2\n"


def test_a_stop_at_any_point_leaves_the_version_before(spark, work, monkeypatch):
    target = f"{work}/merged"
    merge_report_corrections(spark, RawFiles(lines_table(spark, {"a.csv": FIRST})), target)
    before = multiset(parquet.read_dataset(spark, target).collect())
    correction = lines_table(spark, {"b.csv": CORRECTION}, "2024-02-01 00:00:00")

    def stop(*_, **__):
        raise RuntimeError("stopped")

    for step in ("_write", "_publish"):
        with monkeypatch.context() as patched:
            patched.setattr(parquet, step, stop)
            with pytest.raises(RuntimeError):
                merge_report_corrections(spark, RawFiles(correction), target)
        assert multiset(parquet.read_dataset(spark, target).collect()) == before
    merged = merge_report_corrections(spark, RawFiles(correction), target).collect()
    assert sorted((str(r.DT_COMPTC), int(r.VL_QUOTA)) for r in merged) == [("2024-01-02", 1), ("2024-01-03", 2)]


def test_of_two_writers_one_fails(spark, work):
    path = f"{work}/rows"
    parquet.append(spark.range(3), path)
    before = parquet.current_version(spark, path)
    parquet.append(spark.range(3, 5), path)
    with pytest.raises(IOError):
        parquet._publish(spark, path, before)
    assert parquet.read_dataset(spark, path).count() == 5


def test_an_adopted_dataset_stays_as_it_is(spark, work):
    spark.range(4).write.parquet(f"{work}/stored")
    parquet.adopt(spark, f"{work}/stored", f"{work}/own")
    parquet.append(spark.range(4, 6), f"{work}/own")
    assert parquet.read_dataset(spark, f"{work}/own").count() == 6 and spark.read.parquet(f"{work}/stored").count() == 4


def test_no_dataset_where_nothing_was_written(spark, work):
    assert not parquet.dataset_exists(spark, f"{work}/none") and not parquet.dataset_exists(spark, f"{work}/no/folder")


def test_header_only_file_has_zero_counts(spark):
    found = coerced_measures(RawFiles(lines_table(spark, {"a.csv": FIRST, "empty.csv": HEADER}))).collect()
    assert sorted(tuple(r) for r in found) == [("a.csv", "VL_QUOTA", 2, 0, 0), ("empty.csv", "VL_QUOTA", 0, 0, 0)]
