"""The history of reported values: what was known when, whatever the steps it was recorded in."""

import os

import pytest
from pyspark.sql import functions as F

from fundlake.plans import history, jobs
from fundlake.plans.pipelines import LoadRejected, merge_report_corrections
from fundlake.sinks import parquet
from fundlake.sources.raw_zone import RawFiles
from fundlake.sources.tables import read_table
from helpers import lines_table, multiset

# made-up fund rows for the tests
A, B = "12345678000190", "22345678000190"
HEADER = "CNPJ_FUNDO;DT_COMPTC;VL_QUOTA\n"


def landed(spark, day, files):
    return lines_table(spark, {name: HEADER + text for name, text in files.items()}, f"2024-0{day}-01 10:00:00")


def test_values_that_change_back_and_files_that_land_together(spark, work):
    steps = [
        landed(spark, 2, {"a.csv": f"{A};2024-01-02;1\n{A};2024-01-02;5\n{B};2024-01-31;7\nx;2024-01-02;1\n"}),
        landed(spark, 3, {"b.csv": f"{A};2024-01-02;2\n", "c.csv": f"{A};2024-01-02;3\n{B};2024-01-31;7\n"}),
        landed(spark, 4, {"d.csv": f"{A};2024-01-02;3.0\n", "e.csv": f"{B};2024-02-01;1\n"}),
        landed(spark, 5, {"f.csv": f"{A};2024-01-02;1\n"}),
    ]
    lines = steps[0].union(steps[1]).union(steps[2]).union(steps[3])
    assert history.record_report_values(spark, f"{work}/once", lines) == [f"{x}.csv" for x in "abcdef"]
    for n, step in enumerate(steps):
        seen = lines.where(F.month("landed_at") <= n + 2)
        assert history.record_report_values(spark, f"{work}/steps", seen) == sorted({r.file_name for r in step.collect()})
        assert history.record_report_values(spark, f"{work}/steps", seen) == []
    once, stepped = [parquet.read_dataset(spark, f"{work}/{name}").select(*history.COLUMNS) for name in ("once", "steps")]
    assert multiset(once.collect()) == multiset(stepped.collect())
    rows = sorted((r.KNOWN_FROM.month, r.KNOWN_TO and r.KNOWN_TO.month, int(r.VL_QUOTA), r.FILE_NAME) for r in once.where(F.col("CNPJ_FUNDO") == A).collect())
    assert rows == [(2, 3, 1, "a.csv"), (3, 5, 3, "c.csv"), (5, None, 1, "f.csv")]
    assert once.where(F.col("CNPJ_FUNDO") == B).count() == 2
    late = landed(spark, 4, {"late.csv": f"{A};2024-01-02;9\n"})
    version = parquet.current_version(spark, f"{work}/once")
    with pytest.raises(LoadRejected, match="late.csv"):
        history.record_report_values(spark, f"{work}/once", lines.union(late))
    assert parquet.current_version(spark, f"{work}/once") == version


def test_what_was_known_equals_the_merged_files_of_that_time(spark, work):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines = read_table(spark, folder, "report_lines")
    found = parquet.stage(jobs.report_value_history(spark, folder), work, "history")
    assert found.where("KNOWN_TO IS NOT NULL").count() > 0
    for moment in ("2024-10-15 00:00:00", "2024-12-31 00:00:00"):
        before = lines.where(F.col("landed_at") <= F.lit(moment).cast(lines.schema["landed_at"].dataType))
        merged = merge_report_corrections(spark, RawFiles(before), f"{work}/merged-{moment[:10]}")
        values = merged.columns[:-1]
        assert multiset(history.known_at(found, moment).select(*values).collect()) == multiset(merged.select(*values).collect())
