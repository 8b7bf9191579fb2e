"""Upkeep of stored tables: whole steps or none, and nothing the second time. All fund rows are made up."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from fundlake.plans import cleaning, upkeep
from fundlake.plans.pipelines import DAILY_FILE, LoadRejected, process_csv_folder, process_raw_zone
from fundlake.schemas import DIM_DATE, DIM_FUND, FACT_INFORME
from fundlake.sinks import parquet
from fundlake.sources.raw_zone import RawFiles
from helpers import lines_table, multiset

A, B, C = "12345678000190", "22345678000190", "32345678000190"
HEADER = "CNPJ_FUNDO;DT_COMPTC;VL_QUOTA;CAPTC_DIA;RESG_DIA;NR_COTST\n"


def fact(i, fund, day, quota="1", taken="5", left="2"):
    return (i, fund, dt.date.fromisoformat(day), Decimal("9.5"), Decimal(quota), None, Decimal(taken), Decimal(left), 3, Decimal(taken) - Decimal(left))


@pytest.fixture()
def facts(spark, work):
    path = f"{work}/facts"
    rows = [fact(1, A, "2024-01-02"), fact(2, A, "2024-01-02"), fact(3, A, "2024-02-01"), fact(4, B, "2024-03-01")]
    parquet.replace_dataset(spark.createDataFrame(rows, FACT_INFORME), path)
    return path


def test_restated_facts_keep_stored_values_where_nothing_was_reported(spark, facts):
    before = parquet.read_dataset(spark, facts).collect()
    first = lines_table(spark, {"a.csv": HEADER + f"{A};2024-01-02;7;8;8;8\n{C};2024-01-02;1;1;1;1\n{B};2024-03-01;1;5;2;3\n"})
    later = lines_table(spark, {"b.csv": HEADER + f"{A};2024-01-02;2.5;;x;4.5\n{A};2024-01-02;9;9;9;9\n"}, "2024-02-01 00:00:00")
    report = RawFiles(first.union(later))
    assert upkeep.restate_stored_facts(spark, facts, report) == [202401]
    after = {r.informe_id: r.asDict() for r in parquet.read_dataset(spark, facts).collect()}
    for old in before:
        new = old.asDict() | ({"vl_quota": Decimal("2.5"), "nr_cotst": 5} if old.informe_id < 3 else {})
        assert after.pop(old.informe_id) == new
    assert not after
    version = parquet.current_version(spark, facts)
    assert upkeep.restate_stored_facts(spark, facts, report) == [] and parquet.current_version(spark, facts) == version
    # only the month that changes gets a new folder
    more = lines_table(spark, {"c.csv": HEADER + f"{A};2024-02-01;3;9;1;3\n"})
    assert upkeep.restate_stored_facts(spark, facts, RawFiles(more)) == [202402]
    same = set(version.folders) & set(parquet.current_version(spark, facts).folders)
    assert sorted(f[-6:] for f in same) == ["202401", "202403"]
    assert [r.capt_liquida_dia for r in parquet.read_dataset(spark, facts, [202402]).collect()] == [Decimal(8)]


def test_a_value_that_does_not_fit_changes_nothing(spark, facts):
    version = parquet.current_version(spark, facts)
    bad = lines_table(spark, {"a.csv": HEADER + f"{A};2024-01-02;2;{10**17};1;4\n{B};2024-03-01;2;1;1;1\n"})
    with pytest.raises(LoadRejected, match=A):
        upkeep.restate_stored_facts(spark, facts, RawFiles(bad))
    assert parquet.current_version(spark, facts) == version


def test_calendar_covers_every_report_date_once(spark, work, facts):
    path, stored = f"{work}/dates", parquet.read_dataset(spark, facts)
    assert upkeep.extend_calendar(spark, path, stored.limit(0), "2024-02-01", "2024-02-03") == 3
    assert upkeep.extend_calendar(spark, path, stored, "2024-02-01", "2024-02-03") == 57
    assert upkeep.extend_calendar(spark, path, stored, "2024-02-01", "2024-02-03") == 0
    days = sorted(r.full_date for r in parquet.read_dataset(spark, path).collect())
    assert days == [dt.date(2024, 1, 2) + dt.timedelta(i) for i in range(60)]
    # a stored day under another key breaks a rule, so nothing is added
    parquet.append(spark.createDataFrame([(1, days[0], 2, 1, "January", 1, 2024)], DIM_DATE), path)
    version = parquet.current_version(spark, path)
    with pytest.raises(LoadRejected, match="full_date unique: 2"):
        upkeep.extend_calendar(spark, path, stored, "2024-01-01", "2024-12-31")
    assert parquet.current_version(spark, path) == version


def test_registry_snapshots_resume_after_a_stop(spark, work, monkeypatch):
    header = "CNPJ_FUNDO;DENOM_SOCIAL;TP_FUNDO\n"
    days = {"2024-03-01": f"{A};One;FI\n{B};Two;FI\n", "2024-04-01": f"{A};Uno;FI\n", "2024-05-01": f"{A};One;FI\n{C};Three;FI\n"}
    snapshots = [lines_table(spark, {f"cad_fi_{day}.csv": header + rows}, f"{day} 10:00:00") for day, rows in days.items()]
    lines = snapshots[0].union(snapshots[1]).union(snapshots[2])
    results = []
    for name, stops in (("whole", ()), ("stopped", days)):
        path = f"{work}/{name}"
        parquet.replace_dataset(spark.createDataFrame([], DIM_FUND), path)
        for day in stops:
            apply = upkeep.scd2_apply

            def until(registry, dim, as_of):
                if as_of > day:
                    raise RuntimeError("stopped")
                return apply(registry, dim, as_of)

            with monkeypatch.context() as patched:
                patched.setattr(upkeep, "scd2_apply", until)
                if day == "2024-05-01":
                    assert upkeep.replay_registry_snapshots(spark, path, lines) == [day]
                else:
                    with pytest.raises(RuntimeError):
                        upkeep.replay_registry_snapshots(spark, path, lines)
        assert upkeep.replay_registry_snapshots(spark, path, lines) == ([] if stops else list(days))
        results.append(sorted(parquet.read_dataset(spark, path).collect()))
    assert results[0] == results[1] and [r.denom_social for r in results[0] if r.cnpj_fundo == A] == ["One", "Uno", "One"]
    assert [(r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current) for r in results[0] if r.cnpj_fundo == A] == [(3, 3, False), (4, 4, False), (5, None, True)]
    assert sum(r.is_current for r in results[0]) == 3


def test_folder_of_files_gives_the_datasets_of_the_raw_tables(spark, work, caplog):
    reports = {"inf_diario_fi_1.csv": HEADER + f"{A};2024-01-02;1;1;1;1\n{A};2024-01-02;2;1;1;1\n", "inf_diario_fi_2.csv": HEADER + f"{A};2024-01-02;3;1;1;1\n{B};2024-01-02;3;1;1;1\n", "inf_diario_fi_3.csv": HEADER}
    registry = {"cad_fi_1.csv": "CNPJ_FUNDO;DENOM_SOCIAL\n" + f'{A};"Two\nlines; ""é"""\n{A};Again\nx;None\n'}
    tables = Path(work) / "csv"
    tables.mkdir()
    for name, text in (registry | reports | {"other.csv": "x\n"}).items():
        (tables / name).write_bytes(text.encode("latin-1"))
    found = process_csv_folder(spark, str(tables), f"{work}/a").collect()
    assert sorted(tuple(r)[::2] for r in found) == [("cad_fi_1.csv", 3), ("inf_diario_fi_1.csv", 2), ("inf_diario_fi_2.csv", 2), ("inf_diario_fi_3.csv", 0)]
    assert {r.file_name: r.rows_written for r in found} == {"cad_fi_1.csv": 1, "inf_diario_fi_1.csv": 1, "inf_diario_fi_2.csv": 1, "inf_diario_fi_3.csv": 0}
    process_raw_zone(spark, RawFiles(lines_table(spark, registry)), RawFiles(lines_table(spark, reports)), f"{work}/b").collect()
    for name in parquet.list_names(spark, f"{work}/b"):
        assert multiset(parquet.read_dataset(spark, f"{work}/a/{name}").collect()) == multiset(parquet.read_dataset(spark, f"{work}/b/{name}").collect())
    (tables / "cad_fi_1.csv").rename(tables / "moved.txt")
    version = parquet.current_version(spark, f"{work}/a/cad_fi_processed.parquet")
    assert process_csv_folder(spark, str(tables), f"{work}/a").count() == 3 and "no files named cad_fi" in caplog.text
    assert parquet.current_version(spark, f"{work}/a/cad_fi_processed.parquet") == version and DAILY_FILE in parquet.list_names(spark, f"{work}/a")


def test_subclass_totals_count_each_subclass_once(spark):
    header = "CNPJ_FUNDO_CLASSE;ID_SUBCLASSE;DT_COMPTC;VL_TOTAL;CAPTC_DIA;RESG_DIA;NR_COTST\n"
    files = {"a.csv": header + f"{A};S1;2024-01-02;1;5;1;1\n{A};S1;2024-01-02;100;5;1;1\n{A};;2024-01-02;2;5;1;1\n", "b.csv": header + f"{A};S2;2024-01-02;4;5;2;1\n{A};NA;2024-01-02;800;5;1;1\n{B};;x;1;1;1;1\n"}
    rows = cleaning.class_totals_from_subclasses(RawFiles(lines_table(spark, files))).collect()
    assert [(r.cnpj_fundo, r.subclasses, r.vl_total, r.vl_patrim_liq, r.nr_cotst, r.capt_liquida_dia) for r in rows] == [(A, 3, 7, 0, 3, 11)]
