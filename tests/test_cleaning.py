"""Cleaning of small made-up registry and report files."""

from decimal import Decimal
import datetime as dt

import pytest

from fundlake.operators.conform import MissingColumnsError
from fundlake.operators.quality import gate
from fundlake.plans import cleaning, pipelines
from fundlake.sources.raw_zone import RawFiles
from helpers import lines_table

# Made-up registry files: a BOM header, a lower-case spaced header without CLASSE/SG_UF/MUNICIPIO.
REGISTRY = {
    "cad_1.csv": "ï»¿TP_FUNDO;CNPJ_FUNDO;DENOM_SOCIAL;CLASSE;SG_UF;MUNICIPIO\n"
    "FI;191;  FUNDO A ;Ações;SP;SÃO PAULO\n"
    "FI;00000000000191;FUNDO A BIS;ND;RJ;RIO\n"
    "FI;abc;BAD;ND;RJ;RIO\n"
    "FII;22.222.222/0001-22;FUNDO B;ND;;\n"
    "FII;33.333.333/0001-33;\"FUNDO \"\"C\"\";X\";nd;MG;BH\n",
    "cad_2.csv": " tp_fundo ; cnpj_fundo ; denom_social \n"
    "FIC;44444444000144;FUNDO D\n"
    "FIC;191;FUNDO A TRES\n",
}

# Made-up report files: an alias id column, reordered columns, decimal commas, dirt.
REPORTS = {
    "inf_202401.csv": "TP_FUNDO;CNPJ_FUNDO;DT_COMPTC;VL_TOTAL;VL_QUOTA;VL_PATRIM_LIQ;CAPTC_DIA;RESG_DIA;NR_COTST\n"
    "FI;191;2024-01-02;10;1,5;9;5;2;7\n"
    "FI;191;2024-01-02;99;9;9;9;9;9\n"
    "FI;191;2024-1-3;NA;inf;1.234,56;;N/A;3\n"
    "FI;191;2024-02-30;1;1;1;1;1;1\n"
    "FI;123456789012345;2024-01-02;1;1;1;1;1;1\n",
    "inf_202402.csv": "DT_COMPTC;CNPJ_FUNDO_CLASSE;ID_SUBCLASSE;VL_QUOTA;CAPTC_DIA\n"
    "2024-01-02;00.000.000/0001-91;S1;2;1\n"
    "2024-02-01;00.000.000/0001-91;S2;3;1e3\n",
}


@pytest.fixture(scope="module")
def registry(spark):
    return RawFiles(lines_table(spark, REGISTRY))


@pytest.fixture(scope="module")
def reports(spark):
    return RawFiles(lines_table(spark, REPORTS))


def test_registry_first_record_wins_and_nulls_are_filled(registry):
    got = {r["CNPJ_FUNDO"]: r.asDict() for r in cleaning.clean_fund_registry(registry).collect()}
    assert sorted(got) == ["00000000000191", "22222222000122", "33333333000133", "44444444000144"]
    a = got["00000000000191"]
    assert a["DENOM_SOCIAL"] == "  FUNDO A " and a["CLASSE"] == "Ações" and a["MUNICIPIO"] == "SÃO PAULO"
    assert got["22222222000122"]["CLASSE"] == "FII"
    assert got["22222222000122"]["SG_UF"] == "NÃO INFORMADO"
    assert got["33333333000133"]["DENOM_SOCIAL"] == 'FUNDO "C";X' and got["33333333000133"]["CLASSE"] == "nd"
    d = got["44444444000144"]
    assert d["CLASSE"] == "FIC" and d["SG_UF"] == "ND" and d["MUNICIPIO"] == "NÃO INFORMADO" and d["ADMIN"] == "NÃO INFORMADO"


def test_registry_quarantine_accounts_for_every_record(registry):
    q = {(r["file_name"], r["line_no"]): r["reason"] for r in cleaning.quarantine_rejected_registry(registry).collect()}
    assert q == {("cad_1.csv", 3): "duplicate", ("cad_1.csv", 4): "invalid_id", ("cad_2.csv", 3): "duplicate"}
    kept = cleaning.clean_fund_registry(registry).count()
    assert kept + len(q) == registry.data().count()


def test_daily_rows_per_file(reports):
    rows = {(r["CNPJ_FUNDO"], r["DT_COMPTC"], r["VL_TOTAL"]) for r in cleaning.clean_daily_reports(reports).collect()}
    d2, d3, f1 = dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 2, 1)
    assert rows == {("00000000000191", d2, Decimal(10)), ("00000000000191", d3, Decimal(0)),
                    ("00000000000191", d2, Decimal(0)), ("00000000000191", f1, Decimal(0))}
    first = [r for r in cleaning.clean_daily_tagged(reports).collect() if r["file_name"] == "inf_202401.csv" and r["DT_COMPTC"] == d2][0]
    assert first["VL_QUOTA"] == Decimal("1.5") and first["CAPT_LIQUIDA_DIA"] == Decimal(3)
    late = [r for r in cleaning.clean_daily_tagged(reports).collect() if r["DT_COMPTC"] == d3][0]
    assert (late["VL_QUOTA"], late["VL_PATRIM_LIQ"], late["CAPTC_DIA"], late["RESG_DIA"]) == (0, 0, 0, 0)


def test_daily_quarantine_reasons(reports):
    q = {(r["file_name"], r["line_no"]): r["reason"] for r in cleaning.quarantine_rejected_reports(reports).collect()}
    assert q == {("inf_202401.csv", 3): "duplicate", ("inf_202401.csv", 5): "invalid_date", ("inf_202401.csv", 6): "invalid_id"}


def test_cross_file_duplicates_and_processed_daily(reports):
    dups = cleaning.cross_file_duplicates(reports).collect()
    assert [(r["files"], r["copies"], r["same_values"]) for r in dups] == [(["inf_202401.csv", "inf_202402.csv"], 2, False)]
    daily = {(r["CNPJ_FUNDO"], r["DT_COMPTC"]): r["VL_QUOTA"] for r in pipelines.processed_daily(reports).collect()}
    assert daily[("00000000000191", dt.date(2024, 1, 2))] == Decimal("1.5")


def test_missing_date_column_fails_naming_columns(spark):
    rf = RawFiles(lines_table(spark, {"bad.csv": "CNPJ_FUNDO;VL_QUOTA\n191;1\n"}))
    with pytest.raises(MissingColumnsError, match="DT_COMPTC.*present"):
        cleaning.clean_daily_reports(rf)


def test_gate(spark):
    def run(keys, dataset="Cadastro Fundos"):
        df = spark.createDataFrame([(k,) for k in keys], "CNPJ_FUNDO string")
        return gate(df, dataset, "CNPJ_FUNDO").first().asDict()

    assert run([])["first_failure"] == "empty"
    r = run(["a", None])
    assert (r["null_keys"], r["first_failure"]) == (1, "null_keys")
    r = run(["a", "a", "a"])
    assert (r["duplicate_keys"], r["first_failure"], r["passed"]) == (2, "duplicate_keys", False)
    assert run(["a", "a", "a"], "Informe Diário")["passed"] is True


def test_stage_audit_law(registry, reports):
    rows = {(r["dataset"], r["stage"]): r["rows"] for r in cleaning.stage_audit(registry, reports).collect()}
    for ds, drops in (("registry", ["invalid_id", "duplicate"]), ("daily", ["invalid_id", "invalid_date", "duplicate"])):
        assert rows[(ds, "read")] == rows[(ds, "cleaned")] + sum(rows[(ds, s)] for s in drops)
    assert rows[("daily", "coerced_cells")] == 2  # "inf" and "1.234,56"


def test_cleaning_ignores_input_partitioning_and_chunk_size(spark, sf0001):
    from fundlake.sources.tables import read_table

    lines = read_table(spark, sf0001, "report_lines")
    base = cleaning.clean_daily_reports(RawFiles(lines))
    shuffled = cleaning.clean_daily_reports(RawFiles(lines.repartition(7), chunk_lines=50))
    assert base.count() == shuffled.count()
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_late_rows_and_subclass_counts(reports):
    late = [(r["file_name"], r["line_no"], r["watermark"], r["days_late"]) for r in cleaning.late_report_rows(reports).collect()]
    assert late == [("inf_202402.csv", 2, dt.date(2024, 1, 3), 1)]
    sub = {(r["cnpj_fundo"], r["dt_comptc"]): (r["records"], r["files"], r["subclasses"])
           for r in cleaning.subclass_report_counts(reports).collect()}
    assert sub == {("00000000000191", dt.date(2024, 1, 2)): (3, 2, 1)}


def test_merge_in_any_file_order_equals_one_merge(spark, work):
    def merged(order):
        target = f"{work}/merged_{'_'.join(order)}.parquet"
        out = None
        for name in order:
            # the later file lands later, whatever the order of merging
            landed = "2024-03-01 00:00:00" if name == "inf_202402.csv" else "2024-02-01 00:00:00"
            out = pipelines.merge_report_corrections(spark, RawFiles(lines_table(spark, {name: REPORTS[name]}, landed)), target)
        return sorted(map(tuple, out.collect()))

    a = merged(["inf_202401.csv", "inf_202402.csv"])
    b = merged(["inf_202402.csv", "inf_202401.csv"])
    assert a == b
    winners = {(r[0], r[1]): r[-1] for r in a}
    assert winners[("00000000000191", dt.date(2024, 1, 2))] == "inf_202402.csv"
