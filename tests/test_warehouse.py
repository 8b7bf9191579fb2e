"""Star-schema loads: new funds, reruns, rejected loads, keys and type-2 versions."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundlake.operators.warehouse import assign_keys, build_dim_date
from fundlake.plans import cleaning, pipelines, warehouse
from fundlake.sources.raw_zone import RawFiles
from helpers import lines_table

# Made-up raw files: fund A is stored already, B is new; C's quota is too large for decimal(18,6).
REGISTRY = {"cad.csv": "CNPJ_FUNDO;DENOM_SOCIAL;TP_FUNDO;SG_UF\n191;FUNDO A NOVO NOME;FI;\n292;FUNDO B;FII;RJ\n"}
REPORTS = {
    "inf_1.csv": "CNPJ_FUNDO;DT_COMPTC;VL_QUOTA;CAPTC_DIA;RESG_DIA;NR_COTST\n"
    "191;2024-01-02;1,25;10;2;2,5\n292;2024-01-02;2;0;0;1\n393;2024-01-02;3;0;0;1\n191;2024-01-03;1,3;0;0;3\n",
}
OVERFLOW = {"inf_2.csv": "CNPJ_FUNDO;DT_COMPTC;VL_QUOTA\n292;2024-01-04;1e13\n"}


def stored(spark):
    dim = spark.createDataFrame(
        [(7, "00000000000191", "FUNDO A", "FI", "FI", None, None, None, "SP", "X", dt.date(2020, 1, 1), None, True)],
        "fund_sk bigint, cnpj_fundo string, denom_social string, classe string, tp_fundo string, publico_alvo string, "
        "admin string, gestor string, sg_uf string, municipio string, valid_from date, valid_to date, is_current boolean",
    )
    fact = spark.createDataFrame(
        [(40, "00000000000191", dt.date(2024, 1, 2), None, Decimal("1.200000"), None, None, None, 1, None)],
        "informe_id bigint, cnpj_fundo string, dt_comptc date, vl_total decimal(18,2), vl_quota decimal(18,6), "
        "vl_patrim_liq decimal(18,2), captc_dia decimal(18,2), resg_dia decimal(18,2), nr_cotst int, capt_liquida_dia decimal(18,2)",
    )
    return dim, fact


def load(spark, work, reports=REPORTS):
    registry, report = RawFiles(lines_table(spark, REGISTRY)), RawFiles(lines_table(spark, reports))
    return pipelines.load_star_schema(
        spark, cleaning.clean_registry_tagged(registry), pipelines.processed_daily(report),
        pipelines.Warehouse(work), f"{work}/stage", "2025-02-03",
    )


def test_load_then_reload(spark, work):
    dim, fact = stored(spark)
    wh = pipelines.Warehouse(work)
    pipelines.seed_warehouse(spark, wh, dim, fact)
    first = {r["table_name"]: r["rows_added"] for r in load(spark, work).collect()}
    assert first == {"dim_fund": 1, "dim_date": 366, "fact_informe_diario": 2}
    d = {r["cnpj_fundo"]: r.asDict() for r in wh.read(spark, "dim_fund").collect()}
    assert d["00000000000191"]["denom_social"] == "FUNDO A"  # a stored fund is never offered again
    b = d["00000000000292"]
    assert (b["fund_sk"], b["sg_uf"], b["valid_from"], b["valid_to"], b["is_current"]) == (8, "RJ", dt.date(2025, 2, 3), None, True)
    facts = {(r["cnpj_fundo"], r["dt_comptc"].day): r.asDict() for r in wh.read(spark, "fact_informe_diario").collect()}
    assert facts[("00000000000191", 2)]["informe_id"] == 40  # stored rows win
    new_a = facts[("00000000000191", 3)]
    assert new_a["informe_id"] > 40 and new_a["vl_quota"] == Decimal("1.300000") and new_a["nr_cotst"] == 3
    assert ("00000000000393", 2) not in facts  # unknown fund
    second = {r["table_name"]: r["rows_added"] for r in load(spark, work).collect()}
    assert second == {"dim_fund": 0, "dim_date": 0, "fact_informe_diario": 0}


def test_overflow_rejects_whole_load(spark, work):
    dim, fact = stored(spark)
    wh = pipelines.Warehouse(work)
    pipelines.seed_warehouse(spark, wh, dim, fact)
    with pytest.raises(pipelines.LoadRejected):
        load(spark, work, {**REPORTS, **OVERFLOW})
    assert wh.read(spark, "fact_informe_diario").count() == 1 and not wh.has_table(spark, "dim_date")


def test_assign_keys_are_gap_free_in_order(spark):
    rows = spark.createDataFrame([(f"f{i:03d}", i) for i in range(50)], "k string, o int").repartition(7)
    got = assign_keys(rows, ["o"], 100, "sk").orderBy("o").collect()
    assert [r["sk"] for r in got] == list(range(101, 151))


def test_calendar(spark):
    cal = build_dim_date(spark)
    assert cal.count() == 366
    r = cal.where(F.col("full_date") == dt.date(2024, 2, 29)).first()
    assert tuple(r) == (20240229, dt.date(2024, 2, 29), 29, 2, "February", 1, 2024)
    assert build_dim_date(spark, "2024-02-01", "2024-01-01").count() == 0


def test_scd2_apply_is_idempotent(spark):
    dim, _ = stored(spark)
    registry = RawFiles(lines_table(spark, REGISTRY))
    reg = cleaning.clean_registry_tagged(registry)
    once = warehouse.scd2_apply(reg, dim, "2025-02-03")
    rows = {(r["cnpj_fundo"], r["is_current"]): r.asDict() for r in once.collect()}
    old = rows[("00000000000191", False)]
    assert old["valid_to"] == dt.date(2025, 2, 2) and old["fund_sk"] == 7
    assert rows[("00000000000191", True)]["denom_social"] == "FUNDO A NOVO NOME"
    assert rows[("00000000000191", True)]["sg_uf"] == "ND"
    twice = warehouse.scd2_apply(reg, once, "2025-02-04")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_create_star_schema_declares_tables(spark, work):
    from fundlake.schemas import TABLES, create_star_schema

    create_star_schema(spark, work)
    for name, schema in TABLES.items():
        assert [f.name for f in spark.table(name).schema.fields] == schema.fieldNames()
        assert spark.table(name).count() == 0


def test_backfill_checks_stored_facts_once(spark, work, monkeypatch):
    wh, checked = pipelines.Warehouse(work), []
    pipelines.seed_warehouse(spark, wh, *stored(spark))
    check = pipelines.check_constraints
    monkeypatch.setattr(pipelines, "check_constraints", lambda s, dim, fact, dates: checked.append(fact.count()) or check(s, dim, fact, dates))
    months = {"inf_3.csv": "CNPJ_FUNDO;DT_COMPTC\n" + "".join(f"191;2024-{m:02d}-05\n" for m in (1, 2, 3))}
    daily = pipelines.processed_daily(RawFiles(lines_table(spark, months)))
    added = pipelines.backfill_by_month(spark, None, daily, wh, f"{work}/stage", "2025-02-03").collect()
    assert [tuple(r) for r in added] == [(202401, 1, 2), (202402, 1, 3), (202403, 1, 4)] and checked == [2, 1, 1]
    assert check(spark, wh.read(spark, "dim_fund"), wh.read(spark, "fact_informe_diario")).where("violations > 0").isEmpty()


def test_new_facts_are_written_once(spark, work):
    pipelines.seed_warehouse(spark, pipelines.Warehouse(work), *stored(spark))
    load(spark, work)
    assert not [name for name in os.listdir(f"{work}/stage") if name.startswith("new_facts")]
    assert pipelines.Warehouse(work).read(spark, "fact_informe_diario").count() == 3
