"""The star schema: table layouts, constraints and the casts applied on load."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession, functions as F, types as T

DIM_FUND = T.StructType([
    T.StructField("fund_sk", T.LongType(), False),
    T.StructField("cnpj_fundo", T.StringType(), False),
    T.StructField("denom_social", T.StringType(), False),
    T.StructField("classe", T.StringType()),
    T.StructField("tp_fundo", T.StringType()),
    T.StructField("publico_alvo", T.StringType()),
    T.StructField("admin", T.StringType()),
    T.StructField("gestor", T.StringType()),
    T.StructField("sg_uf", T.StringType()),
    T.StructField("municipio", T.StringType()),
    T.StructField("valid_from", T.DateType(), False),
    T.StructField("valid_to", T.DateType()),
    T.StructField("is_current", T.BooleanType(), False),
])

DIM_DATE = T.StructType([
    T.StructField("date_id", T.IntegerType(), False),
    T.StructField("full_date", T.DateType(), False),
    T.StructField("day", T.IntegerType(), False),
    T.StructField("month", T.IntegerType(), False),
    T.StructField("month_name", T.StringType(), False),
    T.StructField("quarter", T.IntegerType(), False),
    T.StructField("year", T.IntegerType(), False),
])

FACT_INFORME = T.StructType([
    T.StructField("informe_id", T.LongType(), False),
    T.StructField("cnpj_fundo", T.StringType(), False),
    T.StructField("dt_comptc", T.DateType(), False),
    T.StructField("vl_total", T.DecimalType(18, 2)),
    T.StructField("vl_quota", T.DecimalType(18, 6)),
    T.StructField("vl_patrim_liq", T.DecimalType(18, 2)),
    T.StructField("captc_dia", T.DecimalType(18, 2)),
    T.StructField("resg_dia", T.DecimalType(18, 2)),
    T.StructField("nr_cotst", T.IntegerType()),
    T.StructField("capt_liquida_dia", T.DecimalType(18, 2)),
])

TABLES = {"dim_fund": DIM_FUND, "dim_date": DIM_DATE, "fact_informe_diario": FACT_INFORME}

NOT_NULL = {
    "dim_fund": ["fund_sk", "cnpj_fundo", "denom_social", "valid_from", "is_current"],
    "fact_informe_diario": ["informe_id", "cnpj_fundo", "dt_comptc"],
    "dim_date": ["date_id", "full_date", "day", "month", "month_name", "quarter", "year"],
}
PRIMARY_KEYS = {"dim_fund": "fund_sk", "fact_informe_diario": "informe_id", "dim_date": "date_id"}
UNIQUE = {"dim_date": ["full_date"]}
# Maximum text lengths in characters (the VARCHAR sizes of the warehouse DDL).
LENGTH_LIMITS = {
    "dim_fund": {
        "cnpj_fundo": 14, "denom_social": 255, "classe": 100, "tp_fundo": 50, "publico_alvo": 100,
        "admin": 255, "gestor": 255, "sg_uf": 2, "municipio": 150,
    },
    "fact_informe_diario": {"cnpj_fundo": 14},
    "dim_date": {"month_name": 20},
}


def _decimal(p: int, s: int) -> Callable[..., Column]:
    def cast(c: Column, safe: bool = False) -> Column:
        # a decimal-to-decimal cast rounds half away from zero; ANSI mode fails on overflow
        return c.try_cast(f"decimal({p},{s})") if safe else c.cast(f"decimal({p},{s})")
    return cast


def _integer(c: Column, safe: bool = False) -> Column:
    rounded = F.round(c, 0)
    return rounded.try_cast("int") if safe else rounded.cast("int")


# How each processed measure is coerced into its fact column.
FACT_CASTS: dict[str, Callable[..., Column]] = {
    "vl_total": _decimal(18, 2),
    "vl_quota": _decimal(18, 6),
    "vl_patrim_liq": _decimal(18, 2),
    "captc_dia": _decimal(18, 2),
    "resg_dia": _decimal(18, 2),
    "nr_cotst": _integer,
    "capt_liquida_dia": _decimal(18, 2),
}


def create_star_schema(spark: SparkSession, root: str) -> None:
    """Declare the three tables at ``root`` as Parquet tables, if absent."""
    for name, schema in TABLES.items():
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{root.rstrip('/')}/{name}'")
