"""Golden values of the column functions."""

from decimal import Decimal
import datetime as dt

from pyspark.sql import functions as F

from fundlake.functions import normalize_cnpj, is_valid_cnpj, parse_date, parse_measure, normalize_header_name
from fundlake.functions.ids import normalize_cnpj_text
from fundlake.functions.numbers import measure_parses, ratio_pct
from fundlake.operators.conform import resolve_class


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_cnpj(spark):
    raw = ["11.111.111/0001-11", "191", None, "abc", "00.000.000/0000-00", "123456789012345", "10067162000105"]
    got = one_col(spark, raw, normalize_cnpj)
    assert got == ["11111111000111", "00000000000191", "0" * 14, "0" * 14, "0" * 14, "123456789012345", "10067162000105"]
    valid = one_col(spark, got, is_valid_cnpj)
    assert valid == [True, True, False, False, False, False, True]
    assert [normalize_cnpj_text(x) for x in raw] == got


def test_parse_date(spark):
    raw = ["2024-01-02", "2024-1-2", None, "x", "2024-02-30", "02/01/2024", "2024-13-01", "2024-01-02 00:00:00", " 2024-01-02"]
    got = one_col(spark, raw, parse_date)
    d = dt.date(2024, 1, 2)
    assert got == [d, d, None, None, None, None, None, None, None]
    got2 = one_col(spark, ["02/01/2024", "2024-01-02"], lambda c: parse_date(c, ("yyyy-M-d", "dd/MM/yyyy")))
    assert got2 == [d, d]


def test_parse_measure(spark):
    raw = ["1,5", "-3,25", "1e3", None, "abc", "1.234,56", "inf", "NaN", " 12 ", "1.500000e+03", "1e40", "1,2345675"]
    got = one_col(spark, raw, parse_measure)
    exp = ["1.5", "-3.25", "1000", "0", "0", "0", "0", "0", "12", "1500", "0", "1.2345675"]
    assert got == [Decimal(x) for x in exp]
    parses = one_col(spark, raw, measure_parses)
    assert parses == [True, True, True, None, False, False, False, False, True, True, False, True]


def test_resolve_class(spark):
    rows = [("Ações", "FI", True, True), ("nd", "FI", True, True), (None, "FI", True, True), ("ND", "FI", True, True),
            ("NONE", "FI", True, True), (None, "ND", True, True), ("ND", None, True, True), ("  ", "FI", True, True),
            (None, "FI", False, True), (None, None, False, False), ("ND", None, True, False), (None, None, True, False)]
    df = spark.createDataFrame(rows, "c string, t string, hc boolean, ht boolean")
    got = [r[0] for r in df.select(resolve_class(F.col("c"), F.col("t"), F.col("hc"), F.col("ht"))).collect()]
    assert got == ["Ações", "nd", "FI", "FI", "FI", "ND", "NÃO INFORMADO", "  ", "FI", "NÃO INFORMADO", "ND", "NÃO INFORMADO"]


def test_normalize_header_name(spark):
    raw = ["ï»¿TP_FUNDO", "﻿cnpj_fundo", " cnpj_fundo ", "Dt Comptc", "ï»¿ï»¿X"]
    got = one_col(spark, raw, normalize_header_name)
    assert got == ["TP_FUNDO", "CNPJ_FUNDO", "CNPJ_FUNDO", "DT COMPTC", "Ï»¿X"]
    again = one_col(spark, got, normalize_header_name)
    assert again[:4] == got[:4]


def test_ratio_pct_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("799"), Decimal("800")), (Decimal("0"), Decimal("110")), (Decimal("120"), Decimal("0")),
                                (None, Decimal("1"))], "v decimal(18,6), b decimal(18,6)")
    got = [r[0] for r in df.select(ratio_pct(F.col("v"), F.col("b"), 2).cast("double")).collect()]
    assert got == [-0.13, -100.0, None, None]
