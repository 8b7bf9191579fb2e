"""Conforming steps: column presence, defaults, class fallback and null filling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from fundlake.functions.ids import is_valid_cnpj
from fundlake.functions.text import PLACEHOLDER

# CLASSE texts that mean "no class given"; matching is exact (case and spaces count).
CLASS_SENTINELS = ["", "ND", PLACEHOLDER, "NONE", "nan"]


class MissingColumnsError(KeyError):
    """A raw file lacks columns the cleaning cannot do without."""


def require_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Fail before any job runs unless every name is a column of ``df``."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing columns {missing}; present columns {df.columns}")
    return df


def raise_for_missing(rows: Iterable) -> None:
    """Raise naming, per file, the missing and the present columns (rows of ``missing_columns``)."""
    problems = [f"{r['file_name']}: missing {list(r['missing'])}, present {list(r['present'])}" for r in rows]
    if problems:
        raise MissingColumnsError("; ".join(problems))


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with columns that later filters and columns read instead of computing them again."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Column names in lower case, as the warehouse names them."""
    return df.toDF(*[c.lower() for c in df.columns])


def resolve_class(classe: Column, tp_fundo: Column, has_classe: Column, has_tp_fundo: Column) -> Column:
    """Fund class with the fund type as fallback, per file columns present.

    Both columns present: the type replaces a null or sentinel class. No class column:
    the type, or the placeholder when the type column is absent too. Only the type
    absent: the class as it is. A class still null becomes the placeholder.
    """
    sentinel = classe.isNull() | classe.isin(CLASS_SENTINELS)
    both = F.when(sentinel, tp_fundo).otherwise(classe)
    no_class = F.when(has_tp_fundo, tp_fundo).otherwise(F.lit(PLACEHOLDER))
    chosen = F.when(has_classe & has_tp_fundo, both).when(~has_classe, no_class).otherwise(classe)
    return F.coalesce(chosen, F.lit(PLACEHOLDER))


def fill_text_nulls(df: DataFrame, value: str = PLACEHOLDER, subset: Sequence[str] | None = None) -> DataFrame:
    """Replace remaining nulls in string columns with ``value``."""
    return df.na.fill(value, subset=list(subset) if subset else None)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``keys``."""
    return df.na.drop(subset=list(keys))


def filter_valid_cnpj(df: DataFrame, column: str = "CNPJ_FUNDO") -> DataFrame:
    """Keep rows whose normalised id has exactly 14 digits and is not all zeros."""
    return df.where(is_valid_cnpj(F.col(column)))
