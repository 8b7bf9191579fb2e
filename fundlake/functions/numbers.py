"""Exact decimal parsing and percentage arithmetic."""

from pyspark.sql import Column, functions as F

MEASURE_TYPE = "decimal(30,12)"
# A finite decimal number: sign, digits with at most one '.', at least one digit, exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _candidate(c: Column) -> Column:
    return F.trim(F.replace(c, F.lit(","), F.lit(".")))


def measure_parses(c: Column) -> Column:
    """True when the cell is a finite number that fits decimal(30,12); null for a null cell."""
    t = _candidate(c)
    return F.when(c.isNotNull(), t.rlike(NUMBER_PATTERN) & t.try_cast(MEASURE_TYPE).isNotNull())


def parse_measure(c: Column) -> Column:
    """Every ',' becomes '.', outer spaces go; a finite number parses exactly, else 0.

    ``1.234,56`` becomes ``1.234.56`` and so 0; ``inf``, ``NaN`` and null give 0 too.
    """
    t = _candidate(c)
    value = F.when(t.rlike(NUMBER_PATTERN), t.try_cast(MEASURE_TYPE))
    return F.coalesce(value, F.lit(0).cast(MEASURE_TYPE))


def ratio_pct(value: Column, base: Column, digits: int) -> Column:
    """``(value - base) / base * 100`` in decimal arithmetic, rounded half away from zero.

    Null when ``base`` is 0 or either side is null. The multiplication comes first so that
    the single division keeps 15 fractional digits before the final rounding.
    """
    q = F.try_divide((value - base) * F.lit(100), F.when(base != 0, base))
    return F.round(q, digits)


def pct_change(last: Column, first: Column, digits: int) -> Column:
    """``(last / first - 1) * 100`` rounded half away from zero; null for a zero or null base."""
    return ratio_pct(last, first, digits)
