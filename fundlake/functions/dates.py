"""Date parsing and calendar attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

ISO_FORMAT = "yyyy-M-d"
# The default accepted text: four-digit year, month and day of one or two digits.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(c: Column, formats: Sequence[str] = (ISO_FORMAT,)) -> Column:
    """Parse text with the first format that fits; null when none does or the day is not real.

    The ISO format is strict: nothing else may be in the text (no spaces, no time).
    Other formats are applied with Spark's pattern letters, e.g. ``dd/MM/yyyy``.
    """
    attempts = []
    for fmt in formats:
        # a cast reads ISO text several times faster than a format does
        attempts.append(F.when(c.rlike(ISO_PATTERN), c.try_cast("date")) if fmt == ISO_FORMAT else F.try_to_date(c, fmt))
    return attempts[0] if len(attempts) == 1 else F.coalesce(*attempts)


def date_key(d: Column) -> Column:
    """The date as the integer yyyyMMdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(d: Column) -> Column:
    """The month of a date as the integer yyyyMM."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def date_parts(d: Column) -> dict[str, Column]:
    """Day, month, English month name, quarter and year of a date."""
    return {
        "day": F.dayofmonth(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d).cast("int"),
        "year": F.year(d).cast("int"),
    }
