"""Comparison helpers for tests."""

from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        return round(v, 9) + 0.0
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def multiset(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def lines_table(spark, files, landed="2024-01-01 00:00:00"):
    """A raw line table from {file_name: text}, text encoded as ISO-8859-1, split at line feeds."""
    import datetime as dt

    ts = dt.datetime.fromisoformat(landed)
    rows = []
    for name, text in files.items():
        data = text.encode("latin-1") if isinstance(text, str) else text
        parts = data.split(b"\n")
        if parts and parts[-1] == b"":
            parts = parts[:-1]
        for i, line in enumerate(parts, start=1):
            rows.append((name, i, bytearray(line), ts))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line binary, landed_at timestamp_ntz")
