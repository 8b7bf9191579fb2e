"""Expand downloaded ZIP archives into member lines, inside Spark tasks.

Each archive is one row (``file_name``, ``content`` bytes, ``landed_at``). A ZIP
can only be read sequentially, so one task handles one archive; ``mapInPandas``
streams the member lines out in bounded batches and nothing is extracted to
disk. An archive is verified in full (every member read to the end, checksums
included) before any of its lines is emitted, so a damaged archive yields one
error row and no lines, while the other archives are unaffected.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

# Tasks receive this module's functions by value, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXPANDED_SCHEMA = "archive string, member string, line_no bigint, line binary, error string, landed_at timestamp_ntz"
BATCH_LINES = 50_000
READ_BLOCK = 1 << 20


def _verify(zf: zipfile.ZipFile) -> None:
    for info in zf.infolist():
        if info.is_dir():
            continue
        with zf.open(info) as member:
            while member.read(READ_BLOCK):
                pass


def _member_lines(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[bytes]:
    """Lines split at each line-feed byte; a final empty piece is not a line."""
    with zf.open(info) as member:
        rest = b""
        while True:
            block = member.read(READ_BLOCK)
            if not block:
                break
            parts = (rest + block).split(b"\n")
            rest = parts.pop()
            yield from parts
        if rest:
            yield rest


def _expand_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["archive", "member", "line_no", "line", "error", "landed_at"]
    for batch in batches:
        for name, content, landed in zip(batch["file_name"], batch["content"], batch["landed_at"]):
            try:
                zf = zipfile.ZipFile(io.BytesIO(content))
                _verify(zf)
            except Exception as exc:  # any unreadable archive becomes one error row
                msg = f"{type(exc).__name__}: {exc}" or type(exc).__name__
                yield pd.DataFrame([[name, None, None, None, msg, landed]], columns=cols)
                continue
            for info in zf.infolist():
                if info.is_dir():
                    continue
                buf: list[tuple] = []
                for i, line in enumerate(_member_lines(zf, info), start=1):
                    buf.append((name, info.filename, i, line, None, landed))
                    if len(buf) >= BATCH_LINES:
                        yield pd.DataFrame(buf, columns=cols)
                        buf = []
                if buf:
                    yield pd.DataFrame(buf, columns=cols)


def expand_archives(archives: DataFrame) -> DataFrame:
    """One row per member line, or one error row per unreadable archive.

    Columns: ``archive, member, line_no, line, error, landed_at``.
    """
    src = archives.select("file_name", "content", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))
    out = src.mapInPandas(_expand_batches, EXPANDED_SCHEMA)
    return out.withColumn("line_no", F.col("line_no").cast("long"))


def member_lines(expanded: DataFrame) -> DataFrame:
    """Lines of CSV members shaped like a raw line table, each member being a file of its own.

    A file is named by its member path. Where several archives hold members of one name,
    the archive's name follows, so that they stay apart.
    """
    lines = expanded.where(F.col("error").isNull() & F.lower("member").endswith(".csv"))
    shared = lines.groupBy("member").agg((F.min("archive") < F.max("archive")).alias("shared"))
    name = F.when(F.col("shared"), F.concat_ws("@", "member", "archive")).otherwise(F.col("member"))
    return lines.join(shared, "member").select(name.alias("file_name"), "line_no", "line", "landed_at")


def archive_errors(expanded: DataFrame) -> DataFrame:
    """The unreadable archives with their error messages."""
    return expanded.where(F.col("error").isNotNull()).select("archive", "error")
