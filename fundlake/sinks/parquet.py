"""Parquet datasets that change all at once, on any Hadoop file system.

A dataset is a folder. Each write puts its rows into a new folder below it and then adds
a small version file, which names the folders that make up the dataset from then on:

    dim_fund/_data-3f0c.../part-*.parquet
    dim_fund/_versions/00000001

The last version file counts. A run that stops before it is written changes nothing, and
readers never see half a write. Appending names one folder more, and folders that did not
change are named again instead of copied. A version file is created under a number that
must be free, so of two writers at once one fails. Nothing is removed: old folders are left
to the storage's retention rules.

``read_dataset`` reads the current version; it reads a plain Parquet folder too.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

VERSIONS = "_versions"


@dataclass(frozen=True)
class Version:
    """Folders that make up a dataset, and the names of steps already applied to it."""

    number: int
    folders: tuple[str, ...]
    applied: tuple[str, ...] = ()


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly below ``folder`` (sorted)."""
    fs, p = _fs(spark, folder)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def current_version(spark: SparkSession, path: str) -> Version | None:
    """The version that counts now; a plain Parquet folder is version 0 of itself. None where nothing is."""
    path = path.rstrip("/")
    if not exists(spark, path):
        return None
    numbers = [n for n in list_names(spark, f"{path}/{VERSIONS}") if n.isdigit()] if exists(spark, f"{path}/{VERSIONS}") else []
    if not numbers:
        written = any(not name.startswith(("_", ".")) for name in list_names(spark, path))
        return Version(0, (path,)) if written else None
    fs, file = _fs(spark, f"{path}/{VERSIONS}/{numbers[-1]}")
    stream = fs.open(file)
    try:
        stored = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    # folders of the dataset itself are named relative to it, so that it can be moved
    folders = (f if "/" in f.split("/month=")[0] else f"{path}/{f}" for f in stored["folders"])
    return Version(int(numbers[-1]), tuple(folders), tuple(stored["applied"]))


def _publish(spark: SparkSession, path: str, version: Version) -> None:
    """Makes ``version`` the current one, in one step."""
    path = path.rstrip("/")
    folders = [f.removeprefix(f"{path}/") for f in version.folders]
    fs, draft = _fs(spark, f"{path}/{VERSIONS}/draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(json.dumps({"folders": folders, "applied": version.applied}).encode()))
    out.close()
    _, final = _fs(spark, f"{path}/{VERSIONS}/{version.number + 1:08d}")
    if fs.exists(final) or not fs.rename(draft, final):
        raise IOError(f"{path} was changed by another writer; this change was not made")


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    folder = f"{path.rstrip('/')}/_data-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)
    return folder


def _next(spark: SparkSession, path: str) -> Version:
    return current_version(spark, path) or Version(0, ())


def dataset_exists(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None


def read_dataset(spark: SparkSession, path: str, months: Iterable[int] | None = None) -> DataFrame:
    """The current version of the dataset at ``path``.

    ``months`` (yyyyMM) limits the folders read where the dataset is stored by month.
    """
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no dataset at {path}")
    wanted = None if months is None else {f"month={m}" for m in months}
    folders = [f for f in version.folders if wanted is None or "/month=" not in f or f.rsplit("/", 1)[1] in wanted]
    if not folders:
        return spark.read.parquet(version.folders[0]).limit(0)
    return spark.read.parquet(*folders)


def stage_version(df: DataFrame, path: str) -> str:
    """Writes ``df`` below ``path`` without making it current; ``publish_staged`` does that."""
    return _write(df, path)


def publish_staged(spark: SparkSession, path: str, folder: str) -> None:
    """Makes a staged folder the whole dataset."""
    _publish(spark, path, replace(_next(spark, path), folders=(folder,)))


def replace_dataset(df: DataFrame, path: str, partition_by: list[str] | None = None, applied: str | None = None) -> int:
    """Makes ``df`` the whole dataset at ``path``; returns the rows written.

    ``df`` may read the version that it replaces. ``applied`` is recorded as a step that
    the new version includes.
    """
    spark = df.sparkSession
    folder = _write(df, path, partition_by)
    before = _next(spark, path)
    _publish(spark, path, replace(before, folders=(folder,), applied=before.applied + ((applied,) if applied else ())))
    return spark.read.parquet(folder).count()


def replace_months(df: DataFrame, path: str, months: Iterable[int], applied: Iterable[str] = ()) -> None:
    """Puts ``df``, with its column ``month`` (yyyyMM), in the place of ``months``; other months' files stay.

    A dataset that is not stored by month yet is replaced as a whole, so ``df`` must then
    hold all its months. ``applied`` are recorded as steps that the new version includes.
    """
    spark = df.sparkSession
    folder = _write(df, path, ["month"])
    new = [f"{folder}/{name}" for name in list_names(spark, folder) if name.startswith("month=")] or [folder]
    gone, before = {f"month={m}" for m in months}, _next(spark, path)
    kept = [f for f in before.folders if "/month=" in f and f.rsplit("/", 1)[1] not in gone]
    _publish(spark, path, replace(before, folders=(*kept, *new), applied=(*before.applied, *applied)))


def by_month(spark: SparkSession, path: str) -> bool:
    """Whether all folders of the dataset hold one month each."""
    version = current_version(spark, path)
    return version is not None and all("/month=" in f for f in version.folders)


def append(df: DataFrame, path: str) -> None:
    """Adds rows to a dataset (matched by column name), or starts it."""
    append_staged(df.sparkSession, path, stage_version(df, path))


def append_staged(spark: SparkSession, path: str, folder: str) -> None:
    """Adds a staged folder to the dataset, or starts it."""
    before = _next(spark, path)
    _publish(spark, path, replace(before, folders=(*before.folders, folder)))


def adopt(spark: SparkSession, source: str, path: str) -> None:
    """Starts a dataset at ``path`` from the files of the one at ``source``, which stay there uncopied and unchanged."""
    found = current_version(spark, source)
    if found is None:
        raise FileNotFoundError(f"no dataset at {source}")
    _publish(spark, path, replace(_next(spark, path), folders=found.folders))


def stage(df: DataFrame, work_dir: str, name: str) -> DataFrame:
    """Materialise ``df`` under ``work_dir`` and read it back, cutting its lineage."""
    path = f"{work_dir.rstrip('/')}/{name}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
