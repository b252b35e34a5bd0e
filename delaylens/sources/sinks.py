"""Writers and readers of the tables the jobs persist (Parquet and JSON), as versions.

A table is a folder of versions ``v=<time>-<id>``.  Every write creates a new
version and never touches existing files; a version is complete once its
``_SUCCESS`` marker exists, and readers take the newest complete version.  A
rerun therefore replaces what readers see without deleting anything, and a
failed write leaves the previous version in place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run has written itself."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def new_version(root: str) -> str:
    """A fresh version folder below ``root``; names sort in creation order."""
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create the ``_SUCCESS`` marker of a version written by a writer that leaves none."""
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS"), False).close()


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version below ``root``, or None."""
    names = [n for n in subfolders(spark, root) if n.startswith(VERSION_PREFIX)]
    for name in reversed(names):
        path = f"{root.rstrip('/')}/{name}"
        if is_complete(spark, path):
            return path
    return None


def write_table(df: DataFrame, root: str, partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as a new Parquet version of the table at ``root``; returns the version path."""
    path = new_version(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, root: str, declared: T.StructType | None = None) -> DataFrame:
    """The newest complete version of the table at ``root``."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version of the table at {root}")
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(path)


def stored(df: DataFrame, root: str) -> DataFrame:
    """``df`` written as a new version at ``root`` and read from it, so that several uses compute it once."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, root))


def write_json(df: DataFrame, root: str) -> str:
    """Write one JSON object per row as a new version (one small file when the frame is small)."""
    path = new_version(root)
    df.coalesce(1).write.mode("errorifexists").json(path)
    return path


def read_json(spark: SparkSession, root: str, declared: T.StructType | None = None) -> DataFrame:
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version of the document at {root}")
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.json(path)
