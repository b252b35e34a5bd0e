"""Readers of the Parquet input tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from delaylens import schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def file_version(spark: SparkSession, path: str) -> tuple:
    """(path, total size, latest modification time) of a file or folder, via the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    latest = max((s.getModificationTime() for s in fs.listStatus(hpath)), default=0)
    return (path, summary.getLength(), summary.getFileCount(), latest)


def read_table(spark: SparkSession, data_dir: str, name: str, declared: T.StructType | None = None) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema (no inference)."""
    declared = declared if declared is not None else schema.TABLES[name]
    return spark.read.schema(declared).parquet(table_path(data_dir, name))


def approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "approvals")


def approval_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "approval_updates")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenarios")


def model_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The fixed model's three tables: (delay_models, model_features, tree_nodes)."""
    return (
        read_table(spark, data_dir, "delay_models"),
        read_table(spark, data_dir, "model_features"),
        read_table(spark, data_dir, "tree_nodes"),
    )
