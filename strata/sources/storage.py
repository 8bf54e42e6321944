"""Partitioned, clustered Parquet tables: full refresh, partition replacement and expiry.

Writes rebalance rows by the partition key (adaptive execution splits a hot
date into several tasks instead of one) and sort within each task by the
partition key and the clustering columns, so each file is ordered and its
min/max statistics let readers skip row groups.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _prepare(df: DataFrame, partition_by: tuple[str, ...], cluster_by: tuple[str, ...]) -> DataFrame:
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    order = [*partition_by, *cluster_by]
    return df.sortWithinPartitions(*order) if order else df


def write_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    cluster_by: tuple[str, ...] = (),
    mode: str = "overwrite",
) -> str:
    """Write ``df`` as a Parquet table, partitioned and clustered; ``overwrite`` rebuilds it fully."""
    writer = _prepare(df, partition_by, cluster_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...], cluster_by: tuple[str, ...] = ()) -> str:
    """Overwrite only the partitions present in ``df``; others keep their files (dynamic overwrite)."""
    (
        _prepare(df, partition_by, cluster_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def read_ordered(spark: SparkSession, path: str, columns: tuple[str, ...], schema: str | T.StructType) -> DataFrame:
    """Read a stored table and restore the declared column order (partition columns move last on disk).

    The schema is given because a partitioned table without rows has no files to tell it.
    """
    return spark.read.schema(schema).parquet(path).select(*columns)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on any Hadoop file system; only for files that this process made."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column, from the folder names under ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    prefix = f"{column}="
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return out


def expire_partitions(spark: SparkSession, path: str, column: str, keep_from: _dt.date) -> list[str]:
    """Delete date partitions older than ``keep_from`` from storage; returns the removed values."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = []
    for value in partition_values(spark, path, column):
        try:
            day = _dt.date.fromisoformat(value)
        except ValueError:
            continue
        if day < keep_from:
            p = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{column}={value}")
            p.getFileSystem(conf).delete(p, True)
            removed.append(value)
    return removed


def month_key(col: str) -> Column:
    """First day of the month of a date column, a coarser partition key than the day."""
    return F.trunc(F.col(col), "month")
