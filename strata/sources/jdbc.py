"""Parallel extract of a table from an operational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_source_table(
    spark: SparkSession,
    url: str,
    table: str,
    split_by: str,
    ranges: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` in ``ranges`` parallel key ranges between the key's minimum and maximum.

    Spark's JDBC reader issues one query per range; the first and last
    ranges are open-ended, so no row is lost or read twice at a boundary and
    empty ranges are harmless.  Values are returned unchanged.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {table}) b", properties=props)
        .select(F.col("lo").cast("long"), F.col("hi").cast("long"))
        .collect()[0]
    )
    if bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=split_by,
        lowerBound=int(bounds[0]),
        upperBound=int(bounds[1]) + 1,
        numPartitions=max(1, int(ranges)),
        properties=props,
    )
