"""Intermediate tables in the cluster's shared folder, and small text helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import new_run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read back.

    Later steps then start from files instead of a long lineage, so a lost
    executor costs only its own tasks.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str) -> Column:
    """The text of a row, with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
