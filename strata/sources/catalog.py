"""Layers (catalog schemas) and declared tables with descriptions and labels.

Tables are external Parquet tables at explicit locations under a shared
folder, so that data survives the catalog and reruns only re-declare them.
"""

from __future__ import annotations

import datetime as _dt
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.session import made_in_this_run
from strata.sources.storage import expire_partitions

log = logging.getLogger(__name__)

# The table property that names the columns its files are sorted by.
CLUSTER_PROPERTY = "clustered_by"

# Partitions that one statement drops.
PARTITIONS_AT_ONCE = 500


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _props(labels: dict[str, str]) -> str:
    return ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in labels.items())


def ensure_layer(spark: SparkSession, name: str, description: str, labels: dict[str, str]) -> None:
    """Create a layer (catalog schema) with a description and labels if it does not exist."""
    props = f" WITH DBPROPERTIES ({_props(labels)})" if labels else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}` COMMENT {_quote(description)}{props}")


def declare_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    description: str = "",
    labels: dict[str, str] | None = None,
    column_comments: dict[str, str] | None = None,
    partition_by: tuple[str, ...] = (),
    file_format: str = "parquet",
) -> None:
    """Declare an external table over ``location``, replacing any earlier declaration.

    Rows already stored there stay and are part of the table; ``load_overwrite``
    replaces them.
    """
    comments = column_comments or {}
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" + (f" COMMENT {_quote(comments[f.name])}" if f.name in comments else "")
        for f in schema.fields
    )
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    props = f" TBLPROPERTIES ({_props(labels)})" if labels else ""
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING {file_format}{parts} LOCATION {_quote(location)}"
        f" COMMENT {_quote(description)}{props}"
    )


def publish_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: T.StructType,
    description: str,
    labels: dict[str, str],
    partition_by: tuple[str, ...] = (),
    cluster_by: tuple[str, ...] = (),
) -> DataFrame:
    """Let ``name`` stand for the finished files under ``location`` and return the table's rows.

    Readers of the name see the earlier files until then and all of the new ones
    after.  The returned rows are tied to these files, whatever the name stands for later.
    """
    labels = {**labels, CLUSTER_PROPERTY: ",".join(cluster_by)}
    declare_table(spark, name, schema, location, description, labels, partition_by=partition_by)
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.read.schema(schema).parquet(location).select(*schema.names)


def set_retention(spark: SparkSession, layer: str, table_days: int | None, partition_days: int | None) -> None:
    """Set for how many days a layer keeps tables and partitions by default; None keeps them for ever."""
    values = {"table_days": table_days, "partition_days": partition_days}
    props = _props({k: "forever" if v is None else str(v) for k, v in values.items()})
    spark.sql(f"ALTER SCHEMA `{layer}` SET DBPROPERTIES ({props})")


def retention(spark: SparkSession, layer: str) -> tuple[int | None, int | None]:
    """The days a layer keeps tables and partitions by default, as its catalog entry has them."""
    rows = spark.sql(f"DESCRIBE SCHEMA EXTENDED `{layer}`").where("info_name = 'Properties'").collect()
    found = dict(re.findall(r"(table_days|partition_days),\s*(\d+)", rows[0]["info_value"] if rows else ""))
    return tuple(int(found[k]) if k in found else None for k in ("table_days", "partition_days"))


def set_table_retention(spark: SparkSession, table: str, partition_days: int | None) -> None:
    """Set for how many days a table keeps partitions, whatever its layer says; None keeps them for ever."""
    value = "forever" if partition_days is None else str(partition_days)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('partition_days' = '{value}')")


def partition_days(spark: SparkSession, table: str) -> int | None:
    """The days a table keeps partitions: its own setting, or else that of its layer; None for ever."""
    own = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get("partition_days")
    if own is None:
        return retention(spark, table.split(".")[0])[1]
    return int(own) if own.isdigit() else None


def expire(spark: SparkSession, table: str, column: str, as_of: _dt.date) -> list[str]:
    """Drop the date partitions that a table has kept longer than its retention allows; returns their dates.

    A partition goes from the catalog first, so readers of the table's name never look
    for files that are being removed.  Files that this process has not written itself
    stay in storage, out of the table; a warning names their folder.
    """
    days = partition_days(spark, table)
    if days is None:
        return []
    keep_from = as_of - _dt.timedelta(days=days)
    dates = [r["partition"].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    old = sorted(d for d in dates if re.fullmatch(r"\d{4}-\d\d-\d\d", d) and _dt.date.fromisoformat(d) < keep_from)
    for start in range(0, len(old), PARTITIONS_AT_ONCE):
        specs = ", ".join(f"PARTITION ({column} = DATE '{d}')" for d in old[start : start + PARTITIONS_AT_ONCE])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    location = table_location(spark, table)
    if made_in_this_run(location):
        expire_partitions(spark, location, column, keep_from)
    elif old:
        log.warning("the files of %d dropped partitions of %s stay under %s", len(old), table, location)
    return old


def table_location(spark: SparkSession, table: str) -> str | None:
    """The folder of a declared table, or None if there is no such table."""
    if not spark.catalog.tableExists(table):
        return None
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def load_overwrite(df: DataFrame, table: str) -> None:
    """Replace a declared table's rows, keeping its definition (columns are matched by name)."""
    spark = df.sparkSession
    columns = [f.name for f in spark.table(table).schema.fields]
    df.select(*columns).write.insertInto(table, overwrite=True)


def table_metadata(spark: SparkSession, table: str) -> DataFrame:
    """Column names, types and comments of a declared table."""
    cols = spark.catalog.listColumns(table)
    return spark.createDataFrame(
        [(c.name, c.dataType, c.description) for c in cols], "column_name string, data_type string, description string"
    )
