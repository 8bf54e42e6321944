"""The layers as catalog users find them: named tables, retention defaults, and uploads scored on arrival."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleaning import clean_transactions
from strata.operators.kmeans import SegmentModel
from strata.plans import bronze, gold, silver
from strata.session import new_run_dir
from strata.sources.catalog import CLUSTER_PROPERTY, expire, partition_days, retention, set_retention, set_table_retention
from strata.sources.csv_lines import parse_lines, read_lines
from strata.sources.storage import write_table
from strata.sources.tables import RAW_COLUMNS

TABLES = (bronze.LANDING_TABLE, silver.SILVER_TABLE, gold.GOLD_TABLE)
# The labels that tell users where a table stands and what it is made from.
LABELS = ("layer", "model", "source")

# Days after which a new layer drops tables and partitions unless told otherwise.
DEFAULT_RETENTION_DAYS = 60


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """One row about a stored table, all of it read from the catalog entry and the rows behind the name."""
    layer, table = name.split(".")
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    columns = spark.catalog.listColumns(name)
    cluster = [c for c in props.get(CLUSTER_PROPERTY, "").split(",") if c]
    labels = [f"{k}={props[k]}" for k in LABELS if k in props]
    about = (layer, table, len(columns), next((c.name for c in columns if c.isPartition), None), cluster, labels, spark.catalog.getTable(name).description)
    schema = (
        "layer string, table_name string, column_count bigint, partition_column string, "
        "cluster_columns array<string>, labels array<string>, description string"
    )
    rows = spark.table(name).agg(F.count("*").alias("rows"))
    return spark.createDataFrame([about], schema).join(rows).select(
        "layer", "table_name", "rows", "column_count", "partition_column", "cluster_columns", "labels", "description"
    )


def published_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the named table of every layer and list the three tables."""
    bronze.bronze_load_overwrite(spark, data_dir)
    silver.silver_clean_transactions(spark, data_dir)
    gold.gold_segment_assignments(spark, data_dir)
    first, *others = (describe_table(spark, name) for name in TABLES)
    for other in others:
        first = first.unionByName(other)
    return first


def layer_retention_policy(spark: SparkSession, data_dir: str, as_of: _dt.date = silver.RETENTION_AS_OF) -> DataFrame:
    """Keep Silver and Gold for ever, and report what the default retention would have dropped by ``as_of``."""
    bronze.ensure_layers(spark)
    for layer in ("silver", "gold"):
        set_retention(spark, layer, None, None)
    stored = {"silver": silver.silver_clean_transactions(spark, data_dir), "gold": gold.gold_segment_assignments(spark, data_dir)}
    exposed = F.col("purchase_date") < F.lit(as_of - _dt.timedelta(days=DEFAULT_RETENTION_DAYS))
    reports = []
    for layer, rows in stored.items():
        table_days, partition_days = retention(spark, layer)
        days = rows.groupBy("purchase_date").agg(F.count("*").alias("n"))
        reports.append(
            days.agg(
                F.count("*").alias("partitions"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                F.count_if(exposed).alias("exposed_partitions"),
                F.coalesce(F.sum(F.when(exposed, F.col("n"))), F.lit(0)).alias("exposed_rows"),
            ).select(F.lit(layer).alias("layer"), F.lit(table_days).cast("int").alias("table_days"), F.lit(partition_days).cast("int").alias("partition_days"), "*")
        )
    return reports[0].unionByName(reports[1])


def retention_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.date = silver.RETENTION_AS_OF,
    layer_days: int | None = DEFAULT_RETENTION_DAYS,
    gold_table_days: int | None = silver.RETENTION_DAYS,
) -> DataFrame:
    """Write Silver and Gold, set their retention, and drop the partitions that are too old by ``as_of``.

    The Gold table keeps its partitions for ``gold_table_days``, since reports look back
    further; all others follow the default of their layer.  Returns every partition
    stored before, with its rows then and now.
    """
    silver.silver_clean_transactions(spark, data_dir)
    gold.gold_segment_assignments(spark, data_dir)
    for layer in ("silver", "gold"):
        set_retention(spark, layer, None, layer_days)
    set_table_retention(spark, gold.GOLD_TABLE, gold_table_days)
    reports = [sweep(spark, name, as_of) for name in (silver.SILVER_TABLE, gold.GOLD_TABLE)]
    return reports[0].unionByName(reports[1])


def sweep(spark: SparkSession, table: str, as_of: _dt.date) -> DataFrame:
    """Expire the old partitions of a named table by the settings in force, and report all it had."""
    path = f"{new_run_dir(spark, 'retention-sweep')}/partitions"
    spark.table(table).groupBy("purchase_date").agg(F.count("*").alias("rows")).write.parquet(path)
    days = partition_days(spark, table)
    expire(spark, table, "purchase_date", as_of)
    left = spark.table(table).groupBy("purchase_date").agg(F.count("*").alias("rows_left"))
    expired = F.col("purchase_date") < F.lit(as_of - _dt.timedelta(days=days)) if days is not None else F.lit(False)
    return spark.read.schema("purchase_date date, rows bigint").parquet(path).join(left, "purchase_date", "left").select(
        F.lit(table.split(".")[0]).alias("layer"),
        "purchase_date",
        "rows",
        F.lit(days).cast("int").alias("partition_days"),
        expired.alias("expired"),
        F.coalesce("rows_left", F.lit(0)).alias("rows_left"),
    )


def score_uploads(spark: SparkSession, path: str, model: SegmentModel) -> DataFrame:
    """Take the CSV files under ``path`` to Gold with a model trained before; returns the stored rows.

    Malformed lines are quarantined.  Files are independent of each other, and the model stays as it is.
    """
    root = new_run_dir(spark, "uploads")
    write_table(read_lines(spark, path), f"{root}/bronze/csv_lines")
    rows, quarantine = parse_lines(spark.read.parquet(f"{root}/bronze/csv_lines"), list(RAW_COLUMNS))
    write_table(quarantine, f"{root}/bronze/csv_quarantine")
    cleaned = clean_transactions(rows, carry=("source_file", "line_number")).drop("_processed_at")
    scored = model.transform(cleaned.withColumn("amount", F.col("amount").cast("double")), "customer_segment")
    where = ("source_file", "line_number")
    write_table(scored.select(*where, *(c for c in scored.columns if c not in where)), f"{root}/gold/uploaded_transactions")
    return spark.read.parquet(f"{root}/gold/uploaded_transactions")
