"""Silver jobs: the cleaned transactions table, its layouts and the analytics it serves."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parsing import ACCEPTED_CATEGORIES
from strata.operators import analytics, cleaning, sketches
from strata.operators.outliers import far_from_usual
from strata.plans.bronze import ensure_layers
from strata.plans.retail import raw_transactions, silver_rows
from strata.session import new_run_dir
from strata.sources import storage
from strata.sources.catalog import publish_table
from strata.sources.tables import RAW_COLUMNS

SILVER_TABLE = "silver.cleaned_transactions"
SILVER_PARTITION = ("purchase_date",)
SILVER_SCHEMA = """transaction_id string, customer_id string, signup_date date, purchase_date date, amount decimal(38,9),
    item_category string, is_returned boolean, days_to_first_purchase bigint, _processed_at timestamp"""
SILVER_CLUSTER = ("item_category",)
MONTHLY_COLUMNS = (*cleaning.SILVER_COLUMNS, "purchase_month")

# Receipt bound splitting already loaded rows from a new batch, for the refresh check.
REFRESH_BOUND = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)

# Retention check: expire partitions more than a year before the last day of 2025.
RETENTION_AS_OF = _dt.date(2025, 12, 31)
RETENTION_DAYS = 365


def write_silver(silver: DataFrame, path: str) -> str:
    """Store Silver partitioned by purchase date and clustered by category, replacing it in full."""
    return storage.write_table(silver, path, SILVER_PARTITION, SILVER_CLUSTER)


def publish_silver(silver: DataFrame, path: str) -> DataFrame:
    """Store Silver under ``path`` and make it the content of ``silver.cleaned_transactions``."""
    spark = silver.sparkSession
    write_silver(silver, path)
    ensure_layers(spark)
    return publish_table(
        spark,
        SILVER_TABLE,
        path,
        silver.schema,
        "Typed purchases with a positive amount and a real date, one row per landed record that has both",
        {"layer": "silver", "source": "bronze"},
        SILVER_PARTITION,
        SILVER_CLUSTER,
    )


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return storage.read_ordered(spark, path, cleaning.SILVER_COLUMNS, SILVER_SCHEMA)


def silver_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed rows into the table ``silver.cleaned_transactions``; returns the stored rows."""
    return publish_silver(silver_rows(spark, data_dir), f"{new_run_dir(spark, 'silver')}/silver/cleaned_transactions")


def silver_clean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.clean_profile(silver_rows(spark, data_dir))


def silver_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows Silver drops, with their first failing rule, to a quarantine table."""
    rejected = cleaning.rejected_rows(raw_transactions(spark, data_dir), (*RAW_COLUMNS, "source_file"))
    path = f"{new_run_dir(spark, 'silver-rejects')}/silver/rejected_transactions"
    storage.write_table(rejected, path)
    return spark.read.parquet(path)


def silver_monthly_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver partitioned by purchase month; read back in declared column order."""
    monthly = silver_rows(spark, data_dir).withColumn("purchase_month", storage.month_key("purchase_date"))
    path = f"{new_run_dir(spark, 'silver-monthly')}/silver/cleaned_transactions_monthly"
    storage.write_table(monthly, path, ("purchase_month",), SILVER_CLUSTER)
    return storage.read_ordered(spark, path, MONTHLY_COLUMNS, f"{SILVER_SCHEMA}, purchase_month date")


def dedupe_latest_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Silver row per transaction id from its latest delivery; null ids all kept."""
    silver = cleaning.clean_transactions(raw_transactions(spark, data_dir), carry=("received_at",))
    return cleaning.latest_per_id(silver)


def refresh_partitions(
    spark: SparkSession, raw: DataFrame, path: str, bound: _dt.datetime, processed_at: _dt.datetime | None = None
) -> list:
    """Rebuild the Silver partitions touched by rows received at ``bound`` or later.

    Touched dates are those of new rows Silver keeps; each is recomputed
    from all raw rows of that date (old and new), and only those
    partitions are overwritten.  Returns the touched dates.
    """
    new_rows = raw.where(F.col("received_at") >= F.lit(bound))
    touched = cleaning.clean_transactions(new_rows).select("purchase_date").distinct()
    dates = [r[0] for r in touched.collect()]
    if dates:
        rebuilt = cleaning.clean_transactions(raw, processed_at).join(F.broadcast(touched), "purchase_date", "left_semi")
        storage.replace_partitions(rebuilt.select(*cleaning.SILVER_COLUMNS), path, SILVER_PARTITION, SILVER_CLUSTER)
    return dates


def incremental_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows received before the bound, then refresh with the newer batch (twice, idempotently)."""
    raw = raw_transactions(spark, data_dir)
    path = f"{new_run_dir(spark, 'silver-refresh')}/silver/cleaned_transactions"
    write_silver(cleaning.clean_transactions(raw.where(F.col("received_at") < F.lit(REFRESH_BOUND))), path)
    refresh_partitions(spark, raw, path, REFRESH_BOUND)
    refresh_partitions(spark, raw, path, REFRESH_BOUND)
    return read_silver(spark, path)


def apply_retention(spark: SparkSession, path: str, as_of: _dt.date, partition_days: int | None) -> list[str]:
    """Remove Silver partitions older than ``as_of - partition_days``; ``None`` keeps all."""
    if partition_days is None:
        return []
    return storage.expire_partitions(spark, path, "purchase_date", as_of - _dt.timedelta(days=partition_days))


def partition_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver, expire partitions older than a year before the as-of date, return what is left."""
    path = f"{new_run_dir(spark, 'silver-retention')}/silver/cleaned_transactions"
    write_silver(silver_rows(spark, data_dir), path)
    apply_retention(spark, path, RETENTION_AS_OF, RETENTION_DAYS)
    return read_silver(spark, path)


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_category_revenue(silver_rows(spark, data_dir))


def category_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_return_rates(silver_rows(spark, data_dir))


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.signup_cohorts(silver_rows(spark, data_dir))


def days_to_purchase_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.days_histogram(silver_rows(spark, data_dir))


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_customers(silver_rows(spark, data_dir), 100)


def customer_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rfm_features(silver_rows(spark, data_dir))


def customer_purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.purchase_bursts(silver_rows(spark, data_dir), 7)


def top_categories_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_categories_per_customer(silver_rows(spark, data_dir), 3)


def approx_unique_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_by(silver_rows(spark, data_dir), "purchase_date", "customer_id", "approx_customers")


def approx_amount_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_quantiles_by(silver_rows(spark, data_dir), "item_category", "amount")


def heavy_hitter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitters(silver_rows(spark, data_dir), "customer_id", 0.01)


def stratified_sample_by_category(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    return sketches.stratified_sample(silver_rows(spark, data_dir), "item_category", 0.01, seed)


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the same customers buy from two categories, for every pair of accepted categories."""
    return analytics.category_affinity(silver_rows(spark, data_dir), ACCEPTED_CATEGORIES)


def silver_dedupe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, how many Silver rows a dedupe by latest delivery removes."""
    return analytics.dedupe_report(cleaning.clean_transactions(raw_transactions(spark, data_dir), carry=("source_file", "received_at")))


def amount_outliers(spark: SparkSession, data_dir: str, limit: float = 3.5) -> DataFrame:
    """Purchases whose amount is far from usual for their category, such as placeholders or misplaced decimals.

    Rows without an accepted category are compared with each other.
    """
    rows = silver_rows(spark, data_dir).select("transaction_id", "customer_id", "purchase_date", "amount", "item_category")
    category = F.when(F.col("item_category").isin(*ACCEPTED_CATEGORIES), F.col("item_category")).otherwise("")
    return far_from_usual(rows, category, F.col("amount"), limit).withColumnRenamed("usual_value", "usual_amount")
