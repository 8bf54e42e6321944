"""Laws of the stored-table jobs: refreshes equal full builds, retention keeps the recent days."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.cleaning import SILVER_COLUMNS
from strata.plans import gold, retail, silver


def without(df, *cols):
    return sorted(tuple("\0" if v is None else str(v) for v in r) for r in df.drop(*cols).collect())


def test_incremental_refresh_equals_full_rebuild(spark, small_dir):
    refreshed = silver.incremental_partition_refresh(spark, small_dir)
    assert refreshed.columns == list(SILVER_COLUMNS)
    assert without(refreshed, "_processed_at") == without(retail.silver_rows(spark, small_dir), "_processed_at")


def test_incremental_gold_equals_full_gold(spark, small_dir):
    inc = gold.gold_incremental_scoring(spark, small_dir)
    full = retail.gold_rows(spark, small_dir)
    assert without(inc, "_processed_at", "_predicted_at") == without(full, "_processed_at", "_predicted_at")


def test_retention_keeps_only_recent_partitions(spark, small_dir):
    kept = silver.partition_retention(spark, small_dir)
    cutoff = silver.RETENTION_AS_OF - dt.timedelta(days=silver.RETENTION_DAYS)
    everything = retail.silver_rows(spark, small_dir)
    assert kept.where(F.col("purchase_date") < F.lit(cutoff)).count() == 0
    assert kept.count() == everything.where(F.col("purchase_date") >= F.lit(cutoff)).count()


def test_retention_without_a_period_keeps_everything(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/retention-none"
    silver.write_silver(retail.silver_rows(spark, small_dir), path)
    assert silver.apply_retention(spark, path, silver.RETENTION_AS_OF, None) == []
    assert silver.read_silver(spark, path).count() == retail.silver_rows(spark, small_dir).count()


def test_monthly_partitions_restore_column_order(spark, small_dir):
    monthly = silver.silver_monthly_partitions(spark, small_dir)
    assert monthly.columns == [*SILVER_COLUMNS, "purchase_month"]
    assert monthly.where(F.trunc("purchase_date", "month") != F.col("purchase_month")).count() == 0


def test_gold_rows_equal_silver_rows_and_model_counts(spark, small_dir):
    stored = gold.gold_segment_assignments(spark, small_dir)
    model = retail.segment_model(spark, small_dir)
    counts = {r["customer_segment"]: r["count"] for r in stored.groupBy("customer_segment").count().collect()}
    assert [counts.get(j + 1, 0) for j in range(model.k)] == model.training["rows"]
    assert stored.where(F.col("customer_segment").isNull()).count() == 0
