"""Jobs on a landing table without rows return empty results with their usual columns."""

import pytest

from strata.plans import gold, silver


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, scratch_dir):
    folder = f"{scratch_dir}/empty"
    spark.read.parquet(f"{small_dir}/raw_transactions.parquet").limit(0).write.parquet(f"{folder}/raw_transactions.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [
        gold.kmeanspp_seeding,
        gold.customer_level_segmentation,
        gold.kmeans_k_sweep,
        gold.gold_incremental_scoring,
        silver.silver_monthly_partitions,
        silver.incremental_partition_refresh,
        silver.partition_retention,
        silver.amount_outliers,
    ],
)
def test_empty_landing_table(spark, empty_dir, job):
    result = job(spark, empty_dir)
    assert result.columns and result.count() == 0
