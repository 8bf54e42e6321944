"""The star schema from change log and transactions to the monthly sales table, in one run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import marts
from strata.plans import retail
from strata.plans.customers import mart_tests, replica_rows
from strata.session import new_run_dir
from strata.sources.storage import write_table
from strata.sources.tables import read_table

log = logging.getLogger(__name__)


def monthly_sales(fact: DataFrame, customers: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales per month, department and loyalty tier from the stored marts.

    Facts are summed per month, customer and category before the dimensions are
    joined, so a guest account with a large share of all rows arrives there as a
    few.  A category code with several rows takes the greatest department.
    """
    month = F.make_date(F.expr("purchase_date_key div 10000").cast("int"), F.expr("purchase_date_key div 100 % 100").cast("int"), F.lit(1))
    sums = (
        fact.groupBy(month.alias("sales_month"), "customer_key", "category_code")
        .agg(
            F.count("*").alias("n"),
            F.sum("amount").alias("amount"),
            F.sum(F.when(F.col("is_returned"), F.col("amount"))).alias("returned"),
        )
    )
    tiers = customers.select("customer_key", "loyalty_tier")
    departments = categories.groupBy("category_code").agg(F.max("department").alias("department"))
    return (
        sums.join(tiers, "customer_key", "left")
        .join(departments, "category_code", "left")
        .groupBy("sales_month", "department", "loyalty_tier")
        .agg(
            F.sum("n").alias("transactions"),
            F.count_distinct(F.when(F.col("customer_key") != marts.UNKNOWN_KEY, F.col("customer_key"))).alias("customers"),
            F.sum("amount").cast("decimal(38,9)").alias("revenue"),
            F.coalesce(F.sum("returned"), F.lit(0)).cast("decimal(38,9)").alias("returned_amount"),
        )
    )


def build_star_schema(silver: DataFrame, changes: DataFrame, categories: DataFrame, target: str) -> DataFrame:
    """Write replica, staging, dimensions, fact, their tests and monthly sales under ``target``; returns the sales.

    Every step reads what the step before has stored.  Failed tests are logged
    and stay in the table ``mart_tests``.
    """
    spark = silver.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, f"{target}/{name}"))

    replica = stored(replica_rows(changes), "customer_replica")
    staging = stored(marts.stage_profiles(replica), "staging_profiles")
    customers = stored(marts.customer_dimension(staging), "customer_dimension")
    category_dim = stored(marts.category_dimension(categories), "category_dimension")
    fact = stored(marts.transaction_fact(silver, replica, categories, prefer=("customer_key",)), "transaction_fact")
    tests = stored(mart_tests(customers, category_dim, fact, silver.count()), "mart_tests")
    for failed in tests.where(~F.col("passed")).collect():
        log.error("mart test %s failed with %d violations", failed["check_name"], failed["violations"])
    return stored(monthly_sales(fact, customers, category_dim), "monthly_sales")


def star_schema_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry customer changes and transactions into tested marts and return the monthly sales that dashboards read."""
    return build_star_schema(
        retail.silver_rows(spark, data_dir),
        read_table(spark, data_dir, "profile_changes"),
        read_table(spark, data_dir, "categories"),
        new_run_dir(spark, "star-schema"),
    )
