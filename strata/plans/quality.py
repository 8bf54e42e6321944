"""Validation jobs: the ten named checks, layer reconciliation and relationship checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parsing import ACCEPTED_CATEGORIES, padded_decimal, strip
from strata.operators import checks
from strata.operators.checks import accepted_values, not_null, run_checks, satisfies, unique
from strata.operators.cleaning import clean_transactions, latest_per_id
from strata.plans import retail
from strata.session import new_run_dir
from strata.sources.storage import write_table
from strata.sources.tables import read_table

# Digits-only text, for numeric references stored as text.
DIGITS = r"^[0-9]+\z"


def silver_checks() -> list[checks.Check]:
    """The nine named checks on Silver, in report order."""
    return [
        not_null("no_null_transaction_id", "transaction_id"),
        not_null("no_null_customer_id", "customer_id"),
        not_null("no_null_signup_date", "signup_date"),
        not_null("no_null_purchase_date", "purchase_date"),
        satisfies("all_amounts_positive", F.col("amount") > 0),
        not_null("no_null_is_returned", "is_returned"),
        satisfies("days_to_first_purchase_non_negative", F.col("days_to_first_purchase") >= 0),
        unique("no_duplicate_transaction_ids", "transaction_id"),
        accepted_values("valid_item_categories", "item_category", ACCEPTED_CATEGORIES),
    ]


def gold_checks() -> list[checks.Check]:
    return [not_null("gold_all_rows_have_segment", "customer_segment")]


def check_suite(silver: DataFrame, gold: DataFrame, on_failure: str = "report") -> DataFrame:
    """The ten checks; each table is scanned once."""
    return run_checks([(silver, silver_checks()), (gold, gold_checks())], on_failure)


def quality_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = retail.silver_rows(spark, data_dir)
    gold = retail.score(silver, retail.segment_model(spark, data_dir))
    return check_suite(silver, gold)


def reject_counts(bronze: DataFrame) -> DataFrame:
    """Bronze rows with an invalid amount and with a missing purchase date (one row)."""
    invalid_amount = ~F.coalesce(padded_decimal("amount") > 0, F.lit(False))
    purchase = strip("purchase_date")
    missing_purchase = F.col("purchase_date").isNull() | purchase.isin("", "NULL")
    return bronze.agg(
        F.count("*").alias("bronze_total"),
        F.count_if(invalid_amount).alias("bronze_invalid_amounts"),
        F.count_if(missing_purchase).alias("bronze_null_purchase_dates"),
    )


def reconcile(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Row counts across the layers and whether rows were lost or left unexplained."""
    counts = checks.side_by_side(
        [
            reject_counts(bronze),
            silver.agg(F.count("*").alias("silver_total")),
            gold.agg(F.count("*").alias("gold_total")),
        ]
    )
    return counts.select(
        "bronze_total",
        "bronze_invalid_amounts",
        "bronze_null_purchase_dates",
        (F.col("bronze_invalid_amounts") + F.col("bronze_null_purchase_dates")).alias("expected_filtered_rows"),
        "silver_total",
        (F.col("bronze_total") - F.col("silver_total")).alias("actual_filtered_rows"),
        "gold_total",
        (F.col("silver_total") - F.col("gold_total")).alias("silver_to_gold_diff"),
        (F.col("silver_total") > 0).alias("silver_has_data"),
        (F.col("gold_total") == F.col("silver_total")).alias("gold_matches_silver"),
        ((F.col("bronze_total") - F.col("silver_total")) >= F.col("bronze_invalid_amounts")).alias("filtered_count_valid"),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = retail.raw_transactions(spark, data_dir)
    silver = retail.silver_rows(spark, data_dir)
    gold = retail.score(silver, retail.segment_model(spark, data_dir))
    return reconcile(bronze, silver, gold)


def referrer_orphans(profiles: DataFrame) -> DataFrame:
    """Customers whose numeric, non-zero referrer names no customer key, as one check row."""
    ref = strip("referrer_key")
    value = F.when(ref.rlike(DIGITS), ref.try_cast("decimal(38,0)"))
    refs = profiles.select(value.alias("__ref")).where(F.col("__ref").isNotNull() & (F.col("__ref") != 0))
    keys = profiles.select(F.col("customer_key").cast("decimal(38,0)").alias("__key"))
    return checks.orphan_check("referrers_exist", refs, F.col("__ref"), keys, "__key")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = retail.silver_rows(spark, data_dir)
    profiles = read_table(spark, data_dir, "customer_profiles")
    return checks.stack_checks(
        [
            checks.orphan_check("transactions_have_customer", silver, F.col("customer_id"), profiles, "customer_id"),
            referrer_orphans(profiles),
        ]
    )


def lineitem_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    lineitem = read_table(spark, data_dir, "lineitem")
    return checks.stack_checks(
        [
            checks.orphan_check("lineitem_has_order", lineitem, F.col("l_orderkey"), read_table(spark, data_dir, "orders"), "o_orderkey"),
            checks.orphan_check("lineitem_has_part", lineitem, F.col("l_partkey"), read_table(spark, data_dir, "part"), "p_partkey"),
        ]
    )


def certified_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Silver rows that pass every check, once per id, and quarantine the others under what they fail."""
    silver = clean_transactions(retail.raw_transactions(spark, data_dir), carry=("received_at",)).drop("_processed_at")
    category = F.col("item_category")
    rules = {
        "no_null_transaction_id": F.col("transaction_id").isNull(),
        "no_null_customer_id": F.col("customer_id").isNull(),
        "days_to_first_purchase_non_negative": F.col("days_to_first_purchase") < 0,
        "valid_item_categories": category.isNotNull() & ~category.isin(*ACCEPTED_CATEGORIES),
    }
    failed = F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in rules.items())))
    checked = silver.withColumn("failed_checks", failed)
    root = new_run_dir(spark, "certified")
    write_table(checked.where(F.size("failed_checks") > 0), f"{root}/silver/uncertified_transactions")
    write_table(latest_per_id(checked.where(F.size("failed_checks") == 0).drop("failed_checks")), f"{root}/silver/certified_transactions")
    certified = spark.read.parquet(f"{root}/silver/certified_transactions")
    run_checks([(certified, silver_checks())], on_failure="raise")
    return certified
