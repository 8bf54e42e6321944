"""Customer jobs: change-log replication, history, star-schema marts and their tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.timeparts import utc_midnight_after
from strata.operators import changes, checks, marts
from strata.operators.checks import not_null, row_count_difference, run_checks, unique
from strata.plans import retail
from strata.session import new_run_dir
from strata.sources import storage
from strata.sources.tables import PROFILE_COLUMNS, read_table

REPLICA_COLUMNS = ("customer_key", *PROFILE_COLUMNS, "updated_at")
HISTORY_ATTRS = ["customer_id", "email", "city", "country_code", "loyalty_tier"]


def replica_rows(changes_df: DataFrame) -> DataFrame:
    """The customer replica after applying the whole change log."""
    return changes.apply_changes(changes_df, "customer_key", "change_seq", "op", list(PROFILE_COLUMNS), "committed_at")


def _stored(spark: SparkSession, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    path = f"{new_run_dir(spark, name)}/{name}"
    storage.write_table(df, path, partition_by)
    return spark.read.parquet(path).select(*df.columns)


def cdc_apply_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log to an empty replica and write it."""
    return _stored(spark, replica_rows(read_table(spark, data_dir, "profile_changes")), "customer_replica")


def history_rows(changes_df: DataFrame) -> DataFrame:
    return changes.version_history(changes_df, "customer_key", "change_seq", "op", HISTORY_ATTRS, "committed_at")


def customer_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, history_rows(read_table(spark, data_dir, "profile_changes")), "customer_history")


def point_in_time_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Silver row with the customer's tier and city as of the end of the purchase day."""
    silver = retail.silver_rows(spark, data_dir).select("transaction_id", "customer_id", "purchase_date", "amount")
    facts = silver.withColumn("__t", utc_midnight_after("purchase_date", 1))
    versions = history_rows(read_table(spark, data_dir, "profile_changes"))
    joined = changes.point_in_time_lookup(facts, versions, "customer_id", "__t", ["customer_key", "loyalty_tier", "city"])
    return joined.select("transaction_id", "customer_id", "purchase_date", "amount", "customer_key", "loyalty_tier", "city")


def replica_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    source = read_table(spark, data_dir, "customer_profiles")
    replica = replica_rows(read_table(spark, data_dir, "profile_changes"))
    return changes.compare_replica(source, replica, "customer_key", list(PROFILE_COLUMNS))


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest change time in source and replica, their gap, and the longest arrival delay."""
    log = read_table(spark, data_dir, "profile_changes")
    source = read_table(spark, data_dir, "customer_profiles")
    combined = checks.side_by_side(
        [
            source.agg(F.max("updated_at").alias("source_max_updated_at")),
            replica_rows(log).agg(F.max("updated_at").alias("replica_max_updated_at")),
            log.agg(
                F.max(F.unix_micros("arrived_at") - F.unix_micros("committed_at")).alias("__delay"),
            ),
        ]
    )
    lag = F.expr("(unix_micros(source_max_updated_at) - unix_micros(replica_max_updated_at)) div 1000000")
    return combined.select(
        "source_max_updated_at",
        "replica_max_updated_at",
        lag.alias("lag_seconds"),
        F.expr("__delay div 1000000").alias("max_arrival_delay_seconds"),
    )


def staged_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.stage_profiles(read_table(spark, data_dir, "customer_profiles"))


def staging_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, staged_profiles(spark, data_dir), "staging_profiles")


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, marts.customer_dimension(staged_profiles(spark, data_dir)), "customer_dimension")


def category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, marts.category_dimension(read_table(spark, data_dir, "categories")), "category_dimension")


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.transaction_fact(
        retail.silver_rows(spark, data_dir),
        read_table(spark, data_dir, "customer_profiles"),
        read_table(spark, data_dir, "categories"),
    )


def transaction_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, fact_rows(spark, data_dir), "transaction_fact")


def transaction_wide_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.transaction_wide(
        retail.silver_rows(spark, data_dir),
        read_table(spark, data_dir, "customer_profiles"),
        read_table(spark, data_dir, "profile_changes"),
    )


def order_lines_wide_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.order_lines_wide(
        read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "customer")
    )


def events_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events table as a change log (key user_id, sequence event_id, ``error`` deletes)."""
    events = read_table(spark, data_dir, "events").where(F.col("user_id").isNotNull())
    best = events.groupBy("user_id").agg(F.max(F.struct("event_id", "ts", "value", "props", "event_type")).alias("__b"))
    return best.where(~F.col("__b.event_type").eqNullSafe(F.lit("error"))).select(
        "user_id", "__b.event_id", "__b.ts", "__b.event_type", "__b.value", "__b.props"
    )


def mart_integrity_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tests of the marts that a data folder gives."""
    cust = marts.customer_dimension(staged_profiles(spark, data_dir))
    cat = marts.category_dimension(read_table(spark, data_dir, "categories"))
    return mart_tests(cust, cat, fact_rows(spark, data_dir), retail.silver_rows(spark, data_dir).count())


def mart_tests(cust: DataFrame, cat: DataFrame, fact: DataFrame, silver_total: int) -> DataFrame:
    """Not-null, unique and relationship tests over the customer and category dimensions and the fact."""
    fixed = run_checks(
        [
            (cust, [not_null("customer_dim_key_not_null", "customer_key"), unique("customer_dim_key_unique", "customer_key")]),
            (cat, [unique("category_dim_key_unique", "category_code")]),
        ]
    )
    return checks.stack_checks(
        [
            fixed,
            checks.orphan_check("fact_customer_key_in_dim", fact, F.col("customer_key"), cust, "customer_key"),
            checks.orphan_check("fact_category_key_in_dim", fact, F.col("category_code"), cat, "category_code"),
            run_checks([(fact, [row_count_difference("fact_rows_match_silver", silver_total)])]),
        ]
    )
