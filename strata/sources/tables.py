"""Reading the landing tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven business columns of a raw transaction, in file order.
RAW_COLUMNS = (
    "transaction_id",
    "customer_id",
    "signup_date",
    "purchase_date",
    "amount",
    "item_category",
    "is_returned",
)

# Columns the landing system adds to every raw row.
LANDING_COLUMNS = ("source_file", "received_at")

# After-image columns of a customer row in the source system and its change log.
PROFILE_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "city",
    "country_code",
    "loyalty_tier",
    "referrer_key",
    "order_count",
    "credit_limit",
    "created_at",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
