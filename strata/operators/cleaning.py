"""Bronze-to-Silver cleaning: trim, null tokens, strict casts, imputation and the keep filter.

All rules are one projection and one filter over the scan, so cleaning never
shuffles and stays fused with the Parquet read in one code-generated stage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import (
    null_token,
    padded_bool,
    padded_date,
    padded_decimal,
    strip,
)

# Silver columns, in table order.
SILVER_COLUMNS = (
    "transaction_id",
    "customer_id",
    "signup_date",
    "purchase_date",
    "amount",
    "item_category",
    "is_returned",
    "days_to_first_purchase",
    "_processed_at",
)

# Reasons a raw row is left out of Silver, in the order they are tested.
REJECT_REASONS = (
    "missing_purchase_date",
    "invalid_purchase_date",
    "missing_amount",
    "invalid_amount",
    "non_positive_amount",
)


def run_timestamp(at: _dt.datetime | None = None) -> Column:
    """One audit timestamp for a whole run, fixed before any job starts."""
    at = at or _dt.datetime.now(_dt.timezone.utc)
    return F.lit(at).cast("timestamp")


def typed_columns(raw: DataFrame) -> dict[str, Column]:
    """The Silver value of each business column before imputation and filtering.

    The NULL token is no date, number or flag, so it becomes null like other such text.
    """
    return {
        "transaction_id": F.col("transaction_id"),
        "customer_id": F.col("customer_id"),
        "signup_date": padded_date("signup_date"),
        "purchase_date": padded_date("purchase_date"),
        "amount": padded_decimal("amount"),
        "item_category": strip("item_category"),
        "is_returned": padded_bool("is_returned"),
    }


def clean_transactions(
    raw: DataFrame,
    processed_at: _dt.datetime | Column | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Clean landed raw rows into Silver transactions.

    purchase_date and signup_date are parsed strictly; a missing or bad signup
    date falls back to the purchase date; a missing or bad return flag becomes
    false; amounts become decimal(38,9).  Rows are kept only with a positive
    amount and a purchase date.  Repeats and repeated ids are kept.  ``carry``
    names extra input columns (such as ``received_at``) to keep after Silver's.
    """
    stamp = processed_at if isinstance(processed_at, Column) else run_timestamp(processed_at)
    typed = typed_columns(raw)
    stage = raw.select(*[c.alias(n) for n, c in typed.items()], *carry)
    kept = stage.where((F.col("amount") > 0) & F.col("purchase_date").isNotNull())
    return kept.select(
        "transaction_id",
        "customer_id",
        F.coalesce("signup_date", "purchase_date").alias("signup_date"),
        "purchase_date",
        "amount",
        "item_category",
        F.coalesce("is_returned", F.lit(False)).alias("is_returned"),
        F.datediff("purchase_date", F.coalesce("signup_date", "purchase_date"))
        .cast("long")
        .alias("days_to_first_purchase"),
        stamp.alias("_processed_at"),
        *carry,
    )


def reject_reason() -> Column:
    """The first Silver rule a raw row fails, or null when Silver keeps it."""
    purchase_text = strip("purchase_date")
    amount_text = strip("amount")
    amount = padded_decimal("amount")
    missing_purchase = purchase_text.isNull() | purchase_text.isin("", "NULL")
    missing_amount = amount_text.isNull() | amount_text.isin("", "NULL")
    return (
        F.when(missing_purchase, F.lit("missing_purchase_date"))
        .when(padded_date("purchase_date").isNull(), F.lit("invalid_purchase_date"))
        .when(missing_amount, F.lit("missing_amount"))
        .when(amount.isNull(), F.lit("invalid_amount"))
        .when(amount <= 0, F.lit("non_positive_amount"))
    )


def rejected_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows Silver drops, unchanged, each with the first rule it fails.

    Together with ``clean_transactions`` this partitions the input exactly:
    every raw row is either kept or rejected, never both.
    """
    return raw.select(*raw.columns, reject_reason().alias("reject_reason")).where(
        F.col("reject_reason").isNotNull()
    ).select(*(keep or raw.columns), "reject_reason")


def normalize_raw_strings(raw: DataFrame) -> DataFrame:
    """Trim value columns and null the NULL token where cleaning does, keeping every row.

    Ids pass untouched; purchase_date and item_category keep a NULL token as
    text.  The result is a fixed point: normalizing it again changes nothing.
    """
    return raw.select(
        "transaction_id",
        "customer_id",
        null_token(strip("signup_date")).alias("signup_date"),
        strip("purchase_date").alias("purchase_date"),
        null_token(strip("amount")).alias("amount"),
        strip("item_category").alias("item_category"),
        null_token(strip("is_returned")).alias("is_returned"),
    )


def latest_per_id(silver: DataFrame, id_col: str = "transaction_id", order_col: str = "received_at") -> DataFrame:
    """One row per non-null id, from its latest ``order_col``; null-id rows all pass.

    Uses an aggregate (``max_by``) rather than a window, so a hot id is reduced
    map-side inside each partition before the shuffle and never lands whole in
    one task.
    """
    cols = silver.columns
    keyed = silver.where(F.col(id_col).isNotNull())
    others = [c for c in cols if c != id_col]
    latest = (
        keyed.groupBy(id_col)
        .agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_row"))
        .select(id_col, *[F.col("_row")[c].alias(c) for c in others])
        .select(*cols)
    )
    return latest.unionByName(silver.where(F.col(id_col).isNull()))
