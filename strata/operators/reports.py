"""Segment reports over scored (Gold) rows.

Every report is one or two aggregates keyed by segment; per-group ranking
runs over the already aggregated rows (at most segments x categories), never
over raw rows, so a hot segment or category cannot land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, by: list[str], order: list, n: int = 1, rank_col: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order`` (row_number, no ties)."""
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n)
    if rank_col:
        return ranked.withColumnRenamed("__rank", rank_col)
    return ranked.drop("__rank")


def dominant_value(df: DataFrame, by: str, col: str, value_alias: str, count_alias: str) -> DataFrame:
    """Most frequent ``col`` value per ``by`` group, null counted as a value.

    Ties go to the smallest value in binary order, null after every string.
    """
    counts = df.groupBy(by, col).agg(F.count("*").alias(count_alias))
    top = top_per_group(counts, [by], [F.desc(count_alias), F.asc_nulls_last(col)])
    return top.select(by, F.col(col).alias(value_alias), count_alias)


def segment_summary(gold: DataFrame, by: str = "customer_segment") -> DataFrame:
    """Per segment: rows, customers, spend statistics, days to purchase and return rate."""
    amount = F.col("amount").cast("double")
    return gold.groupBy(by).agg(
        F.count("*").alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.round(F.avg(amount), 2).alias("avg_spend"),
        F.round(F.min(amount), 2).alias("min_spend"),
        F.round(F.max(amount), 2).alias("max_spend"),
        F.round(F.stddev_samp(amount), 2).alias("stddev_spend"),
        F.round(F.avg(F.col("days_to_first_purchase").cast("double")), 1).alias("avg_days_to_purchase"),
        F.round(F.count_if(F.col("is_returned")) * F.lit(100.0) / F.count("*"), 1).alias("return_rate_pct"),
    )


SEGMENT_REPORT_COLUMNS = (
    "customer_segment",
    "total_transactions",
    "unique_customers",
    "avg_spend",
    "min_spend",
    "max_spend",
    "stddev_spend",
    "dominant_category",
    "dominant_category_transactions",
    "avg_days_to_purchase",
    "return_rate_pct",
)


def segment_report(gold: DataFrame, by: str = "customer_segment") -> DataFrame:
    """Summary and dominant category per segment, sorted by segment."""
    summary = segment_summary(gold, by)
    dominant = dominant_value(gold, by, "item_category", "dominant_category", "dominant_category_transactions")
    return summary.join(dominant, by, "left").select(*SEGMENT_REPORT_COLUMNS).orderBy(by)


def monthly_segment_stats(gold: DataFrame) -> DataFrame:
    """Per purchase month and segment: rows, customers, spend and returns, unrounded."""
    amount = F.col("amount").cast("double")
    return (
        gold.withColumn("purchase_month", F.trunc("purchase_date", "month"))
        .groupBy("purchase_month", "customer_segment")
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.sum(amount).alias("total_spend"),
            F.avg(amount).alias("avg_spend"),
            F.count_if(F.col("is_returned")).alias("returned"),
        )
        .withColumn("return_rate_pct", F.col("returned") * F.lit(100.0) / F.col("transactions"))
        .select(
            "purchase_month",
            "customer_segment",
            "transactions",
            "unique_customers",
            "total_spend",
            "avg_spend",
            "returned",
            "return_rate_pct",
        )
    )


def segment_mix(gold: DataFrame) -> DataFrame:
    """Each segment's share of its month's rows and spend.

    Month totals come from a window over the small month-by-segment
    aggregate, not over raw rows.
    """
    amount = F.col("amount").cast("double")
    pairs = (
        gold.withColumn("purchase_month", F.trunc("purchase_date", "month"))
        .groupBy("purchase_month", "customer_segment")
        .agg(F.count("*").alias("n"), F.sum(amount).alias("spend"))
    )
    month = Window.partitionBy("purchase_month")
    return pairs.select(
        "purchase_month",
        "customer_segment",
        (F.col("n") / F.sum("n").over(month)).alias("transaction_share"),
        F.try_divide(F.col("spend"), F.sum("spend").over(month)).alias("spend_share"),
    )


def customer_membership(gold: DataFrame) -> DataFrame:
    """Per customer: rows, distinct segments, main segment (ties to lowest id), its share and spend."""
    keyed = gold.where(F.col("customer_id").isNotNull())
    per_pair = keyed.groupBy("customer_id", "customer_segment").agg(
        F.count("*").alias("n"), F.sum(F.col("amount").cast("double")).alias("spend")
    )
    return per_pair.groupBy("customer_id").agg(
        F.sum("n").alias("transactions"),
        F.count("*").alias("segments"),
        F.min(F.struct(-F.col("n"), F.col("customer_segment")))["customer_segment"].alias("main_segment"),
        (F.max("n") / F.sum("n")).alias("main_segment_share"),
        F.sum("spend").alias("total_spend"),
    )
