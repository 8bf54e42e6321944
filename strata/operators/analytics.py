"""Analytics over Silver transactions: revenue, returns, cohorts and customer features.

Per-customer work always aggregates first: a customer (such as a shared
guest account holding a large share of rows) is reduced map-side to one row
per partition before the shuffle, and any window afterwards runs over rows
bounded by calendar days or categories, not by the customer's row count.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AMOUNT_SUM_TYPE = "decimal(38,9)"


def daily_category_revenue(silver: DataFrame) -> DataFrame:
    """Per purchase date and category: rows, exact revenue, returns and distinct customers."""
    return silver.groupBy("purchase_date", "item_category").agg(
        F.count("*").alias("transactions"),
        F.sum("amount").cast(AMOUNT_SUM_TYPE).alias("revenue"),
        F.count_if(F.col("is_returned")).alias("returned"),
        F.count_distinct("customer_id").alias("customers"),
    )


def category_return_rates(silver: DataFrame) -> DataFrame:
    """Per purchase year and category: rows, returns, unrounded return rate and returned value."""
    returned = F.col("is_returned")
    return (
        silver.groupBy(F.year("purchase_date").cast("int").alias("purchase_year"), "item_category")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(returned).alias("returned"),
            F.coalesce(F.sum(F.when(returned, F.col("amount"))), F.lit(0)).cast(AMOUNT_SUM_TYPE).alias("returned_amount"),
        )
        .select(
            "purchase_year",
            "item_category",
            "transactions",
            "returned",
            (F.col("returned") * F.lit(100.0) / F.col("transactions")).alias("return_rate_pct"),
            "returned_amount",
        )
    )


def signup_cohorts(silver: DataFrame) -> DataFrame:
    """Cohort table: customers, rows and spend by signup month and months since signup.

    A customer's cohort is the month of its earliest signup date.  Rows are
    first reduced to (customer, purchase month); the cohort is then a window
    minimum over those few rows per customer, so no join back to raw rows
    is needed.
    """
    monthly = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.trunc("purchase_date", "month").alias("purchase_month"))
        .agg(F.count("*").alias("n"), F.sum("amount").alias("spend"), F.min("signup_date").alias("first_signup"))
    )
    cohort = F.trunc(F.min("first_signup").over(Window.partitionBy("customer_id")), "month")
    with_cohort = monthly.withColumn("cohort_month", cohort)
    months = F.months_between("purchase_month", "cohort_month").cast("int")
    return (
        with_cohort.groupBy("cohort_month", months.alias("months_since_signup"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("n").alias("transactions"),
            F.sum("spend").cast(AMOUNT_SUM_TYPE).alias("spend"),
        )
    )


# Buckets of days_to_first_purchase: name, lower bound, upper bound (inclusive).
DAY_BUCKETS = (
    ("negative", None, -1),
    ("same_day", 0, 0),
    ("1_7", 1, 7),
    ("8_30", 8, 30),
    ("31_90", 31, 90),
    ("91_365", 91, 365),
    ("over_365", 366, None),
)


def days_histogram(silver: DataFrame, col: str = "days_to_first_purchase") -> DataFrame:
    """Rows and share per fixed bucket of ``col``; all buckets are returned, even empty ones.

    One aggregate yields one row of bucket counts, which is then unpivoted;
    so an empty bucket is a zero, not a missing row.
    """
    d = F.col(col)
    counts = []
    for name, lo, hi in DAY_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (d >= lo)
        if hi is not None:
            cond = cond & (d <= hi)
        counts.append(F.count_if(d.isNotNull() & cond).alias(name))
    wide = silver.agg(F.count("*").alias("__total"), *counts)
    names = [b[0] for b in DAY_BUCKETS]
    long = wide.unpivot(["__total"], names, "bucket", "rows")
    return long.select(
        "bucket",
        F.col("rows").cast("long").alias("rows"),
        F.try_divide(F.col("rows").cast("double"), F.col("__total").cast("double")).alias("share"),
    )


def top_customers(silver: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest exact spend, ranked 1..n (ties by id)."""
    per_customer = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").cast(AMOUNT_SUM_TYPE).alias("spend"), F.count("*").alias("transactions"))
    )
    order = [F.desc("spend"), F.asc("customer_id")]
    top = per_customer.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "customer_id", "spend", "transactions"
    )


def latest_date(df: DataFrame, col: str) -> _dt.date | None:
    """The latest value of a date column (one scalar to the driver)."""
    return df.agg(F.max(col)).collect()[0][0]


def rfm_features(silver: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary value per customer, relative to ``as_of``.

    ``as_of`` defaults to the latest purchase date over all rows.
    """
    as_of = as_of if as_of is not None else latest_date(silver, "purchase_date")
    per_customer = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("purchase_date").alias("last_purchase"),
            F.count("*").alias("frequency"),
            F.sum("amount").cast(AMOUNT_SUM_TYPE).alias("monetary"),
            F.min("purchase_date").alias("first_purchase"),
            F.count_if(F.col("is_returned")).alias("returns"),
        )
    )
    return per_customer.select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), "last_purchase").cast("long").alias("recency_days"),
        "frequency",
        "monetary",
        "first_purchase",
        "returns",
    )


def purchase_bursts(silver: DataFrame, gap_days: int = 7) -> DataFrame:
    """Split each customer's purchase dates into bursts separated by more than ``gap_days``.

    Rows are reduced to (customer, date) first; the gap window then runs over
    distinct dates per customer, which the calendar bounds.
    """
    daily = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "purchase_date")
        .agg(F.count("*").alias("n"), F.sum("amount").alias("spend"))
    )
    w = Window.partitionBy("customer_id").orderBy("purchase_date")
    gap = F.datediff("purchase_date", F.lag("purchase_date").over(w))
    starts = daily.withColumn("__new", F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0))
    numbered = starts.withColumn(
        "burst_number", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    return numbered.groupBy("customer_id", "burst_number").agg(
        F.min("purchase_date").alias("start_date"),
        F.max("purchase_date").alias("end_date"),
        F.count("*").alias("days"),
        F.sum("n").alias("transactions"),
        F.sum("spend").cast(AMOUNT_SUM_TYPE).alias("spend"),
    )


def top_categories_per_customer(silver: DataFrame, n: int = 3) -> DataFrame:
    """Each customer's ``n`` most frequent categories (then by spend, then name)."""
    pairs = (
        silver.where(F.col("customer_id").isNotNull() & F.col("item_category").isNotNull())
        .groupBy("customer_id", "item_category")
        .agg(F.count("*").alias("transactions"), F.sum("amount").cast(AMOUNT_SUM_TYPE).alias("spend"))
    )
    w = Window.partitionBy("customer_id").orderBy(F.desc("transactions"), F.desc("spend"), F.asc("item_category"))
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("customer_id", "rank", "item_category", "transactions", "spend")
    )


def clean_profile(silver: DataFrame) -> DataFrame:
    """Silver profile: rows, remaining nulls, non-positive amounts and distinct categories."""
    return silver.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("signup_date").isNull()).alias("null_signup_dates"),
        F.count_if(F.col("is_returned").isNull()).alias("null_is_returned"),
        F.count_if(F.col("amount") <= 0).alias("invalid_amounts"),
        F.count_distinct("item_category").alias("distinct_categories"),
    )


def category_affinity(silver: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """Customers who bought from each and from both of every two ``categories``, with support and lift.

    A customer's categories are the bits of one number, so the pairs are counted
    over the few distinct numbers and no pair of purchases is ever formed.
    """
    names = sorted(categories)
    bit = F.lit(0)
    for i, name in enumerate(names):
        bit = F.when(F.col("item_category") == name, 1 << i).otherwise(bit)
    bought = silver.where(F.col("customer_id").isNotNull() & F.col("item_category").isin(*names))
    kinds = bought.groupBy("customer_id").agg(F.bit_or(bit).alias("bits")).groupBy("bits").agg(F.count("*").alias("n"))

    def buyers(bits: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(bits) == bits, F.col("n"))), F.lit(0))

    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1, len(names))]
    row = [
        F.struct(
            F.lit(names[i]).alias("category_a"),
            F.lit(names[j]).alias("category_b"),
            buyers(1 << i).alias("customers_a"),
            buyers(1 << j).alias("customers_b"),
            buyers(1 << i | 1 << j).alias("customers_both"),
            buyers(0).alias("n"),
        )
        for i, j in pairs
    ]
    both, each = F.col("customers_both").cast("double"), F.col("customers_a").cast("double") * F.col("customers_b")
    counts = kinds.agg(F.array(*row).alias("pairs")).select(F.inline("pairs"))
    return counts.withColumns({"support": F.try_divide(both, F.col("n")), "lift": F.try_divide(both * F.col("n"), each)}).drop("n")


def dedupe_report(silver: DataFrame) -> DataFrame:
    """Per source file: Silver rows, those a dedupe by latest delivery removes, and those replayed by their own file.

    Of each id one row of its latest delivery stays, from the first file if
    several hold it then; rows without id all stay.
    """
    held = silver.groupBy("transaction_id", "source_file", "received_at").agg(F.count("*").alias("rows"))
    by_file = held.groupBy("transaction_id", "source_file").agg(
        F.sum("rows").alias("rows"), F.max("received_at").alias("last"), F.max_by("rows", "received_at").alias("last_rows")
    )
    newest = by_file.where("transaction_id is not null").groupBy("transaction_id").agg(F.max("last").alias("newest"))
    stays = by_file.join(newest, "transaction_id").where("last = newest").groupBy("transaction_id").agg(F.min("source_file").alias("stays_in"))
    removed = F.when(F.col("transaction_id").isNull(), 0).otherwise(F.col("rows") - F.col("source_file").eqNullSafe(F.col("stays_in")).cast("int"))
    replayed = F.when(F.col("transaction_id").isNull(), 0).otherwise(F.col("rows") - F.col("last_rows"))
    return by_file.join(stays, "transaction_id", "left").groupBy("source_file").agg(
        F.sum("rows").alias("silver_rows"), F.sum(removed).alias("removed_rows"), F.sum(replayed).alias("replayed_rows")
    )
