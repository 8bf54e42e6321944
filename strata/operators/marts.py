"""Star-schema marts: staging with defaults, dimensions with an unknown member, facts and wide tables.

Joins that attach attributes always reduce the attribute side to one row per
join key first, so a fact row can never be multiplied, and per-key totals
are pre-aggregated before they are joined back.  Join strategy is left to
adaptive execution, which broadcasts small sides at runtime and splits hot
keys of large sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import strip

# Member key for references that match no dimension row.
UNKNOWN_KEY = -99
UNKNOWN_TEXT = "n/a"

DIGITS = r"^[0-9]+\z"
# Digits with an optional fraction, optionally grouped by thousands commas.
GROUPED_NUMBER = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_UTC_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def text_or_default(c: str | Column, default: str = UNKNOWN_TEXT) -> Column:
    """Trimmed, lower-cased text; null or empty becomes ``default``."""
    v = F.lower(strip(c))
    return F.when(v.isNull() | (v == ""), F.lit(default)).otherwise(v)


def digits_as_long(c: str | Column, default: int | None) -> Column:
    """Trimmed ASCII digits as bigint, otherwise ``default``."""
    v = strip(c)
    parsed = F.when(v.rlike(DIGITS), v.try_cast("long"))
    return parsed if default is None else F.coalesce(parsed, F.lit(default).cast("long"))


def grouped_decimal(c: str | Column, dtype: str = "decimal(18,2)") -> Column:
    """Digits with an optional fraction and optional thousands commas, as a decimal; else null."""
    v = strip(c)
    return F.when(v.rlike(GROUPED_NUMBER), F.regexp_replace(v, ",", "").try_cast(dtype))


def utc_timestamp(c: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DDTHH:MM:SSZ`` or a date alone (midnight), as a UTC timestamp."""
    v = strip(c)
    text = (
        F.when(v.rlike(DATETIME_TEXT), v)
        .when(v.rlike(ISO_UTC_TEXT), F.regexp_replace(F.regexp_replace(v, "T", " "), "Z", ""))
        .when(v.rlike(DATE_TEXT), F.concat(v, F.lit(" 00:00:00")))
    )
    ok = text.isNotNull() & (F.substring(v, 1, 4) != "0000")
    return F.when(ok, F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX")))


def stage_profiles(profiles: DataFrame) -> DataFrame:
    """Customer source rows with standard types and defaults (one row per input row)."""
    return profiles.select(
        "customer_key",
        strip("customer_id").alias("customer_id"),
        *[text_or_default(c).alias(c) for c in ("first_name", "last_name", "email", "city", "country_code", "loyalty_tier")],
        digits_as_long("referrer_key", UNKNOWN_KEY).alias("referrer_key"),
        digits_as_long("order_count", 0).alias("order_count"),
        grouped_decimal("credit_limit").alias("credit_limit"),
        utc_timestamp("created_at").alias("created_at"),
        "updated_at",
    )


def latest_row_per_key(df: DataFrame, key: str, order_col: str, cols: list[str]) -> DataFrame:
    """One row per key, from its latest ``order_col`` (ties broken by the other columns)."""
    others = [c for c in cols if c not in (key, order_col)]
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("__b")
    return df.groupBy(key).agg(best).select(key, *[F.col("__b")[c].alias(c) for c in cols if c != key])


def with_unknown_member(dim: DataFrame, key: str, values: dict) -> DataFrame:
    """Append the unknown member row (key -99) to a dimension."""
    spark = dim.sparkSession
    row = {key: UNKNOWN_KEY, **values}
    member = spark.createDataFrame([tuple(row.get(c) for c in dim.columns)], dim.schema)
    return dim.unionByName(member)


def customer_dimension(staged: DataFrame) -> DataFrame:
    cols = ["customer_key", "customer_id", "first_name", "last_name", "email", "city", "country_code", "loyalty_tier", "updated_at"]
    dim = latest_row_per_key(staged, "customer_key", "updated_at", cols).select(*cols)
    defaults = {c: UNKNOWN_TEXT for c in cols[1:-1]}
    defaults["updated_at"] = None
    return with_unknown_member(dim, "customer_key", defaults)


def category_dimension(categories: DataFrame) -> DataFrame:
    dim = categories.select("category_code", "category_name", "department", "is_active", "launched_on")
    return with_unknown_member(
        dim, "category_code", {"category_name": UNKNOWN_TEXT, "department": UNKNOWN_TEXT, "is_active": False, "launched_on": None}
    )


def key_lookup(dim: DataFrame, natural: str, key: str, order: list[str]) -> DataFrame:
    """One surrogate key per natural key (the greatest under ``order``), so joins cannot multiply rows."""
    best = F.max(F.struct(*[F.col(c) for c in order], F.col(key).alias("__key"))).alias("__b")
    return dim.where(F.col(natural).isNotNull()).groupBy(natural).agg(best).select(natural, F.col("__b")["__key"].alias(key))


def transaction_fact(
    silver: DataFrame, profiles: DataFrame, categories: DataFrame, prefer: tuple[str, ...] = ("updated_at", "customer_key")
) -> DataFrame:
    """One fact row per Silver row with customer, category and date keys; unmatched keys are -99.

    Of several customers with one id, the greatest by the columns ``prefer`` counts.
    """
    customers = key_lookup(profiles, "customer_id", "customer_key", list(prefer))
    cats = key_lookup(
        categories.withColumnRenamed("category_name", "item_category"), "item_category", "category_code", ["category_code"]
    )
    joined = silver.join(customers, "customer_id", "left").join(cats, "item_category", "left")
    date_key = (F.year("purchase_date") * 10000 + F.month("purchase_date") * 100 + F.dayofmonth("purchase_date")).cast("int")
    return joined.select(
        "transaction_id",
        F.coalesce("customer_key", F.lit(UNKNOWN_KEY).cast("long")).alias("customer_key"),
        F.coalesce("category_code", F.lit(UNKNOWN_KEY).cast("long")).alias("category_code"),
        date_key.alias("purchase_date_key"),
        "amount",
        "is_returned",
        "days_to_first_purchase",
    )


def transaction_wide(silver: DataFrame, profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Silver rows with customer attributes, change counts and per-customer totals, never multiplied.

    All of these are gathered in one row per customer first, so the Silver rows are joined once.
    """
    attrs = latest_row_per_key(
        profiles, "customer_id", "updated_at", ["customer_id", "updated_at", "customer_key", "loyalty_tier", "country_code"]
    ).drop("updated_at")
    change_counts = changes.groupBy("customer_key").agg(F.count_distinct("change_seq").alias("changes"))
    totals = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("customer_transactions"), F.sum("amount").cast("decimal(38,9)").alias("customer_spend"))
    )
    per_customer = totals.join(attrs, "customer_id", "left").join(change_counts, "customer_key", "left")
    joined = silver.select("transaction_id", "customer_id", "purchase_date", "amount").join(per_customer, "customer_id", "left")
    return joined.select(
        "transaction_id",
        "customer_id",
        "purchase_date",
        "amount",
        "customer_key",
        "loyalty_tier",
        "country_code",
        F.coalesce("changes", F.lit(0).cast("long")).alias("changes"),
        "customer_transactions",
        "customer_spend",
    )


def order_lines_wide(orders: DataFrame, lineitem: DataFrame, customer: DataFrame) -> DataFrame:
    """Per order: line count, gross and net value, distinct parts and customer attributes."""
    lines = lineitem.groupBy("l_orderkey").agg(
        F.count("*").alias("lines"),
        F.sum("l_extendedprice").alias("gross"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("net"),
        F.count_distinct("l_partkey").alias("parts"),
    )
    cust = customer.select(F.col("c_custkey"), "c_mktsegment", "c_nationkey")
    joined = (
        orders.select("o_orderkey", "o_custkey", "o_orderdate")
        .join(lines, orders["o_orderkey"] == lines["l_orderkey"], "left")
        .join(cust, F.col("o_custkey") == F.col("c_custkey"), "left")
    )
    return joined.select(
        "o_orderkey",
        "o_custkey",
        "o_orderdate",
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
        "gross",
        "net",
        F.coalesce("parts", F.lit(0).cast("long")).alias("parts"),
        "c_mktsegment",
        "c_nationkey",
    )
