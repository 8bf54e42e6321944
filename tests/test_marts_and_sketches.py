"""Relationship checks, the wide table and approximate aggregates against values worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.operators.checks import orphan_check
from strata.operators.marts import transaction_wide
from strata.operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_hitters


def test_orphans_count_rows_not_keys(spark):
    child = spark.createDataFrame([(k,) for k in [1, 1, 2, 7, 7, 7, 8, None]], "k long")
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long")
    assert tuple(orphan_check("known", child, F.col("k"), parent, "id").first()) == ("known", False, 4)
    assert tuple(orphan_check("known", child.where("k < 3"), F.col("k"), parent, "id").first()) == ("known", True, 0)
    assert tuple(orphan_check("known", child.limit(0), F.col("k"), parent, "id").first()) == ("known", True, 0)


def test_wide_rows_are_never_multiplied(spark):
    day, at = dt.date(2024, 5, 1), dt.datetime(2024, 5, 1)
    silver = spark.createDataFrame(
        [("T1", "C-1", day, Decimal(5)), ("T1", "C-1", day, Decimal(7)), ("T2", "C-9", day, Decimal(1)), ("T3", None, day, Decimal(2))],
        "transaction_id string, customer_id string, purchase_date date, amount decimal(38,9)",
    )
    profiles = spark.createDataFrame(
        [("C-1", at, 1, "Gold", "DE"), ("C-2", at, 2, "Silver", "FR")],
        "customer_id string, updated_at timestamp, customer_key long, loyalty_tier string, country_code string",
    )
    changes = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, 12)], "customer_key long, change_seq long")
    rows = transaction_wide(silver, profiles, changes).select(
        "transaction_id", F.col("amount").cast("int"), "customer_key", "loyalty_tier", "changes", "customer_transactions", F.col("customer_spend").cast("int")
    )
    assert sorted(map(tuple, rows.collect())) == [
        ("T1", 5, 1, "Gold", 2, 2, 12),
        ("T1", 7, 1, "Gold", 2, 2, 12),
        ("T2", 1, None, None, 0, 1, 1),
        ("T3", 2, None, None, 0, None, None),
    ]


def test_sketches_are_exact_on_small_groups(spark):
    rows = spark.createDataFrame([("a", i % 50, float(i)) for i in range(1, 101)] + [("b", None, 3.0), (None, 1, 1.0)], "g string, c int, x double")
    assert {tuple(r) for r in approx_distinct_by(rows, "g", "c", "customers").collect()} == {("a", 50, 100), ("b", 0, 1), (None, 1, 1)}
    assert {tuple(r) for r in approx_quantiles_by(rows, "g", "x").collect()} == {("a", 100, 50.0, 90.0, 99.0), ("b", 1, 3.0, 3.0, 3.0)}
    assert {tuple(r) for r in heavy_hitters(rows, "g", share=0.5).collect()} == {("a", 100)}
