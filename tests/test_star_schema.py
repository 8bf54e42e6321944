"""The star schema run against sums over its own inputs and against hand-made rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.plans import retail, star_schema
from strata.sources.tables import read_table


def test_sales_add_up_to_silver_and_marts_pass(spark, small_dir, scratch_dir):
    silver = retail.silver_rows(spark, small_dir)
    changes, categories = (read_table(spark, small_dir, t) for t in ("profile_changes", "categories"))
    target = f"{scratch_dir}/star"
    sales = star_schema.build_star_schema(silver, changes, categories, target)
    totals = sales.agg(F.sum("transactions"), F.sum("revenue"), F.sum("returned_amount")).first()
    returned = F.sum(F.when(F.col("is_returned"), F.col("amount")))
    assert tuple(totals) == tuple(silver.agg(F.count("*"), F.sum("amount"), returned).first())
    tests = spark.read.parquet(f"{target}/mart_tests").collect()
    assert len(tests) == 6 and all(r["passed"] for r in tests)
    shuffled = star_schema.build_star_schema(silver, changes.orderBy(F.rand(3)), categories, f"{scratch_dir}/star-shuffled")
    assert sorted(map(str, shuffled.collect())) == sorted(map(str, sales.collect()))


def test_monthly_sales_by_hand(spark):
    fact = spark.createDataFrame(
        [(1, 1, 20240105, Decimal(10), True), (1, 1, 20240131, Decimal(5), False), (2, 1, 20240110, Decimal(1), None), (-99, -99, 20240201, Decimal(7), False)],
        "customer_key long, category_code long, purchase_date_key int, amount decimal(38,9), is_returned boolean",
    )
    customers = spark.createDataFrame([(1, "gold"), (2, "gold"), (-99, "n/a")], "customer_key long, loyalty_tier string")
    categories = spark.createDataFrame([(1, "Living"), (1, "Living"), (-99, "n/a")], "category_code long, department string")
    rows = star_schema.monthly_sales(fact, customers, categories).collect()
    assert {tuple(r) for r in rows} == {
        (dt.date(2024, 1, 1), "Living", "gold", 3, 2, Decimal(16), Decimal(10)),
        (dt.date(2024, 2, 1), "n/a", "n/a", 1, 0, Decimal(7), Decimal(0)),
    }
