"""Medians and outliers against plain Python over the same rows."""

import math
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from strata.operators.outliers import exact_medians, far_from_usual
from strata.plans import silver


def test_medians_equal_sorted_lists(spark):
    draw = random.Random(4)
    rows = [(g, draw.choice([draw.random(), 0.5, 7.0])) for g in ["a"] * 3000 + ["b"] * 40 + [None] * 11]
    rows += [("one", 2.0), ("two", 1.0), ("two", 4.0), ("none", None)]
    values = defaultdict(list)
    for g, v in rows:
        if v is not None:
            values[g].append(v)
    found = exact_medians(spark.createDataFrame(rows, "g string, x double"), "g", "x").collect()
    assert {r["g"]: r["median"] for r in found} == {g: median(v) for g, v in values.items()}
    assert exact_medians(spark.createDataFrame([], "g string, x double"), "g", "x").count() == 0


def test_groups_without_spread_have_no_outliers(spark):
    rows = spark.createDataFrame([("a", 5.0)] * 5 + [("a", 900.0)], "g string, x double")
    assert far_from_usual(rows, F.col("g"), F.col("x"), 3.5).count() == 0


def test_amount_outliers_equal_plain_scores(spark, small_dir):
    rows = silver.silver_rows(spark, small_dir).select("transaction_id", "amount", "item_category").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["item_category"] if r["item_category"] in silver.ACCEPTED_CATEGORIES else ""].append((r["transaction_id"], math.log(r["amount"])))
    expected = []
    for members in groups.values():
        centre = median(x for _, x in members)
        spread = median(abs(x - centre) for _, x in members)
        expected += [(i or "", (x - centre) / (1.4826 * spread)) for i, x in members if spread and abs(x - centre) > 3.5 * 1.4826 * spread]
    found = sorted((r["transaction_id"] or "", r["score"]) for r in silver.amount_outliers(spark, small_dir).collect())
    assert [i for i, _ in found] == [i for i, _ in sorted(expected)] and found
    assert [s for _, s in found] == pytest.approx([s for _, s in sorted(expected)])
