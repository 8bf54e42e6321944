"""One-hot category indicators."""

import tempfile

from strata.plans import gold


def test_one_hot_marks_each_category_without_a_function_per_element(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    categories = ["Home", "Beauty", None, "home", "", "Home"]
    rows = [(f"T{i}", "C-1", None, "2024-01-02", "5", c, "FALSE") for i, c in enumerate(categories)]
    columns = "transaction_id string, customer_id string, signup_date string, purchase_date string, amount string"
    spark.createDataFrame(rows, f"{columns}, item_category string, is_returned string").write.parquet(f"{folder}/raw_transactions.parquet")
    encoded = gold.feature_one_hot(spark, folder)
    vocabulary = ["", "Beauty", "Home", "home"]
    found = {r["transaction_id"]: (r["item_category"], r["category_index"], r["one_hot"]) for r in encoded.collect()}
    assert found == {
        f"T{i}": (c, vocabulary.index(c) if c is not None else None, [float(c == v) for v in vocabulary]) for i, c in enumerate(categories)
    }
    assert "lambda" not in encoded._jdf.queryExecution().toString()
