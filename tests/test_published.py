"""Named tables, the stored model, uploads by path and the reports on Silver, against hand-made rows."""

import datetime as dt
import os
from itertools import combinations

import pytest

from strata.functions.parsing import ACCEPTED_CATEGORIES
from strata.operators.analytics import category_affinity, dedupe_report
from strata.operators.cleaning import SILVER_COLUMNS
from strata.operators.kmeans import SegmentModel
from strata.operators.reports import segment_report
from strata.plans import gold, published, quality, silver
from strata.plans.retail import MODEL_TABLE, raw_transactions, segment_model, train_segment_model
from strata.session import new_run_dir
from strata.sources.catalog import ensure_layer, publish_table, retention, set_retention, set_table_retention, table_location
from strata.sources.csv_lines import read_lines
from strata.sources.storage import write_table

PURCHASES = [("a", "Home"), ("a", "Home"), ("a", "Sports"), ("b", "Home"), ("c", "Sports"), ("c", "Beauty"), ("d", "home"), (None, "Home"), ("e", None)]


@pytest.mark.parametrize("rows", [PURCHASES, PURCHASES * 2, []])
def test_category_affinity_counts_customers_not_purchases(spark, rows):
    found = category_affinity(spark.createDataFrame(rows, "customer_id string, item_category string"), ACCEPTED_CATEGORIES).collect()
    buyers = {c: {who for who, what in rows if who and what == c} for c in ACCEPTED_CATEGORIES}
    n = len(set().union(*buyers.values()))
    expected = {}
    for a, b in combinations(sorted(ACCEPTED_CATEGORIES), 2):
        x, y, both = len(buyers[a]), len(buyers[b]), len(buyers[a] & buyers[b])
        expected[a, b] = (x, y, both, both / n if n else None, both * n / (x * y) if x * y else None)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected and len(found) == 15


def test_dedupe_report_tells_replays_from_repeats(spark):
    first, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("T1", "f", first), ("T1", "f", later), ("T1", "g", later), ("T2", "g", first), ("T2", "g", first), (None, "g", first), (None, "g", later)]
    report = dedupe_report(spark.createDataFrame(rows, "transaction_id string, source_file string, received_at timestamp"))
    assert sorted(map(tuple, report.collect())) == [("f", 2, 1, 1), ("g", 5, 2, 0)]


def test_segment_report_values(spark):
    rows = [(1, "a", 10.0, "Home", 3, True), (1, "a", 20.0, "Home", 0, False), (1, None, 33.0, "Beauty", 1, False), (2, "b", 5.0, None, -1, False)]
    columns = "customer_segment long, customer_id string, amount double, item_category string, days_to_first_purchase long, is_returned boolean"
    assert [tuple(r) for r in segment_report(spark.createDataFrame(rows, columns)).collect()] == [
        (1, 3, 1, 21.0, 10.0, 33.0, 11.53, "Home", 2, 1.3, 33.3),
        (2, 1, 1, 5.0, 5.0, 5.0, None, None, 1, -1.0, 0.0),
    ]


def test_lines_are_numbered_across_splits(spark, tmp_path):
    texts = {"long.csv": [f"line {i}" for i in range(3000)], "short.csv": ["a\r", "", "b"]}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("".join(x + "\n" for x in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = read_lines(spark, str(tmp_path))
        got = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(name, i + 1, line) for name in sorted(texts) for i, line in enumerate(texts[name])]


def test_uploads_are_scored_with_the_given_model(spark, tmp_path):
    model = SegmentModel(["amount"], "item_category", [0.0], [1.0], ["Home"], [[10.0], [90.0]], [[0.0], [0.0]])
    header = "transaction_id,customer_id,signup_date,purchase_date,amount,item_category,is_returned"
    lines = [header, "T1,C-1,2024-01-01,2024-01-03,12,Home,TRUE", "T2,C-1,,2024-01-03,80,Toys,", "T3,too few", "T4,C-1,,2024-01-03,-5,Home,", ""]
    (tmp_path / "new.csv").write_text("\n".join(lines))
    rows = published.score_uploads(spark, str(tmp_path), model).orderBy("line_number")
    found = rows.select("source_file", "line_number", "transaction_id", "amount", "days_to_first_purchase", "customer_segment")
    assert [tuple(r) for r in found.collect()] == [("new.csv", 2, "T1", 12.0, 2, 1), ("new.csv", 3, "T2", 80.0, 0, 2)]


def test_a_named_table_holds_the_last_rows_only(spark, small_dir, scratch_dir):
    stored = silver.silver_clean_transactions(spark, small_dir)
    total = stored.count()
    assert spark.table(silver.SILVER_TABLE).count() == total
    silver.publish_silver(stored.limit(7), f"{scratch_dir}/seven")
    assert spark.table(silver.SILVER_TABLE).count() == 7
    # Rows returned earlier stay what they were.
    assert stored.count() == total and stored.columns == list(SILVER_COLUMNS)


def test_the_model_follows_its_rows(spark, small_dir, scratch_dir):
    raw = raw_transactions(spark, small_dir)
    raw.write.parquet(f"{scratch_dir}/model/raw_transactions.parquet")
    before = segment_model(spark, f"{scratch_dir}/model")
    assert segment_model(spark, f"{scratch_dir}/model") == before
    raw.write.mode("append").parquet(f"{scratch_dir}/model/raw_transactions.parquet")
    assert sum(segment_model(spark, f"{scratch_dir}/model").training["rows"]) == 2 * sum(before.training["rows"])


def test_a_second_fit_leaves_one_model(spark, small_dir):
    first = train_segment_model(spark, small_dir)
    earlier = table_location(spark, MODEL_TABLE)
    assert train_segment_model(spark, small_dir) == first == segment_model(spark, small_dir)
    assert table_location(spark, MODEL_TABLE) != earlier and not os.path.exists(earlier.removeprefix("file:"))
    assert gold.model_save_reload(spark, small_dir).first()[1:] == (0, True)


def test_retention_defaults_can_be_set_and_cleared(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS kept")
    assert retention(spark, "kept") == (None, None)
    set_retention(spark, "kept", 60, 30)
    assert retention(spark, "kept") == (60, 30)
    set_retention(spark, "kept", None, None)
    assert retention(spark, "kept") == (None, None)


def test_certified_rows_are_unique_and_pass_all_checks(spark, small_dir):
    certified = quality.certified_transactions(spark, small_dir)
    assert certified.count() == certified.select("transaction_id").distinct().count() > 0
    assert all(r["passed"] for r in quality.run_checks([(certified, quality.silver_checks())]).collect())


def test_sweep_follows_table_then_layer_settings(spark):
    days = [dt.date(2025, 12, 31) - dt.timedelta(days=n) for n in (0, 9, 10, 11, 30, 31)]
    rows = spark.createDataFrame([(f"T{n}", day) for day in days for n in range(2)], "transaction_id string, purchase_date date")
    ensure_layer(spark, "sweeping", "Made for the test", {})
    for own, default, kept in ((None, None, 6), (None, 30, 5), (10, 30, 3), (10, 30, 3)):
        if own is None:
            path = f"{new_run_dir(spark, 'sweep-test')}/purchases"
            write_table(rows, path, ("purchase_date",))
            publish_table(spark, "sweeping.purchases", path, rows.schema, "", {}, ("purchase_date",))
        else:
            set_table_retention(spark, "sweeping.purchases", own)
        set_retention(spark, "sweeping", None, default)
        before = spark.table("sweeping.purchases").count() // 2
        report = {r["purchase_date"]: r for r in published.sweep(spark, "sweeping.purchases", days[0]).collect()}
        assert len(report) == before and {d for d, r in report.items() if r["rows_left"]} == set(days[:kept])
        assert all(r["rows_left"] == (0 if r["expired"] else 2) for r in report.values())
        assert spark.read.parquet(path).count() == spark.table("sweeping.purchases").count() == 2 * kept


def test_sweep_leaves_files_of_others(spark, scratch_dir, caplog):
    path = f"{scratch_dir}/purchases-of-others"
    rows = spark.createDataFrame([("T1", dt.date(2020, 1, 1)), ("T2", dt.date(2025, 12, 31))], "transaction_id string, purchase_date date")
    write_table(rows, path, ("purchase_date",))
    ensure_layer(spark, "others", "Made for the test", {})
    publish_table(spark, "others.purchases", path, rows.schema, "", {}, ("purchase_date",))
    set_table_retention(spark, "others.purchases", 30)
    assert [r["rows_left"] for r in published.sweep(spark, "others.purchases", dt.date(2025, 12, 31)).orderBy("purchase_date").collect()] == [0, 1]
    assert spark.read.parquet(path).count() == 2 and path in caplog.text
