"""Rows at a bound, texts of any length, and results that must not depend on the session or its partitions."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.marts import utc_timestamp
from strata.operators.sketches import stratified_sample
from strata.plans import silver
from strata.operators.cleaning import clean_transactions
from strata.sources.csv_lines import parse_lines


def test_refresh_takes_rows_at_the_bound(spark, scratch_dir):
    bound = dt.datetime(2025, 7, 1)
    rows = [
        (f"TXN{i}", "C-1", "2025-01-01", f"2025-06-{10 + i}", "5.00", "Home", "FALSE", "f", bound + dt.timedelta(microseconds=i - 1))
        for i in range(3)
    ]
    schema = "transaction_id string, customer_id string, signup_date string, purchase_date string, amount string, item_category string, is_returned string, source_file string, received_at timestamp"
    raw = spark.createDataFrame(rows, schema)
    path = f"{scratch_dir}/refresh-at-bound"
    silver.write_silver(clean_transactions(raw.where(F.col("received_at") < F.lit(bound))), path)
    silver.refresh_partitions(spark, raw, path, bound)
    assert {r["transaction_id"] for r in silver.read_silver(spark, path).collect()} == {"TXN0", "TXN1", "TXN2"}


def test_csv_fields_of_any_length(spark):
    lines = ['"' + "x" * 200_000 + '",b', '"' + '""' * 50_000 + '",b', "," * 50_000, "a,g\r\r"]
    table = spark.createDataFrame([("f", i + 2, line) for i, line in enumerate(lines)], "source_file string, line_number long, line string")
    rows, quarantine = parse_lines(table, ["a", "b"])
    found = {r["line_number"]: (r["a"], r["b"]) for r in rows.collect()}
    assert found == {2: ("x" * 200_000, "b"), 3: ('"' * 50_000, "b"), 5: ("a", "g\r")}
    assert [r["line_number"] for r in quarantine.collect()] == [4]


def test_sample_does_not_follow_the_partitions(spark):
    rows = spark.range(5000).select((F.col("id") % 4000).alias("id"), (F.col("id") % 3).alias("kind"))
    first, second = (sorted(stratified_sample(rows.repartition(n), "kind", 0.1, 7).collect()) for n in (2, 7))
    assert first == second
    assert 350 < len(first) < 650


def test_staged_timestamps_are_utc_in_any_session(spark):
    text = spark.createDataFrame([("2024-05-01 10:00:00",), ("2024-05-01T10:00:00Z",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        seconds = {r[0] for r in text.select(F.unix_timestamp(utc_timestamp("t"))).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seconds == {int(dt.datetime(2024, 5, 1, 10, tzinfo=dt.timezone.utc).timestamp())}
