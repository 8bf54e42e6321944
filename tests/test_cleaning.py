import datetime as dt

from pyspark.sql import functions as F

from strata.operators import cleaning
from strata.plans import quality
from tests.edge_rows import EXPECTED_KEPT, EXPECTED_REJECTS, RAW_SCHEMA, raw_frame

AT = dt.datetime(2024, 7, 1, 12, 0, tzinfo=dt.timezone.utc)


def test_edge_rows_kept_with_expected_values(spark):
    silver = cleaning.clean_transactions(raw_frame(spark), AT).collect()
    got = {(r["transaction_id"], r["customer_id"]): (r["days_to_first_purchase"], r["is_returned"]) for r in silver}
    assert got == EXPECTED_KEPT
    by_id = {r["transaction_id"]: r for r in silver if r["customer_id"] == "C-2"}
    assert by_id["TXN3"]["item_category"] == "Sports"
    assert str(by_id["TXN3"]["amount"]) == "5.250000000"
    assert len({r["_processed_at"] for r in silver}) == 1


def test_rejects_and_kept_partition_the_input(spark):
    raw = raw_frame(spark)
    rejects = cleaning.rejected_rows(raw).collect()
    assert {r["transaction_id"]: r["reject_reason"] for r in rejects} == EXPECTED_REJECTS
    assert len(rejects) + cleaning.clean_transactions(raw).count() == raw.count()


def test_reconciliation_of_edge_rows(spark):
    raw = raw_frame(spark)
    silver = cleaning.clean_transactions(raw)
    gold = silver.withColumn("customer_segment", F.lit(1))
    row = quality.reconcile(raw, silver, gold).collect()[0]
    assert tuple(row) == (14, 4, 2, 6, 7, 7, 7, 0, True, True, True)


def test_check_suite_reports_every_violation(spark):
    silver = cleaning.clean_transactions(raw_frame(spark))
    gold = silver.withColumn("customer_segment", F.lit(1))
    rows = quality.check_suite(silver, gold).collect()
    assert [r["check_name"] for r in rows][:2] == ["no_null_transaction_id", "no_null_customer_id"]
    assert [r["violations"] for r in rows] == [1, 1, 0, 0, 0, 0, 1, 2, 1, 0]
    assert [r["passed"] for r in rows] == [v == 0 for v in [1, 1, 0, 0, 0, 0, 1, 2, 1, 0]]


def test_checks_that_cannot_fail_after_cleaning_fail_on_a_hand_made_table(spark):
    bad = spark.createDataFrame(
        [("T1", "C", None, None, -1.0, "Home", None, 1, None)],
        "transaction_id string, customer_id string, signup_date date, purchase_date date, amount double, "
        "item_category string, is_returned boolean, days_to_first_purchase int, customer_segment long",
    )
    rows = quality.check_suite(bad, bad).collect()
    assert [r["violations"] for r in rows] == [0, 0, 1, 1, 1, 1, 0, 0, 0, 1]


def test_normalize_is_a_fixed_point(spark, small_dir):
    from strata.plans.retail import raw_transactions

    once = cleaning.normalize_raw_strings(raw_transactions(spark, small_dir))
    twice = cleaning.normalize_raw_strings(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_odd_tables_clean_like_a_brute_force_reading(spark, data_root):
    """Silver over the odd tables equals a plain-Python reading of the rules."""
    import re
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    from strata.functions.parsing import WHITE_SPACE

    raw = spark.read.parquet(f"{data_root}/odd/raw_transactions.parquet")

    def strip(s):
        return None if s is None else s.strip(WHITE_SPACE)

    def date(s):
        if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", s) or s[:4] == "0000":
            return None
        y, m, d = (int(x) for x in s.split("-"))
        try:
            return dt.date(y, m, d)
        except ValueError:
            return None

    def amount(s):
        if s is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
            return None
        try:
            v = Decimal(s).quantize(Decimal("1E-9"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return v if abs(v) < Decimal(10) ** 29 else None

    expected = []
    for r in raw.collect():
        p = date(strip(r["purchase_date"]))
        s_text = strip(r["signup_date"])
        s = date(None if s_text == "NULL" else s_text)
        a = amount(strip(r["amount"]))
        f = strip(r["is_returned"])
        flag = {"true": True, "false": False}.get(f.lower()) if f is not None else None
        if a is None or a <= 0 or p is None:
            continue
        s = s or p
        expected.append((r["transaction_id"], r["customer_id"], s, p, a, strip(r["item_category"]), bool(flag), (p - s).days))
    got = [
        (r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7])
        for r in cleaning.clean_transactions(raw).drop("_processed_at").collect()
    ]
    def key(t):
        return tuple("" if v is None else str(v) for v in t)

    assert sorted(got, key=key) == sorted(expected, key=key)
