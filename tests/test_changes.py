import random

from pyspark.sql import functions as F

from strata.operators import changes, marts
from strata.plans import customers
from strata.sources.tables import PROFILE_COLUMNS


def brute_force_replica(rows):
    best = {}
    for r in rows:
        k = r["customer_key"]
        if k not in best or r["change_seq"] > best[k]["change_seq"]:
            best[k] = r
    return {k: (tuple(r[c] for c in PROFILE_COLUMNS), r["committed_at"]) for k, r in best.items() if r["op"] != "D"}


def test_apply_matches_brute_force_and_ignores_order(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/profile_changes.parquet")
    expected = brute_force_replica(log.collect())
    got = customers.replica_rows(log).collect()
    assert {r["customer_key"]: (tuple(r[c] for c in PROFILE_COLUMNS), r["updated_at"]) for r in got} == expected
    shuffled = log.unionByName(log.sample(0.3, seed=5)).orderBy(F.rand(9))
    assert sorted(customers.replica_rows(shuffled).collect()) == sorted(got)


def test_batches_in_any_split_give_the_same_replica(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/profile_changes.parquet")
    parts = log.randomSplit([0.3, 0.3, 0.4], seed=1)
    state = None
    for p in reversed(parts):
        latest = changes.latest_change(p, "customer_key", "change_seq", ["customer_key", "change_seq", "op", *PROFILE_COLUMNS, "committed_at"])
        state = latest if state is None else state.unionByName(latest)
    replica = changes.apply_changes(state, "customer_key", "change_seq", "op", list(PROFILE_COLUMNS), "committed_at")
    assert sorted(replica.collect()) == sorted(customers.replica_rows(log).collect())


def test_history_intervals_chain(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/profile_changes.parquet")
    hist = customers.history_rows(log).collect()
    rows = {}
    for r in log.collect():
        rows.setdefault(r["customer_key"], {})[r["change_seq"]] = r
    for h in hist:
        seqs = sorted(rows[h["customer_key"]])
        i = seqs.index(h["change_seq"])
        nxt = rows[h["customer_key"]][seqs[i + 1]]["committed_at"] if i + 1 < len(seqs) else None
        assert h["valid_to"] == nxt
        assert h["is_current"] == (nxt is None)
        assert rows[h["customer_key"]][h["change_seq"]]["op"] != "D"


def test_events_latest_row_brute_force(spark, small_dir):
    ev = spark.read.parquet(f"{small_dir}/events.parquet")
    rows = [r for r in ev.collect() if r["user_id"] is not None]

    def order(r):
        return (r["event_id"], r["ts"] is not None, r["ts"] or 0, r["value"] is not None, r["value"] or 0, r["props"] is not None, r["props"] or "")

    best = {}
    for r in rows:
        if r["user_id"] not in best or order(r) > order(best[r["user_id"]]):
            best[r["user_id"]] = r
    expected = {k: r["event_id"] for k, r in best.items() if r["event_type"] != "error"}
    got = {r["user_id"]: r["event_id"] for r in customers.events_change_apply(spark, small_dir).collect()}
    assert got == expected


def test_staging_rules(spark):
    # Made-up source rows for the staging rules.
    rows = [
        (1, " C-1 ", " ÁNA ", None, "", "Paris", "FR", " Gold", " 12 ", "3", "2,500.00", "2021-01-29 06:28:47"),
        (2, "C-2", "x", "y", "e@x", "n/a", "XX", None, "abc", "-1", "1,25", "2020-03-16T16:15:08Z"),
        (3, "C-3", "x", "y", "e@x", "c", "cc", "bronze", "", "n/a", "10.005", "0000-00-00 00:00:00"),
        (4, "C-4", "x", "y", "e@x", "c", "cc", "bronze", "0", "", None, "2020-02-30"),
        (5, "C-5", "x", "y", "e@x", "c", "cc", "bronze", "7", "4", "", "2020-02-03"),
    ]
    cols = "customer_key long, customer_id string, first_name string, last_name string, email string, city string, country_code string, loyalty_tier string, referrer_key string, order_count string, credit_limit string, created_at string"
    df = spark.createDataFrame(rows, cols).withColumn("updated_at", F.current_timestamp())
    got = {r["customer_key"]: r for r in marts.stage_profiles(df).collect()}
    assert got[1]["customer_id"] == "C-1" and got[1]["first_name"] == "ána" and got[1]["last_name"] == "n/a"
    assert got[1]["email"] == "n/a" and got[1]["loyalty_tier"] == "gold"
    assert [got[k]["referrer_key"] for k in range(1, 6)] == [12, -99, -99, 0, 7]
    assert [got[k]["order_count"] for k in range(1, 6)] == [3, 0, 0, 0, 4]
    assert [None if got[k]["credit_limit"] is None else str(got[k]["credit_limit"]) for k in range(1, 6)] == ["2500.00", None, "10.01", None, None]
    assert str(got[1]["created_at"]) == "2021-01-29 06:28:47" and str(got[2]["created_at"]) == "2020-03-16 16:15:08"
    assert got[3]["created_at"] is None and got[4]["created_at"] is None
    assert str(got[5]["created_at"]) == "2020-02-03 00:00:00"


def test_fact_and_wide_tables_never_multiply_rows(spark, small_dir):
    from strata.plans.retail import silver_rows

    n = silver_rows(spark, small_dir).count()
    assert customers.fact_rows(spark, small_dir).count() == n
    assert customers.transaction_wide_grain(spark, small_dir).count() == n
    assert customers.point_in_time_profile_join(spark, small_dir).count() == n
    checks = {r["check_name"]: r["violations"] for r in customers.mart_integrity_tests(spark, small_dir).collect()}
    assert checks and all(v == 0 for v in checks.values())
    assert customers.order_lines_wide_grain(spark, small_dir).count() == spark.read.parquet(f"{small_dir}/orders.parquet").count()


def test_point_in_time_matches_brute_force(spark, small_dir):
    import datetime as dt

    out = customers.point_in_time_profile_join(spark, small_dir).collect()
    versions = customers.history_rows(spark.read.parquet(f"{small_dir}/profile_changes.parquet")).collect()
    by_id = {}
    for v in versions:
        by_id.setdefault(v["customer_id"], []).append(v)
    random.seed(3)
    for r in random.sample(out, 200):
        t = dt.datetime.combine(r["purchase_date"] + dt.timedelta(days=1), dt.time())
        cands = [v for v in by_id.get(r["customer_id"], []) if v["valid_from"] <= t and (v["valid_to"] is None or v["valid_to"] > t)]
        best = max(cands, key=lambda v: v["change_seq"]) if cands else None
        assert r["customer_key"] == (best["customer_key"] if best else None)
