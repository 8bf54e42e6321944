import datetime as dt

from strata.operators import analytics
from strata.plans.retail import silver_rows


def test_bursts_match_brute_force(spark, small_dir):
    silver = silver_rows(spark, small_dir)
    dates = {}
    for r in silver.collect():
        if r["customer_id"] is not None:
            dates.setdefault(r["customer_id"], set()).add(r["purchase_date"])
    expected = set()
    for c, ds in dates.items():
        ds = sorted(ds)
        n, start, prev, days = 1, ds[0], ds[0], 1
        for d in ds[1:]:
            if (d - prev).days > 7:
                expected.add((c, n, start, prev, days))
                n, start, days = n + 1, d, 0
            prev = d
            days += 1
        expected.add((c, n, start, prev, days))
    got = {(r[0], r[1], r[2], r[3], r[4]) for r in analytics.purchase_bursts(silver).collect()}
    assert got == expected


def test_histogram_always_has_seven_buckets(spark, small_dir):
    silver = silver_rows(spark, small_dir)
    full = analytics.days_histogram(silver).collect()
    assert len(full) == 7 and sum(r["rows"] for r in full) == silver.count()
    empty = analytics.days_histogram(silver.limit(0)).collect()
    assert len(empty) == 7 and all(r["rows"] == 0 and r["share"] is None for r in empty)


def test_top_customers_ranked_and_cohorts_cover_rows(spark, small_dir):
    silver = silver_rows(spark, small_dir)
    top = analytics.top_customers(silver, 100).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all((a["spend"], b["customer_id"]) >= (b["spend"], a["customer_id"]) or a["spend"] > b["spend"] for a, b in zip(top, top[1:]))
    cohorts = analytics.signup_cohorts(silver).collect()
    assert sum(r["transactions"] for r in cohorts) == silver.where("customer_id IS NOT NULL").count()
    rfm = analytics.rfm_features(silver, dt.date(2030, 1, 1)).collect()
    assert all(r["recency_days"] > 0 for r in rfm)
