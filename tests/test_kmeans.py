import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import reports
from strata.operators.kmeans import SegmentModel, fit_prepared, fit_segments, kmeanspp_seeds, prepare_training

SD = math.sqrt(10100 / 3)


def rows(spark, cats):
    return spark.createDataFrame(list(zip([10.0, 20.0, 110.0, 120.0], cats)), "amount double, item_category string")


def fixed(vocab, shares):
    return SegmentModel(["amount"], "item_category", [65.0], [SD], vocab, [[(15 - 65) / SD], [(115 - 65) / SD]], shares)


@pytest.mark.parametrize(
    "cats, vocab, shares, msd, dbi",
    [
        (["A", "A", "A", "A"], ["A"], [[1.0], [1.0]], 0.007426, 0.100000),
        (["A", "B", "A", "B"], ["A", "B"], [[0.5, 0.5], [0.5, 0.5]], 0.507426, 0.826640),
    ],
)
def test_metrics_with_given_centroids(spark, cats, vocab, shares, msd, dbi):
    model = fixed(vocab, shares)
    df = rows(spark, cats)
    assert [r["customer_segment"] for r in model.transform(df).orderBy("amount").collect()] == [1, 1, 2, 2]
    m = model.evaluate(df)
    assert m["rows"] == [2, 2]
    assert m["mean_squared_distance"] == pytest.approx(msd, abs=1e-6)
    assert m["davies_bouldin_index"] == pytest.approx(dbi, abs=1e-6)


def test_dominant_category_tie_goes_to_smallest_value(spark):
    gold = fixed(["A", "B"], [[0.5, 0.5], [0.5, 0.5]]).transform(rows(spark, ["A", "B", "A", "B"]))
    got = {r["customer_segment"]: r["dominant_category"] for r in reports.dominant_value(gold, "customer_segment", "item_category", "dominant_category", "n").collect()}
    assert got == {1: "A", 2: "A"}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fit_recovers_the_two_groups(spark, seed):
    model = fit_segments(rows(spark, ["A", "B", "A", "B"]), ["amount"], "item_category", k=2, seed=seed)
    assert [round(u[0], 6) for u in model.original_units()] == [15.0, 115.0]
    assert model.training["converged"]


def test_fit_edge_cases(spark):
    df = spark.createDataFrame(
        [(5.0, "A"), (5.0, "A"), (5.0, None), (7.0, "B")], "amount double, item_category string"
    )
    model = fit_segments(df, ["amount"], "item_category", k=5, seed=3)
    assert model.k == 3
    unseen = spark.createDataFrame([(6.0, "Z"), (None, None)], "amount double, item_category string")
    assert all(r["customer_segment"] is not None for r in model.transform(unseen).collect())
    const = spark.createDataFrame([(1.0, "A"), (1.0, "B")], "amount double, item_category string")
    assert fit_segments(const, ["amount"], "item_category", k=2).k == 2
    with pytest.raises(ValueError):
        fit_segments(spark.createDataFrame([], "amount double, item_category string"), ["amount"], "item_category")


def test_converged_fit_laws_on_real_rows(spark, small_dir):
    from strata.plans.retail import fit_retail_model, silver_rows, training_frame

    silver = silver_rows(spark, small_dir)
    model = fit_retail_model(silver)
    assert model.training["converged"]
    scored = model.distances(training_frame(silver), "seg").withColumn("z", (F.col("amount") - model.means[0]) / model.sds[0])
    means = {r["seg"]: r["mz"] for r in scored.groupBy("seg").agg(F.avg("z").alias("mz")).collect()}
    for j, c in enumerate(model.centers):
        assert means[j + 1] == pytest.approx(c[0], abs=1e-6)
    shares = scored.groupBy("seg", "item_category").count().collect()
    sizes = {r["seg"]: r["count"] for r in scored.groupBy("seg").count().collect()}
    for r in shares:
        if r["item_category"] is not None:
            i = model.vocabulary.index(r["item_category"])
            assert r["count"] / sizes[r["seg"]] == pytest.approx(model.shares[r["seg"] - 1][i], abs=1e-6)
    assert sum(model.training["rows"]) == silver.count()
    # Nearest-centroid law, checked by brute force in numpy.
    pts = training_frame(silver).collect()
    centers = np.array(model.centers)[:, 0]
    share = np.array(model.shares)
    got = [r["seg"] for r in model.transform(training_frame(silver), "seg").collect()]
    for p, seg in zip(pts, got):
        z = (p["amount"] - model.means[0]) / model.sds[0]
        one = np.zeros(len(model.vocabulary))
        if p["item_category"] in model.vocabulary:
            one[model.vocabulary.index(p["item_category"])] = 1.0
        d = (z - centers) ** 2 + ((share - one) ** 2).sum(axis=1)
        assert d[seg - 1] <= d.min() + 1e-9


def test_seeding_is_deterministic_distinct_and_partition_independent(spark, small_dir):
    from strata.plans.retail import silver_rows, training_frame

    feats = training_frame(silver_rows(spark, small_dir))
    template, points = prepare_training(feats, ["amount"], "item_category")
    a = kmeanspp_seeds(template, points, 5, 11)
    b = kmeanspp_seeds(template, points.repartition(3), 5, 11)
    points.unpersist()
    assert a == b
    assert len({(tuple(p[0]), p[1]) for p in a}) == 5


def test_first_pick_follows_row_weights(spark):
    df = spark.createDataFrame([(1.0, "A")] * 3 + [(2.0, "A")], "amount double, item_category string")
    template, points = prepare_training(df, ["amount"], "item_category")
    firsts = [kmeanspp_seeds(template, points, 1, s)[0][0][0] for s in range(120)]
    points.unpersist()
    share = sum(1 for z in firsts if z < 0) / len(firsts)
    assert 0.65 < share < 0.85


def test_model_round_trip(spark, scratch_dir):
    model = fixed(["A", "B"], [[0.5, 0.5], [0.25, 0.75]])
    path = f"{scratch_dir}/model"
    model.save(spark, path)
    model.save(spark, path)
    again = SegmentModel.load(spark.newSession(), path)
    assert again == model


def test_passes_return_no_category_texts(spark, monkeypatch):
    # Made-up categories with long texts, as free text in the category field gives.
    rows = [(float(i), f"{i % 40:02d}" + "x" * 1000) for i in range(200)]
    template, points = prepare_training(spark.createDataFrame(rows, "amount double, item_category string"), ["amount"], "item_category")
    texts, collect = [], type(points).collect

    def counted(df):
        found = collect(df)
        texts.append(str(found).count("x" * 1000))
        return found

    monkeypatch.setattr(type(points), "collect", counted)
    model = fit_prepared(template, points, 3)
    points.unpersist()
    assert sum(model.training["rows"]) == 200
    # Only the seeds name their categories.
    assert sum(texts) <= 3


def test_seeding_needs_no_table_of_the_vocabulary(spark, monkeypatch):
    df = rows(spark, ["A", "B", None, "B"])
    template, points = prepare_training(df, ["amount"], "item_category")
    expected = kmeanspp_seeds(template, points, 4, seed=5)
    monkeypatch.setattr(SegmentModel, "_vocabulary_frame", lambda *_, **__: pytest.fail("the vocabulary was sent"))
    assert kmeanspp_seeds(template, points, 4, seed=5) == expected
    # Squared distances to a first centre in category B and a second without a category.
    found = template._with_distances(points, np.array([[0.0], [0.0]]), np.array([[0.0, 1.0], [0.0, 0.0]]), z_ready=True)
    offsets = {r["item_category"]: [round(d - r["__seg_z0"] ** 2, 9) for d in r["__seg_d2"]] for r in found.collect()}
    points.unpersist()
    assert offsets == {"A": [2.0, 1.0], "B": [0.0, 1.0], None: [1.0, 0.0]}
