"""Gold jobs: the segmentation model, scored transactions and segment reports."""

from __future__ import annotations

import datetime as _dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import reports
from strata.operators.cleaning import clean_transactions
from strata.operators.kmeans import SegmentModel, fit_prepared, kmeanspp_seeds, prepare_training
from strata.operators.model_drift import model_drift
from strata.plans import retail
from strata.plans import silver as silver_jobs
from strata.plans.bronze import ensure_layers
from strata.plans.retail import GOLD_COLUMNS, segment_model, silver_rows, training_frame
from strata.session import ensure_checkpoint_dir, new_run_dir
from strata.sources import storage
from strata.sources.catalog import publish_table

GOLD_TABLE = "gold.analytics_customer_segments"
GOLD_PARTITION = ("purchase_date",)
GOLD_CLUSTER = ("customer_segment", "item_category")

# Purchases from this day on count as new when the stored model is compared with a refit.
DRIFT_SINCE = _dt.date(2025, 7, 1)

# Five fixed centroids for checking assignment and metrics: a z value and the
# category shares of each (categories not named have share 0).
FIXED_CENTROIDS = (
    (-0.8, {"Apparel": 0.5, "Beauty": 0.5}),
    (-0.3, {"Home": 1.0}),
    (0.0, {"Sports": 0.6, "Automotive": 0.4}),
    (0.7, {"Electronics": 1.0}),
    (2.5, {"Electronics": 0.5, "Home": 0.5}),
)

SHARE_TYPE = T.ArrayType(T.StructType([T.StructField("category", T.StringType()), T.StructField("share", T.DoubleType())]))
VALUE_TYPE = T.ArrayType(T.StructType([T.StructField("category", T.StringType()), T.StructField("value", T.DoubleType())]))


def segment_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (k=5, k-means++, standardized amount) and store the model; one row per centroid."""
    model = retail.train_segment_model(spark, data_dir)
    units = model.original_units()
    rows = [
        (
            j + 1,
            int(model.training["rows"][j]),
            float(units[j][0]),
            [(cat, float(model.shares[j][i])) for i, cat in enumerate(model.vocabulary)],
        )
        for j in range(model.k)
    ]
    schema = T.StructType(
        [
            T.StructField("centroid_id", T.LongType()),
            T.StructField("rows", T.LongType()),
            T.StructField("amount_center", T.DoubleType()),
            T.StructField("category_shares", SHARE_TYPE),
        ]
    )
    return spark.createDataFrame(rows, schema)


def feature_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver amount as a z-score with the training mean and sample deviation."""
    silver = silver_rows(spark, data_dir)
    stats = silver.agg(F.avg(F.col("amount").cast("double")), F.stddev_samp(F.col("amount").cast("double"))).collect()[0]
    mean, sd = stats[0], stats[1]
    amount = F.col("amount").cast("double")
    z = (amount - F.lit(mean)) / F.lit(sd) if sd not in (None, 0.0) else F.lit(0.0)
    return silver.select("transaction_id", amount.alias("amount"), z.alias("amount_z"))


def feature_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unscaled 0/1 indicator per distinct category (binary order); null and unseen are all zeros."""
    silver = silver_rows(spark, data_dir)
    vocabulary = sorted(r[0] for r in silver.select("item_category").where("item_category IS NOT NULL").distinct().collect())
    size = len(vocabulary)
    index = spark.createDataFrame(pa.table({"category_index": pa.array(range(size), pa.int32()), "item_category": pa.array(vocabulary, pa.string())}))
    joined = silver.select("transaction_id", "item_category").join(index, "item_category", "left")
    # A window over zeros, a one and zeros: Spark copies it in one go, where a function per element takes 20 times as long.
    zeros = F.array_repeat(F.lit(0.0), size)
    start = F.coalesce(F.lit(size + 1) - F.col("category_index"), F.lit(1))
    one_hot = F.slice(F.concat(zeros, F.array(F.lit(1.0)), zeros), start, F.lit(size))
    return joined.select("transaction_id", "item_category", "category_index", one_hot.alias("one_hot"))


def kmeanspp_seeding(spark: SparkSession, data_dir: str, k: int = retail.SEGMENT_K, seed: int = retail.SEGMENT_SEED) -> DataFrame:
    """The k-means++ picks over the training rows: one row per round with its z and category."""
    silver, schema = silver_rows(spark, data_dir), "seed_round int, amount_z double, item_category string"
    if silver.isEmpty():
        return spark.createDataFrame([], schema)
    template, points = prepare_training(training_frame(silver), retail.SEGMENT_NUMERIC, retail.SEGMENT_CATEGORY)
    try:
        picks = kmeanspp_seeds(template, points, k, seed)
    finally:
        points.unpersist()
    rows = [(i + 1, float(p[0][0]), p[1]) for i, p in enumerate(picks)]
    return spark.createDataFrame(rows, schema)


def fixed_model(silver: DataFrame, centroids=FIXED_CENTROIDS) -> SegmentModel:
    """A model with given centroids over the Silver amount scaling and category vocabulary."""
    amount = F.col("amount").cast("double")
    stats = silver.agg(F.avg(amount), F.stddev_samp(amount)).collect()[0]
    seen = {r[0] for r in silver.select("item_category").where("item_category IS NOT NULL").distinct().collect()}
    named = {c for _, shares in centroids for c in shares}
    vocabulary = sorted(seen | named)
    shares = [[float(s.get(c, 0.0)) for c in vocabulary] for _, s in centroids]
    mean = float(stats[0]) if stats[0] is not None else 0.0
    sd = float(stats[1]) if stats[1] is not None else None
    return SegmentModel(["amount"], "item_category", [mean], [sd], vocabulary, [[float(z)] for z, _ in centroids], shares)


def kmeans_assign_fixed_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_rows(spark, data_dir)
    model = fixed_model(silver)
    rows = silver.select("transaction_id", F.col("amount").cast("double").alias("amount"), "item_category")
    return model.transform(rows, "customer_segment")


def kmeans_msd_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_rows(spark, data_dir)
    model = fixed_model(silver)
    scored = model.distances(silver.select(F.col("amount").cast("double").alias("amount"), "item_category"), "__seg")
    return scored.agg(F.count("*").alias("rows"), F.avg("squared_distance").alias("mean_squared_distance"))


def davies_bouldin_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_rows(spark, data_dir)
    model = fixed_model(silver)
    metrics = model.evaluate(silver.select(F.col("amount").cast("double").alias("amount"), "item_category"))
    clusters = sum(1 for n in metrics["rows"] if n > 0)
    return spark.createDataFrame([(clusters, metrics["davies_bouldin_index"])], "clusters long, davies_bouldin_index double")


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store, reload in a new session and count rows the reloaded model assigns differently."""
    silver = silver_rows(spark, data_dir)
    model = retail.train_segment_model(spark, data_dir)
    reloaded = retail.stored_segment_model(spark.newSession())
    equal = (
        reloaded.centers == model.centers
        and reloaded.shares == model.shares
        and reloaded.means == model.means
        and reloaded.sds == model.sds
        and reloaded.vocabulary == model.vocabulary
    )
    feats = silver.select(F.col("amount").cast("double").alias("amount"), "item_category")
    both = reloaded.transform(model.transform(feats, "__a"), "__b")
    return both.agg(
        F.count("*").alias("rows"), F.count_if(F.col("__a") != F.col("__b")).alias("mismatches")
    ).withColumn("centroids_equal", F.lit(bool(equal)))


def segment_model_drift(spark: SparkSession, data_dir: str, since: _dt.date = DRIFT_SINCE) -> DataFrame:
    """Compare the model stored for purchases before ``since`` with a refit on later ones, to decide when to retrain."""
    silver = silver_rows(spark, data_dir)
    path = f"{new_run_dir(spark, 'model-drift')}/customer_segments"
    retail.fit_retail_model(silver.where(F.col("purchase_date") < F.lit(since))).save(spark, path)
    refit = retail.fit_retail_model(silver.where(F.col("purchase_date") >= F.lit(since)))
    return model_drift(spark, SegmentModel.load(spark, path), refit)


def write_gold(gold: DataFrame, path: str) -> str:
    """Store Gold partitioned by purchase date and clustered by segment then category."""
    return storage.write_table(gold, path, GOLD_PARTITION, GOLD_CLUSTER)


def publish_gold(gold: DataFrame, path: str) -> DataFrame:
    """Store Gold under ``path`` and make it the content of ``gold.analytics_customer_segments``."""
    spark = gold.sparkSession
    write_gold(gold, path)
    ensure_layers(spark)
    return publish_table(
        spark,
        GOLD_TABLE,
        path,
        gold.schema,
        "Every Silver purchase with the segment that the stored model puts it in",
        {"layer": "gold", "model": "kmeans_v1"},
        GOLD_PARTITION,
        GOLD_CLUSTER,
    )


def gold_segment_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every Silver row into the table ``gold.analytics_customer_segments``; returns the stored rows."""
    return publish_gold(retail.gold_rows(spark, data_dir), f"{new_run_dir(spark, 'gold')}/gold/analytics_customer_segments")


def segment_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    model = segment_model(spark, data_dir)
    metrics = model.evaluate(training_frame(silver_rows(spark, data_dir)))
    return spark.createDataFrame(
        [(metrics["davies_bouldin_index"], metrics["mean_squared_distance"])],
        "davies_bouldin_index double, mean_squared_distance double",
    )


def centroid_rows(spark: SparkSession, model: SegmentModel) -> DataFrame:
    """Two rows per centroid: amount in original units, and the category shares."""
    units = model.original_units()
    rows = []
    for j in range(model.k):
        rows.append((j + 1, "amount", float(units[j][0]), None))
        rows.append((j + 1, "item_category", None, [(c, float(model.shares[j][i])) for i, c in enumerate(model.vocabulary)]))
    schema = T.StructType(
        [
            T.StructField("centroid_id", T.LongType()),
            T.StructField("feature", T.StringType()),
            T.StructField("numerical_value", T.DoubleType()),
            T.StructField("categorical_value", VALUE_TYPE),
        ]
    )
    return spark.createDataFrame(rows, schema).orderBy("centroid_id", "feature")


def segment_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return centroid_rows(spark, segment_model(spark, data_dir))


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_report(retail.gold_rows(spark, data_dir))


def dominant_category_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dominant_value(
        retail.gold_rows(spark, data_dir), "customer_segment", "item_category", "dominant_category", "dominant_category_transactions"
    )


def segment_report_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_segment_stats(retail.gold_rows(spark, data_dir))


def segment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_mix(retail.gold_rows(spark, data_dir))


def customer_segment_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_membership(retail.gold_rows(spark, data_dir))


def customer_level_segmentation(spark: SparkSession, data_dir: str, k: int = 5, seed: int = retail.SEGMENT_SEED) -> DataFrame:
    """k-means over customers on standardized recency, frequency and spend."""
    silver = silver_rows(spark, data_dir)
    # The latest purchase counts whoever made it, known customer or not.
    as_of = silver.agg(F.max("purchase_date")).collect()[0][0]
    customers = silver.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("purchase_date")).cast("long").alias("recency_days"),
        F.count("*").alias("frequency"),
        F.sum(F.col("amount").cast("double")).alias("monetary"),
    )
    ensure_checkpoint_dir(spark)
    customers = customers.checkpoint(eager=True)
    features = ["recency_days", "frequency", "monetary"]
    if customers.isEmpty():
        return customers.withColumn("customer_segment", F.lit(None).cast("long"))
    template, points = prepare_training(customers, features, None)
    try:
        model = fit_prepared(template, points, k, retail.SEGMENT_MAX_ITER, seed)
    finally:
        points.unpersist()
    return model.transform(customers, "customer_segment")


def kmeans_k_sweep(spark: SparkSession, data_dir: str, ks=range(2, 9)) -> DataFrame:
    """Fit k = 2..8 over one prepared point set; report each fit's metrics to choose k."""
    silver = silver_rows(spark, data_dir)
    schema = "k int, clusters int, iterations int, converged boolean, mean_squared_distance double, davies_bouldin_index double"
    if silver.isEmpty():
        return spark.createDataFrame([], schema)
    template, points = prepare_training(training_frame(silver), retail.SEGMENT_NUMERIC, retail.SEGMENT_CATEGORY)
    rows = []
    try:
        for k in ks:
            m = fit_prepared(template, points, k, retail.SEGMENT_MAX_ITER, retail.SEGMENT_SEED)
            t = m.training
            rows.append((k, m.k, t["iterations"], bool(t["converged"]), t["mean_squared_distance"], t["davies_bouldin_index"]))
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, schema)


def rescore_partitions(
    spark: SparkSession, silver: DataFrame, model: SegmentModel, gold_path: str, dates: list, predicted_at: _dt.datetime | None = None
) -> None:
    """Replace the Gold partitions of ``dates`` by rescoring all their Silver rows."""
    if not dates:
        return
    touched = spark.createDataFrame([(d,) for d in dates], "purchase_date date")
    rows = silver.join(F.broadcast(touched), "purchase_date", "left_semi")
    storage.replace_partitions(retail.score(rows, model, predicted_at), gold_path, GOLD_PARTITION, GOLD_CLUSTER)


def gold_incremental_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from Silver loaded before the refresh bound, then rescore only the refreshed dates."""
    run = new_run_dir(spark, "gold-incremental")
    raw = retail.raw_transactions(spark, data_dir)
    silver_path, gold_path = f"{run}/silver/cleaned_transactions", f"{run}/gold/analytics_customer_segments"
    silver_jobs.write_silver(clean_transactions(raw.where(F.col("received_at") < F.lit(silver_jobs.REFRESH_BOUND))), silver_path)
    model = segment_model(spark, data_dir)
    write_gold(retail.score(silver_jobs.read_silver(spark, silver_path), model), gold_path)
    dates = silver_jobs.refresh_partitions(spark, raw, silver_path, silver_jobs.REFRESH_BOUND)
    stored = silver_jobs.read_silver(spark, silver_path)
    rescore_partitions(spark, stored, model, gold_path, dates)
    rescore_partitions(spark, stored, model, gold_path, dates)
    return storage.read_ordered(spark, gold_path, GOLD_COLUMNS, retail.score(stored, model).schema)

