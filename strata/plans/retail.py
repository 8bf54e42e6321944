"""The retail preset: which tables and columns the layered flow uses.

Only this module knows the retail schema; the operators take column names
and rules as arguments.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.cleaning import clean_transactions
from strata.operators.kmeans import SegmentModel, fit_segments
from strata.session import made_in_this_run, new_run_dir
from strata.sources.catalog import declare_table, ensure_layer, table_location
from strata.sources.storage import remove_folder
from strata.sources.tables import read_table

# Segmentation settings of the retail model: five clusters, at most 50 passes.
SEGMENT_K = 5
SEGMENT_MAX_ITER = 50
SEGMENT_SEED = 42
SEGMENT_NUMERIC = ["amount"]
SEGMENT_CATEGORY = "item_category"

# Descriptions and labels of the three layers.
LAYERS = {
    "bronze": ("What shops uploaded, unchanged, so that every later table can be rebuilt from it", {"layer": "bronze", "domain": "retail"}),
    "silver": ("Purchases with a positive amount and a real date, one typed row per landed record", {"layer": "silver", "domain": "retail"}),
    "gold": ("Purchases with the customer segment that the current model gives them", {"layer": "gold", "domain": "retail"}),
}

# The one stored segmentation model, and the property that tells which rows it was trained on.
MODEL_TABLE = "gold.customer_segments_model"
MODEL_STATE = "trained_on"

# Gold columns, in table order.
GOLD_COLUMNS = (
    "transaction_id",
    "customer_id",
    "signup_date",
    "purchase_date",
    "amount",
    "item_category",
    "is_returned",
    "days_to_first_purchase",
    "customer_segment",
    "_processed_at",
    "_predicted_at",
)


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Bronze landing rows."""
    return read_table(spark, data_dir, "raw_transactions")


def files_state(table: DataFrame) -> tuple:
    """A fingerprint of the files behind a table, which changes whenever they do."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(files.agg(F.count("*"), F.expr("bit_xor(xxhash64(*))")).first())


def silver_rows(spark: SparkSession, data_dir: str, processed_at: _dt.datetime | None = None) -> DataFrame:
    """Silver rows of the landing table, cleaned by the retail rules."""
    return clean_transactions(raw_transactions(spark, data_dir), processed_at)


def training_frame(silver: DataFrame) -> DataFrame:
    """The model's input: Silver amount as a double and the item category."""
    return silver.select(F.col("amount").cast("double").alias("amount"), "item_category")


def fit_retail_model(silver: DataFrame, k: int = SEGMENT_K, seed: int = SEGMENT_SEED) -> SegmentModel:
    """Train the retail segmentation: standardized amount plus one-hot category.

    Without any Silver row the model has no centroids.
    """
    if silver.isEmpty():
        return SegmentModel(SEGMENT_NUMERIC, SEGMENT_CATEGORY, [0.0], [None], [], [], [], {"rows": []})
    return fit_segments(
        training_frame(silver), SEGMENT_NUMERIC, SEGMENT_CATEGORY, k=k, max_iter=SEGMENT_MAX_ITER, seed=seed
    )


def ensure_layers(spark: SparkSession) -> None:
    """Create those of the three layers that do not exist yet."""
    for name, (description, labels) in LAYERS.items():
        ensure_layer(spark, name, description, labels)


def training_state(spark: SparkSession, data_dir: str, k: int, seed: int) -> str:
    """Names the landing files and settings that a model comes from."""
    state = files_state(raw_transactions(spark, data_dir))
    return hashlib.sha256(repr((state, k, seed)).encode()).hexdigest()[:16]


def train_segment_model(spark: SparkSession, data_dir: str, k: int = SEGMENT_K, seed: int = SEGMENT_SEED) -> SegmentModel:
    """Train the segmentation model and make it the one stored under its name, in place of any earlier one."""
    state = training_state(spark, data_dir, k, seed)
    model = fit_retail_model(silver_rows(spark, data_dir), k, seed)
    path = f"{new_run_dir(spark, 'model')}/customer_segments"
    model.save(spark, path)
    ensure_layers(spark)
    earlier = table_location(spark, MODEL_TABLE)
    schema = T.StructType([T.StructField("value", T.StringType())])
    description = "The customer segmentation model with its scaling and categories"
    declare_table(spark, MODEL_TABLE, schema, path, description, {"layer": "gold", MODEL_STATE: state}, file_format="text")
    if earlier and made_in_this_run(earlier):
        remove_folder(spark, earlier)
    return model


def stored_segment_model(spark: SparkSession) -> SegmentModel:
    """The segmentation model stored under its name."""
    return SegmentModel.load(spark, table_location(spark, MODEL_TABLE))


def segment_model(spark: SparkSession, data_dir: str, k: int = SEGMENT_K, seed: int = SEGMENT_SEED) -> SegmentModel:
    """The stored segmentation model, trained anew if it comes from other landing files or settings."""
    if spark.catalog.tableExists(MODEL_TABLE):
        properties = {p["key"]: p["value"] for p in spark.sql(f"SHOW TBLPROPERTIES {MODEL_TABLE}").collect()}
        if properties.get(MODEL_STATE) == training_state(spark, data_dir, k, seed):
            return stored_segment_model(spark)
    return train_segment_model(spark, data_dir, k, seed)


def score(silver: DataFrame, model: SegmentModel, predicted_at: _dt.datetime | None = None) -> DataFrame:
    """Gold rows: Silver with amount as double, the nearest segment and a run timestamp."""
    at = predicted_at or _dt.datetime.now(_dt.timezone.utc)
    typed = silver.withColumn("amount", F.col("amount").cast("double"))
    scored = model.transform(typed, "customer_segment")
    return scored.withColumn("_predicted_at", F.lit(at).cast("timestamp")).select(*GOLD_COLUMNS)


def gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows of a data folder under its segmentation model."""
    return score(silver_rows(spark, data_dir), segment_model(spark, data_dir))
