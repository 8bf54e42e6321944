"""The whole layered flow, from landed rows to Gold, in the order a run needs.

Bronze load, raw profile, Silver, model fit and store, Gold, model metrics,
centroids, segment report, reconciliation and checks.  Each step reads what
the previous one stored (not its lineage), so later steps scan compact
tables and a lost executor never replays the whole flow.  A step that raises
stops the later ones; reruns replace every table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from strata.operators import profiling, reports
from strata.operators.cleaning import clean_transactions
from strata.plans import bronze, gold, quality, retail
from strata.plans import silver as silver_jobs
from strata.session import new_run_dir
from strata.sources import storage
from strata.sources.catalog import load_overwrite
from strata.sources.tables import RAW_COLUMNS


def run_pipeline(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    k: int = retail.SEGMENT_K,
    seed: int = retail.SEGMENT_SEED,
    at: _dt.datetime | None = None,
) -> dict[str, DataFrame]:
    """Run every step under ``root``; returns the stored outputs by name."""
    at = at or _dt.datetime.now(_dt.timezone.utc)
    out: dict[str, DataFrame] = {}
    bronze.setup_layers(spark, root)
    load_overwrite(raw.select(*RAW_COLUMNS), bronze.LANDING_TABLE)
    landed = spark.table(bronze.LANDING_TABLE)
    out["bronze"] = landed
    out["raw_profile"] = _store(spark, profiling.raw_profile(landed), f"{root}/bronze/reports/raw_profile")

    silver = silver_jobs.publish_silver(clean_transactions(landed, at), f"{root}/silver/cleaned_transactions")
    out["silver"] = silver

    model = retail.fit_retail_model(silver, k, seed)
    model.save(spark, f"{root}/gold/models/customer_segments")

    scored = gold.publish_gold(retail.score(silver, model, at), f"{root}/gold/analytics_customer_segments")
    out["gold"] = scored

    metrics = model.evaluate(retail.training_frame(silver))
    out["model_metrics"] = spark.createDataFrame(
        [(metrics["davies_bouldin_index"], metrics["mean_squared_distance"])],
        "davies_bouldin_index double, mean_squared_distance double",
    )
    out["centroids"] = gold.centroid_rows(spark, model)
    out["segment_report"] = _store(spark, reports.segment_report(scored), f"{root}/gold/reports/segment_report")
    out["reconciliation"] = _store(spark, quality.reconcile(landed, silver, scored), f"{root}/gold/reports/reconciliation")
    out["checks"] = _store(spark, quality.check_suite(silver, scored), f"{root}/gold/reports/checks")
    return out


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    storage.write_table(df.coalesce(1), path)
    return spark.read.parquet(path)


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flow twice on the landed rows (a rerun is safe) and return the Gold rows."""
    raw = retail.raw_transactions(spark, data_dir)
    root = new_run_dir(spark, "medallion")
    run_pipeline(spark, raw, root)
    return run_pipeline(spark, raw, root)["gold"]
