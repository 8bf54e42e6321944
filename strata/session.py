"""Spark session defaults and the shared folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew-join
# splitting, and no web UI for batch runs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "strata", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder.

    This is ``spark.checkpoint.dir`` when the cluster names one; otherwise the
    catalog's warehouse folder, which is shared storage on a cluster as well.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_strata"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping a folder the cluster already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = shared_root(spark) + "/rdd-checkpoints"
    sc.setCheckpointDir(folder)
    return folder


# Folders that jobs of this process have asked for.
_RUN_DIRS: set[str] = set()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of a job under the shared root."""
    path = f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
    _RUN_DIRS.add(path)
    return path


def made_in_this_run(path: str) -> bool:
    """Whether ``path`` lies in a folder that a job of this process made, so that its files may be removed."""
    plain = path.removeprefix("file:").lstrip("/")
    return any(plain.startswith(own.removeprefix("file:").lstrip("/") + "/") for own in _RUN_DIRS)
