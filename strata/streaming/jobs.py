"""Streaming jobs over a landing folder: ingest, dedupe, replicate and monitor.

Sources are file streams (one file per delivery, processed in arrival
order); progress is kept in the checkpoint folder, so a stopped job resumes
exactly where it stopped.  Sinks are ``BatchTable`` partitions written from
``foreachBatch``, so replays are idempotent.  Each ``run_*`` function runs
its stream until the landed files are processed (``availableNow``) and
returns the sink table.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.timeparts import utc_midnight_after
from strata.operators import changes as change_ops
from strata.operators.cleaning import SILVER_COLUMNS, clean_transactions
from strata.operators.kmeans import SegmentModel
from strata.sources.csv_lines import located_lines, number_lines, parse_lines
from strata.sources.tables import LANDING_COLUMNS, PROFILE_COLUMNS, RAW_COLUMNS
from strata.streaming.sinks import BatchTable

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("received_at", T.TimestampType())]
)
CHANGES_SCHEMA = T.StructType(
    [T.StructField("change_seq", T.LongType()), T.StructField("op", T.StringType()), T.StructField("customer_key", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in PROFILE_COLUMNS]
    + [T.StructField("committed_at", T.TimestampType()), T.StructField("arrived_at", T.TimestampType())]
)


def file_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Read newly landed Parquet files, oldest first, a bounded number per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Run ``handle`` on every micro-batch of the landed files, then stop."""
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ----- file-arrival ingest: first delivery of each file, cleaned and scored ---------------------

INGEST_COLUMNS = [*SILVER_COLUMNS, "source_file", "customer_segment"]


def first_deliveries(batch: DataFrame, processed: DataFrame | None) -> DataFrame:
    """The first delivery (source_file, received_at) of each file in the batch that was not processed before."""
    first = batch.groupBy("source_file").agg(F.min("received_at").alias("received_at"))
    return first if processed is None else first.join(processed, "source_file", "left_anti")


def run_file_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str, model: SegmentModel, files_per_batch: int | None = None) -> DataFrame:
    """Clean and score each newly landed file once; redeliveries of a processed file are skipped."""
    files = BatchTable(spark, f"{out}/processed_files", ["source_file", "received_at"])
    silver = BatchTable(spark, f"{out}/silver", [*SILVER_COLUMNS, "source_file"])
    gold = BatchTable(spark, f"{out}/gold", INGEST_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Written first, so that the rows are read and cleaned only once, for Silver; Gold scores what Silver holds.
        files.write(first_deliveries(batch, files.read(before=batch_id)), batch_id)
        rows = batch.join(files.read_batch(batch_id, batch.schema), ["source_file", "received_at"], "left_semi")
        cleaned = clean_transactions(rows, carry=("source_file",))
        silver.write(cleaned, batch_id)
        gold.write(model.transform(silver.read_batch(batch_id, cleaned.schema), "customer_segment"), batch_id)

    run_batches(file_stream(spark, landing, RAW_SCHEMA, files_per_batch), checkpoint, handle)
    return gold.read()


# ----- transaction dedupe: first arrival of each id ------------------------------------------------

DEDUPE_COLUMNS = [*RAW_COLUMNS, *LANDING_COLUMNS]


def run_transaction_dedupe(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep each transaction id's earliest arrival across the whole stream; null ids all pass."""
    sink = BatchTable(spark, f"{out}/deduped", DEDUPE_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.where(F.col("transaction_id").isNotNull())
        others = [c for c in DEDUPE_COLUMNS if c != "transaction_id"]
        earliest = keyed.groupBy("transaction_id").agg(F.min_by(F.struct(*others), "received_at").alias("__r"))
        earliest = earliest.select("transaction_id", *[F.col("__r")[c].alias(c) for c in others])
        seen = sink.read(before=batch_id)
        if seen is not None:
            earliest = earliest.join(seen.select("transaction_id").where("transaction_id IS NOT NULL"), "transaction_id", "left_anti")
        sink.write(earliest.unionByName(batch.where(F.col("transaction_id").isNull()).select(*DEDUPE_COLUMNS)), batch_id)

    run_batches(file_stream(spark, landing, RAW_SCHEMA, files_per_batch), checkpoint, handle)
    return sink.read()


# ----- daily sales with a late-arrival cutoff -------------------------------------------------------

DAILY_SALES_COLUMNS = ["purchase_date", "transactions", "revenue", "late_rows"]


def late_cutoff_sales(stream: DataFrame, grace_days: int = 2) -> DataFrame:
    """Clean revenue per purchase date; rows received after the grace period count as late."""
    cleaned = clean_transactions(stream, carry=("received_at",))
    deadline = utc_midnight_after("purchase_date", grace_days + 1)
    on_time = F.col("received_at") < deadline
    return cleaned.groupBy("purchase_date").agg(
        F.count_if(on_time).alias("transactions"),
        F.coalesce(F.sum(F.when(on_time, F.col("amount"))), F.lit(0)).cast("decimal(38,9)").alias("revenue"),
        F.count_if(~on_time).alias("late_rows"),
    )


def run_late_cutoff_sales(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Maintain the per-date totals: each batch stores its own totals, and the result adds them up.

    Unlike aggregation state, which every batch rewrites in as many files as there are
    shuffle partitions, this costs one small write per batch.
    """
    totals = BatchTable(spark, f"{out}/daily_sales", DAILY_SALES_COLUMNS)
    run_batches(
        file_stream(spark, landing, RAW_SCHEMA, files_per_batch), checkpoint, lambda b, i: totals.write(late_cutoff_sales(b), i)
    )
    sums = [F.sum(c).alias(c) for c in ("transactions", "late_rows")]
    revenue = F.sum("revenue").cast("decimal(38,9)").alias("revenue")
    return totals.read().groupBy("purchase_date").agg(*sums, revenue).select(*DAILY_SALES_COLUMNS)


# ----- per-delivery quality --------------------------------------------------------------------------

QUALITY_COLUMNS = [
    "source_file",
    "received_at",
    "rows",
    "kept",
    "rejected",
    "null_customer_ids",
    "duplicate_ids",
    "bad_categories",
    "negative_days",
]


def delivery_quality(batch: DataFrame, accepted: tuple[str, ...]) -> DataFrame:
    """Rows kept and rejected by cleaning, and violations among kept rows, per delivery."""
    sizes = batch.groupBy("source_file", "received_at").agg(F.count("*").alias("rows"))
    kept = clean_transactions(batch, carry=("source_file", "received_at"))
    stats = kept.groupBy("source_file", "received_at").agg(
        F.count("*").alias("kept"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_ids"),
        (F.count("*") - F.count_distinct("transaction_id")).alias("duplicate_ids"),
        F.count_if(~F.col("item_category").isin(*accepted)).alias("bad_categories"),
        F.count_if(F.col("days_to_first_purchase") < 0).alias("negative_days"),
    )
    zero = F.lit(0).cast("long")
    joined = sizes.join(stats, ["source_file", "received_at"], "left")
    return joined.select(
        "source_file",
        "received_at",
        "rows",
        F.coalesce("kept", zero).alias("kept"),
        (F.col("rows") - F.coalesce("kept", zero)).alias("rejected"),
        *[F.coalesce(c, zero).alias(c) for c in ("null_customer_ids", "duplicate_ids", "bad_categories", "negative_days")],
    )


def run_delivery_quality(
    spark: SparkSession, landing: str, out: str, checkpoint: str, accepted: tuple[str, ...], files_per_batch: int | None = None
) -> DataFrame:
    """Report each delivery's quality as it lands; a delivery is one landed file, so one batch holds it whole."""
    sink = BatchTable(spark, f"{out}/delivery_quality", QUALITY_COLUMNS)
    run_batches(
        file_stream(spark, landing, RAW_SCHEMA, files_per_batch), checkpoint, lambda b, i: sink.write(delivery_quality(b, accepted), i)
    )
    return sink.read()


# ----- CSV ingest ---------------------------------------------------------------------------------------

CSV_ROW_COLUMNS = [*RAW_COLUMNS, "source_file", "line_number"]


def run_csv_ingest(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None, named_folders: bool = False
) -> DataFrame:
    """Parse each newly uploaded CSV file once into landing rows and quarantined lines.

    ``landing`` holds the files as they were uploaded; with ``named_folders`` each lies in
    a folder ``source_file=...`` that says what the file is called.  A file belongs to one
    micro-batch whole.  A name that was ingested before is not ingested again, and
    of several new files with one name only the first path is.
    """
    rows_sink = BatchTable(spark, f"{out}/csv_rows", CSV_ROW_COLUMNS)
    quarantine_sink = BatchTable(spark, f"{out}/csv_quarantine", ["source_file", "line_number", "line"])
    files = BatchTable(spark, f"{out}/ingested_files", ["source_file", "file"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        names = batch.groupBy("source_file").agg(F.min("file").alias("file"))
        done = files.read(before=batch_id)
        if done is not None:
            names = names.join(done, "source_file", "left_anti")
        # Written first, so that a replay of this batch takes the same files.
        files.write(names, batch_id)
        fresh = number_lines(batch).join(names, ["source_file", "file"], "left_semi")
        rows, quarantine = parse_lines(fresh, list(RAW_COLUMNS))
        rows_sink.write(rows, batch_id)
        quarantine_sink.write(quarantine, batch_id)

    reader = spark.readStream.schema("value string, source_file string" if named_folders else "value string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    run_batches(located_lines(reader.text(landing, lineSep="\n")), checkpoint, handle)
    return rows_sink.read()


# ----- change-log replication ---------------------------------------------------------------------------

REPLICA_STATE_COLUMNS = ["customer_key", "change_seq", "op", *PROFILE_COLUMNS, "committed_at"]


def run_replication(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Upsert the change log into the replica as it arrives; tombstones are kept with their sequence.

    Each batch stores its own latest change per key (an idempotent write);
    the replica is the highest-sequence change per key over all batches, so
    late, repeated or replayed changes can never revive or overwrite a newer
    state.  Returns the live replica rows.
    """
    state = BatchTable(spark, f"{out}/replica_changes", REPLICA_STATE_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = change_ops.latest_change(batch, "customer_key", "change_seq", REPLICA_STATE_COLUMNS)
        state.write(latest, batch_id)

    run_batches(file_stream(spark, landing, CHANGES_SCHEMA, files_per_batch), checkpoint, handle)
    return replica_view(state.read())


def replica_view(state: DataFrame) -> DataFrame:
    """Live replica rows from the stored changes: highest sequence per key, deletes removed."""
    return change_ops.apply_changes(state, "customer_key", "change_seq", "op", list(PROFILE_COLUMNS), "committed_at")
