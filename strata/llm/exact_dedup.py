"""Exact deduplication of documents against a persistent index of digests.

The index is a table bucketed and sorted by digest.  A new batch is reduced to
one row per digest, a sort-merge anti-join against the index finds the digests
never seen before, and only those are appended.  The index side of that join is
neither shuffled nor sorted again, however many batches it has taken in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import stage, whole_text

# White space that does not tell two texts apart.
IGNORED = r"[\x20\x09-\x0D]+"

INDEX_SCHEMA = "digest string, keep_id bigint, copies bigint, batch string"


def open_index(spark: SparkSession, table: str, location: str, buckets: int = 64) -> str:
    """Declare the index ``table`` over ``location``; earlier entries found there stay in use.

    ``buckets`` is fixed for the life of an index: choose it so that one bucket
    of the expected number of distinct texts fits a task.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({INDEX_SCHEMA}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return table


def deduplicate(docs: DataFrame, table: str, buckets: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take a batch of documents into the index and say for each which copy stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row.  Texts are equal when they are identical without white space.
    Of a text new to the index, the row with the most code points stays, then
    the smallest id; a text the index knows keeps the document of its entry.
    ``group_size`` counts the rows of this batch and those behind the entry.

    Null texts are empty texts.  A row without id stays only if its text has no
    row with an id; repeated rows of one id count each and share their verdict.
    An empty batch gives an empty result; other columns are not read.
    """
    spark = docs.sparkSession
    batch = uuid.uuid4().hex
    text = whole_text(text_col)
    rows = stage(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.length(text).alias("size"),
            F.sha2(F.regexp_replace(text, IGNORED, ""), 256).alias("digest"),
        ),
        "digests",
    )
    # bitwise_not reverses the order of ids without overflow, so one max finds the row that stays.
    best = F.max(F.struct("size", F.bitwise_not("doc_id").alias("reversed")))
    groups = stage(
        rows.groupBy("digest")
        .agg(best.alias("best"), F.count("*").alias("copies"))
        .select("digest", F.bitwise_not("best.reversed").alias("keep_id"), "copies"),
        "digest-groups",
    )
    fresh = groups.join(spark.table(table).hint("merge"), "digest", "left_anti")
    (
        fresh.withColumn("batch", F.lit(batch))
        .repartition(buckets, "digest")
        .write.mode("append")
        .format("parquet")
        .bucketBy(buckets, "digest")
        .sortBy("digest")
        .saveAsTable(table)
    )
    entry = spark.table(table).select("digest", "keep_id", F.col("copies").alias("earlier"), "batch")
    earlier = F.when(F.col("batch") == batch, 0).otherwise(F.col("earlier"))
    verdicts = stage(
        groups.drop("keep_id")
        .join(entry.hint("merge"), "digest")
        .select("digest", "keep_id", (F.col("copies") + earlier).alias("group_size")),
        "digest-verdicts",
    )
    return rows.join(verdicts, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
