"""From raw documents to token ids: drop toxic texts and copies, mix languages, encode.

Every stage is a function of the session, the documents that the stage before
kept, and the data folder with the other tables.  Ids may be missing or repeated,
so the stages tell rows apart by a key of their own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, exact_dedup, jobs, mixing, near_dedup, toxicity
from strata.llm.staging import stage
from strata.sources.tables import read_table


# The column with a number for every row, in the order of ids.
ROW = "__row"


def with_rows(docs: DataFrame) -> DataFrame:
    """Number the rows of ``docs`` unless an earlier stage did, so that the smallest id has the smallest number.

    The numbers are written with the documents, since computing them again could give others.
    """
    if ROW in docs.columns:
        return docs
    # The text spreads the rows of one id, or without any, over several tasks.
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return stage(ordered.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose number is not among the ``doc_id`` of ``dropped``."""
    return docs.join(dropped.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that count as toxic."""
    docs = with_rows(docs)
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    # A label counts for one row of its id, so that no example is its own neighbour.
    first = docs.groupBy("doc_id").agg(F.min(ROW).alias(ROW))
    examples = stage(labels.join(first, "doc_id").select(F.col(ROW).alias("doc_id"), "toxic"), "row-labels")
    return without(docs, toxicity.toxicity(docs, examples, id_col=ROW).where(F.col("score") >= jobs.TOXIC_FROM))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose texts are equal but for white space."""
    docs = with_rows(docs)
    return without(docs, exact_dedup.deduplicate(docs, jobs.new_index(spark), id_col=ROW).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    docs = with_rows(docs)
    return without(docs, near_dedup.near_duplicates(docs, id_col=ROW).where("not kept"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of rarer languages until the languages have their target weights."""
    docs = with_rows(docs)
    mixed = jobs.language_mixture(docs, read_table(spark, sf_dir, "labels"), ROW)
    return mixing.repeat(docs, mixed, ROW).drop(ROW)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mixture and decode it again."""
    return bpe.digest(bpe.encode_and_decode(docs, jobs.vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_languages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name)
    return docs
