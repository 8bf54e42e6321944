"""The operators applied to the tables of a data folder, each with its production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    alignment,
    bpe,
    decontamination,
    exact_dedup,
    filter_audit,
    main_text,
    mixing,
    near_dedup,
    quality,
    secrets,
    toxicity,
    vector_search,
    warc,
)
from strata.session import new_run_dir
from strata.sources.tables import read_table

# The score from which a document counts as toxic.
TOXIC_FROM = 0.7

# Weights of the languages in a training mixture: less English than the web has, more of the others.
LANGUAGE_WEIGHTS = {"en": 0.50, "de": 0.20, "fr": 0.18, "es": 0.12}


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and return what reading them back gives; damaged stretches are logged."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), f"{path}/files")
    return warc.page_records(warc.take_stock(warc.read_archives(spark, f"{path}/files"), f"{path}/stock"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document of the folder."""
    return toxicity_of(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def toxicity_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The toxicity of documents, learnt from the labels that are not held out."""
    scored = toxicity.toxicity(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return scored.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "evidence",
    )


def vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded with a public vocabulary."""
    return bpe.digest(bpe.encode_and_decode(read_table(spark, folder, "documents"), vocabulary()))


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_texts(read_table(spark, folder, "pages"))


def mix_languages(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mixture with the language weights reads every document."""
    return language_mixture(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def language_mixture(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mixture of documents told apart by ``id_col``, with reviewed documents as examples of their language."""
    reviewed = docs.join(labels.select("doc_id"), "doc_id", "left_semi").select(F.col(id_col).alias("doc_id"), F.col("lang").alias("domain"))
    return mixing.mix(docs, reviewed, LANGUAGE_WEIGHTS, id_col=id_col)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from the labels that are not held out."""
    labels = read_table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scored = quality.quality(read_table(spark, folder, "documents"), labels)
    good = F.col("score") >= 0.5
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", good.cast("int").alias("predicted"), good.alias("kept"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, as counts and places."""
    return secrets.summarise(secrets.find_secrets(read_table(spark, folder, "documents")))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return vector_search.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of every document stays, taking the table as the first batch of a new index."""
    return exact_dedup.deduplicate(read_table(spark, folder, "documents"), new_index(spark))


def new_index(spark: SparkSession) -> str:
    """An empty digest index in the shared folder."""
    return exact_dedup.open_index(spark, f"digest_index_{uuid.uuid4().hex[:12]}", new_run_dir(spark, "digest-index"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a sentence piece model match in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.align(read_table(spark, folder, "documents"), vocabulary(), pieces)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.summarise(decontamination.find_passages(docs, read_table(spark, folder, "benchmark")))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What the document filters remove from every source, in any order."""
    return filter_audit.audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
