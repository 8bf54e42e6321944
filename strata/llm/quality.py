"""Quality scores by co-training two classifiers that see different sides of a document.

One classifier reads the text's content, the other the page's metadata and
layout.  In each round, either labels those unlabelled documents that it is sure
of for the other.  Labelled rows that neither has seen then calibrate the two
and weigh them against each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.near_dedup import portions
from strata.llm.shingles import text_bytes, word_hashes
from strata.llm.staging import stage, whole_text

# Shares of bytes that describe a text's content.
KINDS = {
    "capitals": range(65, 91),
    "digits": range(48, 58),
    "marks": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "stops": b".,;:",
    "spaces": b" \t\n\v\f\r",
}


def describe(docs: DataFrame) -> DataFrame:
    """Measure each whole text (``text`` among the columns): ``content`` and ``layout``, arrays of doubles."""
    columns = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for part in portions(batch, at):
                data, ends = text_bytes(part.column(at))
                size = np.maximum(1, np.diff(ends))

                def share(flags: np.ndarray, ends: np.ndarray, size: np.ndarray) -> np.ndarray:
                    total = np.concatenate([[0], np.cumsum(flags)])
                    # The square root spreads small shares, where a stretch of junk shows.
                    return np.sqrt((total[ends[1:]] - total[ends[:-1]]) / size)

                kinds = []
                for codes in KINDS.values():
                    table = np.zeros(256, bool)
                    table[list(codes)] = True
                    kinds.append(share(table[data], ends, size))
                words, bounds = word_hashes(data, ends)
                counts = np.diff(bounds)
                repeats = np.zeros(len(words), bool)
                repeats[1:] = words[1:] == words[:-1]
                distinct = [len(np.unique(words[a:b])) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                some = np.maximum(1, counts)
                content = np.column_stack([*kinds, share(repeats, bounds, some), np.log1p(distinct) - np.log1p(counts), np.log(size / some)])
                lines = 1 + np.square(share(data == 10, ends, size)) * size
                layout = np.column_stack([np.log(size), np.log(lines), np.log(size / lines)])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in columns), pa.array(list(content)), pa.array(list(layout))], names=[*columns, "content", "layout"]
                )

    kept = ", ".join(f"{name} {kind}" for name, kind in docs.drop("text").dtypes)
    return docs.mapInArrow(run, f"{kept}, content array<double>, layout array<double>")


def slots(values: int) -> int:
    """Places for hashed metadata: at least 32 for each value, so that few share one, up to what a model can hold."""
    return 1 << min(18, max(6, (32 * values - 1).bit_length()))


def margin(model: LogisticRegressionModel, rows: DataFrame, name: str) -> DataFrame:
    """Add a model's log-odds for good quality as column ``name``."""
    scored = model.transform(rows).withColumn(name, vector_to_array("rawPrediction")[1])
    return scored.drop("rawPrediction", "probability", "prediction")


def quality(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    metadata: tuple[str, ...] = ("lang", "source"),
    examples: int = 20_000,
    rounds: int = 3,
    sure: float = 4.0,
) -> DataFrame:
    """Score the quality of every document from 0 to 1.

    ``labelled`` has ``doc_id, quality`` (0 or 1) for some documents.  The
    classifiers learn from up to about ``examples`` of them, chosen by a hash of
    their id, and from all documents without label: a classifier labels one for
    the other when its log-odds are ``sure`` or more either way.  Returns ``doc_id, score, content_margin, layout_margin``.

    Null texts are empty; null metadata say nothing.  Where the labels do not
    hold both classes often enough to learn from, every score is their mean, or
    0.5 without any.  Repeated rows are scored each; an empty table gives an empty result.
    """
    labelled = labelled.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"meta_{i}") for i, c in enumerate(metadata)),
        whole_text(text_col).alias("text"),
    )
    described = stage(describe(rows), "quality-features")
    if described.isEmpty():
        return described.select("doc_id", *(F.lit(0.0).alias(c) for c in ("score", "content_margin", "layout_margin")))
    rows = described.withColumns({"content": array_to_vector("content"), "layout": array_to_vector("layout")})
    found = described.agg(*(F.approx_count_distinct(f"meta_{i}") for i in range(len(metadata)))).first()
    hasher = FeatureHasher(inputCols=[f"meta_{i}" for i in range(len(metadata))], outputCol="hashed", numFeatures=slots(sum(found)))
    page = VectorAssembler(inputCols=["layout", "hashed"], outputCol="page").transform(hasher.transform(rows)).select("doc_id", "content", "page")

    sizes = described.join(labelled, "doc_id", "left").agg(F.count("label").alias("known"), F.avg("label").alias("mean")).first()

    def draw(seed: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000

    known = page.join(labelled.where(draw(1) < examples / max(1, sizes["known"])), "doc_id")
    known = known.withColumn("calibrates", draw(2) < 0.3)
    classes = known.groupBy("calibrates", "label").count().where("count >= 5").count()
    if classes < 4:
        mean = 0.5 if sizes["mean"] is None else sizes["mean"]
        return described.select("doc_id", F.lit(mean).alias("score"), F.lit(0.0).alias("content_margin"), F.lit(0.0).alias("layout_margin"))
    known = known.persist()
    unknown = stage(page.join(labelled, "doc_id", "left_anti").select("content", "page"), "quality-unlabelled")

    seen = known.where("not calibrates").select("content", "page", "label")
    for_content = for_page = seen
    for turn in range(rounds + 1):
        content = LogisticRegression(featuresCol="content", labelCol="label", maxIter=50, regParam=1e-4).fit(for_content)
        layout = LogisticRegression(featuresCol="page", labelCol="label", maxIter=50, regParam=1e-3).fit(for_page)
        if turn < rounds:
            judged = margin(layout, margin(content, unknown, "content_margin"), "layout_margin")

            def taught(by: str, judged: DataFrame = judged) -> DataFrame:
                return seen.unionByName(judged.where(F.abs(by) >= sure).select("content", "page", (F.col(by) > 0).cast("double").alias("label")))

            for_content, for_page = taught("layout_margin"), taught("content_margin")

    views = VectorAssembler(inputCols=["content_margin", "layout_margin"], outputCol="views")

    def both(rows: DataFrame) -> DataFrame:
        return views.transform(margin(layout, margin(content, rows, "content_margin"), "layout_margin"))

    joint = LogisticRegression(featuresCol="views", labelCol="label", regParam=1e-3).fit(both(known.where("calibrates")))
    known.unpersist()
    scored = joint.transform(both(page))
    return scored.select("doc_id", vector_to_array("probability")[1].alias("score"), "content_margin", "layout_margin")
