"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over terms that tell
toxic from other examples.  The examples lie in an inverted index cut into
blocks; each term knows its largest weight per block, which bounds the cosine of
every example in it.  Blocks are searched from the highest bound down, until none
left can hold a nearer example, so the nearest ones are found exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.near_dedup import portions
from strata.llm.staging import stage, whole_text
from strata.llm.terms import terms

# Examples per block of the index.
BLOCK = 256
# So many times as often must a term stand in toxic examples as in others; words of every text tell little.
LEAST_RATIO = 2
# How often chance may take any term at all for one that tells the classes apart.
CHANCE = 0.05

VECTOR = "doc_id bigint, terms array<bigint>, counts array<int>"


def telling_terms(examples: DataFrame) -> np.ndarray:
    """All terms that stand in toxic ``examples`` (``text``, ``toxic``) far more often than in others, beyond chance.

    The more terms there are, the higher chance reaches, so few examples with few
    terms can be told apart by weaker signs than many.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, 0):
                found, owner = terms(part.column(0))
                order = np.lexsort((owner, found))
                found, owner = found[order], owner[order]
                once = np.ones(len(found), bool)
                once[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
                found, toxic = found[once], part.column(1).to_numpy()[owner[once]]
                names, first, counts = np.unique(found, return_index=True, return_counts=True)
                hits = np.add.reduceat(toxic, first) if len(first) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.view(np.int64)), pa.array(hits.astype(np.int64)), pa.array(counts.astype(np.int64))],
                    names=["term", "toxic", "all"],
                )

    total = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("p")).first()
    n, p = float(total["n"]), float(total["p"])
    if p == 0 or p == n:
        return np.zeros(0, np.uint64)
    a, c = F.col("toxic").cast("double"), F.col("all").cast("double")
    chi = n * (a * n - c * p) ** 2 / (c * (n - c) * p * (n - p))
    counts = examples.select("text", F.col("toxic").cast("long")).mapInArrow(run, "term bigint, toxic bigint, all bigint")
    tested = stage(counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all")), "term-labels")
    # The chance of a chi-square above x is below exp(-x / 2).
    least = 2 * np.log(max(1, tested.count()) / CHANCE)
    # Examples are bounded, and so are the terms in them.
    telling = a * (n - p) >= LEAST_RATIO * (c - a) * p
    best = tested.where((F.col("toxic") > 2) & (F.col("all") < n) & telling & (chi >= float(least))).select("term").toArrow()
    return np.sort(best.column("term").to_numpy().view(np.uint64))


def vectors(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """How often each of the ``known`` terms stands in each whole text (``doc_id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, 1):
                found, owner = terms(part.column(1), known)
                place = np.searchsorted(known, found)
                pairs, counts = np.unique(owner * max(1, len(known)) + place, return_counts=True)
                owner, place = np.divmod(pairs, max(1, len(known)))
                ends = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.ListArray.from_arrays(ends, pa.array(place.astype(np.int64))),
                        pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
                    ],
                    names=["doc_id", "terms", "counts"],
                )

    return docs.mapInArrow(run, VECTOR)


def document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """In how many rows of ``counted`` each of ``size`` terms stands; every task adds up its own rows first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros(size, np.int64)
        for batch in batches:
            rows += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        (term,) = np.nonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(rows[term])], names=["term", "rows"])

    found = counted.select("terms").mapInArrow(run, "term bigint, rows bigint").groupBy("term").agg(F.sum("rows").alias("rows")).toArrow()
    frequency = np.zeros(size)
    frequency[found.column("term").to_numpy()] = found.column("rows").to_numpy()
    return frequency


class BlockMaxIndex:
    """An inverted index over labelled examples that knows each term's largest weight per block."""

    def __init__(self, rows: list, idf: np.ndarray, nearest: int):
        self.idf, self.nearest = idf, nearest
        weighted = [(row, *self.weigh(np.array(row["terms"], np.int64), np.array(row["counts"]))) for row in rows if row["terms"]]
        # Examples with the same main term lie together, which keeps the bounds of other blocks low.
        weighted.sort(key=lambda x: (int(x[1][np.argmax(x[2])]), x[0]["doc_id"]))
        self.ids = np.array([row["doc_id"] for row, _, _ in weighted], np.int64)
        self.toxic = np.array([row["toxic"] for row, _, _ in weighted], float)
        blocks = -(-len(weighted) // BLOCK)
        # Postings by term and example, where those of a term and a block begin, and their largest weight.
        term = np.concatenate([np.zeros(0, np.int64), *(place for _, place, _ in weighted)])
        example = np.repeat(np.arange(len(weighted)), [len(place) for _, place, _ in weighted])
        weights = np.concatenate([np.zeros(0), *(weight for _, _, weight in weighted)])
        order = np.argsort(term, kind="stable")
        self.example, self.weights = example[order], weights[order]
        part = term[order] * blocks + self.example // BLOCK
        self.starts = np.searchsorted(part, np.arange(len(idf) * blocks + 1))
        largest = np.zeros(len(idf) * blocks)
        np.maximum.at(largest, part, self.weights)
        self.largest = largest.reshape(len(idf), blocks)

    def weigh(self, place: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = (1 + np.log(counts)) * self.idf[place]
        return place, weight / max(1e-12, float(np.sqrt(weight @ weight)))

    def search(self, place: np.ndarray, counts: np.ndarray, leave_out: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the nearest examples, nearest first; those without a common term are none."""
        place, weight = self.weigh(place, counts)
        bounds = np.minimum(weight @ self.largest[place], 1.0)
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        found, cosine = np.zeros(0, np.int64), np.zeros(0)
        done, step = 0, 1
        while done < len(order):
            blocks = order[done : done + step]
            if len(found) == self.nearest:
                # Of equally near examples the first count, so a block behind the last one found must be nearer.
                tied = np.where(blocks * BLOCK > found[-1], 1e-9, -1e-9)
                blocks = blocks[bounds[blocks] >= cosine[-1] + tied]
            if not len(blocks):
                break
            at, scores = self.cosines(place, weight, blocks)
            found, cosine = np.concatenate([found, at]), np.concatenate([cosine, scores])
            if leave_out is not None:
                stay = self.ids[found] != leave_out
                found, cosine = found[stay], cosine[stay]
            best = np.lexsort((found, -np.round(cosine, 9)))[: self.nearest]
            found, cosine = found[best], cosine[best]
            # Further blocks are less likely to end the search, so more of them go at once.
            done, step = done + step, step * 2
        return found, cosine

    def cosines(self, place: np.ndarray, weight: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples of some blocks that share a term with a text, and their cosines with it."""
        part = (place[:, None] * self.largest.shape[1] + blocks).ravel()
        first, sizes = self.starts[part], self.starts[part + 1] - self.starts[part]
        posting = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        products = self.weights[posting] * np.repeat(np.repeat(weight, len(blocks)), sizes)
        scores = np.bincount(self.example[posting], products, minlength=1)
        at = np.flatnonzero(scores)
        return at, scores[at]

    def vote(self, found: np.ndarray, cosine: np.ndarray) -> float:
        """Votes of the nearest examples for toxic, each as strong as it is near; -1 without any.

        What an example lacks in nearness is no vote for either label, so a text
        that is far from all examples gets a low vote whatever their labels.
        """
        return float(cosine @ self.toxic[found] / len(found)) if len(found) else -1.0


def calibrate(votes: np.ndarray, toxic: np.ndarray, weights: np.ndarray, bins: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Edges of vote bins and the rate of toxic examples in each, never falling with the vote."""
    # Few examples are told apart less finely: about ten with a vote for each bin.
    bins = min(bins, max(2, int((votes >= 0).sum()) // 10))
    edges = np.array([-0.5, *np.linspace(0, 1, bins + 1)[1:-1]])
    bin_of = np.digitize(votes, edges)
    pools: list[list[float]] = []  # weight of toxic rows, weight of all rows, number of bins
    share = float((weights @ toxic + 0.01) / (weights.sum() + 1))
    for b in range(len(edges) + 1):
        own = bin_of == b
        # One example's weight of the overall rate keeps thin bins from being certain.
        pools.append([float(weights[own] @ toxic[own]) + share, float(weights[own].sum()) + 1, 1])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last, strict=True)]
    return edges, np.concatenate([np.full(int(n), hit / total) for hit, total, n in pools])


def toxicity(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    examples_per_class: int = 8000,
    nearest: int = 15,
) -> DataFrame:
    """Score every whole text of ``docs`` by its nearest labelled examples.

    ``labelled`` has ``doc_id, toxic`` (0 or 1) for some documents.  Up to about
    ``examples_per_class`` of either label are used, chosen by a hash of their
    id; term frequencies come from all documents.  Returns ``doc_id, score,
    evidence``: the rate of toxic examples among texts with such neighbours, and
    the neighbours with their cosine and label.  The score depends on the text alone.

    Null and empty texts, and texts without any telling term, get the rate of
    examples without one.  Without examples of both labels every score is their
    common rate.  Rows of ``labelled`` without id or label are left out; repeated
    rows of ``docs`` are scored each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
    labelled = labelled.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {row["toxic"]: row["n"] for row in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = {label: min(1.0, examples_per_class / n) for label, n in sizes.items()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.where(draw < F.when(F.col("toxic") == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0)))
    # At most twice examples_per_class ids, about: small enough for every executor.
    examples = stage(docs.join(F.broadcast(chosen), "doc_id"), "toxicity-examples")

    known = telling_terms(examples.select("text", "toxic"))
    counted = stage(vectors(docs, known), "toxicity-vectors")
    corpus = counted.agg(F.count("*").alias("n")).first()["n"]
    idf = np.log((corpus + 1) / (document_frequencies(counted, len(known)) + 1)) + 1e-6

    rows = vectors(examples.select("doc_id", "text"), known).join(chosen, "doc_id").dropDuplicates(["doc_id"]).collect()
    index = BlockMaxIndex(rows, idf, nearest)
    shared = spark.sparkContext.broadcast(index)

    # Each example is judged by the others, which shows what a vote is worth.
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [
                shared.value.vote(*shared.value.search(np.array(t, np.int64), np.array(c), i)) if t else -1.0
                for i, t, c in zip(*(x.to_pylist() for x in batch.columns), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes)], names=["doc_id", "vote"])

    sample = spark.createDataFrame([(r["doc_id"], r["terms"], r["counts"]) for r in rows], VECTOR) if rows else counted.limit(0)
    votes = {r["doc_id"]: r["vote"] for r in sample.mapInArrow(judge, "doc_id bigint, vote double").collect()}
    toxic = np.array([r["toxic"] for r in rows], float)
    weights = np.array([1 / share[r["toxic"]] for r in rows])
    edges, rates = calibrate(np.array([votes[r["doc_id"]] for r in rows]), toxic, weights)

    evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            scores, near = [], []
            for t, c in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                found, cosine = index.search(np.array(t, np.int64), np.array(c)) if t else (np.zeros(0, np.int64), np.zeros(0))
                scores.append(float(rates[np.digitize(index.vote(found, cosine), edges)]))
                near.append([{"doc_id": int(index.ids[f]), "cosine": float(x), "toxic": int(index.toxic[f])} for f, x in zip(found[:3], cosine, strict=False)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(near, evidence)], names=["doc_id", "score", "evidence"])

    return counted.mapInArrow(score, "doc_id bigint, score double, evidence array<struct<doc_id:bigint,cosine:double,toxic:int>>")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))
