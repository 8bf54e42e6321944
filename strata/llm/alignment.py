"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

Copies of a text are aligned once: rows are shuffled by their full text, every
distinct text is encoded with both tokenizers, and its counts weigh as much as it
has copies.  The measures of a text then go back to the ids of all its rows.

Two tokens are linked where their bytes overlap, and places where tokens of both
end cut a text into groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.bpe import TreeEncoder
from strata.llm.near_dedup import portions
from strata.llm.staging import stage, whole_text

# Id pairs that a task looks up at once, about 17 bytes each; more are looked up in several passes.
PAIRS_AT_ONCE = 4_000_000
# A text with more than this share of all rows is joined by broadcast, so there are fewer than 1000 of them.
COMMON = 0.001

ALIGNED = (
    "digest string, copies bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    "groups_sha256 string, pairs array<bigint>, counts array<int>"
)


def id_names(size: int) -> np.ndarray:
    """The decimal digits of every id below ``size``, padded with zero bytes, and one place for a mark behind them."""
    names = np.arange(size).astype(f"S{len(str(size)) + 1}")
    return names.view(np.uint8).reshape(size, -1).copy()


class Aligner:
    """Encodes texts with a byte-level vocabulary (A) and a sentence piece model (B) and aligns their tokens."""

    def __init__(self, byte_level: str, pieces: str, leaf_chars: int = 16_384):
        self.a = TreeEncoder(byte_level, leaf_chars, special=False)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a_sizes = np.array([self.size_of_a(i) for i in range(self.a.encoding.n_vocab)])
        self.b_bytes = [self.bytes_of_b(i) for i in range(self.b.vocab_size())]
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        self.names = id_names(max(len(self.a_sizes), len(self.b_sizes)))

    def size_of_a(self, i: int) -> int:
        try:
            return len(self.a.encoding.decode_single_token_bytes(i))
        except KeyError:
            return 0

    def bytes_of_b(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both tokenizers, or none if the pieces do not give the text back."""
        spaced = " " + text
        b = self.b.encode(text, num_threads=1)
        if b"".join([self.b_bytes[i] for i in b]) != spaced.encode():
            return np.zeros(0, np.uint32), np.zeros(0, np.int32)
        return self.a.encode(spaced), np.array(b, np.int32)

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Per text: tokens of A, tokens of B, groups, links, digest of the groups, linked id pairs and their counts."""
        encoded = [self.encode(text) for text in texts]
        a, b = (np.concatenate([x[side] for x in encoded]).astype(np.int64) for side in (0, 1))
        a_bounds, b_bounds = (np.cumsum([0, *(len(x[side]) for x in encoded)]) for side in (0, 1))
        # Both sides cover the same bytes, so all texts can be aligned in one go.
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        text_ends = np.concatenate([[0], a_ends])[a_bounds]
        both = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        last = np.ones(len(both), bool)
        last[:-1] = both[1:] != both[:-1]
        # Between two ends lies the overlap of exactly one token of A with one of B.
        links, groups = both[last], both[1:][~last[:-1]]
        pair = a[np.searchsorted(a_ends, links)] * len(self.b_sizes) + b[np.searchsorted(b_ends, links)]
        owner = np.searchsorted(text_ends[1:], links)
        width = len(self.a_sizes) * len(self.b_sizes)
        pairs, counts = np.unique(owner * width + pair, return_counts=True)
        owner, pairs = np.divmod(pairs, width)
        bounds = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
        return [
            pa.array(np.diff(a_bounds)),
            pa.array(np.diff(b_bounds)),
            pa.array(np.diff(np.searchsorted(groups, text_ends, "right"))),
            pa.array(np.diff(np.searchsorted(links, text_ends, "right"))),
            pa.array(self.digests(a, b, a_ends, b_ends, groups, text_ends), pa.string()),
            pa.ListArray.from_arrays(bounds, pa.array(pairs)),
            pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int32))),
        ]

    def digests(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, groups: np.ndarray, text_ends: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written like ``a1,a2|b1;a3|b2,b3``; empty for a text without tokens."""
        a_before, b_before = (np.concatenate([[0], np.searchsorted(ends, groups, "right")]) for ends in (a_ends, b_ends))
        a_group, b_group = np.searchsorted(groups, a_ends), np.searchsorted(groups, b_ends)
        written = np.zeros((len(a) + len(b), self.names.shape[1]), np.uint8)
        for ids, group, others, ends, mark in ((a, a_group, b_before, a_ends, "|"), (b, b_group, a_before[1:], b_ends, ";")):
            name = self.names[ids]
            name[:, -1] = np.where(groups[group] == ends, ord(mark), ord(","))
            written[np.arange(len(ids)) + others[group]] = name
        used = written != 0
        data = written[used].tobytes()
        sizes = np.concatenate([[0], np.cumsum(used.sum(1))])
        tokens = np.searchsorted(a_ends, text_ends, "right") + np.searchsorted(b_ends, text_ends, "right")
        bounds = sizes[tokens].tolist()
        return [hashlib.sha256(data[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(bounds, bounds[1:], strict=False)]


def align_texts(texts: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align every distinct text (``text``, ``copies``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, pieces)
        for batch in batches:
            for part in portions(batch, 2):
                n_a, n_b, n_groups, n_links, digests, pairs, counts = aligner.align(part.column(2).to_pylist())
                columns = [part.column(0), part.column(1), n_a, n_b, n_groups, n_links, digests, pairs, counts]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in ALIGNED.split(", ")])

    return texts.select(F.sha2("text", 256), "copies", "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """How many links of the corpus hold each id pair (``pair, total``), and whether it is the ``best`` of its B id."""
    links = aligned.select("copies", F.inline(F.arrays_zip("pairs", "counts")))
    totals = links.groupBy(F.col("pairs").alias("pair")).agg(F.sum(F.col("counts") * F.col("copies")).alias("total"))
    # One B id has at most as many rows here as A has ids.
    highest = F.max("total").over(Window.partitionBy(F.col("pair") % b_size))
    return totals.withColumn("best", F.col("total") == highest)


def look_up(aligned: DataFrame, table: DataFrame) -> DataFrame:
    """Per text, the links in ``table`` that are best (``n_best``) and the sum of their totals (``count_sum``)."""
    known = table.toArrow().sort_by("pair")
    pair, total, best = (known.column(c).to_numpy() for c in ("pair", "total", "best"))
    shared = aligned.sparkSession.sparkContext.broadcast((pair, total, best))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, total, best = shared.value
        for batch in batches:
            pairs, counts = batch.column(1), batch.column(2).flatten().to_numpy()
            found = pairs.flatten().to_numpy()
            owner = np.repeat(np.arange(len(pairs)), np.diff(pairs.offsets.to_numpy()))
            at = np.searchsorted(pair, found)
            at[at == len(pair)] = 0
            hit = pair[at] == found if len(pair) else np.zeros(len(found), bool)
            at, counts, owner = at[hit], counts[hit].astype(np.int64), owner[hit]
            sums = np.zeros((2, len(pairs)), np.int64)
            np.add.at(sums[0], owner, counts * best[at])
            np.add.at(sums[1], owner, counts * total[at])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], names=["digest", "n_best", "count_sum"])

    return aligned.select("digest", "pairs", "counts").mapInArrow(run, "digest string, n_best bigint, count_sum bigint")


def align(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers over every whole text.

    ``byte_level`` (A) and ``pieces`` (B) are vocabulary files that every executor
    can open; special tokens written out in a text are ordinary text.  Returns one row
    per input row: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``, how many links hold the id pair that is the most
    frequent of its B id (``n_best``, ties included), the corpus-wide counts of
    all its links added up (``count_sum``), and ``groups_sha256``.

    Null and empty texts, and texts that B does not give back byte by byte, have
    zeros and an empty digest.  Repeated rows and rows without id count like any
    other.  An empty table gives an empty result; other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
    texts = rows.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stage(align_texts(texts, byte_level, pieces), "aligned-texts")
    b_size = sentencepiece.SentencePieceProcessor(model_file=pieces).vocab_size()
    counts = stage(pair_counts(aligned, b_size), "pair-counts")
    passes = max(1, -(-counts.count() // PAIRS_AT_ONCE))
    parts = [look_up(aligned, counts.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == i)) for i in range(passes)]
    looked_up = reduce(DataFrame.unionByName, parts)
    if passes > 1:
        looked_up = looked_up.groupBy("digest").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    measures = stage(aligned.drop("pairs", "counts").join(looked_up, "digest"), "text-measures")
    return give_back(stage(rows.select("doc_id", F.sha2("text", 256).alias("digest")), "text-digests"), measures)


def give_back(rows: DataFrame, measures: DataFrame) -> DataFrame:
    """Join the measures of texts to all their rows, however many one text has."""
    total = measures.agg(F.sum("copies")).first()[0] or 0
    often = F.col("copies") > total * COMMON
    common, others = F.broadcast(measures.where(often)), measures.where(~often)
    joined = rows.join(common, "digest").unionByName(
        rows.join(common.select("digest"), "digest", "left_anti").join(others, "digest", "left"), allowMissingColumns=True
    )
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return joined.select("doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
