"""Find and remove passages of test questions in training texts.

The test items are cut into windows of ten words, and their normalised texts go
to every executor as a hash set.  All windows of a training text are looked up by
a rolling hash, and hits are confirmed on their words.  A set that is too large for
one task is sent and searched in parts of a fixed size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.near_dedup import portions
from strata.llm.shingles import BYTE_VALUES, located_words, mix, powers, text_bytes
from strata.llm.staging import stage, whole_text

# Words consist of small ASCII letters, digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_BYTES = re.compile(WORD.encode())
WORD_VALUES = BYTE_VALUES.copy()
WORD_VALUES[[b for b in range(128) if not chr(b).isalnum()]] = 0
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Windows searched at once, about 250 bytes each in a task.
WINDOWS_AT_ONCE = 500_000
# Bits of a hash that a first, coarse look-up uses.
COARSE = np.uint64((1 << 20) - 1)

SPANS = "array<struct<first:int,last:int,start:int,end:int>>"


def windows(benchmark: DataFrame, width: int, item_col: str, text_col: str) -> DataFrame:
    """The distinct windows of every item (``window, item``); an item with fewer words is one window."""
    words = F.regexp_extract_all(F.translate(whole_text(text_col), CAPITALS, SMALL), F.lit(WORD), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    cut = F.transform(starts, lambda i: F.array_join(F.slice("words", i, width), " "))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words.alias("words")).where(F.size("words") > 0)
    return items.select("item", F.explode(cut).alias("window")).distinct()


class WindowSet:
    """Normalised windows with their items, and their hashes by number of words."""

    def __init__(self, rows: list):
        self.items: dict[bytes, list[str]] = {}
        for row in rows:
            own = self.items.setdefault(row["window"].encode(), [])
            if row["item"] is not None:
                own.append(row["item"])
        hashes, _, bounds = located_words(*text_bytes(pa.array([w.decode() for w in self.items], pa.string())), WORD_VALUES)
        factors = powers(int(np.diff(bounds).max(initial=0)) + 1)
        whole: dict[int, list[np.uint64]] = {}
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            whole.setdefault(end - start, []).append((hashes[start:end] * factors[1 : end - start + 1]).sum())
        self.hashes = {width: np.sort(mix(np.array(sums, np.uint64))) for width, sums in whole.items()}
        self.factors = factors
        self.coarse = {width: np.isin(np.arange(int(COARSE) + 1), own & COARSE) for width, own in self.hashes.items()}

    def candidates(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Places whose next words hash like a window, by number of words."""
        sums = np.zeros(len(words), np.uint64)
        for width in range(1, len(self.factors)):
            sums = sums[: max(0, len(words) - width + 1)]
            sums = sums + words[width - 1 :] * self.factors[width]
            if width in self.hashes:
                hashes = mix(sums)
                at = np.flatnonzero(self.coarse[width][hashes & COARSE])
                at = at[np.isin(hashes[at], self.hashes[width])]
                ends = bounds[np.searchsorted(bounds, at, "right")]
                yield width, at[at + width <= ends]


def scan(texts: pa.Array, known: WindowSet, earlier: list[list[dict]], items: list[list[str]]) -> tuple[list, list, np.ndarray]:
    """Spans of words that stand in any known window, items met, and number of words of each text.

    ``earlier`` and ``items`` are what scans for other windows found.
    """
    data, ends = text_bytes(texts)
    words, starts, bounds = located_words(data, ends, WORD_VALUES)
    met = [set(own) for own in items]
    change = np.zeros(len(words) + 1, np.int64)
    for i, own in enumerate(earlier):
        for span in own:
            change[bounds[i] + span["first"]] += 1
            change[bounds[i] + span["last"]] -= 1
    stops = np.append(starts[1:], len(data))
    for width, at in known.candidates(words, bounds):
        owner = np.searchsorted(bounds, at, "right") - 1
        for place, text in zip(at.tolist(), owner.tolist(), strict=True):
            passage = data[starts[place] : min(stops[place + width - 1], ends[text + 1])].tobytes().lower()
            own = known.items.get(b" ".join(WORD_BYTES.findall(passage)))
            if own is not None:
                met[text].update(own)
                change[place] += 1
                change[place + width] -= 1
    hit = np.cumsum(change[:-1]) > 0
    spans: list[list[dict]] = [[] for _ in met]
    if hit.any():
        edge = np.ones(len(hit), bool)
        edge[1:] = hit[1:] != hit[:-1]
        edge[bounds[:-1][bounds[:-1] < len(hit)]] = True
        first = np.flatnonzero(edge)
        last = np.append(first[1:], len(hit))[hit[first]]
        first = first[hit[first]]
        characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
        owner = np.searchsorted(bounds, first, "right") - 1
        for text, a, b in zip(owner.tolist(), first.tolist(), last.tolist(), strict=True):
            final = WORD_BYTES.match(data[starts[b - 1] : stops[b - 1]].tobytes().lower())
            start, end = characters[[starts[a], starts[b - 1] + final.end()]] - characters[ends[text]]
            spans[text].append({"first": a - int(bounds[text]), "last": b - int(bounds[text]), "start": int(start), "end": int(end)})
    return spans, [sorted(own) for own in met], np.diff(bounds)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Find all words of ``docs`` that stand in a window of ``width`` words of a ``benchmark`` item.

    Returns ``row`` with the columns of ``docs``, the number of words ``n_words``, the
    ids of the ``items`` met as sorted strings, and ``spans``: runs of such words, with
    their ``first`` word, the one behind the ``last``, and ``start`` and ``end`` in
    code points.  Words are compared without regard to punctuation and to the case of
    ASCII letters.

    Null and empty texts have no words.  An item with fewer words than ``width`` is one
    window; one without words is never met.  Items without id mark words but are not
    listed; repeated ids are one item.  Without rows on either side nothing is found.
    """
    known = stage(windows(benchmark, width, item_col, item_text_col), "test-windows")
    passes = max(1, -(-known.count() // WINDOWS_AT_ONCE))
    # The item belongs to the hash, so that a window that many items share is dealt out too.
    part = F.pmod(F.xxhash64("window", "item"), F.lit(passes))
    found = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        whole_text(text_col).alias("text"),
        F.array().cast(SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for i in range(passes):
        if i:
            found = stage(found.withColumn("text", whole_text(f"row.`{text_col}`")), "windows-found")
        found = look_for(found, WindowSet(known.where(part == i).collect()))
    return found


def look_for(found: DataFrame, known: WindowSet) -> DataFrame:
    shared = found.sparkSession.sparkContext.broadcast(known)
    schema = found.select("row", "spans", "items", F.lit(0).cast("long").alias("n_words")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, 1):
                spans, items, n_words = scan(part.column(1), shared.value, part.column(2).to_pylist(), part.column(3).to_pylist())
                columns = [part.column(0), pa.array(spans, part.column(2).type), pa.array(items, part.column(3).type), pa.array(n_words)]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "spans", "items", "n_words"])

    return found.select("row", "text", "spans", "items").mapInArrow(run, schema)


def hit_words() -> Column:
    """How many words the spans of a row hold."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def summarise(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per document: words, words hit, items met and their digest, and whether it is contaminated."""
    return found.select(
        F.col(f"row.{id_col}").cast("long").alias("doc_id"),
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def decontaminate(found: DataFrame, drop_from: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents behind ``found``, cleaned.

    A document of which at least ``drop_from`` of the words are test passages goes; the
    others lose the passages, each up to the next word.  Columns and other rows stay as
    they are.
    """
    text = F.col(f"row.`{text_col}`")
    ends = F.concat(F.array(F.lit(0)), F.transform("spans", lambda s: s["end"]))
    starts = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.length(text)))
    left = F.array_join(F.transform(F.arrays_zip(starts.alias("to"), ends.alias("at")), lambda p: F.substring(text, p["at"] + 1, p["to"] - p["at"])), "")
    kept = found.where((F.size("spans") == 0) | (hit_words() < F.col("n_words") * drop_from))
    columns = found.schema["row"].dataType.names
    return kept.select(*(F.when(F.size("spans") > 0, left).otherwise(text).alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in columns))
