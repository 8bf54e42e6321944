"""Byte-pair encoding and decoding of whole documents.

A long text is cut behind words, where no token reaches across.  What is left
in one piece, such as a text without spaces, is halved until its parts are
short; the parts are encoded in parallel, and neighbours are joined pairwise up
the tree.  A cut may have parted what belongs to one token, so each join encodes
a window around it again, and widens the window until both of its ends fit.

An end fits if the two tokens that meet there come out the same when encoded
together.  An encoding whose neighbouring tokens all fit is the one that the text
has in one go, so the joined ids are exact.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import whole_text

# How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space as the split pattern reads it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The last and the first end of a word before white space.  The split pattern always cuts there.
LAST_WORD_END = re.compile(f"(?s:.*)[^{SPACE}](?=[{SPACE}])")
WORD_END = re.compile(f"[^{SPACE}](?=[{SPACE}])")
# White space but for its last character, which may belong to the word behind it.
LEADING_SPACE = re.compile(f"[{SPACE}]+(?=[{SPACE}][^{SPACE}])")

# Tokens a join starts with on either side.
WINDOW = 8


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves, the others for characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """Read a byte-level BPE vocabulary: a tokenizer's JSON file or a file of ranks."""
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        byte = byte_characters()
        ranks = {bytes(byte[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
    else:
        special = {}
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class TreeEncoder:
    """Encodes texts of any length with one vocabulary.

    ``special`` gives special tokens written out in a text their own id; without
    it they are ordinary text.
    """

    def __init__(self, path: str, leaf_chars: int, threads: int = 2, special: bool = True):
        self.encoding = load_encoding(path)
        self.leaf_chars = leaf_chars
        self.pool = ThreadPoolExecutor(threads)
        names = self.encoding.special_tokens_set if special else ()
        self.special = re.compile("|".join(map(re.escape, sorted(names, key=len, reverse=True)))) if names else None
        self.allowed = set(names)

    def ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf_chars:
            return self.ids(text)
        return np.concatenate([self.tree(part) for part in self.parts(text)])

    def parts(self, text: str) -> Iterator[str]:
        """Cut a text where no token reaches across; a part is long only if it has no such place."""
        start = 0
        for found in self.special.finditer(text) if self.special else ():
            yield from self.stretches(text[start : found.start()])
            yield found[0]
            start = found.end()
        yield from self.stretches(text[start:])

    def stretches(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > self.leaf_chars:
            found = LAST_WORD_END.match(text, start, start + self.leaf_chars) or WORD_END.search(text, start)
            end = found.end() if found else len(text)
            space = LEADING_SPACE.match(text, start, end)
            if space and end - start > self.leaf_chars:
                end = space.end()
            yield text[start:end]
            start = end
        yield text[start:]

    def tree(self, text: str) -> np.ndarray:
        parts = [text]
        while len(parts[0]) > self.leaf_chars:
            parts = [half for p in parts for half in (p[: (len(p) + 1) // 2], p[(len(p) + 1) // 2 :])]
        encoded = list(self.pool.map(self.ids, parts)) if len(parts) > 1 else [self.ids(text)]
        while len(encoded) > 1:
            encoded = [self.join(a, b) for a, b in zip(encoded[::2], encoded[1::2], strict=True)]
        return encoded[0]

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        width = WINDOW
        while True:
            start, end = self.whole(left, len(left) - width, -1), self.whole(right, width, 1)
            window = self.ids(self.decode(np.concatenate([left[start:], right[:end]])).decode())
            if self.fits(left[:start], window) and self.fits(window, right[end:]):
                return np.concatenate([left[:start], window, right[end:]])
            width *= 2

    def whole(self, ids: np.ndarray, at: int, step: int) -> int:
        """The nearest token to ``at``, going by ``step``, that begins with a whole character."""
        while 0 < at < len(ids) and self.decode(ids[at : at + 1])[0] & 0xC0 == 0x80:
            at += step
        return min(max(at, 0), len(ids))

    def fits(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Whether two encodings that meet inside a text are those of the whole."""
        if not len(left) or not len(right):
            return True
        # An apostrophe takes up to two letters with it, whatever follows them.
        if b"'" in self.decode(left[-2:])[-2:]:
            return False
        # Whole characters around the place: a token may hold a part of one.
        first = self.whole(left, len(left) - 1, -1)
        last = self.whole(right, 1, 1)
        near = np.concatenate([left[first:], right[:last]])
        return np.array_equal(self.ids(self.decode(near).decode()), near)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.encoding.decode_bytes(ids.tolist())


def encode_and_decode(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", leaf_chars: int = 16_384
) -> DataFrame:
    """Encode every whole text and decode its ids again.

    ``tokenizer`` is the path of a vocabulary file that every executor can open.
    Returns ``doc_id, ids, decoded``, one row per input row in any order.  Null
    and empty texts have no ids; special tokens written out in a text get their
    own id.  Ids may be null or repeated; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(tokenizer, leaf_chars)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(text.as_py()) for text in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32))),
                        pa.array([encoder.decode(x).decode("utf-8", "replace") for x in ids], pa.string()),
                    ],
                    names=["doc_id", "ids", "decoded"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")


def digest(encoded: DataFrame) -> DataFrame:
    """Reduce encoded documents to their token count and the digests of ids and decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
