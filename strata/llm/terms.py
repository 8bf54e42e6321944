"""Terms of texts for classifiers: words, their beginnings and runs of characters, hashed with numpy."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from strata.llm.shingles import BYTE_VALUES, mix, powers, text_bytes

# Beginnings of words that are terms of their own, in bytes; they catch a stem under its many endings.
BEGINNINGS = (4, 5, 6, 7)
# Most characters in a term of a script without spaces; shorter runs are terms too.
LONGEST_RUN = 4

# Kinds of characters: those between words, those of words, and those that follow each other without spaces.
BETWEEN, SPACED, UNSPACED = 0, 1, 2
# Thai to Myanmar, Hangul, Khmer, further scripts of South East Asia, Chinese and Japanese, variants of symbols.
# Korean has spaces, but its words carry endings that are best told apart by character.
UNSPACED_RANGES = (
    (0x0E00, 0x10A0),
    (0x1100, 0x1200),
    (0x1780, 0x1800),
    (0x1950, 0x1AB0),
    (0x2E80, 0xA4D0),
    (0xA960, 0xAAE0),
    (0xAC00, 0xD800),
    (0xF900, 0xFB00),
    (0xFE00, 0xFE10),
    (0xFF66, 0xFFE0),
    (0x1B000, 0x1B300),
)


def kinds_of_characters() -> np.ndarray:
    """The kind of every character below 0x20000; those above are Chinese."""
    kinds = np.full(0x20001, SPACED, np.uint8)
    for first, last in UNSPACED_RANGES:
        kinds[first:last] = UNSPACED
    kinds[0x20000] = UNSPACED
    for code in range(0x20000):
        category = unicodedata.category(chr(code))
        if category[0] in "PZ" or category in ("Cc", "Cf") or code < 128 and category[0] != "L":
            kinds[code] = BETWEEN
        elif category[0] == "S":
            kinds[code] = UNSPACED
    # Joiners stand inside words of Persian and Indian languages.
    kinds[0x200C:0x200E] = SPACED
    return kinds


KINDS = kinds_of_characters()


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kind of each byte's character, and place and code of every character of an unspaced script."""
    # Bytes of no character, which only damaged texts have, count as letters.
    kinds = np.where(data < 128, KINDS[data], SPACED).astype(np.uint8)
    at = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[at] >= 0xE0) + (data[at] >= 0xF0)
    code = data[at].astype(np.int64) & (0x7F >> size)
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    for i in range(1, 4):
        code = np.where(size > i, code << 6 | padded[np.minimum(at + i, len(data))] & 0x3F, code)
    kind = KINDS[np.minimum(code, len(KINDS) - 1)]
    for i in range(4):
        own = (size > i) & (at + i < len(data))
        kinds[at[own] + i] = kind[own]
    unspaced = kind == UNSPACED
    return kinds, at[unspaced], code[unspaced].astype(np.uint64)


def terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the number of the text each stands in.

    Terms are whole words, the beginnings of words, and in scripts without spaces
    all runs of up to LONGEST_RUN characters.  ``known`` keeps only terms of that
    sorted array, without listing the others first.
    """
    data, ends = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    likely = None
    if known is not None:
        likely = np.zeros(1 << 16, bool)
        likely[known & np.uint64(0xFFFF)] = True
    hashes, places = [], []

    def add(term: np.ndarray, at: np.ndarray) -> None:
        if likely is not None:
            hit = likely[term & np.uint64(0xFFFF)]
            at, term = at[hit], term[hit]
            hit = np.isin(term, known)
            at, term = at[hit], term[hit]
        hashes.append(term)
        places.append(at)

    kinds, at, code = characters(data)
    # A stretch ends where the kind of character changes and where the text does.
    first = np.ones(len(data), bool)
    first[1:] = kinds[1:] != kinds[:-1]
    first[ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(first)
    stretch = np.searchsorted(starts, at, "right")
    lengths = np.diff(np.append(starts, len(data)))
    words = kinds[starts] == SPACED
    starts, lengths = starts[words], lengths[words]

    if len(starts):
        before = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(before, lengths)
        values = BYTE_VALUES[data[np.repeat(starts, lengths) + place]] * powers(int(lengths.max()))[place]
        add(mix(np.add.reduceat(values, before)), starts)
    value = np.zeros(len(starts), np.uint64)
    for n in range(1, max(BEGINNINGS) + 1):
        longer = lengths >= n
        starts, lengths, value = starts[longer], lengths[longer], value[longer]
        value = mix(value + BYTE_VALUES[data[starts + n - 1]])
        if n in BEGINNINGS:
            add(value, starts)

    value = np.zeros(len(code), np.uint64)
    for n in range(1, min(LONGEST_RUN, len(code)) + 1):
        runs = len(code) - n + 1
        value = mix(value[:runs] + code[n - 1 :])
        whole = stretch[:runs] == stretch[n - 1 :]
        add(value[whole], at[:runs][whole])
    place = np.concatenate(places)
    return np.concatenate(hashes), np.searchsorted(ends, place, "right") - 1
