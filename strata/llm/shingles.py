"""Word shingles of many texts at once, hashed with numpy on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The bytes that part words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = [0x20, *range(0x09, 0x0E)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random value per byte; capital letters share that of the small letter, white space has zero.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
BYTE_VALUES[SPACES] = 0
BASE = 0x9E3779B97F4A7C15


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of BASE, modulo 2**64."""
    factors = np.full(n, BASE, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without nulls, and where each text starts and ends in them."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and where each text's words start and end among them."""
    hashes, _, bounds = located_words(data, ends, BYTE_VALUES)
    return hashes, bounds


def located_words(data: np.ndarray, ends: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash per word, the byte it starts at, and where each text's words start and end among them.

    ``values`` has a random value per byte, and zero for bytes that part words.
    """
    letter = (values != 0)[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    text_starts = ends[:-1][ends[:-1] < len(data)]
    first[text_starts] = letter[text_starts]
    starts = np.flatnonzero(first)
    word_ends = np.searchsorted(starts, ends)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, word_ends
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    scrambled = values[data[starts[0] :]] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(scrambled, starts - starts[0])), starts, word_ends


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and where each text's set starts and ends.

    A text with fewer than ``width`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    words, ends = word_hashes(*text_bytes(texts))
    counts = np.diff(ends)
    factors = powers(width + 1)[1:]
    shingles = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width if len(shingles) else 0):
        shingles += words[i : i + len(shingles)] * factors[i]
    shingles = mix(shingles)
    sets = []
    for start, end, n in zip(ends[:-1].tolist(), ends[1:].tolist(), counts.tolist(), strict=True):
        if n >= width:
            own = np.sort(shingles[start : end - width + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif n:
            sets.append(mix((words[start:end] * factors[:n]).sum(keepdims=True) + np.uint64(n)))
        else:
            sets.append(shingles[:0])
    bounds = np.cumsum([0, *map(len, sets)])
    return np.concatenate(sets) if sets else shingles[:0], bounds
