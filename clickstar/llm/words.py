"""Words and word n-grams of whole Arrow batches, as 64-bit fingerprints.

A word is a run of bytes other than the six ASCII white-space characters, so
UTF-8 text needs no decoding.  All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = np.uint64(0x9E3779B97F4A7C13)
PIECE = 1 << 21  # bytes hashed at a time

_random = np.random.default_rng(20240229)
BYTE_CODES = _random.integers(1, 2**64, 256, dtype=np.uint64)
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]  # A-Z count as a-z
PLACES = _random.integers(1, 2**64, 16, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_pieces(batch: pa.RecordBatch, column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``limit`` bytes of text each; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column in one array, and where each text begins (plus the end); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts: where each begins and ends, its fingerprint, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray  # len(texts) + 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """The words of every text, in order; no word spans two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(start, offsets)
    return Words(start, end, _word_codes(data, start, end, FOLDED_CODES if fold_case else BYTE_CODES), first)


def _word_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A polynomial of each word's bytes, taken over pieces of whole words to bound memory."""
    out = np.empty(len(start), np.uint64)
    a = 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(end, start[a] + PIECE)))
        low, lengths = start[a], end[a:b] - start[a:b]
        begin = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(begin, lengths)
        powers = np.multiply.accumulate(np.full(lengths.max(), BASE))
        chars = data[low : end[b - 1]]
        chars = chars[np.repeat(start[a:b] - low - begin, lengths) + np.arange(len(place))]
        out[a:b] = np.add.reduceat(codes[chars] * powers[place], begin)
        a = b
    return mix(out)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every window of ``n`` words and the index of the window's first word."""
    total = len(words.code) - n + 1
    if total <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.code))
    at = np.flatnonzero(left[:total] >= n)
    sums = np.zeros(len(at), np.uint64)
    for j in range(n):
        sums += words.code[at + j] * PLACES[j]
    return mix(sums), at


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all n-word shingles in text order, and each text's first one (plus the end).

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    codes, at = ngrams(words, n)
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = np.full(len(short), np.uint64(len(PLACES)))
        for j in range(n - 1):
            has = counts[short] > j
            whole[has] += words.code[words.first[short[has]] + j] * PLACES[j + 1]
        at = np.concatenate([at, words.first[short]])
        order = np.argsort(at, kind="stable")
        codes, at = np.concatenate([codes, mix(whole)])[order], at[order]
    return codes, np.searchsorted(at, words.first)


def text_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``shingles`` of a string column, ASCII letters compared without case."""
    data, offsets = flat_bytes(texts)
    return shingles(split_words(data, offsets, fold_case=True), n)
