"""Fill-in-the-middle training texts: cut a text in three and move the middle to the end.

Cuts are drawn in characters, so the bytes of every text have to be counted.
Texts share licences, headers and whole passages.  A rolling hash therefore
cuts each text into *chunks* where its content says so; shared passages give
the same chunks wherever they lie.  A task keeps what it learned of a chunk: how
many characters begin in it, and whether it holds a marker.  It finds
a chunk again by its whole content, so different ones are never mixed up.
Adding up the chunks' counts leads to the chunk, and in it to the byte, where a
document is cut.  A marker that spans two chunks is found at their boundary.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.words import BASE, BYTE_CODES, flat_bytes, text_pieces

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
REACH = max(map(len, MARKS)) - 1  # bytes of a marker that can lie before a boundary
CHUNK_BITS, LONGEST_CHUNK = 10, 1 << 14  # chunks have about 1 KB
REMEMBERED = 64 << 20  # bytes of chunks that a task keeps
INSIDE_CHARACTER = bytes(range(0x80, 0xC0))  # UTF-8 bytes that begin no character


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Where chunks begin: at places that the hash of the 16 bytes before them picks out."""
    codes, size = BYTE_CODES[data], 1
    while size < 16 and len(codes) > size:
        codes = codes[:-size] * (BASE + np.uint64(2 * size)) + codes[size:]
        size *= 2
    picked = np.flatnonzero(codes >> np.uint64(64 - CHUNK_BITS) == 0) + size
    return picked[picked < len(data)]


class Chunks:
    """What a task knows of the chunks it has met: characters that begin in them, and whether they hold a marker."""

    def __init__(self):
        self.known: dict[bytes, tuple[int, bool]] = {}
        self.size = 0

    def summary(self, chunk: bytes) -> tuple[int, bool]:
        found = self.known.get(chunk)
        if found is None:
            found = len(chunk.translate(None, INSIDE_CHARACTER)), any(m.encode() in chunk for m in MARKS)
            self.size += len(chunk)
            if self.size > REMEMBERED:
                self.known, self.size = {}, len(chunk)
            self.known[chunk] = found
        return found


class ChunkedText:
    """A text as chunks with running character counts."""

    def __init__(self, text: bytes, starts: list[int], cache: Chunks):
        bounds = [0, *starts, len(text)]
        self.text = text
        self.bounds = [b for low, high in zip(bounds, bounds[1:]) for b in range(low, high, LONGEST_CHUNK)] + [len(text)]
        summaries = [cache.summary(text[a:b]) for a, b in zip(self.bounds, self.bounds[1:])]
        self.before = list(accumulate((n for n, _ in summaries), initial=0))
        self.marked = any(marked for _, marked in summaries) or any(
            m.encode() in text[max(b - REACH, 0) : b + REACH] for b in self.bounds[1:-1] for m in MARKS
        )

    @property
    def characters(self) -> int:
        return self.before[-1]

    def byte_of(self, character: int) -> int:
        """Where a character begins; the text's end for the one after the last."""
        if character == self.characters:
            return len(self.text)
        chunk = bisect_right(self.before, character) - 1
        low, high = self.bounds[chunk : chunk + 2]
        begins = (np.frombuffer(self.text, np.uint8, high - low, low) & 0xC0) != 0x80
        return low + int(np.flatnonzero(begins)[character - self.before[chunk]])


def rearrange(text: ChunkedText, form: str, cuts: tuple[int, int]) -> tuple:
    """Form, length of prefix and middle, and the training text."""
    if form == "plain" or text.marked or not text.text:
        return "plain", None, None, text.text
    low, high = sorted(cuts)
    a, b = text.byte_of(low), text.byte_of(high)
    prefix, middle, suffix = text.text[:a], text.text[a:b], text.text[b:]
    parts = {PREFIX: prefix, SUFFIX: suffix, MIDDLE: middle}
    order = (PREFIX, SUFFIX, MIDDLE) if form == "psm" else (SUFFIX, PREFIX, MIDDLE)
    return form, low, high - low, b"".join(mark.encode() + parts[mark] for mark in order)


def rearrange_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = Chunks()
    for piece in (p for b in batches for p in text_pieces(b, "text")):
        data, offsets = flat_bytes(piece.column("text"))
        starts = chunk_starts(data)
        first, last = np.searchsorted(starts, offsets[:-1], "right"), np.searchsorted(starts, offsets[1:])
        rows = []
        for i, (form, one, other) in enumerate(zip(*(piece.column(c).to_pylist() for c in ("form", "one", "other")))):
            text = ChunkedText(data[offsets[i] : offsets[i + 1]].tobytes(), (starts[first[i] : last[i]] - offsets[i]).tolist(), cache)
            n = text.characters
            rows.append((n, *rearrange(text, form, (one % (n + 1), other % (n + 1)))))
        n, form, prefix, middle, output = zip(*rows)
        columns = [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
        columns.append(pa.array(output, pa.binary()).cast(pa.string()))
        names = ["n", "form", "prefix_chars", "middle_chars", "output"]
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *columns], ["doc_id", *names])


def infill(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Turn ``percent`` of the texts into fill-in-the-middle form; of these, ``suffix_first`` percent put the suffix first.

    ``docs`` needs doc_id and text; other columns are left out.  Returns, per row,
    doc_id, n (characters), form, prefix_chars, middle_chars and output:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
    * ``plain``: the text, with null lengths

    All draws come from ``seed`` and the id alone, so rows with one id (null
    included) are cut at the same draws and reruns agree.  Empty texts and texts
    that hold a marker stay plain; a null text counts as empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    one, other, share, order = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    form = F.when(share % 100 >= percent, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), one.alias("one"), other.alias("other"), form.alias("form"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return rows.mapInArrow(rearrange_texts, schema)


def restored_text(form: Column, output: Column) -> Column:
    """The original text, from the form and the training text alone."""
    between = lambda mark, end: F.substring_index(F.substring_index(output, end, 1), mark, -1)
    middle = F.substring_index(output, MIDDLE, -1)
    psm = F.concat(between(PREFIX, SUFFIX), middle, F.substring_index(F.substring_index(output, MIDDLE, 1), SUFFIX, -1))
    spm = F.concat(F.substring_index(F.substring_index(output, MIDDLE, 1), PREFIX, -1), middle, between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
