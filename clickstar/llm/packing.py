"""Pack tokenised documents into training sequences of fixed length with almost no padding.

Long documents are cut into whole sequences and a rest.  How many pieces there
are of each length is all that packing needs to know: at most one number per
length, however large the corpus.  The driver fills one *window* after another
from these counts by minimum bin slack: the longest piece left goes in, and a
subset-sum over the bits of one integer finds the lengths that fill the rest
best.  The same window is then repeated as often as the counts allow.
Each piece finds its window from its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.grouping import cut
from clickstar.llm.positions import with_positions
from clickstar.llm.words import text_pieces

# How the vocabulary's tokenizer splits a text before merging bytes, and its name for the end of a text.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"


def fullest_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length make the fullest window that holds the longest piece left."""
    longest = max(counts)
    room = capacity - longest
    sums, steps = 1, []  # bit s of sums: the lengths so far can add up to s
    for length in sorted(counts, reverse=True):
        copies = min(counts[length] - (length == longest), room // length)
        if copies > 0:
            steps.append((length, sums))
            size = 1
            while copies:
                some = min(size, copies)
                sums |= sums << some * length
                copies, size = copies - some, 2 * size
            sums &= (1 << room + 1) - 1
        if sums >> room:
            break
    total, window = sums.bit_length() - 1, {longest: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            window[length] = window.get(length, 0) + 1
    return window


def fill_windows(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Windows that together hold all pieces, each with the number of its repetitions."""
    counts, windows = dict(counts), []
    while counts:
        window = fullest_window(counts, capacity)
        times = min(counts[length] // copies for length, copies in window.items())
        windows.append((window, times))
        for length, copies in window.items():
            counts[length] -= times * copies
            if not counts[length]:
                del counts[length]
    return windows


def places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go that are numbered in order of length.

    A row per stretch of numbers: its first number, the pieces of this length
    in a window, the first window, the offset in it, and the length.
    """
    number, first = {}, 0
    for length in sorted(counts):
        number[length], first = first, first + counts[length]
    rows, sequence = [], 0
    for window, times in fill_windows(counts, capacity):
        offset = 0
        for length, copies in window.items():
            rows.append((number[length], copies, sequence, offset, length))
            number[length] += times * copies
            offset += copies * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5).T


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a place: adds sequence_id and offset (both bigint, from 0 without gaps).

    ``pieces`` needs length, from 1 to ``capacity``; any other length, null
    included, is an error.  All other columns are kept, but for own ones
    named sequence_id and offset, which are replaced.  The pieces of a sequence
    are at most ``capacity`` long together.  Among pieces of one length the
    order is that of the stored rows.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    length = F.col("length").cast("bigint")
    checked = F.when(length.between(1, capacity), length).otherwise(F.raise_error(F.lit(f"length outside 1 to {capacity}")))
    rows = cut(pieces.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), checked.cast("bigint").alias("size")))
    rows = with_positions(rows.withColumn("at", F.monotonically_increasing_id()), [F.col("size"), F.col("at")], "number")
    counts = {r["size"]: r["count"] for r in rows.groupBy("size").count().collect()}
    first, copies, sequence, offset, size = places(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            at = np.searchsorted(first, number, side="right") - 1
            window, nth = np.divmod(number - first[at], copies[at])
            columns = [batch.column("row"), pa.array(sequence[at] + window), pa.array(offset[at] + nth * size[at])]
            yield pa.RecordBatch.from_arrays(columns, ["row", "sequence_id", "offset"])

    row_type = rows.schema["row"].dataType.simpleString()
    placed = rows.select("row", "number").mapInArrow(place, f"row {row_type}, sequence_id bigint, offset bigint")
    return placed.select("row.*", "sequence_id", "offset")


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024, end: int = 0) -> DataFrame:
    """Tokenise every text and cut it into pieces of at most ``capacity`` ids.

    ``docs`` needs doc_id and text; other columns are left out.  ``vocabulary`` is
    the path of a byte-level vocabulary for tiktoken, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names; only the
    driver reads it.  Every document ends with the id ``end``, so a null or empty
    text is one piece of one id.  Returns, per piece, doc_id, start (ids before it),
    length, ids (unsigned 32-bit, little-endian) and doc_tokens (all ids of the document).
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        lines = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        encoder = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        for piece in (p for b in batches for p in text_pieces(b, "text")):
            ids = [np.append(encoder.encode_to_numpy(t or "", allowed_special="all"), end) for t in piece.column("text").to_pylist()]
            counts = np.array([len(i) for i in ids])
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(ids)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(counts[row] - start, capacity)
            bounds = np.append(0, 4 * np.cumsum(length)).astype(np.int32)
            # The pieces follow one another, so all ids are one buffer and only the bounds differ.
            buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.concatenate(ids).astype("<u4"))]
            columns = [piece.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length)]
            columns += [pa.Array.from_buffers(pa.binary(), len(row), buffers), pa.array(counts[row])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, schema)
