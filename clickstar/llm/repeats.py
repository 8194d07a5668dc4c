"""Remove passages that occur more than once anywhere in the corpus, by prefix-free parsing.

A byte goes if a ``LENGTH``-byte string that covers it also starts elsewhere.

* *Parse.*  A rolling hash triggers phrases: the trigger of a 200-byte window is
  its 64-byte gram with the smallest hash, and neighbouring windows with one
  trigger form a phrase.  Equal windows have equal triggers, wherever they lie.
* *Dictionary.*  Spark counts triggers, then the distinct phrases of those that
  recur.  A phrase that occurs twice is repeated as a whole.
* *Order.*  What is left are phrases that share a trigger but differ, at the
  edges of repeated passages.  Each distinct one is sent once, with its text, to
  its trigger's cell, where the windows of all are put in order and neighbours compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.grouping import cut, in_cells, whole_groups
from clickstar.llm.words import BASE, BYTE_CODES, flat_bytes, mix, text_pieces

LENGTH, GRAM = 200, 64
STEP = 1 << 20  # windows hashed at a time
CELL = 20_000  # distinct phrases compared in one cell
PLACE = np.uint64((1 << 22) - 1)
TEXT_KEY = ["text_id", "n_bytes"]


def rolling_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every 64-byte gram and every 200-byte window, built from those of half the size."""
    last, of_size, size = BYTE_CODES[data], {}, 1
    while size < 128:
        last = mix(last[:-size] * (BASE + np.uint64(2 * size)) + last[size:])
        size *= 2
        of_size[size] = last if size in (8, GRAM, 128) else None
    n = len(data) - LENGTH + 1
    return of_size[GRAM], mix(of_size[128][:n] * BASE + of_size[64][128 : 128 + n] * np.uint64(3) + of_size[8][192 : 192 + n])


def sections(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    """Hashes of several texts in bounded steps: grams, windows, and each window's text, place and validity.

    Windows that would cross into the next text are marked as not valid.
    """
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    for a in range(0, len(data) - LENGTH + 1, STEP):
        grams, windows = rolling_hashes(data[a : a + STEP + LENGTH - 1])
        of_text = text[a : a + len(windows)]
        place = np.arange(a, a + len(windows)) - offsets[of_text]
        yield grams, windows, of_text, place, text[a + LENGTH - 1 : a + LENGTH - 1 + len(windows)] == of_text


def find_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parse of every text: a row per phrase with hashes of its trigger and of its windows."""
    reach = LENGTH - GRAM + 1
    for piece in (p for b in batches for p in text_pieces(b, "text", STEP)):
        for grams, windows, text, place, valid in sections(*flat_bytes(piece.column("text"))):
            least, size = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64), 1
            while 2 * size <= reach:
                least, size = np.minimum(least[:-size], least[size:]), 2 * size
            at = np.minimum(least[: len(windows)], least[reach - size : reach - size + len(windows)]) & PLACE
            begin = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (valid[1:] != valid[:-1])]))
            length = np.diff(np.append(begin, len(windows)))
            phrase = mix(np.add.reduceat(windows, begin) + length.astype(np.uint64))
            good = valid[begin]
            begin = begin[good]
            keys = piece.select(TEXT_KEY).take(pa.array(text[begin]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(grams[at[begin].astype(np.int64)].view(np.int64)),
                    pa.array(phrase[good].view(np.int64)),
                    *keys.columns,
                    pa.array(place[begin].astype(np.int32)),
                    pa.array(length[good].astype(np.int32)),
                ],
                ["trigger", "phrase", *TEXT_KEY, "start", "length"],
            )


def compare_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Order the windows of each cell's phrases; spans of those equal to a neighbour."""
    for table in whole_groups(batches, "cell"):
        table = table.combine_chunks()
        rows = table.to_batches()[0]
        data, offsets = flat_bytes(rows.column("body"))
        cell = mix(rows.column("cell").to_numpy().view(np.uint64))
        found = [(windows[valid] ^ cell[text[valid]], text[valid], place[valid]) for _, windows, text, place, valid in sections(data, offsets)]
        code, text, place = (np.concatenate(part) for part in zip(*found))
        order = np.argsort(code)
        same = np.flatnonzero(code[order[1:]] == code[order[:-1]])
        again = np.zeros(len(code) + 1, bool)
        again[order[same]] = again[order[same + 1]] = True
        again = np.flatnonzero(again)
        if len(again):
            gap = np.flatnonzero((np.diff(again) > 1) | (text[again[1:]] != text[again[:-1]]))
            first, last = again[np.concatenate([[0], gap + 1])], again[np.append(gap, len(again) - 1)]
            start = rows.column("start").to_numpy()[text[first]]
            keys = rows.select(TEXT_KEY).take(pa.array(text[first])).columns
            spans = [pa.array((start + place[x] + y).astype(np.int32)) for x, y in ((first, 0), (last, LENGTH))]
            yield pa.RecordBatch.from_arrays([*keys, *spans], [*TEXT_KEY, "start", "end"])


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and join the bytes outside them."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.list_(pa.int32()))), ("kept", pa.binary())])
    for piece in (p for b in batches for p in text_pieces(b, "text")):
        merged, kept = [], []
        for text, spans in zip(piece.column("text").cast(pa.binary()).to_pylist(), piece.column("spans").to_pylist()):
            runs: list[list[int]] = []
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                if runs and span[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span[1])
                else:
                    runs.append(list(span))
            edges = [0, *(x for run in runs for x in run), len(text)]
            merged.append(runs)
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), piece.column("n_bytes"), pa.array(merged, schema.field("removed").type), pa.array(kept, pa.binary())], schema=schema
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every passage out of ``docs`` (doc_id, text) that 200-byte strings found elsewhere cover.

    Texts are judged as given, in UTF-8 bytes; a repeated string loses all its
    copies, within one text too.  Returns, for each row, doc_id, n_bytes,
    removed (the [start, end) of each maximal run) and kept (the remaining
    bytes; a cut may split a character).  Null counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_id"), F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text")
    )
    schema = "trigger bigint, phrase bigint, text_id bigint, n_bytes bigint, start int, length int"
    parse = texts.where(f"n_bytes >= {LENGTH}").select(*TEXT_KEY, "text").mapInArrow(find_phrases, schema)
    recurring = cut(parse.groupBy("trigger").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("trigger"))
    found = cut(parse.join(recurring, "trigger"))
    one = F.min(F.struct(*TEXT_KEY, "start", "length")).alias("one")
    dictionary = found.groupBy("trigger", "phrase").agg(F.count(F.lit(1)).alias("times"), one)
    end = (F.col("start") + F.col("length") + LENGTH - 1).alias("end")
    whole = found.join(dictionary.where("times > 1").select("trigger", "phrase"), ["trigger", "phrase"]).select(*TEXT_KEY, "start", end)

    cells = in_cells(dictionary.select("trigger", "phrase", "one"), "trigger", "phrase", CELL).select("cell", "one.*")
    body = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("length") + LENGTH - 1)
    # doc_id is carried so that this join and the last one share one exchange of the texts
    phrases = cells.join(texts, TEXT_KEY).select("cell", "doc_id", *TEXT_KEY, "start", body.alias("body"))
    edges = phrases.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare_phrases, "text_id bigint, n_bytes bigint, start int, end int")

    spans = whole.unionByName(edges).groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, TEXT_KEY, "left").select("doc_id", "n_bytes", "text", "spans").mapInArrow(
        cut_spans, "doc_id bigint, n_bytes bigint, removed array<array<int>>, kept binary"
    )
