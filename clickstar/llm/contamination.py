"""Find benchmark items inside documents, however long the documents are.

Similarity of whole texts says little when a 40-word item sits in a
20,000-word document, so the search is for containment.  An item's signature
is its k smallest shingle hashes; items are partitioned by size, and k is one
more than an item of that size class may lack.  A document that contains enough
of an item therefore holds part of its signature, and no leak can be missed.
Documents that do are verified by the exact overlap of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.grouping import cut
from clickstar.llm.words import mix, text_pieces, text_shingles

FILTER_BITS = 24  # the filter of item shingles takes 2 MB, whatever the number of items


def item_shingles(words: int, percent: int):
    """A function for ``mapInArrow``: one row per item shingle; ``signed`` marks its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in text_pieces(b, "text")):
            codes, first = text_shingles(piece.column("text"), words)
            sets = [np.unique(codes[a:b]) for a, b in zip(first, first[1:])]
            sizes = np.array([len(s) for s in sets], np.int64)
            signed = [np.zeros(0, bool)]
            for s in (s for s in sets if len(s)):
                largest = (1 << len(s).bit_length()) - 1  # of the size class
                lacking = largest - -(-percent * largest // 100)
                signed.append(np.argsort(np.argsort(mix(s))) <= lacking)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(piece.column("item_id").to_numpy(zero_copy_only=False), sizes), pa.int64()),
                    pa.array(np.repeat(sizes, sizes)),
                    pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)),
                    pa.array(np.concatenate(signed)),
                ],
                ["item_id", "item_shingles", "code", "signed"],
            )

    return run


def shared_shingles(filter_bits, words: int):
    """A function for ``mapInArrow``: documents with the shingles that pass the filter; others are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = filter_bits.value
        for piece in (p for b in batches for p in text_pieces(b, "text")):
            codes, first = text_shingles(piece.column("text"), words)
            slot = codes >> np.uint64(64 - FILTER_BITS)
            at = np.flatnonzero(passes[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
            bounds = np.searchsorted(at, first)
            found = np.flatnonzero(np.diff(bounds))
            hits = [np.unique(codes[at[bounds[i] : bounds[i + 1]]]).view(np.int64) for i in found]
            ids = piece.column("doc_id").take(pa.array(found))
            yield pa.RecordBatch.from_arrays([ids, pa.array(hits, pa.list_(pa.int64()))], ["doc_id", "hits"])

    return run


def filter_of(items: DataFrame) -> np.ndarray:
    """A bit for every hash prefix that occurs among the items' shingles (at most 2**18 words of 64)."""
    slot = F.shiftrightunsigned("code", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(code, {64 - FILTER_BITS}) & 63 as int))")
    rows = items.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return words.view(np.uint64)


def find_contained_items(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Items of which a document contains at least ``percent`` % of the ``words``-word shingles.

    ``docs`` needs doc_id and text, ``items`` item_id and text; letters A-Z
    match without case.  Returns doc_id, item_id, shared_shingles and
    item_shingles, one row per pair found.  Null and blank texts match
    nothing, and an item shorter than ``words`` words only a document of just
    the same words.  Rows without an id are left out; rows that share an id
    give one row per pair, with the largest overlap.
    """
    items = items.where("item_id is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    shingles = cut(items.mapInArrow(item_shingles(words, percent), "item_id bigint, item_shingles bigint, code bigint, signed boolean"))
    bits = docs.sparkSession.sparkContext.broadcast(filter_of(shingles))
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hits = cut(docs.mapInArrow(shared_shingles(bits, words), "doc_id bigint, hits array<bigint>"))
    signatures = shingles.where("signed").select("item_id", "code").distinct()
    candidates = hits.select("doc_id", F.explode("hits").alias("code")).join(signatures, "code").select("doc_id", "item_id").distinct()
    sets = shingles.groupBy("item_id", "item_shingles").agg(F.collect_set("code").alias("codes"))
    shared = F.size(F.array_intersect("hits", "codes")).cast("bigint")
    return (
        candidates.join(sets, "item_id")
        .join(hits, "doc_id")
        .select("doc_id", "item_id", shared.alias("shared_shingles"), "item_shingles")
        .where(F.col("shared_shingles") * 100 >= F.col("item_shingles") * percent)
        .groupBy("doc_id", "item_id")
        .agg(F.max("shared_shingles").alias("shared_shingles"), F.max("item_shingles").alias("item_shingles"))
    )


def without_leaks(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` less those that contain a benchmark item."""
    leaks = find_contained_items(docs, items, words, percent).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")
