"""Score texts by how likely their word sequences are, with stupid back-off.

All words and word pairs of the corpus count.  A pair scores ``count(a b) /
count(a)`` if it was seen often enough, else 0.4 times the share of ``b``; a
document's score is the sum over its pairs.

* The 1,023 most frequent words would be hot keys.  Pairs of two of them are
  counted beforehand (about a million counts at most) and scored where the text is.
* All other pairs are shuffled once, by pair, or by second word where that is
  rare.  So a rare word's pairs meet, and add up to its count.  Then the pairs that
  lack the count of a rare first word are sent to where that word was counted.
* Counts of words that hold a 65,536th of the corpus or more, so at most 65,536
  of them, are broadcast.

Pairs travel in buckets, hundreds to a row, as columns of bytes that compress well:
as rows of their own they would take several times the size of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.grouping import cut, group_bounds, whole_groups
from clickstar.llm.words import PIECE, Words, flat_bytes, mix, split_words, text_pieces

FREQUENT = 1 << 16
HOT = 1 << 10
START = 0  # stands before a text's first word; frequent words follow from 1, the most frequent first
BACKOFF = 0.4
BUCKETS = 1 << 12  # of words and pairs
SHARDS = 1 << 8  # of documents, numbered after the buckets
HELD = 1 << 20  # pairs packed at a time
NO_ID = -(1 << 63)  # stands for a null doc_id
COLUMNS = ["a", "b", "doc", "times", "score", "square"]
PACKED = "bucket int, " + ", ".join(f"{c} binary" for c in COLUMNS)


def fingerprints(words: Words) -> np.ndarray:
    """40-bit fingerprints as negative numbers: among a billion different words one in a thousand shares its own."""
    return ~(words.code >> np.uint64(24)).astype(np.int64)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the distinct words of each piece of a partition."""
    for piece in (p for b in batches for p in text_pieces(b, "text", PIECE)):
        word, times = np.unique(fingerprints(split_words(*flat_bytes(piece.column("text")))), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(times)], ["word", "n"])


@dataclass
class FrequentWords:
    """Counts of the frequent words by number, and how to find a word's number."""

    known: np.ndarray  # sorted fingerprints
    number: np.ndarray  # of each
    counts: np.ndarray  # by number; that of START is the number of texts
    total: int  # words in the corpus

    def pairs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and second word of every pair, by number or fingerprint, and whether both are hot."""
        b = fingerprints(words)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, b), len(self.known) - 1)
            b = np.where(self.known[at] == b, self.number[at], b)
        a = np.concatenate([[START], b[:-1]])[: len(b)]
        a[words.first[:-1][words.counts > 0]] = START
        return a, b, (a >= 0) & (a < HOT) & (b >= 0) & (b < HOT)


def count_hot_pairs(frequent):
    """A function for ``mapInArrow``: how often each pair of two hot words occurs in a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(HOT * HOT, np.int64)
        for piece in (p for b in batches for p in text_pieces(b, "text", PIECE)):
            a, b, hot = frequent.value.pairs(split_words(*flat_bytes(piece.column("text"))))
            counts += np.bincount(a[hot] * HOT + b[hot], minlength=HOT * HOT)
        pair = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(counts[pair])], ["pair", "n"])

    return run


def pack(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket: its values of every column, all first bytes first, then all second ones and so on."""
    rare = sum((columns[c] < 0) * np.int64(i) for i, c in enumerate("ab", 1) if c in columns)  # alike values side by side
    order = np.argsort((bucket * 4 + rare).astype(np.uint16), kind="stable")
    bounds = group_bounds(bucket[order]) if len(order) else np.zeros(1, np.int64)
    rows = [pa.array(bucket[order[bounds[:-1]]], pa.int32())]
    for name in COLUMNS:
        data = columns[name][order].view(np.uint8).reshape(-1, 8) if name in columns else np.empty((0, 8), np.uint8)
        rows.append(pa.array([data[i:j].T.tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary()))
    return pa.RecordBatch.from_arrays(rows, ["bucket", *COLUMNS])


def unpack(rows: pa.Table, name: str) -> np.ndarray:
    """All values of a packed column, row after row."""
    parts = [np.frombuffer(x, np.uint8).reshape(8, -1).T for x in rows[name].to_pylist()]
    return np.concatenate(parts).reshape(-1).view(np.float64 if name in ("score", "square") else np.int64)


def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, pa.Table]]]:
    """Whole buckets of a partition sorted by bucket, some at a time."""
    for table in whole_groups(batches, "bucket"):
        bucket = table["bucket"].to_numpy()
        bounds = group_bounds(bucket)
        yield [(bucket[i], table.slice(i, j - i)) for i, j in zip(bounds, bounds[1:])]


def bucket_of_word(word: np.ndarray) -> np.ndarray:
    """The bucket of a rare word: the first 12 bits of its fingerprint."""
    return ~word >> 28


def bucket_of_pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """That of a rare second word; pairs with a frequent one are spread by their first word as well."""
    both = mix(a.astype(np.uint64) * np.uint64(FREQUENT + 1) + b.astype(np.uint64))
    return np.where(b < 0, bucket_of_word(b), (both >> np.uint64(52)).astype(np.int64))


def sum_by_document(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, each once, with their sums of words and scores."""
    doc, times, score = map(np.concatenate, zip(*parts))
    doc, of = np.unique(doc, return_inverse=True)
    return doc, np.bincount(of, times, len(doc)).astype(np.int64), np.bincount(of, score, len(doc))


def pack_sums(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    doc, times, score = sum_by_document(parts)
    shard = (mix(doc.astype(np.uint64)) % np.uint64(SHARDS)).astype(np.int64)
    return pack(BUCKETS + shard, doc=doc, times=times, score=score)


def pairs_of_texts(frequent, hot_pairs, least: int):
    """A function for ``mapInArrow``: the distinct pairs of each text and how often it has them, packed.

    Pairs of two hot words are scored here, and come as sums of their documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, held = frequent.value, []
        for piece in (p for b in batches for p in text_pieces(b, "text", PIECE)):
            words, n = split_words(*flat_bytes(piece.column("text"))), piece.num_rows
            text, (a, b, hot), doc = words.text_of_word(), model.pairs(words), piece.column("doc_id").to_numpy()
            seen = hot_pairs.value[a[hot] * HOT + b[hot]]
            score = np.log(np.where(seen >= least, seen / model.counts[a[hot]], BACKOFF * model.counts[b[hot]] / model.total))
            yield pack_sums([(doc, words.counts, np.bincount(text[hot], score, minlength=n))])

            text, a, b = text[~hot], a[~hot], b[~hot]
            order = np.lexsort((a, b, text))
            new = np.ones(len(order) + 1, bool)
            new[1:-1] = np.any([np.diff(x[order]) != 0 for x in (text, a, b)], axis=0)
            one = order[new[:-1]]
            held.append((a[one], b[one], doc[text[one]], np.diff(np.flatnonzero(new))))
            if sum(len(x[0]) for x in held) >= HELD:
                yield pack_pairs(held)
                held = []
        if held:
            yield pack_pairs(held)

    return run


def pack_pairs(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    a, b, doc, times = map(np.concatenate, zip(*held))
    return pack(bucket_of_pair(a, b), a=a, b=b, doc=doc, times=times)


def score_pairs(frequent, least: int):
    """A function for ``mapInArrow``: sums of documents over whole buckets of pairs.

    Pairs that lack the count of a rare first word go on to that word's bucket, and
    so do the counts of the rare words, with no document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = frequent.value
        for group in buckets(batches):
            sums, lacking, counts = [], [], []
            for bucket, rows in group:
                doc, times = unpack(rows, "doc"), unpack(rows, "times")
                if bucket >= BUCKETS:
                    sums.append((doc, times, unpack(rows, "score")))
                    continue
                a, b = unpack(rows, "a"), unpack(rows, "b")
                order = np.lexsort((a, b))
                a, b, doc, times = a[order], b[order], doc[order], times[order]
                word = group_bounds(b)
                pair = np.union1d(word, group_bounds(a))
                seen = np.repeat(np.add.reduceat(times, pair[:-1]), np.diff(pair))
                n_b = np.add.reduceat(times, word[:-1])
                often_b = np.where(b < 0, np.repeat(n_b, np.diff(word)), model.counts[np.maximum(b, 0)])
                often_a = np.where(a < 0, 1, model.counts[np.maximum(a, 0)])
                score = times * np.log(np.where(seen >= least, seen / often_a, BACKOFF * often_b / model.total))
                sums.append((doc, np.zeros(len(doc), np.int64), score))
                lacks, b = (seen >= least) & (a < 0), b[word[:-1]]
                lacking.append((a[lacks], doc[lacks], times[lacks]))
                counts.append((b[b < 0], n_b[b < 0]))
            yield pack_sums(sums)
            if counts:
                b, n_b = map(np.concatenate, zip(*counts))
                yield pack(bucket_of_word(b), b=b, times=n_b)
                a, doc, times = map(np.concatenate, zip(*lacking))
                order = np.argsort(doc)
                yield pack(bucket_of_word(a[order]), a=a[order], doc=doc[order], times=times[order])

    return run


def add_first_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of documents, with the counts of rare first words taken into account."""
    for group in buckets(batches):
        sums = []
        for bucket, rows in group:
            if bucket >= BUCKETS:
                sums.append((unpack(rows, "doc"), unpack(rows, "times"), unpack(rows, "score")))
                continue
            counted = pc.equal(pc.binary_length(rows["a"]), 0)
            counts, rows = rows.filter(counted), rows.filter(pc.invert(counted))
            if rows.num_rows:
                word, n = unpack(counts, "b"), unpack(counts, "times")
                order, a = np.argsort(word), unpack(rows, "a")
                n = n[order][np.searchsorted(word[order], a)]
                sums.append((unpack(rows, "doc"), np.zeros(len(a), np.int64), -unpack(rows, "times") * np.log(n)))
        if sums:
            yield pack_sums(sums)


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of whole shards."""
    for group in buckets(batches):
        sums = sum_by_document([tuple(unpack(rows, c) for c in ("doc", "times", "score")) for _, rows in group])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in sums], ["doc_id", "n_words", "log_score"])


def score_likelihood(docs: DataFrame, least: int = 2, frequent: int = FREQUENT) -> DataFrame:
    """Score every document by a model of the whole corpus.

    ``docs`` needs doc_id and text.  Pairs seen fewer than ``least`` times in
    the corpus back off.  ``frequent`` bounds the broadcast counts and changes no
    score.  Returns one row per doc_id: n_words, log_score (the sum over its
    words) and mean_score (per word, null without words).  Rows that share an
    id, or have none, are scored together; -2**63 counts as none.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spark = docs.sparkSession
    words = cut(docs.select("text").mapInArrow(count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    texts, total = docs.count(), words.agg(F.sum("n")).first()[0] or 1
    table = words.where(F.col("n") * frequent >= total).sort(F.desc("n"), "word").toArrow()
    word, counts = table["word"].to_numpy(), np.concatenate([[max(1, texts)], table["n"].to_numpy()]).astype(np.int64)
    order = np.argsort(word)
    model = spark.sparkContext.broadcast(FrequentWords(word[order], order + 1, counts, total))

    table = docs.select("text").mapInArrow(count_hot_pairs(model), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    hot_pairs = np.zeros(HOT * HOT, np.int64)
    hot_pairs[table["pair"].to_numpy()] = table["n"].to_numpy()
    pairs = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    pairs = pairs.mapInArrow(pairs_of_texts(model, spark.sparkContext.broadcast(hot_pairs), least), PACKED)
    dealt = lambda rows: rows.repartition("bucket").sortWithinPartitions("bucket")
    scored = dealt(dealt(pairs).mapInArrow(score_pairs(model, least), PACKED)).mapInArrow(add_first_words, PACKED)
    summed = dealt(scored).mapInArrow(add_up, "doc_id bigint, n_words bigint, log_score double")
    summed = summed.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
    return summed.withColumn("mean_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
