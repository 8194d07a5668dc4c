"""Text quality by a factorisation machine.

Inputs are hashed words, structure statistics and the stored length, each a
feature with a weight and a short vector; the vectors' products model pairs of
features.  All pairs are summed in linear time, because
``sum_{i<j} <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.words import SPACE, Words, flat_bytes, split_words, text_pieces

WORD_SLOTS, BINS = 1 << 14, 16
RANK, EPOCHS, BATCH, RATE, DECAY = 8, 12, 128, 0.05, 1e-5
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
CAPITALS = np.isin(np.arange(256), range(65, 91))
DIGITS = np.isin(np.arange(256), range(48, 58))
STATISTICS = 10
SLOTS = WORD_SLOTS + STATISTICS * BINS


def statistics(data: np.ndarray, offsets: np.ndarray, words: Words, n_chars: np.ndarray) -> np.ndarray:
    """Ten figures from 0 to 1 for each text, the last from the stored length."""
    sums = lambda flags, at=offsets: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
    count, size = np.maximum(words.counts, 1), np.maximum(np.diff(offsets), 1)
    text, code = words.text_of_word(), words.code
    again = np.zeros(len(code), bool)
    again[1:] = (code[1:] == code[:-1]) & (text[1:] == text[:-1])
    distinct = np.array([len(np.unique(code[a:b])) for a, b in zip(words.first, words.first[1:])])
    last = data[words.end - 1] if len(code) else np.zeros(0, np.uint8)
    return np.stack(
        [
            np.log1p(words.counts) / 12,
            sums(words.end - words.start, words.first) / count / 20,
            sums(~LETTERS[data] & ~SPACE[data]) / size * 2,
            sums(CAPITALS[data]) / size,
            sums(DIGITS[data]) / size * 4,
            sums(data == 10) / count * 4,
            sums(~LETTERS[last], words.first) / count,
            sums(again, words.first) / count,
            distinct / count,
            np.log1p(np.maximum(n_chars, 0)) / 16,
        ],
        axis=1,
    )


def features(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature slots and values of several texts, and where each text's begin (plus the end)."""
    data, offsets = flat_bytes(piece.column("text"))
    words = split_words(data, offsets, fold_case=True)
    slot = words.text_of_word() * WORD_SLOTS + (words.code % np.uint64(WORD_SLOTS)).astype(np.int64)
    slot, times = np.unique(slot, return_counts=True)
    text, slot = slot // WORD_SLOTS, slot % WORD_SLOTS
    norm = np.sqrt(np.bincount(text, times * times, minlength=piece.num_rows))
    chars = piece.column("n_chars").fill_null(0).to_numpy(zero_copy_only=False)
    bins = np.clip(statistics(data, offsets, words, chars) * BINS, 0, BINS - 1).astype(np.int64)
    stat = WORD_SLOTS + np.arange(STATISTICS) * BINS + bins
    text = np.concatenate([text, np.repeat(np.arange(piece.num_rows), STATISTICS)])
    order = np.argsort(text, kind="stable")
    value = np.concatenate([times / norm[text[: len(times)]], np.full(stat.size, 0.5)])
    return np.concatenate([slot, stat.ravel()])[order], value[order].astype(np.float32), np.searchsorted(text[order], np.arange(piece.num_rows + 1))


class FactorisationMachine:
    """A logistic model of weighted features and low-rank pairs of them."""

    def __init__(self, seed: int = 0):
        self.bias = 0.0
        self.table = np.random.default_rng(seed).normal(0, 0.02, (SLOTS, RANK + 1)).astype(np.float32)
        self.table[:, 0] = 0  # single weights; the other columns are the vectors

    def forward(self, slot: np.ndarray, value: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each text (none is without features), with the parts that the gradient needs."""
        parts = self.table[slot] * value[:, None]
        sums = np.add.reduceat(parts, first[:-1])
        squares = np.add.reduceat(parts[:, 1:] ** 2, first[:-1]).sum(axis=1)
        return self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, sums, parts

    def score(self, slot: np.ndarray, value: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.forward(slot, value, first)[0].astype(np.float64), -30, 30)))

    def fit(self, slots: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> None:
        """Minimise the log loss by AdaGrad over shuffled batches."""
        random, past, past_bias = np.random.default_rng(seed), np.full_like(self.table, 1e-6), 1e-6
        for _ in range(EPOCHS):
            for batch in np.array_split(random.permutation(len(labels)), -(-len(labels) // BATCH)):
                slot, value = np.concatenate([slots[i] for i in batch]), np.concatenate([values[i] for i in batch])
                lengths = [len(slots[i]) for i in batch]
                first = np.concatenate([[0], np.cumsum(lengths)])
                odds, sums, parts = self.forward(slot, value, first)
                error = ((1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[batch]) / len(batch)).astype(np.float32)
                slope = np.repeat(sums, lengths, axis=0) - parts
                slope[:, 0] = 1
                slope *= (np.repeat(error, lengths) * value)[:, None]
                used, at = np.unique(slot, return_inverse=True)
                step = np.stack([np.bincount(at, slope[:, k]) for k in range(RANK + 1)], axis=1) + DECAY * self.table[used]
                past[used] += step**2
                self.table[used] -= RATE * step / np.sqrt(past[used])
                past_bias += float(error.sum()) ** 2
                self.bias -= RATE * float(error.sum()) / past_bias**0.5


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of labelled texts, for training."""
    for piece in (p for b in batches for p in text_pieces(b, "text")):
        slot, value, first = features(piece)
        lists = [pa.ListArray.from_arrays(first.astype(np.int32), pa.array(x)) for x in (slot.astype(np.int32), value)]
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("label"), *lists], ["doc_id", "label", "slots", "values"])


def score_texts(model):
    """A function for ``mapInArrow``: the score of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in text_pieces(b, "text")):
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(model.value.score(*features(piece)))], ["doc_id", "score"])

    return run


def train(docs: DataFrame, labels: DataFrame, most: int = 8000, seed: int = 0) -> FactorisationMachine:
    """Fit a model on about ``most`` labelled documents, chosen by a seeded hash of their id.

    ``labels`` has doc_id and label (0 or 1).  Without labelled documents the model scores everything alike.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)").dropDuplicates(["doc_id"])
    share = min(1.0, most / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint")), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = docs.where(chosen).join(labels.where(chosen), "doc_id").select("doc_id", "label", "text", "n_chars")
    rows = sample.mapInArrow(extract, "doc_id bigint, label int, slots array<int>, values array<float>").toArrow().sort_by("doc_id")
    model = FactorisationMachine(seed)
    if len(rows):
        lists = [[np.asarray(x.values) for x in rows[c]] for c in ("slots", "values")]
        model.fit(*lists, rows["label"].to_numpy(), seed)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, most: int = 8000, threshold: float = 0.3) -> DataFrame:
    """Score every text: doc_id, score (0 to 1, higher for label 1) and predicted (1 from ``threshold``).

    ``docs`` needs doc_id, text and n_chars; ids and labels are used for
    training only.  Null and blank texts get a score too, from their
    statistics; a null length counts as 0.
    """
    columns = {"doc_id": "bigint", "text": "string", "n_chars": "bigint"}
    docs = docs.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])
    labels = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("label").cast("int").alias("label"))
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, most))
    scored = docs.mapInArrow(score_texts(model), "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
