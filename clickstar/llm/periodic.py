"""Periodic stretches of words: find every run of repetitions in a text and keep its first period only.

A run with period q is a stretch in which words q apart are identical and that
no neighbouring word extends.  Where words q apart match, the match grows along
the *diagonal* of lag q.  Each word adds to the diagonals of its earlier
occurrences, and a diagonal that ends long enough gives a run at once.

Frequent words have very many earlier occurrences, so diagonals are kept
sparse: a sweep compares a word together with the words that follow it, 1, 2, 4, 8 and
so on in all, and adds only to the diagonal of the latest earlier occurrence.
With a context of at least q words that is exactly q back anywhere inside a run,
since a shorter lag would be a smaller period.  So the sweep whose context is the
first power of two not below q finds the run, whole and once, and a text of n
words takes in the order of n log n steps, whatever it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickstar.llm.words import Words, flat_bytes, mix, split_words, text_pieces

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def ended_diagonals(at: np.ndarray, lag: np.ndarray, context: int) -> np.ndarray:
    """Start, length and period of each stretch of neighbouring words with one lag; ``at`` ascends."""
    begin = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1] + 1) | (lag[1:] != lag[:-1])])[: len(at)])
    matches = np.diff(np.append(begin, len(at))) + context - 1
    return np.stack([at[begin] - lag[begin], matches + lag[begin], lag[begin]])


def find_runs(words: Words, shortest: int, times: int) -> np.ndarray:
    """Start (among all words), length and smallest period of every run, ordered by start and period.

    A run has at least ``shortest`` words and ``times`` (3 or more) periods.
    """
    size, context = len(words.code), 1
    key = mix(words.code ^ mix(words.text_of_word().astype(np.uint64)))  # equal words of one text
    at, runs = np.arange(size), [np.empty((3, 0), np.int64)]
    while len(at):
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        place = at[order]
        lags = np.zeros(size, np.int64)
        lags[place[1:][same]] = np.diff(place)[same]
        found = np.flatnonzero(lags)
        start, length, period = found_runs = ended_diagonals(found, lags[found], context)
        runs.append(found_runs[:, (period <= context) & (2 * period > context) & (length >= np.maximum(shortest, times * period))])

        # Only contexts that recur can do so when twice as long.
        recurs = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        label = np.full(size + context, -1)
        label[place[recurs]] = np.cumsum(np.concatenate([[True], ~same]))[recurs]
        at = np.flatnonzero((label[:size] >= 0) & (label[context:] >= 0))
        key = label[at] * (size + 1) + label[at + context]
        context *= 2
    runs = np.concatenate(runs, axis=1)
    return runs[:, np.lexsort((runs[2], runs[0]))]


def collapse_texts(shortest: int, times: int):
    """A function for ``mapInArrow``: the runs of each text, and its words without their repetitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in text_pieces(b, "text")):
            data, offsets = flat_bytes(piece.column("text"))
            words = split_words(data, offsets)
            start, length, period = find_runs(words, shortest, times)
            text = np.searchsorted(words.first, start, side="right") - 1
            own = start - words.first[text]
            first = np.searchsorted(text, np.arange(piece.num_rows + 1))
            kept = []
            for i in range(piece.num_rows):
                spoken = data[offsets[i] : offsets[i + 1]].tobytes().split()  # at ASCII white space only
                if first[i] < first[i + 1]:
                    stays = np.ones(len(spoken) + 1, np.int64)
                    for j in range(first[i], first[i + 1]):
                        stays[own[j] + period[j] : own[j] + length[j]] = 0
                    spoken = [w for w, stay in zip(spoken, stays.tolist()) if stay]
                kept.append(b" ".join(spoken))
            runs = pa.StructArray.from_arrays([pa.array(own), pa.array(length), pa.array(period)], ["start", "length", "period"])
            columns = [
                piece.column("doc_id"),
                pa.array(words.counts.astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(first, pa.int32()), runs),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    return run


def collapse_runs(docs: DataFrame, shortest: int = 24, times: int = 3) -> DataFrame:
    """Find the periodic runs of every text and drop their repetitions.

    ``docs`` needs doc_id and text; other columns are left out.  Returns, per row,
    doc_id, n_words, runs (start as a word number from 0, length and smallest
    period, by start and period) and collapsed: the words that no run holds
    after its first period, joined by one space.  A run has at least
    ``shortest`` words and ``times`` periods, 3 or more.  Runs may overlap.
    Words are told apart by 64-bit fingerprints.  A null or blank text has no
    words, no runs and an empty collapsed text; repeated rows are treated alike.
    """
    if times < 3:
        raise ValueError("a run needs at least three periods")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words bigint, runs array<{RUN}>, collapsed string"
    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(collapse_texts(shortest, times), schema)
