"""Quality rules: text statistics and the perplexity of a per-language word model.

The rules are those of ``judge_documents``; the model is in ``kneser_ney``.  A document is
rejected if its perplexity lies outside the band of its language: too high for
gibberish and stray symbols, too low for filler.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.grouping import cut, split_by_ids
from clickstar.llm.kneser_ney import measure_texts
from clickstar.llm.signature_tree import near_duplicate_groups
from clickstar.llm.words import Words, flat_bytes, ngrams, split_words, text_pieces

PIECE = 1 << 20  # bytes of text taken apart at a time
BLANKS = " \t\n\v\f\r"
BLANK = np.isin(np.arange(256), list(BLANKS.encode()))
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LANGUAGE = "CASE WHEN lang RLIKE '^[a-z]{2}$' THEN lang ELSE '' END"  # two-letter codes; others share a model
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["log_perplexity", "error"]


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def repeated_words(words: Words) -> np.ndarray:
    """For each text, its words inside three-word windows that it holds twice or more."""
    codes, at = ngrams(words, 3)
    first = np.searchsorted(at, words.first)
    inside = np.zeros(len(words.code) + 3, bool)
    for a, b in zip(first, first[1:]):
        order = np.argsort(codes[a:b])
        again = codes[a:b][order]
        again = again[1:] == again[:-1]
        for j in range(3):
            inside[at[a:b][order[1:][again]] + j] = True
            inside[at[a:b][order[:-1][again]] + j] = True
    return np.diff(np.concatenate([[0], np.cumsum(inside)])[words.first])


def count_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in (p for b in batches for p in text_pieces(b, "text", PIECE)):
        data, offsets = flat_bytes(piece.column("text"))
        words = split_words(data, offsets)
        sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        stats = [
            words.counts.astype(np.int64),
            sums(((data & 0xC0) != 0x80) & ~BLANK[data]),
            sums(SYMBOLS[data]),
            np.array([repeated_lines(t) for t in piece.column("text").to_pylist()], np.int64),
            repeated_words(words),
        ]
        columns = [piece.column("doc_id"), piece.column("id"), piece.column("lang"), *map(pa.array, stats)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "id", "lang", *STATS])


def judge_documents(docs: DataFrame, width: float = 3.0, errors: float = 2.0) -> DataFrame:
    """Apply the quality rules to every document.

    ``docs`` needs doc_id, text and lang.  Returns, per row, doc_id, lang (the
    model's language), the statistics in ``STATS``, log_perplexity (of
    its words) with its standard error, base_failed (under 50 words, or more
    than half of them in repeated three-word windows) and kept.

    The limits lie ``width`` times as far from a language's median as the quartile on
    that side, over all documents that pass the base rules.  A document is rejected if
    it lies outside by more than ``errors`` standard errors, so a short text is not
    judged by a few odd words.  Of each group of near-duplicates, one counts in the model and the limits, and
    all are judged.  Null and blank texts fail; a null or unknown language counts as ''.
    Rows that share an id have the perplexity of all their words together.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.expr(LANGUAGE).alias("lang"))
    docs = docs.withColumn("id", F.coalesce("doc_id", F.xxhash64("text")))
    groups = near_duplicate_groups(docs.select(F.col("id").alias("doc_id"), "text"))
    ids = cut(groups.groupBy(F.col("doc_id").alias("id")).agg(F.count(F.lit(1)).alias("rows"), F.expr("bool_or(doc_id = component_id)").alias("counts")))
    once = ids.where("counts").select("id")
    single, others = split_by_ids(docs, ids.where("rows > 1 or not counts").select("id"), "id")
    counted = cut(others.join(once, "id", "left_semi").dropDuplicates(["id"]).select(docs.columns))
    texts = [rows.withColumn("use", F.lit(use)) for rows, use in ((single, 3), (counted, 1), (others, 2))]
    measures = measure_texts(texts[0].unionByName(texts[1]).unionByName(texts[2]))
    schema = ", ".join(["doc_id bigint, id bigint, lang string", *(f"{s} bigint" for s in STATS)])
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    stats = docs.select("doc_id", "id", "text", "lang").mapInArrow(count_statistics, schema).withColumn("base_failed", failed)
    stats = cut(stats.join(measures, "id", "left"))

    quantile = lambda column, q: F.percentile_approx(column, q, 10000)
    limit = lambda column, q: quantile(column, 0.5) + width * (quantile(column, q) - quantile(column, 0.5))
    limits = limit("log_perplexity", 0.25).alias("_low"), limit("log_perplexity", 0.75).alias("_high")
    bands = stats.join(once, "id", "left_semi").dropDuplicates(["id"]).where(~F.col("base_failed")).groupBy("lang").agg(*limits)
    outside = F.expr(f"log_perplexity + {errors} * error < _low or log_perplexity - {errors} * error > _high")
    judged = stats.join(F.broadcast(bands), "lang", "left").withColumn("kept", ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False)))
    return judged.select("doc_id", "lang", *STATS, *MEASURES, "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` less those that the quality rules reject; rows without an id are judged by none and stay."""
    rejected = cut(judge_documents(docs).where("not kept").select("doc_id").distinct())
    kept, others = split_by_ids(docs, rejected, "doc_id")
    return kept.unionByName(others.join(rejected, "doc_id", "left_anti"))
