"""Periodic runs of words against brute force.  All texts are made up for the test."""

import random
import re

import pytest

from clickstar.llm.periodic import collapse_runs

WORD = re.compile("[^\x20\x09-\x0d]+")


def runs_by_brute_force(words, shortest=24, times=3):
    found = {}
    for period in range(1, len(words) // times + 1):
        i = period
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - period]:
                j += 1
            length = j - i + period
            if j > i and length >= max(shortest, times * period):
                found.setdefault((i - period, length), period)  # the smallest period comes first
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_text(seed):
    pick = random.Random(seed)
    words = []
    for _ in range(pick.randint(1, 6)):
        block = pick.choices("aabbcdé"[: pick.randint(1, 7)], k=pick.randint(1, 12))
        if pick.random() < 0.4:
            block = block * pick.randint(1, 4) + [pick.choice("abz")]
        words += block * pick.randint(1, 6)
    return pick.choice([" ", "\n", " \t  "]).join(words)


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    odd = [None, "", " \n\t", "one", "a " * 23, "a " * 24, "a b c " * 8, "a b c " * 7 + "a b", "x " * 30 + "y " + "x " * 30, "a b " * 40]
    texts = [*odd, odd[6], *map(repetitive_text, range(400))]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    for row in collapse_runs(rows).collect():
        words = WORD.findall(texts[row.doc_id] or "")
        expected = runs_by_brute_force(words)
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), expected)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_a_very_long_repetitive_text_takes_no_quadratic_time(spark):
    text = "x " * 200_000 + "y " + "a b " * 100_000
    row = collapse_runs(spark.createDataFrame([(None, text)], "doc_id string, text string")).first()
    assert [tuple(r) for r in row.runs] == [(0, 200_000, 1), (200_001, 200_000, 2)] and row.collapsed == "x y a b"


def test_empty_tables_and_too_few_periods(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert collapse_runs(none).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(none, times=2)
