"""Packing into training sequences.  All texts are made up for the test."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickstar.llm.packing import fill_windows, fullest_window, pack, token_pieces

TEXTS = [None, "", " \n", "don't  stop", "x" * 5000, "Über  die Straße 😀 " * 300, "a<|endoftext|>b", "one two  three\n" * 900, "same", "same"]


def test_windows_are_as_full_as_any_choice_of_pieces():
    pick = random.Random(3)
    for _ in range(200):
        lengths = [pick.randint(1, 30) for _ in range(pick.randint(1, 9))]
        sums = {max(lengths)}
        rest = sorted(lengths)[:-1]
        for length in rest:
            sums |= {s + length for s in sums}
        window = fullest_window(Counter(lengths), 32)
        assert sum(n * times for n, times in window.items()) == max(s for s in sums if s <= 32)
        assert not Counter(window) - Counter(lengths) and max(lengths) in window


def test_windows_hold_every_piece_once_whatever_the_counts():
    counts = {n: 10**9 // n for n in range(1, 1025)}
    held = Counter()
    for window, times in fill_windows(counts, 1024):
        assert sum(n * copies for n, copies in window.items()) <= 1024
        held.update({n: copies * times for n, copies in window.items()})
    assert held == counts


@pytest.fixture(scope="module")
def pieces(spark):
    return token_pieces(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")).cache()


def test_pieces_give_back_the_ids_of_every_text(pieces):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {}
    for row in pieces.orderBy("doc_id", "start").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == len(got.setdefault(row.doc_id, [])) and row.length == len(ids) <= 1024
        got[row.doc_id] += ids
    assert got == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}


def test_sequences_are_filled_without_gaps(spark, pieces):
    # One length holds most rows, and the rows bring own columns with the names of the result.
    rows = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, id % 1024 + 1, 400) AS length", "'own' AS sequence_id", "id AS number", "id AS size")
    for table, columns in ((pieces, pieces.columns), (rows, ["doc_id", "length", "number", "size"])):
        packed = pack(table)
        assert packed.columns == [*columns, "sequence_id", "offset"]
        assert Counter(packed.select("doc_id", "length").collect()) == Counter(table.select("doc_id", "length").collect())
        sequences = {}
        for row in packed.collect():
            sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        assert sorted(sequences) == list(range(len(sequences)))
        for places in sequences.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= 1024


def test_empty_tables_and_wrong_lengths(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_pieces(none).count() == pack(token_pieces(none)).count() == 0
    with pytest.raises(Exception, match="length outside"):
        pack(spark.range(1).selectExpr("cast(null AS int) AS length")).count()
