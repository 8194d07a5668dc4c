"""Fill-in-the-middle texts against plain slicing, and back.  All texts are made up for the test."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from clickstar.llm import infilling
from clickstar.llm.infilling import ChunkedText, Chunks, chunk_starts, infill, restored_text
from clickstar.llm.words import flat_bytes


def long_text(seed):
    pick = random.Random(seed)
    return "".join(pick.choices("abc é😀ß\n", k=30_000))


ODD = [None, "", "a", "é", "😀", "ends with <", "S> begins", "has <M> inside", "<S", "a" * 50_000]


def test_training_texts_and_the_texts_restored_from_them(spark):
    texts = [*ODD, *map(long_text, range(3)), *(f"short text {i} ßé" for i in range(300))]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, form string")
    result = infill(rows).withColumn("restored", restored_text(F.col("form"), F.col("output"))).collect()
    forms = [row.form for row in result]
    assert len(result) == len(texts) and min(map(forms.count, ("plain", "psm", "spm"))) > 10
    for row in result:
        text = texts[row.doc_id] or ""
        assert row.restored == text and row.n == len(text)
        if row.form == "plain":
            assert (row.output, row.prefix_chars, row.middle_chars) == (text, None, None)
            continue
        a, b = row.prefix_chars, row.prefix_chars + row.middle_chars
        parts = {"<P>": text[:a], "<M>": text[a:b], "<S>": text[b:]}
        order = ("<P>", "<S>", "<M>") if row.form == "psm" else ("<S>", "<P>", "<M>")
        assert row.output == "".join(mark + parts[mark] for mark in order)
    assert {row.form for row in result if "<M>" in (texts[row.doc_id] or "")} == {"plain"}


def test_chunks_count_characters_and_find_markers_across_boundaries(monkeypatch):
    monkeypatch.setattr(infilling, "LONGEST_CHUNK", 7)
    cache = Chunks()
    for text in ("ab😀é" * 50, "abcdef<M>" * 9, "abcde<M" * 9, "x" * 6 + "<P>"):
        whole = ChunkedText(text.encode(), [], cache)
        assert whole.characters == len(text) and whole.marked == ("<M>" in text or "<P>" in text)
        assert [whole.byte_of(i) for i in range(len(text) + 1)] == [len(text[:i].encode()) for i in range(len(text) + 1)]


def test_a_shared_passage_gives_shared_chunks():
    passage, cache = long_text(9).encode(), Chunks()
    for before in (b"", b"other words first "):
        data = before + passage
        ChunkedText(data, chunk_starts(flat_bytes(pa.array([data]))[0]).tolist(), cache)
    assert cache.size < 1.2 * len(passage)


def test_a_task_forgets_chunks_beyond_its_memory(monkeypatch):
    monkeypatch.setattr(infilling, "REMEMBERED", 100)
    cache = Chunks()
    assert [cache.summary(bytes([i]) * 60) for i in range(5)] == [(60, False)] * 5 and len(cache.known) == 1


def test_no_documents(spark):
    assert infill(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
