"""The corpus operators on small, odd tables against plain Python.  All texts are made up for the test."""

import math
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from clickstar.llm.backoff import FrequentWords, pairs_of_texts, score_likelihood
from clickstar.llm.contamination import find_contained_items
from clickstar.llm.factorisation import score_quality
from clickstar.llm.grouping import split_by_ids
from clickstar.llm.kneser_ney import Model, count_pairs, measure_texts
from clickstar.llm.mixing import mix_sources, repeat_documents
from clickstar.llm.perplexity import judge_documents
from clickstar.llm.preferences import format_preferences
from clickstar.llm.repeats import remove_repeats
from clickstar.llm.revisits import canonical_url, resolve_revisits
from clickstar.llm.sharding import assign_shards, shard_documents
from clickstar.llm.signature_tree import link_sketches, near_duplicate_groups, one_of_each_group

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, size string"


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeéß", k=pick.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = sentence(1, 120)
    near = " ".join(["changed", *base.split()[1:]])
    passage = sentence(2, 60)
    odd = [None, "", " \n\t", "one", "one", "two words", "a b c d e", "A B c d e", "ab" * 300, "x " * 400]
    long = " ".join(sentence(100 + i, 50) for i in range(60))
    made = [base, base, near, passage + " " + sentence(3, 80), sentence(4, 70) + "\n" + passage, long]
    return [*odd, *made, *(sentence(10 + i, 60) for i in range(12))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "de", None, "??")[i % 4], ("b", "a", None)[i % 3], i or None, "s", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs, texts, none):
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(label)
    assert near_duplicate_groups(none).count() == 0


def test_sketches_that_agree_in_28_places_are_neighbours():
    sketches = [bytes(64), bytes(28) + b"x" * 36, b"y" * 37 + bytes(27)]
    cell = pa.RecordBatch.from_pydict({"cell": [1, 1, 1], "id": [5, 6, 7], "sketch": sketches})
    assert [b.to_pylist() for b in link_sketches(iter([cell]))] == [[{"a": 5, "b": 6}]]


def test_repeated_passages_equal_brute_force(docs, texts, none):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    for row in remove_repeats(docs).collect():
        b, gone = raw[row.doc_id], set()
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        assert bytes(row.kept) == bytes(x for i, x in enumerate(b) if i not in gone)
        assert sum(end - start for start, end in row.removed) == len(gone)
    assert remove_repeats(none).count() == 0


def test_benchmark_items_are_found_in_long_texts(spark, docs, texts, none):
    long = texts[15].split()
    items = [(0, " ".join(long[2000:2030])), (1, sentence(999, 30)), (2, None), (3, "one"), (4, " ".join(long[5:25]) + " and other words that follow")]
    items = spark.createDataFrame(items, "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in find_contained_items(docs, items).collect()}
    expected = {
        (d, i.item_id)
        for d, t in enumerate(texts)
        for i in items.collect()
        if shingles(i.text) and 100 * len(shingles(i.text) & shingles(t)) >= 75 * len(shingles(i.text))
    }
    assert got == expected and (15, 0) in got
    assert find_contained_items(none, items).count() == 0
    assert find_contained_items(docs, items.where("false")).count() == 0


def test_quality_statistics(docs, texts, none):
    rows = {r.doc_id: r for r in judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        row = rows[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside)
        )
        assert row.base_failed == (len(words) < 50 or 2 * len(inside) > len(words)) and not (row.base_failed and row.kept)
    assert judge_documents(none).count() == 0


def test_copies_of_a_clean_text_reject_no_document(spark):
    # Made-up prose: 400 different texts, 40 of them German, and one German text 200 times over, half with a word added.
    pick = random.Random(5)
    words = [sentence(1000 + i, 1) for i in range(400)]
    prose = lambda: " ".join(pick.choices(words, [1 / (i + 1) for i in range(400)], k=120))
    rows = [(i, prose(), "de" if i < 40 else "en") for i in range(400)]
    copied = prose()
    rows += [(i, copied if i % 2 else f"{copied} {words[i % 400]}", "de") for i in range(400, 600)]
    rows = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert [r.doc_id for r in judge_documents(rows).where("not kept and not base_failed").collect()] == []


def brute_force_chances(texts):
    """Interpolated modified Kneser-Ney chances of a word after another, by the textbook formulas."""
    pairs = Counter(p for t in texts for p in zip([None, *WORD.findall(t)], WORD.findall(t)))
    levels, off = [pairs, Counter(b for _, b in pairs)], []
    for level in levels:
        n = [sum(c == i for c in level.values()) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1]) if all(n) else None
        off.append([min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.01), i - 0.01) for i in (1, 2, 3)] if all(n) else [0.5] * 3)

    def share(level, taken, item, lower):
        if not level:
            return lower
        take = lambda c: taken[min(c, 3) - 1]
        own = level[item] - take(level[item]) if item in level else 0
        return (own + sum(map(take, level.values())) * lower) / sum(level.values())

    def chance(a, b):
        after = {y: c for (x, y), c in pairs.items() if x == a}
        return share(after, off[0], b, share(levels[1], off[1], b, 1 / (len(levels[1]) + 1)))

    return chance


def test_perplexity_equals_brute_force(spark):
    # Made-up texts; the model learns from each group of copies once, and judges all.
    made = [sentence(i, 40) for i in range(30)]
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*made, made[0], made[0]])], "doc_id bigint, text string, lang string")
    got = {r.doc_id: r.log_perplexity for r in judge_documents(rows).collect()}
    chance = brute_force_chances(made)
    for i, text in enumerate([*made, made[0], made[0]]):
        words = WORD.findall(text)
        assert got[i] == pytest.approx(-sum(math.log(chance(a, b)) for a, b in zip([None, *words], words)) / len(words), rel=1e-5)


@pytest.mark.parametrize("frequent, pairs", [(1 << 16, 1 << 20), (1 << 16, 1), (50, 30), (1, 1)])
def test_word_model_is_exact_for_rare_and_frequent_words_of_each_language(spark, frequent, pairs):
    # Made-up texts of common words in two languages; some only count in the model, some are only measured.
    pick, words = random.Random(3), [sentence(3000 + i, 1) for i in range(60)]
    made = [" ".join(pick.choices(words, [1 / (i + 1) for i in range(60)], k=50)) for _ in range(40)]
    rows = [(i, t, ("en", "")[i % 2], (3, 3, 1, 2, 2, 1)[i % 6]) for i, t in enumerate([*made, None, "unseen words", "unseen words"])]
    got = {r.id: r for r in measure_texts(spark.createDataFrame(rows, "id bigint, text string, lang string, use int"), frequent, pairs).collect()}
    assert set(got) == {i for i, t, _, use in rows if t and use > 1}
    for lang in ("en", ""):
        chance = brute_force_chances([t or "" for _, t, l, use in rows if l == lang and use != 2])
        for i, text, _, _ in (r for r in rows if r[0] in got and r[2] == lang):
            nats = [-math.log(chance(a, b)) for a, b in zip([None, *text.split()], text.split())]
            assert got[i].log_perplexity == pytest.approx(np.mean(nats))
            assert got[i].error == pytest.approx(np.std(nats) / len(nats) ** 0.5, abs=1e-6)


def test_pairs_of_many_texts_are_counted_in_bounded_memory():
    pick = np.random.default_rng(5)
    made = pa.array([" ".join(map(str, pick.integers(0, 1 << 20, 10_000))) for _ in range(450)])
    batch = pa.RecordBatch.from_arrays([made, pa.array(np.zeros(len(made), np.int64))], ["text", "lang"])
    tracemalloc.start()
    for _ in count_pairs(SimpleNamespace(value=Model(np.empty(0, np.int64))))(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400 << 20


def test_gibberish_is_rejected_and_prose_with_a_quotation_stays(spark):
    # Made-up prose of common words, words of stray letters and symbols, and prose with a long key in it.
    pick = random.Random(8)
    words = [sentence(2000 + i, 1) for i in range(300)]
    prose = lambda n: " ".join(pick.choices(words, [1 / (i + 1) for i in range(300)], k=n))
    rows = [(i, prose(150), "en") for i in range(300)]
    rows += [(1000 + i, " ".join("".join(pick.choices("zqxkvwj#%&$*|", k=6)) for _ in range(150)), "en") for i in range(10)]
    rows += [(2000 + i, prose(100) + " " + "".join(pick.choices("0123456789XYZ", k=300)) + " " + prose(50), "en") for i in range(10)]
    rejected = {r.doc_id for r in judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).where("not kept and not base_failed").collect()}
    assert rejected == set(range(1000, 1010))


def test_mix_reaches_targets_and_never_exceeds_epochs(docs, none):
    weigh = lambda sources: sources.selectExpr("*", "CASE source WHEN 'a' THEN 9 WHEN 'b' THEN 1 ELSE 0 END AS weight")
    sized = docs.selectExpr("doc_id", "source", "cast(length(coalesce(text, '')) as bigint) as size")
    rows = mix_sources(sized, weigh, share=1.0, epochs=2.0).collect()
    assert len(rows) == docs.count() and max(r.repeats for r in rows) <= 2
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - total) < 1
    for source in ("a", "b", None):
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.repeats for r in mine) - mine[0].target) <= largest / 2
        assert mine[0].target <= 2 * mine[0].source_size
    assert repeat_documents(docs, weigh, 1.0, 2.0).columns == docs.columns
    assert repeat_documents(none, weigh, 1.0, 2.0).count() == 0


def test_shards_are_equal_gapless_and_mixed(spark, docs, none):
    rows = spark.range(1000).selectExpr("id", "CASE WHEN id % 4 = 0 THEN 'x' WHEN id % 4 = 1 THEN null ELSE 'y' END AS source")
    placed = assign_shards(rows.unionByName(rows.limit(10)), 16).collect()
    sizes = Counter(r.shard for r in placed)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in placed} == {(s, i) for s, n in sizes.items() for i in range(n)}
    shares = Counter((r.shard, r.source) for r in placed)
    assert all(abs(shares[s, "y"] - sizes[s] / 2) <= 2 for s in range(16))
    both = shard_documents(docs.unionByName(docs), 4)
    assert both.count() == 2 * docs.count() == both.select("shard", "slot").distinct().count()
    assert shard_documents(none, 4).count() == 0


def test_quality_scores_separate_held_out_texts(spark):
    rows = [(i, sentence(i, 60) if i % 2 else "!!".join(sentence(i, 60).upper().split()), 300) for i in range(400)]
    rows += [(900, None, None), (901, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_chars int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id int, label int")
    got = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].predicted == i % 2 for i in range(300, 400)) >= 95


def test_likelihood_prefers_frequent_sequences(spark, none):
    rows = [(i, "the cat sat on the mat") for i in range(20)] + [(50, "mat the on sat cat the"), (51, None)]
    got = {r.doc_id: r for r in score_likelihood(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[0].mean_score > got[50].mean_score and got[51].mean_score is None and got[51].n_words == 0
    assert score_likelihood(none).count() == 0


@pytest.mark.parametrize("frequent", [1 << 16, 100, 1])
def test_likelihood_equals_brute_force(docs, texts, frequent):
    words = [WORD.findall(t or "") for t in texts]
    one, two = Counter(w for ws in words for w in ws), Counter(p for ws in words for p in zip([None, *ws], ws))
    one[None] = len(texts)
    total = sum(map(len, words))
    score = lambda a, b: math.log(two[a, b] / one[a] if two[a, b] >= 2 else 0.4 * one[b] / total)
    got = {r.doc_id: r for r in score_likelihood(docs, frequent=frequent).collect()}
    assert len(got) == len(texts)
    for i, ws in enumerate(words):
        assert got[i].n_words == len(ws)
        assert got[i].log_score == pytest.approx(sum(score(a, b) for a, b in zip([None, *ws], ws)))


def test_word_pairs_travel_in_few_rows_and_bytes():
    # Made-up texts in which every word is rare, the largest case; a pair's two fingerprints alone have ten bytes.
    made = [" ".join(f"{random.Random(i * 1000 + j).getrandbits(40):x}" for j in range(500)) for i in range(1000)]
    texts = pa.RecordBatch.from_pydict({"doc_id": list(range(1000)), "text": made})
    none, held = np.empty(0, np.int64), lambda value: type("Held", (), {"value": value})
    model = FrequentWords(none, none, np.array([1000]), 500_000)
    rows = [b for b in pairs_of_texts(held(model), held(np.zeros(1 << 20, np.int64)), 2)(iter([texts]))]
    size = sum(len(pa.compress(b"".join(b.column(c).to_pylist()), "lz4", asbytes=True)) for b in rows for c in b.schema.names[1:])
    assert sum(b.num_rows for b in rows) < 10_000 and size < 14 * 500_000


def test_rows_without_an_id_are_scored_together(spark):
    rows = spark.createDataFrame([(None, "a b"), (None, "a b c"), (1, "a"), (1, "b")], "doc_id bigint, text string")
    assert {r.doc_id: r.n_words for r in score_likelihood(rows).collect()} == {None: 5, 1: 2}


def test_preference_pairs_give_both_conversations_back(spark):
    common = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    chosen, rejected = [*common, ("assistant", "good")], [*common, ("assistant", "bad"), ("user", "oh")]
    rows = [("p", s, i, *t) for s, turns in (("chosen", chosen), ("rejected", rejected)) for i, t in enumerate(turns)]
    rows += [rows[0], ("q", "chosen", 0, "user", "alone"), (None, "chosen", 0, "user", "lost")]
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, "pair_id string, side string, turn int, role string, text string")).collect()}
    whole = lambda turns: "".join(f"<|im_start|>{role}\n{text or ''}<|im_end|>\n" for role, text in turns)
    assert got["p"].prompt == whole(common) and set(got) == {"p", "q"}
    for side, turns in (("chosen", chosen), ("rejected", rejected)):
        assert got["p"].prompt + "".join(s.text for s in got["p"][side]) == whole(turns)
    assert [s.text for s in got["p"].rejected if s.trained] == ["bad<|im_end|>"] and got["q"].prompt == ""


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day: f"2024-01-{day:02d} 00:00:00"
    rows = [
        (1, "http://www.A.org/x/?b=1&utm_id=3&a=2", at(1), True, [("ETag", '"1"'), ("Content-Length", "9"), ("Age", "1")]),
        (2, "https://a.org/x?a=2&b=1#top", at(2), False, [("etag", 'W/"1"'), ("Content-Length", "0"), ("Age", "2")]),
        (3, "a.org/x?a=2&b=1", at(3), True, [("ETag", '"2"')]),
        (4, "a.org/x?a=2&b=1", at(3), False, [("ETag", '"2"')]),
        (5, "a.org/x?a=2&b=1", at(4), False, None),
        (6, None, at(4), False, [("ETag", '"2"')]),
        (7, "a.org/dateless", None, True, [("ETag", '"3"')]),
        (8, "a.org/dateless", at(5), False, [("ETag", '"3"')]),
    ]
    rows = spark.createDataFrame(rows, "record_id int, url string, date string, is_response boolean, headers array<struct<name string, value string>>")
    got = {r.record_id: r for r in resolve_revisits(rows.withColumn("date", rows["date"].cast("timestamp"))).collect()}
    assert {k: (r.refers_to, r.outcome) for k, r in got.items()} == {2: (1, "resolved"), 4: (1, "changed"), 5: (3, "unverified"), 6: (None, "missing"), 8: (None, "missing")}
    assert {h.name: h.value for h in got[2].headers} == {"etag": 'W/"1"', "content-length": "9", "age": "2"}
    assert rows.select(canonical_url(rows["url"])).first()[0] == "a.org/x?a=2&b=1"


def test_rows_are_split_by_ids_without_moving_them(spark):
    rows = spark.range(20000).selectExpr("cast(if(id % 100 = 7, null, id) as int) AS doc_id", "id AS place")
    ids = spark.range(0, 20000, 37).toDF("doc_id")
    without, others = split_by_ids(rows, ids, "doc_id")
    assert without.count() + others.count() == 20000 and without.join(ids, "doc_id").count() == 0
    assert others.join(ids, "doc_id").count() == rows.join(ids, "doc_id").count() and others.count() < 2500
    assert "Exchange hashpartitioning" not in without.unionByName(others)._jdf.queryExecution().executedPlan().toString()
