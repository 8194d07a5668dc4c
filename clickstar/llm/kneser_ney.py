"""An interpolated modified Kneser-Ney model of word pairs for each language.

All words and pairs of the counted texts are in the model.  A word's chance is the
discounted share of its pair among those of the word before it, plus what the
discounts leave times the word's own chance; that one goes by how many different
words it follows, is discounted alike, and leaves the rest to all words evenly.

* The first pass counts pairs without their texts.  It gives the discounts, the
  counts of the frequent words, and those of the frequent pairs, which are then
  scored where the text is.  Each of these tables is bounded and broadcast.
* The second one sends all other pairs with their text to where the second word's
  pairs meet, and from there to the first word's, if these two are rare.

Two frequent words have a key of 36 bits for their pair.  Its first 12 bits are the
bucket that the pair travels in, so three bytes tell the pair there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.backoff import BUCKETS, HELD, PACKED, SHARDS, bucket_of_pair, bucket_of_word, buckets, pack, unpack
from clickstar.llm.grouping import cut, group_bounds
from clickstar.llm.words import BASE, PIECE, flat_bytes, mix, split_words, text_pieces

LANGS = 1 << 10
LANG = "CASE WHEN lang = '' THEN 0 ELSE (ascii(lang) - 96) * 32 + ascii(substr(lang, 2)) - 96 END"  # two letters a to z
FREQUENT = 1 << 18  # words
FREQUENT_PAIRS = 1 << 20
KEYS = FREQUENT * FREQUENT
KEYED = 2 * BUCKETS  # number of the first bucket with pairs of two frequent words
INSIDE = KEYS // BUCKETS  # keys in such a bucket
SPREAD = 0x9E3779B97 % KEYS | 1  # an odd factor deals neighbours to different buckets and can be undone
UNSPREAD = pow(SPREAD, -1, KEYS)
PAIRS, WORD, RARE, FREQUENT_PAIR = range(4)  # what a row of the tally counts
VALUES = [f"v{i}" for i in range(6)]
TALLY = "kind int, word bigint, " + ", ".join(f"{v} bigint" for v in VALUES)


def discounts(n: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, if ``n[i]`` things were counted i + 1 times."""
    if not n[:4].all():  # too little text to estimate them
        return np.array([0, 0.5, 0.5, 0.5])
    share = n[0] / (n[0] + 2 * n[1])
    amounts = [i - (i + 1) * share * n[i] / n[i - 1] for i in (1, 2, 3)]
    return np.append(0, np.clip(amounts, 0.01, [0.99, 1.99, 2.99]))


@dataclass
class Model:
    """What is known of languages, frequent words and frequent pairs."""

    known: np.ndarray  # sorted fingerprints of the frequent words; their places are their numbers
    lang_of: np.ndarray = None  # and their languages
    off: np.ndarray = None  # discounts of pairs by language
    off_words: np.ndarray = None  # and of words
    total: np.ndarray = None  # different pairs by language
    floor: np.ndarray = None  # chance of an unknown word by language
    count: np.ndarray = None  # pairs that begin with a frequent word
    left: np.ndarray = None  # and the sum of their discounts
    follows: np.ndarray = None  # how many words a frequent word follows
    pair: np.ndarray = None  # sorted frequent pairs
    times: np.ndarray = None  # and their counts

    def number(self, code: np.ndarray) -> np.ndarray:
        """Frequent words by number, others by a 40-bit fingerprint as a negative number."""
        word = ~(code >> np.uint64(24)).astype(np.int64)
        if not len(self.known):
            return word
        at = np.minimum(np.searchsorted(self.known, word), len(self.known) - 1)
        return np.where(self.known[at] == word, at, word)

    def own_chance(self, lang: np.ndarray, follows: np.ndarray) -> np.ndarray:
        return (follows - self.off_words[lang, np.minimum(follows, 3)]) / self.total[lang] + self.floor[lang]

    def discounted(self, lang: np.ndarray, times: np.ndarray) -> np.ndarray:
        return times - self.off[lang, np.minimum(times, 3)]


def nats(high: np.ndarray, own: np.ndarray, count: np.ndarray, left: np.ndarray) -> np.ndarray:
    """From a pair's discounted count, its second word's own chance, and the first word's count and discounts."""
    return -np.log(np.where(count > 0, (high + left * own) / np.maximum(count, 1), own))


def text_pairs(model: Model, piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text, language, first and second word of all pairs; a text's first word follows its language's start."""
    words, lang = split_words(*flat_bytes(piece.column("text"))), piece.column("lang").to_numpy()
    text, season = words.text_of_word(), lang.astype(np.uint64) * BASE
    b, full = model.number(mix(words.code + season[text])), words.counts > 0
    a = np.roll(b, 1)
    a[words.first[:-1][full]] = model.number(mix(season))[full]
    return text, lang[text], a, b


def in_lots(parts: Iterator[tuple[np.ndarray, ...]], size: int) -> Iterator[list[np.ndarray]]:
    """Join arrays of the same length until they hold ``size`` values each."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part[0])
        if n >= size:
            lot, held, n = [np.concatenate(x) for x in zip(*held)], [], 0
            yield lot
    if n:
        yield [np.concatenate(x) for x in zip(*held)]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often words come first in a pair, as far as they do so twice in a lot of texts; word 0 stands for the others."""
    pieces = (p for b in batches for p in text_pieces(b, "text", PIECE))
    pairs = (text_pairs(Model(np.empty(0, np.int64)), piece) for piece in pieces)
    for (both,) in in_lots(((~a * LANGS + lang,) for _, lang, a, _ in pairs), 2 * HELD):
        both.sort()
        bounds = group_bounds(both)
        word, times = both[bounds[:-1]], np.diff(bounds)
        often = times > 1
        columns = [np.append(~(word[often] // LANGS), 0), np.append(word[often] % LANGS, 0), np.append(times[often], (~often).sum())]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "lang", "n"])


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * FREQUENT + b) * SPREAD & (KEYS - 1)


def words_of(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second word of the pairs with these keys."""
    return np.divmod(key * UNSPREAD & (KEYS - 1), FREQUENT)


def pack_keys(key: np.ndarray, more: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pairs of frequent words, each with a small number."""
    return pack(KEYED + key // INSIDE, a=more * INSIDE + key % INSIDE, **columns)


def unpack_keys(group: list[tuple[int, pa.Table]]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of ``pack_keys``, and the number of each."""
    parts = [(int(bucket) - KEYED, unpack(rows, "a")) for bucket, rows in group]
    key = np.concatenate([bucket * INSIDE + value % INSIDE for bucket, value in parts])
    return key, np.concatenate([value // INSIDE for _, value in parts])


def by_kind(group: list[tuple[int, pa.Table]]) -> tuple[list, list, list]:
    """Buckets of pairs with a rare word, of documents' sums, and of pairs of frequent words."""
    kinds = [], [], []
    for bucket, rows in group:
        kinds[int(bucket >= BUCKETS) + int(bucket >= KEYED)].append((bucket, rows))
    return kinds


def sorted_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by second and first word, and where each pair and each second word begins in it."""
    order = np.lexsort((a, b))
    a, b = a[order], b[order]
    new = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
    return order, np.concatenate([[0], new, [len(a)]]), group_bounds(b)


def count_pairs(model):
    """A function for ``mapInArrow``: pairs of many texts at once with their counts, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (p for b in batches for p in text_pieces(b, "text", PIECE))
        for lang, a, b in in_lots(((lang.astype(np.int16), a, b) for _, lang, a, b in (text_pairs(model.value, p) for p in pieces)), 2 * HELD):
            rare = (a < 0) | (b < 0)
            key = pair_keys(a[~rare], b[~rare])
            lang, a, b = lang[rare], a[rare], b[rare]
            key.sort()
            bounds = group_bounds(key) if len(key) else np.zeros(1, np.int64)
            yield pack_keys(key[bounds[:-1]], np.diff(bounds))
            if len(a):
                order, pair, _ = sorted_pairs(a, b)
                one, times = order[pair[:-1]], np.diff(pair)
                alike = np.argsort(lang[one], kind="stable")
                one, times = one[alike], times[alike]
                yield pack(bucket_of_pair(a[one], b[one]), a=a[one], b=b[one], times=times * LANGS + lang[one])

    return run


def tally_rows(kind: int, word: np.ndarray, amount: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """For each word the sum of ``amount``, and how many of its ``times`` are 1, 2, 3, 4 and more."""
    word, of = np.unique(word, return_inverse=True)
    values = np.bincount(of * 6 + np.minimum(times, 5), minlength=6 * len(word)).reshape(-1, 6)
    values[:, 0] = np.bincount(of, amount, len(word))
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(word), kind), pa.int32()), pa.array(word), *map(pa.array, values.T.copy())], ["kind", "word", *VALUES])


def tally(model, least: int):
    """A function for ``mapInArrow`` over whole buckets: what the broadcast tables are made of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        words = np.zeros((6, len(m.known)), np.int64)  # pairs that begin with each; those seen once, twice, more often; words it follows

        def add(a: np.ndarray, b: np.ndarray, times: np.ndarray) -> None:
            size, first, times = len(m.known), a[a >= 0], times[a >= 0]
            words[0] += np.bincount(first, times, size).astype(np.int64)
            for i in (1, 2, 3):
                words[i] += np.bincount(first[np.minimum(times, 3) == i], minlength=size)
            words[4] += np.bincount(b[b >= 0], minlength=size)

        for group in buckets(batches):
            rare, _, keyed = by_kind(group)
            if keyed:
                key, times = unpack_keys(keyed)
                order = np.argsort(key)
                key, times = key[order], times[order]
                bounds = group_bounds(key)
                (a, b), times = words_of(key[bounds[:-1]]), np.add.reduceat(times, bounds[:-1])
                add(a, b, times)
                yield tally_rows(PAIRS, m.lang_of[a], times, times)
                often = times >= least
                yield tally_rows(FREQUENT_PAIR, a[often] * FREQUENT + b[often], times[often], times[often])
            if rare:
                rows = pa.concat_tables([rows for _, rows in rare])
                a, b, times = (unpack(rows, c) for c in ("a", "b", "times"))
                order, pair, word = sorted_pairs(a, b)
                one = order[pair[:-1]]
                a, b, lang, times = a[one], b[one], times[one] % LANGS, np.add.reduceat(times[order] // LANGS, pair[:-1])
                add(a, b, times)
                yield tally_rows(PAIRS, lang, times, times)
                first = np.searchsorted(pair, word)
                follows, alone = np.diff(first), b[first[:-1]] < 0
                yield tally_rows(RARE, lang[first[:-1]][alone], follows[alone], follows[alone])
        found = np.flatnonzero(words.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), WORD), pa.int32()), pa.array(found), *map(pa.array, words[:, found])], ["kind", "word", *VALUES])

    return run


def build(known: np.ndarray, lang_of: np.ndarray, table: pa.Table) -> Model:
    """All but the frequent pairs from the summed tally."""
    kind, word = table["kind"].to_numpy(), table["word"].to_numpy()
    values = np.stack([table[v].to_numpy() for v in VALUES], axis=1)

    def by(what: int, size: int) -> np.ndarray:
        out = np.zeros((size, 6), np.int64)
        out[word[kind == what]] = values[kind == what]
        return out

    pairs, first, words = by(PAIRS, LANGS), by(WORD, len(known)), by(RARE, LANGS)
    follows = first[:, 4]
    np.add.at(words, (lang_of, np.minimum(follows, 5)), follows > 0)
    np.add.at(words[:, 0], lang_of, follows)
    off, off_words = (np.array([discounts(n[1:]) for n in counts]) for counts in (pairs, words))
    total, different = np.maximum(words[:, 0], 1), words[:, 1:].sum(axis=1)
    taken = words[:, 1] * off_words[:, 1] + words[:, 2] * off_words[:, 2] + words[:, 3:].sum(axis=1) * off_words[:, 3]
    floor = np.where(different > 0, taken / total, 1) / (different + 1)
    left = first[:, 1] * off[lang_of, 1] + first[:, 2] * off[lang_of, 2] + first[:, 3] * off[lang_of, 3]
    return Model(known, lang_of, off, off_words, total, floor, first[:, 0], left, follows)


def part(doc: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
    return doc, np.ones(len(doc)), score, score * score


def pack_sums(doc: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pack_parts([part(doc, score)])


def sum_parts(parts: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """Documents, each once, with their sums of words, nats and squared nats."""
    doc, *values = map(np.concatenate, zip(*parts))
    doc, of = np.unique(doc, return_inverse=True)
    times, score, square = (np.bincount(of, v, len(doc)) for v in values)
    return [doc, times.astype(np.int64), score, square]


def pack_parts(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    doc, times, score, square = sum_parts(parts)
    shard = (mix(doc.astype(np.uint64)) % np.uint64(SHARDS)).astype(np.int64)
    score, square = (x.astype(np.float32).astype(float) for x in (score, square))  # half of their bytes are then zero
    return pack(BUCKETS + shard, doc=doc, times=times, score=score, square=square)


def sums_of(rows: pa.Table) -> tuple[np.ndarray, ...]:
    return tuple(unpack(rows, c) for c in ("doc", "times", "score", "square"))


def send_pairs(model):
    """A function for ``mapInArrow``: sums of the frequent pairs of each text, and all its other pairs.

    ``times`` holds the language and what the text is for: 1 to be counted, 2 to be measured, 3 both.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, held = model.value, []
        for piece in (p for b in batches for p in text_pieces(b, "text", PIECE)):
            text, lang, a, b = text_pairs(m, piece)
            doc, use = piece.column("id").to_numpy()[text], piece.column("use").to_numpy()[text]
            found = np.zeros(len(a), bool)
            if len(m.pair):
                key = np.where((a >= 0) & (b >= 0), a * FREQUENT + b, -1)
                at = np.minimum(np.searchsorted(m.pair, key), len(m.pair) - 1)
                found = m.pair[at] == key
                here = found & (use >= 2)
                x, y, l = a[here], b[here], lang[here]
                yield pack_sums(doc[here], nats(m.discounted(l, m.times[at[here]]), m.own_chance(l, m.follows[y]), m.count[x], m.left[x]))
            if not found.all():
                held.append([x[~found] for x in (a, b, doc, use * LANGS + lang)])
            if sum(len(x[0]) for x in held) >= HELD:
                yield from pack_held(held)
                held = []
        if held:
            yield from pack_held(held)

    return run


def pack_held(held: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Pairs of one language and use side by side, so that they compress well."""
    a, b, doc, times = map(np.concatenate, zip(*held))
    rare = (a < 0) | (b < 0)
    yield pack_keys(pair_keys(a[~rare], b[~rare]), times[~rare] // LANGS, doc=doc[~rare])
    a, b, doc, times = a[rare], b[rare], doc[rare], times[rare]
    order = np.argsort(times.astype(np.int16), kind="stable")
    a, b, doc, times = a[order], b[order], doc[order], times[order]
    yield pack(bucket_of_pair(a, b), a=a, b=b, doc=doc, times=times)


def score_pairs(model):
    """A function for ``mapInArrow`` over whole buckets: sums of documents.

    Pairs with a rare first word go on to that word's bucket with their count (in ``times``) and how
    many words the second one follows (``b``), and so does each such pair's count once, with no document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for group in buckets(batches):
            rare, sums, keyed = by_kind(group)
            parts = [sums_of(rows) for _, rows in sums]
            if keyed:
                key, use = unpack_keys(keyed)
                order = np.argsort(key)
                key, use, doc = key[order], use[order], np.concatenate([unpack(rows, "doc") for _, rows in keyed])[order]
                pair = group_bounds(key)
                counts = np.repeat(np.add.reduceat(use & 1, pair[:-1]), np.diff(pair))[use >= 2]
                (a, b), doc = words_of(key[use >= 2]), doc[use >= 2]
                lang = m.lang_of[a]
                parts.append(part(doc, nats(m.discounted(lang, counts), m.own_chance(lang, m.follows[b]), m.count[a], m.left[a])))
            if not rare:
                yield pack_parts(parts)
                continue
            rows = pa.concat_tables([rows for _, rows in rare])
            a, b, doc, times = (unpack(rows, c) for c in ("a", "b", "doc", "times"))
            order, pair, word = sorted_pairs(a, b)
            a, b, doc, lang, use = a[order], b[order], doc[order], times[order] % LANGS, times[order] // LANGS
            count = np.add.reduceat(use & 1, pair[:-1])
            follows = np.repeat(np.add.reduceat((count > 0).astype(np.int64), np.searchsorted(pair, word[:-1])), np.diff(word))
            if len(m.known):
                follows = np.where(b < 0, follows, m.follows[np.maximum(b, 0)])
            counts = np.repeat(count, np.diff(pair))
            here, on = (use >= 2) & (a >= 0), np.flatnonzero((use >= 2) & (a < 0))
            high, own = m.discounted(lang[here], counts[here]), m.own_chance(lang[here], follows[here])
            yield pack_parts([*parts, part(doc[here], nats(high, own, m.count[a[here]], m.left[a[here]]))])
            on = on[np.argsort(doc[on])]
            one = pair[:-1][(count > 0) & (a[pair[:-1]] < 0)]
            yield pack(bucket_of_word(a[one]), a=a[one], times=count[(count > 0) & (a[pair[:-1]] < 0)] * LANGS + lang[one])
            yield pack(bucket_of_word(a[on]), a=a[on], b=follows[on], doc=doc[on], times=counts[on] * LANGS + lang[on])

    return run


def add_first_words(model):
    """A function for ``mapInArrow`` over whole buckets: sums of documents, those of rare first words too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for group in buckets(batches):
            sums = [sums_of(rows) for bucket, rows in group if bucket >= BUCKETS]
            if sums:
                yield pack_parts(sums)
            rows = [r for bucket, table in group if bucket < BUCKETS for r in table.to_batches()]
            if not rows:
                continue
            rows = pa.Table.from_batches(rows)
            counted = np.array([not len(x) for x in rows["doc"].to_pylist()])
            counts, rows = rows.filter(pa.array(counted)), rows.filter(pa.array(~counted))
            if not rows.num_rows:
                continue
            a, follows, doc, times = (unpack(rows, c) for c in ("a", "b", "doc", "times"))
            times, lang = np.divmod(times, LANGS)
            high, own = m.discounted(lang, times), m.own_chance(lang, follows)
            count = left = np.zeros(len(a))
            if counts.num_rows:
                word, of = np.unique(unpack(counts, "a"), return_inverse=True)
                times, lang = np.divmod(unpack(counts, "times"), LANGS)
                at = np.minimum(np.searchsorted(word, a), len(word) - 1)
                seen = word[at] == a
                count, left = (np.where(seen, np.bincount(of, x)[at], 0) for x in (times, times - m.discounted(lang, times)))
            yield pack_sums(doc, nats(high, own, count, left))

    return run


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean nats of a word, and their standard error, for each document of whole shards."""
    for group in buckets(batches):
        doc, times, score, square = sum_parts([sums_of(rows) for _, rows in group])
        mean = score / times
        error = np.sqrt(np.maximum(square / times - mean * mean, 0) / times)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc, mean, error)], ["id", "log_perplexity", "error"])


def measure_texts(texts: DataFrame, frequent: int = FREQUENT, pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Learn from texts and measure them.

    ``texts`` needs id, text, lang (two letters a to z, or '') and use: 1 if the text only
    counts in the model, 2 if it is only measured, 3 for both.  Returns log_perplexity and its
    standard error for each id with words.  ``frequent`` and ``pairs`` bound what is broadcast
    and change no result.
    """
    spark = texts.sparkSession
    texts = texts.select("id", F.col("text").cast("string").alias("text"), F.expr(LANG).cast("bigint").alias("lang"), F.col("use").cast("bigint").alias("use"))
    counted = texts.where("use <> 2").select("text", "lang")
    words = cut(counted.mapInArrow(count_words, "word bigint, lang bigint, n bigint").groupBy("word").agg(F.min("lang").alias("lang"), F.sum("n").alias("n")))
    total = words.agg(F.sum("n")).first()[0] or 1
    most = lambda rows, n, limit: rows.where(F.col(n) * 8 * limit >= total).sort(F.desc(n), "word").limit(limit)  # those below are rare in any case
    table = most(words.where("word < 0"), "n", frequent).select("word", "lang").toArrow().sort_by("word")
    known, lang_of = table["word"].to_numpy(), table["lang"].to_numpy()

    dealt = lambda rows: rows.repartition("bucket").sortWithinPartitions("bucket")
    model = spark.sparkContext.broadcast(Model(known, lang_of))
    packed = dealt(counted.mapInArrow(count_pairs(model), PACKED))
    sums = packed.mapInArrow(tally(model, -(-total // (8 * pairs))), TALLY).groupBy("kind", "word").agg(*(F.sum(v).alias(v) for v in VALUES))
    sums = cut(sums)
    often = most(sums.where(F.col("kind") == FREQUENT_PAIR), "v0", pairs).select("word", "v0").toArrow().sort_by("word")
    model = build(known, lang_of, sums.where(F.col("kind") != FREQUENT_PAIR).toArrow())
    model.pair, model.times = often["word"].to_numpy(), often["v0"].to_numpy()
    model = spark.sparkContext.broadcast(model)

    scored = dealt(texts.mapInArrow(send_pairs(model), PACKED)).mapInArrow(score_pairs(model), PACKED)
    added = dealt(dealt(scored).mapInArrow(add_first_words(model), PACKED))
    return added.mapInArrow(add_up, "id bigint, log_perplexity double, error double")
