"""Near-duplicate groups: a Jaccard join of word-shingle sets with signature trees.

1. One pass over the texts gives each a small sketch: minimum hashes of its
   shingle set, and band keys made of two of them.  Equal sets form one class.
2. Texts that share a band key and whose sketches agree in at least 28 of 64
   places form a *neighbourhood*.  A pair at the default threshold misses all
   16 bands or fails that check with a chance below two in a million for both
   together; all later steps are exact.
3. Each neighbourhood's whole texts meet in cells of bounded size.  There a
   signature tree finds the pairs: a node holds the OR of its texts' shingle
   bitmaps and their range of sizes, and two nodes are searched only if the
   overlap they could have reaches the threshold.  Pairs that are left are
   compared by their exact sets.
4. The links found (a spanning forest, not all pairs) are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.grouping import connected_components, cut, group_bounds, in_cells, split_by_ids, whole_groups
from clickstar.llm.words import mix, text_pieces, text_shingles

HASHES, BANDS = 64, 16
AGREE = 28  # equal places that sketches of neighbours need
CELL = 2048  # texts compared in one cell
FACTORS = np.random.default_rng(7).integers(1, 2**64, HASHES, dtype=np.uint64) | np.uint64(1)
SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch binary"


def sketch_texts(words: int):
    """A function for ``mapInArrow``: one row of ``SKETCH_SCHEMA`` per text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in text_pieces(b, "text")):
            codes, first = text_shingles(piece.column("text"), words)
            n = piece.num_rows
            size, set_a, set_b = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            least = np.zeros((n, HASHES), np.uint64)
            full = np.flatnonzero(np.diff(first))
            for i in full:
                distinct = np.unique(codes[first[i] : first[i + 1]])
                size[i], set_a[i], set_b[i] = len(distinct), distinct.sum(), mix(distinct ^ BANDS).sum()
            if len(full):
                for j, factor in enumerate(FACTORS):
                    least[full, j] = np.minimum.reduceat(codes * factor, first[full])
            bands = mix(mix(least[:, 0 : 2 * BANDS : 2]) + least[:, 1 : 2 * BANDS : 2] + np.arange(BANDS, dtype=np.uint64))
            low = mix(least).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id").cast(pa.int64()),
                    pa.array(size),
                    pa.array(set_a.view(np.int64)),
                    pa.array(set_b.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel()),
                    pa.array([row.tobytes() for row in low], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
            )

    return run


def link_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect the texts of each cell whose sketches agree in ``AGREE`` places or more."""
    for table in whole_groups(batches, "cell"):
        ids = table["id"].to_numpy()
        rows = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, HASHES)
        bounds, edges = group_bounds(table["cell"].to_numpy()), []
        for low, high in zip(bounds, bounds[1:]):
            rest, reached = np.arange(low, high), []
            while len(rest):
                if reached:
                    at = reached.pop()
                else:
                    at, rest = rest[0], rest[1:]
                near = (rows[rest] == rows[at]).sum(axis=1) >= AGREE
                edges += [(ids[at], ids[i]) for i in rest[near]]
                reached += rest[near].tolist()
                rest = rest[~near]
        yield edge_batch(edges)


def edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(edges, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


class SignatureTree:
    """Sets of fingerprints under a tree of OR-combined bitmaps.

    ``levels[0]`` describes single sets, each later level groups of ``FAN``
    nodes of the one before, the last a single root.  A node is a bitmap, the
    smallest and largest size of its sets, and the most elements by which one
    of them exceeds its own bits (so that shared bits bound the overlap).
    """

    FAN = 8

    def __init__(self, sets: list[np.ndarray], members: np.ndarray, width: int):
        self.members = members[np.argsort([sets[i][0] for i in members], kind="stable")]
        bits = np.zeros((len(members), width // 64), np.uint64)
        for row, i in enumerate(self.members):
            flags = np.zeros(width, bool)
            flags[sets[i] % np.uint64(width)] = True
            bits[row] = np.packbits(flags).view(np.uint64)
        size = np.array([len(sets[i]) for i in self.members])
        self.levels = [(bits, size, size, size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))]
        while len(self.levels[-1][0]) > 1:
            bits, small, large, excess = self.levels[-1]
            at = np.arange(0, len(bits), self.FAN)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bits, at),
                    np.minimum.reduceat(small, at),
                    np.maximum.reduceat(large, at),
                    np.maximum.reduceat(excess, at),
                )
            )

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each node the indices of its children one level down, and which of them exist."""
        below = nodes[:, None] * self.FAN + np.arange(self.FAN)
        return below, below < len(self.levels[level - 1][0])


def could_link(one: SignatureTree, two: SignatureTree, x: int, y: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which node pairs can hold two sets whose overlap reaches the threshold."""
    bits_a, small_a, large_a, excess_a = (part[a] for part in one.levels[x])
    bits_b, small_b, large_b, excess_b = (part[b] for part in two.levels[y])
    shared = np.bitwise_count(bits_a & bits_b).sum(axis=1, dtype=np.int64) + np.minimum(excess_a, excess_b)
    most = np.minimum(shared, np.minimum(large_a, large_b))
    sizes_meet = (100 * large_a >= percent * small_b) & (100 * large_b >= percent * small_a)
    return sizes_meet & (most * (100 + percent) >= percent * (small_a + small_b))


def candidate_pairs(one: SignatureTree, two: SignatureTree, percent: int) -> Iterator[tuple[int, int]]:
    """Dual traversal from both roots; within one tree each pair comes once."""
    chunk = max(256, (1 << 22) // one.levels[0][0].shape[1])
    x, y = len(one.levels) - 1, len(two.levels) - 1
    todo = [(x, y, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        x, y, a, b = todo.pop()
        if len(a) > chunk:
            todo += [(x, y, a[i : i + chunk], b[i : i + chunk]) for i in range(0, len(a), chunk)]
            continue
        keep = could_link(one, two, x, y, a, b, percent)
        a, b = a[keep], b[keep]
        if x == y == 0:
            yield from zip(one.members[a].tolist(), two.members[b].tolist())
            continue
        if not len(a):
            continue
        down_a, has_a = one.children(x, a) if x >= y else (a[:, None], np.ones((len(a), 1), bool))
        down_b, has_b = two.children(y, b) if y >= x else (b[:, None], np.ones((len(b), 1), bool))
        wanted = has_a[:, :, None] & has_b[:, None, :]
        if one is two:
            last = x == 1
            wanted &= (down_a[:, :, None] < down_b[:, None, :]) if last else (down_a[:, :, None] <= down_b[:, None, :])
        a, b = (np.broadcast_to(d, wanted.shape)[wanted] for d in (down_a[:, :, None], down_b[:, None, :]))
        todo.append((x - (x >= y), y - (y >= x), a, b))


def link_sets(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (100 * overlap >= percent * union) that connect the sets as all links would.

    With two sides only pairs across them are compared.
    """
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    full = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
    if len(full) < 2:
        return []
    width = 1 << min(15, max(6, int(8 * max(len(sets[i]) for i in full)).bit_length()))
    groups = [g for g in (full[side[full] == 0], full[side[full] == 1]) if len(g)]
    trees = [SignatureTree(sets, g, width) for g in groups]
    links = []
    for i, j in candidate_pairs(trees[0], trees[-1], percent):
        if root(i) != root(j):
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                parent[root(i)] = root(j)
                links.append((i, j))
    return links


def link_texts(words: int, percent: int):
    """A function for ``mapInArrow`` over (cell, side, id, text) sorted by cell: links inside each cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            ids, side, sets = table["id"].to_numpy(), table["side"].to_numpy(), []
            for piece in (p for b in table.to_batches() for p in text_pieces(b, "text")):
                codes, first = text_shingles(piece.column("text"), words)
                sets += [np.unique(codes[a:b]) for a, b in zip(first, first[1:])]
            bounds, edges = group_bounds(table["cell"].to_numpy()), []
            for low, high in zip(bounds, bounds[1:]):
                edges += [(ids[low + i], ids[low + j]) for i, j in link_sets(sets[low:high], side[low:high], percent)]
            yield edge_batch(edges)

    return run


def neighbourhoods(docs: DataFrame, words: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sketches of ``docs`` (doc_id, text), one row per class of equal sets, and the neighbourhood of each linked class."""
    sketches = cut(docs.mapInArrow(sketch_texts(words), SKETCH_SCHEMA))
    classes = (
        sketches.where("doc_id is not null and n_shingles > 0")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    )
    classes = cut(classes)

    banded = classes.select("id", F.explode("bands").alias("band"))
    cells = in_cells(banded, "band", "id", CELL).select("cell", "id").join(classes.select("id", "sketch"), "id")
    near = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link_sketches, "a bigint, b bigint")
    return sketches, classes, connected_components(near)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % alike.

    ``docs`` needs doc_id (an integer) and text; other columns are ignored.
    Returns one row per input row: doc_id, n_shingles and component_id, the
    smallest doc_id reachable over links.  A null or blank text has no
    shingles and stands alone; rows without an id get no component and link
    nothing; rows that share an id count as one document in links.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches, classes, hoods = neighbourhoods(docs, words)

    cells = in_cells(hoods, "component", "node", CELL).select("cell", "side", F.col("node").alias("id"))
    _, near = split_by_ids(docs.withColumnRenamed("doc_id", "id"), hoods.select(F.col("node").alias("id")), "id")
    texts = cells.join(near, "id").select("cell", "side", "id", "text")
    links = texts.repartition("cell").sortWithinPartitions("cell").mapInArrow(link_texts(words, percent), "a bigint, b bigint")
    groups = connected_components(links)

    labels = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return sketches.join(labels, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", alone)).alias("component_id")
    )


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with only the smallest doc_id of every near-duplicate group; rows without an id stay."""
    groups = near_duplicate_groups(docs, words, percent)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))
