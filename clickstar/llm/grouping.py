"""Group work inside partitions, connected components, and checkpoints in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.runtime import shared_dir

MOST_BITS = 28  # as a power of two: 32 MB


def cut(df: DataFrame) -> DataFrame:
    """Store the rows in the cluster's shared checkpoint folder and go on from there."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint()


def split_by_ids(rows: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` is surely not among ``ids``, and all others, without moving a row.

    ``ids`` has the column ``key``.  Each id sets one bit of a broadcast array with 16 to 32
    bits an id, so about one row in twenty that is not among them comes with the others,
    which therefore still need a join.  Above ``MOST_BITS`` it is more rows, never a wrong one.
    """
    places = 1 << min(MOST_BITS, max(10, (16 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(places))
    at, bit = F.shiftright(place, 6).cast("int"), (place % 64).cast("int")
    found = ids.select(at.alias("at"), bit.alias("bit")).groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    bits = np.zeros(places // 64, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    table = F.broadcast(rows.sparkSession.createDataFrame(pa.table({"_bits": pa.array([bits])})))
    among = F.getbit(F.get("_bits", at), bit) == 1
    return rows.join(table, among, "left_anti"), rows.join(table, among, "left_semi")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[0].column(key)[0].as_py() == keys[-1]:
            held.append(batch)
            continue
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        done = [*held, batch.slice(0, last)] if last else held
        if done:
            yield pa.Table.from_batches(done)
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def in_cells(members: DataFrame, group: str, member: str, limit: int) -> DataFrame:
    """Deal each group's members to cells of bounded size in which every two members meet.

    A group of up to ``limit`` members is one cell.  A larger one is split by a
    hash of the member into blocks, and each two blocks share a cell.  Adds
    ``cell`` (bigint) and ``side`` (0 or 1: the cell's first or second block;
    a cell with side 0 only compares its members with each other).  Groups of one are left out.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / limit).cast("int")
    return (
        members.join(sizes, group)
        .withColumn("_blocks", blocks)
        .withColumn("_own", F.pmod(F.xxhash64(member, F.lit("block")), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("cell", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .withColumn("side", (F.col("_own") > F.col("_other")).cast("int"))
        .drop("_n", "_blocks", "_own", "_other")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with the smallest node it can reach.

    ``edges`` has bigint columns a and b.  Alternates the large-star and
    small-star steps until the edges stop changing; each step is a grouped
    minimum and a join, so no component is gathered in one task.  Returns
    node and component; nodes without edges are absent.
    """
    edges = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = cut(small.where("a <> b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
