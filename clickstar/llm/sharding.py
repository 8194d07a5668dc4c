"""Cut a table into equal shards that all have the table's mixture of sources.

Rows are shuffled by a seeded hash within their source and ranked; the rank as
a fraction of the source's size spreads every source evenly over [0, 1).  Rows
sorted by that fraction interleave the sources in proportion, so equal
contiguous cuts have equal mixtures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.grouping import cut
from clickstar.llm.positions import with_positions


def assign_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add shard (int, from 0) and slot (bigint, gapless from 0 within the shard).

    ``rows`` needs a column source, and other columns that tell rows apart;
    keep it narrow, as it is sorted twice.  Shards differ by at most one row.
    A null source is a source of its own.  Existing columns shard and slot are
    replaced.  Equal rows are interchangeable; otherwise reruns agree.
    """
    rows = cut(rows.drop("shard", "slot"))
    names = [F.col(f"`{c}`") for c in rows.columns]
    shuffled = F.xxhash64(F.lit(seed), *names)
    ranked = with_positions(rows, [F.col("source"), shuffled, *names], "_at")
    sources = ranked.groupBy(F.col("source").alias("_source")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    spread = ranked.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_fraction", (F.col("_at") - F.col("_first") + 0.5) / F.col("_n")
    )
    spread = spread.drop("_at", "_first", "_n", "_source")
    placed = with_positions(spread, [F.col("_fraction"), F.xxhash64(F.lit(seed), "source"), *names], "_at")
    total = rows.count()
    shard = F.expr(f"_at * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_at") - first).drop("_at", "_fraction")


def shard_documents(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``docs`` with shard and slot added; texts are moved once, whatever the number of shards.

    Rows are known by two hashes of all their columns, so repeated rows each get a place of their own.
    """
    docs = docs.drop("shard", "slot")
    parts = [p for c in docs.columns for p in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    docs = docs.withColumns({"_a": F.xxhash64(*parts), "_b": F.xxhash64(F.lit("b"), *parts)})
    places = assign_shards(docs.select("_a", "_b", "source"), shards, seed).drop("source")
    return docs.dropDuplicates(["_a", "_b"]).join(places, ["_a", "_b"]).drop("_a", "_b")
