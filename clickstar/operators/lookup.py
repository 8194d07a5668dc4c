"""Joins against small lookup tables (dimensions, catalogs).

A lookup side is broadcast only after its row count is checked against a
bound; beyond the bound the join is left to the planner (sort-merge or
shuffled hash join, re-planned by AQE from runtime sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension and catalog tables hold tens to thousands of rows; 200k narrow
# rows is still a few MB to ship to every executor.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows, else ``small``.

    The check reads at most ``max_rows + 1`` rows of an already small table.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def unique_lookup(table: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per non-NULL key (the smallest values win), ready to join on.

    Stored dimensions may repeat a row; deduplicating first keeps a left join
    from multiplying facts.  NULL keys never match an equi-join and are dropped.
    """
    picked = F.min(F.struct(*[F.col(v) for v in values])).alias("_v")
    return (
        table.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(picked)
        .select(key, *[F.col(f"_v.{v}").alias(v) for v in values])
    )
