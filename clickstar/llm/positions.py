"""Row numbers over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.grouping import cut

ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these


def with_positions(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's gapless position from 0 in the given order.

    Rows are range-partitioned and sorted once; a row's position is its place
    in its partition plus the sizes of the partitions before it (one row per
    partition).  The sorted rows are stored, so every later read sees the same
    order; among equal rows it is arbitrary.
    """
    ordered = cut(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    )
    place = F.col(name).bitwiseAND((1 << ROW_BITS) - 1)
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, place + F.col("_before"))
        .drop("_part", "_before")
    )
