"""Top-k rankings and bounded-error heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, count_col: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest count, ties broken by key ascending.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps its
    own best ``k`` rows and only those reach the final merge.
    """
    return df.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last()).limit(k)


def top_k_per_group(df: DataFrame, group: str, count_col: str, key: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` best rows of every group, ranked 1..k.

    A ``row_number() <= k`` filter lets Spark insert a partial per-group limit
    before the shuffle, so a large group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.col(count_col).desc(), F.col(key).asc())
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


# -- heavy hitters -----------------------------------------------------------


def _partition_summary(capacity: int):
    """Per-partition Misra-Gries summary, for ``mapInPandas``.

    Pruning keeps at most ``capacity`` counters by subtracting the
    (capacity+1)-th largest count - the merge step of mergeable Misra-Gries
    summaries, which lowers any count by at most total/(capacity+1) over the
    whole run.  The helpers live inside the closure so executors need nothing
    but pandas to run it.
    """

    def prune(counts):
        if len(counts) <= capacity:
            return counts
        ordered = counts.sort_values(ascending=False)
        kept = ordered.iloc[:capacity] - ordered.iloc[capacity]
        return kept[kept > 0]

    def summarize(batches):
        import pandas as pd

        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch["item"].dropna()
            seen += len(values)
            summary = summary.add(values.value_counts(), fill_value=0).astype("int64")
            if len(summary) > 8 * capacity:
                summary = prune(summary)
        summary = prune(summary)
        # The partition's item total travels as one row with a NULL item.
        out = pd.DataFrame({"item": list(summary.index) + [None], "count": list(summary.values) + [seen]})
        yield out.astype({"count": "int64"})

    return summarize


def heavy_hitters(
    df: DataFrame,
    item: str,
    support: float = 0.01,
    error: float = 0.001,
) -> DataFrame:
    """Items with frequency >= ``support`` * N, counted within ``error`` * N.

    One pass over the data: every partition builds a Misra-Gries summary of at
    most ``ceil(1/error)`` counters in pandas (vectorised value counts, Arrow
    batches), the summaries are merged by a grouped sum, and the merged
    summary is pruned once more.  Counts never exceed the truth and fall short
    by at most ``error`` * N; every item at or above ``support`` is returned
    and none below ``support - error``.  N counts non-NULL items.
    """
    capacity = int(1.0 / error) + 1
    summaries = df.select(F.col(item).cast("string").alias("item")).mapInPandas(
        _partition_summary(capacity), "item string, count long"
    )
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count"))
    # Only the capacity+1 largest merged counters can survive the final prune
    # (every other one is at most the cut), so the rest of the work runs on a
    # set of at most capacity+2 rows: those counters plus the total row.
    # The total sorts first, so one pass over the merged summary keeps both.
    bounded = merged.orderBy(F.col("item").isNotNull(), F.col("count").desc(), F.col("item").asc()).limit(capacity + 2)
    whole = Window.partitionBy()
    is_item = F.col("item").isNotNull()
    scored = (
        bounded.withColumn("_n", F.max(F.when(~is_item, F.col("count"))).over(whole))
        .withColumn("_k", F.count(F.when(is_item, F.lit(1))).over(whole))
        .withColumn("_cut", F.when(F.col("_k") > capacity, F.min(F.when(is_item, F.col("count"))).over(whole)).otherwise(F.lit(0)))
        .withColumn("_estimate", F.col("count") - F.col("_cut"))
    )
    keep = is_item & (F.col("_estimate") > 0) & (F.col("_estimate") >= F.lit(support - error) * F.col("_n"))
    return scored.where(keep).select(F.col("item").alias(item), F.col("_estimate").alias("view_count"))
