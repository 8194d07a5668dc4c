"""Live traffic counts kept current after every micro-batch.

Counts are running totals in Spark's state store, with no watermark: a late
event still lands in its own day and hour however late it arrives, so state
holds one counter per (day, hour, product) - bounded by the catalogue and the
calendar, not by traffic.  Each micro-batch emits only the counters it changed
(update mode), and the stored counts of the days it touched are written anew.

A day has at most two stored versions, and the older one is overwritten, so a
batch costs the same however many came before, and one that fails while it
writes leaves the other version.  Counts only grow: the current value is the
largest stored, which makes a repeated batch harmless.  A stream is known by its
checkpoint, and a counter's value is the sum over all streams: one that goes on
with a new checkpoint from where another stopped loses nothing.  One that reads
the same events again needs a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.times import hour_of_day_of
from clickstar.operators.topk import top_k_per_group
from clickstar.sources.tables import read_or_empty
from clickstar.streaming.star_load import stream_name_for


HOURLY = "hour_of_day int, product_id string, view_count long, batch_id long, date_key date, stream string, version int"
DAILY = HOURLY.removeprefix("hour_of_day int, ")


def _stored_days(updated: DataFrame, path: str, schema: str) -> DataFrame:
    """The stored counts of the days that a micro-batch touched, read from their folders only."""
    days = [r.date_key for r in updated.select("date_key").distinct().collect()]  # as many as the calendar has, at most
    touched = F.col("date_key").isin([d for d in days if d is not None])
    if None in days:
        touched = touched | F.col("date_key").isNull()
    return read_or_empty(updated.sparkSession, path, schema).where(F.coalesce(touched, F.lit(False)))


def _store_counts(updated: DataFrame, batch_id: int, stream: str, path: str, schema: str) -> None:
    """Write a new version of the touched days' counts over the older of their two."""
    stored = _stored_days(updated, path, schema).where(F.col("stream") == stream)
    latest = stored.groupBy(F.col("date_key").alias("_day")).agg(F.max_by("version", "batch_id").alias("_latest"))
    keys = [c for c in updated.columns if c != "view_count"]
    counts = stored.select(updated.columns).unionByName(updated).groupBy(*keys).agg(F.max("view_count").alias("view_count"))
    counts = counts.join(F.broadcast(latest), F.col("date_key").eqNullSafe(F.col("_day")), "left")
    version = (1 - F.coalesce("_latest", F.lit(1))).alias("version")
    rows = counts.select(*updated.columns, F.lit(batch_id).cast("long").alias("batch_id"), F.lit(stream).alias("stream"), version)
    _overwrite_partitions(rows, path, "date_key", "stream", "version")


def _current_counts(stored: DataFrame, *keys: str) -> DataFrame:
    per_stream = stored.groupBy(*keys, "stream").agg(F.max("view_count").alias("view_count"))
    return per_stream.groupBy(*keys).agg(F.sum("view_count").alias("view_count"))


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def hourly_product_counts(facts_stream: DataFrame) -> DataFrame:
    """Running view counts per (date_key, hour_of_day, product_id)."""
    return (
        facts_stream.where(F.col("product_id").isNotNull())
        .groupBy("date_key", hour_of_day_of("local_time").alias("hour_of_day"), "product_id")
        .agg(F.count(F.lit(1)).alias("view_count"))
    )


def start_hourly_views(facts_stream: DataFrame, counts_path: str, checkpoint: str, available_now: bool = False):
    """Keep hourly product counts at ``counts_path``; returns the query."""

    def store_batch(updated: DataFrame, batch_id: int) -> None:
        updated = updated.persist()
        try:
            _store_counts(updated, batch_id, stream_name_for(checkpoint), counts_path, HOURLY)
        finally:
            updated.unpersist()

    writer = (
        hourly_product_counts(facts_stream)
        .writeStream.outputMode("update")
        .foreachBatch(store_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_views(spark: SparkSession, counts_path: str, day: str | None = None) -> DataFrame:
    """Current hourly counts; none when nothing was counted yet.

    The counts are partitioned by day, so asking for one ``day`` reads only
    that day's files.
    """
    stored = read_or_empty(spark, counts_path, HOURLY)
    if day is not None:
        stored = stored.where(F.col("date_key") == F.lit(day).cast("date"))
    return _current_counts(stored, "date_key", "hour_of_day", "product_id")


def start_daily_top_products(
    facts_stream: DataFrame, counts_path: str, top_path: str, checkpoint: str, k: int = 10, available_now: bool = False
):
    """Keep each local day's ``k`` most viewed products in ``top_path``.

    A micro-batch stores its changed (day, product) counts, then re-ranks only
    the days it touched: their counts are ranked with a per-day limit that
    Spark applies before the shuffle, and written over those days' partitions
    of the ranking table.
    """
    counts = (
        facts_stream.where(F.col("date_key").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("date_key", "product_id")
        .agg(F.count(F.lit(1)).alias("view_count"))
    )

    def rank_batch(updated: DataFrame, batch_id: int) -> None:
        updated = updated.persist()
        try:
            _rank(updated, batch_id)
        finally:
            updated.unpersist()

    def _rank(updated: DataFrame, batch_id: int) -> None:
        _store_counts(updated, batch_id, stream_name_for(checkpoint), counts_path, DAILY)
        current = _current_counts(_stored_days(updated, counts_path, DAILY), "date_key", "product_id")
        ranked = top_k_per_group(current, "date_key", "view_count", "product_id", k)
        _overwrite_partitions(ranked.select("rank", "product_id", "view_count", "date_key"), top_path, "date_key")

    writer = counts.writeStream.outputMode("update").foreachBatch(rank_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_top_products(spark: SparkSession, top_path: str) -> DataFrame:
    ranked = read_or_empty(spark, top_path, "rank int, product_id string, view_count long, date_key date")
    return ranked.select("date_key", "rank", "product_id", "view_count")
