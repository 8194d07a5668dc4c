"""Live counts from a stream cut into several micro-batches equal batch counts."""

import pytest
from pyspark.sql import functions as F

from clickstar.functions.times import date_key_of, hour_of_day_of
from clickstar.operators.decode import decode_events
from clickstar.operators.topk import top_k_per_group
from clickstar.sources.broker import read_broker_log, read_event_stream
from clickstar.sources.tables import table_path
from clickstar.streaming import live
from tests.compare import as_multiset, data_dir


@pytest.fixture(scope="module")
def split_log(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("live") / "log")
    log = read_broker_log(spark, table_path(data_dir("odd"), "event_log"))
    log.repartitionByRange(4, "partition", "offset").write.parquet(folder)
    return folder


def fact_stream(spark, folder):
    stream = read_event_stream(spark, "parquet", {"maxFilesPerTrigger": "1"}, path=folder)
    return decode_events(stream).select("local_time", "product_id").withColumn("date_key", date_key_of("local_time"))


def batch_facts(spark):
    events = decode_events(read_broker_log(spark, table_path(data_dir("odd"), "event_log")))
    return events.withColumn("date_key", date_key_of("local_time"))


def test_hourly_views(spark, split_log, tmp_path):
    query = live.start_hourly_views(fact_stream(spark, split_log), str(tmp_path / "log"), str(tmp_path / "cp"), True)
    query.awaitTermination()
    got = live.read_hourly_views(spark, str(tmp_path / "log")).collect()
    expected = (
        batch_facts(spark).where(F.col("product_id").isNotNull())
        .groupBy("date_key", hour_of_day_of("local_time").alias("hour_of_day"), "product_id")
        .agg(F.count("*").alias("view_count")).collect()
    )
    assert as_multiset(got) == as_multiset(expected)
    day = next(r["date_key"] for r in expected if r["date_key"] is not None)
    versions = spark.read.parquet(str(tmp_path / "log")).select("date_key", "version").distinct().groupBy("date_key").count()
    assert versions.agg(F.max("count")).first()[0] == 2  # of four batches
    one_day = live.read_hourly_views(spark, str(tmp_path / "log"), str(day)).collect()
    assert as_multiset(one_day) == as_multiset([r for r in expected if r["date_key"] == day])


def test_daily_top_products(spark, split_log, tmp_path):
    query = live.start_daily_top_products(
        fact_stream(spark, split_log), str(tmp_path / "log"), str(tmp_path / "top"), str(tmp_path / "cp"), 10, True
    )
    query.awaitTermination()
    got = live.read_daily_top_products(spark, str(tmp_path / "top")).collect()
    counts = (
        batch_facts(spark).where(F.col("date_key").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("date_key", "product_id").agg(F.count("*").alias("view_count"))
    )
    expected = top_k_per_group(counts, "date_key", "view_count", "product_id", 10).select(
        "date_key", "rank", "product_id", "view_count").collect()
    assert as_multiset(got) == as_multiset(expected)


def test_a_new_checkpoint_loses_no_counts(spark, tmp_path):
    counts = str(tmp_path / "log")
    assert live.read_hourly_views(spark, counts).isEmpty()
    log = read_broker_log(spark, table_path(data_dir("odd"), "event_log"))
    for n, part in enumerate([log.where("partition < 3"), log.where("partition >= 3 OR partition IS NULL")]):
        folder = str(tmp_path / f"part{n}")
        part.write.parquet(folder)
        live.start_hourly_views(fact_stream(spark, folder), counts, str(tmp_path / f"cp{n}"), True).awaitTermination()
    counted = live.read_hourly_views(spark, counts).agg(F.sum("view_count")).first()[0]
    assert counted == batch_facts(spark).where(F.col("product_id").isNotNull()).count()
