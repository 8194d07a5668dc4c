"""Broker records: the live topic as a stream, or a stored copy of it.

The live source is whatever ``readStream`` format the cluster provides (Kafka
in production) and its options - servers, security settings, the topic - are
passed straight through.  They are never logged: they can hold credentials.
A stored log (the topic's records written as Parquet) has the same columns and
serves backfills, tests and replays.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clickstar.schema import RECORD_SCHEMA

RECORD_COLUMNS = ("topic", "partition", "offset", "key", "value", "timestamp")


def read_event_stream(
    spark: SparkSession,
    source_format: str = "kafka",
    options: Mapping[str, str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Unbounded DataFrame of raw broker records; nothing is filtered.

    With ``source_format="kafka"`` the options are the connector's
    (``kafka.bootstrap.servers``, ``subscribe``, ``maxOffsetsPerTrigger`` ...).
    With a file format (``parquet``) ``path`` names a folder or glob of stored
    records and ``maxFilesPerTrigger`` bounds each micro-batch.
    """
    reader = spark.readStream.format(source_format)
    if source_format != "kafka":
        reader = reader.schema(RECORD_SCHEMA)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    stream = reader.load(path) if path is not None else reader.load()
    return stream.select(*RECORD_COLUMNS)


def spread_records(records: DataFrame) -> DataFrame:
    """Spread a bounded set of records over all cores before decoding.

    Decoding and labelling are CPU work per record.  A log held in a few
    large row groups arrives in fewer partitions than there are cores; then
    the records are dealt round-robin to ``defaultParallelism`` partitions.
    A large log already has far more partitions than cores and is left as is,
    with no shuffle.
    """
    try:
        target = records.sparkSession.sparkContext.defaultParallelism
        current = records.rdd.getNumPartitions()
    except (AttributeError, NotImplementedError):
        # A Spark Connect session exposes no partition count; leave it as is.
        return records
    return records.repartition(target) if current < target else records


def read_broker_log(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """Stored broker records as a bounded DataFrame."""
    records = spark.read.parquet(path).select(*RECORD_COLUMNS)
    return spread_records(records) if spread else records
