"""From raw documents to training shards: five stages over the table documents.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and its result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.contamination import without_leaks
from clickstar.llm.mixing import repeat_documents
from clickstar.llm.perplexity import keep_good_documents
from clickstar.llm.sharding import shard_documents
from clickstar.llm.signature_tree import one_of_each_group
from clickstar.runtime import new_work_dir
from clickstar.sources.tables import read_table

SHARDS = 16


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop short, repetitive and improbable texts."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def smoothed_weights(sources: DataFrame) -> DataFrame:
    """Weight each source by its size to the power 0.8, which lifts small sources."""
    return sources.withColumn("weight", F.pow("size", F.lit(0.8)))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights in a mix of 150 % of all words."""
    return repeat_documents(docs, smoothed_weights, share=1.5, epochs=2.0)


def sharding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in a shard; all shards have the same mixture."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("sharding", sharding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table documents, storing each result in a folder of its own."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
