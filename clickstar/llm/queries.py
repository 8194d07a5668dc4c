"""The operators of this subpackage applied to a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.backoff import score_likelihood
from clickstar.llm.contamination import find_contained_items
from clickstar.llm.factorisation import score_quality
from clickstar.llm.infilling import infill, restored_text
from clickstar.llm.mixing import WORD_COUNT, mix_sources
from clickstar.llm.packing import pack, token_pieces
from clickstar.llm.periodic import collapse_runs
from clickstar.llm.perplexity import judge_documents
from clickstar.llm.positions import with_positions
from clickstar.llm.repeats import remove_repeats
from clickstar.llm.sharding import assign_shards
from clickstar.llm.signature_tree import near_duplicate_groups
from clickstar.sources.tables import read_table


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Weights 3, 1, 2 in turn over the sources by code point, null last."""
    order = [F.col("source").isNull(), F.col("source")]
    weight = F.element_at(F.array(*map(F.lit, (3, 1, 2))), (F.col("_at") % 3 + 1).cast("int"))
    return with_positions(sources, order, "_at").withColumn("weight", weight).drop("_at")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of 150 % of all words, each source at most twice."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", F.expr(WORD_COUNT).cast("bigint").alias("size"))
    mix = mix_sources(docs, rotating_weights, share=1.5, epochs=2.0)
    taken = (F.col("size") * F.col("repeats")).alias("taken")
    return mix.select("doc_id", "size", "source", "source_size", "target", taken, "repeats")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, and which."""
    return find_contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned without the fifth of the ids that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's word sequence is under a model of all documents."""
    return score_likelihood(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without passages that occur elsewhere, and its digest."""
    texts = remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return texts.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics, perplexity and verdict for every document."""
    return judge_documents(read_table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in one of 16 shards with equal counts and mixtures."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    rows = read_table(spark, tables_dir, "documents").select("doc_id", "source", size.alias("size"), crc.alias("text_crc32"))
    return assign_shards(rows, shards=16).select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 1,024 tokens."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"))
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


# Of the runs by start and period, the first with the greatest exact ratio of length to period.
MOST_REPEATED = """aggregate(runs, get(runs, 0), (best, r) ->
    CASE WHEN r.length * best.period > best.length * r.period THEN r ELSE best END)"""
RUN_LINES = "array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')"


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document, the most repeated one, and digests of all runs and of the text without repetitions."""
    found = collapse_runs(docs).withColumn("most", F.expr(MOST_REPEATED))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.expr(RUN_LINES), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document was rearranged for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    texts = infill(read_table(spark, tables_dir, "documents"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(F.col("form"), F.col("output")), 256).alias("restored_sha256")
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
