"""Mix sources to target weights, repeating scarce ones up to a number of epochs.

Targets are filled like vessels of different width: words are shared in
proportion to the weights, a source that would exceed its maximum is clamped
there, and the excess is shared among the others until none is above.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.grouping import cut

WORD_COUNT = r"coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0)"
BUCKET_BITS = 12  # a source's seeded order is summed in 4,096 steps


def fill_targets(sources: DataFrame, total: float, epochs: float) -> DataFrame:
    """Add target (double) to a table of sources with size and weight.

    Weights are not negative.  Targets add up to ``total`` unless every source
    with a weight is at its maximum, ``epochs`` times its size.
    """
    most, weight = F.col("size") * float(epochs), F.coalesce(F.col("weight"), F.lit(0)).cast("double")
    level = 0.0
    while True:
        full = most <= weight * level
        clamped, open_weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, weight))).first()
        if not open_weight:
            return sources.withColumn("target", F.when(weight > 0, most).otherwise(0.0))
        following = (total - (clamped or 0.0)) / open_weight
        if following <= level:
            return sources.withColumn("target", F.least(most, weight * level))
        level = following


def plan_repeats(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """How often each source's rows are taken: whole passes, then a seeded part of one.

    ``rows`` has source, size and turn (a seeded hash that orders a source's
    rows); ``targets`` has source, size and target.  Adds passes (int) and
    last_turn: rows up to that turn are taken once more, which brings the
    source within half a row of its target.
    """
    passes = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0).cast("int")
    plan = targets.withColumn("passes", passes).withColumn("_more", F.col("target") - F.col("passes") * F.col("size"))
    bucket = F.shiftright("turn", 64 - BUCKET_BITS)
    steps = rows.groupBy("source", bucket.alias("_bucket")).agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    step = steps.alias("s").join(plan.alias("p"), F.expr("s.source <=> p.source AND _before < _more AND _before + _words >= _more"))
    step = step.select("s.source", "_bucket", (F.col("_more") - F.col("_before")).alias("_left"))
    inside = Window.partitionBy("s.source").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    last = (
        rows.alias("r")
        .join(step.alias("s"), F.expr(f"r.source <=> s.source AND shiftright(turn, {64 - BUCKET_BITS}) = _bucket"))
        .select("s.source", "turn", "_left", "_bucket", "size", F.coalesce(F.sum("size").over(inside), F.lit(0)).alias("_sum"))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("_sum") + F.col("size") / 2 <= F.col("_left"), F.col("turn"))).alias("_turn"),
            (F.shiftleft(F.first("_bucket"), 64 - BUCKET_BITS) - 1).alias("_below"),
        )
        .select("source", F.coalesce("_turn", "_below").alias("last_turn"))
    )
    return plan.alias("p").join(last.alias("l"), F.expr("p.source <=> l.source"), "left").select("p.*", "last_turn").drop("_more")


def mix_sources(rows: DataFrame, weights: Callable[[DataFrame], DataFrame], share: float, epochs: float, seed: int = 0) -> DataFrame:
    """Decide how often a mix takes each row.

    ``rows`` needs doc_id, source and size (in words, not null); other columns
    are carried along and not moved.  ``weights`` adds a column weight to the
    table of sources (source, size).  The mix holds ``share`` times all words,
    and no source more than ``epochs`` times its own.  Adds source_size and
    target of the row's source, and repeats (int).  A null source is a source
    of its own; rows equal in id and size are taken equally often.
    """
    turn = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), F.col("size").cast("bigint"))
    narrow = cut(rows.select("doc_id", "source", F.col("size").cast("bigint").alias("size"), turn.alias("turn")))
    sources = cut(weights(narrow.groupBy("source").agg(F.sum("size").alias("size"))))
    total = share * (sources.agg(F.sum("size")).first()[0] or 0)
    plan = cut(plan_repeats(narrow, fill_targets(sources, total, epochs)))
    repeats = F.col("passes") + F.coalesce(turn <= F.col("last_turn"), F.lit(False)).cast("int")
    plan = plan.select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target", "passes", "last_turn")
    return (
        rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("repeats", repeats)
        .drop("_source", "passes", "last_turn")
    )


def repeat_documents(docs: DataFrame, weights: Callable[[DataFrame], DataFrame], share: float, epochs: float, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, source, text and any others) with each row as often as the mix takes it."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source", F.expr(WORD_COUNT).alias("size"))
    mix = mix_sources(rows, weights, share, epochs, seed)
    return mix.select("row", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select("row.*")
