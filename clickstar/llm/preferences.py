"""Preference data for chat models: one prompt and two masked completions per pair of conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, END = "<|im_start|>", "<|im_end|>"


def render(turns: Column, trained_role: str) -> Column:
    """Turns as text segments, each marked whether it is trained on: what ``trained_role`` says and its end mark."""

    def parts(turn: Column) -> Column:
        said = F.struct(F.concat(turn["text"], F.lit(END)).alias("text"), (turn["role"] == trained_role).alias("trained"))
        head = F.struct(F.concat(F.lit(HEAD), turn["role"], F.lit("\n")).alias("text"), F.lit(False).alias("trained"))
        return F.array(head, said, F.struct(F.lit("\n").alias("text"), F.lit(False).alias("trained")))

    return F.flatten(F.transform(turns, parts))


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format pairs of conversations for preference training.

    ``turns`` has pair_id, side ('chosen' or 'rejected'), turn, role and text;
    other columns are ignored.  The longest run of turns that both sides begin
    with is rendered once, as prompt.  What follows on each side becomes an array of
    segments (text, trained), which joined to the prompt give the whole
    conversation back.

    Returns pair_id, prompt_turns, prompt, chosen and rejected.  Repeated rows
    count once; turns with one number are ordered by role and text.  A null
    role or text is empty, a missing side a conversation without turns, and
    equal sides give empty completions.  Rows without a pair_id are left out.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turn = F.struct("turn", blank("role"), blank("text"))
    side = lambda name: F.sort_array(F.collect_set(F.when(F.col("side") == name, turn))).alias(name)
    pairs = turns.where("pair_id is not null").groupBy("pair_id").agg(side("chosen"), side("rejected"))
    differs = F.zip_with("chosen", "rejected", lambda a, b: ~F.struct(a["role"], a["text"]).eqNullSafe(F.struct(b["role"], b["text"])))
    first = F.array_position(differs, True)
    common = F.when(first == 0, F.size("chosen")).otherwise(first - 1).cast("int")
    pairs = pairs.withColumn("prompt_turns", common)
    rest = lambda name: render(F.slice(name, F.col("prompt_turns") + 1, F.size(name)), trained_role).alias(name)
    prompt = F.array_join(F.transform(render(F.slice("chosen", 1, F.col("prompt_turns")), trained_role), lambda s: s["text"]), "")
    return pairs.select("pair_id", "prompt_turns", prompt.alias("prompt"), rest("chosen"), rest("rejected"))
