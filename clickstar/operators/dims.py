"""Dimension tables: build, deduplicate, insert-only merge, calendar.

The agent and domain dimensions are insert-only (first write wins): a key
already stored is never rewritten, even when its labels would now differ.
A NULL key is treated as one key, so however the events are batched at most
one NULL-key row is ever added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.operators.enrich import agent_labels, host_labels
from clickstar.functions.agents import AgentRules


def dedup_by_key(table: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per key (NULL keys form one group); the smallest values win.

    ``min`` over a struct compares field by field in code-point order with
    NULLs first, so the survivor is the same in every run and plans as a hash
    aggregate with a map-side partial step.
    """
    picked = F.min(F.struct(*[F.col(v) for v in values])).alias("_v")
    return table.groupBy(key).agg(picked).select(key, *[F.col(f"_v.{v}").alias(v) for v in values])


def agent_dimension(labels: DataFrame, kind: str) -> DataFrame:
    """The ``kind`` (browser or os) dimension from labelled distinct agents."""
    key, family, version = f"{kind}_key", f"{kind}_family", f"{kind}_version"
    return dedup_by_key(labels.select(key, family, version), key, [family, version])


def dim_browser(decoded: DataFrame, rules: AgentRules) -> DataFrame:
    """One row per browser key seen (NULL key when some agent is NULL).

    Labels depend on the agent only, so the distinct agents are classified,
    not every event.
    """
    return agent_dimension(agent_labels(decoded, rules), "browser")


def dim_os(decoded: DataFrame, rules: AgentRules) -> DataFrame:
    """One row per OS key seen (NULL key when some agent is NULL)."""
    return agent_dimension(agent_labels(decoded, rules), "os")


def dim_tld(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per domain label seen, '' and NULL included, with its country."""
    labelled = host_labels(decoded, catalog)  # one row per distinct host
    return dedup_by_key(labelled.select("tld", "country_name"), "tld", ["country_name"])


def new_members(candidates: DataFrame, stored: DataFrame, key: str | list[str]) -> DataFrame:
    """Candidate rows whose key, of one or several columns, is not stored yet.

    A NULL matches a NULL in every key column.  Spark plans the null-safe anti
    join as a hash join on the key plus NULL flags, and the stored side is only
    the distinct keys.
    """
    keys = [key] if isinstance(key, str) else key
    stored_keys = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in keys]).distinct()
    same = reduce(Column.__and__, [candidates[k].eqNullSafe(stored_keys[f"_stored_{k}"]) for k in keys])
    return candidates.join(stored_keys, same, "left_anti")


def merge_insert_only(candidates: DataFrame, stored: DataFrame, key: str | list[str]) -> DataFrame:
    """The dimension after an insert-only merge: stored rows plus new keys."""
    new_rows = new_members(candidates, stored, key)
    return stored.unionByName(new_rows.select(*stored.columns))


def dim_store(facts: DataFrame) -> DataFrame:
    """The stores on each country site, with the first day they were seen."""
    return facts.groupBy("store_id", "tld").agg(F.min("date_key").alias("first_day"))


def names_with_days(older: DataFrame, newer: DataFrame, change_day: str) -> DataFrame:
    """Country names with the days on which they hold: those of ``newer`` from ``change_day`` on, those of ``older`` before.

    Both tables need tld and country_name.  Returns tld, country_name, first_day and
    last_day, NULL where the name has no first or last day.  A domain that one table
    lacks, or that both name alike, has one row.
    """
    old = dedup_by_key(older, "tld", ["country_name"]).select("tld", F.struct("country_name").alias("_old"))
    new = dedup_by_key(newer, "tld", ["country_name"]).select("tld", F.struct("country_name").alias("_new"))
    name = lambda source, first, last: F.struct(
        F.coalesce(*source)["country_name"].alias("country_name"), first.cast("date").alias("first_day"), last.cast("date").alias("last_day")
    )
    always, change = F.lit(None), F.lit(change_day).cast("date")
    renamed = F.array(name([F.col("_old")], always, F.date_sub(change, 1)), name([F.col("_new")], change, always))
    one = F.array(name([F.col("_new"), F.col("_old")], always, always))
    names = F.when(F.col("_old") != F.col("_new"), renamed).otherwise(one)
    return old.join(new, "tld", "full").select("tld", F.inline(names))


def dim_date(facts: DataFrame) -> DataFrame:
    """Calendar rows for every day from the first to the last ``date_key``.

    Only the two bounds are aggregated; the days between are generated from
    them, so the output is one row per calendar day however many facts exist.
    """
    bounds = facts.agg(F.min("date_key").alias("first"), F.max("date_key").alias("last"))
    days = bounds.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("date_key")
    )
    dow = F.dayofweek("date_key")  # 1 = Sunday ... 7 = Saturday
    return days.select(
        "date_key",
        F.date_format("date_key", "yyyy-MM-dd").alias("full_date"),
        F.date_format("date_key", "EEEE").alias("day_of_week"),
        F.date_format("date_key", "EEE").alias("day_of_week_short"),
        F.date_format("date_key", "yyyy-MM").alias("year_month"),
        F.date_format("date_key", "MM").alias("month"),
        F.date_format("date_key", "yyyy").alias("year"),
        F.year("date_key").cast("int").alias("year_number"),
        F.when(dow.isin(1, 7), "weekend").otherwise("weekday").alias("is_weekday_or_weekend"),
    )
