"""Traffic reports over the stored star schema.

Every fact is a view, whatever its ``collection``; repeated rows and repeated
event ids each count.  Daily reports filter on ``date_key`` first, which Spark
pushes into the Parquet scan (and prunes partitions of a date-partitioned
fact table).  Dimension lookups are deduplicated on their key and broadcast
after a size check, so a left join never multiplies facts.  Counting uses
hash aggregation with a map-side partial step, which also absorbs hot keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.times import hour_of_day_of
from clickstar.functions.urls import page_host_of
from clickstar.operators.lookup import bounded_broadcast, unique_lookup
from clickstar.operators.topk import top_k

def _views():
    return F.count(F.lit(1)).alias("view_count")


def day_literal(day: str | dt.date | None) -> Column:
    """The report day as a DATE column; None means today's date."""
    if day is None:
        return F.current_date()
    return F.lit(str(day)).cast("date")


def facts_for_day(facts: DataFrame, day: str | dt.date | None = None) -> DataFrame:
    """All facts whose ``date_key`` equals ``day`` (NULL never matches)."""
    return facts.where(F.col("date_key") == day_literal(day))


def product_history(facts: DataFrame, product_id: str) -> DataFrame:
    """All facts about one product, of any day and none; a warehouse of files reads only the pages that hold it."""
    return facts.where(F.col("product_id") == product_id)


def _with_country(facts: DataFrame, dim_tld: DataFrame) -> DataFrame:
    lookup = bounded_broadcast(unique_lookup(dim_tld, "tld", ["country_name"]))
    return facts.join(lookup, "tld", "left")


def _with_agent_labels(facts: DataFrame, dim_browser: DataFrame, dim_os: DataFrame) -> DataFrame:
    browsers = bounded_broadcast(unique_lookup(dim_browser, "browser_key", ["browser_family", "browser_version"]))
    systems = bounded_broadcast(unique_lookup(dim_os, "os_key", ["os_family", "os_version"]))
    return facts.join(browsers, "browser_key", "left").join(systems, "os_key", "left")


def top_products(facts: DataFrame, day: str | dt.date | None = None, k: int = 10) -> DataFrame:
    """The day's ``k`` most viewed products (NULL product left out)."""
    counted = (
        facts_for_day(facts, day).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(_views())
    )
    return top_k(counted, "view_count", "product_id", k)


def top_countries(facts: DataFrame, dim_tld: DataFrame, day: str | dt.date | None = None, k: int = 10) -> DataFrame:
    """The day's ``k`` top countries of the site's domain (uk and gb add up)."""
    day_facts = facts_for_day(facts, day).select("tld")
    counted = (
        _with_country(day_facts, dim_tld).where(F.col("country_name").isNotNull()).groupBy("country_name").agg(_views())
    )
    return top_k(counted, "view_count", "country_name", k)


def top_referrers(facts: DataFrame, day: str | dt.date | None = None, k: int = 5) -> DataFrame:
    """The day's ``k`` top referrers by exact URL text (NULL and '' left out)."""
    counted = (
        facts_for_day(facts, day)
        .where(F.col("referrer_url").isNotNull() & (F.col("referrer_url") != ""))
        .groupBy("referrer_url")
        .agg(_views())
    )
    return top_k(counted, "view_count", "referrer_url", k)


def store_views_by_country(facts: DataFrame, dim_tld: DataFrame, country: str = "Viet Nam") -> DataFrame:
    """Views per store in one country over all days, most viewed first.

    The country's labels are a handful of rows, so the facts are semi-joined
    against them (broadcast) before counting.
    """
    labels = unique_lookup(dim_tld, "tld", ["country_name"]).where(F.col("country_name") == country).select("tld")
    in_country = facts.select("tld", "store_id").join(bounded_broadcast(labels), "tld", "left_semi")
    counted = in_country.groupBy("store_id").agg(_views())
    return counted.orderBy(F.col("view_count").desc(), F.col("store_id").asc_nulls_last())


def product_hourly_views(
    facts: DataFrame, day: str | dt.date | None = None, product_id: str = "90736"
) -> DataFrame:
    """One product's views by wall-clock hour of the day; empty hours absent."""
    rows = facts_for_day(facts, day).where(F.col("product_id") == product_id)
    counted = rows.groupBy("date_key", hour_of_day_of("local_time").alias("hour_of_day")).agg(_views())
    return counted.orderBy(F.col("hour_of_day").asc_nulls_last())


def browser_os_hourly_views(
    facts: DataFrame, dim_browser: DataFrame, dim_os: DataFrame, day: str | dt.date | None = None
) -> DataFrame:
    """The day's views by hour, browser family and OS family (versions roll up).

    Facts whose key is NULL or missing from a dimension still count, under a
    NULL family, so the counts sum to the day's facts.
    """
    day_facts = facts_for_day(facts, day).select("date_key", "local_time", "browser_key", "os_key")
    labelled = _with_agent_labels(day_facts, dim_browser, dim_os)
    keys = ["date_key", "hour_of_day", "browser_family", "os_family"]
    counted = labelled.withColumn("hour_of_day", hour_of_day_of("local_time")).groupBy(*keys).agg(_views())
    return counted.orderBy(*[F.col(c).asc_nulls_last() for c in keys])


def daily_store_views(facts: DataFrame) -> DataFrame:
    """Views per (date_key, store_id) over the whole table, NULL groups kept."""
    return facts.groupBy("date_key", "store_id").agg(_views())


def country_daily_views(facts: DataFrame, dim_tld: DataFrame) -> DataFrame:
    """Views per (date_key, country_name); NULL day and NULL country kept."""
    return _with_country(facts.select("date_key", "tld"), dim_tld).groupBy("date_key", "country_name").agg(_views())


def facts_per_day(facts: DataFrame) -> DataFrame:
    """Facts and distinct non-NULL event ids per local day (NULL day kept).

    The distinct count is exact: Spark expands it into a two-level aggregate
    keyed by (day, id), so no day's ids are gathered in a single task.
    """
    return facts.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("facts"), F.count_distinct("id").alias("distinct_ids")
    )


def fact_with_country(facts: DataFrame, dim_tld: DataFrame) -> DataFrame:
    """Every fact plus the country of its domain label (NULL when unknown)."""
    return _with_country(facts, dim_tld).select(*facts.columns, "country_name")


def fact_with_agent_labels(facts: DataFrame, dim_browser: DataFrame, dim_os: DataFrame) -> DataFrame:
    """Every fact plus browser and OS family and version from the dimensions."""
    labelled = _with_agent_labels(facts, dim_browser, dim_os)
    return labelled.select(*facts.columns, "browser_family", "browser_version", "os_family", "os_version")


def collection_daily_counts(facts: DataFrame) -> DataFrame:
    """Events per (date_key, collection): the event mix behind the view counts.

    Reports count every event as a view; this shows which event types they
    are made of, day by day.  NULL day and NULL collection are kept.
    """
    return facts.groupBy("date_key", "collection").agg(F.count(F.lit(1)).alias("events"))


def daily_active_devices(facts: DataFrame, dim_tld: DataFrame) -> DataFrame:
    """Distinct devices and events per (date_key, country_name) of the site.

    The distinct count is exact and spreads over (day, country, device)
    before counting, so a busy day or country is not gathered in one task.
    """
    labelled = _with_country(facts.select("date_key", "tld", "device_id"), dim_tld)
    return labelled.groupBy("date_key", "country_name").agg(
        F.count_distinct("device_id").alias("devices"), F.count(F.lit(1)).alias("events")
    )


def referrer_host_views(facts: DataFrame) -> DataFrame:
    """Views per (date_key, referrer_host) over the whole fact table.

    Exact referrer URLs split one source into many rows (paths, tracking
    queries, case); the host, taken with the same rule as page hosts, groups
    them.  Facts with a NULL or empty referrer are left out.
    """
    referred = facts.where(F.col("referrer_url").isNotNull() & (F.col("referrer_url") != ""))
    return referred.groupBy("date_key", page_host_of("referrer_url").alias("referrer_host")).agg(_views())


def views_by_dated_country(facts: DataFrame, names: DataFrame) -> DataFrame:
    """Views per day and domain with the country name that held on the day; a fact without a day takes the latest name.

    ``names`` is a table of ``names_with_days``.
    """
    views = facts.groupBy("date_key", "tld").agg(_views())
    day = F.coalesce("date_key", F.lit("9999-12-31").cast("date"))
    holds = (day >= F.coalesce("first_day", day)) & (day <= F.coalesce("last_day", day))
    names = bounded_broadcast(names.withColumnRenamed("tld", "_tld"))
    return views.join(names, (F.col("tld") == F.col("_tld")) & holds, "left").select("date_key", "tld", "country_name", "view_count")


def daily_visitor_sketches(facts: DataFrame, dim_tld: DataFrame) -> DataFrame:
    """One sketch of the different devices per day and country, of at most 16 KB however many they are."""
    seen = _with_country(facts.where("device_id IS NOT NULL AND date_key IS NOT NULL").select("date_key", "tld", "device_id"), dim_tld)
    return seen.groupBy("date_key", "country_name").agg(F.hll_sketch_agg("device_id", F.lit(14)).alias("visitors"))


def visitors_in_period(sketches: DataFrame, periods: list[tuple[str, str]]) -> DataFrame:
    """Different visitors per country in ranges of days, both ends included, from ``daily_visitor_sketches`` alone.

    A device counts once per range and country, whatever its days.  The
    standard error is below 1 %.
    """
    ranges = F.array(*[F.struct(F.lit(a).cast("date").alias("first_day"), F.lit(b).cast("date").alias("last_day")) for a, b in periods])
    rows = sketches.select("*", F.inline(ranges)).where(F.col("date_key").between(F.col("first_day"), F.col("last_day")))
    merged = rows.groupBy("first_day", "last_day", "country_name").agg(F.hll_union_agg("visitors").alias("visitors"))
    return merged.withColumn("visitors", F.hll_sketch_estimate("visitors"))
