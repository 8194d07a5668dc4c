"""Runnable jobs over a folder of tables, one per question the team asks.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the broker
log (``event_log.parquet``), the rule and catalog lookups and the stored star
schema, and returns a lazy DataFrame.  Daily reports run for ``REPORT_DAY``
unless given another ``day`` (``None`` means today).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.agents import AgentRules
from clickstar.functions.sql import register_sql_functions
from clickstar.functions.times import date_key_of, hour_of_day_of
from clickstar.functions.urls import page_host_of
from clickstar.operators import dims, quality
from clickstar.operators.decode import decode_events, parse_records
from clickstar.operators.enrich import (
    agent_labels as label_agents,
    classify_browser as classify_browser_op,
    classify_os as classify_os_op,
    enrich_country as enrich_country_op,
    enrich_events as enrich_events_op,
    enrich_tld as enrich_tld_op,
    enrich_user_agent as enrich_user_agent_op,
    host_labels,
    label_hosts,
)
from clickstar.operators.facts import fact_event as fact_event_op
from clickstar.operators.facts import option_items as option_items_op
from clickstar.operators.together import products_viewed_together
from clickstar.operators.topk import heavy_hitters
from clickstar.plans import reports, visits
from clickstar.sources.broker import read_broker_log
from clickstar.sources.tables import read_table, table_path

REPORT_DAY = "2025-02-14"
MESSAGES_REPORT_DAY = "2025-03-15"


# -- inputs --------------------------------------------------------------------


def broker_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_broker_log(spark, table_path(tables_dir, "event_log"))


def agent_rules(spark: SparkSession, tables_dir: str) -> AgentRules:
    return AgentRules.from_table(read_table(spark, tables_dir, "agent_rules"))


def tld_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tld_catalog")


def stored_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_fact_event")


def stored_dim(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, f"stored_dim_{name}")


def decoded(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    return decode_events(broker_log(spark, tables_dir), keep)


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_events_op(decoded(spark, tables_dir), agent_rules(spark, tables_dir), tld_catalog(spark, tables_dir))


def new_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_event_op(enriched(spark, tables_dir))


# -- decoding and enrichment ---------------------------------------------------


def decode_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted broker record as the 14 typed event fields, with its partition and offset."""
    return decoded(spark, tables_dir)


def derive_date_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's local day, read from the local time text (not the epoch timestamp)."""
    return decoded(spark, tables_dir).select("partition", "offset", "local_time", date_key_of("local_time").alias("date_key"))


def derive_hour_of_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's wall-clock hour, read from the local time text without zone."""
    return decoded(spark, tables_dir).select(
        "partition", "offset", "local_time", hour_of_day_of("local_time").alias("hour_of_day")
    )


def classify_browser_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser family and version of each event, from the ordered agent rules."""
    events = decoded(spark, tables_dir).select("partition", "offset", "user_agent")
    return classify_browser_op(events, agent_rules(spark, tables_dir))


def classify_os_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating-system family and version of each event, from the ordered agent rules."""
    events = decoded(spark, tables_dir).select("partition", "offset", "user_agent")
    return classify_os_op(events, agent_rules(spark, tables_dir))


def enrich_user_agent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six agent columns of each event: browser and OS labels and their surrogate keys."""
    events = decoded(spark, tables_dir).select("partition", "offset", "user_agent")
    return enrich_user_agent_op(events, agent_rules(spark, tables_dir))


def surrogate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct (kind, family, version) label pair in the log with its content-hash key."""
    labels = label_agents(decoded(spark, tables_dir), agent_rules(spark, tables_dir))
    browser = labels.select(F.lit("browser").alias("kind"), F.col("browser_family").alias("family"),
                            F.col("browser_version").alias("version"), F.col("browser_key").alias("surrogate_key"))
    os = labels.select(F.lit("os").alias("kind"), F.col("os_family").alias("family"),
                       F.col("os_version").alias("version"), F.col("os_key").alias("surrogate_key"))
    return browser.unionByName(os).distinct()


def enrich_tld_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's domain label: the last label of the page host when the catalog knows it."""
    events = decoded(spark, tables_dir).select("partition", "offset", "current_url")
    return enrich_tld_op(events, tld_catalog(spark, tables_dir))


def enrich_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's domain label and the country the catalog gives for it."""
    events = decoded(spark, tables_dir).select("partition", "offset", "current_url")
    return enrich_country_op(events, tld_catalog(spark, tables_dir)).drop("current_url")


def enrich_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events with agent labels, surrogate keys, domain label and country."""
    return enriched(spark, tables_dir)


def fact_event_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 17 fact-table columns of every accepted record."""
    return new_facts(spark, tables_dir)


def sql_parse_user_agent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL function parse_user_agent applied to every distinct agent in the log."""
    register_sql_functions(spark, agent_rules(spark, tables_dir), tld_catalog(spark, tables_dir))
    agents = decoded(spark, tables_dir).select("user_agent").distinct()
    return agents.select("user_agent", F.call_function("parse_user_agent", F.col("user_agent")).alias("info"))


def sql_get_tld_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL function get_tld applied to every distinct page URL in the log."""
    register_sql_functions(spark, agent_rules(spark, tables_dir), tld_catalog(spark, tables_dir))
    urls = decoded(spark, tables_dir).select("current_url").distinct()
    return urls.select("current_url", F.call_function("get_tld", F.col("current_url")).alias("info"))


def agent_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct user agent once, with its labels and event count."""
    return label_agents(decoded(spark, tables_dir), agent_rules(spark, tables_dir))


def domain_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct page host with its domain label, country and event count."""
    return host_labels(decoded(spark, tables_dir), tld_catalog(spark, tables_dir))


def unclassified_agents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents the rules label only as Other, with their traffic, to guide new rules."""
    labels = agent_labels_job(spark, tables_dir)
    other = (F.col("browser_family") == "Other") | (F.col("os_family") == "Other")
    return labels.where(F.col("user_agent").isNotNull() & other).select(
        "user_agent", "events", "browser_family", "os_family"
    )


def unmapped_domains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page hosts with no known domain label or no country, with their traffic."""
    hosts = domain_labels_job(spark, tables_dir)
    return hosts.where((F.col("tld") == "") | F.col("country_name").isNull()).select("host", "tld", "events")


# -- log quality -----------------------------------------------------------------


def repeated_event_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids seen on several decoded rows, separating resent records from copies."""
    return quality.repeated_event_ids(decoded(spark, tables_dir))


def replayed_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker positions stored more than once in the log."""
    return quality.replayed_messages(broker_log(spark, tables_dir))


def decode_quality_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker day: records, accepted, rejected, and accepted with unusable times."""
    return quality.decode_quality_by_day(parse_records(broker_log(spark, tables_dir)))


def late_events_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local day: events, and those the broker received two or more days later."""
    return quality.late_events_by_day(decoded(spark, tables_dir, keep=("partition", "offset", "timestamp")))


def field_type_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event field: accepted messages holding a JSON value of the wrong type."""
    return quality.field_type_violations(parse_records(broker_log(spark, tables_dir)))


# -- dimensions ------------------------------------------------------------------


def dim_browser_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The browser dimension of the log: one row per browser key."""
    return dims.dim_browser(decoded(spark, tables_dir), agent_rules(spark, tables_dir))


def dim_os_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The operating-system dimension of the log: one row per OS key."""
    return dims.dim_os(decoded(spark, tables_dir), agent_rules(spark, tables_dir))


def dim_tld_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The domain dimension of the log: one row per domain label, with its country."""
    return dims.dim_tld(decoded(spark, tables_dir), tld_catalog(spark, tables_dir))


def dimension_candidates(spark: SparkSession, tables_dir: str) -> dict[str, tuple[DataFrame, DataFrame, str]]:
    events = decoded(spark, tables_dir)
    rules = agent_rules(spark, tables_dir)
    return {
        "browser": (dims.dim_browser(events, rules), stored_dim(spark, tables_dir, "browser"), "browser_key"),
        "os": (dims.dim_os(events, rules), stored_dim(spark, tables_dir, "os"), "os_key"),
        "tld": (dims.dim_tld(events, tld_catalog(spark, tables_dir)), stored_dim(spark, tables_dir, "tld"), "tld"),
    }


def as_dimension_rows(name: str, df: DataFrame) -> DataFrame:
    """A dimension's rows in the shared long form: dimension, dim_key, label, version."""
    if name == "tld":
        return df.select(F.lit(name).alias("dimension"), F.col("tld").alias("dim_key"),
                         F.col("country_name").alias("label"), F.lit(None).cast("string").alias("version"))
    return df.select(F.lit(name).alias("dimension"), F.col(f"{name}_key").alias("dim_key"),
                     F.col(f"{name}_family").alias("label"), F.col(f"{name}_version").alias("version"))


def new_dim_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the log would add to each stored dimension.

    The rows of all three dimensions come out of one list of distinct agents
    and hosts, so the log is decoded once.
    """
    seen = decoded(spark, tables_dir).select("user_agent", page_host_of("current_url").alias("host")).distinct()
    labelled = label_hosts(enrich_user_agent_op(seen, agent_rules(spark, tables_dir)), tld_catalog(spark, tables_dir), "host")
    columns = ("dimension", "dim_key", "label", "version")
    row = lambda name, *values: F.struct(*[v.alias(c) for c, v in zip(columns, (F.lit(name), *values))])
    rows = F.array(
        *[row(name, *[F.col(f"{name}_{part}") for part in ("key", "family", "version")]) for name in ("browser", "os")],
        row("tld", F.col("tld"), F.col("country_name"), F.lit(None).cast("string")),
    )
    keys = ["dimension", "dim_key"]
    found = labelled.select(F.inline(rows)).groupBy(keys).agg(F.min(F.struct("label", "version")).alias("least"))
    stored = [as_dimension_rows(name, stored_dim(spark, tables_dir, name)) for name in ("browser", "os", "tld")]
    return dims.new_members(found, reduce(DataFrame.unionByName, stored), keys).select(*keys, "least.*")


def count_new_dim_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows the log would add to each stored dimension (three rows)."""
    counts = new_dim_keys_job(spark, tables_dir).groupBy("dimension").agg(F.count(F.lit(1)).alias("new_rows"))
    names = spark.createDataFrame([("browser",), ("os",), ("tld",)], "dimension string")
    return names.join(counts, "dimension", "left").select(
        "dimension", F.coalesce("new_rows", F.lit(0)).cast("long").alias("new_rows")
    )


def dedup_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored agent dimensions collapsed to one row per key, NULL key included."""
    browser = dims.dedup_by_key(stored_dim(spark, tables_dir, "browser"), "browser_key", ["browser_family", "browser_version"])
    os = dims.dedup_by_key(stored_dim(spark, tables_dir, "os"), "os_key", ["os_family", "os_version"])
    return as_dimension_rows("browser", browser).unionByName(as_dimension_rows("os", os))


def dim_date_for_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar dimension from the first to the last day of the stored facts."""
    return dims.dim_date(stored_facts(spark, tables_dir))


# -- visitors ------------------------------------------------------------------


def visitor_sessions_job(spark: SparkSession, tables_dir: str, pause: int = 1800) -> DataFrame:
    """Each visitor's events grouped into visits, with length, products seen and whether they bought."""
    return visits.visitor_sessions(stored_facts(spark, tables_dir), pause)


def purchase_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and day of first view, how many visitors went on to cart, checkout and purchase."""
    return visits.purchase_funnel(stored_facts(spark, tables_dir), stored_dim(spark, tables_dir, "tld"))


def purchase_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases credited to the outside site that last brought the visitor to the shop."""
    return visits.purchase_sources(stored_facts(spark, tables_dir))


# -- warehouse quality -----------------------------------------------------------


def _stored_dims(spark: SparkSession, tables_dir: str) -> dict[str, tuple[DataFrame, str]]:
    return {
        "browser": (stored_dim(spark, tables_dir, "browser"), "browser_key"),
        "os": (stored_dim(spark, tables_dir, "os"), "os_key"),
        "tld": (stored_dim(spark, tables_dir, "tld"), "tld"),
    }


def orphan_fact_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys with no row in their stored dimension, with their fact counts."""
    return quality.orphan_fact_keys(stored_facts(spark, tables_dir), _stored_dims(spark, tables_dir))


def duplicate_dim_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on two or more rows of a stored dimension, NULL key included."""
    return quality.duplicate_dim_keys(_stored_dims(spark, tables_dir))


def dim_key_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored agent-dimension rows whose key is not the hash of their labels."""
    return quality.dim_key_mismatches(
        {
            "browser": (stored_dim(spark, tables_dir, "browser"), "browser_key", "browser_family", "browser_version"),
            "os": (stored_dim(spark, tables_dir, "os"), "os_key", "os_family", "os_version"),
        }
    )


def surrogate_key_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys shared by different label pairs, stored or new."""
    labels = label_agents(decoded(spark, tables_dir), agent_rules(spark, tables_dir))
    pairs = {}
    for kind in ("browser", "os"):
        stored = stored_dim(spark, tables_dir, kind).select(
            F.col(f"{kind}_family").alias("family"), F.col(f"{kind}_version").alias("version")
        )
        seen = labels.select(F.col(f"{kind}_family").alias("family"), F.col(f"{kind}_version").alias("version"))
        pairs[kind] = stored.unionByName(seen)
    return quality.surrogate_key_collisions(pairs)


def stale_dim_tld_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored domain rows whose country differs from the current catalog."""
    return quality.stale_dim_tld_rows(stored_dim(spark, tables_dir, "tld"), tld_catalog(spark, tables_dir))


def days_touched_by_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local days whose reports change when the log is loaded, with new and stored counts."""
    fresh = new_facts(spark, tables_dir).groupBy("date_key").agg(F.count(F.lit(1)).alias("new_facts"))
    stored = stored_facts(spark, tables_dir).groupBy(F.col("date_key").alias("_day")).agg(
        F.count(F.lit(1)).alias("stored_facts")
    )
    joined = fresh.join(stored, fresh["date_key"].eqNullSafe(stored["_day"]), "left")
    return joined.select("date_key", "new_facts", F.coalesce("stored_facts", F.lit(0)).alias("stored_facts"))


# -- reports on the stored star schema --------------------------------------------


def top_products_job(spark: SparkSession, tables_dir: str, day: str | dt.date | None = REPORT_DAY) -> DataFrame:
    """The day's ten most viewed products."""
    return reports.top_products(stored_facts(spark, tables_dir), day)


def top_countries_job(spark: SparkSession, tables_dir: str, day: str | dt.date | None = REPORT_DAY) -> DataFrame:
    """The day's ten top countries of the shop site's domain."""
    return reports.top_countries(stored_facts(spark, tables_dir), stored_dim(spark, tables_dir, "tld"), day)


def top_referrers_job(spark: SparkSession, tables_dir: str, day: str | dt.date | None = REPORT_DAY) -> DataFrame:
    """The day's five top referring pages, by exact URL."""
    return reports.top_referrers(stored_facts(spark, tables_dir), day)


def store_views_by_country_job(spark: SparkSession, tables_dir: str, country: str = "Viet Nam") -> DataFrame:
    """Views per store in one country over all days, most viewed first."""
    return reports.store_views_by_country(stored_facts(spark, tables_dir), stored_dim(spark, tables_dir, "tld"), country)


def product_hourly_views_job(
    spark: SparkSession, tables_dir: str, day: str | dt.date | None = REPORT_DAY, product_id: str = "90736"
) -> DataFrame:
    """One product's views by wall-clock hour of the day."""
    return reports.product_hourly_views(stored_facts(spark, tables_dir), day, product_id)


def browser_os_hourly_views_job(spark: SparkSession, tables_dir: str, day: str | dt.date | None = REPORT_DAY) -> DataFrame:
    """The day's views by hour, browser family and OS family."""
    return reports.browser_os_hourly_views(
        stored_facts(spark, tables_dir), stored_dim(spark, tables_dir, "browser"), stored_dim(spark, tables_dir, "os"), day
    )


def facts_for_day_job(spark: SparkSession, tables_dir: str, day: str | dt.date | None = REPORT_DAY) -> DataFrame:
    """All stored facts of one day, read from that day's data only."""
    return reports.facts_for_day(stored_facts(spark, tables_dir), day)


def daily_store_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per day and store over the whole fact table."""
    return reports.daily_store_views(stored_facts(spark, tables_dir))


def country_daily_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per day and country over the whole fact table."""
    return reports.country_daily_views(stored_facts(spark, tables_dir), stored_dim(spark, tables_dir, "tld"))


def facts_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts and distinct event ids per local day."""
    return reports.facts_per_day(stored_facts(spark, tables_dir))


def fact_with_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored fact with the country of its domain."""
    return reports.fact_with_country(stored_facts(spark, tables_dir), stored_dim(spark, tables_dir, "tld"))


def fact_with_agent_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored fact with browser and OS labels from the dimensions."""
    return reports.fact_with_agent_labels(
        stored_facts(spark, tables_dir), stored_dim(spark, tables_dir, "browser"), stored_dim(spark, tables_dir, "os")
    )


def collection_daily_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per day and collection: the event mix behind the view counts."""
    return reports.collection_daily_counts(stored_facts(spark, tables_dir))


def daily_active_devices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices and events per day and site country."""
    return reports.daily_active_devices(stored_facts(spark, tables_dir), stored_dim(spark, tables_dir, "tld"))


def referrer_host_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per day and referring host, grouping a source's many referrer URLs."""
    return reports.referrer_host_views(stored_facts(spark, tables_dir))


def option_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product option chosen in each stored fact."""
    return option_items_op(stored_facts(spark, tables_dir))


def approx_top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter products of the whole fact table, counted within 0.1% in one pass."""
    facts = stored_facts(spark, tables_dir).where(F.col("product_id").isNotNull())
    return heavy_hitters(facts, "product_id", support=0.01, error=0.001)


def products_viewed_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product, the ten products that most of its visitors also looked at."""
    return products_viewed_together(stored_facts(spark, tables_dir))


def top_countries_from_messages_job(
    spark: SparkSession, tables_dir: str, day: str | dt.date | None = MESSAGES_REPORT_DAY
) -> DataFrame:
    """The day's top countries straight from the broker log.

    The day is known from ``local_time`` alone, so events of other days are
    dropped before any URL is labelled.
    """
    events = decoded(spark, tables_dir).select("local_time", "current_url")
    of_day = events.where(date_key_of("local_time") == reports.day_literal(day))
    labelled = enrich_country_op(of_day, tld_catalog(spark, tables_dir))
    counted = labelled.where(F.col("country_name").isNotNull()).groupBy("country_name").agg(
        F.count(F.lit(1)).alias("view_count")
    )
    return reports.top_k(counted, "view_count", "country_name", 10)
