"""Traffic reports of all days, kept as tables and made anew only for the days that changed.

A folder of kept reports holds four tables, all but the last partitioned by day:

* ``reports``: the rows of the five daily reports;
* ``stores``: views per domain and store, from which the report over all days is summed;
* ``labels``: the dimension labels that the day's facts had;
* ``days``: a digest of each day's fact files, by their names.

A day is made anew when its files differ from those of its last refresh or when a
dimension now gives one of its labels otherwise.  Its digest is written last, so a
refresh that stops part way is made good by the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.times import hour_of_day_of
from clickstar.operators.lookup import bounded_broadcast, unique_lookup
from clickstar.operators.topk import top_k_per_group
from clickstar.plans.reports import fact_with_agent_labels, fact_with_country
from clickstar.schema import DIMENSIONS
from clickstar.sinks.warehouse import ParquetWarehouse, day_name
from clickstar.sources.tables import read_or_empty

REPORTS = "report string, hour_of_day int, item string, os_family string, view_count long, date_key date"
STORES = "tld string, store_id string, view_count long, date_key date"
LABELS = "dimension string, key string, label string, date_key date"
DAYS = "number long, day string, digest string"


def _views() -> Column:
    return F.count(F.lit(1)).alias("view_count")


def _as_report(rows: DataFrame, name: str) -> DataFrame:
    missing = {"hour_of_day": "int", "item": "string", "os_family": "string"}
    columns = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in missing.items()]
    return rows.select(F.lit(name).alias("report"), *columns, "view_count", "date_key")


def daily_reports(warehouse: ParquetWarehouse, facts: DataFrame, product_id: str = "90736") -> DataFrame:
    """The five daily reports for every day of some facts, in one table; facts without a day are left out."""
    facts = facts.where(F.col("date_key").isNotNull())
    countries = fact_with_country(facts.select("date_key", "tld"), warehouse.dimension("tld"))
    ranked = {
        "top_products": (facts, "product_id", 10),
        "top_countries": (countries, "country_name", 10),
        "top_referrers": (facts.where(F.col("referrer_url") != ""), "referrer_url", 5),
    }
    parts = []
    for name, (rows, item, k) in ranked.items():
        counts = rows.where(F.col(item).isNotNull()).groupBy("date_key", F.col(item).alias("item")).agg(_views())
        parts.append(_as_report(top_k_per_group(counts, "date_key", "view_count", "item", k), name))
    hour = hour_of_day_of("local_time").alias("hour_of_day")
    one_product = facts.where(F.col("product_id") == product_id).groupBy("date_key", hour).agg(_views())
    parts.append(_as_report(one_product, "product_hourly_views"))
    agents = facts.select("date_key", "local_time", "browser_key", "os_key")
    agents = fact_with_agent_labels(agents, warehouse.dimension("browser"), warehouse.dimension("os"))
    by_agent = agents.groupBy("date_key", hour, F.col("browser_family").alias("item"), "os_family").agg(_views())
    parts.append(_as_report(by_agent, "browser_os_hourly_views"))
    return reduce(DataFrame.unionByName, parts)


def _current_labels(warehouse: ParquetWarehouse) -> DataFrame:
    """The label that reports show for each key of a dimension."""
    parts = []
    for name in ("browser", "os", "tld"):
        key, labels, _ = DIMENSIONS[name]
        lookup = unique_lookup(warehouse.dimension(name), key, list(labels))
        parts.append(lookup.select(F.lit(name).alias("dimension"), F.col(key).alias("key"), F.col(labels[0]).alias("current")))
    return bounded_broadcast(reduce(DataFrame.unionByName, parts))


def _labels_of(warehouse: ParquetWarehouse, facts: DataFrame) -> DataFrame:
    """The keys that each day's facts use, with their current labels."""
    keys = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(DIMENSIONS[name][0]).alias("key")) for name in ("browser", "os", "tld")])
    used = facts.select("date_key", "browser_key", "os_key", "tld").distinct().select("date_key", F.inline(keys)).where("key IS NOT NULL").distinct()
    return used.join(_current_labels(warehouse), ["dimension", "key"], "left").select("dimension", "key", F.col("current").alias("label"), "date_key")


def _kept_days(warehouse: ParquetWarehouse, path: str) -> DataFrame:
    kept = read_or_empty(warehouse.spark, f"{path}/days", DAYS)
    return kept.groupBy("day").agg(F.max_by("digest", "number").alias("digest"), F.max("number").alias("number"))


def changed_days(warehouse: ParquetWarehouse, path: str) -> DataFrame:
    """The days (day, digest) whose kept reports no longer hold; without a digest the day has no files any more."""
    kept = _kept_days(warehouse, path).select("day", F.col("digest").alias("kept"))
    labels = read_or_empty(warehouse.spark, f"{path}/labels", LABELS)
    renamed = labels.join(_current_labels(warehouse), ["dimension", "key"], "left").where("NOT label <=> current")
    renamed = renamed.select(day_name().alias("day"), F.lit(True).alias("renamed")).distinct()
    days = warehouse.fact_digests().join(kept, "day", "full").join(renamed, "day", "left")
    return days.where("NOT digest <=> kept OR renamed AND digest IS NOT NULL").select("day", "digest")


def refresh_reports(warehouse: ParquetWarehouse, path: str, product_id: str = "90736") -> list[str]:
    """Bring the kept reports at ``path`` up to date with a warehouse; returns the names of the days made anew.

    ``product_id`` is the product whose hourly views are kept; keep it the same for a folder.
    """
    changed = {row["day"]: row["digest"] for row in changed_days(warehouse, path).collect()}  # the calendar bounds them
    if not changed:
        return []
    facts = warehouse.facts().where(day_name().isin(list(changed)))
    tables = {
        "reports": daily_reports(warehouse, facts, product_id),
        "stores": facts.groupBy("date_key", "tld", "store_id").agg(_views()),
        "labels": _labels_of(warehouse, facts),
    }
    for name, rows in tables.items():
        writer = rows.repartition("date_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("date_key").parquet(f"{path}/{name}")
    number = (_kept_days(warehouse, path).agg(F.max("number")).first()[0] or 0) + 1
    days = warehouse.spark.createDataFrame([(number, day, digest) for day, digest in changed.items()], DAYS)
    days.coalesce(1).write.mode("append").parquet(f"{path}/days")
    return sorted(changed)


def read_reports(warehouse: ParquetWarehouse, path: str, country: str = "Viet Nam") -> DataFrame:
    """The kept reports: five for each day, and the views per store of one country over all days, which have no day."""
    days = _kept_days(warehouse, path).where("digest IS NOT NULL").select("day")
    held = lambda name, schema: read_or_empty(warehouse.spark, f"{path}/{name}", schema).join(F.broadcast(days), day_name() == F.col("day"), "left_semi")
    stores = fact_with_country(held("stores", STORES), warehouse.dimension("tld")).where(F.col("country_name") == country)
    stores = stores.groupBy(F.col("store_id").alias("item")).agg(F.sum("view_count").alias("view_count"))
    stores = _as_report(stores.withColumn("date_key", F.lit(None).cast("date")), "store_views_by_country")
    return held("reports", REPORTS).unionByName(stores).select("date_key", "report", "hour_of_day", "item", "os_family", "view_count")
