"""What visitors do: sessions, the way to a purchase, and where buyers come from.

A monitor or a shared terminal can own a third of all events.  Its events are
therefore first reduced to distinct moments, then ordered within one day at a
time; only the few rows that summarise its days are ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.urls import page_host_of
from clickstar.plans.reports import fact_with_country

SECONDS_PER_DAY = 86_400
VIEW, CART, CHECKOUT, PURCHASE = "view_product_detail", "add_to_cart_action", "checkout", "checkout_success"


def event_time() -> Column:
    """``time_stamp`` in seconds; large values were sent in milliseconds."""
    return F.expr("CASE WHEN time_stamp >= 100000000000 THEN time_stamp div 1000 ELSE time_stamp END")


def _run_start(start: str, previous_end: Column, pause: int) -> Column:
    """``start`` where a pause lies before it, else NULL."""
    return F.when(previous_end.isNull() | (F.col(start) - previous_end > pause), F.col(start))


def visitor_sessions(facts: DataFrame, pause: int = 1800) -> DataFrame:
    """One row per visit: a device's events with no more than ``pause`` seconds between them.

    Events without device or time belong to no visit.
    """
    moments = (
        facts.where(F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull())
        .groupBy("device_id", event_time().alias("moment"), "product_id")
        .agg(F.count(F.lit(1)).alias("events"), F.max(F.coalesce(F.col("collection") == PURCHASE, F.lit(False))).alias("purchased"))
        .withColumn("day", F.floor(F.col("moment") / SECONDS_PER_DAY))
    )
    in_day = Window.partitionBy("device_id", "day").orderBy("moment")
    parts = (
        moments.withColumn("part", _run_start("moment", F.lag("moment").over(in_day), pause))
        .withColumn("part", F.last("part", ignorenulls=True).over(in_day))
        .groupBy("device_id", "part", "product_id")
        .agg(F.max("moment").alias("ended_at"), F.sum("events").alias("events"), F.max("purchased").alias("purchased"))
    )
    # Visits that go on past midnight: join the parts of neighbouring days.
    by_device = Window.partitionBy("device_id").orderBy("part")
    starts = (
        parts.groupBy("device_id", "part").agg(F.max("ended_at").alias("part_end"))
        .withColumn("started_at", _run_start("part", F.lag("part_end").over(by_device), pause))
        .withColumn("started_at", F.last("started_at", ignorenulls=True).over(by_device))
        .drop("part_end")
    )
    per_product = (
        parts.join(starts, ["device_id", "part"])
        .groupBy("device_id", "started_at", "product_id")
        .agg(F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"), F.max("purchased").alias("purchased"))
    )
    return per_product.groupBy("device_id", "started_at").agg(
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        F.count("product_id").alias("products"),
        F.max("purchased").alias("purchased"),
    )


def purchase_funnel(facts: DataFrame, dim_tld: DataFrame) -> DataFrame:
    """Visitors per country and day of first view, and how many got to cart, checkout and purchase.

    A visitor is a device in one country.  Each step counts from the earliest
    event that follows the step before it, at the same time or later.
    """
    steps = (
        fact_with_country(facts, dim_tld)
        .where(F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull())
        .groupBy("device_id", "country_name", "collection", event_time().alias("moment"))
        .agg(F.min("date_key").alias("day"))
    )
    first = F.min(F.struct("moment", "day"))
    visitors = steps.where(F.col("collection") == VIEW).groupBy("device_id", "country_name").agg(first.alias("first"))
    visitors = visitors.select("device_id", "country_name", F.col("first.day").alias("first_day"), F.col("first.moment").alias(VIEW))
    reached = [VIEW]
    for step in (CART, CHECKOUT, PURCHASE):
        later = steps.where(F.col("collection") == step).select(
            F.col("device_id").alias("_device"), F.col("country_name").alias("_country"), "moment"
        )
        same_visitor = (F.col("device_id") == F.col("_device")) & F.col("country_name").eqNullSafe(F.col("_country"))
        follows = F.min(F.when(F.col("moment") >= F.col(reached[-1]), F.col("moment")))
        visitors = visitors.join(later, same_visitor, "left").groupBy("device_id", "country_name", "first_day", *reached)
        visitors = visitors.agg(follows.alias(step))
        reached.append(step)
    names = ("viewed", "carted", "checked_out", "purchased")
    return visitors.groupBy("first_day", "country_name").agg(*[F.count(s).alias(n) for s, n in zip(reached, names)])


def purchase_sources(facts: DataFrame) -> DataFrame:
    """Purchases per outside host that last brought the buyer to the shop, NULL when none did.

    An event is an arrival when its referrer's host is another than its page's.
    """
    referrer, page = page_host_of("referrer_url"), page_host_of("current_url")
    known = F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull()
    arrival = F.when(known & (referrer != "") & ~referrer.eqNullSafe(page), referrer)
    bought = F.coalesce(F.col("collection") == PURCHASE, F.lit(False)).cast("long")
    moments = (
        facts.select(
            F.when(known, F.col("device_id")).alias("device_id"), F.when(known, event_time()).alias("moment"),
            arrival.alias("host"), bought.alias("purchases"),
        )
        .where(F.col("host").isNotNull() | (F.col("purchases") > 0))
        .groupBy("device_id", "moment")
        .agg(F.min("host").alias("host"), F.sum("purchases").alias("purchases"))
        .withColumn("day", F.floor(F.col("moment") / SECONDS_PER_DAY))
    )
    in_day = Window.partitionBy("device_id", "day").orderBy("moment")
    earlier_days = Window.partitionBy("device_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        moments.groupBy("device_id", "day")
        .agg(F.max_by("host", F.when(F.col("host").isNotNull(), F.col("moment"))).alias("last_host"))
        .withColumn("carried", F.last("last_host", ignorenulls=True).over(earlier_days))
        .drop("last_host")
    )
    return (
        moments.withColumn("latest", F.last("host", ignorenulls=True).over(in_day))
        .where(F.col("purchases") > 0)
        .join(carried, ["device_id", "day"], "left")
        .groupBy(F.coalesce("latest", "carried").alias("source_host"))
        .agg(F.sum("purchases").alias("purchases"))
    )
