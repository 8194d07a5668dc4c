"""Resolve web-archive records that only say "not modified".

Such a revisit stands for the latest full response from the same address
before it.  The two are joined by canonical URL and time, their validators
compared, and the stored headers updated with those a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.grouping import cut

# Fields about the connection or the body, which a 304 answer does not update.
KEPT_FIELDS = (
    "connection content-encoding content-length content-range content-type keep-alive"
    " proxy-authenticate proxy-authorization te trailer transfer-encoding upgrade"
).split()


def canonical_url(url: Column) -> Column:
    """One spelling of an address: no scheme, www., default port, fragment, tracking parameters or closing slash; parameters in order."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z]+://)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(80|443)$", ""), r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^(?:[A-Za-z]+://)?[^/?]*([^?]*)", 1), "/+$", "")
    query = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    query = F.array_join(F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike("^utm_"))), "&")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def field(headers: Column, name: str) -> Column:
    """The first value of a header field, or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def latest_response_before(records: DataFrame) -> DataFrame:
    """Add earlier: the latest response (time, record_id, headers) of the same url strictly before each record.

    Rows are range-partitioned by url and time, so that an address with very many
    records spreads over partitions.  Each partition looks back within itself,
    and takes over the last response of the partitions before it.
    """
    order = ["url", "time"]
    rows = cut(records.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    response = F.when(F.col("is_response") & F.col("url").isNotNull() & F.col("time").isNotNull(), F.struct("time", "record_id", "headers"))
    inside = Window.partitionBy("_part", "url").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    parts = Window.partitionBy("url").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy("_part", "url").agg(F.max(response).alias("_last")).withColumn("_before", F.max("_last").over(parts))
    rows = rows.withColumn("_near", F.max(response).over(inside))
    rows = rows.join(last.where("_before is not null").select("_part", "url", "_before"), ["_part", "url"], "left")
    return rows.withColumn("earlier", F.coalesce("_near", "_before")).drop("_part", "_near", "_before")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve every not-modified record of a crawl.

    ``records`` has record_id, url, date (timestamp), is_response (true for
    full responses, false for revisits) and headers, an array of (name,
    value).  Returns a row per revisit: record_id, url (canonical), refers_to
    (the response's record_id), outcome and headers.

    Outcomes: ``resolved``; ``changed`` if the validators differ (ETag, weakly
    compared, else Last-Modified); ``unverified`` if the two share no
    validator; ``missing`` without an earlier response, or with a null url or date.
    A response without a date is earlier than none.
    Headers are merged only for resolved records and null otherwise.  Of
    responses with one time the largest record_id counts; repeated revisits
    are each resolved.
    """
    named = F.transform(F.coalesce("headers", F.array()), lambda h: F.struct(F.lower(h["name"]).alias("name"), h["value"].alias("value")))
    rows = records.select(
        "record_id", canonical_url(F.col("url")).alias("url"), F.unix_micros("date").alias("time"), F.coalesce("is_response", F.lit(False)).alias("is_response"), named.alias("headers")
    )
    found = latest_response_before(rows).where("not is_response").withColumn("earlier", F.when(F.col("time").isNotNull(), F.col("earlier")))
    old, new = F.col("earlier.headers"), F.col("headers")
    tag = lambda headers: F.regexp_replace(field(headers, "etag"), "^W/", "")
    same = F.coalesce(tag(old) == tag(new), field(old, "last-modified") == field(new, "last-modified"))
    outcome = F.when(F.col("earlier").isNull(), "missing").when(same.isNull(), "unverified").when(same, "resolved").otherwise("changed")
    update = F.filter(new, lambda h: ~h["name"].isin(KEPT_FIELDS))
    merged = F.concat(F.filter(old, lambda h: ~F.exists(update, lambda u: u["name"] == h["name"])), update)
    return found.select(
        "record_id", "url", F.col("earlier.record_id").alias("refers_to"), outcome.alias("outcome"), F.when(outcome == "resolved", merged).alias("headers")
    )
