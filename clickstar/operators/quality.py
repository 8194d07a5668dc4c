"""Data-quality checks over the broker log and the stored star schema.

Each check aggregates first (by key, agent, host or day) and only then joins
or labels, so the work after the first shuffle is proportional to the number
of distinct keys, not of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.json_types import field_types_of
from clickstar.functions.keys import surrogate_key
from clickstar.functions.times import date_key_of, utc_date_of
from clickstar.operators.decode import ACCEPTED, RAW_TEXT
from clickstar.schema import EVENT_FIELDS

def _count():
    return F.count(F.lit(1))


def _long_form(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    """Stack per-dimension frames under a ``dimension`` label column."""
    out = None
    for name, df in parts:
        labelled = df.select(F.lit(name).alias("dimension"), *df.columns)
        out = labelled if out is None else out.unionByName(labelled)
    return out


def repeated_event_ids(decoded: DataFrame) -> DataFrame:
    """Event ids on two or more decoded rows; ``records`` counts distinct positions."""
    return (
        decoded.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(_count().alias("rows"), F.count_distinct("partition", "offset").alias("records"))
        .where(F.col("rows") >= 2)
    )


def replayed_messages(records: DataFrame) -> DataFrame:
    """Broker positions (topic, partition, offset) stored more than once."""
    return (
        records.groupBy("topic", "partition", "offset")
        .agg(_count().alias("copies"))
        .where(F.col("copies") >= 2)
    )


def decode_quality_by_day(parsed: DataFrame) -> DataFrame:
    """Per broker (UTC) day: records, accepted, rejected, unusable times."""
    accepted = F.col(ACCEPTED)
    return (
        parsed.withColumn("broker_date", utc_date_of("timestamp"))
        .groupBy("broker_date")
        .agg(
            _count().alias("records"),
            F.count(F.when(accepted, 1)).alias("accepted"),
            F.count(F.when(~accepted, 1)).alias("rejected"),
            F.count(F.when(accepted & date_key_of("local_time").isNull(), 1)).alias("bad_local_time"),
            F.count(F.when(accepted & F.col("time_stamp").isNull(), 1)).alias("bad_time_stamp"),
        )
    )


def late_events_by_day(decoded_with_time: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per local day: events, and those received ``late_after_days`` or more days later."""
    day = date_key_of("local_time")
    received = utc_date_of("timestamp")
    late = day.isNotNull() & (F.datediff(received, day) >= late_after_days)
    return (
        decoded_with_time.withColumn("date_key", day)
        .withColumn("_late", late)
        .groupBy("date_key")
        .agg(_count().alias("events"), F.count(F.when(F.col("_late"), 1)).alias("late_events"))
    )


def field_type_violations(parsed: DataFrame) -> DataFrame:
    """Per event field, accepted messages whose value has the wrong JSON type.

    Text fields must hold JSON strings and ``time_stamp`` a JSON integer; an
    absent key or JSON null is not a violation.  A number counts as written, so
    ``5.0`` is no integer.  Exactly one row per field.
    """
    written = F.from_json(RAW_TEXT, "time_stamp string")["time_stamp"]
    # Out of inline(), so that each message is parsed once and not once per field.
    read = F.inline(F.array(F.struct(field_types_of(RAW_TEXT, EVENT_FIELDS).alias("_types"), written.alias("_written"))))
    messages = parsed.where(F.col(ACCEPTED)).select(*EVENT_FIELDS, read)
    counts = []
    for field in EVENT_FIELDS:
        kind = F.col("_types")[field]
        if field == "time_stamp":
            wrong = (kind == "STRING") | ~F.col("_written").rlike(r"^-?\d+$")
        else:
            wrong = F.coalesce(kind != "STRING", F.col(field).isNotNull())
        counts.append(F.count(F.when(wrong & ~F.coalesce(kind == "VOID", F.lit(False)), 1)).alias(field))
    wide = messages.agg(*counts)
    stacked = ", ".join(f"'{f}', `{f}`" for f in EVENT_FIELDS)
    return wide.selectExpr(f"stack({len(EVENT_FIELDS)}, {stacked}) AS (field, violations)")


def orphan_fact_keys(facts: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-NULL fact keys missing from their dimension, with their fact counts.

    ``dims`` maps a dimension name to (dimension table, key column).
    """
    parts = []
    for name, (dim, key) in dims.items():
        used = facts.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("dim_key")).agg(_count().alias("facts"))
        known = dim.where(F.col(key).isNotNull()).select(F.col(key).alias("_known")).distinct()
        parts.append((name, used.join(known, used["dim_key"] == known["_known"], "left_anti")))
    return _long_form(parts)


def duplicate_dim_keys(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys (NULL as one key) that occur on two or more rows of a dimension."""
    parts = []
    for name, (dim, key) in dims.items():
        counted = dim.groupBy(F.col(key).alias("dim_key")).agg(_count().alias("rows")).where(F.col("rows") >= 2)
        parts.append((name, counted))
    return _long_form(parts)


def dim_key_mismatches(dims: dict[str, tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Stored agent rows whose key is not the hash of their own labels.

    ``dims`` maps a name to (table, key, family column, version column).
    """
    parts = []
    for name, (dim, key, family, version) in dims.items():
        expected = surrogate_key(family, version)
        bad = dim.where(F.col(key).isNotNull() & (expected.isNull() | (F.col(key) != expected)))
        parts.append(
            (name, bad.select(F.col(key).alias("dim_key"), F.col(family).alias("label"), F.col(version).alias("version")))
        )
    return _long_form(parts)


def surrogate_key_collisions(pairs: dict[str, DataFrame]) -> DataFrame:
    """Keys shared by two or more distinct non-NULL (family, version) pairs.

    ``pairs`` maps a dimension name to a frame of ``family``, ``version``.
    """
    parts = []
    for name, df in pairs.items():
        distinct_pairs = df.where(F.col("family").isNotNull() & F.col("version").isNotNull()).distinct()
        keyed = distinct_pairs.withColumn("dim_key", surrogate_key("family", "version"))
        parts.append((name, keyed.groupBy("dim_key").agg(_count().alias("pairs")).where(F.col("pairs") >= 2)))
    return _long_form(parts)


def stale_dim_tld_rows(stored_tld: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored domain rows whose country differs from the catalog's (NULL-aware)."""
    cat = catalog.select(F.lower("tld").alias("_cat_tld"), F.col("country_name").alias("catalog_country"))
    joined = stored_tld.join(cat, stored_tld["tld"] == cat["_cat_tld"], "inner")
    return joined.where(~F.col("country_name").eqNullSafe(F.col("catalog_country"))).select(
        "tld", F.col("country_name").alias("stored_country"), "catalog_country"
    )


def differing_rows(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Rows whose number differs between two tables with the same columns, with both numbers.

    NULL equals NULL.  Each side is counted before the shuffle, so repeated
    rows cost nothing; equal tables give no rows.  An altered row gives two: as
    expected and as found.
    """
    sides = expected.withColumn("_side", F.lit(0)).unionByName(found.withColumn("_side", F.lit(1)))
    count = lambda side: F.count(F.when(F.col("_side") == side, 1))
    return sides.groupBy(expected.columns).agg(count(0).alias("expected"), count(1).alias("found")).where("expected <> found")
