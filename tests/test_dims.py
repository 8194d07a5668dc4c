"""Insert-only dimension merges, deduplication and the calendar."""

import datetime as dt

from clickstar.operators.dims import dedup_by_key, dim_date, merge_insert_only, new_members

SCHEMA = "browser_key string, browser_family string, browser_version string"


def test_stored_rows_never_change_and_null_key_is_one_key(spark):
    stored = spark.createDataFrame(
        [("k1", "Chrome", "1"), (None, None, None), (None, None, None)], SCHEMA
    )
    batch = spark.createDataFrame(
        [("k1", "Chrome", "999"), ("k2", "Firefox", "2"), (None, None, None)], SCHEMA
    )
    merged = sorted(merge_insert_only(batch, stored, "browser_key").collect(), key=str)
    assert ("k1", "Chrome", "1") in [tuple(r) for r in merged]
    assert ("k1", "Chrome", "999") not in [tuple(r) for r in merged]
    assert sum(1 for r in merged if r["browser_key"] is None) == 2  # stored copies kept, none added
    assert sum(1 for r in merged if r["browser_key"] == "k2") == 1


def test_null_key_added_once_when_not_stored(spark):
    stored = spark.createDataFrame([("k1", "Chrome", "1")], SCHEMA)
    batch = spark.createDataFrame([(None, None, None), ("k1", "Chrome", "1")], SCHEMA)
    new = new_members(batch, stored, "browser_key").collect()
    assert [tuple(r) for r in new] == [(None, None, None)]
    again = merge_insert_only(batch, merge_insert_only(batch, stored, "browser_key"), "browser_key")
    assert again.count() == 2


def test_two_column_key_matching_one_column_is_new(spark):
    stored = spark.createDataFrame([("a", "x")], "k1 string, k2 string")
    batch = spark.createDataFrame([("a", "y"), ("a", "x")], "k1 string, k2 string")
    assert [tuple(r) for r in new_members(batch, stored, ["k1", "k2"]).collect()] == [("a", "y")]


def test_null_matches_null_in_every_key_column(spark):
    stored = spark.createDataFrame([(None, "x"), ("a", None)], "k1 string, k2 string")
    batch = spark.createDataFrame([(None, "x"), ("a", None), (None, None), ("", "x")], "k1 string, k2 string")
    new = {tuple(r) for r in new_members(batch, stored, ["k1", "k2"]).collect()}
    assert new == {(None, None), ("", "x")}


def test_empty_batch_adds_nothing(spark):
    stored = spark.createDataFrame([("k1", "Chrome", "1")], SCHEMA)
    batch = spark.createDataFrame([], SCHEMA)
    assert new_members(batch, stored, "browser_key").isEmpty()


def test_dedup_keeps_smallest_labels_nulls_first(spark):
    rows = spark.createDataFrame(
        [("k", "B", "2"), ("k", "A", "9"), ("k", None, "1"), (None, "Z", "1"), (None, None, None)], SCHEMA
    )
    got = {r["browser_key"]: (r["browser_family"], r["browser_version"])
           for r in dedup_by_key(rows, "browser_key", ["browser_family", "browser_version"]).collect()}
    assert got == {"k": (None, "1"), None: (None, None)}


def test_calendar_covers_every_day(spark):
    facts = spark.createDataFrame(
        [(dt.date(2025, 2, 28),), (dt.date(2025, 3, 3),), (None,)], "date_key date"
    )
    days = dim_date(facts).orderBy("date_key").collect()
    assert [d["full_date"] for d in days] == ["2025-02-28", "2025-03-01", "2025-03-02", "2025-03-03"]
    first = days[0]
    assert (first["day_of_week"], first["day_of_week_short"], first["year_month"], first["month"], first["year"],
            first["year_number"], first["is_weekday_or_weekend"]) == ("Friday", "Fri", "2025-02", "02", "2025", 2025, "weekday")
    assert days[1]["is_weekday_or_weekend"] == "weekend"
