"""Local day, hour, page host, domain label and surrogate keys."""

import datetime as dt

import pytest

from clickstar.functions.keys import surrogate_key
from clickstar.functions.times import date_key_of, hour_of_day_of
from clickstar.operators.enrich import enrich_country

ANY = object()  # date forms whose hour is left open (yyyy, yyyy-M, yyyy-M-d without time)

TIMES = [
    ("2024-01-15 08:31:22", dt.date(2024, 1, 15), 8),
    ("2024-01-15 8:31:22", dt.date(2024, 1, 15), 8),
    ("2024-01-15T23:30:00", dt.date(2024, 1, 15), 23),
    ("2024-01-15T23:30:00-05:00", dt.date(2024, 1, 15), 23),
    ("2024-01-15", dt.date(2024, 1, 15), 0),
    (" 2024-01-15 ", dt.date(2024, 1, 15), 0),
    ("2024-01-15\t", dt.date(2024, 1, 15), 0),
    ("2024-01-15 24:00:00", dt.date(2024, 1, 15), None),
    ("2024-01-15 08:31:22Z", dt.date(2024, 1, 15), 8),
    ("2024-01-15 08:31:22+05:00", dt.date(2024, 1, 15), 8),
    ("2024-01-15 8:31:22.5", dt.date(2024, 1, 15), 8),
    ("2024-01-15 08:31", dt.date(2024, 1, 15), None),
    ("2024-01-15T08", dt.date(2024, 1, 15), None),
    ("2024-01-15 08:31:22 junk", dt.date(2024, 1, 15), None),
    ("2024-01-15 08:60:00", dt.date(2024, 1, 15), None),
    ("2024-01-15 25:00:00", dt.date(2024, 1, 15), None),
    ("2024-3-5", dt.date(2024, 3, 5), ANY),
    ("2024-03", dt.date(2024, 3, 1), ANY),
    ("2024", dt.date(2024, 1, 1), ANY),
    ("2024-02-30 01:00:00", None, None),
    ("2024-01-15x", None, None),
    ("N/A", None, None),
    ("", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("text,day,hour", TIMES)
def test_day_and_hour(spark, text, day, hour):
    row = spark.createDataFrame([(text,)], "t string").select(
        date_key_of("t").alias("d"), hour_of_day_of("t").alias("h")
    ).first()
    assert row["d"] == day
    if hour is not ANY:
        assert row["h"] == hour


def test_hour_ignores_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2024-03-10 02:30:00",)], "t string").select(hour_of_day_of("t").alias("h")).first()
        assert row["h"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


URLS = [
    ("HTTPS://U:p@Shop.Example.DE:8443/x", "de", "Germany"),
    ("example.fr/x", "fr", "France"),
    ("//example.it/x", "it", "Italy"),
    ("https://example.de./", "de", "Germany"),
    ("https://example.de/a b", "de", "Germany"),
    ("  https://www.example.co.uk/x  ", "uk", "United Kingdom"),
    ("https://example.com/?next=a@b.de", "com", None),
    ("https://example.co/", "co", "Colombia"),
    ("https://example.gb/", "gb", "United Kingdom"),
    ("https://example.com.tr/", "tr", "Turkey"),
    ("http://localhost:8080/", "", None),
    ("https://shop.invalid/", "", None),
    ("http://192.0.2.1/", "", None),
    ("file:///tmp/a.pl", "", None),
    ("http://[::1]/", "", None),
    ("", "", None),
    (None, None, None),
]


def test_domain_labels(spark):
    # A made-up catalog: a few country labels and two generic ones.
    catalog = spark.createDataFrame(
        [("de", "Germany"), ("fr", "France"), ("it", "Italy"), ("uk", "United Kingdom"), ("gb", "United Kingdom"),
         ("tr", "Turkey"), ("co", "Colombia"), ("pl", "Poland"), ("com", None), ("eu", None)],
        "tld string, country_name string",
    )
    df = spark.createDataFrame([(i, u) for i, (u, _, _) in enumerate(URLS)], "i int, current_url string")
    got = {r["i"]: (r["tld"], r["country_name"]) for r in enrich_country(df, catalog).collect()}
    assert len(got) == len(URLS)
    for i, (url, tld, country) in enumerate(URLS):
        assert got[i] == (tld, country), url


def test_surrogate_key_has_no_separator(spark):
    row = spark.createDataFrame([("A1", "2", "A", "12", "Mobile Safari", "13.1", None, "x")], "a string, b string, c string, d string, e string, f string, g string, h string").select(
        surrogate_key("a", "b").alias("k1"), surrogate_key("c", "d").alias("k2"),
        surrogate_key("e", "f").alias("k3"), surrogate_key("g", "h").alias("k4"),
    ).first()
    assert row["k1"] == row["k2"]
    assert row["k3"] == "67b1f7f6c8bff90b8ebfe4e59df0d979a722d52b6b14392f01dfe9988171cfe4"
    assert row["k4"] is None
