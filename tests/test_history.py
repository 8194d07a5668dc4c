"""Country names over time, visitors of periods and comparison of tables.  All rows are made up for the test."""

import datetime as dt
from collections import Counter

import duckdb

from clickstar.operators.dims import names_with_days
from clickstar.operators.quality import differing_rows
from clickstar.plans import load_jobs, reports
from tests.compare import data_dir

NAMES = "tld string, country_name string"


def test_names_hold_on_their_days(spark):
    older = spark.createDataFrame([("cz", "Czech Republic"), ("de", "Germany"), ("eu", "Union"), ("su", "Gone")], NAMES)
    newer = spark.createDataFrame([("cz", "Czechia"), ("de", "Germany"), ("eu", None), ("fr", "France")], NAMES)
    names = names_with_days(older, newer, "2025-02-15")
    last, first = dt.date(2025, 2, 14), dt.date(2025, 2, 15)
    assert Counter(map(tuple, names.collect())) == Counter([
        ("cz", "Czech Republic", None, last), ("cz", "Czechia", first, None), ("de", "Germany", None, None),
        ("eu", "Union", None, last), ("eu", None, first, None), ("su", "Gone", None, None), ("fr", "France", None, None),
    ])
    facts = [(last, "cz"), (last, "cz"), (first, "cz"), (None, "cz"), (last, "eu"), (first, "eu"), (first, "su"), (last, "xx"), (last, None)]
    views = reports.views_by_dated_country(spark.createDataFrame(facts, "date_key date, tld string"), names)
    assert {(r.date_key, r.tld): (r.country_name, r.view_count) for r in views.collect()} == {
        (last, "cz"): ("Czech Republic", 2), (first, "cz"): ("Czechia", 1), (None, "cz"): ("Czechia", 1), (last, "eu"): ("Union", 1),
        (first, "eu"): (None, 1), (first, "su"): ("Gone", 1), (last, "xx"): (None, 1), (last, None): (None, 1),
    }


def test_visitors_of_a_period_are_close_to_the_exact_number(spark):
    tables = data_dir("sf0.1")
    got = {(str(r.first_day), str(r.last_day), r.country_name): r.visitors for r in load_jobs.visitors_in_period_job(spark, tables).collect()}
    exact = {}
    for first, last in load_jobs.FEBRUARY_WEEKS:
        rows = duckdb.sql(f"""SELECT country_name, count(DISTINCT device_id) FROM '{tables}/stored_fact_event.parquet'
            LEFT JOIN '{tables}/stored_dim_tld.parquet' USING (tld) WHERE date_key BETWEEN '{first}' AND '{last}' AND device_id IS NOT NULL GROUP BY 1""")
        exact |= {(first, last, country): n for country, n in rows.fetchall()}
    assert set(got) == set(exact)
    assert all(abs(got[key] - n) <= max(2, n / 20) for key, n in exact.items())


def test_only_rows_whose_number_differs_are_listed(spark):
    table = lambda rows: spark.createDataFrame(rows, "id string, n int")
    expected, found = [("a", 1), ("a", 1), ("b", None), ("c", 1), (None, None)], [("a", 1), ("b", None), ("c", 2), (None, None)]
    rows = differing_rows(table(expected), table(found)).collect()
    assert Counter(map(tuple, rows)) == Counter([("a", 1, 2, 1), ("c", 1, 1, 0), ("c", 2, 0, 1)])
    assert differing_rows(table(expected), table(expected[::-1])).count() == 0
