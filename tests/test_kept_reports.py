"""Kept reports: only changed days are made anew, and the result equals that of a full run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickstar.plans import kept_reports
from clickstar.plans.kept_reports import read_reports, refresh_reports
from clickstar.schema import FACT_SCHEMA
from clickstar.sinks.warehouse import ParquetWarehouse
from tests.compare import as_multiset

FIRST, SECOND = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


def facts(spark, *rows):
    return spark.createDataFrame([tuple(row.get(name) for name in FACT_SCHEMA.fieldNames()) for row in rows], FACT_SCHEMA)


def view(day, **values):
    return {"date_key": day, "local_time": f"{day} 09:00:00", "tld": "vn", "store_id": "s", "browser_key": "c"} | values


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    warehouse.initialize(facts(spark, view(FIRST, product_id="90736"), view(SECOND, browser_key="new"), view(None, local_time=None)), {
        "browser": spark.createDataFrame([("c", "Chrome", "1")], "browser_key string, browser_family string, browser_version string"),
        "os": spark.createDataFrame([], "os_key string, os_family string, os_version string"),
        "tld": spark.createDataFrame([("vn", "Viet Nam")], "tld string, country_name string"),
    })
    return warehouse


def rows(warehouse, path):
    return as_multiset(read_reports(warehouse, path).collect())


def test_only_changed_days_are_made_anew(spark, warehouse, tmp_path):
    path = str(tmp_path / "kept")
    assert len(refresh_reports(warehouse, path)) == 3
    assert set(rows(warehouse, path)) == {
        (FIRST, "top_products", None, "90736", None, 1),
        (FIRST, "top_countries", None, "Viet Nam", None, 1),
        (FIRST, "product_hourly_views", 9, None, None, 1),
        (FIRST, "browser_os_hourly_views", 9, "Chrome", None, 1),
        (SECOND, "top_countries", None, "Viet Nam", None, 1),
        (SECOND, "browser_os_hourly_views", 9, None, None, 1),
        (None, "store_views_by_country", None, "s", None, 3),
    }
    assert refresh_reports(warehouse, path) == []
    warehouse.write_facts(facts(spark, view(FIRST, referrer_url="https://a.test/")), "late")
    assert refresh_reports(warehouse, path) == [str(FIRST)]
    new = spark.createDataFrame([("new", "Fox", "2")], "browser_key string, browser_family string, browser_version string")
    warehouse.append_dimension("browser", new)
    assert refresh_reports(warehouse, path) == [str(SECOND)]
    kept = rows(warehouse, path)
    assert kept[(FIRST, "top_referrers", None, "https://a.test/", None, 1)] == kept[(SECOND, "browser_os_hourly_views", 9, "Fox", None, 1)] == 1
    refresh_reports(warehouse, str(tmp_path / "anew"))
    assert rows(warehouse, str(tmp_path / "anew")) == kept


def test_a_refresh_that_stops_part_way_is_made_good_by_the_next(spark, warehouse, tmp_path, monkeypatch):
    path = str(tmp_path / "kept")
    refresh_reports(warehouse, path)
    warehouse.write_facts(facts(spark, view(FIRST, store_id="t")), "late")
    with monkeypatch.context() as patch:
        patch.setattr(kept_reports, "_labels_of", lambda warehouse, facts: facts.select("date_key", F.raise_error(F.lit("injected stop")).cast("string").alias("key")))
        with pytest.raises(Exception, match="injected stop"):
            refresh_reports(warehouse, path)
    assert refresh_reports(warehouse, path) == [str(FIRST)]
    refresh_reports(warehouse, str(tmp_path / "anew"))
    assert rows(warehouse, path) == rows(warehouse, str(tmp_path / "anew"))


def test_reports_of_a_warehouse_without_facts(spark, tmp_path):
    empty = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    assert refresh_reports(empty, str(tmp_path / "kept")) == []
    assert read_reports(empty, str(tmp_path / "kept")).count() == 0
