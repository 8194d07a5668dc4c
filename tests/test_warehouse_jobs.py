"""Reports as SQL on a loaded warehouse, reloads under new rules, exports from a database."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickstar.plans import jobs, load_jobs, reports
from clickstar.plans.sql_reports import run_sql_reports
from clickstar.schema import FACT_SCHEMA
from clickstar.sinks.warehouse import JdbcWarehouse, ParquetWarehouse, register_star_views
from tests.compare import as_multiset, data_dir

DAY = dt.date(2025, 3, 1)


def fact(**values):
    return tuple(values.get(name) for name in FACT_SCHEMA.fieldNames())


def test_sql_reports_on_a_small_warehouse(spark, tmp_path):
    facts = [
        fact(date_key=DAY, local_time="2025-03-01 09:10:00", product_id="90736", tld="vn", store_id="s1", browser_key="c", os_key="w"),
        fact(date_key=DAY, local_time="2025-03-01 09:50:00", product_id="90736", tld="vn", store_id="s1", browser_key="c", os_key="w",
             referrer_url="https://a.test/"),
        fact(date_key=DAY, local_time="2025-03-01", product_id="7", tld="de", store_id="s2", browser_key="unknown", referrer_url=""),
        fact(date_key=dt.date(2025, 2, 1), local_time="2025-02-01 10:00:00", product_id="7", tld="vn", store_id="s3"),
    ]
    warehouse = ParquetWarehouse(spark, str(tmp_path / "wh"))
    warehouse.initialize(spark.createDataFrame(facts, FACT_SCHEMA), {
        "browser": spark.createDataFrame([("c", "Chrome", "1"), ("c", "Chrome", "1")], "browser_key string, browser_family string, browser_version string"),
        "os": spark.createDataFrame([("w", "Windows", "10")], "os_key string, os_family string, os_version string"),
        "tld": spark.createDataFrame([("vn", "Viet Nam"), ("de", "Germany")], "tld string, country_name string"),
    })
    register_star_views(warehouse)
    assert {tuple(r) for r in run_sql_reports(spark, DAY).collect()} == {
        ("top_products", None, "90736", None, 2),
        ("top_products", None, "7", None, 1),
        ("top_countries", None, "Viet Nam", None, 2),
        ("top_countries", None, "Germany", None, 1),
        ("top_referrers", None, "https://a.test/", None, 1),
        ("store_views_by_country", None, "s1", None, 2),
        ("store_views_by_country", None, "s3", None, 1),
        ("product_hourly_views", 9, None, None, 2),
        ("browser_os_hourly_views", 9, "Chrome", "Windows", 2),
        ("browser_os_hourly_views", 0, None, None, 1),
    }


def test_sql_reports_after_a_load_equal_the_dataframe_reports(spark):
    tables = data_dir("odd")
    got = load_jobs.sql_reports_after_load_job(spark, tables).collect()
    day = jobs.MESSAGES_REPORT_DAY
    facts, tld = spark.table("fact_event"), spark.table("dim_tld")
    expected = {
        "top_products": reports.top_products(facts, day),
        "top_countries": reports.top_countries(facts, tld, day),
        "top_referrers": reports.top_referrers(facts, day),
        "store_views_by_country": reports.store_views_by_country(facts, tld),
        "browser_os_hourly_views": reports.browser_os_hourly_views(
            facts, spark.table("dim_browser"), spark.table("dim_os"), day
        ).select("hour_of_day", "browser_family", "os_family", "view_count"),
    }
    for name, report in expected.items():
        rows = [tuple(r)[1:] for r in got if r["report"] == name]
        if name != "browser_os_hourly_views":
            rows = [(item, count) for _, item, _, count in rows]
        assert as_multiset(rows) == as_multiset(report.collect()), name


def test_a_reload_changes_browser_keys_only(spark):
    tables = data_dir("odd")
    before, after = load_jobs.batch_star_load_job(spark, tables), load_jobs.reload_with_new_rules_job(spark, tables)
    assert as_multiset(before.drop("browser_key").collect()) == as_multiset(after.drop("browser_key").collect())
    changed = jobs.decoded(spark, tables).where(F.col("user_agent").rlike(r"(Uptimebot|curl|python-requests)/\d")).count()
    moved = as_multiset(after.select("browser_key").collect()) - as_multiset(before.select("browser_key").collect())
    assert 0 < sum(moved.values()) <= changed


def test_an_export_replaces_its_days_and_keeps_others(spark, tmp_path):
    properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}
    warehouse = JdbcWarehouse(spark, f"jdbc:derby:{tmp_path}/derby;create=true", properties)
    days = [dt.date(2025, 3, d) for d in (1, 2, 3)]
    rows = [fact(id=f"é{d.day} ", email="", date_key=d) for d in days] + [fact(id="none")]
    with pytest.raises(Exception, match="(?i)does not exist"):
        load_jobs.export_facts(warehouse, days[0], days[1], str(tmp_path / "out"))
    warehouse.initialize(spark.createDataFrame(rows, FACT_SCHEMA), {})
    for first, last in [(days[0], days[1]), (days[1], days[2]), (days[1], days[2])]:
        load_jobs.export_facts(warehouse, first, last, str(tmp_path / "out"))
    exported = lambda: spark.read.schema(FACT_SCHEMA).parquet(str(tmp_path / "out")).select(*FACT_SCHEMA.fieldNames())
    assert as_multiset(exported().collect()) == as_multiset(rows[:3])
    fewer = JdbcWarehouse(spark, f"jdbc:derby:{tmp_path}/later;create=true", properties)
    fewer.initialize(spark.createDataFrame(rows[1:2], FACT_SCHEMA), {})
    load_jobs.export_facts(fewer, days[1], days[2], str(tmp_path / "out"))
    assert as_multiset(exported().collect()) == as_multiset(rows[:2])
