"""The daily report job writes exactly what the report functions compute."""

from pyspark.sql import functions as F

from clickstar.plans import jobs, load_jobs, reports
from tests.compare import as_multiset, data_dir


def test_written_reports_equal_report_functions(spark):
    tables = data_dir("sf0.01")
    summary = {r["report"]: r for r in load_jobs.daily_traffic_reports_job(spark, tables).collect()}
    facts = jobs.stored_facts(spark, tables)
    dim_tld = jobs.stored_dim(spark, tables, "tld")
    expected = {
        "top_products": reports.top_products(facts, jobs.REPORT_DAY),
        "top_countries": reports.top_countries(facts, dim_tld, jobs.REPORT_DAY),
        "top_referrers": reports.top_referrers(facts, jobs.REPORT_DAY),
        "store_views_by_country": reports.store_views_by_country(facts, dim_tld),
        "product_hourly_views": reports.product_hourly_views(facts, jobs.REPORT_DAY),
        "browser_os_hourly_views": reports.browser_os_hourly_views(
            facts, jobs.stored_dim(spark, tables, "browser"), jobs.stored_dim(spark, tables, "os"), jobs.REPORT_DAY
        ),
    }
    assert set(summary) == set(expected)
    for name, report in expected.items():
        written = spark.read.parquet(summary[name]["path"])
        assert as_multiset(written.collect()) == as_multiset(report.collect()), name
        total = report.agg(F.coalesce(F.sum("view_count"), F.lit(0))).first()[0]
        assert summary[name]["rows"] == report.count() and summary[name]["view_count"] == total
