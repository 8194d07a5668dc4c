"""Totals that must add up, on the regular and the odd tables."""

import pytest
from pyspark.sql import functions as F

from clickstar.plans import jobs, load_jobs
from tests.compare import data_dir


def total(df, col):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def test_every_record_is_decoded_or_quarantined(spark, tables):
    records = jobs.broker_log(spark, tables).count()
    assert jobs.decode_events_job(spark, tables).count() + load_jobs.quarantine_bad_messages_job(spark, tables).count() == records
    quality = jobs.decode_quality_by_day_job(spark, tables)
    assert total(quality, "records") == records
    assert quality.where(F.col("records") != F.col("accepted") + F.col("rejected")).count() == 0


def test_counts_per_label_sum_to_decoded_rows(spark, tables):
    decoded = jobs.decode_events_job(spark, tables).count()
    assert total(jobs.agent_labels_job(spark, tables), "events") == decoded
    assert total(jobs.domain_labels_job(spark, tables), "events") == decoded
    assert total(jobs.late_events_by_day_job(spark, tables), "events") == decoded


def test_fact_table_views_sum_to_its_rows(spark, tables):
    facts = jobs.stored_facts(spark, tables).count()
    assert total(jobs.daily_store_views_job(spark, tables), "view_count") == facts
    assert total(jobs.country_daily_views_job(spark, tables), "view_count") == facts
    assert total(jobs.facts_per_day_job(spark, tables), "facts") == facts
    assert jobs.fact_with_country_job(spark, tables).count() == facts
    assert jobs.fact_with_agent_labels_job(spark, tables).count() == facts


def test_daily_reports_stay_within_the_day(spark, tables):
    day_facts = jobs.facts_for_day_job(spark, tables).count()
    assert total(jobs.browser_os_hourly_views_job(spark, tables), "view_count") == day_facts
    top = jobs.top_products_job(spark, tables).collect()
    assert len(top) <= 10 and all(r["view_count"] <= day_facts for r in top)


def test_surrogate_keys_are_sha256_hex(spark, tables):
    keys = jobs.surrogate_keys_job(spark, tables).where(F.col("surrogate_key").isNotNull())
    assert keys.where(~F.col("surrogate_key").rlike("^[0-9a-f]{64}$")).count() == 0


def test_three_dimensions_are_counted(spark, tables):
    rows = {r["dimension"]: r["new_rows"] for r in jobs.count_new_dim_rows_job(spark, tables).collect()}
    assert set(rows) == {"browser", "os", "tld"}
    assert sum(rows.values()) == jobs.new_dim_keys_job(spark, tables).count()
