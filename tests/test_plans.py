"""Physical plans: pushed-down day filters, broadcast lookups, no Python."""

import re

from clickstar.plans import jobs
from tests.compare import data_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_report_pushes_the_day_into_the_scan(spark):
    plan = plan_of(jobs.top_products_job(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(date_key), EqualTo(date_key" in plan
    assert "TakeOrderedAndProject" in plan


def test_dimension_lookups_are_broadcast(spark):
    plan = plan_of(jobs.browser_os_hourly_views_job(spark, data_dir("sf0.01")))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_enrichment_has_no_python_step_and_one_parse(spark):
    plan = plan_of(jobs.enrich_events_job(spark, data_dir("sf0.01")))
    assert "Python" not in plan
    assert plan.count("from_json(") == 1
    assert "BroadcastHashJoin" in plan


def test_reports_read_only_the_columns_they_use(spark):
    plan = plan_of(jobs.top_referrers_job(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<referrer_url:string,date_key:date>" in plan


def test_reports_on_a_loaded_warehouse_read_one_day_partition(spark, tmp_path):
    from clickstar.plans import reports
    from clickstar.sinks.warehouse import ParquetWarehouse

    warehouse = ParquetWarehouse(spark, str(tmp_path / "wh"))
    warehouse.initialize(jobs.stored_facts(spark, data_dir("sf0.001")), {})
    plan = re.sub(r"#\d+", "", plan_of(reports.top_products(warehouse.facts(), "2025-02-14")))
    folders = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "isnotnull(date_key)" in folders and "product_id" not in folders
    assert plan.count("date_key = 2025-02-14") <= 1  # a filter on the folders only, not on rows


def test_agents_are_labelled_after_aggregating(spark):
    plan = plan_of(jobs.agent_labels_job(spark, data_dir("sf0.01")))
    exchange = plan.index("Exchange hashpartitioning(user_agent")
    assert plan.index("RLIKE") < exchange  # printed above the shuffle, so evaluated after it
    assert "partial_count" in plan[exchange:]


def test_new_dimension_rows_decode_the_log_once(spark):
    new = jobs.new_dim_keys_job(spark, data_dir("sf0.01"))
    new.collect()
    assert plan_of(new).split("== Initial Plan ==")[0].count("from_json(") == 1
