"""Every query with reference SQL returns the same rows as DuckDB does."""

import pytest

from clickstar.plans import jobs, load_jobs
from clickstar.plans.sql import reference_queries
from tests.compare import data_dir, diff, duckdb_connection, reference_rows

REFERENCE = reference_queries()
# The load jobs write a warehouse each; their results are also checked in
# test_star_load, so here they run on the odd tables only.
LOADS = {"append_fact_events", "batch_star_load", "stream_star_load", "resume_star_load",
         "replay_micro_batch", "star_load_jdbc", "stream_dim_accumulate", "export_facts_from_database"}


def job_for(name):
    return getattr(jobs, f"{name}_job", None) or getattr(load_jobs, f"{name}_job")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference(spark, name, scale):
    if scale == "sf0.01" and name in LOADS:
        pytest.skip("load jobs are compared on the odd tables")
    tables = data_dir(scale)
    expected = reference_rows(duckdb_connection(tables), REFERENCE[name])
    got = job_for(name)(spark, tables).collect()
    problems = diff(got, expected)
    assert not problems, problems


def test_top_reports_are_ordered(spark):
    tables = data_dir("sf0.01")
    rows = jobs.top_products_job(spark, tables).collect()
    keys = [(-r["view_count"], r["product_id"]) for r in rows]
    assert keys == sorted(keys) and len(rows) <= 10
    stores = load_jobs.jobs.store_views_by_country_job(spark, tables).collect()
    order = [(-r["view_count"], r["store_id"] is None, r["store_id"] or "") for r in stores]
    assert order == sorted(order)
