"""Star-schema loads: stream equals batch, replays and restarts change nothing."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from clickstar.functions.agents import AgentRules
from clickstar.operators.decode import parse_records
from clickstar.plans import jobs, load_jobs
from clickstar.schema import FACT_SCHEMA
from clickstar.sinks.warehouse import JdbcWarehouse, ParquetWarehouse
from clickstar.sources.broker import read_broker_log, read_event_stream
from clickstar.sources.tables import read_table, table_path
from clickstar.streaming import star_load
from clickstar.streaming.star_load import StarLoader, load_batch, start_star_load, stream_name_for
from tests.compare import as_multiset, data_dir

DIMS = ("browser", "os", "tld")


@pytest.fixture(scope="module")
def tables():
    return data_dir("odd")


def slices(log):
    """The log cut by broker partition into three parts."""
    part = F.col("partition")
    return [log.where(part < 3), log.where((part >= 3) & (part < 6)), log.where(part >= 6)]


@pytest.fixture(scope="module")
def split_log(spark, tables, tmp_path_factory):
    """The odd broker log as three files written one after another.

    The file source takes the oldest file first, so with one file per
    trigger micro-batch ``i`` holds slice ``i``.
    """
    folder = str(tmp_path_factory.mktemp("split") / "log")
    log = read_broker_log(spark, table_path(tables, "event_log"))
    for part in slices(log):
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    return folder


def new_warehouse(spark, tables, root):
    warehouse = ParquetWarehouse(spark, root)
    warehouse.initialize(jobs.stored_facts(spark, tables), {d: jobs.stored_dim(spark, tables, d) for d in DIMS})
    return warehouse


def lookups(spark, tables):
    return AgentRules.from_table(read_table(spark, tables, "agent_rules")), read_table(spark, tables, "tld_catalog")


def snapshot(warehouse):
    return (
        as_multiset(warehouse.facts().collect()),
        {d: as_multiset(warehouse.dimension(d).collect()) for d in DIMS},
        as_multiset(warehouse.quarantine().collect()),
    )


def run_stream(spark, warehouse, split_log, tables, checkpoint, **kwargs):
    rules, catalog = lookups(spark, tables)
    stream = read_event_stream(spark, "parquet", {"maxFilesPerTrigger": "1"}, path=split_log)
    query = start_star_load(stream, warehouse, rules, catalog, checkpoint, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@pytest.fixture(scope="module")
def batch_result(spark, tables, tmp_path_factory):
    warehouse = new_warehouse(spark, tables, str(tmp_path_factory.mktemp("batch")))
    rules, catalog = lookups(spark, tables)
    load_batch(warehouse, read_broker_log(spark, table_path(tables, "event_log")), rules, catalog)
    return warehouse, snapshot(warehouse)


def test_batch_load_adds_every_accepted_record(spark, tables, batch_result):
    warehouse, (facts, dims, quarantine) = batch_result
    stored = jobs.stored_facts(spark, tables).count()
    accepted = jobs.decoded(spark, tables).count()
    rejected = load_jobs.quarantine_bad_messages_job(spark, tables).count()
    assert sum(facts.values()) == stored + accepted
    assert sum(quarantine.values()) == rejected
    # every non-NULL key of a fact is in its dimension
    for dim, key in (("browser", "browser_key"), ("os", "os_key"), ("tld", "tld")):
        missing = warehouse.facts().join(warehouse.dimension(dim), key, "left_anti").where(F.col(key).isNotNull())
        orphans_before = jobs.stored_facts(spark, tables).join(jobs.stored_dim(spark, tables, dim), key, "left_anti").where(F.col(key).isNotNull())
        assert missing.count() == orphans_before.count()


def test_batch_load_twice_changes_nothing(spark, tables, batch_result):
    warehouse, before = batch_result
    rules, catalog = lookups(spark, tables)
    load_batch(warehouse, read_broker_log(spark, table_path(tables, "event_log")), rules, catalog)
    assert snapshot(warehouse) == before


def test_a_reload_decodes_the_log_once(spark, tables, monkeypatch):
    decoded = []
    monkeypatch.setattr(star_load, "parse_records", lambda records: decoded.append(records) or parse_records(records))
    load_jobs.reload_with_new_rules_job(spark, tables)
    assert len(decoded) == 1


def test_a_replay_decodes_its_batch_once(spark, tables, monkeypatch):
    decoded = []
    monkeypatch.setattr(star_load, "parse_records", lambda records: decoded.append(records) or parse_records(records))
    load_jobs.replay_micro_batch_job(spark, tables)
    assert len(decoded) == 1


def test_decoded_records_name_their_log_as_the_log_itself(spark, tables):
    log = read_broker_log(spark, table_path(tables, "event_log"))
    for records in (log, log.unionByName(log), log.where("false")):
        with star_load.decoded_once(records) as decoded:
            assert star_load.log_name(decoded.rows) == star_load.log_name(records)


def test_agent_rules_run_after_the_facts_are_clustered(spark, tables, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(ParquetWarehouse, "write_facts", lambda self, facts, *args: written.append(facts))
    rules, catalog = lookups(spark, tables)
    load_batch(ParquetWarehouse(spark, str(tmp_path)), read_broker_log(spark, table_path(tables, "event_log")), rules, catalog)
    above, below = written[0]._jdf.queryExecution().executedPlan().toString().split("Exchange rangepartitioning", 1)
    assert "_browser_rule" in above and "_browser_rule" not in below


def test_batch_loads_of_different_logs_add_up(spark, tables, batch_result, tmp_path):
    warehouse = new_warehouse(spark, tables, str(tmp_path / "wh"))
    rules, catalog = lookups(spark, tables)
    for part in slices(read_broker_log(spark, table_path(tables, "event_log"))):
        load_batch(warehouse, part, rules, catalog)
    assert snapshot(warehouse) == batch_result[1]


def test_stream_equals_batch(spark, tables, split_log, batch_result, tmp_path):
    warehouse = new_warehouse(spark, tables, str(tmp_path / "wh"))
    run_stream(spark, warehouse, split_log, tables, str(tmp_path / "cp"))
    assert snapshot(warehouse) == batch_result[1]


def test_resume_after_stop_between_dimension_and_fact_writes(spark, tables, split_log, batch_result, tmp_path):
    warehouse = new_warehouse(spark, tables, str(tmp_path / "wh"))
    checkpoint = str(tmp_path / "cp")

    def stop_in_second_batch(batch_id):
        if batch_id == 1:
            raise RuntimeError("injected stop")

    with pytest.raises(Exception, match="injected stop"):
        run_stream(spark, warehouse, split_log, tables, checkpoint, after_dimensions=stop_in_second_batch)
    run_stream(spark, warehouse, split_log, tables, checkpoint)
    assert snapshot(warehouse) == batch_result[1]


def test_replayed_batch_changes_no_table(spark, tables, split_log, tmp_path):
    warehouse = new_warehouse(spark, tables, str(tmp_path / "wh"))
    checkpoint = str(tmp_path / "cp")
    run_stream(spark, warehouse, split_log, tables, checkpoint)
    before = snapshot(warehouse)
    rules, catalog = lookups(spark, tables)
    first_batch = slices(read_broker_log(spark, table_path(tables, "event_log")))[0]
    StarLoader(warehouse, rules, catalog, stream_name_for(checkpoint)).load(first_batch, 0)
    assert snapshot(warehouse) == before


def test_new_checkpoint_keeps_earlier_facts(spark, tables, split_log, tmp_path):
    warehouse = new_warehouse(spark, tables, str(tmp_path / "wh"))
    run_stream(spark, warehouse, split_log, tables, str(tmp_path / "cp1"))
    once = warehouse.facts().count()
    run_stream(spark, warehouse, split_log, tables, str(tmp_path / "cp2"))
    accepted = jobs.decoded(spark, tables).count()
    assert warehouse.facts().count() == once + accepted


def test_jdbc_load_matches_parquet_load(spark, tables, batch_result, tmp_path):
    url = f"jdbc:derby:{tmp_path}/derby;create=true"
    warehouse = JdbcWarehouse(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"})
    assert warehouse.dimension("browser").count() == 0  # a missing table reads as empty
    warehouse.initialize(jobs.stored_facts(spark, tables), {d: jobs.stored_dim(spark, tables, d) for d in DIMS})
    rules, catalog = lookups(spark, tables)
    for _ in range(2):  # the second load changes nothing
        load_batch(warehouse, read_broker_log(spark, table_path(tables, "event_log")), rules, catalog)
    facts, dims, quarantine = batch_result[1]
    assert as_multiset(warehouse.facts().collect()) == facts
    assert as_multiset(warehouse.quarantine().collect()) == quarantine
    for d in DIMS:
        assert as_multiset(warehouse.dimension(d).collect()) == dims[d]


def small_database(spark, folder):
    return JdbcWarehouse(spark, f"jdbc:derby:{folder}/derby;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"})


def facts_named(spark, *ids):
    day = dt.date(2025, 3, 1)
    return spark.createDataFrame([(i, day if i else None) for i in ids], "id string, date_key date").select(
        *[F.col(f.name) if f.name in ("id", "date_key") else F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA]
    )


def test_a_database_load_replaces_its_own_facts_in_one_step(spark, tmp_path):
    warehouse = small_database(spark, tmp_path)
    ids = lambda: sorted((r["id"] for r in warehouse.facts().collect()), key=str)
    assert ids() == []
    warehouse.write_facts(facts_named(spark, "a", "a", None, ""), "first")
    warehouse.write_facts(facts_named(spark, "b"), "second")
    warehouse.write_facts(facts_named(spark, "b", "c"), "second")
    assert ids() == ["", None, "a", "a", "b", "c"]

    def stop(table):
        raise RuntimeError("injected stop")

    warehouse.before_commit = stop
    for load in ("first", "third"):
        with pytest.raises(RuntimeError, match="injected stop"):
            warehouse.write_facts(facts_named(spark, "x"), load)
    assert ids() == ["", None, "a", "a", "b", "c"]
    warehouse.before_commit = None
    warehouse.write_facts(facts_named(spark), "first")
    assert ids() == ["b", "c"]


def test_database_reload_equals_reload_in_files(spark, tables):
    in_files = load_jobs.reload_with_new_rules_job(spark, tables)
    assert as_multiset(load_jobs.reload_database_facts_job(spark, tables).collect()) == as_multiset(in_files.collect())


def test_stream_jobs_read_a_log_of_one_file_or_of_several(spark, tables, tmp_path):
    for name in ("agent_rules", "tld_catalog", "stored_fact_event", "stored_dim_browser", "stored_dim_os", "stored_dim_tld"):
        read_table(spark, tables, name).write.parquet(table_path(str(tmp_path), name))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_jobs.read_event_stream_job(spark, str(tmp_path))
    jobs.broker_log(spark, tables).repartition(3).write.parquet(table_path(str(tmp_path), "event_log"))
    assert load_jobs.read_event_stream_job(spark, str(tmp_path)).count() == jobs.broker_log(spark, tables).count()
    loaded = as_multiset(load_jobs.stream_star_load_job(spark, tables).collect())
    assert as_multiset(load_jobs.stream_star_load_job(spark, str(tmp_path)).collect()) == loaded
    assert as_multiset(load_jobs.replay_micro_batch_job(spark, str(tmp_path)).collect()) == loaded
