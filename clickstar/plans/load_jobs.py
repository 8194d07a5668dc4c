"""Runnable load and streaming jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, does its writes in a fresh folder
under the cluster's shared folder (``spark.checkpoint.dir``) and returns the
resulting table read back from storage.  Where a job starts from the stored
star schema, the warehouse is first initialised from the stored tables, as a
migration would do.  Streams read the broker log's Parquet records with the
file source; on a cluster the same jobs take a Kafka source instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.times import date_key_of
from clickstar.operators.decode import decode_events, quarantine_bad_messages
from clickstar.operators.enrich import enrich_events
from clickstar.operators.dims import dim_store, names_with_days, new_members
from clickstar.operators.upkeep import repair_dimensions
from clickstar.plans import jobs, kept_reports, reports
from clickstar.plans.sql_reports import run_sql_reports
from clickstar.runtime import new_work_dir
from clickstar.schema import DIMENSIONS, FACT_COLUMNS, FACT_SCHEMA
from clickstar.sinks.warehouse import JdbcWarehouse, ParquetWarehouse, register_star_views
from clickstar.sources.broker import RECORD_COLUMNS, read_event_stream
from clickstar.sources.tables import read_or_empty, read_table
from clickstar.streaming import live, visit_reports
from clickstar.streaming.star_load import StarLoader, decoded_once, load_batch, start_star_load, stream_name_for


class InjectedStop(RuntimeError):
    """Raised by a test hook to stop a load between two of its writes."""


def log_stream(spark: SparkSession, tables_dir: str, max_bytes_per_trigger: int = 8 << 30) -> DataFrame:
    """The stored broker log, a file or a folder of files, as a stream of raw records.

    Micro-batches are sized in bytes, so a log of many small files is read in
    few batches.  A missing log raises here; the file source would wait for it.
    """
    read_table(spark, tables_dir, "event_log")
    options = {"maxBytesPerTrigger": str(max_bytes_per_trigger)}
    # As a pattern the path may name a single file, which the source rejects otherwise.
    return read_event_stream(spark, "parquet", options, path=f"{tables_dir.rstrip('/')}/event_log[.]parquet")


def seeded_warehouse(spark: SparkSession, tables_dir: str, work: str, with_dims: bool = True) -> ParquetWarehouse:
    """A Parquet warehouse initialised from the stored star schema."""
    warehouse = ParquetWarehouse(spark, f"{work}/warehouse")
    dims = {name: jobs.stored_dim(spark, tables_dir, name) for name in ("browser", "os", "tld")} if with_dims else {}
    warehouse.initialize(jobs.stored_facts(spark, tables_dir), dims)
    return warehouse


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def append_fact_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after appending the log's facts, partitioned by day."""
    work = new_work_dir(spark, "append-facts")
    warehouse = seeded_warehouse(spark, tables_dir, work, with_dims=False)
    warehouse.write_facts(jobs.new_facts(spark, tables_dir), "append-000000000000", cluster_by_day=True)
    return warehouse.facts()


def batch_star_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: the fact table after loading the whole log in one batch."""
    work = new_work_dir(spark, "batch-load")
    warehouse = seeded_warehouse(spark, tables_dir, work)
    rules, catalog = jobs.agent_rules(spark, tables_dir), jobs.tld_catalog(spark, tables_dir)
    load_batch(warehouse, jobs.broker_log(spark, tables_dir), rules, catalog)
    return warehouse.facts()


def product_history_job(spark: SparkSession, tables_dir: str, product_id: str = "90736") -> DataFrame:
    """Every stored fact about one product, from a warehouse that keeps each file in order of products."""
    warehouse = seeded_warehouse(spark, tables_dir, new_work_dir(spark, "product-history"), with_dims=False)
    return reports.product_history(warehouse.facts(), product_id)


# Clients that are no browsers, by the name and version they send.
CLIENT_LABELS = (
    (r"Uptimebot/(\d+(?:\.\d+)*)", "Uptimebot"),
    (r"curl/(\d+(?:\.\d+)*)", "curl"),
    (r"python-requests/(\d+(?:\.\d+)*)", "Python Requests"),
)


def reload_with_new_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after loading the log, then again with rules for monitors and command-line clients.

    A log's facts take the place of those it gave before; a load that failed
    part way can be repeated.
    """
    work = new_work_dir(spark, "reload")
    warehouse = seeded_warehouse(spark, tables_dir, work)
    rules, catalog = jobs.agent_rules(spark, tables_dir), jobs.tld_catalog(spark, tables_dir)
    with decoded_once(jobs.broker_log(spark, tables_dir)) as log:
        for version in (rules, rules.preceded_by("browser", CLIENT_LABELS)):
            load_batch(warehouse, log, version, catalog)
    return warehouse.facts()


def sql_reports_after_load_job(
    spark: SparkSession, tables_dir: str, day: str | dt.date | None = jobs.MESSAGES_REPORT_DAY
) -> DataFrame:
    """Load the log into the star schema, then run the six traffic reports as SQL on the loaded tables."""
    work = new_work_dir(spark, "sql-reports")
    warehouse = seeded_warehouse(spark, tables_dir, work)
    rules, catalog = jobs.agent_rules(spark, tables_dir), jobs.tld_catalog(spark, tables_dir)
    load_batch(warehouse, jobs.broker_log(spark, tables_dir), rules, catalog)
    register_star_views(warehouse)
    return run_sql_reports(spark, dt.date.fromisoformat(str(day)) if day else None)


def refresh_changed_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports of all days, made before the log was loaded and refreshed after it for the days that changed."""
    work = new_work_dir(spark, "kept-reports")
    warehouse = seeded_warehouse(spark, tables_dir, work)
    kept_reports.refresh_reports(warehouse, f"{work}/reports")
    load_batch(warehouse, jobs.broker_log(spark, tables_dir), jobs.agent_rules(spark, tables_dir), jobs.tld_catalog(spark, tables_dir))
    kept_reports.refresh_reports(warehouse, f"{work}/reports")
    return kept_reports.read_reports(warehouse, f"{work}/reports")


def _stream_into(spark: SparkSession, tables_dir: str, warehouse, checkpoint: str, **kwargs) -> None:
    rules, catalog = jobs.agent_rules(spark, tables_dir), jobs.tld_catalog(spark, tables_dir)
    _run(start_star_load(log_stream(spark, tables_dir), warehouse, rules, catalog, checkpoint, available_now=True, **kwargs))


def stream_star_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after streaming the log through the star load."""
    work = new_work_dir(spark, "stream-load")
    warehouse = seeded_warehouse(spark, tables_dir, work)
    _stream_into(spark, tables_dir, warehouse, f"{work}/checkpoint")
    return warehouse.facts()


def resume_star_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the first run after the dimension writes of its first batch, then resume."""
    work = new_work_dir(spark, "resume-load")
    warehouse = seeded_warehouse(spark, tables_dir, work)
    checkpoint = f"{work}/checkpoint"

    def stop_before_facts(batch_id: int) -> None:
        raise InjectedStop(f"stopped after the dimension writes of batch {batch_id}")

    try:
        _stream_into(spark, tables_dir, warehouse, checkpoint, after_dimensions=stop_before_facts)
    except Exception as error:  # the stream surfaces the hook's error wrapped
        if "stopped after the dimension writes" not in str(error):
            raise
    _stream_into(spark, tables_dir, warehouse, checkpoint)
    return warehouse.facts()


def replay_micro_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every micro-batch, then run it again with the same records and id; the replay changes nothing."""
    work = new_work_dir(spark, "replay")
    warehouse = seeded_warehouse(spark, tables_dir, work)
    checkpoint = f"{work}/checkpoint"
    rules, catalog = jobs.agent_rules(spark, tables_dir), jobs.tld_catalog(spark, tables_dir)
    loader = StarLoader(warehouse, rules, catalog, stream_name_for(checkpoint))

    def load_and_replay(records: DataFrame, batch_id: int) -> None:
        with decoded_once(records) as decoded:
            loader.load(decoded, batch_id)
            loader.load(decoded, batch_id)

    writer = log_stream(spark, tables_dir).writeStream.foreachBatch(load_and_replay)
    _run(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return warehouse.facts()


def _after_merge(spark: SparkSession, name: str, candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """A stored dimension after appending the new keys to it; without new keys nothing is written."""
    warehouse = ParquetWarehouse(spark, f"{new_work_dir(spark, 'merge-dimension')}/warehouse")
    warehouse.initialize(None, {name: stored})
    # Kept while it is looked at and written, so that its source is decoded once.
    new = new_members(candidates, warehouse.dimension(name), DIMENSIONS[name][0]).persist()
    try:
        if not new.isEmpty():
            warehouse.append_dimension(name, new)
    finally:
        new.unpersist()
    return warehouse.dimension(name)


def _merged_dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    candidates, stored, _ = jobs.dimension_candidates(spark, tables_dir)[name]
    return _after_merge(spark, name, candidates, stored)


def merge_dim_browser_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored browser dimension after an insert-only merge of the log's keys."""
    return _merged_dimension(spark, tables_dir, "browser")


def merge_dim_os_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored OS dimension after an insert-only merge of the log's keys."""
    return _merged_dimension(spark, tables_dir, "os")


def merge_dim_tld_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored domain dimension after an insert-only merge of the log's labels."""
    return _merged_dimension(spark, tables_dir, "tld")


def merge_dim_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stores of each country site: those of the stored facts plus new ones in the log."""
    candidates, stored = dim_store(jobs.new_facts(spark, tables_dir)), dim_store(jobs.stored_facts(spark, tables_dir))
    return _after_merge(spark, "store", candidates, stored)


def repair_dimensions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three stored dimensions after their repair, in one long table."""
    warehouse = seeded_warehouse(spark, tables_dir, new_work_dir(spark, "repair"))
    repair_dimensions(warehouse, jobs.tld_catalog(spark, tables_dir))
    parts = [jobs.as_dimension_rows(name, warehouse.dimension(name)) for name in ("browser", "os", "tld")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_bad_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that does not decode, written to the quarantine table with its raw text and read back."""
    warehouse = ParquetWarehouse(spark, f"{new_work_dir(spark, 'quarantine')}/warehouse")
    warehouse.write_quarantine(quarantine_bad_messages(jobs.broker_log(spark, tables_dir)), "quarantine")
    return warehouse.quarantine()


def _embedded_database(spark: SparkSession, work: str) -> JdbcWarehouse:
    """A warehouse in an embedded Derby database, which stores text as CLOBs and cannot compare it."""
    properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}
    return JdbcWarehouse(spark, f"jdbc:derby:{work}/derby;create=true", properties)


def _seed_database(spark: SparkSession, tables_dir: str, warehouse: JdbcWarehouse) -> None:
    stored = {name: jobs.stored_dim(spark, tables_dir, name) for name in ("browser", "os", "tld")}
    warehouse.initialize(jobs.stored_facts(spark, tables_dir), stored)


def star_load_jdbc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill into an embedded Derby database created in the work folder."""
    warehouse = _embedded_database(spark, new_work_dir(spark, "jdbc-load"))
    _seed_database(spark, tables_dir, warehouse)
    rules, catalog = jobs.agent_rules(spark, tables_dir), jobs.tld_catalog(spark, tables_dir)
    load_batch(warehouse, jobs.broker_log(spark, tables_dir), rules, catalog)
    return warehouse.facts()


def reload_database_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts of a database after a load that failed once its facts were written, its repetition, and a load under new rules."""
    warehouse = _embedded_database(spark, new_work_dir(spark, "jdbc-reload"))
    _seed_database(spark, tables_dir, warehouse)
    rules, catalog = jobs.agent_rules(spark, tables_dir), jobs.tld_catalog(spark, tables_dir)
    log = jobs.broker_log(spark, tables_dir)

    def stop_after_facts(table: str) -> None:
        if table == "fact_event":
            raise InjectedStop("stopped after the facts were written")

    warehouse.before_commit = stop_after_facts
    try:
        load_batch(warehouse, log, rules, catalog)
    except InjectedStop:
        warehouse.before_commit = None
    for version in (rules, rules.preceded_by("browser", CLIENT_LABELS)):
        load_batch(warehouse, log, version, catalog)
    return warehouse.facts()


def export_facts(warehouse: JdbcWarehouse, first_day: dt.date, last_day: dt.date, path: str) -> None:
    """Copy a range of days from a database to files partitioned by day.

    Exporting a day again replaces it, also by no rows where it has no facts any
    more; other days at ``path`` stay.
    """
    facts = warehouse.facts_between(first_day, last_day)
    stored = read_or_empty(warehouse.spark, path, FACT_SCHEMA).where(F.col("date_key").between(first_day, last_day))
    emptied = [row["date_key"] for row in stored.select("date_key").distinct().join(facts, "date_key", "left_anti").collect()]
    writer = facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("date_key").parquet(path)
    for day in emptied:
        facts.drop("date_key").where("false").write.mode("overwrite").parquet(f"{path}/date_key={day}")


def export_facts_from_database_job(
    spark: SparkSession, tables_dir: str, first_day: str = "2025-02-10", last_day: str = "2025-02-16"
) -> DataFrame:
    """A range of days copied from an embedded database to files partitioned by day, read back."""
    work = new_work_dir(spark, "export")
    warehouse = _embedded_database(spark, work)
    warehouse.initialize(jobs.stored_facts(spark, tables_dir), {})
    export_facts(warehouse, dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day), f"{work}/facts")
    return spark.read.schema(FACT_SCHEMA).parquet(f"{work}/facts").select(*FACT_COLUMNS)


def country_names_over_time_job(spark: SparkSession, tables_dir: str, change_day: str = "2025-02-15") -> DataFrame:
    """Views per day and domain; countries keep their stored name before ``change_day`` and have the catalog's from then on."""
    path = f"{new_work_dir(spark, 'country-names')}/names"
    names_with_days(jobs.stored_dim(spark, tables_dir, "tld"), jobs.tld_catalog(spark, tables_dir), change_day).write.parquet(path)
    return reports.views_by_dated_country(jobs.stored_facts(spark, tables_dir), spark.read.parquet(path))


FEBRUARY_WEEKS = [("2025-02-03", "2025-02-09"), ("2025-02-10", "2025-02-16"), ("2025-02-03", "2025-02-16")]


def visitors_in_period_job(spark: SparkSession, tables_dir: str, periods: list[tuple[str, str]] | None = None) -> DataFrame:
    """Different visitors per country in ranges of days (by default two weeks and both together), from stored daily sketches."""
    path = f"{new_work_dir(spark, 'visitors')}/daily"
    sketches = reports.daily_visitor_sketches(jobs.stored_facts(spark, tables_dir), jobs.stored_dim(spark, tables_dir, "tld"))
    sketches.write.partitionBy("date_key").parquet(path)
    return reports.visitors_in_period(spark.read.parquet(path), periods or FEBRUARY_WEEKS)


def _file_sink(df: DataFrame, path: str, checkpoint: str) -> None:
    query = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_event_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broker log read as a stream of raw records, nothing dropped."""
    work = new_work_dir(spark, "raw-stream")
    stream = log_stream(spark, tables_dir)
    _file_sink(stream, f"{work}/records", f"{work}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{work}/records").select(*RECORD_COLUMNS)


def stream_enrich_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded, labelled events emitted by a stateless stream."""
    work = new_work_dir(spark, "enrich-stream")
    rules, catalog = jobs.agent_rules(spark, tables_dir), jobs.tld_catalog(spark, tables_dir)
    enriched = enrich_events(decode_events(log_stream(spark, tables_dir)), rules, catalog)
    _file_sink(enriched, f"{work}/events", f"{work}/checkpoint")
    return spark.read.schema(enriched.schema).parquet(f"{work}/events")


def stream_dim_accumulate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three dimensions after streaming the log, with stored tables as the only state."""
    work = new_work_dir(spark, "dim-stream")
    warehouse = ParquetWarehouse(spark, f"{work}/warehouse")
    warehouse.initialize(None, {name: jobs.stored_dim(spark, tables_dir, name) for name in ("browser", "os", "tld")})
    _stream_into(spark, tables_dir, warehouse, f"{work}/checkpoint", dimensions_only=True)
    parts = [jobs.as_dimension_rows(name, warehouse.dimension(name)) for name in ("browser", "os", "tld")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _fact_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Counting needs no agent or domain labels, only the decoded fields.
    events = decode_events(log_stream(spark, tables_dir)).select("local_time", "product_id")
    return events.withColumn("date_key", date_key_of("local_time"))


def stream_hourly_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live view counts per day, hour and product from a stream, late events included."""
    work = new_work_dir(spark, "hourly-stream")
    _run(live.start_hourly_views(_fact_stream(spark, tables_dir), f"{work}/counts", f"{work}/checkpoint", True))
    return live.read_hourly_views(spark, f"{work}/counts")


def stream_daily_top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's ten most viewed products, kept current by a stream."""
    work = new_work_dir(spark, "top-stream")
    query = live.start_daily_top_products(
        _fact_stream(spark, tables_dir), f"{work}/counts", f"{work}/top", f"{work}/checkpoint", 10, True
    )
    _run(query)
    return live.read_daily_top_products(spark, f"{work}/top")


def stream_finished_visits_job(spark: SparkSession, tables_dir: str, pause: int = 1800) -> DataFrame:
    """Every visit in the log, reported by a stream and corrected as late events came."""
    work = new_work_dir(spark, "visit-stream")
    events = decode_events(log_stream(spark, tables_dir))
    _run(visit_reports.start_visit_reports(events, f"{work}/visits", f"{work}/checkpoint", pause, True))
    return visit_reports.read_visit_reports(spark, f"{work}/visits")


def daily_traffic_reports_job(
    spark: SparkSession, tables_dir: str, day: str | dt.date | None = jobs.REPORT_DAY, out_dir: str | None = None
) -> DataFrame:
    """Write the six reports for ``day`` as Parquet tables; list what was written.

    The tables go to ``out_dir/<report>`` (replacing earlier ones), or to a
    fresh folder under the shared folder.  Returns one row per report: its
    name, its row count and its total views, read back from the written tables.
    """
    work = out_dir.rstrip("/") if out_dir else new_work_dir(spark, "daily-reports")
    facts = jobs.stored_facts(spark, tables_dir)
    dim_tld = jobs.stored_dim(spark, tables_dir, "tld")
    built = {
        "top_products": reports.top_products(facts, day),
        "top_countries": reports.top_countries(facts, dim_tld, day),
        "top_referrers": reports.top_referrers(facts, day),
        "store_views_by_country": reports.store_views_by_country(facts, dim_tld),
        "product_hourly_views": reports.product_hourly_views(facts, day),
        "browser_os_hourly_views": reports.browser_os_hourly_views(
            facts, jobs.stored_dim(spark, tables_dir, "browser"), jobs.stored_dim(spark, tables_dir, "os"), day
        ),
    }
    summary = None
    for name, report in built.items():
        path = f"{work}/{name}"
        report.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path).agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("view_count"), F.lit(0)).cast("long").alias("view_count"),
            F.lit(path).alias("path"),
        )
        summary = written if summary is None else summary.unionByName(written)
    return summary
