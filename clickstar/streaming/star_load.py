"""Load broker records into the star schema, as one batch or as a stream.

One micro-batch (or one backfill) is loaded in the order the warehouse has
always used - browser, OS and domain dimensions first, then the facts - so a
fact's keys are stored before the fact.  Rejected records go to the
quarantine.  The batch's decoded rows are persisted once and released at the
end, so the source is read and parsed once however many tables are written.

Replays are safe.  A micro-batch re-run after a failure (Spark re-runs the
last uncommitted batch with the same id on restart) finds its dimension rows
already stored, and its facts overwrite the files of its own load id,
``<stream>-<batch id>``.  The stream name comes from the checkpoint location,
so a new checkpoint on the same warehouse starts new load ids and never
overwrites earlier facts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.agents import AgentRules
from clickstar.functions.times import date_key_of
from clickstar.operators import dims as dim_ops
from clickstar.operators.decode import ACCEPTED, RAW_TEXT, accepted_events, parse_records, rejected_records
from clickstar.operators.enrich import DomainCatalog, agent_labels, enrich_tld, enrich_user_agent
from clickstar.operators.facts import fact_event
from clickstar.schema import DIMENSIONS, EVENT_FIELDS

DIMENSION_ORDER = ("browser", "os", "tld")


def stream_name_for(checkpoint: str) -> str:
    """A stable short name for the stream that owns ``checkpoint``."""
    return "s" + hashlib.sha256(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:16]


@dataclass(frozen=True)
class DecodedRecords:
    """One row per broker record: its position and time, its decoded fields, and the raw text of a rejected one."""

    rows: DataFrame


@contextmanager
def decoded_once(records: DataFrame | DecodedRecords) -> Iterator[DecodedRecords]:
    """Decode a bounded set of broker records for all loads within the block, and keep the rows until it ends."""
    if isinstance(records, DecodedRecords):
        yield records  # the block that decoded them also releases them
        return
    # Keep only what the writes need: raw text for rejected records, the
    # decoded fields for accepted ones.
    rows = parse_records(records).select(
        "partition",
        "offset",
        "timestamp",
        F.when(~F.col(ACCEPTED), F.col(RAW_TEXT)).alias(RAW_TEXT),
        *EVENT_FIELDS,
        ACCEPTED,
    )
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield DecodedRecords(rows)
    finally:
        rows.unpersist()


class StarLoader:
    """Loads one bounded set of broker records into a warehouse."""

    def __init__(
        self,
        warehouse,
        rules: AgentRules,
        catalog: DataFrame,
        load_prefix: str,
        after_dimensions: Callable[[int], None] | None = None,
        dimensions_only: bool = False,
        cluster_by_day: bool = False,
    ):
        self.warehouse = warehouse
        self.rules = rules
        self.catalog = DomainCatalog.of(catalog)
        self.load_prefix = load_prefix
        self.after_dimensions = after_dimensions
        self.dimensions_only = dimensions_only
        self.cluster_by_day = cluster_by_day

    def load_id(self, batch_id: int) -> str:
        return f"{self.load_prefix}-{batch_id:012d}"

    def new_dimension_rows(self, events: DataFrame, labels: DataFrame) -> DataFrame:
        """Rows the stored dimensions lack, all three in one long frame.

        Columns: dimension, key, label, version.  Candidates come from the
        batch's distinct agents (``labels``) and hosts, which are far fewer
        than its events.
        """
        candidates = {
            "browser": dim_ops.agent_dimension(labels, "browser"),
            "os": dim_ops.agent_dimension(labels, "os"),
            "tld": dim_ops.dim_tld(events, self.catalog),
        }
        out = None
        for name in DIMENSION_ORDER:
            key, labels, _ = DIMENSIONS[name]
            new = dim_ops.new_members(candidates[name], self.warehouse.dimension(name), key)
            version = F.col(labels[1]) if len(labels) > 1 else F.lit(None).cast("string")
            tagged = new.select(
                F.lit(name).alias("dimension"), F.col(key).alias("key"), F.col(labels[0]).alias("label"), version.alias("version")
            )
            out = tagged if out is None else out.unionByName(tagged)
        return out

    def _append_dimensions(self, events: DataFrame, labels: DataFrame) -> None:
        new_rows = self.new_dimension_rows(events, labels).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # At most three rows come back: the number of new rows per dimension.
            counts = {r["dimension"]: r["n"] for r in new_rows.groupBy("dimension").agg(F.count(F.lit(1)).alias("n")).collect()}
            for name in DIMENSION_ORDER:
                if counts.get(name, 0) == 0:
                    continue  # nothing new: no write at all
                key, labels, _ = DIMENSIONS[name]
                cols = [F.col("key").alias(key), F.col("label").alias(labels[0])]
                if len(labels) > 1:
                    cols.append(F.col("version").alias(labels[1]))
                self.warehouse.append_dimension(name, new_rows.where(F.col("dimension") == name).select(*cols))
        finally:
            new_rows.unpersist()

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        self.load(records, batch_id)

    def load(self, records: DataFrame | DecodedRecords, batch_id: int) -> None:
        with decoded_once(records) as decoded:
            self._load(decoded.rows, batch_id)

    def _load(self, parsed: DataFrame, batch_id: int) -> None:
        load_id = self.load_id(batch_id)
        events = accepted_events(parsed)
        if not self.dimensions_only:
            self.warehouse.write_quarantine(rejected_records(parsed), load_id)
        # The batch's distinct agents, labelled once, feed the agent dimensions.
        labels = agent_labels(events, self.rules).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._append_dimensions(events, labels)
            if self.after_dimensions is not None:
                self.after_dimensions(batch_id)
            if not self.dimensions_only:
                self.warehouse.write_facts(self._facts(events), load_id)
        finally:
            labels.unpersist()

    def _facts(self, events: DataFrame) -> DataFrame:
        """The facts of a batch, clustered for the warehouse if asked for."""
        located = enrich_tld(events, self.catalog)
        if self.cluster_by_day:
            # Spark runs what lies below this step twice, first for a sample, so the agent rules come after it.
            located = self.warehouse.clustered_by_day(located.withColumn("date_key", date_key_of("local_time")))
        return fact_event(enrich_user_agent(located, self.rules))


def log_name(records: DataFrame) -> str:
    """A name for a set of broker records that any other set has not, from their positions and times alone."""
    position = F.xxhash64("partition", "offset", "timestamp").cast("decimal(20,0)")
    n, total = records.agg(F.count(F.lit(1)), F.coalesce(F.sum(position), F.lit(0))).first()
    return f"log-{n:x}-{int(total) % 2**64:016x}"


def load_batch(warehouse, records: DataFrame | DecodedRecords, rules: AgentRules, catalog: DataFrame) -> None:
    """Backfill: load a bounded set of records as one load, named after the records.

    Loading the same log again doubles nothing: its facts take the place of the
    earlier ones.  Another log never replaces them; records that two logs share are loaded with each.  The decoded records are
    cached (memory, spilling to disk) while the four tables are written; a log
    too large for that is better loaded by ``start_star_load`` over the stored
    records with ``available_now=True``, which cuts it into bounded batches.
    """
    with decoded_once(records) as decoded:
        StarLoader(warehouse, rules, catalog, log_name(decoded.rows), cluster_by_day=True).load(decoded, 0)


def start_star_load(
    records_stream: DataFrame,
    warehouse,
    rules: AgentRules,
    catalog: DataFrame,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    after_dimensions: Callable[[int], None] | None = None,
    dimensions_only: bool = False,
):
    """Start the streaming load; returns the ``StreamingQuery``.

    ``available_now`` consumes what the source holds and stops (a catch-up
    run); otherwise the query runs on ``processing_time`` triggers, whose
    interval also sets how many small files a day partition collects.
    """
    loader = StarLoader(
        warehouse, rules, catalog, stream_name_for(checkpoint), after_dimensions, dimensions_only
    )
    writer = records_stream.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
