"""Visits reported by a stream as soon as they have ended, and corrected when late events arrive.

Each task first reduces its events to pieces of visits, so a device that sends a
third of all events costs little more than any other.  The pieces then meet the
device's known visits in Spark's keyed state, whose timeout reports a visit once
its pause has passed.  The state keeps all visits of a device, since an event may
come late by any time: it may extend a reported visit or join two into one.

Every micro-batch adds its reports and withdrawals to a folder; of each visit the
latest entry holds.  A batch that runs again replaces its own entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickstar.plans.visits import PURCHASE, event_time
from clickstar.sources.tables import read_or_empty

PIECE = "device_id string, started_at long, ended_at long, events long, purchased boolean, products array<string>"
VISIT = ["started_at", "ended_at", "events", "purchased", "products"]
REPORT = "device_id string, started_at long, ended_at long, events long, products long, purchased boolean, withdrawn boolean"
KNOWN = "started_at array<long>, ended_at array<long>, events array<long>, purchased array<boolean>, products array<array<string>>, reported array<boolean>"


def visit_pieces(events: pd.DataFrame, pause: int) -> pd.DataFrame:
    """Events (device_id, moment, product_id, purchased) without pauses between them, as one row each."""
    events = events.sort_values(["device_id", "moment"], kind="stable")
    starts = (events["device_id"] != events["device_id"].shift()) | (events["moment"].diff() > pause)
    events = events.assign(piece=starts.cumsum())
    pieces = events.groupby("piece").agg(
        device_id=("device_id", "first"), started_at=("moment", "min"), ended_at=("moment", "max"),
        events=("moment", "size"), purchased=("purchased", "any"),
    )
    seen = events.dropna(subset=["product_id"]).groupby("piece")["product_id"].agg(lambda ids: sorted(set(ids)))
    pieces["products"] = [seen.get(piece, []) for piece in pieces.index]
    return pieces


def join_visits(visits: list[tuple], pause: int) -> list[tuple]:
    """Join visits (start, end, events, purchased, products, reported) that no pause separates."""
    joined: list[tuple] = []
    for visit in sorted(visits, key=lambda v: v[:2]):
        if joined and visit[0] - joined[-1][1] <= pause:
            start, end, events, purchased, products, _ = joined.pop()
            visit = (start, max(end, visit[1]), events + visit[2], purchased or visit[3], sorted({*products, *visit[4]}), False)
        joined.append(visit)
    return joined


def start_visit_reports(events: DataFrame, path: str, checkpoint: str, pause: int = 1800, available_now: bool = False):
    """Keep reports of ended visits at ``path``, a folder for this checkpoint alone; returns the query.

    ``events`` is a stream of decoded events; those without device or time belong
    to no visit.  A visit has ended when ``pause`` seconds have passed since its last
    event.  With ``available_now`` the input ends with the run, and with it every visit.
    """

    columns = pd.Index([field.split()[0] for field in REPORT.split(", ")])

    def reduce_events(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield visit_pieces(batch, pause)

    def report(key: tuple, pieces: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = list(zip(*state.get)) if state.exists else []
        visits = list(known)
        if not state.hasTimedOut:
            for piece in pieces:
                new = [(*[visit[name] for name in VISIT[:-1]], list(visit["products"]), False) for visit in piece["visit"]]
                visits = join_visits(visits + new, pause)
        now = state.getCurrentProcessingTimeMs() // 1000
        ended = lambda visit: available_now or visit[1] + pause < now
        current = [(*visit[:5], visit[5] or ended(visit)) for visit in visits]
        held = {visit[0] for visit in current if visit[5]}
        rows = [(key[0], *visit[:3], len(visit[4]), visit[3], False) for visit, before in zip(current, visits) if visit[5] and not before[5]]
        rows += [(key[0], *visit[:3], len(visit[4]), visit[3], True) for visit in known if visit[5] and visit[0] not in held]
        state.update(tuple(list(column) for column in zip(*current)))
        still_open = [visit[1] for visit in current if not visit[5]]
        if still_open:
            state.setTimeoutDuration(max(1, min(still_open) + pause + 1 - now) * 1000)
        # Most devices report one row, which is built faster without a type for each column.
        yield pd.DataFrame(rows, columns=columns, dtype=object)

    def store(reports: DataFrame, batch_id: int) -> None:
        rows = reports.withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)

    bought = F.coalesce(F.col("collection") == PURCHASE, F.lit(False)).alias("purchased")
    known = events.where(F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull())
    pieces = known.select("device_id", event_time().alias("moment"), "product_id", bought).mapInPandas(reduce_events, PIECE)
    # Every column is converted to pandas once per device, so a piece travels as one column.
    pieces = pieces.select("device_id", F.struct(*VISIT).alias("visit"))
    reports = pieces.groupBy("device_id").applyInPandasWithState(report, REPORT, KNOWN, "update", GroupStateTimeout.ProcessingTimeTimeout)
    writer = reports.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.start()
    # Batches without data only await timeouts, and a run with an end has none to await.
    settings, without_data = events.sparkSession.conf, "spark.sql.streaming.noDataMicroBatches.enabled"
    before = settings.get(without_data)
    settings.set(without_data, "false")
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        settings.set(without_data, before)


def read_visit_reports(spark: SparkSession, path: str) -> DataFrame:
    """The visits reported so far, as corrected since."""
    entries = read_or_empty(spark, path, f"{REPORT}, batch_id long")
    values = ["ended_at", "events", "products", "purchased", "withdrawn"]
    latest = entries.groupBy("device_id", "started_at").agg(F.max_by(F.struct(*values), "batch_id").alias("visit"))
    return latest.where("NOT visit.withdrawn").select("device_id", "started_at", *[f"visit.{name}" for name in values[:-1]])
