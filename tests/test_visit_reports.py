"""Visits reported by a stream: any order and cut of the events, restarts, and reports while the stream runs."""

import re
import time

import pytest

from clickstar.plans.visits import visitor_sessions
from clickstar.streaming.visit_reports import join_visits, read_visit_reports, start_visit_reports
from tests.compare import as_multiset

EVENTS = "device_id string, time_stamp long, product_id string, collection string"


def add_file(spark, folder, rows):
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)  # the file source takes the oldest file first


def stream_of(spark, folder):
    return spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 1).parquet(folder)


def reported(spark, path):
    return as_multiset(read_visit_reports(spark, path).collect())


def test_late_events_extend_and_join_reported_visits(spark, tmp_path):
    log, path, checkpoint = (str(tmp_path / name) for name in ("log", "visits", "checkpoint"))
    batches = [
        [("a", 1000, "p", "x"), ("a", 5000, "q", "checkout_success"), ("b", 7, None, None), (None, 1, "p", "x"), ("b", None, "p", "x")],
        [("a", 3000, "p", "x"), ("a", 3000, "r", "x"), ("c", 200_000_000_000_000, "p", None)],
        [("a", 4000, "p", "x"), ("b", 7, None, None), ("a", 1000, "p", "x")],
        [("a", 10, "p", "x"), ("", 5, "p", "x")],
    ]
    seen = []
    for number, rows in enumerate(batches):
        add_file(spark, log, rows)
        seen += rows
        if number in (0, 2, 3):  # two files wait for the second run; each run resumes the one before
            start_visit_reports(stream_of(spark, log), path, checkpoint, 2000, True).awaitTermination()
            expected = visitor_sessions(spark.createDataFrame(seen, EVENTS), 2000)
            assert reported(spark, path) == as_multiset(expected.collect())
    assert reported(spark, path)[("a", 10, 5000, 7, 3, True)] == 1


def test_a_piece_reaches_its_device_as_one_column(spark, tmp_path):
    log, path = str(tmp_path / "log"), str(tmp_path / "visits")
    add_file(spark, log, [("a", 5, None, None), ("a", 5, None, None), ("b", 5, "", "x"), (None, 5, "p", "x"), ("c", None, "p", "x")])
    query = start_visit_reports(stream_of(spark, log), path, str(tmp_path / "checkpoint"), 20, True)
    query.awaitTermination()
    assert reported(spark, path) == as_multiset([("a", 5, 5, 2, 0, False), ("b", 5, 5, 1, 1, False)])
    plan = re.sub(r"#\d+L?", "", query._jsq.explainInternal(False))
    assert "FlatMapGroupsInPandasWithState report(device_id, visit)" in plan


def test_a_running_stream_reports_a_visit_after_its_pause(spark, tmp_path):
    log, path = str(tmp_path / "log"), str(tmp_path / "visits")
    now = int(time.time())
    add_file(spark, log, [("past", now - 500, "p", "x"), ("recent", now, "p", "x"), ("future", now + 90_000, "p", "x")])
    query = start_visit_reports(stream_of(spark, log), path, str(tmp_path / "checkpoint"), 20)
    try:
        first = {}
        while time.time() < now + 90 and len(first) < 2:
            for row in read_visit_reports(spark, path).collect():
                first.setdefault(row["device_id"], time.time())
            time.sleep(0.5)
    finally:
        query.stop()
    assert set(first) == {"past", "recent"}
    assert first["recent"] > now + 20


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1), (1, 2, 0)])
def test_joining_does_not_depend_on_order(order):
    pieces = [(0, 5, 2, False, ["a"], True), (10, 12, 1, True, ["b"], True), (6, 9, 4, False, ["a"], False)]
    assert join_visits([pieces[i] for i in order], 1) == [(0, 12, 7, True, ["a", "b"], False)]
    assert join_visits(pieces[:2], 4) == pieces[:2]
