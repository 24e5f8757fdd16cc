"""Silences of load runs against a model that goes through each run event by event."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from planloom import jobs
from planloom.operators import audit
from planloom.streaming import runs
from planloom.tables import read_table, table_path

NOW = dt.datetime(2025, 1, 5)


def silences_by_hand(events):
    first = {}
    for row in sorted(events, key=lambda r: r.event_id):
        first.setdefault(tuple(row)[1:], row)
    by_task = defaultdict(list)
    for row in first.values():
        by_task[row.task_id].append(row)
    found = set()
    for task, rows in by_task.items():
        for row, after in zip(rows, [*rows[1:], None]):
            until = after.event_at if after else NOW
            if row.status in runs.UNFINISHED and until - row.event_at > dt.timedelta(hours=1):
                found.add((task, row.event_id, row.status, row.event_at, after and after.event_at))
    return found


def test_silences_and_ledger_follow_events_in_any_order(spark, data_root, scratch_dir):
    events = read_table(spark, f"{data_root}/odd", "job_events")
    arriving, progress = f"{scratch_dir}/events", f"{scratch_dir}/progress"
    parts = F.pmod(F.xxhash64("event_id"), F.lit(3))
    for part in (2, 0, 1):  # each run continues the last one; a third of the events comes twice
        events.where((parts == part) | (parts == 2)).write.mode("append").parquet(arriving)
        runs.start(runs.event_stream(spark, arriving), progress).awaitTermination()
    rows = events.collect()
    expected = silences_by_hand(rows)
    found = runs.silent_runs(spark, progress, NOW).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert any(r.resumed_at for r in found) and not all(r.resumed_at for r in found)
    whole = audit.job_ledger(events)
    assert sorted(map(str, runs.ledger(spark, progress).select(whole.columns).collect())) == sorted(map(str, whole.collect()))


def test_events_stored_as_a_folder_of_files_are_watched(spark, scratch_dir):
    start = dt.datetime(2025, 1, 1)
    hours = {"a": [0, 2], "b": [0, 1], "c": [5]}  # made-up runs: a pauses too long, b does not, c never ends
    events = [(10 * i + n, task, "running" if n == 0 else "completed", start + dt.timedelta(hours=hour))
              for i, (task, moments) in enumerate(hours.items()) for n, hour in enumerate(moments)]
    (spark.createDataFrame(events, "event_id BIGINT, task_id STRING, status STRING, event_at TIMESTAMP_NTZ")
     .repartition(3, "event_id").write.parquet(table_path(scratch_dir, "job_events")))
    found = {tuple(r) for r in jobs.watch_runs(spark, scratch_dir, NOW).collect()}
    assert found == {("a", 0, "running", start, start + dt.timedelta(hours=2)), ("c", 20, "running", start + dt.timedelta(hours=5), None)}
