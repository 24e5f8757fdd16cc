"""Watching load runs as their status events arrive.

Events of a run count in the order of their ids, in whatever order they arrive. A
batch looks again at the runs that it has events of, and at no others: it
renews their rows in the run ledger and their silences. A run may fall silent
without any further event, so its last event is kept as an open silence, and
only the reader's clock decides whether that has lasted too long. All of
it is kept in a progress folder (see ``progress.Progress``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.scans import DEFAULT_CHUNK_ROWS, chunk_of, previous_in_order
from ..operators import audit
from ..session import Scratch
from ..tables import SCHEMAS
from .progress import Progress

UNFINISHED = ("pending", "running", "retrying")
LONGEST_PAUSE = dt.timedelta(hours=1)


def silences(events: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Pauses of more than an hour after an event of an unfinished run, and the last event of each run that is still open.

    Returns task_id, event_id and status of the event before the pause, silent_since and resumed_at
    (null after a last event, however recent it is).
    """
    rows = (audit.distinct_events(events).select("task_id", "event_id", "status", "event_at")
            .withColumn("chunk", chunk_of("event_id", chunk_rows)))
    paused = previous_in_order(rows, ["task_id"], "event_id", "chunk", F.struct("event_id", "status", "event_at"), "last")
    last = rows.groupBy("task_id").agg(F.max(F.struct("event_id", "status", "event_at")).alias("last"))
    columns = ["task_id", "last.event_id", "last.status", F.col("last.event_at").alias("silent_since")]
    ended = paused.where(F.col("event_at") > F.col("last.event_at") + LONGEST_PAUSE).select(*columns, F.col("event_at").alias("resumed_at"))
    still = last.select(*columns, F.lit(None).cast("timestamp_ntz").alias("resumed_at"))
    return ended.union(still).where(F.col("status").isin(*UNFINISHED))


class RunWatch:
    """Handler of the micro-batches of status events (see the module docstring)."""

    def __init__(self, progress: Progress):
        self.progress = progress

    def __call__(self, events: DataFrame, batch: int) -> None:
        progress, key = self.progress, ["task_id", "event_id"]
        scratch = Scratch(progress.spark, "events")
        events = events.dropDuplicates(key)
        known = progress.read("events", batch)
        if known is not None:
            events = events.join(known.select(*key), key, "left_anti").select(events.columns)
        progress.write(events, "events", batch)
        stored = progress.read("events", batch + 1)
        tasks = stored.where(F.col("batch") == batch).select("task_id").distinct()
        touched = scratch.store(stored.drop("batch").join(tasks, "task_id", "left_semi"), "touched")
        progress.write_rows(audit.job_ledger(touched), "ledger", batch)
        found = scratch.store(silences(touched), "silences")
        before = progress.latest("silences", batch, "event_id")
        gone = None
        if before is not None:
            gone = (before.join(tasks, "task_id", "left_semi").select("event_id")
                    .join(found.select("event_id"), "event_id", "left_anti"))
        progress.write_rows(found, "silences", batch, gone)
        scratch.clear()
        progress.finish(batch)


def event_stream(spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["job_events"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(events: DataFrame, progress_folder: str, available_now: bool = True) -> StreamingQuery:
    """Watch a stream of status events; a new run over the same ``progress_folder`` goes on where the last one stopped."""
    progress = Progress(events.sparkSession, progress_folder)
    writer = events.writeStream.foreachBatch(RunWatch(progress)).option("checkpointLocation", f"{progress.folder}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def ledger(spark: SparkSession, progress_folder: str) -> DataFrame:
    """One row per run, as ``audit.job_ledger`` gives for all events so far."""
    progress = Progress(spark, progress_folder)
    return progress.latest("ledger", progress.end(), "task_id")


def silent_runs(spark: SparkSession, progress_folder: str, now: dt.datetime) -> DataFrame:
    """Every silence so far, those included that still last at ``now``."""
    progress = Progress(spark, progress_folder)
    long_ago = F.col("silent_since") < F.lit(now - LONGEST_PAUSE).cast("timestamp_ntz")
    return (progress.latest("silences", progress.end(), "event_id").where(F.col("resumed_at").isNotNull() | long_ago)
            .select("task_id", "event_id", "status", "silent_since", "resumed_at"))
