"""The error log and the job ledger of load runs.

``error_log`` turns plan issues and unreadable plans into log rows; the
readers (session, recent, report) filter and order the log. The job ledger
folds a table of run status events into one row per task with aggregates
(``min_by``/``max_by`` style struct maxima), so a task with many events is
combined map-side rather than gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.ids import assign_ids, max_id
from ..functions.scans import ordinal
from ..session import materialize


def _newest_first(df: DataFrame, ts: str, tie: str, name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... newest first (ties by ``tie`` descending).

    Rows are placed in ranges of the order, each numbered in its own task,
    however many share a day. The ranges are stored, so a repeated task
    cannot move a row to another range.
    """
    order = [F.desc(ts), F.desc(tie)]
    placed = materialize(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), "ordered")
    return ordinal(placed, [], order, "__range", name).drop("__range")


ERROR_LOG_COLUMNS = ["etl_session_id", "file_name", "error_type", "severity", "row_number",
                     "field_name", "source_data", "message", "resolved"]
STATUSES = ("pending", "running", "completed", "failed", "retrying")
MAX_ERROR_CHARS = 2000
MAX_CONTEXT_CHARS = 100


def plan_files_distinct(plan_files: DataFrame) -> DataFrame:
    """One manifest row per plan id (repeated submissions are exact copies)."""
    return plan_files.dropDuplicates(["plan_id"])


def error_log(issues: DataFrame, parse_failures: DataFrame, plan_files: DataFrame) -> DataFrame:
    """Error-log rows for plan issues and parse failures, tagged with run and file.

    ``issues`` has plan issue columns; ``parse_failures`` has plan_id and message.
    """
    files = plan_files_distinct(plan_files).select(
        "plan_id", F.col("task_id").alias("etl_session_id"), T.base_name(F.col("path")).alias("file_name"))
    validation = issues.select(
        "plan_id", F.lit("validation").alias("error_type"), "severity", "row_number",
        F.col("column").alias("field_name"), F.col("issue_type").alias("source_data"), "message")
    parse = parse_failures.select(
        "plan_id", F.lit("parse").alias("error_type"), F.lit("error").alias("severity"),
        F.lit(None).cast("int").alias("row_number"), F.lit(None).cast("string").alias("field_name"),
        F.lit(None).cast("string").alias("source_data"), "message")
    return (validation.unionByName(parse).join(files, "plan_id")
            .select(*ERROR_LOG_COLUMNS[:-1], F.lit(False).alias("resolved"), "plan_id"))


def with_log_ids(rows: DataFrame, base: int, run_time) -> DataFrame:
    """Give new error-log rows ids above ``base`` and the run's timestamp."""
    numbered = assign_ids(rows, ["etl_session_id", "plan_id", "error_type", "row_number",
                                 "field_name", "source_data", "message"], base)
    return numbered.select(
        "id", F.lit(run_time).cast("timestamp_ntz").alias("timestamp"), "error_type", "severity",
        "row_number", "field_name", "message", "source_data", "etl_session_id", "file_name",
        F.lit(None).cast("string").alias("stack_trace"), "resolved")


def log_unreadable(failures: DataFrame, plan_files: DataFrame, base: int, run_time, path: str) -> None:
    """Append one parse error per unreadable file (plan_id, message) to the error log, as new files under ``path``."""
    no_issues = failures.sparkSession.createDataFrame(
        [], 'plan_id BIGINT, row_number INT, column STRING, severity STRING, issue_type STRING, message STRING')
    with_log_ids(error_log(no_issues, failures, plan_files), base, run_time).write.mode("append").parquet(path)


def max_id_of(etl_errors: DataFrame | None) -> int:
    return 0 if etl_errors is None else max_id(etl_errors)


_READ_COLUMNS = ["id", "timestamp", "error_type", "severity", "row_number", "field_name", "message",
                 "source_data"]


def session_errors(etl_errors: DataFrame, session_id: str, severity: str | None = None) -> DataFrame:
    """One run's errors, newest first (ties by id), numbered from 1."""
    df = etl_errors.filter(F.col("etl_session_id") == session_id)
    if severity is not None:
        df = df.filter(F.col("severity") == severity)
    return _newest_first(df, "timestamp", "id").select(
        F.col("position").cast("int"), *_READ_COLUMNS, "file_name")


def first_session(etl_errors: DataFrame) -> str | None:
    """The session of the row with the smallest id among rows that have one (a scalar)."""
    row = (etl_errors.filter(F.col("etl_session_id").isNotNull())
           .agg(F.min(F.struct("id", "etl_session_id")).alias("m")).first())
    return None if row is None or row["m"] is None else row["m"]["etl_session_id"]


def recent_errors(etl_errors: DataFrame, limit: int = 50, severity: str | None = "error") -> DataFrame:
    """The newest ``limit`` rows, optionally of one severity: a top-k, numbered from 1."""
    df = etl_errors
    if severity is not None:
        df = df.filter(F.col("severity") == severity)
    top = df.orderBy(F.desc("timestamp"), F.desc("id")).limit(limit)
    w = Window.orderBy(F.desc("timestamp"), F.desc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), *_READ_COLUMNS,
                      "etl_session_id", "file_name")


def error_reports(etl_errors: DataFrame) -> DataFrame:
    """One readable report per run session: counts per severity, then errors, warnings and notes by time.

    Errors without a session are reported per file and day, so no report grows
    with the whole log. Context is cut to 100 characters.
    """
    day = F.coalesce(F.date_format("timestamp", "yyyy-MM-dd"), F.lit("no date"))
    loose = F.concat_ws(" ", F.lit("no session,"), F.coalesce("file_name", F.lit("no file")), day)
    line = F.concat_ws(" ", F.lit("-"), F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss"), "error_type", "severity",
                       F.concat(F.lit("in row "), F.col("row_number").cast("string")), F.lit("|"), "message",
                       F.concat(F.lit("| "), F.nullif(F.substring("source_data", 1, MAX_CONTEXT_CHARS), F.lit(""))))
    rank = F.array_position(F.array(*map(F.lit, ("error", "warning", "info"))), F.col("severity"))
    entry = F.struct(rank.alias("rank"), "timestamp", "id", line.alias("line"))
    counts = {f"{s}_count": F.count_if(F.col("severity") == s) for s in ("error", "warning", "info")}
    grouped = etl_errors.groupBy(F.coalesce("etl_session_id", loose).alias("session_id")).agg(
        F.count(F.lit(1)).alias("total_count"), *[count.alias(name) for name, count in counts.items()],
        F.sort_array(F.collect_list(entry))["line"].alias("lines"))
    title = F.format_string("Run %s: %d errors, %d warnings, %d notes", "session_id", *counts)
    return grouped.select("session_id", "total_count", *counts, F.concat_ws("\n", title, "lines").alias("report"))


def distinct_events(job_events: DataFrame) -> DataFrame:
    """Drop re-delivered events: same content under a new event_id counts once, at its first id."""
    content = [c for c in job_events.columns if c != "event_id"]
    return job_events.groupBy(*content).agg(F.min("event_id").alias("event_id"))


def job_ledger(job_events: DataFrame) -> DataFrame:
    """Fold status events into one ledger row per task (events in event_id order)."""
    ev = distinct_events(job_events)
    counters = ["records_processed", "records_created", "records_updated", "records_skipped"]
    last = F.max(F.struct("event_id", "status", "event_at"))
    first = F.min(F.struct("event_id", "input_file", "discipline_id", "user_id", "event_at"))
    last_running = F.max(F.when(F.col("status") == "running", F.struct("event_id", "event_at")))
    last_completed = F.max(F.when(F.col("status") == "completed",
                                  F.struct("event_id", *counters, "result_summary")))
    last_error = F.max(F.when(F.col("status").isin("failed", "retrying"),
                              F.struct("event_id", "error_message")))
    agg = ev.groupBy("task_id").agg(last.alias("l"), first.alias("f"), last_running.alias("r"),
                                    last_completed.alias("c"), last_error.alias("e"))
    return agg.select(
        "task_id", T.base_name(F.col("f.input_file")).alias("input_file"),
        F.col("f.discipline_id").alias("discipline_id"), F.col("f.user_id").alias("user_id"),
        F.col("l.status").alias("status"), F.col("f.event_at").alias("created_at"),
        F.col("r.event_at").alias("started_at"),
        F.when(F.col("l.status").isin("completed", "failed"), F.col("l.event_at")).alias("completed_at"),
        *[F.col(f"c.{c}").alias(c) for c in counters],
        F.col("c.result_summary").alias("result_summary"),
        F.substring(F.col("e.error_message"), 1, MAX_ERROR_CHARS).alias("error_message"))


def duration_seconds(start: Column, end: Column) -> Column:
    """end - start in fractional seconds at microsecond precision; null if either is missing."""
    return (F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6))


def _statistics() -> Column:
    return F.struct(F.col("records_processed"), F.col("records_created"), F.col("records_updated"),
                    F.col("records_skipped"))


def job_status(ledger: DataFrame) -> DataFrame:
    status = F.col("status")
    return ledger.select(
        "task_id", "status",
        F.when(status == "completed", 100).when(status == "failed", 0).otherwise(50)
        .cast("int").alias("progress"),
        F.when(status == "completed", _statistics()).alias("statistics"),
        F.when(status == "failed", F.col("error_message")).alias("error"))


def list_jobs(ledger: DataFrame, status: str | None = None) -> DataFrame:
    """Runs newest first (created_at, then task_id, descending), numbered from 1."""
    if status is not None and status not in STATUSES:
        raise ValueError(f"unknown status {status!r}; expected one of {', '.join(STATUSES)}")
    df = ledger if status is None else ledger.filter(F.col("status") == status)
    return _newest_first(df, "created_at", "task_id").select(
        F.col("position").cast("bigint"), "task_id", "input_file", "discipline_id", "status",
        "created_at", "completed_at", "records_processed",
        duration_seconds(F.col("started_at"), F.col("completed_at")).alias("duration_seconds"))


def job_details(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        "task_id", "input_file", "status", "created_at", "started_at", "completed_at",
        _statistics().alias("statistics"), "result_summary", "error_message",
        duration_seconds(F.col("started_at"), F.col("completed_at")).alias("duration_seconds"))
