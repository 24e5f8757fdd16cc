"""Ready-to-run jobs: each takes a session and the folder of stored tables.

Every job reads whole tables (``<folder>/<table>.parquet``) and returns a
DataFrame; jobs that also write (acknowledging changes, loading plans,
refreshing summaries) write under a fresh folder below the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.ids import max_id
from .operators import (
    audit, cascades, catalog, changes, day_log, drift, duplicates, edits, history, load, merge, policies, records, rejections, summaries)
from .plans import hours, quality, sheet
from .sources import manifest, reports
from .session import materialize, new_run_dir, run_concurrently
from .tables import Tables, stream_path

LOGGER = logging.getLogger(__name__)

# Clock and retention of the change-log consumer jobs.
CONSUMER_NOW = dt.datetime(2025, 2, 15, 0, 0, 0)
RETENTION_DAYS = 30
# Changes from this moment on are undone, and moments at which past summaries are shown.
UNDO_SINCE = dt.datetime(2025, 1, 15)
MONTHS = [dt.datetime(2024 + month // 13, (month - 1) % 12 + 1, 1) for month in range(9, 15)]
TOPICS_PAGE, TOPICS_PER_PAGE = 2, 50


# ------------------------------------------------------------------ sheets

def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).plan_rows


def normalize_rows(spark, folder):
    return sheet.normalize_rows(_rows(spark, folder))


def classify_rows(spark, folder):
    return sheet.classify_rows(_rows(spark, folder))


def fill_hierarchy(spark, folder):
    return sheet.fill_hierarchy(_rows(spark, folder))


def plan_semester(spark, folder):
    return sheet.plan_semester(_rows(spark, folder))


def semester_numbers(spark, folder):
    return sheet.semester_numbers(_rows(spark, folder))


def activity_type_ids(spark, folder):
    return sheet.activity_type_ids(_rows(spark, folder))


def control_form_ids(spark, folder):
    return sheet.control_form_ids(_rows(spark, folder))


def extract_activities(spark, folder):
    return sheet.extract_activities(_rows(spark, folder))


def plan_outline(spark, folder):
    headings = sheet.sheet(_rows(spark, folder)).where("row_kind IN ('section', 'theme')")
    return hours.plan_outline(materialize(headings.select("plan_id", "row_number", "row_kind", "label", "section", "theme")))


# ------------------------------------------------------------------ quality

def invalid_numbers(spark, folder):
    return quality.invalid_numbers(_rows(spark, folder))


def negative_hours(spark, folder):
    return quality.negative_hours(_rows(spark, folder))


def empty_labels(spark, folder):
    return quality.empty_labels(_rows(spark, folder))


def hour_mismatches(spark, folder):
    return quality.hour_mismatches(_rows(spark, folder))


def plan_issues(spark, folder):
    return quality.plan_issues(_rows(spark, folder))


def plan_verdicts(spark, folder):
    return quality.plan_verdicts(_rows(spark, folder))


def validation_reports(spark, folder):
    return quality.validation_reports(_rows(spark, folder))


def checked_sheet(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The classified sheet of all plans, stored once for reuse, and their issues.

    Results are computed per plan, so callers aggregate the sheet first and
    leave out plans with blocking issues (``quality.valid_rows``) from the few
    rows that remain.
    """
    return tuple(run_concurrently([lambda: materialize(sheet.sheet(rows), "sheet"),
                                   lambda: materialize(quality.issues(rows), "issues")]))


# ------------------------------------------------------------------ hours

def theme_hours(spark, folder):
    whole, found = checked_sheet(_rows(spark, folder))
    return quality.valid_rows(hours.theme_hours(whole), found)


def plan_totals(spark, folder):
    whole, found = checked_sheet(_rows(spark, folder))
    return quality.valid_rows(hours.plan_totals(whole), found)


def section_subtotals(spark, folder):
    return _of_reportable(hours.section_subtotals, _rows(spark, folder))


def structure_report(spark, folder):
    return _of_reportable(hours.structure_report, _rows(spark, folder))


def _of_reportable(measure, rows: DataFrame) -> DataFrame:
    whole, found = checked_sheet(rows)
    return quality.valid_rows(measure(whole), found).join(hours.one_word_section_plans(whole), "plan_id", "left_anti")


# ------------------------------------------------------------------ summaries

def section_summary(spark, folder):
    t = Tables(spark, folder)
    return summaries.section_summary(t.sections, t.semesters, t.disciplines, t.themes, t.activities)


def theme_summary(spark, folder):
    t = Tables(spark, folder)
    return summaries.theme_summary(t.themes, t.sections, t.semesters, t.activities)


def activity_type_summary(spark, folder):
    t = Tables(spark, folder)
    return summaries.activity_type_summary(t.activities, t.themes)


def semester_summary(spark, folder):
    t = Tables(spark, folder)
    return summaries.semester_summary(t.semesters, t.sections, t.themes, t.activities)


def control_form_summary(spark, folder):
    return summaries.control_form_summary(Tables(spark, folder).activities)


def grand_total(spark, folder):
    t = Tables(spark, folder)
    return summaries.grand_total(t.semesters, t.sections, t.themes, t.activities)


# ------------------------------------------------------------------ listings

def list_topics(spark, folder, section_id=None, discipline_id=None):
    t = Tables(spark, folder)
    return catalog.list_topics(t.themes, t.sections, section_id, discipline_id)


def paginate_topics(spark, folder, page=TOPICS_PAGE, per_page=TOPICS_PER_PAGE):
    t = Tables(spark, folder)
    return catalog.paginate_topics(t.themes, t.sections, page, per_page)


def topic_details(spark, folder):
    t = Tables(spark, folder)
    return catalog.topic_details(t.themes, t.sections, t.activities)


def list_activities(spark, folder, theme_id=None, type_id=None, discipline_id=None):
    t = Tables(spark, folder)
    return catalog.list_activities(t.activities, t.themes, t.sections, theme_id, type_id, discipline_id)


def activity_details(spark, folder):
    t = Tables(spark, folder)
    return catalog.activity_details(t.activities, t.themes, t.sections, t.disciplines)


def list_disciplines(spark, folder, discipline_id=None):
    return catalog.list_disciplines(Tables(spark, folder).disciplines, discipline_id)


# ------------------------------------------------------------------ record rules

def text_rule_violations(spark, folder):
    t = Tables(spark, folder)
    return records.text_rule_violations(t.lecturers, t.students, t.disciplines)


def range_rule_violations(spark, folder):
    t = Tables(spark, folder)
    return records.range_rule_violations(t.disciplines, t.sections, t.themes, t.activities)


def check_lecturers(spark, folder):
    return records.check_lecturers(Tables(spark, folder).lecturers)


def check_disciplines(spark, folder):
    return records.check_disciplines(Tables(spark, folder).disciplines)


def check_sections(spark, folder):
    return records.check_sections(Tables(spark, folder).sections)


def check_themes(spark, folder):
    return records.check_themes(Tables(spark, folder).themes)


def check_activities(spark, folder):
    return records.check_activities(Tables(spark, folder).activities)


def check_semesters(spark, folder):
    return records.check_semesters(Tables(spark, folder).semesters)


def orphan_rows(spark, folder):
    t = Tables(spark, folder)
    return records.orphan_rows(t.disciplines, t.lecturers, t.sections, t.semesters, t.themes,
                               t.activities)


def constraint_violations(spark, folder):
    t = Tables(spark, folder)
    return records.constraint_violations(t.lecturers, t.students, t.disciplines, t.semesters,
                                         t.sections, t.themes, t.activities)


# ------------------------------------------------------------------ change log

def replay_change_log(spark, folder):
    return changes.replay(Tables(spark, folder).change_log, "themes")


def capture_changes(spark, folder):
    t = Tables(spark, folder)
    return changes.capture_changes(t.themes, changes.replay(t.change_log, "themes"), "themes")


def changed_fields(spark, folder):
    return changes.changed_fields(Tables(spark, folder).change_log)


def record_histories(spark, folder):
    return changes.record_histories(Tables(spark, folder).change_log)


def _stored(tables: Tables) -> dict[str, DataFrame]:
    return {name: tables[name] for name in load.STORED}


def undo_changes(spark, folder, since=UNDO_SINCE, run_time=None):
    """Undo all changes since a moment; the restored tables and the undo's own changes land in a new run folder."""
    t, out = Tables(spark, folder), new_run_dir(spark, "undo")
    history.undone_records(t.change_log, since).write.parquet(f"{out}/undone")
    undone, before, after = spark.read.parquet(f"{out}/undone"), _stored(t), {}
    for name, table in history.restored_tables(before, undone).items():
        table.write.parquet(f"{out}/tables/{name}")
        after[name] = spark.read.parquet(f"{out}/tables/{name}")
    load.change_rows(before, after, max_id(t.change_log), run_time or CONSUMER_NOW).write.parquet(f"{out}/change_log")
    return undone


def summary_history(spark, folder, moments=MONTHS):
    """Every section's summary at the start of each month."""
    t = Tables(spark, folder)
    return history.summary_history(t.change_log, _stored(t), t.disciplines, moments)


def unlogged_writes(spark, folder, run_time=None):
    """Find gaps in the change log; rows that complete it up to the stored tables land in a new run folder."""
    t, out = Tables(spark, folder), new_run_dir(spark, "unlogged")
    history.unlogged_writes(t.change_log, _stored(t)).write.parquet(f"{out}/gaps")
    gaps = spark.read.parquet(f"{out}/gaps")
    missing = load.log_rows(gaps.where("before_id IS NULL"), max_id(t.change_log), run_time or CONSUMER_NOW)
    missing.write.parquet(f"{out}/change_log")
    return gaps.drop("old_data", "new_data")


def recent_changes(spark, folder, limit=50, table_name=None, operation=None):
    return changes.recent_changes(Tables(spark, folder).change_log, limit, table_name, operation)


def unprocessed_counts(spark, folder):
    return changes.unprocessed_counts(Tables(spark, folder).change_log)


def acknowledge(spark: SparkSession, change_log: DataFrame, ids: DataFrame, now: dt.datetime,
                out_dir: str) -> int:
    """Mark listed unprocessed rows processed, write the log to ``out_dir``; return the count marked."""
    changes.mark_processed(change_log, ids, now).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).filter("newly_marked").count()


def mark_processed(spark, folder, now=CONSUMER_NOW):
    log = Tables(spark, folder).change_log
    out = new_run_dir(spark, "marked-log")
    acknowledge(spark, log, log.filter(F.col("table_name") == "activities").select("id"), now, out)
    return spark.read.parquet(out).select("id", "processed", "processed_at")


def expire_changes(spark, folder, now=CONSUMER_NOW, days=RETENTION_DAYS):
    """Store the log by day in a new run folder and expire old rows there; returns the rows that are kept.

    The number of removed rows is logged; ``DayLog.expire`` returns it to callers that keep such a log.
    """
    log = day_log.DayLog.create(Tables(spark, folder).change_log, new_run_dir(spark, "expired-log"))
    LOGGER.info("%d expired changes removed", log.expire(now, days))
    return log.read().select("id", "changed_at", "processed_at")


def consume_changes(spark, folder, now=CONSUMER_NOW, days=RETENTION_DAYS):
    """Acknowledge and expire; the result goes to a new location, the source log is untouched."""
    out = new_run_dir(spark, "consumed-log")
    changes.consume_changes(Tables(spark, folder).change_log, now, days).write.parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------------ error log and ledger

def session_errors(spark, folder):
    errs = Tables(spark, folder).etl_errors
    return audit.session_errors(errs, audit.first_session(errs))


def recent_errors(spark, folder, limit=50, severity="error"):
    return audit.recent_errors(Tables(spark, folder).etl_errors, limit, severity)


def error_reports(spark, folder):
    return audit.error_reports(Tables(spark, folder).etl_errors)


def job_ledger(spark, folder):
    return audit.job_ledger(Tables(spark, folder).job_events)


def job_status(spark, folder):
    return audit.job_status(audit.job_ledger(Tables(spark, folder).job_events))


def list_jobs(spark, folder, status=None):
    return audit.list_jobs(audit.job_ledger(Tables(spark, folder).job_events), status)


def job_details(spark, folder):
    return audit.job_details(audit.job_ledger(Tables(spark, folder).job_events))


# ------------------------------------------------------------------ merges

def _loadable(spark, folder):
    """Sheet of all plans, and the manifest of those without blocking issues."""
    t = Tables(spark, folder)
    whole, found = checked_sheet(t.plan_rows)
    return whole, quality.valid_rows(merge.manifest(t.plan_files), found)


def _merged(spark, folder) -> merge.Merge:
    t = Tables(spark, folder)
    sh, plans = _loadable(spark, folder)
    return merge.merge_plans(sh, plans, t.semesters, t.sections, t.themes, t.activities)


def upsert_semesters(spark, folder):
    t = Tables(spark, folder)
    return merge.upsert_semesters(t.semesters, merge.build_batch(*_loadable(spark, folder)).semesters)


def upsert_sections(spark, folder):
    return _merged(spark, folder).sections


def upsert_themes(spark, folder):
    return _merged(spark, folder).themes


def upsert_activities(spark, folder):
    return _merged(spark, folder).activities


def load_statistics(spark, folder):
    return merge.load_statistics(_merged(spark, folder).statistics)


def latest_activities(spark, folder):
    named = merge.build_batch(*_loadable(spark, folder)).activities.withColumnsRenamed(
        {"s_name": "section", "t_name": "theme", "a_name": "name"})
    key = ["discipline_id", "semester", "section", "theme", "name"]
    best = F.max(F.struct("load_seq", "row_number", "plan_id", "type_id", "hours", "control_form_id"))
    return (named.groupBy(*key).agg(best.alias("w"), F.sum("n_acts").alias("n_rows"))
            .select(*key, "w.plan_id", "w.row_number", "w.type_id", "w.hours", "w.control_form_id",
                    "n_rows"))


def plan_drift(spark, folder):
    """Differences between stored activities and the newest plan of their section."""
    t = Tables(spark, folder)
    loadable = load.prepare(t.plan_files.dropDuplicates(["plan_id"]), t.plan_rows, t.disciplines).batch
    return drift.plan_drift(loadable, *_stored(t).values())


def store_rejections(spark, folder, run_time=None):
    """Records of valid plans that the store would refuse, logged in a new run folder."""
    t, out = Tables(spark, folder), new_run_dir(spark, "rejections")
    writes = rejections.planned_writes(*_loadable(spark, folder), t.disciplines)
    rejections.store_rejections(writes, t.plan_files).write.parquet(f"{out}/found")
    found = spark.read.parquet(f"{out}/found")
    log = audit.with_log_ids(found.withColumn("row_number", F.lit(None).cast("int")), max_id(t.etl_errors), run_time or CONSUMER_NOW)
    log.write.parquet(f"{out}/etl_errors")
    return found


# ------------------------------------------------------------------ loading

def admit_files(spark, folder):
    t = Tables(spark, folder)
    return manifest.admit_files(t.plan_files, t.disciplines)


def _write_error_log(spark, folder, out, run_time) -> DataFrame:
    """Log all issues and unreadable plans under ``out``; returns the issues."""
    t = Tables(spark, folder)
    files = t.plan_files.dropDuplicates(["plan_id"])
    whole, found = checked_sheet(t.plan_rows)
    failures = load.parse_failures(whole, quality.valid_rows(files.select("plan_id"), found), t.plan_rows)
    log = load.error_log_rows(files, found, failures)
    audit.with_log_ids(log, audit.max_id_of(t.etl_errors), run_time or CONSUMER_NOW).write.parquet(out)
    return found


def error_log(spark, folder, run_time=None):
    """Log rows for every plan issue and unreadable plan, appended under a new run folder."""
    out = new_run_dir(spark, "error-log")
    _write_error_log(spark, folder, out, run_time)
    return (spark.read.parquet(out)
            .select("etl_session_id", "file_name", "error_type", "severity", "row_number", "field_name",
                    "source_data", "message", "resolved"))


def gate_plans(spark, folder, run_time=None):
    """Log all issues, quarantine plans with errors, pass clean plans' rows on."""
    out = new_run_dir(spark, "gate")
    found = _write_error_log(spark, folder, f"{out}/etl_errors", run_time)
    clean, quarantined = load.gate(_rows(spark, folder), found)
    quarantined.write.parquet(f"{out}/quarantine")
    clean.write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def load_plans(spark, folder, run_time=None):
    """The whole batch load; outputs land in a new run folder, results are returned."""
    out = new_run_dir(spark, "load")
    return load.load_plans(spark, load.read_inputs(spark, folder), out, run_time or CONSUMER_NOW)


def load_plans_twice(spark, folder, run_time=None):
    """Load all plans two times in a row; the second load should change nothing."""
    inputs = load.read_inputs(spark, folder)
    return load.load_twice(spark, inputs, new_run_dir(spark, "load-twice"), run_time or CONSUMER_NOW)


def recover_runs(spark, folder, run_time=None):
    """Load the plans again whose runs failed or never ended; outputs and the renewed ledger land in a new run folder."""
    ledger = audit.job_ledger(Tables(spark, folder).job_events)
    return load.recover_runs(spark, load.read_inputs(spark, folder), ledger, new_run_dir(spark, "recovery"), run_time or CONSUMER_NOW)


def refresh_summaries(spark, folder):
    t = Tables(spark, folder)
    stored = {name: t[name] for name in (*load.STORED, "disciplines")}
    return load.refresh_summaries(spark, stored, new_run_dir(spark, "summaries"))


def export_reports(spark, folder):
    """One formatted structure workbook per accepted plan."""
    out = new_run_dir(spark, "reports")
    report = materialize(structure_report(spark, folder), "report-rows")
    reports.export_reports(report, f"{out}/workbooks").write.parquet(f"{out}/index")
    return spark.read.parquet(f"{out}/index")


# ------------------------------------------------------------------ edits and policies

def cascade_delete(spark, folder):
    """Delete disciplines with a missing or out-of-range course and all rows below them."""
    t = Tables(spark, folder)
    deleted, remaining = edits.cascade_delete(t.disciplines, t.sections, t.themes, t.activities)
    out = new_run_dir(spark, "cascade")
    for name, df in remaining.items():
        df.write.parquet(f"{out}/{name}")
    deleted.write.parquet(f"{out}/deleted")
    return spark.read.parquet(f"{out}/deleted")


def purge_violations(spark, folder, run_time=None):
    """Delete all rows that break the store's rules; the remaining tables and the logged deletes land in a new run folder."""
    t, out = Tables(spark, folder), new_run_dir(spark, "purge")

    def store(table, name):
        table.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    tables = {name: t[name] for name in cascades.TABLES} | {"job_ledger": audit.job_ledger(t.job_events)}
    requested = store(cascades.violating_rows(tables), "requests")
    outcomes, remaining = cascades.delete_rows(tables, requested, store)
    after = {name: store(table, f"tables/{name}") for name, table in remaining.items()}
    store(load.change_rows(tables, after, max_id(t.change_log), run_time or CONSUMER_NOW), "change_log")
    return outcomes


def merge_duplicates(spark, folder, run_time=None):
    """Merge records stored twice; the merged tables and the changes to log land in a new run folder."""
    t, out = Tables(spark, folder), new_run_dir(spark, "duplicates")

    def store(table, name):
        table.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    before = {name: getattr(t, name) for name in load.STORED}
    dropped, merged = duplicates.merge_duplicates(before, store)
    after = {name: store(table, name) for name, table in merged.items()}
    store(load.change_rows(before, after, max_id(t.change_log), run_time or CONSUMER_NOW), "change_log")
    return store(dropped, "dropped")


# New ids of the lookups when they are renumbered: types 1..4 -> 11..14, forms 1..3 -> 21..23.
REKEY_TYPES = {1: 11, 2: 12, 3: 13, 4: 14}
REKEY_FORMS = {1: 21, 2: 22, 3: 23}


def cascade_rekey(spark, folder):
    acts = edits.cascade_rekey(Tables(spark, folder).activities, REKEY_TYPES, REKEY_FORMS)
    return acts.select("id", "type_id", "control_form_id")


def import_roster(spark, folder):
    t = Tables(spark, folder)
    return edits.import_roster(t.students, t.lecturers)


def stream_summaries(spark, folder):
    """Stream the change log over the stored tables; return the final theme summary."""
    from .streaming import summaries as summary_stream
    t, progress = Tables(spark, folder), new_run_dir(spark, "summary-stream")
    log = summary_stream.change_stream(spark, stream_path(folder, "change_log"))
    stored = {name: t[name] for name in load.STORED}
    summary_stream.start(log, stored, t.disciplines, progress).awaitTermination()
    return summary_stream.summary(spark, progress, "theme_summary").select(*summary_stream.THEME_COLUMNS)


def watch_runs(spark, folder, now=CONSUMER_NOW):
    """Stream the status events of load runs; return every silence of an unfinished run."""
    from .streaming import runs
    progress = new_run_dir(spark, "run-watch")
    runs.start(runs.event_stream(spark, stream_path(folder, "job_events")), progress).awaitTermination()
    return runs.silent_runs(spark, progress, now)
