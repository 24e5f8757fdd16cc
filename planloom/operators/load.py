"""The batch load of submitted plans, and its building blocks.

``load_plans`` runs the whole load for every submitted plan at once:
validate and log issues, gate failed plans, extract and report, merge into
the stored hierarchy, log net row changes, refresh the summaries and fold
the run into the job ledger. Every output goes to a fresh run folder; a
``_COMMITTED`` marker listing them is written last, so readers never see a
half-finished load, and the input tables are never modified.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.ids import assign_ids, max_id
from ..plans import hours, quality, sheet
from ..session import materialize, run_concurrently
from ..sources.manifest import admit_files
from . import audit, changes, merge, summaries

STORED = ("semesters", "sections", "themes", "activities")
RESULT_COLUMNS = ["plan_id", "task_id", "status", "error_count", "warning_count", "records_processed",
                  "records_created", "records_updated", "records_skipped"]
ONE_WORD_SECTION = "Section label has no number (a second word) to label its subtotal"
NO_ROWS = "Plan sheet has no rows"


@dataclass
class Inputs:
    """The stored tables a load reads."""
    plan_files: DataFrame
    plan_rows: DataFrame
    disciplines: DataFrame
    semesters: DataFrame
    sections: DataFrame
    themes: DataFrame
    activities: DataFrame
    change_log: DataFrame | None = None
    etl_errors: DataFrame | None = None


def parse_failures(sheet_df: DataFrame, plan_ids: DataFrame, rows: DataFrame) -> DataFrame:
    """(plan_id, message) for those of ``plan_ids`` that cannot be reported: one-word sections or no rows."""
    one_word = hours.one_word_section_plans(sheet_df).join(plan_ids, "plan_id", "left_semi").withColumn("message", F.lit(ONE_WORD_SECTION))
    empty = (plan_ids.join(rows.select("plan_id").distinct(), "plan_id", "left_anti")
             .withColumn("message", F.lit(NO_ROWS)))
    return one_word.unionByName(empty)


def error_log_rows(files: DataFrame, found: DataFrame, failures_of_valid: DataFrame) -> DataFrame:
    return audit.error_log(found.select(*quality.ISSUE_COLUMNS), failures_of_valid, files)


def gate(rows: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows): whole plans split by whether they have an error."""
    distinct = sheet.distinct_rows(rows)
    bad = quality.error_plan_ids(found)
    return (distinct.join(bad, "plan_id", "left_anti"), distinct.join(bad, "plan_id", "left_semi"))


def refresh_summaries(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Recompute and write the five summaries; one status row per summary.

    Activities are read once, for all of them. A summary that fails, even
    because a table or column is missing, is reported with its message and does not stop the others.
    """
    try:
        tables = {**tables, "activities": materialize(summaries.activity_cells(tables["activities"]), "activity-cells")}
    except Exception:
        pass  # each summary that needs activities meets the failure again and reports it

    def refresh(item):
        pos, name = item
        try:
            summaries.STORED_SUMMARIES[name](tables).write.mode("overwrite").parquet(f"{out_dir}/{name}")
            return (pos, name, True, None)
        except Exception as exc:
            return (pos, name, False, str(exc).splitlines()[0] if str(exc) else repr(exc))

    status = run_concurrently([lambda item=item: refresh(item)
                               for item in enumerate(summaries.STORED_SUMMARIES, start=1)], max_workers=5)
    return spark.createDataFrame(status, "position INT, view_name STRING, refreshed BOOLEAN, error STRING")


def change_rows(before: dict[str, DataFrame], after: dict[str, DataFrame], base_id: int,
                run_time: dt.datetime) -> DataFrame:
    """Net changes of the four logged tables as new change-log rows with ids above ``base_id``.

    Rows with ids above all earlier ones are new, so they need not meet the table as it was before.
    """
    parts = None
    for name in STORED:
        is_new = F.coalesce(F.col("id") > max_id(before[name]), F.lit(False))
        diff = (changes.capture_changes(before[name], after[name].where(~is_new), name)
                .unionByName(changes.capture_changes(before[name].where("false"), after[name].where(is_new), name)))
        parts = diff if parts is None else parts.unionByName(diff)
    return log_rows(parts, base_id, run_time)


def log_rows(found: DataFrame, base_id: int, run_time: dt.datetime) -> DataFrame:
    """Changes (table_name, operation, record_id, images, changed_fields) as change-log rows with ids above ``base_id``."""
    numbered = assign_ids(found, ["table_name", "record_id"], base_id)
    return numbered.select(
        "id", F.lit(run_time).cast("timestamp_ntz").alias("changed_at"), "table_name", "operation",
        "record_id", "old_data", "new_data", "changed_fields", F.lit(None).cast("string").alias("changed_by"),
        F.lit(False).alias("processed"), F.lit(None).cast("timestamp_ntz").alias("processed_at"))


def ledger_rows(results: DataFrame, files: DataFrame, run_time: dt.datetime) -> DataFrame:
    """One job-ledger row per task of the load."""
    counters = ["records_processed", "records_created", "records_updated", "records_skipped"]
    summary = F.when(F.col("status") == "completed", F.to_json(F.struct(
        F.col("activities_created"), F.col("sections_created"), F.col("themes_created"),
        F.col("records_updated").alias("updated"))))
    error = F.when(F.col("status") == "failed", F.col("failure"))
    now = F.lit(run_time).cast("timestamp_ntz")
    return (results.join(files.select("plan_id", "path", "user_id", "submitted_at",
                                      F.col("discipline_id").alias("__d")), "plan_id")
            .select("task_id", T.base_name(F.col("path")).alias("input_file"),
                    F.coalesce("__d", F.lit(1)).cast("bigint").alias("discipline_id"), "user_id", "status",
                    F.col("submitted_at").alias("created_at"), now.alias("started_at"),
                    now.alias("completed_at"), *[F.col(c).cast("int").alias(c) for c in counters],
                    summary.alias("result_summary"),
                    F.substring(error, 1, audit.MAX_ERROR_CHARS).alias("error_message")))


@dataclass
class Prepared:
    """One set of plans, validated and gated, ready to merge.

    status:   plan_id, error_count, warning_count, failure (null when the plan loads)
    found:    sheet issues of the plans
    failures: (plan_id, message) parse failures of otherwise valid plans
    sheet:    classified sheet rows of all plans
    themes:   hours of all themes of the sheet
    batch:    what the plans that load contribute to the stored hierarchy
    """
    status: DataFrame
    found: DataFrame
    failures: DataFrame
    sheet: DataFrame
    themes: DataFrame
    batch: merge.Batch

    def reports(self) -> DataFrame:
        """Structure report rows of the plans that load."""
        loaded = self.status.filter(F.col("failure").isNull()).select("plan_id")
        return hours.structure_report(self.sheet, themes=self.themes).join(loaded, "plan_id", "left_semi")


def prepare(files: DataFrame, plan_rows: DataFrame, disciplines: DataFrame) -> Prepared:
    """Validate, admit and gate the plans of ``files`` (one manifest row per plan).

    ``plan_rows`` may hold further plans. The sheet and its issues are computed
    for all rows, and only what remains after aggregation is restricted to ``files``
    and to valid plans: a join on plan_id before would bring all rows of a plan into one task.
    """
    plan_ids = files.select("plan_id")
    found, whole_sheet = run_concurrently([lambda: materialize(quality.issues(plan_rows), "issues"),
                                           lambda: materialize(sheet.sheet(plan_rows), "sheet")])
    verdicts = quality.verdicts_from(plan_ids, found)
    admission = admit_files(files, disciplines)
    failures = materialize(parse_failures(
        whole_sheet, plan_ids.join(quality.error_plan_ids(found), "plan_id", "left_anti"), plan_rows),
        "parse-failures")
    status = (verdicts.join(admission.select("plan_id", "admitted", "reason"), "plan_id", "left")
              .join(failures.select("plan_id", F.col("message").alias("__parse")), "plan_id", "left"))
    failure = (F.when(F.col("error_count") > 0, F.format_string("Sheet has %d blocking issues",
                                                                F.col("error_count")))
               .when(~F.coalesce(F.col("admitted"), F.lit(False)),
                     F.concat(F.lit("File not admitted: "), F.coalesce(F.col("reason"), F.lit("unknown"))))
               .when(F.col("__parse").isNotNull(), F.col("__parse")))
    status = materialize(status.select("plan_id", "error_count", "warning_count",
                                       failure.alias("failure")), "status")
    completed = status.filter(F.col("failure").isNull()).select("plan_id")
    plans = merge.manifest(files).join(completed, "plan_id", "left_semi")
    themes = materialize(hours.theme_hours_dec(whole_sheet), "theme-hours")
    return Prepared(status, found, failures, whole_sheet, themes, merge.build_batch(whole_sheet, plans, themes))


def results_of(status: DataFrame, files: DataFrame, stats: DataFrame) -> DataFrame:
    """Per-plan load results; failed plans have null counters."""
    joined = (status.join(files.select("plan_id", "task_id"), "plan_id")
              .join(stats, "plan_id", "left")
              .withColumn("status", F.when(F.col("failure").isNull(), "completed").otherwise("failed")))
    return joined.select(*RESULT_COLUMNS[:5],
                         *[F.when(F.col("status") == "completed", F.coalesce(F.col(c), F.lit(0)))
                           .cast("bigint").alias(c) for c in RESULT_COLUMNS[5:]],
                         "failure", "sections_created", "themes_created", "activities_created")


def load_plans(spark: SparkSession, inputs: Inputs, out_dir: str,
               run_time: dt.datetime | None = None, write_workbooks: bool = False) -> DataFrame:
    """Load every submitted plan; returns one result row per plan (read back from ``out_dir``).

    Plans apply in load_seq order, later plans winning shared keys. A plan
    fails when it has a validation error, its file is not admitted, it has no
    rows, or a section label has no second word; failed plans change nothing.
    Independent outputs are written concurrently.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    files = inputs.plan_files.dropDuplicates(["plan_id"])
    prep = prepare(files, inputs.plan_rows, inputs.disciplines)

    before = {"semesters": inputs.semesters, "sections": inputs.sections, "themes": inputs.themes,
              "activities": inputs.activities}
    result = merge.Merge(prep.batch, **before)
    base_change = max_id(inputs.change_log) if inputs.change_log is not None else 0
    base_error = max_id(inputs.etl_errors) if inputs.etl_errors is not None else 0

    def write_report():
        prep.reports().write.parquet(f"{out_dir}/reports/rows")
        if write_workbooks:
            from ..sources.reports import export_reports
            export_reports(spark.read.parquet(f"{out_dir}/reports/rows"),
                           f"{out_dir}/reports/workbooks").write.parquet(f"{out_dir}/reports/index")

    def write_error_log():
        log = error_log_rows(files, prep.found, prep.failures)
        audit.with_log_ids(log, base_error, run_time).write.parquet(f"{out_dir}/etl_errors")

    def write_results(statistics):
        stats = materialize(statistics, "statistics")
        results = materialize(results_of(prep.status, files, stats), "results-full")
        results.select(*RESULT_COLUMNS).write.parquet(f"{out_dir}/results")
        ledger_rows(results, files, run_time).write.parquet(f"{out_dir}/job_ledger")

    def write_merged():
        merged = {f"tables/{name}": getattr(result, name) for name in STORED} | {"plan_sections": result.plan_sections}
        statistics = result.statistics
        run_concurrently([lambda path=path, df=df: df.write.parquet(f"{out_dir}/{path}") for path, df in merged.items()]
                         + [lambda: write_results(statistics)])

    run_concurrently([write_report, write_error_log, write_merged])
    after = {n: spark.read.parquet(f"{out_dir}/tables/{n}") for n in STORED}

    def write_changes():
        change_rows(before, after, base_change, run_time).write.parquet(f"{out_dir}/change_log")

    def write_summaries():
        status = refresh_summaries(spark, {**after, "disciplines": inputs.disciplines}, f"{out_dir}/summaries")
        status.write.parquet(f"{out_dir}/summary_status")
        if failed := status.filter("NOT refreshed").collect():
            raise RuntimeError(f"summaries not written, nothing is published: {failed}")

    run_concurrently([write_changes, write_summaries])
    _commit(spark, out_dir, ["tables/" + n for n in STORED]
            + ["change_log", "summaries", "summary_status", "reports", "etl_errors", "results", "job_ledger", "plan_sections"])
    return spark.read.parquet(f"{out_dir}/results")


def _commit(spark: SparkSession, out_dir: str, outputs: list[str]) -> None:
    """Publish a finished run: write the marker listing its outputs, last."""
    marker = json.dumps({"outputs": outputs})
    (spark.createDataFrame([(marker,)], "value STRING").coalesce(1)
     .write.mode("overwrite").text(f"{out_dir}/_COMMITTED"))


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    from ..tables import Tables
    t = Tables(spark, folder)
    return Inputs(t.plan_files, t.plan_rows, t.disciplines, t.semesters, t.sections, t.themes,
                  t.activities, t.change_log, t.etl_errors)


def next_inputs(spark: SparkSession, previous: Inputs, run_dir: str) -> Inputs:
    """The inputs of a follow-up load: the stored tables as a finished run left them."""
    tables = {n: spark.read.parquet(f"{run_dir}/tables/{n}") for n in STORED}
    log = spark.read.parquet(f"{run_dir}/change_log")
    errors = spark.read.parquet(f"{run_dir}/etl_errors")
    return Inputs(previous.plan_files, previous.plan_rows, previous.disciplines, tables["semesters"],
                  tables["sections"], tables["themes"], tables["activities"],
                  log if previous.change_log is None else previous.change_log.unionByName(log),
                  errors if previous.etl_errors is None else previous.etl_errors.unionByName(errors))


def changes_by_plan(spark: SparkSession, run_dir: str) -> DataFrame:
    """(plan_id, change_rows): how many change-log rows a finished run wrote for each plan's records, if any."""
    themes, activities = (spark.read.parquet(f"{run_dir}/tables/{name}") for name in ("themes", "activities"))
    places = {"sections": themes.select("section_id", F.col("section_id").alias("record_id")).distinct(),
              "themes": themes.select("section_id", F.col("id").alias("record_id")),
              "activities": activities.join(themes.select(F.col("id").alias("theme_id"), "section_id"), "theme_id")
              .select("section_id", F.col("id").alias("record_id"))}
    log = spark.read.parquet(f"{run_dir}/change_log").select("table_name", "record_id")
    changed = None
    for name, place in places.items():
        found = log.where(F.col("table_name") == name).join(place, "record_id").select("section_id")
        changed = found if changed is None else changed.union(found)
    counts = changed.groupBy("section_id").agg(F.count("*").alias("n"))
    return (spark.read.parquet(f"{run_dir}/plan_sections").join(counts, "section_id")
            .groupBy("plan_id").agg(F.sum("n").alias("change_rows")))


def load_twice(spark: SparkSession, inputs: Inputs, out_dir: str, run_time: dt.datetime) -> DataFrame:
    """Load all plans, and then again over the tables that the first load wrote.

    Returns per plan its status, first_created (records that the first load created), the
    second load's counters, and change_rows, which the second load logged for the plan's records.
    """
    first = load_plans(spark, inputs, f"{out_dir}/first", run_time)
    second = load_plans(spark, next_inputs(spark, inputs, f"{out_dir}/first"), f"{out_dir}/second", run_time)
    return (second.select("plan_id", "status", "records_processed", "records_created", "records_updated")
            .join(first.select("plan_id", F.col("records_created").alias("first_created")), "plan_id")
            .join(changes_by_plan(spark, f"{out_dir}/second"), "plan_id", "left").fillna(0, ["change_rows"])
            .select("plan_id", "status", "first_created", "records_processed", "records_created", "records_updated", "change_rows"))


FILE_NOT_FOUND = "file not found"


def recover_runs(spark: SparkSession, inputs: Inputs, ledger: DataFrame, out_dir: str, run_time: dt.datetime) -> DataFrame:
    """Load again the plans whose run failed or never ended, as if only they had been submitted.

    ``ledger`` has one row per run (``audit.job_ledger``). A run that failed for
    want of its file is skipped. Returns one row per plan that was not completed before: its old_status, the
    outcome ('completed', 'failed' or 'skipped') and counters. The ledger with the new
    outcomes is written to ``<out_dir>/ledger``, the load's own outputs beside it.
    """
    runs = ledger.select("task_id", F.col("status").alias("old_status"), "error_message")
    missing = F.lower("error_message").contains(FILE_NOT_FOUND) & (F.col("old_status") == "failed")
    due = materialize(
        inputs.plan_files.dropDuplicates(["plan_id"]).join(runs, "task_id", "left")
        .where("old_status IS NULL OR old_status <> 'completed'")
        .withColumn("skipped", F.coalesce(missing, F.lit(False))), "due")
    files = due.where("NOT skipped").select(inputs.plan_files.columns)
    loaded = load_plans(spark, replace(inputs, plan_files=files), out_dir, run_time)
    renewed = spark.read.parquet(f"{out_dir}/job_ledger").select(ledger.columns)
    kept = ledger.join(renewed.select("task_id"), "task_id", "left_anti").select(ledger.columns)
    kept.unionByName(renewed).write.parquet(f"{out_dir}/ledger")
    return (due.select("plan_id", "task_id", "old_status", "skipped").join(loaded.drop("task_id"), "plan_id", "left")
            .select("plan_id", "task_id", "old_status", F.when(F.col("skipped"), "skipped").otherwise(F.col("status")).alias("outcome"),
                    "records_processed", "records_created", "records_updated"))
