"""Keeping the summaries current by consuming the change log as a stream.

Changes apply in the order of their ids: per record the one with the largest id
wins, and one that arrives after a later change to the same record is skipped.
INSERT and UPDATE set the row to ``new_data``, DELETE removes it.

Summaries are kept by differences. Every changed activity is taken out of the
cell (theme, type and control form) that it was in and added to the one it is
in now, so activities are never counted again. Rows of themes and sections are then
rewritten only where a change reaches them. The few rows per type, semester and
control form change by the difference that the touched sections make: all
their counts, distinct ones included, add up over sections.

All of it is kept in a progress folder that the caller names (see
``progress.Progress``), so a new run goes on where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import changes, load, summaries
from ..session import Scratch, run_concurrently
from ..tables import SCHEMAS
from .progress import Progress

THEME_COLUMNS = ["theme_id", "theme_name", "stored_total_hours", "section_id", "activity_count",
                 "calculated_total_hours"]
#: Key of each summary, and its columns that add up over sections; the others have a row per theme or section.
KEYS = {"section_summary": "section_id", "theme_summary": "theme_id", "activity_type_summary": "activity_type_id",
        "semester_summary": "semester_id", "control_form_summary": "control_form_id"}
SUMS = {"activity_type_summary": ["activity_count", "total_hours", "themes_with_type", "sections_with_type"],
        "semester_summary": ["section_count", *summaries.COUNTS],
        "control_form_summary": ["activity_count", "total_hours", "themes_with_form"]}


def new_changes(log: DataFrame, applied: DataFrame | None) -> DataFrame:
    """The last change to each record in ``log``, unless a later one is among those ``applied`` (table_name, record_id, id)."""
    record = ["table_name", "record_id"]
    last = log.groupBy(*record).agg(F.max(F.struct("id", "operation", "new_data")).alias("last")).select(*record, "last.*")
    if applied is None:
        return last
    known = applied.groupBy(*record).agg(F.max("id").alias("known_id"))
    return last.join(known, record, "left").where("known_id IS NULL OR id > known_id").drop("known_id")


def cell_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cells of the activities in ``after``, less those of the same activities in ``before``."""
    added, removed = summaries.activity_cells(after), summaries.activity_cells(before)
    return added.unionByName(removed.withColumns({c: -F.col(c) for c in ("n_activities", "hours")}))


class SummaryStream:
    """Handler of the micro-batches of the change log (see the module docstring)."""

    def __init__(self, stored: dict[str, DataFrame], disciplines: DataFrame, progress: Progress):
        self.stored, self.disciplines, self.progress = stored, disciplines, progress

    def __call__(self, log: DataFrame, batch: int) -> None:
        progress = self.progress
        scratch = Scratch(progress.spark, "changes")
        log = scratch.store(new_changes(log, progress.read("applied", batch)), "changes")
        progress.write(log.select("table_name", "record_id", "id"), "applied", batch)
        for name in load.STORED:
            rows, gone = changes.changed_rows(log, name)
            progress.write_rows(rows, f"tables/{name}", batch, gone)
        if progress.end() == 0:
            progress.write(summaries.activity_cells(self.stored["activities"]), "cells/start", 0)
        before, after = (self._tables(upto) for upto in (batch, batch + 1))
        ids = {name: log.where(F.col("table_name") == name).select(F.col("record_id").alias("id")) for name in load.STORED}
        moved = [scratch.store(tables["activities"].join(ids["activities"], "id", "left_semi"), "moved") for tables in (before, after)]
        progress.write(cell_differences(*moved), "cells/changes", batch)

        sections, themes = self._reached(before, after, ids, moved[0].union(moved[1]), scratch)
        near = [{**tables, "sections": scratch.store(tables["sections"].join(sections, "id", "left_semi"), "sections"),
                 "themes": scratch.store(tables["themes"].join(themes, "id", "left_semi"), "themes"),
                 "activities": scratch.store(self._cells(upto, themes), "cells")}
                for tables, upto in ((before, batch), (after, batch + 1))]
        whole = {**after, "activities": self._cells(batch + 1)}
        status = run_concurrently([lambda name=name: self._refresh(name, near, whole, batch) for name in KEYS], max_workers=5)
        progress.write(progress.spark.createDataFrame(status, "view_name STRING, refreshed BOOLEAN, error STRING"), "status", batch)
        scratch.clear()
        progress.finish(batch)

    def _tables(self, before: int) -> dict[str, DataFrame]:
        tables = {name: self.progress.table(self.stored[name], name, before) for name in load.STORED}
        return {**tables, "disciplines": self.disciplines}

    def _cells(self, before: int, themes: DataFrame | None = None) -> DataFrame:
        """Cells as the batches before ``before`` left them, of all themes or of those given."""
        cells = self.progress.read("cells/start", 1).drop("batch")
        if (more := self.progress.read("cells/changes", before)) is not None:
            cells = cells.unionByName(more.drop("batch"))
        if themes is not None:
            cells = cells.join(themes.withColumnRenamed("id", "theme_id"), "theme_id", "left_semi")
        return (cells.groupBy("theme_id", "type_id", "control_form_id")
                .agg(F.sum("n_activities").alias("n_activities"), F.sum("hours").alias("hours")).where("n_activities > 0"))

    @staticmethod
    def _reached(before, after, ids, activities, scratch) -> tuple[DataFrame, DataFrame]:
        """Ids of the sections that the changes reach, before or after them, and of all themes there."""
        both = lambda name, *columns: before[name].select("id", *columns).union(after[name].select("id", *columns))
        changed = ids["themes"].union(activities.select("theme_id")).distinct()
        places = both("themes", "section_id")
        of_semesters = both("sections", "semester_id").join(ids["semesters"].toDF("semester_id"), "semester_id", "left_semi")
        sections = scratch.store(ids["sections"].union(places.join(changed, "id", "left_semi").select("section_id"))
                                 .union(of_semesters.select("id")).where("id IS NOT NULL").distinct(), "reached-sections")
        inside = places.join(sections.toDF("section_id"), "section_id", "left_semi").select("id")
        return sections, scratch.store(changed.union(inside).distinct(), "reached-themes")

    def _refresh(self, name: str, near: list[dict], whole: dict, batch: int) -> tuple[str, bool, str | None]:
        """Write the rows of a summary that change; all of them if it is new or could not be refreshed before."""
        progress, key, summarize = self.progress, KEYS[name], summaries.STORED_SUMMARIES[name]
        try:
            current = progress.latest(f"summaries/{name}", batch, key)
            failed = (F.col("batch") == batch - 1) & (F.col("view_name") == name) & ~F.col("refreshed")
            if current is None or not progress.read("status", batch).where(failed).isEmpty():
                rows, old = summarize(whole), current
            else:
                old, rows = (summarize(tables) for tables in near)
                if name in SUMS:
                    rows, old = self._add_difference(name, current, old, rows), current
            gone = None if old is None else old.select(key).join(rows.select(key), key, "left_anti")
            progress.write_rows(rows, f"summaries/{name}", batch, gone)
            return name, True, None
        except Exception as problem:
            return name, False, (str(problem) or repr(problem)).splitlines()[0]

    @staticmethod
    def _add_difference(name: str, current: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
        """``new`` rows with the sums of ``current``, less ``old``, plus ``new``."""
        key, sums = KEYS[name], SUMS[name]
        signed = [table.select(key, *[(sign * F.col(c)).alias(c) for c in sums])
                  for table, sign in ((current, 1), (old, -1), (new, 1))]
        totals = signed[0].union(signed[1]).union(signed[2]).groupBy(key).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])
        rows = new.drop(*sums).join(totals, key)
        if name == "activity_type_summary":
            rows = rows.withColumn("avg_hours_per_activity", summaries.average_hours())
        return rows.select(new.columns)


def change_stream(spark: SparkSession, folder: str, glob: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["change_log"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(log: DataFrame, stored: dict[str, DataFrame], disciplines: DataFrame, progress_folder: str,
          available_now: bool = True) -> StreamingQuery:
    """Apply a stream of changes to the ``stored`` tables and keep their summaries current.

    A new run over the same ``progress_folder`` goes on where the last one stopped; ``stored``
    must be the tables that the first run was given. A summary that cannot be refreshed is
    reported (``status``), does not stop the stream, and is computed anew with the next batch.
    """
    progress = Progress(disciplines.sparkSession, progress_folder)
    writer = (log.writeStream.foreachBatch(SummaryStream(stored, disciplines, progress))
              .option("checkpointLocation", f"{progress.folder}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def summary(spark: SparkSession, progress_folder: str, name: str) -> DataFrame:
    """One of the five summaries after all finished batches."""
    progress = Progress(spark, progress_folder)
    return progress.latest(f"summaries/{name}", progress.end(), KEYS[name])


def status(spark: SparkSession, progress_folder: str) -> DataFrame:
    """Which summaries each batch refreshed, with the error of those that failed."""
    progress = Progress(spark, progress_folder)
    return progress.read("status", progress.end())
