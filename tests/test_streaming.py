import datetime as dt
import json

from pyspark.sql import functions as F

from planloom import jobs
from planloom.operators import load
from planloom.streaming import summaries as summary_stream
from planloom.tables import SCHEMAS, read_table, table_path

from .sheets import HEADER

T0 = dt.datetime(2025, 1, 1)
OTHER = HEADER + [("2 СЕМЕСТР", None, None, None, None, None), ("РОЗДІЛ 1. А", None, None, None, None, None),
                  ("Тема 1", None, None, None, None, None), ("Лекція 1", 3, 3, 0, 0, "опитування"),
                  ("Тема 9", None, None, None, None, None), ("Самостійна 2", 2, 0, 0, 2, None)]


def _files(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["plan_files"])


def _hierarchy(t):
    """Stored rows with their parents' names in place of ids (ids may differ between loads)."""
    sems = t["semesters"].select(F.col("id").alias("semester_id"), F.col("number"))
    secs = (t["sections"].join(sems, "semester_id", "left")
            .select(F.col("id").alias("section_id"), F.col("name").alias("section"), "discipline_id", "number"))
    thms = (t["themes"].join(secs, "section_id", "left")
            .select(F.col("id").alias("theme_id"), F.col("name").alias("theme"), "total_hours",
                    "section", "discipline_id", "number"))
    acts = (t["activities"].join(thms, "theme_id", "left")
            .select("name", "type_id", "hours", "control_form_id", "theme", "total_hours", "section",
                    "discipline_id", "number"))
    return {n: sorted(map(tuple, df.collect()), key=str)
            for n, df in {"semesters": sems.drop("semester_id"), "sections": secs.drop("section_id"),
                          "themes": thms.drop("theme_id"), "activities": acts}.items()}


def test_change_log_stored_as_a_folder_of_files_is_streamed(spark, sf001, scratch_dir):
    for name in (*load.STORED, "disciplines"):
        read_table(spark, sf001, name).write.parquet(table_path(scratch_dir, name))
    themes = jobs.theme_summary(spark, sf001).select(summary_stream.THEME_COLUMNS).collect()
    gone = [row.theme_id for row in themes[:2]]
    deletes = [(i, T0, "themes", "DELETE", theme) for i, theme in enumerate(gone)]
    (spark.createDataFrame(deletes, ", ".join(SCHEMAS["change_log"].split(", ")[:5])).repartition(2, "id")
     .write.parquet(table_path(scratch_dir, "change_log")))
    found = jobs.stream_summaries(spark, scratch_dir).collect()
    assert sorted(map(tuple, found)) == sorted(tuple(row) for row in themes if row.theme_id not in gone)
