"""Records of valid plans that the store would refuse, found before anything is written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..plans import hours, sheet
from .records import MAX_LENGTHS


#: What the store refuses: table, column, kind of error, when, the value to report, and why.
RULES = (
    ("sections", "name", "database", f"length(name) > {MAX_LENGTHS['section_name']}", "name", "The name is too long for the store"),
    ("themes", "name", "database", f"length(name) > {MAX_LENGTHS['theme_name']}", "name", "The name is too long for the store"),
    ("activities", "name", "database", f"length(name) > {MAX_LENGTHS['activity_name']}", "name", "The name is too long for the store"),
    ("semesters", "number", "constraint", "number = 0", "number", "There is no semester of this number"),
    ("sections", "discipline_id", "constraint", "NOT discipline_known", "discipline_id", "There is no such discipline"),
    ("themes", "total_hours", "constraint", "total_hours <= -1", "name", "The theme's hours are below zero"),
    ("activities", "hours", "constraint", "hours < 0", "name", "The activity's hours are below zero"),
)


def planned_writes(sheet_df: DataFrame, plans: DataFrame, disciplines: DataFrame) -> dict[str, DataFrame]:
    """What the plans of ``plans`` (``merge.manifest``) would write to each table, with plan_id.

    Sheet rows are reduced to distinct records per plan before they are restricted to ``plans``.
    """
    known = disciplines.select(F.col("id").alias("discipline_id"), F.lit(True).alias("discipline_known")).distinct()
    owners = plans.join(known, "discipline_id", "left").fillna(False, ["discipline_known"])
    names = sheet_df.where("row_kind = 'section'").select("plan_id", F.col("label").alias("name")).distinct()
    themes = hours.theme_hours_dec(sheet_df).where("section IS NOT NULL")
    records = sheet.activity_records(sheet_df)
    activities = (records.where("section IS NOT NULL AND theme IS NOT NULL").select("plan_id", "name", "hours").distinct()
                  .join(records.where("has_junk").select("plan_id").distinct(), "plan_id", "left_anti"))
    whole = {"semesters": sheet.sheet_semesters(sheet_df).withColumnRenamed("semester", "number"), "sections": names,
             "themes": themes.select("plan_id", F.col("theme").alias("name"), F.col("total").alias("total_hours")),
             "activities": activities}
    return {table: rows.join(owners, "plan_id") for table, rows in whole.items()}


def store_rejections(writes: dict[str, DataFrame], plan_files: DataFrame) -> DataFrame:
    """Error-log rows for all ``writes`` that break a rule; each table is read once for all its rules.

    A value that does not fit is a 'database' error, a broken rule a 'constraint'
    error. One row per plan, field and reported value.
    """
    def refused(table: str) -> DataFrame:
        broken = [F.when(F.expr(condition), F.struct(
            F.lit(kind).alias("error_type"), F.lit(f"{table}.{column}").alias("field_name"),
            F.col(value).cast("string").alias("source_data"), F.lit(reason).alias("message")))
            for name, column, kind, condition, value, reason in RULES if name == table]
        return writes[table].select("plan_id", F.explode(F.array_compact(F.array(*broken))).alias("refused"))

    found = reduce(DataFrame.unionByName, map(refused, writes)).select("plan_id", "refused.*").distinct()
    files = plan_files.dropDuplicates(["plan_id"]).select(
        "plan_id", F.col("task_id").alias("etl_session_id"), T.base_name(F.col("path")).alias("file_name"))
    return found.join(files, "plan_id").select(
        "plan_id", "etl_session_id", "file_name", "error_type", F.lit("error").alias("severity"), "field_name", "source_data",
        "message", F.lit(False).alias("resolved"))
