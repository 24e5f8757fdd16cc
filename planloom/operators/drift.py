"""Stored activities compared with the plans that they come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import merge

SECTION = ["discipline_id", "semester", "section"]
COMPARED = ["type_id", "hours", "control_form_id"]


def plan_drift(batch: merge.Batch, semesters: DataFrame, sections: DataFrame, themes: DataFrame,
               activities: DataFrame) -> DataFrame:
    """Activities that are missing in the store, differ there, or are left behind after they left the plan.

    ``batch`` holds what the plans that can be loaded contribute. Each section
    (discipline, semester number, name) is compared with its newest plan only; sections without a
    plan are left out. Of stored activities with one theme and name the first (smallest id)
    counts. One row per difference: ``drift`` is 'missing', 'changed' or 'stale', ``changed`` lists the columns
    that differ. Plans and store are brought together by one aggregation, in which null names are equal.
    """
    named = {"s_name": "section", "t_name": "theme", "a_name": "name"}
    newest = F.max(F.struct("load_seq", "plan_id"))["plan_id"]
    current = batch.sections.withColumnsRenamed(named).groupBy(*SECTION).agg(newest.alias("plan_id"))
    values = lambda *more: F.struct(*more, *COMPARED)
    nothing = lambda rows: F.lit(None).cast(rows)

    stored_type = "struct<activity_id:bigint,type_id:bigint,hours:int,control_form_id:bigint>"
    planned_type = "struct<type_id:bigint,hours:int,control_form_id:bigint>"
    planned = (batch.activities.withColumnsRenamed(named).join(current, [*SECTION, "plan_id"])
               .select(*SECTION, "plan_id", "theme", "name", values().cast(planned_type).alias("planned"),
                       nothing(stored_type).alias("stored")))
    placed = (sections.select(F.col("id").alias("section_id"), F.col("name").alias("section"), "discipline_id", "semester_id")
              .join(semesters.select(F.col("id").alias("semester_id"), F.col("number").alias("semester")), "semester_id")
              .join(current, SECTION).select("section_id", *SECTION, "plan_id"))
    placed = themes.select(F.col("id").alias("theme_id"), F.col("name").alias("theme"), "section_id").join(placed, "section_id")
    stored = (activities.withColumnRenamed("id", "activity_id").join(placed, "theme_id")
              .select(*SECTION, "plan_id", "theme", "name", nothing(planned_type).alias("planned"),
                      values("activity_id").cast(stored_type).alias("stored")))
    both = planned.unionByName(stored).groupBy(*SECTION, "plan_id", "theme", "name").agg(
        F.max("planned").alias("planned"), F.min("stored").alias("stored"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"planned.{c}").eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in COMPARED]))
    drift = (F.when(F.col("stored").isNull(), "missing").when(F.col("planned").isNull(), "stale")
             .when(F.size("differing") > 0, "changed"))
    return (both.withColumn("differing", differing).withColumn("drift", drift).where("drift IS NOT NULL")
            .select(*SECTION, "theme", "name", "drift", F.when(F.col("drift") == "changed", F.col("differing")).alias("changed"),
                    "plan_id", "stored.activity_id", F.col("planned.hours").alias("plan_hours"),
                    F.col("stored.hours").alias("stored_hours")))
