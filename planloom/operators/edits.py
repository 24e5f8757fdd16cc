"""Bulk edits of the stored tables: seeding, inserts, patches, cascades, imports.

Each edit takes the current tables and a table of requests and returns the
outcome per request plus the next state of the tables; existence checks are
semi/anti joins, so a whole batch of requests is screened at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import lookups as L
from ..functions import rules as R
from ..functions.ids import assign_ids, max_id
from ..functions.text import strip_ws
from .records import discipline_checks


def seed_rows(spark: SparkSession) -> DataFrame:
    """The fixed lookup rows: four activity types and three control forms."""
    rows = ([("type", i, n) for i, n in sorted(L.ACTIVITY_TYPES.items())]
            + [("form", i, n) for i, n in sorted(L.CONTROL_FORMS.items())])
    return spark.createDataFrame(rows, "kind STRING, id BIGINT, name STRING")


def seed_lookups(current: DataFrame) -> DataFrame:
    """Current lookup rows (kind, id, name) plus each seed whose id is absent; idempotent."""
    seeds = seed_rows(current.sparkSession)
    missing = seeds.join(current.select("kind", "id"), ["kind", "id"], "left_anti")
    return current.select("kind", "id", "name").unionByName(missing)


def cascade_targets(disciplines: DataFrame, sections: DataFrame, themes: DataFrame,
                    activities: DataFrame, doomed: Column) -> dict[str, DataFrame]:
    """Ids to delete per table: disciplines matching ``doomed`` and everything below them.

    Each level is a semi join on the parent ids of the level above, so rows
    that were already orphaned stay.
    """
    d = disciplines.filter(doomed).select("id").distinct()
    s = sections.join(d.withColumnRenamed("id", "discipline_id"), "discipline_id", "left_semi") \
        .select("id").distinct()
    t = themes.join(s.withColumnRenamed("id", "section_id"), "section_id", "left_semi") \
        .select("id").distinct()
    a = activities.join(t.withColumnRenamed("id", "theme_id"), "theme_id", "left_semi") \
        .select("id").distinct()
    return {"disciplines": d, "sections": s, "themes": t, "activities": a}


def invalid_course() -> Column:
    """Disciplines whose course is missing or outside 1..6."""
    return F.col("course").isNull() | ~F.col("course").between(1, 6)


def cascade_delete(disciplines: DataFrame, sections: DataFrame, themes: DataFrame,
                   activities: DataFrame, doomed: Column | None = None
                   ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Deleted (table_name, id) rows and the four tables without them."""
    doomed = invalid_course() if doomed is None else doomed
    targets = cascade_targets(disciplines, sections, themes, activities, doomed)
    deleted = reduce(lambda a, b: a.unionByName(b), [
        ids.select(F.lit(name).alias("table_name"), "id") for name, ids in targets.items()])
    tables = {"disciplines": disciplines, "sections": sections, "themes": themes,
              "activities": activities}
    remaining = {name: tables[name].join(targets[name], "id", "left_anti") for name in tables}
    return deleted, remaining


def cascade_rekey(activities: DataFrame, type_map: dict[int, int], form_map: dict[int, int]) -> DataFrame:
    """Carry renumbered type and form ids into activities; unmapped ids stay as they are."""
    def remap(col: str, mapping: dict[int, int]) -> Column:
        parts = []
        for old, new in sorted(mapping.items()):
            parts += [F.lit(old).cast("bigint"), F.lit(new).cast("bigint")]
        return F.coalesce(F.try_element_at(F.create_map(*parts), F.col(col)), F.col(col))
    return activities.select("id", "name", remap("type_id", type_map).alias("type_id"), "hours",
                             "theme_id", remap("control_form_id", form_map).alias("control_form_id"))


def insert_disciplines(disciplines: DataFrame, lecturers: DataFrame, submissions: DataFrame
                       ) -> tuple[DataFrame, DataFrame]:
    """Screen submissions (source_id, name, course, ects_credits, lecturer_id) and append accepted ones.

    Returns (one outcome row per submission, disciplines after the append).
    """
    failed = R.failed_fields(discipline_checks())
    lect = lecturers.select(F.col("id").alias("lecturer_id")).distinct().withColumn("__known", F.lit(True))
    checked = (submissions.withColumn("__failed", failed)
               .join(lect, "lecturer_id", "left"))
    reason = (F.when(F.size("__failed") > 0, F.lit("invalid"))
              .when(F.col("__known").isNull(), F.lit("unknown_lecturer")))
    outcome = checked.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    accepted = outcome.filter("accepted").select("source_id", "name", "course", "ects_credits",
                                                 "lecturer_id")
    added = assign_ids(accepted, ["source_id"], max_id(disciplines)).select(
        "id", "name", "course", "ects_credits", "lecturer_id")
    after = disciplines.select("id", "name", "course", "ects_credits", "lecturer_id").unionByName(added)
    return outcome.select("source_id", "accepted", "reason"), after


PATCHABLE = ("name", "course", "ects_credits", "lecturer_id")


def patch_disciplines(disciplines: DataFrame, lecturers: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply partial updates; only the listed fields change.

    ``patches``: (id, fields ARRAY<STRING>, name, course, ects_credits,
    lecturer_id) with new values for the listed fields. The outcome is, first
    match: unknown_id, empty, invalid (a given field fails its rule),
    unknown_lecturer, ok. Rejected patches leave the row unchanged.
    """
    cur = disciplines.select(F.col("id").alias("__id"), *[F.col(c).alias(f"__old_{c}") for c in PATCHABLE],
                             F.lit(True).alias("__exists"))
    j = patches.join(cur, patches.id == cur.__id, "left")
    given = {c: F.array_contains(F.col("fields"), F.lit(c)) for c in PATCHABLE}
    merged = {c: F.when(given[c], F.col(c)).otherwise(F.col(f"__old_{c}")) for c in PATCHABLE}
    checks = [(name, F.when(given[name], rule)) for name, rule in discipline_checks()]
    lect = lecturers.select(F.col("id").alias("__lect")).distinct()
    j = j.join(lect, F.col("lecturer_id") == F.col("__lect"), "left")
    failed = R.failed_fields(checks)
    outcome = (F.when(F.col("__exists").isNull(), F.lit("unknown_id"))
               .when(F.coalesce(F.size("fields"), F.lit(0)) == 0, F.lit("empty"))
               .when(F.size(failed) > 0, F.lit("invalid"))
               .when(given["lecturer_id"] & F.col("__lect").isNull(), F.lit("unknown_lecturer"))
               .otherwise(F.lit("ok")))
    ok = outcome == "ok"
    return j.select("id", outcome.alias("outcome"), *[
        F.when(ok, merged[c]).otherwise(F.col(f"__old_{c}")).alias(c) for c in PATCHABLE])


def import_roster(students: DataFrame, lecturers: DataFrame) -> DataFrame:
    """Screen student sign-ups: normalized email and name, reason of rejection, role."""
    email = F.lower(strip_ws(F.col("email")))
    name = strip_ws(F.col("full_name"))
    req = students.dropDuplicates(["id"]).select(
        "id", email.alias("email"), name.alias("full_name"), "role")
    bad_email = F.col("email").isNull() | ~F.col("email").contains("@") | ~F.col("email").contains(".")
    bad_name = F.col("full_name").isNull() | (F.col("full_name") == "")
    req = req.withColumn("__field_reason", F.when(bad_email, "invalid_email").when(bad_name, "invalid_name"))
    taken = (lecturers.select(F.lower(strip_ws(F.col("email"))).alias("email"))
             .filter(F.col("email").isNotNull()).distinct().withColumn("__taken", F.lit(True)))
    firsts = (req.filter(F.col("__field_reason").isNull()).groupBy("email")
              .agg(F.min("id").alias("__first")))
    j = req.join(taken, "email", "left").join(firsts, "email", "left")
    reason = (F.coalesce(F.col("__field_reason"),
                         F.when(F.col("__taken"), F.lit("exists"))
                         .when(F.col("id") > F.col("__first"), F.lit("duplicate"))))
    role = F.when(F.col("role").isin(*R.ROLES), F.col("role")).otherwise(F.lit("viewer"))
    return j.select("id", "email", "full_name", role.alias("role"),
                    reason.isNull().alias("accepted"), reason.alias("reason"))
