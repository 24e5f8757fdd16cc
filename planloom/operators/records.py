"""Record checks over whole tables: field rules, references and declared constraints.

Every check is a projection or an anti/semi join, so a table is checked in
one scan and results carry the row id and the failing field or constraint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import lookups as L
from ..functions import rules as R


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _violations(df: DataFrame, table: str, checks: list[tuple[str, Column]], rule_col: str) -> DataFrame:
    """One row per failing (table, id, field) with the rule name."""
    structs = [F.when(rule.isNotNull(), F.struct(F.lit(name).alias("field"), rule.alias(rule_col)))
               for name, rule in checks]
    return (df.select(F.lit(table).alias("table_name"), "id",
                      F.explode(F.array_compact(F.array(*structs))).alias("v"))
            .select("table_name", "id", "v.field", f"v.{rule_col}"))


def text_rule_violations(lecturers: DataFrame, students: DataFrame, disciplines: DataFrame) -> DataFrame:
    people = [("full_name", R.full_name_rule(F.col("full_name"))), ("email", R.email_rule(F.col("email")))]
    return _union([
        _violations(disciplines, "disciplines", [("name", R.name_rule(F.col("name")))], "rule"),
        _violations(lecturers, "lecturers", people, "rule"),
        _violations(students, "students", people, "rule"),
    ])


def range_rule_violations(disciplines: DataFrame, sections: DataFrame, themes: DataFrame,
                          activities: DataFrame) -> DataFrame:
    out = _union([
        _violations(disciplines, "disciplines", [
            ("course", R.range_rule(F.col("course"), 1, 6)),
            ("ects_credits", R.range_rule(F.col("ects_credits"), 0.5, 30)),
            ("lecturer_id", R.range_rule(F.col("lecturer_id"), 1))], "rule"),
        _violations(sections, "sections", [("discipline_id", R.range_rule(F.col("discipline_id"), 1))],
                    "rule"),
        _violations(themes, "themes", [("section_id", R.range_rule(F.col("section_id"), 1))], "rule"),
        _violations(activities, "activities", [
            ("theme_id", R.range_rule(F.col("theme_id"), 1)),
            ("type_id", R.range_rule(F.col("type_id"), 1)),
            ("hours", R.range_rule(F.col("hours"), 1, 100))], "rule"),
    ])
    return out.dropDuplicates(["table_name", "id", "field"])


def _checked(df: DataFrame, checks: list[tuple[str, Column]], *extra: Column) -> DataFrame:
    failed = R.failed_fields(checks)
    return df.select("id", *extra, failed.alias("failed_fields"),
                     (F.size(failed) == 0).alias("valid"))


def check_lecturers(lecturers: DataFrame) -> DataFrame:
    """Registration rules for lecturers; null role defaults to 'lecturer'."""
    role = F.col("role")
    role_rule = F.when(role.isNotNull() & ~role.isin(*R.ROLES), F.lit("enum"))
    return _checked(lecturers, [("full_name", R.full_name_rule(F.col("full_name"))),
                                ("email", R.email_rule(F.col("email"))),
                                ("role", role_rule)],
                    F.coalesce(role, F.lit("lecturer")).alias("role"))


def discipline_checks(partial_fields: list[str] | None = None) -> list[tuple[str, Column]]:
    checks = [("name", R.name_rule(F.col("name"))),
              ("course", R.range_rule(F.col("course"), 1, 6)),
              ("ects_credits", R.range_rule(F.col("ects_credits"), 0.5, 30)),
              ("lecturer_id", R.range_rule(F.col("lecturer_id"), 1))]
    if partial_fields is not None:
        checks = [c for c in checks if c[0] in partial_fields]
    return checks


def check_disciplines(disciplines: DataFrame) -> DataFrame:
    return _checked(disciplines, discipline_checks())


def check_sections(sections: DataFrame) -> DataFrame:
    return _checked(sections, [("name", R.name_rule(F.col("name"))),
                               ("discipline_id", R.range_rule(F.col("discipline_id"), 1)),
                               ("semester_id", R.optional_range_rule(F.col("semester_id"), 1))])


def check_themes(themes: DataFrame) -> DataFrame:
    return _checked(themes, [("name", R.name_rule(F.col("name"))),
                             ("section_id", R.range_rule(F.col("section_id"), 1))])


def check_activities(activities: DataFrame) -> DataFrame:
    return _checked(activities, [("hours", R.range_rule(F.col("hours"), 1, 100)),
                                 ("theme_id", R.range_rule(F.col("theme_id"), 1)),
                                 ("type_id", R.range_rule(F.col("type_id"), 1))])


def check_semesters(semesters: DataFrame) -> DataFrame:
    return _checked(semesters, [("number", R.range_rule(F.col("number"), 1, 12)),
                                ("weeks", R.range_rule(F.col("weeks"), 1, 20)),
                                ("hours_per_week", R.range_rule(F.col("hours_per_week"), 1, 40))])


def _orphans(child: DataFrame, child_table: str, fk: str, parent_ids: DataFrame | None,
             allowed: tuple | None = None) -> DataFrame:
    rows = child.filter(F.col(fk).isNotNull())
    if allowed is not None:
        rows = rows.filter(~F.col(fk).isin(*allowed))
    else:
        rows = rows.join(parent_ids.select(F.col("id").alias(fk)).distinct(), fk, "left_anti")
    return rows.select(F.lit(child_table).alias("child_table"), F.col("id").alias("child_id"),
                       F.lit(fk).alias("fk_column"), F.col(fk).cast("bigint").alias("fk_value"))


def orphan_rows(disciplines: DataFrame, lecturers: DataFrame, sections: DataFrame,
                semesters: DataFrame, themes: DataFrame, activities: DataFrame) -> DataFrame:
    """Rows whose non-null reference has no parent (parents as given)."""
    return _union([
        _orphans(disciplines, "disciplines", "lecturer_id", lecturers),
        _orphans(sections, "sections", "discipline_id", disciplines),
        _orphans(sections, "sections", "semester_id", semesters),
        _orphans(themes, "themes", "section_id", sections),
        _orphans(activities, "activities", "theme_id", themes),
        _orphans(activities, "activities", "type_id", None, tuple(L.ACTIVITY_TYPES)),
        _orphans(activities, "activities", "control_form_id", None, tuple(L.CONTROL_FORMS)),
    ]).dropDuplicates(["child_table", "child_id", "fk_column"])


def _dup_key_rows(df: DataFrame, table: str, key: str, constraint: str) -> DataFrame:
    dups = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .filter("n > 1").select(key))
    rows = df.select("id", key).join(dups, key, "left_semi")
    return rows.select(F.lit(table).alias("table_name"), "id", F.lit(constraint).alias("constraint"))


#: Columns that may be null; every other column of a stored table may not.
NULLABLE = {"sections": ["semester_id"], "activities": ["name", "type_id", "control_form_id"]}


def _row_constraints(df: DataFrame, table: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """Constraints that a row breaks by itself: null columns and ``checks``, in which null breaks nothing."""
    required = [F.col(c).isNull() for c in df.columns if c not in NULLABLE.get(table, [])]
    structs = [F.when(cond, F.lit(name)) for name, cond in [("not_null", reduce(Column.__or__, required)), *checks]]
    return (df.select(F.lit(table).alias("table_name"), "id",
                      F.explode(F.array_compact(F.array(*structs))).alias("constraint")))


# Maximum text lengths declared by the store.
MAX_LENGTHS = {"full_name": 100, "email": 120, "discipline_name": 200, "section_name": 200,
               "theme_name": 300, "activity_name": 300}


def constraint_violations(lecturers: DataFrame, students: DataFrame, disciplines: DataFrame,
                          semesters: DataFrame, sections: DataFrame, themes: DataFrame,
                          activities: DataFrame) -> DataFrame:
    """Rows breaking keys, non-null, check, enum and length constraints of the store.

    A null breaks only ``not_null``. A row has one result row for each constraint that it breaks.
    """
    def too_long(c: str, n: int) -> Column:
        return F.length(c) > n

    people_checks = [
        ("enum", ~F.col("role").isin(*R.ROLES)),
        ("length", too_long("full_name", MAX_LENGTHS["full_name"]) | too_long("email", MAX_LENGTHS["email"])),
    ]
    per_row = [
        _row_constraints(lecturers, "lecturers", people_checks),
        _row_constraints(students, "students", people_checks),
        _row_constraints(disciplines, "disciplines", [
            ("check", (F.col("course") <= 0) | (F.col("ects_credits") < 0)),
            ("length", too_long("name", MAX_LENGTHS["discipline_name"]))]),
        _row_constraints(semesters, "semesters", [
            ("check", (F.col("number") <= 0) | (F.col("weeks") <= 0) | (F.col("hours_per_week") < 0))]),
        _row_constraints(sections, "sections", [("length", too_long("name", MAX_LENGTHS["section_name"]))]),
        _row_constraints(themes, "themes", [
            ("check", F.col("total_hours") < 0), ("length", too_long("name", MAX_LENGTHS["theme_name"]))]),
        _row_constraints(activities, "activities", [
            ("check", F.col("hours") < 0), ("length", too_long("name", MAX_LENGTHS["activity_name"]))]),
    ]
    keyed = [_dup_key_rows(df, name, "id", "pk_unique")
             for name, df in (("lecturers", lecturers), ("students", students),
                              ("disciplines", disciplines), ("semesters", semesters),
                              ("sections", sections), ("themes", themes), ("activities", activities))]
    emails = [_dup_key_rows(lecturers, "lecturers", "email", "email_unique"),
              _dup_key_rows(students, "students", "email", "email_unique")]
    return _union(per_row + keyed + emails).dropDuplicates(["table_name", "id", "constraint"])


CHECK_SEMESTERS_SQL = """
SELECT id,
  list_filter([CASE WHEN number IS NULL OR number NOT BETWEEN 1 AND 12 THEN 'number' END,
               CASE WHEN weeks IS NULL OR weeks NOT BETWEEN 1 AND 20 THEN 'weeks' END,
               CASE WHEN hours_per_week IS NULL OR hours_per_week NOT BETWEEN 1 AND 40
                    THEN 'hours_per_week' END], lambda x: x IS NOT NULL) AS failed_fields,
  (number BETWEEN 1 AND 12 AND weeks BETWEEN 1 AND 20 AND hours_per_week BETWEEN 1 AND 40)
    IS NOT DISTINCT FROM TRUE AS valid
FROM semesters
"""

CHECK_ACTIVITIES_SQL = """
SELECT id,
  list_filter([CASE WHEN hours IS NULL OR hours NOT BETWEEN 1 AND 100 THEN 'hours' END,
               CASE WHEN theme_id IS NULL OR theme_id < 1 THEN 'theme_id' END,
               CASE WHEN type_id IS NULL OR type_id < 1 THEN 'type_id' END],
              lambda x: x IS NOT NULL) AS failed_fields,
  (hours BETWEEN 1 AND 100 AND theme_id >= 1 AND type_id >= 1) IS NOT DISTINCT FROM TRUE AS valid
FROM activities
"""

ORPHAN_ROWS_SQL = """
SELECT 'disciplines' AS child_table, d.id AS child_id, 'lecturer_id' AS fk_column, d.lecturer_id AS fk_value
FROM disciplines d WHERE d.lecturer_id IS NOT NULL AND d.lecturer_id NOT IN (SELECT id FROM lecturers)
UNION ALL
SELECT 'sections', s.id, 'discipline_id', s.discipline_id FROM sections s
WHERE s.discipline_id IS NOT NULL AND s.discipline_id NOT IN (SELECT id FROM disciplines)
UNION ALL
SELECT 'sections', s.id, 'semester_id', s.semester_id FROM sections s
WHERE s.semester_id IS NOT NULL AND s.semester_id NOT IN (SELECT id FROM semesters)
UNION ALL
SELECT 'themes', t.id, 'section_id', t.section_id FROM themes t
WHERE t.section_id IS NOT NULL AND t.section_id NOT IN (SELECT id FROM sections)
UNION ALL
SELECT 'activities', a.id, 'theme_id', a.theme_id FROM activities a
WHERE a.theme_id IS NOT NULL AND a.theme_id NOT IN (SELECT id FROM themes)
UNION ALL
SELECT 'activities', a.id, 'type_id', a.type_id FROM activities a
WHERE a.type_id IS NOT NULL AND a.type_id NOT IN (1, 2, 3, 4)
UNION ALL
SELECT 'activities', a.id, 'control_form_id', a.control_form_id FROM activities a
WHERE a.control_form_id IS NOT NULL AND a.control_form_id NOT IN (1, 2, 3)
"""
