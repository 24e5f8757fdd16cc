"""Plan sheets: cleaning, row classification and the section/theme hierarchy.

A plan sheet is a headerless grid whose row order carries the structure:
a semester row, ``РОЗДІЛ`` section rows, ``Тема`` theme rows and activity rows
below them. ``sheet()`` turns the decoded rows of every plan at once into one
DataFrame that knows each row's kind, its section and theme, the running
section occurrence and the plan's semester. All later plan operators start
from it.

Layout on the cluster: the raw rows are hash-partitioned once by
``(plan_id, chunk)`` where ``chunk`` is a block of consecutive row numbers,
so even one enormous plan spreads over many tasks; per-plan facts (the
semester row, carried labels) are computed from per-chunk summaries and
joined back on the same key, which moves only the small side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import lookups as L
from ..functions import text as T
from ..functions.scans import DEFAULT_CHUNK_ROWS, chunk_of, prefix_scan

# Hour cells: (raw column, normalized column, name used in issue reports).
HOUR_CELLS = (
    ("total_raw", "total", "total"),
    ("lectures_raw", "lectures", "lectures"),
    ("practical_lab_raw", "practical_lab", "practical_lab"),
    ("self_work_raw", "self_work", "self_work"),
)


def distinct_rows(plan_rows: DataFrame) -> DataFrame:
    """One row per (plan_id, row_number); repeated decodes are exact copies."""
    return plan_rows.dropDuplicates(["plan_id", "row_number"])


def normalize_rows(plan_rows: DataFrame) -> DataFrame:
    """Stripped label ('' for null), numeric hour cells, control cell as given.

    Hour cells: null or blank give 0, a plain decimal gives its value, any
    other text (``2,5``, ``abc``) gives null.
    """
    rows = distinct_rows(plan_rows)
    return rows.select(
        "plan_id", "row_number",
        T.clean_label("label").alias("label"),
        *[T.hours_value(raw).alias(norm) for raw, norm, _ in HOUR_CELLS],
        F.col("control_raw").alias("control"),
    )


def semester_numbers(plan_rows: DataFrame) -> DataFrame:
    """Rows whose label contains the semester marker, with the first digit run."""
    rows = distinct_rows(plan_rows.filter(F.col("label").contains(L.SEMESTER_MARKER)))
    label = T.clean_label("label")
    return rows.select("plan_id", "row_number", label.alias("label"),
                       T.first_digits(label).alias("semester_number"))


def activity_type_ids(plan_rows: DataFrame) -> DataFrame:
    rows = distinct_rows(plan_rows.filter(F.col("label").isNotNull()))
    return rows.select("plan_id", "row_number",
                       L.activity_type_id(T.clean_label("label")).alias("type_id"))


def control_form_ids(plan_rows: DataFrame) -> DataFrame:
    rows = distinct_rows(plan_rows.filter(F.col("control_raw").isNotNull()))
    return rows.select("plan_id", "row_number",
                       L.control_form_id(F.col("control_raw")).alias("control_form_id"))


def _semester_candidate(label: Column) -> Column:
    return label.contains(L.SEMESTER_MARKER) & T.has_digit(label)


def plan_semester(plan_rows: DataFrame) -> DataFrame:
    """Each plan's semester: digits of its first semester row that has digits, else 5.

    A plain group-by: partial aggregation keeps a huge plan cheap.
    """
    label = T.clean_label("label")
    first = F.min(F.when(_semester_candidate(label),
                         F.struct(F.col("row_number").alias("rn"),
                                  T.first_digits(label).alias("number"))))
    return (plan_rows.groupBy("plan_id").agg(first.alias("first"))
            .select("plan_id",
                    F.when(F.col("first").isNull(), F.lit(L.DEFAULT_SEMESTER))
                    .otherwise(F.col("first.number")).cast("int").alias("semester")))


def sheet(plan_rows: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Classified, de-duplicated sheet rows with their carried hierarchy.

    Columns: plan_id, row_number, chunk, label (stripped), total, lectures,
    practical_lab, self_work (parsed, null for junk), control, row_kind,
    section, theme.

    row_kind follows the sheet reader: until the plan's semester is resolved
    (first row containing the semester marker and a digit) every row
    containing the marker is a 'semester' row; then 'section' (starts with
    РОЗДІЛ), 'theme' (starts with Тема), 'activity' (an accepted activity
    prefix while a theme is open), else 'ignored'. A section row closes the
    open theme.

    Everything is one running scan: "resolved before this row" is a running
    minimum of semester candidates, and a section or theme row that contains
    the marker only counts once a candidate precedes it, so the big table is
    shuffled once, by (plan_id, chunk). The chunk totals are minima and maxima,
    which repeated rows cannot change, so they come straight from the input.
    """
    labelled = (plan_rows
                .withColumn("chunk", chunk_of("row_number", chunk_rows))
                .withColumn("label", T.clean_label("label")))
    rows = labelled.repartition("plan_id", "chunk").dropDuplicates(["plan_id", "chunk", "row_number"])

    label = F.col("label")
    has_marker = label.contains(L.SEMESTER_MARKER)
    is_section_label = label.startswith(L.SECTION_MARKER)
    is_theme_label = label.startswith(L.THEME_MARKER) & ~is_section_label
    pos_label = F.struct(F.col("row_number").alias("rn"), label.alias("label"))
    scanned = prefix_scan(rows, ["plan_id"], ["row_number"], "chunk", [
        ("first_candidate", "min", F.when(_semester_candidate(label), F.col("row_number"))),
        ("section_plain", "max", F.when(is_section_label & ~has_marker, pos_label)),
        ("section_marked", "max", F.when(is_section_label & has_marker, pos_label)),
        ("theme_plain", "max", F.when(is_theme_label & ~has_marker, pos_label)),
        ("theme_marked", "max", F.when(is_theme_label & has_marker, pos_label)),
    ], totals_from=labelled)

    first = F.col("first_candidate")
    # A marked row counts as a section/theme only after an earlier candidate.
    def effective(plain: str, marked: str) -> Column:
        counted = F.when(F.col(f"{marked}.rn") > first, F.col(marked))
        return F.greatest(F.col(plain), counted)

    is_semester = has_marker & (first.isNull() | (first == F.col("row_number")))
    last_section = effective("section_plain", "section_marked")
    last_theme = effective("theme_plain", "theme_marked")
    theme_open = F.coalesce(last_theme["rn"] > F.coalesce(last_section["rn"], F.lit(-1)), F.lit(False))
    is_activity_label = F.lit(False)
    for prefix in L.ACTIVITY_PREFIXES:
        is_activity_label = is_activity_label | label.startswith(prefix)
    row_kind = (F.when(is_semester, "semester")
                .when(is_section_label, "section")
                .when(is_theme_label, "theme")
                .when(is_activity_label & theme_open, "activity")
                .otherwise("ignored"))
    return scanned.select(
        "plan_id", "row_number", "chunk", "label",
        *[T.hours_value(raw).alias(norm) for raw, norm, _ in HOUR_CELLS],
        F.col("control_raw").alias("control"),
        row_kind.alias("row_kind"),
        last_section["label"].alias("section"),
        F.when(theme_open, last_theme["label"]).alias("theme"),
    )


def sheet_semesters(sheet_df: DataFrame) -> DataFrame:
    """plan_id -> semester for the plans of a classified sheet (default 5)."""
    label = F.col("label")
    first = F.min(F.when(_semester_candidate(label),
                         F.struct(F.col("row_number").alias("rn"),
                                  T.first_digits(label).alias("number"))))
    return (sheet_df.groupBy("plan_id").agg(first.alias("first"))
            .select("plan_id",
                    F.when(F.col("first").isNull(), F.lit(L.DEFAULT_SEMESTER))
                    .otherwise(F.col("first.number")).cast("int").alias("semester")))


def classify_rows(plan_rows: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    return sheet(plan_rows, chunk_rows).select("plan_id", "row_number", "label", "row_kind")


def fill_hierarchy(plan_rows: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    return sheet(plan_rows, chunk_rows).select("plan_id", "row_number", "row_kind", "section", "theme")


def row_total(sheet_df: DataFrame | None = None) -> Column:
    """Stated total if non-zero, else the sum of the three parts (nulls as 0)."""
    total = F.coalesce(F.col("total"), F.lit(0.0))
    parts = (F.coalesce(F.col("lectures"), F.lit(0.0)) + F.coalesce(F.col("practical_lab"), F.lit(0.0))
             + F.coalesce(F.col("self_work"), F.lit(0.0)))
    return F.when(total != 0, total).otherwise(parts)


def own_hours() -> Column:
    """An activity's own-type hours: lectures, practical/lab or self-study column."""
    label = F.col("label")
    return (F.when(label.startswith("Лекція"), F.col("lectures"))
            .when(label.startswith("Практична") | label.startswith("Лабораторна"),
                  F.col("practical_lab"))
            .when(label.startswith("Самостійна"), F.col("self_work"))
            .otherwise(F.lit(0.0)))


def activity_records(sheet_df: DataFrame) -> DataFrame:
    """Activity rows as records: name, type, stored hours, row total, control form."""
    acts = sheet_df.filter(F.col("row_kind") == "activity")
    return acts.select(
        "plan_id", "row_number", "chunk", "section", "theme",
        F.col("label").alias("name"),
        L.activity_type_id(F.col("label")).alias("type_id"),
        F.coalesce(own_hours(), F.lit(0.0)).try_cast("int").alias("hours"),
        row_total().alias("row_total"),
        L.control_form_id(F.col("control")).alias("control_form_id"),
        (F.col("total").isNull() | F.col("lectures").isNull() | F.col("practical_lab").isNull()
         | F.col("self_work").isNull()).alias("has_junk"),
    )


def extract_activities(plan_rows: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Activity records of plans whose activity rows all have parsable hours."""
    recs = activity_records(sheet(plan_rows, chunk_rows))
    junk_plans = recs.filter("has_junk").select("plan_id").distinct()
    return (recs.join(junk_plans, "plan_id", "left_anti")
            .select("plan_id", "row_number", "name", "type_id", "hours", "row_total",
                    "control_form_id"))
