"""The fixed lookups of the teaching-plan model and label classifiers.

Sheet markers and the names of activity types and control forms must equal
what the plan sheets and the stored lookup tables use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sheet markers: semester row, section row, theme row.
SEMESTER_MARKER = "СЕМЕСТР"
SECTION_MARKER = "РОЗДІЛ"
THEME_MARKER = "Тема"

# Activity row prefixes that the sheet reader accepts as activities.
ACTIVITY_PREFIXES = ("Лекція", "Лабораторна", "Практична", "Самостійна")

# Activity types: id and name (lecture, practical, lab, self-study).
ACTIVITY_TYPES = {1: "Лекція", 2: "Практична", 3: "Лабораторна", 4: "Самостійна"}

# Label prefixes mapped to activity type ids; seminar and practicals count as practical.
TYPE_PREFIXES = (
    ("Лекція", 1),
    ("Практична", 2),
    ("Семінарська", 2),
    ("Практичні", 2),
    ("Лабораторна", 3),
    ("Самостійна", 4),
)

# Control forms: id and name (quiz, defense, notes).
CONTROL_FORMS = {1: "опитування", 2: "захист", 3: "конспект"}

# Lower-case substrings mapped to control form ids, tested in this order.
CONTROL_SUBSTRINGS = (("опит", 1), ("захист", 2), ("консп", 3))

# Title of the grand-total row and the prefix of section subtotal rows.
GRAND_TOTAL_LABEL = "ВСЬОГО ПО НАВЧАЛЬНІЙ ДИСЦИПЛІНІ:"
SUBTOTAL_PREFIX = "Разом за розділом "

DEFAULT_SEMESTER = 5
DEFAULT_DISCIPLINE = 1


def activity_type_id(label: Column) -> Column:
    """Type id by label prefix (case-sensitive), null when none matches."""
    expr = None
    for prefix, type_id in TYPE_PREFIXES:
        cond = label.startswith(prefix)
        expr = F.when(cond, F.lit(type_id)) if expr is None else expr.when(cond, F.lit(type_id))
    return expr.cast("bigint")


def control_form_id(value: Column) -> Column:
    """Form id by substring of the lower-cased cell, null when none matches."""
    low = F.lower(value)
    expr = None
    for sub, form_id in CONTROL_SUBSTRINGS:
        cond = low.contains(sub)
        expr = F.when(cond, F.lit(form_id)) if expr is None else expr.when(cond, F.lit(form_id))
    return expr.cast("bigint")


def type_name(type_id: Column) -> Column:
    """Fixed activity type name for ids 1..4, else null."""
    return F.element_at(_literal_map(ACTIVITY_TYPES), type_id)


def activity_types_df(spark: SparkSession) -> DataFrame:
    """The four fixed activity types as a tiny DataFrame (safe to broadcast)."""
    return spark.createDataFrame(sorted(ACTIVITY_TYPES.items()), "id BIGINT, name STRING")


def control_forms_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(sorted(CONTROL_FORMS.items()), "id BIGINT, name STRING")


def _literal_map(mapping: dict[int, str]) -> Column:
    parts = []
    for key, value in sorted(mapping.items()):
        parts += [F.lit(key).cast("bigint"), F.lit(value)]
    return F.create_map(*parts)
