"""Merging of records that concurrent loads stored twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns by which a load finds a stored record again, parents before children.
MATCH_KEYS = {
    "semesters": ["number"],
    "sections": ["name", "discipline_id", "semester_id"],
    "themes": ["name", "section_id"],
    "activities": ["name", "theme_id"],
}
#: Each child table's reference to the table before it.
PARENT_COLUMNS = {"sections": "semester_id", "themes": "section_id", "activities": "theme_id"}


def find_duplicates(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows equal in ``key`` (nulls equal) to one with a smaller id: their id, and that smallest id as kept_id."""
    groups = (rows.groupBy(*[F.col(c).alias(f"kept_{c}") for c in key])
              .agg(F.min("id").alias("kept_id"), F.max("id").alias("last_id"))
              .where("kept_id < last_id"))
    same: Column = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in key])
    return rows.join(groups, same).where("id > kept_id").select("id", "kept_id").distinct()


def move_children(rows: DataFrame, column: str, dropped: DataFrame) -> DataFrame:
    """``rows`` with references to dropped records turned to the kept ones."""
    moved = dropped.select(F.col("id").alias("dropped_id"), "kept_id")
    return (rows.join(moved, F.col(column) == F.col("dropped_id"), "left")
            .withColumn(column, F.coalesce("kept_id", column)).select(rows.columns))


def merge_duplicates(tables: dict[str, DataFrame], store) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge duplicates from semesters down to activities; the smallest id of equal rows stays.

    References move to the kept record before the children are compared, so merging
    parents can make their children duplicates. Activities without a name are
    never duplicates. ``store(table, name)`` writes an intermediate table and
    reads it back. Returns the dropped rows (table_name, id, kept_id) and the merged tables.
    """
    merged, found, dropped = {}, [], None
    for name, key in MATCH_KEYS.items():
        rows = tables[name]
        if dropped is not None:
            rows = store(move_children(rows, PARENT_COLUMNS[name], dropped), f"moved-{name}")
        compared = rows.where("name IS NOT NULL") if name == "activities" else rows
        dropped = store(find_duplicates(compared, key), f"dropped-{name}")
        merged[name] = rows.join(dropped, "id", "left_anti").select(rows.columns)
        found.append(dropped.select(F.lit(name).alias("table_name"), "id", "kept_id"))
    return reduce(DataFrame.unionByName, found), merged
