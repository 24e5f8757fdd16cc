"""Deletes that follow the references between stored tables, and those that references block."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import records

#: A deleted parent takes along the rows that name it: child table, its column, parent table.
TAKES = (("disciplines", "lecturer_id", "lecturers"), ("sections", "discipline_id", "disciplines"),
         ("themes", "section_id", "sections"), ("activities", "theme_id", "themes"))
#: A row that is named by one of these cannot be deleted.
BLOCKS = (("job_ledger", "discipline_id", "disciplines"), ("sections", "semester_id", "semesters"))
TABLES = ("lecturers", "students", "disciplines", "semesters", "sections", "themes", "activities")

Store = Callable[[DataFrame, str], DataFrame]


def violating_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id) of all rows that break a constraint or name a missing parent.

    Of rows that share an e-mail address, the one with the smallest id is in order.
    """
    broken = records.constraint_violations(*[tables[name] for name in TABLES])
    first = [tables[name].where("email IS NOT NULL").groupBy("email").agg(F.min("id").alias("id"))
             .select(F.lit(name).alias("table_name"), "id", F.lit("email_unique").alias("constraint"))
             for name in ("lecturers", "students")]
    broken = broken.join(first[0].union(first[1]), ["table_name", "id", "constraint"], "left_anti")
    orphans = records.orphan_rows(*[tables[n] for n in ("disciplines", "lecturers", "sections", "semesters", "themes", "activities")])
    return (broken.select("table_name", "id").union(orphans.select("child_table", "child_id"))
            .where("id IS NOT NULL").distinct())


def delete_sizes(tables: dict[str, DataFrame], store: Store) -> dict[str, DataFrame]:
    """Per row of each table: n_rows that deleting it takes, itself included, and n_blocking rows in the way.

    Counts are added up from the lowest table to the highest, so no subtree is ever listed.
    """
    sizes: dict[str, DataFrame] = {}

    def size(name: str) -> DataFrame:
        if name not in sizes:
            rows = tables[name].withColumns({"n_rows": F.lit(1).cast("bigint"), "n_blocking": F.lit(0).cast("bigint")})
            below = [size(child).groupBy(F.col(column).alias("id"))
                     .agg(F.sum("n_rows").alias("more"), F.sum("n_blocking").alias("blocking"))
                     for child, column, parent in TAKES if parent == name]
            below += [tables[source].groupBy(F.col(column).alias("id")).agg(F.lit(0).alias("more"), F.count("*").alias("blocking"))
                      for source, column, parent in BLOCKS if parent == name]
            for sums in below:
                rows = (rows.join(sums, "id", "left").fillna(0, ["more", "blocking"])
                        .withColumns({"n_rows": F.col("n_rows") + F.col("more"), "n_blocking": F.col("n_blocking") + F.col("blocking")})
                        .drop("more", "blocking"))
            keys = [column for child, column, _ in TAKES if child == name]
            sizes[name] = store(rows.select("id", *keys, "n_rows", "n_blocking"), f"{name}-sizes")
        return sizes[name]

    return {name: size(name) for name in TABLES}


def delete_rows(tables: dict[str, DataFrame], requested: DataFrame, store: Store) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the ``requested`` (table_name, id) rows with everything below them, but for those that are blocked.

    ``tables`` holds the seven stored tables and the job_ledger. Every request
    is judged on the tables as given. Returns one row per request (outcome 'deleted' or 'blocked', n_rows that it
    takes or would take, n_blocking rows in its way) and the tables without the deleted rows.
    """
    sizes = delete_sizes(tables, store)
    judged = reduce(DataFrame.unionByName, [
        requested.where(F.col("table_name") == name).join(sizes[name].select("id", "n_rows", "n_blocking"), "id") for name in TABLES])
    outcome = F.when(F.col("n_blocking") > 0, "blocked").otherwise("deleted")
    judged = store(judged.select("table_name", "id", outcome.alias("outcome"), "n_rows", "n_blocking").distinct(), "outcomes")

    taken: dict[str, DataFrame] = {}
    for name in TABLES:  # parents stand before their children
        ids = judged.where((F.col("table_name") == name) & (F.col("outcome") == "deleted")).select("id")
        for child, column, parent in TAKES:
            if child == name:
                ids = ids.union(tables[name].join(taken[parent].withColumnRenamed("id", column), column, "left_semi").select("id"))
        taken[name] = store(ids.distinct(), f"{name}-taken")
    return judged, {name: tables[name].join(taken[name], "id", "left_anti").select(tables[name].columns) for name in TABLES}
