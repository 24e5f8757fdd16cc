"""Going back in the change log: undoing changes, earlier states, and writes that the log missed.

The order of changes is that of their ids, never of their times. Order per record is
followed by chunked scans (``functions.scans``), so a record that receives a
large share of all changes is spread over tasks.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scans import DEFAULT_CHUNK_ROWS, chunk_of, prefix_scan, previous_in_order
from ..session import materialize, run_concurrently
from . import changes, summaries

RECORD = ["table_name", "record_id"]


def undone_records(change_log: DataFrame, since: dt.datetime, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """What undoing all changes since a moment does to each record touched since then.

    The first undone change of a record is the one with the smallest id among
    those at or after ``since``; all with greater ids are undone with it, however early
    their time. Returns table_name, record_id, action ('remove' what was inserted, 'restore' the image
    before the first undone change, or 'unknown' if it has none), image and n_undone.
    """
    log = (change_log.select("id", *RECORD, "operation", "old_data", "changed_at")
           .withColumn("chunk", chunk_of("id", chunk_rows)))
    from_here = F.when(F.col("changed_at") >= F.lit(since).cast("timestamp_ntz"), F.col("id"))
    undone = prefix_scan(log, RECORD, ["id"], "chunk", [("first_id", "min", from_here)]).where("first_id IS NOT NULL")
    first = F.min(F.struct("id", "operation", "old_data"))
    return (undone.groupBy(*RECORD).agg(first.alias("first"), F.count("*").alias("n_undone"))
            .select(*RECORD, *_undoing(F.col("first")), "n_undone"))


def _undoing(first: Column) -> list[Column]:
    """What undoing a record's changes from ``first`` on does to it: action and image."""
    is_insert, image = first["operation"] == "INSERT", first["old_data"]
    return [F.when(is_insert, "remove").when(image.isNotNull(), "restore").otherwise("unknown").alias("action"),
            F.when(is_insert, None).otherwise(image).alias("image")]


def restored_tables(stored: dict[str, DataFrame], undone: DataFrame) -> dict[str, DataFrame]:
    """The ``stored`` tables after the actions in ``undone``; records whose state is unknown stay as they are."""
    steps = undone.where("action <> 'unknown'").select(
        *RECORD, F.when(F.col("action") == "remove", "DELETE").otherwise("UPDATE").alias("operation"), F.col("image").alias("new_data"))
    return {name: changes.set_rows(table, *changes.changed_rows(steps, name)) for name, table in stored.items()}


def summary_history(change_log: DataFrame, stored: dict[str, DataFrame], disciplines: DataFrame,
                    moments: list[dt.datetime]) -> DataFrame:
    """Every section's summary at each of a few moments, from the tables as they were then.

    Disciplines are not logged and count as they are stored. The log is read once: for each record,
    one aggregate finds the first change since every moment. Each moment's summary is stored on its own, as
    a union of all would be computed in the same tasks and need the memory of all moments at once.
    """
    since = {moment: F.col("changed_at") >= F.lit(moment).cast("timestamp_ntz") for moment in moments}
    change = F.struct("id", "operation", "old_data")
    firsts = materialize(change_log.where(since[min(moments)]).groupBy(*RECORD).agg(
        *[F.min(F.when(later, change)).alias(f"first_{n}") for n, later in enumerate(since.values())]), "first-changes")

    def at(moment: dt.datetime) -> DataFrame:
        first = F.col(f"first_{list(since).index(moment)}")
        undone = firsts.where(first.isNotNull()).select(*RECORD, *_undoing(first))
        tables = restored_tables(stored, undone) | {"disciplines": disciplines}
        summary = summaries.STORED_SUMMARIES["section_summary"](tables).drop("semester_id", "discipline_id")
        return materialize(summary.select(F.lit(moment).cast("timestamp_ntz").alias("moment"), "*"), "past-summary")
    return reduce(DataFrame.unionByName, run_concurrently([lambda moment=moment: at(moment) for moment in moments]))


def _exact_value(image: Column, column: str) -> Column:
    """A value of an image as JSON text; null for JSON null and for a missing key."""
    return F.nullif(F.to_json(F.try_variant_get(image, f"$.{column}", "variant")), F.lit("null"))


def _states(log: DataFrame) -> DataFrame:
    """State before and after each change: known, there, and its values by column."""
    def state(image: str, absent: str) -> Column:
        gone = F.col("operation") == absent
        return F.struct((gone | F.col(image).isNotNull()).alias("known"), (~gone).alias("there"),
                        F.when(~gone, F.col(image)).alias("image"))
    return log.select("id", *RECORD, state("old_data", "INSERT").alias("before"), state("new_data", "DELETE").alias("after"))


def unlogged_writes(change_log: DataFrame, stored: dict[str, DataFrame], chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Gaps in the log: places where a record's state after a change is not its state before the next.

    The stored row counts as the state after a record's last change. Returns table_name,
    record_id, after_id and before_id (the changes around the gap, the latter null at the stored
    row), operation (what happened unlogged) and changed_fields of an UPDATE. Unknown
    states (a null image of a record that exists) give no gap, and records without log rows none either.
    """
    states = _states(change_log).withColumn("chunk", chunk_of("id", chunk_rows))
    linked = previous_in_order(states, RECORD, "id", "chunk", F.struct("id", "after"), "previous")
    inner = linked.where("previous IS NOT NULL").select(
        *RECORD, F.col("previous.id").alias("after_id"), F.col("id").alias("before_id"), F.col("previous.after").alias("old"),
        F.col("before").alias("new"))
    last = states.groupBy(*RECORD).agg(F.max(F.struct("id", "after")).alias("last"))
    gaps = [_gaps(inner.where(F.col("table_name") == name).unionByName(_at_stored_row(last, name, table)), name)
            for name, table in stored.items()]
    return reduce(DataFrame.unionByName, gaps)


def _at_stored_row(last: DataFrame, name: str, table: DataFrame) -> DataFrame:
    row = table.select(F.col("id").alias("record_id"), changes.json_image([c for c, _ in changes.TABLE_COLUMNS[name]]).alias("now"))
    there = F.col("now").isNotNull()
    return last.where(F.col("table_name") == name).join(row, "record_id", "left").select(
        *RECORD, F.col("last.id").alias("after_id"), F.lit(None).cast("bigint").alias("before_id"), F.col("last.after").alias("old"),
        F.struct(F.lit(True).alias("known"), there.alias("there"), F.col("now").alias("image")).alias("new"))


def _gaps(pairs: DataFrame, name: str) -> DataFrame:
    """The pairs of states of table ``name`` that differ, and how."""
    columns = changes.key_order([c for c, _ in changes.TABLE_COLUMNS[name]])
    parsed = pairs.where("old.known AND new.known").select(
        "*", *[F.try_parse_json(f"{side}.image").alias(f"{side}_image") for side in ("old", "new")])
    differing = F.array_compact(F.array(*[
        F.when(~_exact_value(F.col("old_image"), c).eqNullSafe(_exact_value(F.col("new_image"), c)), F.lit(c)) for c in columns]))
    found = parsed.select(*RECORD, "after_id", "before_id", "old", "new", differing.alias("differing"))
    operation = (F.when(F.col("new.there") & ~F.col("old.there"), "INSERT").when(F.col("old.there") & ~F.col("new.there"), "DELETE")
                 .when(F.col("old.there") & (F.size("differing") > 0), "UPDATE"))
    return (found.withColumn("operation", operation).where("operation IS NOT NULL")
            .select(*RECORD, "after_id", "before_id", "operation",
                    F.when(F.col("operation") == "UPDATE", F.col("differing")).alias("changed_fields"),
                    F.col("old.image").alias("old_data"), F.col("new.image").alias("new_data")))
