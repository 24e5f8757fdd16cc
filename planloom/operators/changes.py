"""Change data capture over the stored tables and the append-only change log.

The change log holds one row per INSERT (new image), UPDATE (both images
and the changed field names) or DELETE (old image). Images are JSON objects
whose keys are ordered by length, then bytes, with ``": "`` and ``", "``
separators. Changes are derived by comparing snapshots (a full outer join on
id) rather than by triggers, so a batch logs its net effect.

Ordered operations per record (replay, version histories) use aggregates
or chunked scans, so a record that receives a large share of all changes is
never handled by a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scans import DEFAULT_CHUNK_ROWS, chunk_of, ordinal, previous_in_order

LOG_COLUMNS = ["id", "changed_at", "table_name", "operation", "record_id", "old_data", "new_data",
               "changed_fields", "changed_by", "processed", "processed_at"]

# Column types of the tables whose rows the log records.
TABLE_COLUMNS = {
    "themes": [("id", "bigint"), ("name", "string"), ("section_id", "bigint"), ("total_hours", "int")],
    "sections": [("id", "bigint"), ("name", "string"), ("discipline_id", "bigint"),
                 ("semester_id", "bigint")],
    "activities": [("id", "bigint"), ("name", "string"), ("type_id", "bigint"), ("hours", "int"),
                   ("theme_id", "bigint"), ("control_form_id", "bigint")],
    "semesters": [("id", "bigint"), ("number", "int"), ("weeks", "int"), ("hours_per_week", "int")],
}


def key_order(names: list[str]) -> list[str]:
    """JSON image key order: by length, then bytes."""
    return sorted(names, key=lambda k: (len(k.encode()), k.encode()))


def sort_keys(keys: Column) -> Column:
    """Sort an array of key names by length, then bytes (struct order, no comparator)."""
    tagged = F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("k")))
    return F.transform(F.array_sort(tagged), lambda t: t["k"])


def json_value(col: Column) -> Column:
    """One value as JSON text (strings quoted and escaped, null as ``null``)."""
    j = F.to_json(F.array(col))
    return j.substr(F.lit(2), F.length(j) - 2)


def json_image(columns: list[str]) -> Column:
    """Row image as a JSON object with keys in image order."""
    parts = [F.concat(F.lit(f'"{c}": '), json_value(F.col(c))) for c in key_order(columns)]
    return F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))


def parse_image(col: Column) -> Column:
    """Image as a map from keys to values as JSON text, so texts stay quoted."""
    return F.transform_values(F.from_json(col, "map<string,variant>"), lambda _, value: F.to_json(value))


def values_differ(a: Column, b: Column) -> Column:
    """Null-safe inequality of two JSON value texts; numbers compare by value."""
    a, b = (F.coalesce(value, F.lit("null")) for value in (a, b))
    same_number = a.try_cast("decimal(38,18)") == b.try_cast("decimal(38,18)")
    return (a != b) & ~F.coalesce(same_number, F.lit(False))


def differing_keys(old_map: Column, new_map: Column) -> Column:
    """Keys of either image whose values differ (a missing key equals null), in key order."""
    empty = F.array().cast("array<string>")
    keys = F.array_distinct(F.concat(F.coalesce(F.map_keys(old_map), empty),
                                     F.coalesce(F.map_keys(new_map), empty)))
    changed = F.filter(keys, lambda k: values_differ(F.try_element_at(old_map, k),
                                                     F.try_element_at(new_map, k)))
    return sort_keys(changed)


def replay(change_log: DataFrame, table_name: str = "themes") -> DataFrame:
    """Rebuild a table from its logged changes applied in id order.

    A record's state is its last change: an aggregate per record, which
    partial aggregation keeps cheap even for a very busy record.
    """
    cols = TABLE_COLUMNS[table_name]
    schema = ", ".join(f"{n} {t}" for n, t in cols)
    last = (change_log.filter(F.col("table_name") == table_name)
            .groupBy("record_id")
            .agg(F.max(F.struct("id", "operation", "new_data")).alias("last")))
    live = last.filter(F.col("last.operation") != "DELETE")
    image = F.from_json(F.col("last.new_data"), schema)
    return live.select(F.col("record_id").alias("id"),
                       *[image[n].alias(n) for n, _ in cols if n != "id"])


def changed_rows(log: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows of table ``name`` that ``log`` (one change per record) sets, and the ids of those that it deletes."""
    own = log.where(F.col("table_name") == name)
    columns = TABLE_COLUMNS[name]
    image = F.from_json("new_data", ", ".join(f"{n} {t}" for n, t in columns))
    rows = own.where("operation <> 'DELETE'").select(F.col("record_id").alias("id"),
                                                     *[image[n].alias(n) for n, _ in columns if n != "id"])
    return rows, own.where("operation = 'DELETE'").select(F.col("record_id").alias("id"))


def set_rows(table: DataFrame, rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``table`` with ``rows`` in place of those of the same ids, and without the ids in ``gone``."""
    kept = table.join(rows.select("id").union(gone.select("id")), "id", "left_anti")
    return kept.select(table.columns).unionByName(rows.select(table.columns))


def capture_changes(old: DataFrame, new: DataFrame, table_name: str,
                    columns: list[str] | None = None) -> DataFrame:
    """Net changes between two snapshots of one table, as change-log rows.

    INSERT for ids only in ``new``, DELETE for ids only in ``old``, UPDATE
    when any column differs (nulls equal); identical rows give nothing.
    """
    columns = columns or [n for n, _ in TABLE_COLUMNS[table_name]]
    o = old.select(F.lit(True).alias("__in_old"), *[F.col(c).alias(f"o_{c}") for c in columns])
    n = new.select(F.lit(True).alias("__in_new"), *[F.col(c).alias(f"n_{c}") for c in columns])
    j = o.join(n, o["o_id"] == n["n_id"], "full_outer")
    in_old = F.coalesce(F.col("__in_old"), F.lit(False))
    in_new = F.coalesce(F.col("__in_new"), F.lit(False))
    ordered = key_order(columns)
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in ordered]))
    op = (F.when(in_new & ~in_old, "INSERT").when(in_old & ~in_new, "DELETE")
          .when(F.size(diffs) > 0, "UPDATE"))
    old_img = F.concat(F.lit("{"), F.concat_ws(", ", *[
        F.concat(F.lit(f'"{c}": '), json_value(F.col(f"o_{c}"))) for c in ordered]), F.lit("}"))
    new_img = F.concat(F.lit("{"), F.concat_ws(", ", *[
        F.concat(F.lit(f'"{c}": '), json_value(F.col(f"n_{c}"))) for c in ordered]), F.lit("}"))
    return (j.withColumn("operation", op).filter(F.col("operation").isNotNull())
            .select(F.lit(table_name).alias("table_name"), "operation",
                    F.coalesce(F.col("n_id"), F.col("o_id")).cast("bigint").alias("record_id"),
                    F.when(in_old, old_img).alias("old_data"),
                    F.when(in_new, new_img).alias("new_data"),
                    F.when(F.col("operation") == "UPDATE", diffs).alias("changed_fields")))


def _with_parsed(rows: DataFrame, old: str, new: str) -> DataFrame:
    """Add both images as maps, each parsed once; images that are equal as text are not parsed."""
    differ = ~F.col(old).eqNullSafe(F.col(new))
    return rows.withColumns({"old_map": F.when(differ, parse_image(F.col(old))), "new_map": F.when(differ, parse_image(F.col(new)))})


def changed_fields(change_log: DataFrame) -> DataFrame:
    """Recompute each UPDATE's changed fields from its images and compare to the stored list."""
    upd = _with_parsed(change_log.filter(F.col("operation") == "UPDATE"), "old_data", "new_data")
    computed = differing_keys(F.col("old_map"), F.col("new_map"))
    stored = F.col("changed_fields")
    agrees = (F.when(stored.isNull(), F.size(F.col("computed")) == 0)
              .otherwise(stored == F.col("computed")))
    return upd.select("id", computed.alias("computed"), "changed_fields").select(
        "id", "computed", agrees.alias("agrees"))


def record_histories(change_log: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every logged version of every record, with fields changed since the previous one."""
    image = F.when(F.col("operation") != "DELETE", F.col("new_data"))
    rows = (change_log.select("id", "table_name", "record_id", "operation", image.alias("image"))
            .withColumn("chunk", chunk_of("id", chunk_rows)))
    group = ["table_name", "record_id"]
    numbered = ordinal(rows, group, ["id"], "chunk", "version")
    with_prev = previous_in_order(numbered, group, "id", "chunk",
                                  F.struct(F.col("image").alias("image")), "prev")
    parsed = _with_parsed(with_prev.withColumn("before", F.col("prev.image")), "before", "image")
    changed = F.when(F.col("version") > 1, differing_keys(F.col("old_map"), F.col("new_map")))
    return parsed.select("table_name", "record_id", "version", "id", "operation", "image",
                            changed.alias("changed"))


def recent_changes(change_log: DataFrame, limit: int = 50, table_name: str | None = None,
                   operation: str | None = None) -> DataFrame:
    """Newest changes first (ties by id), optionally of one table and operation: a top-k."""
    df = change_log
    if table_name is not None:
        df = df.filter(F.col("table_name") == table_name)
    if operation is not None:
        df = df.filter(F.col("operation") == operation)
    return (df.orderBy(F.desc("changed_at"), F.desc("id")).limit(limit)
            .select("id", "changed_at", "table_name", "operation", "record_id", "old_data",
                    "new_data", "changed_fields"))


def mark_processed(change_log: DataFrame, ids: DataFrame, now: dt.datetime) -> DataFrame:
    """Acknowledge the listed rows that are still unprocessed.

    Adds ``newly_marked``; rows already processed keep both values.
    """
    listed = ids.select(F.col("id").alias("__id")).distinct().withColumn("__listed", F.lit(True))
    j = change_log.join(listed, change_log.id == listed.__id, "left")
    newly = F.coalesce(F.col("__listed"), F.lit(False)) & ~F.coalesce(F.col("processed"), F.lit(False))
    now_lit = F.lit(now).cast("timestamp_ntz")
    return j.select(
        *[F.when(newly, F.lit(True)).otherwise(F.col("processed")).alias(c) if c == "processed"
          else F.when(newly, now_lit).otherwise(F.col("processed_at")).alias(c) if c == "processed_at"
          else F.col(c) for c in LOG_COLUMNS],
        newly.alias("newly_marked"))


def unprocessed_counts(change_log: DataFrame) -> DataFrame:
    return (change_log.filter(F.col("processed") == F.lit(False))
            .groupBy("table_name", "operation")
            .agg(F.count(F.lit(1)).alias("unprocessed_count")))


def expired(now: dt.datetime, days: int) -> Column:
    """Processed rows whose processed_at is strictly before ``now - days``."""
    cutoff = F.lit(now).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    return F.coalesce((F.col("processed") == F.lit(True)) & (F.col("processed_at") < cutoff),
                      F.lit(False))


def expire_changes(change_log: DataFrame, now: dt.datetime, days: int = 30) -> DataFrame:
    """The log without expired rows (null processed_at is kept)."""
    return change_log.filter(~expired(now, days))


def consume_changes(change_log: DataFrame, now: dt.datetime, days: int = 30) -> DataFrame:
    """Acknowledge every unprocessed row, then drop expired ones; idempotent for one ``now``."""
    unprocessed = ~F.coalesce(F.col("processed"), F.lit(False))
    now_lit = F.lit(now).cast("timestamp_ntz")
    acked = change_log.select(
        *[F.when(unprocessed, F.lit(True)).otherwise(F.col("processed")).alias(c) if c == "processed"
          else F.when(unprocessed, now_lit).otherwise(F.col("processed_at")).alias(c)
          if c == "processed_at" else F.col(c) for c in LOG_COLUMNS])
    return expire_changes(acked, now, days)


UNPROCESSED_COUNTS_SQL = """
SELECT table_name, operation, COUNT(*)::BIGINT AS unprocessed_count
FROM change_log WHERE processed = false GROUP BY table_name, operation
"""

RECENT_CHANGES_SQL = """
SELECT id, changed_at, table_name, operation, record_id, old_data, new_data, changed_fields
FROM change_log ORDER BY changed_at DESC, id DESC LIMIT 50
"""

EXPIRE_CHANGES_SQL = """
SELECT id, changed_at, processed_at FROM change_log
WHERE NOT COALESCE(processed = true AND processed_at < TIMESTAMP '2025-02-15 00:00:00' - INTERVAL 30 DAY,
                   false)
"""

REPLAY_THEMES_SQL = """
WITH last AS (
  SELECT record_id, arg_max({'op': operation, 'img': new_data}, id) AS l
  FROM change_log WHERE table_name = 'themes' GROUP BY record_id)
SELECT record_id AS id, json_extract_string(l.img, '$.name') AS name,
  TRY_CAST(json_extract(l.img, '$.section_id') AS BIGINT) AS section_id,
  TRY_CAST(json_extract(l.img, '$.total_hours') AS INTEGER) AS total_hours
FROM last WHERE l.op <> 'DELETE'
"""
