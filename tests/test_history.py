"""Undoing changes, earlier summaries and unlogged writes against models that go through the log row by row."""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

from planloom import jobs
from planloom.operators import history, load
from planloom.tables import read_table

SINCE = dt.datetime(2025, 1, 15)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def store(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    log = read_table(spark, folder, "change_log")
    by_record = defaultdict(list)
    for row in sorted(log.collect(), key=lambda r: r.id):
        by_record[row.table_name, row.record_id].append(row)
    stored = {name: read_table(spark, folder, name) for name in load.STORED}
    return folder, log, by_record, stored


def rows_by_id(table):
    return {row.id: row.asDict() for row in table.collect()}


def undo_by_hand(by_record, since):
    undone = {}
    for record, rows in by_record.items():
        first = next((i for i, row in enumerate(rows) if row.changed_at >= since), None)
        if first is not None:
            row = rows[first]
            action = "remove" if row.operation == "INSERT" else "restore" if row.old_data is not None else "unknown"
            undone[record] = (action, row.old_data if action == "restore" else None, len(rows) - first)
    return undone


def tables_by_hand(stored, undone):
    tables = {name: rows_by_id(table) for name, table in stored.items()}
    for (name, record_id), (action, image, _) in undone.items():
        if action == "remove":
            tables[name].pop(record_id, None)
        elif action == "restore":
            values = json.loads(image)
            tables[name][record_id] = {c: values.get(c) for c in stored[name].columns} | {"id": record_id}
    return tables


@pytest.mark.parametrize("chunk_rows", [100, 1 << 16])
def test_undone_records(store, chunk_rows):
    _, log, by_record, _ = store
    found = {(r.table_name, r.record_id): (r.action, r.image, r.n_undone)
             for r in history.undone_records(log, SINCE, chunk_rows).collect()}
    assert found == undo_by_hand(by_record, SINCE)


def test_restored_tables_and_their_log(store):
    _, log, by_record, stored = store
    restored = history.restored_tables(stored, history.undone_records(log, SINCE))
    expected = tables_by_hand(stored, undo_by_hand(by_record, SINCE))
    assert {name: rows_by_id(table) for name, table in restored.items()} == expected
    # The logged compensation, applied to the stored tables, gives the restored ones.
    again = {name: rows_by_id(table) for name, table in stored.items()}
    for row in load.change_rows(stored, restored, 0, SINCE).collect():
        if row.operation == "DELETE":
            del again[row.table_name][row.record_id]
        else:
            again[row.table_name][row.record_id] = json.loads(row.new_data)
    assert again == expected


def test_past_summaries_are_computed_one_by_one(spark, store):
    folder, log, _, stored = store
    found = history.summary_history(log, stored, read_table(spark, folder, "disciplines"), [SINCE, dt.datetime(2026, 1, 1)])
    # Nothing is left to join or sort: one task never holds what several moments need.
    assert not {"Join", "Sort", "Exchange"} & set(re.findall("Join|Sort|Exchange", found._jdf.queryExecution().executedPlan().toString()))


def test_unlogged_writes(spark, store):
    folder, log, by_record, stored = store
    current = {name: rows_by_id(table) for name, table in stored.items()}
    unknown, expected = object(), {}
    for (name, record_id), rows in by_record.items():
        def state(row, image, absent):
            return None if row.operation == absent else unknown if image is None else json.loads(image)
        for row, after in zip(rows, [*rows[1:], None]):
            old = state(row, row.new_data, "DELETE")
            new = current[name].get(record_id) if after is None else state(after, after.old_data, "INSERT")
            if unknown in (old, new) or old is new is None:
                continue
            differing = [c for c in stored[name].columns if old and new and old.get(c) != new.get(c)]
            operation = "INSERT" if old is None else "DELETE" if new is None else "UPDATE" if differing else None
            if operation:
                fields = sorted(differing, key=lambda c: (len(c), c)) if operation == "UPDATE" else None
                expected[row.id] = (name, record_id, after and after.id, operation, fields)
    found = {r.after_id: (r.table_name, r.record_id, r.before_id, r.operation, r.changed_fields)
             for r in history.unlogged_writes(log, stored, chunk_rows=100).collect()}
    assert found == expected
    assert jobs.unlogged_writes(spark, folder).count() == len(expected)
