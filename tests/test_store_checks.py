"""Drift, rejections and blocked deletes against models that go row by row."""

import datetime as dt
from collections import defaultdict

import pytest

from planloom import jobs
from planloom.operators import audit, cascades, drift, load, rejections
from planloom.session import Scratch
from planloom.tables import SCHEMAS, read_table

T0 = dt.datetime(2025, 1, 1)


def test_plan_drift_equals_model(spark, sf001):
    read = lambda name: read_table(spark, sf001, name)
    batch = load.prepare(read("plan_files").dropDuplicates(["plan_id"]), read("plan_rows"), read("disciplines")).batch
    key = lambda r: (r.discipline_id, r.semester, r.s_name)
    newest = {}
    for r in batch.sections.collect():
        newest[key(r)] = max(newest.get(key(r), (-1, -1)), (r.load_seq, r.plan_id))
    planned = {(*key(r), r.t_name, r.a_name): (r.type_id, r.hours, r.control_form_id)
               for r in batch.activities.collect() if newest[key(r)][1] == r.plan_id}
    numbers = {r.id: r.number for r in read("semesters").collect()}
    places = {r.id: (r.discipline_id, numbers.get(r.semester_id), r.name) for r in read("sections").collect()}
    themes = {r.id: (*places[r.section_id], r.name) for r in read("themes").collect() if r.section_id in places}
    stored = {}
    for r in sorted(read("activities").collect(), key=lambda r: -r.id):
        if r.theme_id in themes and themes[r.theme_id][:3] in newest:
            stored[(*themes[r.theme_id], r.name)] = (r.id, (r.type_id, r.hours, r.control_form_id))
    expected = {}
    for place in planned.keys() | stored.keys():
        plan, (activity_id, now) = planned.get(place), stored.get(place, (None, None))
        changed = [c for c, a, b in zip(drift.COMPARED, plan or (), now or ()) if a != b]
        if plan is None or now is None or changed:
            kind = "missing" if now is None else "stale" if plan is None else "changed"
            expected[place] = (kind, changed or None, newest[place[:3]][1], activity_id, plan and plan[1], now and now[1])
    found = jobs.plan_drift(spark, sf001).collect()
    assert len(found) == len(expected) and {r[5] for r in found} == {"missing", "stale", "changed"}
    assert {tuple(r[:5]): tuple(r[5:]) for r in found} == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_deletes_follow_references(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    tables = {name: read_table(spark, folder, name) for name in cascades.TABLES}
    tables["job_ledger"] = audit.job_ledger(read_table(spark, folder, "job_events"))
    rows = {name: table.collect() for name, table in tables.items()}
    below, blockers = defaultdict(list), defaultdict(int)
    for child, column, parent in cascades.TAKES:
        for r in rows[child]:
            below[parent, r[column]].append((child, r.id))
    for source, column, parent in cascades.BLOCKS:
        for r in rows[source]:
            blockers[parent, r[column]] += 1

    def subtree(record):
        return [record] + [deeper for child in below[record] for deeper in subtree(child)]

    every = [("lecturers", r.id) for r in rows["lecturers"]] + [("semesters", r.id) for r in rows["semesters"]]
    requested = [*every, *[("themes", r.id) for r in rows["themes"][::7]], *[("disciplines", r.id) for r in rows["disciplines"][::3]]]
    expected, taken = {}, set()
    for record in requested:
        whole = subtree(record)
        blocking = sum(blockers[r] for r in whole)
        expected[record] = ("blocked" if blocking else "deleted", len(whole), blocking)
        taken |= set() if blocking else set(whole)
    scratch = Scratch(spark, "test")
    outcomes, remaining = cascades.delete_rows(tables, spark.createDataFrame(requested, "table_name STRING, id BIGINT"), scratch.store)
    assert {(r.table_name, r.id): (r.outcome, r.n_rows, r.n_blocking) for r in outcomes.collect()} == expected
    assert {outcome for outcome, _, _ in expected.values()} == {"blocked", "deleted"}
    assert {n for n, _ in taken} >= {"lecturers", "themes", "activities"}
    for name, table in remaining.items():
        assert sorted(r.id for r in table.collect()) == sorted(r.id for r in rows[name] if (name, r.id) not in taken), name


def test_smallest_id_of_an_address_is_in_order(spark, sf001):
    tables = {name: read_table(spark, sf001, name).limit(0) for name in cascades.TABLES}
    people = [(n, "Ім'я", "a@b.cc", "admin") for n in (5, 3, 9)] + [(2, "Ім'я", "c@b.cc", "guest")]
    tables["students"] = spark.createDataFrame(people, SCHEMAS["students"])
    assert sorted(map(tuple, cascades.violating_rows(tables).collect())) == [("students", 2), ("students", 5), ("students", 9)]
