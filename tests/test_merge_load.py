import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from planloom.operators import audit, changes, load
from planloom.plans import hours, sheet
from planloom.tables import SCHEMAS

from .sheets import EDGE_PLAN, HEADER, PLAN_ROWS_SCHEMA, sheet_rows

FILES = "plan_id BIGINT, path STRING, discipline_id BIGINT, user_id BIGINT, load_seq BIGINT, task_id STRING, submitted_at TIMESTAMP_NTZ"
T0 = dt.datetime(2025, 1, 1)


def _empty(spark):
    return {
        "semesters": spark.createDataFrame([(i, i, 17, 10) for i in range(1, 13)],
                                           "id BIGINT, number INT, weeks INT, hours_per_week INT"),
        "sections": spark.createDataFrame([], "id BIGINT, name STRING, discipline_id BIGINT, semester_id BIGINT"),
        "themes": spark.createDataFrame([], "id BIGINT, name STRING, section_id BIGINT, total_hours INT"),
        "activities": spark.createDataFrame(
            [], "id BIGINT, name STRING, type_id BIGINT, hours INT, theme_id BIGINT, control_form_id BIGINT"),
    }


def _inputs(spark, plans, files, tables):
    rows = []
    for pid, grid in plans.items():
        rows += sheet_rows(pid, grid)
    return load.Inputs(
        plan_files=spark.createDataFrame(files, FILES),
        plan_rows=spark.createDataFrame(rows, PLAN_ROWS_SCHEMA),
        disciplines=spark.createDataFrame([(1, "Бази даних", 3, None, 1)],
                                          "id BIGINT, name STRING, course INT, ects_credits DECIMAL(4,1), lecturer_id BIGINT"),
        **tables)


def test_edge_plan_loads_then_reloads(spark, scratch_dir):
    files = [(7, "/up/plan.xlsx", None, 1, 1, "t-7", T0)]
    first = load.load_plans(spark, _inputs(spark, {7: EDGE_PLAN}, files, _empty(spark)), f"{scratch_dir}/a", T0)
    r = first.collect()[0]
    assert (r.status, r.records_created, r.records_updated, r.records_processed) == ("completed", 9, 1, 10)
    acts = {(a.name, a.hours, a.control_form_id) for a in spark.read.parquet(f"{scratch_dir}/a/tables/activities").collect()}
    assert ("Лекція 1", 4, None) in acts and ("Практична 1", 1, 2) in acts
    themes = spark.read.parquet(f"{scratch_dir}/a/tables/themes").collect()
    assert sorted(t.total_hours for t in themes) == [0, 2, 9]
    sums = spark.read.parquet(f"{scratch_dir}/a/summaries/theme_summary")
    t1 = sums.filter((F.col("stored_total_hours") == 9)).collect()[0]
    assert t1.calculated_total_hours == 5
    inputs2 = load.next_inputs(spark, _inputs(spark, {7: EDGE_PLAN}, files, _empty(spark)), f"{scratch_dir}/a")
    second = load.load_plans(spark, inputs2, f"{scratch_dir}/b", T0).collect()[0]
    assert (second.records_created, second.records_updated, second.records_processed) == (0, 7, 7)
    assert spark.read.parquet(f"{scratch_dir}/b/change_log").count() == 0


def _unread(table):
    return table.where(F.raise_error(F.lit("this table should not be read")).isNull())


def test_failed_plans_change_nothing(spark, scratch_dir):
    bad = HEADER + [("РОЗДІЛ 1. А", None, None, None, None, None), ("Тема 1", None, None, None, None, None),
                    ("Лекція 1", -2, 0, 0, 0, None)]
    one_word = HEADER + [("РОЗДІЛ", None, None, None, None, None), ("Тема 1", None, None, None, None, None)]
    files = [(1, "/x/bad.xlsx", None, 1, 1, "t1", T0), (2, "/x/one.xlsx", None, 1, 2, "t2", T0),
             (3, "/x/plan.csv", None, 1, 3, "t3", T0), (4, "/x/none.xlsx", None, 1, 4, "t4", T0),
             (5, "/x/ok.xlsx", 99, 1, 5, "t5", T0)]
    plans = {1: bad, 2: one_word, 3: EDGE_PLAN, 5: EDGE_PLAN}
    out = load.load_plans(spark, _inputs(spark, plans, files, _empty(spark)), scratch_dir, T0)
    got = {r.plan_id: (r.status, r.error_count, r.records_created) for r in out.collect()}
    assert got == {1: ("failed", 1, None), 2: ("failed", 0, None), 3: ("failed", 0, None),
                   4: ("failed", 0, None), 5: ("failed", 0, None)}
    assert spark.read.parquet(f"{scratch_dir}/tables/sections").count() == 0
    log = spark.read.parquet(f"{scratch_dir}/etl_errors")
    assert log.filter(F.col("error_type") == "parse").count() == 2
    ledger = {r.task_id: r.status for r in spark.read.parquet(f"{scratch_dir}/job_ledger").collect()}
    assert set(ledger.values()) == {"failed"} and len(ledger) == 5


def test_second_load_changes_nothing(spark, sf001, scratch_dir):
    loaded = load.load_twice(spark, load.read_inputs(spark, sf001), scratch_dir, T0).collect()
    done = [r for r in loaded if r.status == "completed"]
    assert done and sum(r.first_created for r in done) > 0
    assert all((r.records_created, r.records_processed) == (0, r.records_updated) for r in done)
    assert all(r.change_rows == 0 for r in loaded)
    assert load.changes_by_plan(spark, f"{scratch_dir}/first").count() > 0
    for name in load.STORED:
        a, b = (spark.read.parquet(f"{scratch_dir}/{run}/tables/{name}") for run in ("first", "second"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_recovery_takes_what_was_not_completed(spark, scratch_dir):
    files = [(n, f"/up/{n}.xlsx", None, 1, n, f"t{n}", T0) for n in range(1, 6)]
    inputs = _inputs(spark, {n: EDGE_PLAN for n in (1, 2, 3, 5)}, files, _empty(spark))
    event = lambda n, task, status, error=None: (n, task, f"/up/{task}.xlsx", None, 1, status, T0, *[None] * 5, error)
    events = [event(1, "t1", "completed"), event(2, "t2", "running"), event(3, "t3", "failed", "ERROR: File NOT found: x"),
              event(4, "t4", "failed", "Out of memory")]  # t5 never began, and plan 4 has no rows
    ledger = audit.job_ledger(spark.createDataFrame(events, SCHEMAS["job_events"]))
    outcome = lambda rows: {r.plan_id: (r.old_status, r.outcome, r.records_created) for r in rows.collect()}
    first = load.recover_runs(spark, inputs, ledger, f"{scratch_dir}/a", T0)
    assert outcome(first) == {2: ("running", "completed", 9), 3: ("failed", "skipped", None), 4: ("failed", "failed", None),
                              5: (None, "completed", 0)}
    again = load.recover_runs(spark, load.next_inputs(spark, inputs, f"{scratch_dir}/a"), spark.read.parquet(f"{scratch_dir}/a/ledger"),
                              f"{scratch_dir}/b", T0)
    assert outcome(again) == {3: ("failed", "skipped", None), 4: ("failed", "failed", None)}


def test_new_rows_are_logged_without_meeting_the_old_table(spark):
    columns = "id BIGINT, name STRING, section_id BIGINT, total_hours INT"
    before = {name: spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in changes.TABLE_COLUMNS[name])) for name in load.STORED}
    before["themes"] = spark.createDataFrame([(1, "a", 1, 2), (2, "b", 1, 2), (5, "c", 1, 2)], columns)
    after = {**before, "themes": spark.createDataFrame([(1, "a", 1, 2), (3, "d", 1, 2), (5, "c", 1, 4), (6, "e", 1, 2)], columns)}
    log = load.change_rows(before, after, 10, T0).collect()
    assert {(r.operation, r.record_id) for r in log} == {("DELETE", 2), ("INSERT", 3), ("UPDATE", 5), ("INSERT", 6)}
    assert sorted(r.id for r in log) == [11, 12, 13, 14]


def test_a_load_sums_the_themes_of_a_sheet_once(spark, monkeypatch):
    calls = []
    summed = hours.theme_hours_dec
    monkeypatch.setattr(hours, "theme_hours_dec", lambda rows: calls.append(1) or summed(rows))
    files = spark.createDataFrame([(7, "a.xlsx", 1, None, 1, "t", T0)], FILES)
    rows = spark.createDataFrame(sheet_rows(7, EDGE_PLAN), PLAN_ROWS_SCHEMA)
    load.prepare(files, rows, spark.createDataFrame([(1,)], "id BIGINT")).reports().collect()
    assert len(calls) == 1
