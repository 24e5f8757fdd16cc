import datetime as dt

import pytest
from pyspark.sql import functions as F

from planloom.functions import rules as R
from planloom.operators import audit, records

EVENTS = ("event_id BIGINT, task_id STRING, input_file STRING, discipline_id BIGINT, user_id BIGINT, "
          "status STRING, event_at TIMESTAMP_NTZ, records_processed INT, records_created INT, "
          "records_updated INT, records_skipped INT, result_summary STRING, error_message STRING")


def _t(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


def test_job_ledger_folding(spark):
    ev = spark.createDataFrame([
        (1, "a", r"D:\load\rivers.xlsx", None, 7, "pending", _t(10, 0), None, None, None, None, None, None),
        (2, "a", r"D:\load\rivers.xlsx", None, 7, "pending", _t(10, 0), None, None, None, None, None, None),
        (3, "a", "x", None, 7, "running", _t(10, 0), None, None, None, None, None, None),
        (4, "a", "x", None, 7, "completed", _t(10, 2, 30), 10, 4, 6, 0, '{"k": 1}', None),
        (5, "b", "/d/b.xlsx", 3, None, "running", _t(9, 0), None, None, None, None, None, None),
        (6, "b", "/d/b.xlsx", 3, None, "failed", _t(9, 1), None, None, None, None, None, "x" * 3000),
        (7, "c", "c.xlsx", 1, 1, "pending", _t(8, 0), None, None, None, None, None, None),
    ], EVENTS)
    ledger = {r.task_id: r for r in audit.job_ledger(ev).collect()}
    a = ledger["a"]
    assert (a.input_file, a.status, a.records_processed, a.records_created) == ("rivers.xlsx", "completed", 10, 4)
    assert a.created_at == _t(10, 0) and a.completed_at == _t(10, 2, 30)
    assert ledger["b"].status == "failed" and len(ledger["b"].error_message) == 2000
    assert ledger["c"].completed_at is None
    details = {r.task_id: r for r in audit.job_details(audit.job_ledger(ev)).collect()}
    assert details["a"].duration_seconds == 150.0 and details["c"].duration_seconds is None
    status = {r.task_id: r for r in audit.job_status(audit.job_ledger(ev)).collect()}
    assert status["a"].progress == 100 and status["a"].statistics.records_updated == 6
    assert status["b"].progress == 0 and status["b"].statistics is None
    assert status["c"].progress == 50
    jobs = audit.list_jobs(audit.job_ledger(ev)).collect()
    assert [(r.position, r.task_id) for r in jobs] == [(1, "a"), (2, "b"), (3, "c")]


def test_session_errors_and_recent(spark):
    schema = ("id BIGINT, timestamp TIMESTAMP_NTZ, error_type STRING, severity STRING, row_number INT, "
              "field_name STRING, message STRING, source_data STRING, etl_session_id STRING, "
              "file_name STRING, stack_trace STRING, resolved BOOLEAN")
    errs = spark.createDataFrame([
        (1, _t(1, 0), "validation", "warning", 5, "total", "m1", "hour_mismatch", "s1", "f", None, False),
        (2, _t(1, 0), "validation", "error", 6, "total", "m2", "negative_hours", "s1", "f", None, False),
        (3, _t(2, 0), "database", "error", None, None, "m3", None, "s2", "g", "trace", False),
    ], schema)
    s1 = audit.session_errors(errs, "s1").collect()
    assert [(r.position, r.id) for r in s1] == [(1, 2), (2, 1)]
    recent = audit.recent_errors(errs, 50, "error").collect()
    assert [(r.position, r.id) for r in recent] == [(1, 3), (2, 2)]
    rep = {r.session_id: r.report for r in audit.error_reports(errs).collect()}
    assert rep["s1"].split("\n")[0] == "Run s1: 1 errors, 1 warnings, 0 notes"
    assert rep["s1"].index("m2") < rep["s1"].index("m1")


def _outcomes(spark, rule, values):
    numbered = spark.createDataFrame(list(enumerate(values)), "n INT, value STRING")
    return [r.outcome for r in numbered.select("n", rule(F.col("value")).alias("outcome")).orderBy("n").collect()]


def _printable_ascii():
    return [chr(code) for code in range(0x21, 0x7F)]


@pytest.mark.parametrize("rule, longest", [(R.name_rule, 200), (R.full_name_rule, 100)])
def test_lengths_of_names(spark, rule, longest):
    lengths = [0, 1, 2, longest, longest + 1]
    expected = ["required", "length", None, None, "length"]
    assert _outcomes(spark, rule, ["ґ" * n for n in lengths]) == expected
    assert _outcomes(spark, rule, [f"\u00a0{'ґ' * n}\t" for n in lengths]) == expected
    assert _outcomes(spark, rule, [None]) == ["required"]


def test_characters_of_names(spark):
    """One character at a time between two letters that pass."""
    letters = [c for c in _printable_ascii() if c.isalnum()]
    allowed = [*letters, *"_-.,:;'\"()№ ґЯъé７"]
    signs = [c for c in _printable_ascii() if c not in allowed]
    for rule, passing, failing in ((R.name_rule, allowed, signs),
                                   (R.full_name_rule, [*"-' ґҐєЄіІїЇщьюя"], [*letters, *signs, *"ъыэёЪЫЭЁ_.№"])):
        assert set(_outcomes(spark, rule, [f"д{c}д" for c in passing])) == {None}
        assert set(_outcomes(spark, rule, [f"д{c}д" for c in failing])) == {"characters"}


def test_characters_of_addresses(spark):
    """Each part of an address takes its own characters; no part may be left out."""
    for place, allowed in (("q{}q@q.qq", "._%+-"), ("q@q{}q.qq", ".-"), ("q@q.q{}q", "")):
        outcomes = dict(zip(_printable_ascii(), _outcomes(spark, R.email_rule, [place.format(c) for c in _printable_ascii()])))
        passing = {c for c, outcome in outcomes.items() if outcome is None}
        letters = {c for c in outcomes if c.isalpha() or c.isdigit() and place != "q@q.q{}q"}
        # A dot or a second @ in the last part begins a new part, which is then too short or one too many.
        assert passing == letters | set(allowed)
    assert _outcomes(spark, R.email_rule, ["@q.qq", "q@.qq", "q@qqq", "q@q.q", "q@q.", " q@q.qq", " ", None]) == [
        "format", "format", "format", "format", "format", "format", "required", "required"]


def test_discipline_checks(spark):
    d = spark.createDataFrame([(1, "Гідрологія", 3, 5.0, 1), (2, "Гідрологія", 3, None, None),
                               (3, "X", 0, 0.1, 0), (4, "Курс", 7, 31.0, 2), (5, "Курс", 6, 30.0, 1)],
                              "id BIGINT, name STRING, course INT, ects_credits DOUBLE, lecturer_id BIGINT")
    d = d.withColumn("ects_credits", F.col("ects_credits").cast("decimal(4,1)"))
    got = {r.id: list(r.failed_fields) for r in records.check_disciplines(d).collect()}
    assert got == {1: [], 2: ["ects_credits", "lecturer_id"], 3: ["name", "course", "ects_credits", "lecturer_id"],
                   4: ["course", "ects_credits"], 5: []}
