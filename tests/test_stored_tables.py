"""The layout of stored tables, failing summaries, and jobs that no smaller test covers."""

import re
from collections import Counter, defaultdict

import pytest
import regex

from planloom import jobs
from planloom.operators import load
from planloom.tables import read_table


@pytest.fixture
def without_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _shuffled_by(table):
    plan = table._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\((\w+)#", plan)


def test_gate_keeps_whole_plans_apart(spark, sf001):
    rows = read_table(spark, sf001, "plan_rows").distinct().collect()
    blocked = {r.plan_id for r in jobs.plan_issues(spark, sf001).collect() if r.severity == "error"}
    passed = jobs.gate_plans(spark, sf001)
    assert blocked and Counter(passed.collect()) == Counter(r for r in rows if r.plan_id not in blocked)
    run = re.match(r"(.*)/clean/", passed.inputFiles()[0])[1]
    assert Counter(spark.read.parquet(f"{run}/quarantine").collect()) == Counter(r for r in rows if r.plan_id in blocked)
    assert spark.read.parquet(f"{run}/etl_errors").where("error_type = 'validation'").count() == jobs.plan_issues(spark, sf001).count()


def test_latest_activities_equal_model(spark, sf001):
    blocked = {r.plan_id for r in jobs.plan_issues(spark, sf001).collect() if r.severity == "error"}
    semesters = {r.plan_id: r.semester for r in jobs.plan_semester(spark, sf001).collect()}
    places = {(r.plan_id, r.row_number): (r.section, r.theme) for r in jobs.fill_hierarchy(spark, sf001).collect()}
    files = {r.plan_id: r for r in read_table(spark, sf001, "plan_files").collect()}
    found = defaultdict(list)
    for r in jobs.extract_activities(spark, sf001).collect():
        section, theme = places[r.plan_id, r.row_number]
        if r.plan_id in files and r.plan_id not in blocked and section is not None and theme is not None:
            file = files[r.plan_id]
            discipline = 1 if file.discipline_id is None else file.discipline_id
            found[discipline, semesters[r.plan_id], section, theme, r.name].append((file.load_seq, r.row_number, r))
    expected = set()
    for key, rows in found.items():
        winner = max(rows, key=lambda row: row[:2])[2]
        expected.add((*key, winner.plan_id, winner.row_number, winner.type_id, winner.hours, winner.control_form_id, len(rows)))
    latest = jobs.latest_activities(spark, sf001).collect()
    assert len(latest) == len(expected) and set(map(tuple, latest)) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_rule_violations_equal_model(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    ukrainian = "абвгґдеєжзиіїйклмнопрстуфхцчшщьюя"

    def text(value, longest, allowed):
        value = (value or "").strip()
        return ("required" if not value else "length" if not 2 <= len(value) <= longest
                else None if all(c.isspace() or allowed(c) for c in value) else "characters")

    name = lambda value: text(value, 200, lambda c: regex.match(r"[\p{L}\p{N}_\-.,:;'\"()№]", c))
    full_name = lambda value: text(value, 100, lambda c: c.lower() in ukrainian or c in "-'")
    email = lambda value: ("required" if not (value or "").strip() else
                           None if re.fullmatch(r"[\w.%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", value, re.ASCII) else "format")
    checks = {"disciplines": {"name": name}, "lecturers": {"full_name": full_name, "email": email},
              "students": {"full_name": full_name, "email": email}}
    expected = {(table, row.id, field, rule(row[field])) for table, fields in checks.items()
                for row in read_table(spark, folder, table).collect() for field, rule in fields.items() if rule(row[field])}
    found = jobs.text_rule_violations(spark, folder).collect()
    assert {r.rule for r in found} >= {"characters", "format"}
    assert set(map(tuple, found)) == expected
