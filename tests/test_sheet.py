import random
from collections import defaultdict

import pytest

from planloom.plans import hours, quality, sheet
from planloom.tables import read_table

from .sheets import EDGE_PLAN, HEADER, PLAN_ROWS_SCHEMA, model_plan, random_plan, sheet_rows


def _rows(spark, plans):
    data = []
    for pid, rows in plans.items():
        data += sheet_rows(pid, rows)
    return spark.createDataFrame(data, PLAN_ROWS_SCHEMA)


def test_random_plans_match_the_model(spark):
    rng = random.Random(11)
    plans = {plan_id: random_plan(rng, rng.randrange(60)) for plan_id in range(40)}
    rows = _rows(spark, plans)
    whole = sheet.sheet(rows, chunk_rows=16)
    found = {(r.plan_id, r.section, r.theme): (r.total, r.lectures, r.practical, r.lab, r.self)
             for r in hours.theme_hours(whole).collect()}
    semesters = {r.plan_id: r.semester for r in sheet.plan_semester(rows).collect()}
    expected = {}
    for plan_id, plan in plans.items():
        _, sums, semester = model_plan(sheet_rows(plan_id, plan))
        expected |= {(plan_id, *labels): tuple(hours) for labels, hours in sums.items()}
        assert semesters[plan_id] == semester
    assert found == expected


@pytest.mark.parametrize("chunk_rows", [3, 1 << 16])
def test_edge_plan_report(spark, chunk_rows):
    pr = _rows(spark, {7: EDGE_PLAN})
    sh = sheet.sheet(pr, chunk_rows)
    assert sheet.plan_semester(pr).collect()[0].semester == 3
    verdict = quality.plan_verdicts(pr).collect()[0]
    assert verdict.is_valid and verdict.warning_count == 1
    rep = hours.structure_report(hours.reportable(sh), chunk_rows).orderBy("position").collect()
    body = [(r.label, r.total, r.lectures, r.practical, r.lab, r.individual, r.self)
            for r in rep if r.row_kind != "heading"]
    assert body == [
        ("Тема 1", 9.5, 6.0, 1.5, 0.0, 0.0, 0.0),
        ("Разом за розділом 1", 9.5, 6.0, 1.5, 0.0, 0.0, 0.0),
        ("Тема 1", 2.0, 0.0, 0.0, 2.0, 0.0, 0.0),
        ("Тема 2", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("Разом за розділом 2", 2.0, 0.0, 0.0, 2.0, 0.0, 0.0),
        ("Разом за розділом 3", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("ВСЬОГО ПО НАВЧАЛЬНІЙ ДИСЦИПЛІНІ:", 12.5, 7.0, 1.5, 2.0, 0.0, 1.0),
    ]
    assert [r.position for r in rep] == list(range(1, len(rep) + 1))
    kinds = [r.row_kind for r in rep]
    assert kinds.count("heading") == 3


def test_edge_plan_activities(spark):
    pr = _rows(spark, {7: EDGE_PLAN})
    acts = sheet.extract_activities(pr).orderBy("row_number").collect()
    got = [(a.name, a.type_id, a.hours, a.row_total, a.control_form_id) for a in acts]
    assert got == [
        ("Лекція 0", 1, 1, 1.0, None),
        ("Лекція 1", 1, 2, 3.0, 1),
        ("Практична 1", 2, 1, 1.5, 2),
        ("Лекція 1", 1, 4, 5.0, None),
        ("Лабораторна 1", 3, 2, 2.0, None),
    ]


def test_semester_row_swallows_theme(spark):
    plan = [("hdr", None, None, None, None, None)] * 4 + [
        ("Тема СЕМЕСТР без номера", None, None, None, None, None),
        ("РОЗДІЛ 1. А", None, None, None, None, None),
        ("Тема 2 СЕМЕСТР", None, None, None, None, None),
        ("Тема 3 СЕМЕСТР", None, None, None, None, None),
        ("Лекція", 2, 2, 0, 0, None),
    ]
    pr = _rows(spark, {1: plan})
    kinds = {r.row_number: r.row_kind for r in sheet.classify_rows(pr).collect()}
    assert kinds[5] == "semester" and kinds[7] == "semester" and kinds[8] == "theme"
    assert kinds[9] == "activity"
    assert sheet.plan_semester(pr).collect()[0].semester == 2


def test_sheet_matches_row_model_on_tables(spark, sf001):
    pr = read_table(spark, sf001, "plan_rows")
    local = defaultdict(dict)
    for r in pr.collect():
        local[r.plan_id][r.row_number] = tuple(r)
    sh = sheet.sheet(pr, chunk_rows=16)
    got = {(r.plan_id, r.row_number): (r.row_kind, r.section, r.theme)
           for r in sh.select("plan_id", "row_number", "row_kind", "section", "theme").collect()}
    semesters = {r.plan_id: r.semester for r in sheet.plan_semester(pr).collect()}
    summed = {(r.plan_id, r.section, r.theme): [r.total, r.lectures, r.practical, r.lab, r.self]
              for r in hours.theme_hours(sh).collect()}
    for pid, rows in local.items():
        kinds, sums, semester = model_plan(rows.values())
        for labels, expected in sums.items():
            assert summed.pop((pid, *labels)) == pytest.approx(expected)
        assert semesters[pid] == semester
        for rn, expected in kinds.items():
            assert got[(pid, rn)] == expected, (pid, rn)
    assert len(got) == sum(len(v) for v in local.values()) and not summed


def test_huge_hours_are_never_left_out(spark):
    open_theme = EDGE_PLAN + [("Тема 3", *[None] * 5)]
    plan = open_theme + [("Лекція 8", "1e20", "1e20", 0, 0, None)]
    huge = open_theme + [("Лекція 8", "1e40", "1e40", 0, 0, None)]
    sums = {r.plan_id: r.total for r in hours.plan_totals(sheet.sheet(_rows(spark, {1: plan, 2: huge}))).collect()}
    assert sums == {1: 1e20, 2: None}


def test_outline_repeats_themes_under_a_repeated_section(spark):
    plan = HEADER + [(label, *[None] * 5) for label in (
        "Тема 0", "12 СЕМЕСТР 3", "РОЗДІЛ 1. А", "Тема 2", "Тема 1", "РОЗДІЛ 2.. Б", "VI СЕМЕСТР", "РОЗДІЛ 1. А", "Тема 2")]
    plan.append(("Лекція", 3, 3, 0, 0, None))
    rows = _rows(spark, {1: plan})
    whole = sheet.sheet(rows)
    outline = hours.plan_outline(whole).orderBy("section_pos", "theme_pos").collect()
    assert [tuple(r)[1:] for r in outline] == [
        (1, "РОЗДІЛ 1. А", 1, "Тема 2"), (1, "РОЗДІЛ 1. А", 2, "Тема 1"), (2, "РОЗДІЛ 2.. Б", None, None),
        (3, "РОЗДІЛ 1. А", 1, "Тема 2"), (3, "РОЗДІЛ 1. А", 2, "Тема 1")]
    sums = hours.section_subtotals(whole).orderBy("section_pos").collect()
    assert [(r.section_pos, r.label, r.total, r.lectures, r.self) for r in sums] == [
        (1, "Разом за розділом 1", 3.0, 3.0, 0.0), (2, "Разом за розділом 2", 0.0, 0.0, 0.0),
        (3, "Разом за розділом 1", 3.0, 3.0, 0.0)]
    numbers = sheet.semester_numbers(rows).orderBy("row_number").collect()
    assert [(r.label, r.semester_number) for r in numbers] == [("12 СЕМЕСТР 3", 12), ("VI СЕМЕСТР", None)]
