"""Record checks, stored constraints and activity details on small rows made up for the tests."""

import pytest

from planloom.operators import catalog, records

PEOPLE = "id BIGINT, full_name STRING, email STRING, role STRING"
DISCIPLINES = "id BIGINT, name STRING, course INT, ects_credits DECIMAL(4,1), lecturer_id BIGINT"
SEMESTERS = "id BIGINT, number INT, weeks INT, hours_per_week INT"
SECTIONS = "id BIGINT, name STRING, discipline_id BIGINT, semester_id BIGINT"
THEMES = "id BIGINT, name STRING, section_id BIGINT, total_hours INT"
ACTIVITIES = "id BIGINT, name STRING, type_id BIGINT, hours INT, theme_id BIGINT, control_form_id BIGINT"
OLENA = ("Гай-Лісова Олена", "olena@rivers.example.org")


@pytest.fixture(scope="module")
def table(spark):
    from decimal import Decimal

    def build(schema, *rows):
        return spark.createDataFrame([tuple(Decimal(str(v)) if isinstance(v, float) else v for v in r) for r in rows], schema)
    return build


def failed(checked):
    rows = checked.collect()
    assert all(r.valid == (not r.failed_fields) for r in rows)
    return {r.id: list(r.failed_fields) for r in rows}


def test_lecturers(table):
    checked = records.check_lecturers(table(
        PEOPLE, (1, *OLENA, "admin"), (2, *OLENA, None), (3, *OLENA, "Lecturer"), (4, "Ю", None, "guest")))
    assert failed(checked) == {1: [], 2: [], 3: ["role"], 4: ["full_name", "email", "role"]}
    assert {r.id: r.role for r in checked.collect()} == {1: "admin", 2: "lecturer", 3: "Lecturer", 4: "guest"}


def test_sections_and_themes(table):
    sections = table(SECTIONS, (1, "РОЗДІЛ 1", 1, None), (2, "РОЗДІЛ 2", 1, 0), (3, None, None, 1), (4, "Стік?", 0, 3))
    assert failed(records.check_sections(sections)) == {
        1: [], 2: ["semester_id"], 3: ["name", "discipline_id"], 4: ["name", "discipline_id"]}
    themes = table(THEMES, (1, "Тема 1", 1, None), (2, "Т", 1, 5), (3, " Тема ", 0, 5), (4, "", None, 5))
    assert failed(records.check_themes(themes)) == {1: [], 2: ["name"], 3: ["section_id"], 4: ["name", "section_id"]}


def test_ranges_include_their_bounds(table):
    found = records.range_rule_violations(
        table(DISCIPLINES, (1, "a", 0, 0.1, 0), (2, "b", 7, 31.0, 1), (3, "c", 1, 0.5, 1), (4, "d", 6, 30.0, None)),
        table(SECTIONS, (1, "s", None, None), (2, "s", 1, None)), table(THEMES, (1, "t", -1, None)),
        table(ACTIVITIES, (1, "x", 7, 0, 1, None), (1, "x", 7, 0, 1, None), (2, "x", None, 101, 0, None),
              (3, "x", 1, 1, 1, 9), (4, "x", 1, 100, 1, 9), (5, "x", 1, None, 1, 9)))
    assert sorted(map(tuple, found.collect())) == [
        ("activities", 1, "hours", "range"), ("activities", 2, "hours", "range"), ("activities", 2, "theme_id", "range"),
        ("activities", 2, "type_id", "required"), ("activities", 5, "hours", "required"),
        ("disciplines", 1, "course", "range"), ("disciplines", 1, "ects_credits", "range"),
        ("disciplines", 1, "lecturer_id", "range"), ("disciplines", 2, "course", "range"),
        ("disciplines", 2, "ects_credits", "range"), ("disciplines", 4, "lecturer_id", "required"),
        ("sections", 1, "discipline_id", "required"), ("themes", 1, "section_id", "range")]


def test_broken_constraints(table):
    found = records.constraint_violations(
        table(PEOPLE, (1, *OLENA, None), (2, *OLENA, "Admin"), (3, "г" * 101, None, "viewer")),
        table(PEOPLE, (1, *OLENA, "viewer")),
        table(DISCIPLINES, (1, "a", 0, None, 1), (2, "a", 1, 1.0, 1)), table(SEMESTERS, (1, 1, 0, -1), (2, 1, 1, 0)),
        table(SECTIONS, (1, "s", 1, None), (2, "s", None, 1)), table(THEMES, (1, "t", 1, -1), (1, "t", 1, 1)),
        table(ACTIVITIES, (1, None, None, 1, 1, None), (2, "x" * 301, 1, None, 1, 1), (3, "x" * 300, 1, -1, 1, 1)))
    assert sorted(map(tuple, found.collect())) == [
        ("activities", 2, "length"), ("activities", 2, "not_null"), ("activities", 3, "check"),
        ("disciplines", 1, "check"), ("disciplines", 1, "not_null"),
        ("lecturers", 1, "email_unique"), ("lecturers", 1, "not_null"), ("lecturers", 2, "email_unique"),
        ("lecturers", 2, "enum"), ("lecturers", 3, "length"), ("lecturers", 3, "not_null"),
        ("sections", 2, "not_null"), ("semesters", 1, "check"), ("themes", 1, "check"), ("themes", 1, "pk_unique")]


def test_activity_details_stop_at_a_missing_link(table):
    found = catalog.activity_details(
        table(ACTIVITIES, (1, "x", 2, 4, 10, 1), (2, "y", 7, 4, 11, 1), (3, None, None, None, 12, None), (4, "z", 1, 2, 99, 1)),
        table(THEMES, (10, "t", 20, 8), (11, "u", 21, None), (12, "v", 29, 1)), table(SECTIONS, (20, "s", 30, 1), (21, "r", 39, 1)),
        table(DISCIPLINES, (30, "d", 3, 5.0, 1)))
    rows = {r.id: r for r in found.collect()}
    assert rows[1].type.id == 2 and rows[1].type.name and rows[2].type is None and rows[3].type is None
    levels = {i: [r[c] and tuple(r[c]) for c in ("theme", "section", "discipline")] for i, r in rows.items()}
    assert levels == {1: [(10, "t", 8), (20, "s"), (30, "d", 3)], 2: [(11, "u", None), (21, "r"), None],
                      3: [(12, "v", 1), None, None], 4: [None, None, None]}
