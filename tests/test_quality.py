from planloom.plans import quality, sheet

from .sheets import HEADER, PLAN_ROWS_SCHEMA, sheet_rows


def _rows(spark, plans):
    data = []
    for pid, rows in plans.items():
        data += sheet_rows(pid, rows)
    return spark.createDataFrame(data, PLAN_ROWS_SCHEMA)


def _issues(df):
    return sorted((r.row_number, r.column, r.issue_type) for r in df.collect())


def test_cell_rules(spark):
    pr = _rows(spark, {1: HEADER + [("Тема", -1, "bad", 2, 1, None)]})
    assert _issues(quality.plan_issues(pr)) == [(5, "lectures", "invalid_number"),
                                                 (5, "total", "negative_hours")]


def test_whitespace_label_only_when_enabled(spark):
    pr = _rows(spark, {1: HEADER + [("   ", 1, 0, 0, 0, None), (" \t", None, None, None, None, None)]})
    assert _issues(quality.plan_issues(pr)) == [(5, "total", "hour_mismatch")]
    assert _issues(quality.empty_labels(pr)) == [(5, "A", "empty_field"), (6, "A", "empty_field")]


def test_mismatch_and_match(spark):
    pr = _rows(spark, {1: HEADER + [("Тема", 10, 2, 3, 1, None), ("Тема", 6, 2, 3, 1, None)]})
    found = quality.plan_issues(pr).collect()
    assert [(r.row_number, r.severity, r.issue_type) for r in found] == [(5, "warning", "hour_mismatch")]


def test_plan_verdict_and_ordinals(spark):
    plan = HEADER + [("Тема 1", 6, 2, 3, 1, None), ("Тема 2", 10, 2, 3, 1, None),
                     ("Тема 3", -2, 0, 0, 0, None), (None, None, None, None, None, None)]
    good = HEADER + [("Тема 1", 5, 2, 2, 1, None), ("Тема 2", 4, 1, 1, 2, None)]
    pr = _rows(spark, {1: plan, 2: good})
    v = {r.plan_id: (r.error_count, r.warning_count, r.is_valid) for r in quality.plan_verdicts(pr).collect()}
    assert v == {1: (1, 1, False), 2: (0, 0, True)}
    issues = quality.plan_issues(pr).orderBy("ordinal").collect()
    assert [(r.ordinal, r.row_number, r.issue_type) for r in issues] == [
        (1, 6, "hour_mismatch"), (2, 7, "negative_hours")]


def test_number_forms(spark):
    # Cells made up for the test: accepted and rejected number spellings.
    cells = [" 2 ", "2.0", "1.5", ".5", "5.", "1e3", "-0", "2,5", "abc", "2 год", "—", "", "1d", "0x10"]
    rows = HEADER + [("Тема", None, c, None, None, None) for c in cells]
    pr = _rows(spark, {1: rows})
    bad = {r.row_number for r in quality.invalid_numbers(pr).collect()}
    assert bad == {5 + i for i, c in enumerate(cells) if c in ("2,5", "abc", "2 год", "—", "", "1d", "0x10")}
    assert quality.negative_hours(pr).count() == 0
    norm = {r.row_number: r.lectures for r in sheet.normalize_rows(pr).collect()}
    assert norm[5] == 2.0 and norm[8] == 0.5 and norm[10] == 1000.0 and norm[16] == 0.0
    assert norm[12] is None


def test_repeated_rows_give_one_issue_set(spark):
    rows = sheet_rows(1, HEADER + [("Тема", -1, 0, 0, 0, None)])
    pr = spark.createDataFrame(rows + rows, PLAN_ROWS_SCHEMA)
    assert quality.plan_issues(pr).count() == 1


def test_validation_report_text(spark):
    pr = _rows(spark, {1: HEADER + [("Тема", 10, 2, 3, 1, None), ("Тема", -1, 0, 0, 0, None)]})
    rep = quality.validation_reports(pr).collect()[0]
    assert not rep.is_valid
    assert rep.report.split("\n") == [
        "Plan 1 must be corrected: 1 errors, 1 warnings", "- row 6, error: total is below zero: -1.0",
        "- row 5, warning: 10.0 hours are stated, but the parts give 6.0: 2.0 in class, 3.0 in practice, 1.0 alone"]
