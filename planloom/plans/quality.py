"""Sheet validation: per-cell and per-row rules, per-plan verdicts and reports.

Every rule is a native predicate evaluated in one narrow pass over the rows;
the issues of a row are built as an array of optional structs and exploded,
so no rule needs its own scan. Issues are sparse, so duplicates are removed
after the rules run, on the small issue set rather than on all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.scans import DEFAULT_CHUNK_ROWS, chunk_of, ordinal
from .sheet import HOUR_CELLS

HEADER_ROWS = 4
MISMATCH_TOLERANCE = 0.01

ISSUE_COLUMNS = ["plan_id", "row_number", "column", "severity", "issue_type", "message"]

RULE_INVALID = "invalid_number"
RULE_NEGATIVE = "negative_hours"
RULE_EMPTY = "empty_field"
RULE_MISMATCH = "hour_mismatch"
ALL_RULES = (RULE_INVALID, RULE_NEGATIVE, RULE_EMPTY, RULE_MISMATCH)
DEFAULT_RULES = (RULE_INVALID, RULE_NEGATIVE, RULE_MISMATCH)


def in_scope(header_rows: int = HEADER_ROWS) -> Column:
    """Rows after the header that are not completely empty."""
    all_null = F.lit(True)
    for c in ("label", "total_raw", "unused_raw", "lectures_raw", "practical_lab_raw",
              "self_work_raw", "control_raw"):
        all_null = all_null & F.col(c).isNull()
    return (F.col("row_number") > header_rows) & ~all_null


def _fmt(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("nothing"))


def _issue(cond: Column, rule_order: int, column: str, severity: str, issue_type: str,
           message: Column) -> Column:
    return F.when(cond, F.struct(
        F.lit(rule_order).alias("rule_order"), F.lit(column).alias("column"),
        F.lit(severity).alias("severity"), F.lit(issue_type).alias("issue_type"),
        message.alias("message")))


def _with_cells(rows: DataFrame) -> DataFrame:
    """Strip and parse each hour cell once: ``__s_<cell>`` text, ``__v_<cell>`` value."""
    cols = []
    for raw, _, name in HOUR_CELLS:
        cols.append(T.strip_ws(F.col(raw)).alias(f"__s_{name}"))
    out = rows.select("*", *cols)
    return out.select("*", *[
        F.when(F.col(f"__s_{name}").rlike(T.NUMBER_PATTERN),
               F.col(f"__s_{name}").try_cast("double")).alias(f"__v_{name}")
        for _, _, name in HOUR_CELLS])


def _issue_structs(rules) -> list[Column]:
    """Issue candidates of one row in report order: cells, label, then totals."""
    out = []
    bad = {}
    for i, (raw, _, name) in enumerate(HOUR_CELLS):
        cell, value = F.col(raw), F.col(f"__v_{name}")
        bad[name] = cell.isNotNull() & value.isNull()
        if RULE_INVALID in rules:
            out.append(_issue(bad[name], 2 * i, name, "error", RULE_INVALID,
                              F.format_string("%s is no number: %s", F.lit(name), cell)))
        if RULE_NEGATIVE in rules:
            out.append(_issue(value.isNotNull() & (value < 0), 2 * i + 1, name, "error",
                              RULE_NEGATIVE,
                              F.format_string("%s is below zero: %s", F.lit(name), _fmt(value))))
    if RULE_EMPTY in rules:
        raw_label = F.col("label")
        out.append(_issue(raw_label.isNotNull() & (F.length(raw_label) > 0)
                          & (T.strip_ws(raw_label) == ""), 8, "A", "error", RULE_EMPTY,
                          F.lit("the label holds only white space")))
    if RULE_MISMATCH in rules:
        parsable = ~(bad["total"] | bad["lectures"] | bad["practical_lab"] | bad["self_work"])
        vals = [F.coalesce(F.col(f"__v_{name}"), F.lit(0.0)) for _, _, name in HOUR_CELLS]
        total, parts = vals[0], vals[1] + vals[2] + vals[3]
        out.append(_issue(parsable & (total > 0) & (F.abs(total - parts) > MISMATCH_TOLERANCE),
                          9, "total", "warning", RULE_MISMATCH,
                          F.format_string(
                              "%s hours are stated, but the parts give %s: %s in class, %s in practice, %s alone",
                              _fmt(total), _fmt(parts), _fmt(vals[1]), _fmt(vals[2]),
                              _fmt(vals[3]))))
    return out


def issues(plan_rows: DataFrame, rules=DEFAULT_RULES, header_rows: int = HEADER_ROWS) -> DataFrame:
    """All issues of the chosen rules, with ``rule_order`` for in-row ordering.

    Repeated copies of a row give one issue set.
    """
    structs = _issue_structs(rules)
    found = (_with_cells(plan_rows.filter(in_scope(header_rows)))
             .select("plan_id", "row_number",
                     F.explode(F.array_compact(F.array(*structs))).alias("i")))
    return (found.select("plan_id", "row_number", "i.*")
            .dropDuplicates(["plan_id", "row_number", "rule_order"]))


def _only(plan_rows: DataFrame, rule: str) -> DataFrame:
    return issues(plan_rows, rules=(rule,)).select(*ISSUE_COLUMNS)


def invalid_numbers(plan_rows: DataFrame) -> DataFrame:
    return _only(plan_rows, RULE_INVALID)


def negative_hours(plan_rows: DataFrame) -> DataFrame:
    return _only(plan_rows, RULE_NEGATIVE)


def empty_labels(plan_rows: DataFrame) -> DataFrame:
    return _only(plan_rows, RULE_EMPTY)


def hour_mismatches(plan_rows: DataFrame) -> DataFrame:
    return _only(plan_rows, RULE_MISMATCH)


def plan_issues(plan_rows: DataFrame, rules=DEFAULT_RULES,
                chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Union of the rules with an ordinal per plan by (row_number, rule order)."""
    found = issues(plan_rows, rules).withColumn("chunk", chunk_of("row_number", chunk_rows))
    numbered = ordinal(found, ["plan_id"], ["row_number", "rule_order"], "chunk")
    return numbered.select("plan_id", "ordinal", "row_number", "column", "severity",
                           "issue_type", "message")


def verdicts_from(plan_ids: DataFrame, found: DataFrame) -> DataFrame:
    """One verdict per plan id: error and warning counts, valid when no errors."""
    counts = found.groupBy("plan_id").agg(
        F.count_if(F.col("severity") == "error").alias("error_count"),
        F.count_if(F.col("severity") == "warning").alias("warning_count"))
    return (plan_ids.join(counts, "plan_id", "left")
            .select("plan_id",
                    F.coalesce("error_count", F.lit(0)).cast("bigint").alias("error_count"),
                    F.coalesce("warning_count", F.lit(0)).cast("bigint").alias("warning_count"))
            .withColumn("is_valid", F.col("error_count") == 0))


def plan_verdicts(plan_rows: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    return verdicts_from(plan_rows.select("plan_id").distinct(), issues(plan_rows, rules))


def error_plan_ids(found: DataFrame) -> DataFrame:
    """Plans with at least one blocking issue."""
    return found.filter(F.col("severity") == "error").select("plan_id").distinct()


def valid_rows(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of plans with no blocking issue (a left-anti join on plan id)."""
    return rows.join(error_plan_ids(found), "plan_id", "left_anti")


def validation_reports(plan_rows: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """One report text per plan: verdict, counts, then errors and warnings in row order.

    Lines are formatted per issue in parallel; only the finished lines of one
    plan meet in its report row.
    """
    found = issues(plan_rows, rules)
    verdicts = verdicts_from(plan_rows.select("plan_id").distinct(), found)
    line = F.format_string("- row %d, %s: %s", "row_number", "severity", "message")
    place = F.struct((F.col("severity") != "error").alias("later"), "row_number", "rule_order", line.alias("line"))
    lines = found.groupBy("plan_id").agg(F.sort_array(F.collect_list(place))["line"].alias("lines"))
    verdict = F.format_string("Plan %d %s: %d errors, %d warnings", "plan_id",
                              F.when(F.col("is_valid"), "can be loaded").otherwise("must be corrected"),
                              "error_count", "warning_count")
    return (verdicts.join(lines, "plan_id", "left")
            .select("plan_id", "is_valid", "error_count", "warning_count",
                    F.concat_ws("\n", verdict, "lines").alias("report")))
