"""Teaching hours per theme, section occurrence and plan, and the structure report.

Two families of totals exist and may disagree on purpose: theme sums count
each kind of hours only on rows of that kind, while plan totals count the
lecture and self-study columns of every activity row. Sums run over
decimals, so a total does not depend on the order in which rows meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import lookups as L
from ..functions import text as T
from ..functions.scans import DEFAULT_CHUNK_ROWS, chunk_of, ordinal, prefix_scan
from ..session import materialize
from .sheet import row_total

DEC = "decimal(38,10)"
MEASURES = ["total", "lectures", "practical", "lab", "individual", "self"]


def _dsum(cond: Column, value: Column) -> Column:
    """Exact sum of ``value`` where ``cond``; null, never smaller, if a value or the sum does not fit."""
    v = F.coalesce(value, F.lit(0.0)).try_cast(DEC)
    return F.when(F.count_if(cond & v.isNull()) == 0, F.try_sum(F.when(cond, v).otherwise(_zero())))


def _zero() -> Column:
    return F.lit(0).cast(DEC)


def _as_double(nothing: Column | None = None) -> list[Column]:
    """The measures as doubles; zeros where ``nothing`` says that there was nothing to sum."""
    values = {c: F.col(c).cast("double") for c in MEASURES}
    return [(v if nothing is None else F.when(nothing, 0.0).otherwise(v)).alias(c) for c, v in values.items()]


def theme_hours_dec(sheet_df: DataFrame) -> DataFrame:
    """Theme measures as decimals and the theme's first row, one row per (plan_id, section, theme) theme pair."""
    kind = F.col("row_kind")
    act = kind == "activity"
    label = F.col("label")
    rows = sheet_df.filter(kind.isin("theme", "activity"))
    return (rows.groupBy("plan_id", "section", "theme").agg(
        F.min(F.when(kind == "theme", F.col("row_number"))).alias("first_row"),
        _dsum(act, row_total()).alias("total"),
        _dsum(act & label.startswith("Лекція"), F.col("lectures")).alias("lectures"),
        _dsum(act & label.startswith("Практична"), F.col("practical_lab")).alias("practical"),
        _dsum(act & label.startswith("Лабораторна"), F.col("practical_lab")).alias("lab"),
        _zero().alias("individual"),
        _dsum(act & label.startswith("Самостійна"), F.col("self_work")).alias("self"))
        .filter("first_row IS NOT NULL"))


def theme_hours(sheet_df: DataFrame) -> DataFrame:
    """Hours of every theme by kind of work; themes without activities give zeros."""
    return theme_hours_dec(sheet_df).select("plan_id", "section", "theme", *_as_double())


def plan_totals_dec(sheet_df: DataFrame) -> DataFrame:
    kind = F.col("row_kind")
    act = kind == "activity"
    label = F.col("label")
    return sheet_df.groupBy("plan_id").agg(
        _dsum(act, row_total()).alias("total"),
        _dsum(act, F.col("lectures")).alias("lectures"),
        _dsum(act & label.startswith("Практична"), F.col("practical_lab")).alias("practical"),
        _dsum(act & label.startswith("Лабораторна"), F.col("practical_lab")).alias("lab"),
        _zero().alias("individual"),
        _dsum(act, F.col("self_work")).alias("self"))


def plan_totals(sheet_df: DataFrame) -> DataFrame:
    """Plan totals over all activity rows, also those under a theme before any section."""
    return plan_totals_dec(sheet_df).select("plan_id", *_as_double())


def section_occurrences(sheet_df: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Section rows numbered 1, 2, ... per plan in sheet order (repeats kept)."""
    secs = (sheet_df.filter(F.col("row_kind") == "section")
            .select("plan_id", "row_number", F.col("label").alias("section"))
            .withColumn("chunk", chunk_of("row_number", chunk_rows)))
    return (ordinal(secs, ["plan_id"], ["row_number"], "chunk", "section_pos")
            .select("plan_id", "section_pos", "section"))


def outline_themes(sheet_df: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Distinct (section label, theme label) pairs numbered by first appearance."""
    firsts = (sheet_df.filter((F.col("row_kind") == "theme") & F.col("section").isNotNull())
              .groupBy("plan_id", "section", "theme")
              .agg(F.min("row_number").alias("first_row")))
    return _number_themes(firsts, chunk_rows).select("plan_id", "section", "theme_pos", "theme")


def _number_themes(themes: DataFrame, chunk_rows: int) -> DataFrame:
    """``themes`` with ``theme_pos``, their number in their section by ``first_row``."""
    return ordinal(themes.withColumn("chunk", chunk_of("first_row", chunk_rows)),
                   ["plan_id", "section"], ["first_row"], "chunk", "theme_pos")


def plan_outline(sheet_df: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Sections in sheet order (repeats kept) with their themes in first-seen order."""
    occ = section_occurrences(sheet_df)
    themes = outline_themes(sheet_df, chunk_rows)
    return (occ.join(themes, ["plan_id", "section"], "left")
            .select("plan_id", "section_pos", "section", "theme_pos", "theme"))


def one_word_section_plans(sheet_df: DataFrame) -> DataFrame:
    """Plans with a section label lacking a second word (their report cannot be labelled)."""
    return (sheet_df.filter((F.col("row_kind") == "section")
                            & ~T.word_count_at_least_two(F.col("label")))
            .select("plan_id").distinct())


def reportable(sheet_df: DataFrame) -> DataFrame:
    return sheet_df.join(one_word_section_plans(sheet_df), "plan_id", "left_anti")


def subtotal_label(section: Column) -> Column:
    return F.concat(F.lit(L.SUBTOTAL_PREFIX),
                    F.regexp_replace(T.second_word(section), r"\.+$", ""))


def _section_sums(th_dec: DataFrame) -> DataFrame:
    return (th_dec.filter(F.col("section").isNotNull()).groupBy("plan_id", "section")
            .agg(*[F.when(F.count(c) == F.count(F.lit(1)), F.try_sum(c)).alias(c) for c in MEASURES],
                 F.count(F.lit(1)).alias("n_themes")))


def section_subtotals(sheet_df: DataFrame) -> DataFrame:
    """Subtotal per section occurrence (callers pass the sheet of reportable plans)."""
    sums = _section_sums(theme_hours_dec(sheet_df))
    occ = section_occurrences(sheet_df)
    return (occ.join(sums, ["plan_id", "section"], "left")
            .select("plan_id", "section_pos", subtotal_label(F.col("section")).alias("label"),
                    *_as_double(F.col("n_themes").isNull())))


def structure_report(sheet_df: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, themes: DataFrame | None = None) -> DataFrame:
    """Ordered report rows per plan: heading, themes and subtotal per section, then the total.

    Positions come from a running sum of section block sizes (2 + themes of
    the label), so no whole plan is ever sorted in one task. The sheet's themes
    are summed once and stored, unless ``themes`` has their hours already;
    subtotals and theme rows both come from there.
    """
    th = materialize(theme_hours_dec(sheet_df), "theme-hours") if themes is None else themes
    th = th.filter(F.col("section").isNotNull())
    sums = _section_sums(th)
    # Section rows with the size of their block (heading, themes, subtotal);
    # one running scan numbers the occurrences and places their blocks.
    secs = (sheet_df.filter(F.col("row_kind") == "section")
            .select("plan_id", "row_number", F.col("label").alias("section"))
            .join(sums, ["plan_id", "section"], "left")
            .withColumn("n_themes", F.coalesce("n_themes", F.lit(0)))
            .withColumn("width", F.col("n_themes") + 2)
            .withColumn("chunk", chunk_of("row_number", chunk_rows)))
    occ = prefix_scan(secs, ["plan_id"], ["row_number"], "chunk",
                      [("section_pos", "sum", F.lit(1)), ("upto", "sum", F.col("width"))])
    occ = (occ.withColumn("section_pos", F.col("section_pos").cast("int"))
           .withColumn("start", (F.col("upto") - F.col("width") + 1).cast("int")))

    null_measures = [F.lit(None).cast("double").alias(c) for c in MEASURES]
    headings = occ.select("plan_id", F.col("start").alias("position"),
                          F.lit("heading").alias("row_kind"), F.col("section").alias("label"),
                          *null_measures)
    subtotals = occ.select("plan_id", (F.col("start") + F.col("n_themes") + 1).alias("position"),
                           F.lit("subtotal").alias("row_kind"),
                           subtotal_label(F.col("section")).alias("label"),
                           *_as_double(F.col("n_themes") == 0))
    themes = (_number_themes(th.select("plan_id", "section", "theme", "first_row", *_as_double()), chunk_rows)
              .join(occ.select("plan_id", "section", "start"), ["plan_id", "section"])
              .select("plan_id", (F.col("start") + F.col("theme_pos")).alias("position"),
                      F.lit("theme").alias("row_kind"), F.col("theme").alias("label"),
                      *MEASURES))
    widths = occ.groupBy("plan_id").agg(F.sum("width").alias("all_width"))
    totals = (plan_totals_dec(sheet_df).join(widths, "plan_id", "left")
              .select("plan_id", (F.coalesce("all_width", F.lit(0)) + 1).alias("position"),
                      F.lit("total").alias("row_kind"), F.lit(L.GRAND_TOTAL_LABEL).alias("label"),
                      *_as_double()))
    return (headings.unionByName(themes).unionByName(subtotals).unionByName(totals)
            .withColumn("position", F.col("position").cast("int")))
