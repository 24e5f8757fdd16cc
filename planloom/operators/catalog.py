"""Listings of the stored hierarchy: topics (themes), activities, disciplines, types.

Filters are applied before joins and only the joins a filter needs are
added, so Catalyst pushes them into the scans. Nested results are built with
structs and, for a theme's activities, a sorted array aggregated *before*
the join so the join stays one row per theme.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import lookups as L

MAX_PER_PAGE = 100
DEFAULT_PER_PAGE = 20


def _section_cols(sections: DataFrame) -> DataFrame:
    return sections.select(F.col("id").alias("section_id"), F.col("name").alias("section_name"),
                           "discipline_id")


def list_topics(themes: DataFrame, sections: DataFrame, section_id: int | None = None,
                discipline_id: int | None = None) -> DataFrame:
    """Themes with their section name and discipline; only ``None`` means no filter."""
    t = themes
    if section_id is not None:
        t = t.filter(F.col("section_id") == F.lit(section_id))
    secs = _section_cols(sections)
    if discipline_id is not None:
        secs = secs.filter(F.col("discipline_id") == F.lit(discipline_id))
        joined = t.join(secs, "section_id", "inner")
    else:
        joined = t.join(secs, "section_id", "left")
    return (joined.select("id", "name", "total_hours", "section_id", "section_name", "discipline_id")
            .orderBy("id"))


def paginate(df: DataFrame, order_cols, page: int = 1, per_page: int = DEFAULT_PER_PAGE) -> DataFrame:
    """One page of ``df`` in order, with ``total`` rows and ``pages`` = ceil(total / per_page).

    per_page is capped at 100; page and per_page must be at least 1. The page
    itself is a top-k (``TakeOrderedAndProject``); the total is one scalar.
    """
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page must be >= 1")
    per_page = min(per_page, MAX_PER_PAGE)
    total = df.count()
    pages = -(-total // per_page)
    return (df.orderBy(*order_cols).offset((page - 1) * per_page).limit(per_page)
            .withColumn("total", F.lit(total).cast("bigint"))
            .withColumn("pages", F.lit(pages).cast("bigint")))


def paginate_topics(themes: DataFrame, sections: DataFrame, page: int = 1,
                    per_page: int = DEFAULT_PER_PAGE) -> DataFrame:
    return paginate(list_topics(themes, sections), ["id"], page, per_page)


def topic_details(themes: DataFrame, sections: DataFrame, activities: DataFrame) -> DataFrame:
    """Each theme with its section struct and its activities sorted by id."""
    acts = activities.groupBy("theme_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("id"), F.col("name"), L.type_name(F.col("type_id")).alias("type"),
        F.col("hours")))).alias("activities"))
    secs = sections.select(F.col("id").alias("section_id"),
                           F.struct(F.col("id"), F.col("name"), F.col("discipline_id")).alias("section"))
    out = (themes.join(secs, "section_id", "left")
           .join(acts, themes.id == acts.theme_id, "left"))
    arr = F.coalesce(F.col("activities"), F.array().cast(
        "array<struct<id:bigint,name:string,type:string,hours:int>>"))
    return out.select(themes.id, themes.name, themes.total_hours, "section",
                      arr.alias("activities"), F.size(arr).alias("activities_count"))


def list_activities(activities: DataFrame, themes: DataFrame, sections: DataFrame,
                    theme_id: int | None = None, type_id: int | None = None,
                    discipline_id: int | None = None) -> DataFrame:
    a = activities
    if theme_id is not None:
        a = a.filter(F.col("theme_id") == F.lit(theme_id))
    if type_id is not None:
        a = a.filter(F.col("type_id") == F.lit(type_id))
    if discipline_id is not None:
        in_disc = (themes.select(F.col("id").alias("theme_id"), "section_id")
                   .join(sections.filter(F.col("discipline_id") == F.lit(discipline_id))
                         .select(F.col("id").alias("section_id")), "section_id", "left_semi"))
        a = a.join(in_disc.select("theme_id"), "theme_id", "left_semi")
    names = themes.select(F.col("id").alias("theme_id"), F.col("name").alias("theme_name"))
    return (a.join(names, "theme_id", "left")
            .select("id", "name", "hours", "type_id", L.type_name(F.col("type_id")).alias("type_name"),
                    "theme_id", "theme_name")
            .orderBy("id"))


def activity_details(activities: DataFrame, themes: DataFrame, sections: DataFrame,
                     disciplines: DataFrame) -> DataFrame:
    """Each activity with type, theme, section and discipline structs; a missing
    link gives null structs from that level down."""
    t = themes.select(F.col("id").alias("t_id"), F.col("name").alias("t_name"),
                      F.col("total_hours").alias("t_hours"), F.col("section_id").alias("t_section"))
    s = sections.select(F.col("id").alias("s_id"), F.col("name").alias("s_name"),
                        F.col("discipline_id").alias("s_disc"))
    d = disciplines.select(F.col("id").alias("d_id"), F.col("name").alias("d_name"),
                           F.col("course").alias("d_course"))
    j = (activities.join(t, activities.theme_id == t.t_id, "left")
         .join(s, F.col("t_section") == F.col("s_id"), "left")
         .join(d, F.col("s_disc") == F.col("d_id"), "left"))
    tname = L.type_name(F.col("type_id"))
    return j.select(
        "id", "name", "hours",
        F.when(tname.isNotNull(), F.struct(F.col("type_id").alias("id"), tname.alias("name")))
        .alias("type"),
        F.when(F.col("t_id").isNotNull(), F.struct(F.col("t_id").alias("id"), F.col("t_name").alias("name"),
                                                   F.col("t_hours").alias("total_hours"))).alias("theme"),
        F.when(F.col("s_id").isNotNull(), F.struct(F.col("s_id").alias("id"),
                                                   F.col("s_name").alias("name"))).alias("section"),
        F.when(F.col("d_id").isNotNull(), F.struct(F.col("d_id").alias("id"), F.col("d_name").alias("name"),
                                                   F.col("d_course").alias("course"))).alias("discipline"))


def list_disciplines(disciplines: DataFrame, discipline_id: int | None = None) -> DataFrame:
    d = disciplines
    if discipline_id is not None:
        d = d.filter(F.col("id") == F.lit(discipline_id))
    return d.select("id", "name", "course", F.col("ects_credits").cast("double").alias("ects_credits"),
                    "lecturer_id")


def list_activity_types(types: DataFrame) -> DataFrame:
    """Activity type rows (kind 'type' of the lookup table) ordered by id."""
    if "kind" in types.columns:
        types = types.filter(F.col("kind") == "type")
    return types.select("id", "name").orderBy("id")


LIST_TOPICS_SQL = """
SELECT t.id, t.name, t.total_hours, t.section_id, s.name AS section_name, s.discipline_id
FROM themes t LEFT JOIN sections s ON t.section_id = s.id
ORDER BY t.id
"""

LIST_ACTIVITIES_SQL = """
SELECT a.id, a.name, a.hours, a.type_id,
  CASE a.type_id WHEN 1 THEN 'Лекція' WHEN 2 THEN 'Практична' WHEN 3 THEN 'Лабораторна'
                 WHEN 4 THEN 'Самостійна' END AS type_name,
  a.theme_id, t.name AS theme_name
FROM activities a LEFT JOIN themes t ON a.theme_id = t.id
ORDER BY a.id
"""

LIST_DISCIPLINES_SQL = """
SELECT id, name, course, ects_credits::DOUBLE AS ects_credits, lecturer_id FROM disciplines
"""
