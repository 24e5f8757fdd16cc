"""Groups of rows that are connected by links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from planloom.session import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest id that each linked id can reach: one row (node, component).

    ``links`` has two id columns, a and b; direction, repeats, self-links and
    nulls do not matter. Alternating large-star and small-star steps re-hang
    every id under ever smaller neighbours until nothing changes, which takes
    a few rounds even for long chains. Each round is stored, so no round
    repeats an earlier one and no id's neighbours are ever gathered in a row.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")

    def store(table: DataFrame) -> tuple[DataFrame, dict]:
        seen = Observation()
        summary = F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hashes")
        return scratch.store(table.distinct().observe(seen, *summary), "links"), seen.get

    stars, state = store(links.where("a <> b").select(a, b))
    while True:
        both = stars.select("a", "b").union(stars.select("b", "a")).toDF("id", "other")
        lowest = both.groupBy("id").agg(F.min("other").alias("low"))
        large = both.join(lowest, "id").where("other > id").select(F.col("other").alias("a"),
                                                                   F.least("id", "low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", "low")))
        before, (after, new_state) = stars, store(small)
        scratch.drop(before)
        stars = after
        if new_state == state:
            break
        state = new_state
    leaves = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(leaves.select("component", "component").distinct())
