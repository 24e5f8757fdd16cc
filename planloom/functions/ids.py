"""Deterministic, dense, distributed id assignment for new rows.

New rows get ids ``base + 1, base + 2, ...`` where ``base`` is the largest id
already used. A global ``row_number()`` would pull every new row into one
task, so rows are hashed into buckets, each bucket is numbered by its own
window, and a bucket's offset comes from a prefix sum over the (bounded)
per-bucket counts. The result depends only on the rows, not on partitioning,
so a recomputed task yields the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest value of ``col`` (0 for an empty table); one scalar to the driver."""
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def assign_ids(df: DataFrame, order_cols: Sequence[str], base: int, id_col: str = "id",
               buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Give each row of ``df`` a new id above ``base``.

    ``order_cols`` must identify rows uniquely; ids follow that order within a
    bucket and buckets follow their number.
    """
    key_text = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
                                       for c in order_cols])
    with_bucket = df.withColumn("__bucket", F.pmod(F.xxhash64(key_text), F.lit(buckets)))
    counts = with_bucket.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    # At most `buckets` rows: a single ordered window over them is cheap.
    offsets = counts.select(
        "__bucket",
        (F.sum("__n").over(Window.orderBy("__bucket")
                           .rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"))
    w = Window.partitionBy("__bucket").orderBy(*order_cols)
    numbered = with_bucket.withColumn("__rn", F.row_number().over(w))
    return (numbered.join(F.broadcast(offsets), "__bucket")
            .withColumn(id_col, (F.lit(base) + F.coalesce(F.col("__offset"), F.lit(0))
                                 + F.col("__rn")).cast("bigint"))
            .drop("__bucket", "__rn", "__offset"))
