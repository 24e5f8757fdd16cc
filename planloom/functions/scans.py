"""Skew-safe ordered scans over very large groups.

Sheet semantics are positional: the current section of a row is the latest
section row above it, a report position is a running count, and so on. A
plain window partitioned by plan would send a whole plan to one task, and a
single consolidated plan may hold a large share of all rows. These helpers
run the scan as a parallel prefix computation instead:

1. rows are cut into chunks (``chunk`` is non-decreasing in the order);
   each (group, chunk) is scanned by a window in its own task;
2. each chunk's total is aggregated, from the scanned rows or from a cheaper
   source with the same totals, so that only one row per chunk is shuffled;
3. chunk totals, one row per chunk, are scanned per group to give the carry
   from all earlier chunks, and joined back on (group, chunk).

Only associative aggregates are supported: sum (counts), max and min. ``max``
over ``struct(position, value)`` gives "latest value at or before this row".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1 << 16

_FUNCS = {"sum": F.sum, "max": F.max, "min": F.min}


def chunk_of(position: Column | str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> Column:
    pos = F.col(position) if isinstance(position, str) else position
    return F.floor(pos / F.lit(chunk_rows)).cast("long")


def prefix_scan(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                chunk_col: str, aggs: Sequence[tuple[str, str, Column]],
                totals_from: DataFrame | None = None) -> DataFrame:
    """Add one running aggregate column per ``(name, kind, expr)`` in ``aggs``.

    The value for a row aggregates ``expr`` over all rows of its group whose
    order is at or before the row (inclusive), ``kind`` being ``sum``, ``max``
    or ``min``. ``sum`` columns are 0 where nothing precedes; max/min are null.
    Chunk totals are taken from ``totals_from`` if given: rows with the same
    columns before they were shuffled.
    """
    group_cols = list(group_cols)
    keys = group_cols + [chunk_col]
    w_local = (Window.partitionBy(*keys).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = df.select("*", *[
        _FUNCS[kind](expr).over(w_local).alias(f"__local_{name}") for name, kind, expr in aggs
    ])
    totals = (local if totals_from is None else totals_from).groupBy(*keys).agg(*[
        _FUNCS[kind](expr).alias(f"__chunk_{name}") for name, kind, expr in aggs
    ])
    w_chunks = (Window.partitionBy(*group_cols).orderBy(chunk_col)
                .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(*keys, *[
        _FUNCS[kind](F.col(f"__chunk_{name}")).over(w_chunks).alias(f"__carry_{name}")
        for name, kind, _ in aggs
    ])
    joined = local.join(carry, keys, "left")
    out_cols = []
    for name, kind, _ in aggs:
        lo, ca = F.col(f"__local_{name}"), F.col(f"__carry_{name}")
        if kind == "sum":
            value = F.coalesce(lo, F.lit(0)) + F.coalesce(ca, F.lit(0))
        elif kind == "max":
            value = F.greatest(lo, ca)
        else:
            value = F.least(lo, ca)
        out_cols.append(value.alias(name))
    drop = [f"__local_{n}" for n, _, _ in aggs] + [f"__carry_{n}" for n, _, _ in aggs]
    return joined.select(*[c for c in joined.columns if c not in drop], *out_cols)


def ordinal(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
            chunk_col: str, name: str = "ordinal") -> DataFrame:
    """Number rows 1, 2, ... per group in order, without a whole-group task.

    ``chunk_col`` must be non-decreasing in ``order_cols``; ties in the order
    are broken arbitrarily, so callers pass a unique order.
    """
    return prefix_scan(df, group_cols, order_cols, chunk_col,
                       [(name, "sum", F.lit(1))]).withColumn(name, F.col(name).cast("int"))


def previous_in_order(df: DataFrame, group_cols: Sequence[str], order_col: str, chunk_col: str,
                      value: Column, name: str) -> DataFrame:
    """Add ``name`` = ``value`` of the previous row of the same group in order.

    The first row of a group gets null. Within a chunk this is a ``lag``; the
    first row of a chunk takes the last value of all earlier chunks, found
    from one summary row per chunk.
    """
    group_cols = list(group_cols)
    keys = group_cols + [chunk_col]
    tagged = F.struct(F.col(order_col).alias("o"), value.alias("v"))
    local = df.withColumn("__prev", F.lag(tagged).over(
        Window.partitionBy(*keys).orderBy(order_col)))
    last = local.groupBy(*keys).agg(F.max(tagged).alias("__last"))
    carry = last.select(*keys, F.max("__last").over(
        Window.partitionBy(*group_cols).orderBy(chunk_col)
        .rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"))
    joined = local.join(carry, keys, "left")
    prev = F.when(F.col("__prev").isNotNull(), F.col("__prev.v")).otherwise(F.col("__carry.v"))
    return joined.withColumn(name, prev).drop("__prev", "__carry")
