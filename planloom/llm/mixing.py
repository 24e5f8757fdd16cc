"""Mixing of sources to target weights, as weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planloom.session import Scratch

#: A mix takes each document this many times at most.
MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
#: Stretches of the shuffled order per source; each is summed by itself.
STRETCHES = 4096


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source gives to the mix: source_key, source_size, target.

    ``sizes`` has source_key, source and size. Sources in code point order,
    null last, weigh 1, 2, 3, 1, 2, 3, ... and share the total size of all
    documents. A target stops at 3 times its source's size; what is over goes
    to the others by weight. In order of 3 * size / weight, the sources before
    some point stop there, and the rest share what is left; one pass over
    the sorted sources finds that point.
    """
    totals = sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weighed = totals.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    most = MOST_REPEATS * F.col("source_size")
    by_room = Window.orderBy(most / F.col("weight"), F.asc_nulls_last("source"))
    so_far, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    shared = weighed.withColumn(
        "rate", (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(so_far), F.lit(0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(so_far), F.lit(0))))
    shared = shared.withColumn("rate", F.first(F.when(F.col("rate") * F.col("weight") <= most, F.col("rate")),
                                               ignorenulls=True).over(everything))
    return shared.select("source_key", "source_size",
                         F.least(F.col("rate") * F.col("weight"), most.cast("double")).alias("target"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """How much of each document a mix with the target weights takes.

    A document's size is its number of words, 0 for null text. Each source's
    documents are queued in a shuffled order that depends on doc_id alone. A
    document's virtual finish time is the sum of sizes up to it in its queue,
    divided by the source's target; a queue that ends before its target starts
    again. Serving all queues by finish time until the total budget is spent
    means serving each one up to time 1, so no sort over all documents is needed
    to know what is taken; the last document of a queue is taken in part.

    Returns one row per input row: doc_id, source, size, source_size, target,
    taken (words, repeats counted, at most 3 times size) and finish (virtual
    finish time of the first copy; null if the target is 0). Null sources are
    one source. Repeated rows and rows without an id are documents of their
    own. An empty table gives an empty result; other columns are ignored.

    Running sums go over 4096 stretches per source, so a source that holds
    most documents is summed in many tasks.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    shuffled = F.xxhash64(F.col("doc_id"), F.lit("mix"))
    sizes = scratch.store(docs.select(
        F.col("doc_id"), F.col("source"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        shuffled.alias("place"), F.pmod(shuffled, F.lit(STRETCHES)).alias("stretch")), "sizes")
    targets = source_targets(sizes)
    before = Window.partitionBy("source_key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (sizes.groupBy("source_key", "stretch").agg(F.sum("size").alias("sum"))
                 .withColumn("earlier", F.coalesce(F.sum("sum").over(before), F.lit(0))).drop("sum")
                 .join(targets, "source_key"))
    up_to = (Window.partitionBy("source_key", "stretch").orderBy("place", "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queued = (sizes.withColumn("within", F.sum("size").over(up_to)).join(stretches, ["source_key", "stretch"])
              .withColumn("end", F.col("earlier") + F.col("within")))
    part = lambda copy: F.greatest(F.lit(0), F.least(
        F.col("size"), F.floor("target") - F.lit(copy) * F.col("source_size") - F.col("end") + F.col("size")))
    taken = sum((part(copy) for copy in range(1, MOST_REPEATS)), part(0))
    return scratch.finish(queued.select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("bigint").alias("taken"),
        F.try_divide(F.col("end").cast("double"), F.col("target")).alias("finish")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them, in the order of their finish times, all columns unchanged.

    A document that is taken twice or three times is repeated as often. One that
    is taken in part stays whole if at least half of it is taken. Rows without
    an id or without words are left out, and of rows that share an id one is used.
    """
    taken = (mix_sources(docs).where("doc_id IS NOT NULL AND size > 0")
             .groupBy(F.col("doc_id").alias("id")).agg(
                 F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("copies"),
                 F.min("finish").alias("finish"), F.count("*").alias("rows")).where("copies > 0"))
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*docs.columns).alias("document")).join(taken, "id")
    rows = rows.where("rows = 1").unionByName(rows.where("rows > 1").dropDuplicates(["id"]))
    served = F.col("finish") + F.col("copy")
    return (rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).repartitionByRange(served, "id")
            .sortWithinPartitions(served, "id").select("document.*"))
