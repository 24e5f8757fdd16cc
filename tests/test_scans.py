import random

from pyspark.sql import functions as F

from planloom.functions.ids import assign_ids
from planloom.functions.scans import chunk_of, ordinal, prefix_scan, previous_in_order


def _data(spark, n=400, groups=5, seed=3):
    rnd = random.Random(seed)
    rows = []
    for g in range(groups):
        positions = sorted(rnd.sample(range(1, 5000), n // groups))
        for p in positions:
            rows.append((g, p, rnd.choice([None, rnd.randint(-5, 50)])))
    return rows, spark.createDataFrame(rows, "g INT, pos INT, v INT")


def test_prefix_scan_matches_running_aggregates(spark):
    rows, df = _data(spark)
    out = prefix_scan(df.withColumn("chunk", chunk_of("pos", 37)), ["g"], ["pos"], "chunk", [
        ("s", "sum", F.coalesce(F.col("v"), F.lit(0))),
        ("mx", "max", F.col("v")),
        ("mn", "min", F.col("v")),
    ]).collect()
    got = {(r.g, r.pos): (r.s, r.mx, r.mn) for r in out}
    state = {}
    for g, p, v in sorted(rows):
        s, mx, mn = state.get(g, (0, None, None))
        s += v or 0
        if v is not None:
            mx = v if mx is None else max(mx, v)
            mn = v if mn is None else min(mn, v)
        state[g] = (s, mx, mn)
        assert got[(g, p)] == (s, mx, mn)


def test_ordinal_and_previous(spark):
    rows, df = _data(spark)
    staged = df.withColumn("chunk", chunk_of("pos", 11))
    numbered = ordinal(staged, ["g"], ["pos"], "chunk", "n")
    prev = previous_in_order(numbered, ["g"], "pos", "chunk", F.col("v"), "prev").collect()
    got = {(r.g, r.pos): (r.n, r.prev) for r in prev}
    last = {}
    count = {}
    for g, p, v in sorted(rows):
        count[g] = count.get(g, 0) + 1
        assert got[(g, p)] == (count[g], last.get(g))
        last[g] = v


def test_assign_ids_dense_and_stable(spark):
    df = spark.createDataFrame([(f"k{i}", i % 3) for i in range(500)] + [(None, 1)], "k STRING, x INT")
    a = assign_ids(df, ["k", "x"], 1000, buckets=7).collect()
    b = assign_ids(df.repartition(5), ["k", "x"], 1000, buckets=7).collect()
    ids = sorted(r.id for r in a)
    assert ids == list(range(1001, 1001 + 501))
    assert {(r.k, r.x): r.id for r in a} == {(r.k, r.x): r.id for r in b}
