import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import functions as F

from planloom.operators import changes
from planloom.tables import read_table


def _key(k):
    return (len(k.encode()), k.encode())


def _diff(a, b):
    a, b = a or {}, b or {}
    out = []
    for k in set(a) | set(b):
        x, y = a.get(k), b.get(k)
        if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
            same = float(x) == float(y)
        else:
            same = x == y
        if not same:
            out.append(k)
    return sorted(out, key=_key)


def test_capture_then_replay_round_trip(spark, sf001):
    log = read_table(spark, sf001, "change_log")
    old = read_table(spark, sf001, "themes")
    new = changes.replay(log, "themes")
    captured = changes.capture_changes(old, new, "themes")
    # Applying the captured net changes to the old snapshot must give the new one.
    stamped = captured.withColumn("id", F.monotonically_increasing_id() + 1)
    rebuilt = changes.replay(
        old.select(F.lit(0).cast("bigint").alias("id"), F.lit("themes").alias("table_name"),
                   F.lit("INSERT").alias("operation"), F.col("id").alias("record_id"),
                   changes.json_image(["id", "name", "section_id", "total_hours"]).alias("new_data"))
        .unionByName(stamped.select("id", "table_name", "operation", "record_id", "new_data")), "themes")
    assert sorted(map(tuple, rebuilt.collect())) == sorted(map(tuple, new.collect()))
    assert changes.capture_changes(new, new, "themes").count() == 0


def test_images_match_log_format(spark):
    df = spark.createDataFrame([(1, 'Тема "1"', None, 40)], "id BIGINT, name STRING, section_id BIGINT, total_hours INT")
    img = df.select(changes.json_image(df.columns).alias("j")).collect()[0].j
    assert img == '{"id": 1, "name": "Тема \\"1\\"", "section_id": null, "total_hours": 40}'
    assert json.loads(img)["name"] == 'Тема "1"'


def test_histories_and_changed_fields_match_python(spark, sf001):
    log = read_table(spark, sf001, "change_log")
    rows = sorted(log.collect(), key=lambda r: r.id)
    hist = {r.id: r for r in changes.record_histories(log, chunk_rows=50).collect()}
    prev, count = {}, defaultdict(int)
    for r in rows:
        key = (r.table_name, r.record_id)
        count[key] += 1
        image = None if r.operation == "DELETE" else r.new_data
        h = hist[r.id]
        assert h.version == count[key]
        if count[key] == 1:
            assert h.changed is None
        else:
            assert list(h.changed) == _diff(json.loads(prev[key]) if prev[key] else None,
                                             json.loads(image) if image else None)
        prev[key] = image
    cf = {r.id: r for r in changes.changed_fields(log).collect()}
    for r in rows:
        if r.operation != "UPDATE":
            continue
        computed = _diff(json.loads(r.old_data) if r.old_data else None,
                         json.loads(r.new_data) if r.new_data else None)
        assert list(cf[r.id].computed) == computed
        stored = r.changed_fields
        assert cf[r.id].agrees == (computed == [] if stored is None else list(stored) == computed)


def test_consumer_steps(spark, sf001):
    log = read_table(spark, sf001, "change_log")
    now = dt.datetime(2025, 2, 15)
    ids = log.filter(F.col("table_name") == "activities").select("id")
    marked = changes.mark_processed(log, ids, now)
    expected = log.filter((F.col("table_name") == "activities")
                          & ~F.coalesce(F.col("processed"), F.lit(False))).count()
    assert marked.filter("newly_marked").count() == expected
    again = changes.mark_processed(marked.drop("newly_marked"), ids, now)
    assert again.filter("newly_marked").count() == 0
    once = changes.consume_changes(log, now, 30)
    twice = changes.consume_changes(once, now, 30)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.filter(~F.col("processed")).count() == 0
    cutoff = now - dt.timedelta(days=30)
    kept = {r.id for r in changes.expire_changes(log, now, 30).collect()}
    for r in log.collect():
        gone = r.processed is True and r.processed_at is not None and r.processed_at < cutoff
        assert (r.id not in kept) == gone


def test_values_are_compared_by_their_type(spark):
    pairs = [('{"a": "1"}', '{"a": "1.0"}', ["a"]), ('{"a": 1}', '{"a": 1.0}', []), ('{"a": 1}', '{"a": "1"}', ["a"]),
             ('{"a": 9007199254740992}', '{"a": 9007199254740993}', ["a"]), ('{"a": null}', '{}', []),
             ('{"bb": 1, "a": "x"}', None, ["a", "bb"])]
    log = spark.createDataFrame([(i, "UPDATE", old, new, ["a"]) for i, (old, new, _) in enumerate(pairs)],
                                "id BIGINT, operation STRING, old_data STRING, new_data STRING, changed_fields ARRAY<STRING>")
    assert [r.computed for r in changes.changed_fields(log).orderBy("id").collect()] == [p[2] for p in pairs]
