"""Merging of records stored twice, on small rows made up for the test."""

from planloom.operators import duplicates

SCHEMAS = {
    "semesters": "id BIGINT, number INT, weeks INT, hours_per_week INT",
    "sections": "id BIGINT, name STRING, discipline_id BIGINT, semester_id BIGINT",
    "themes": "id BIGINT, name STRING, section_id BIGINT, total_hours INT",
    "activities": "id BIGINT, name STRING, type_id BIGINT, hours INT, theme_id BIGINT, control_form_id BIGINT",
}


def test_merged_parents_make_children_duplicates(spark, scratch_dir):
    rows = {
        "semesters": [(5, 5, 17, 10), (13, 5, 18, 0), (6, 6, 17, 10)],
        "sections": [(1, "A", 1, 13), (2, "A", 1, 5), (3, "A", 1, None), (4, "A", 1, None), (5, "a", 1, 5)],
        "themes": [(10, "T", 2, 4), (11, "T", 1, 8), (12, "T", 99, 8)],
        "activities": [(20, "x", 1, 2, 11, None), (21, "x", 2, 4, 10, 1), (22, None, 1, 2, 10, None), (23, None, 1, 2, 10, None)],
    }
    tables = {name: spark.createDataFrame(rows[name], schema) for name, schema in SCHEMAS.items()}

    def store(table, name):
        table.write.mode("overwrite").parquet(f"{scratch_dir}/{store.run}/{name}")
        return spark.read.parquet(f"{scratch_dir}/{store.run}/{name}")

    store.run = "first"
    dropped, merged = duplicates.merge_duplicates(tables, store)
    assert sorted(map(tuple, dropped.collect())) == [
        ("activities", 21, 20), ("sections", 2, 1), ("sections", 4, 3), ("semesters", 13, 5), ("themes", 11, 10)]
    assert sorted(map(tuple, merged["sections"].collect())) == [(1, "A", 1, 5), (3, "A", 1, None), (5, "a", 1, 5)]
    assert sorted(map(tuple, merged["activities"].collect())) == [
        (20, "x", 1, 2, 10, None), (22, None, 1, 2, 10, None), (23, None, 1, 2, 10, None)]
    store.run = "second"
    assert duplicates.merge_duplicates(merged, store)[0].isEmpty()
