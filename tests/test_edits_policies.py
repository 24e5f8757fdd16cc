from pyspark.sql import functions as F

from planloom.operators import catalog, edits, policies
from planloom.tables import read_table


def test_cascade_delete_leaves_no_new_orphans(spark, sf001):
    t = {n: read_table(spark, sf001, n) for n in ("disciplines", "sections", "themes", "activities")}
    deleted, remaining = edits.cascade_delete(t["disciplines"], t["sections"], t["themes"], t["activities"])
    d = {r.id for r in t["disciplines"].collect() if r.course is None or not 1 <= r.course <= 6}
    s = {r.id for r in t["sections"].collect() if r.discipline_id in d}
    th = {r.id for r in t["themes"].collect() if r.section_id in s}
    a = {r.id for r in t["activities"].collect() if r.theme_id in th}
    got = {(r.table_name, r.id) for r in deleted.collect()}
    assert got == ({("disciplines", i) for i in d} | {("sections", i) for i in s}
                   | {("themes", i) for i in th} | {("activities", i) for i in a})
    assert deleted.count() == len(got)
    assert remaining["activities"].count() == t["activities"].count() - len(a)


def test_cascade_rekey(spark):
    acts = spark.createDataFrame([(1, "a", 1, 2, 5, 3), (2, "b", 7, 2, 5, None), (3, "c", None, 1, 5, 1)],
                                 "id BIGINT, name STRING, type_id BIGINT, hours INT, theme_id BIGINT, control_form_id BIGINT")
    out = {r.id: (r.type_id, r.control_form_id) for r in
           edits.cascade_rekey(acts, {1: 11, 2: 12, 3: 13, 4: 14}, {1: 21, 2: 22, 3: 23}).collect()}
    assert out == {1: (11, 23), 2: (7, None), 3: (None, 21)}


def test_import_roster(spark):
    # People, addresses and roles made up for the test.
    students = spark.createDataFrame([
        (1, " Петро ", " A@X.UA ", "viewer"), (2, "Ганна", "a@x.ua", None), (3, "Іра", "noat", "admin"),
        (4, "  ", "z@x.ua", "Lecturer"), (5, "Олег", "l@x.ua", "lecturer"), (6, "Ліна", "b@x.ua", None),
    ], "id BIGINT, full_name STRING, email STRING, role STRING")
    lecturers = spark.createDataFrame([(9, "Лектор", " L@X.ua", "admin")],
                                      "id BIGINT, full_name STRING, email STRING, role STRING")
    got = {r.id: (r.email, r.full_name, r.role, r.accepted, r.reason)
           for r in edits.import_roster(students, lecturers).collect()}
    assert got == {
        1: ("a@x.ua", "Петро", "viewer", True, None),
        2: ("a@x.ua", "Ганна", "viewer", False, "duplicate"),
        3: ("noat", "Іра", "admin", False, "invalid_email"),
        4: ("z@x.ua", "", "viewer", False, "invalid_name"),
        5: ("l@x.ua", "Олег", "lecturer", False, "exists"),
        6: ("b@x.ua", "Ліна", "viewer", True, None),
    }


def test_insert_and_patch_disciplines(spark):
    schema = "id BIGINT, name STRING, course INT, ects_credits DECIMAL(4,1), lecturer_id BIGINT"
    discs = spark.createDataFrame([(1, "Бази даних", 3, None, 1)], schema).withColumn(
        "ects_credits", F.lit(5.0).cast("decimal(4,1)"))
    lect = spark.createDataFrame([(1, "Лектор", "l@x.ua", "admin")], "id BIGINT, full_name STRING, email STRING, role STRING")
    subs = spark.createDataFrame([(10, "Курс", 2, 3.0, 1), (11, "Курс", 2, 3.0, 99999), (12, "Курс", 9, 3.0, 1)],
                                 "source_id BIGINT, name STRING, course INT, ects_credits DOUBLE, lecturer_id BIGINT") \
        .withColumn("ects_credits", F.col("ects_credits").cast("decimal(4,1)"))
    outcome, after = edits.insert_disciplines(discs, lect, subs)
    assert {r.source_id: r.reason for r in outcome.collect()} == {10: None, 11: "unknown_lecturer", 12: "invalid"}
    assert sorted(r.id for r in after.collect()) == [1, 2]
    patches = spark.createDataFrame([
        (1, ["name"], "Нова назва", None, None, None), (1, ["course"], None, 7, None, None),
        (1, ["lecturer_id"], None, None, None, 99999), (1, [], None, None, None, None),
        (-1, ["course"], None, 2, None, None)],
        "id BIGINT, fields ARRAY<STRING>, name STRING, course INT, ects_credits DECIMAL(4,1), lecturer_id BIGINT")
    rows = [(r.outcome, r.name, r.course) for r in edits.patch_disciplines(discs, lect, patches).collect()]
    assert sorted(rows, key=str) == sorted([("ok", "Нова назва", 3), ("invalid", "Бази даних", 3),
                                            ("unknown_lecturer", "Бази даних", 3), ("empty", "Бази даних", 3),
                                            ("unknown_id", None, None)], key=str)


def test_permitted_updates(spark):
    lect = spark.createDataFrame([(1, "А", "a@x", "admin"), (2, "Б", "b@x", None), (3, "В", "c@x", "lecturer")],
                                 "id BIGINT, full_name STRING, email STRING, role STRING")
    edits_df = spark.createDataFrame([
        ("own", 2, "lecturers", 2, ["full_name", "email"]), ("role", 3, "lecturers", 3, ["full_name", "role"]),
        ("any", 1, "lecturers", 3, ["role"]), ("discipline", 3, "disciplines", 5, ["name"]),
        ("ghost", 8, "lecturers", 8, ["email"])],
        "edit_kind STRING, editor_id BIGINT, target_table STRING, target_id BIGINT, fields ARRAY<STRING>")
    got = {r.edit_kind: r.permitted for r in policies.permitted_updates(edits_df, lect).collect()}
    assert got == {"own": True, "role": False, "any": True, "discipline": False, "ghost": False}


def test_topic_listing_and_details(spark, sf001):
    themes = read_table(spark, sf001, "themes")
    sections = read_table(spark, sf001, "sections")
    acts = read_table(spark, sf001, "activities")
    all_ids = sorted(r.id for r in themes.collect())
    page = catalog.paginate_topics(themes, sections, page=2, per_page=50).collect()
    assert [r.id for r in page] == all_ids[50:100]
    assert {r.total for r in page} == {len(all_ids)} and {r.pages for r in page} == {-(-len(all_ids) // 50)}
    per_theme = {}
    for a in acts.collect():
        per_theme.setdefault(a.theme_id, []).append(a.id)
    det = {r.id: r for r in catalog.topic_details(themes, sections, acts).collect()}
    for tid in all_ids:
        ids = [x.id for x in det[tid].activities]
        assert ids == sorted(per_theme.get(tid, [])) and det[tid].activities_count == len(ids)
    sec_id = sections.first().id
    filtered = catalog.list_topics(themes, sections, section_id=sec_id).collect()
    assert {r.section_id for r in filtered} <= {sec_id}
