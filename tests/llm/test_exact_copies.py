"""Grace hash deduplication against plain grouping, on small rows made up for the tests."""

import hashlib

import pytest

from planloom.llm import exact_copies

TEXTS = ["Same text", "same TEXT", "same text ", "Éa", "éa", "", None, "x" * 300_000, "X" * 300_000, " ", "\x00", "a\x00b"]


def expected_groups(rows):
    folded = [(doc_id, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")) for doc_id, text in rows]
    return [(doc_id, max((i for i, t in folded if t == text and i is not None), default=None),
             sum(t == text for _, t in folded), hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in folded]


@pytest.mark.parametrize("table_bytes", [exact_copies.TABLE_BYTES, 2_000])
def test_equals_plain_grouping(spark, table_bytes):
    rows = [(i, text) for i, text in enumerate(TEXTS * 3)] + [(i, f"text {i % 70}") for i in range(100, 400)]
    rows += [(None, "same text"), (None, "only without id"), (None, "only without id"), (399, "text 49"), (399, "text 49")]
    docs = spark.createDataFrame([(a, b, "extra", 1) for a, b in rows],
                                 "doc_id BIGINT, text STRING, content STRING, row INT").repartition(5)
    found = exact_copies.exact_copies(docs, table_bytes=table_bytes).collect()
    key = lambda row: tuple(str(x) for x in row)
    assert (sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=key)
            == sorted(expected_groups(rows), key=key))
    kept = [r.text_sha256 for r in found if r.kept]
    assert len(kept) == len(set(kept)) == len({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_empty_table(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], "doc_id BIGINT, text STRING")).collect() == []


def test_full_table_still_matches_its_contents():
    table = exact_copies.ContentTable(1_000)
    digest = lambda content: hashlib.sha256(content).digest()
    contents = [b"%d" % i * 100 for i in range(10)]
    first = [table.first_row(digest(c), c, i) for i, c in enumerate(contents)]
    known = [i for i in first if i is not None]
    assert 0 < len(known) < 10
    assert [table.first_row(digest(c), c, 99) for c in contents] == first
    same_start = table.first_row(digest(contents[0]), b"another content", 50)
    assert same_start is None
