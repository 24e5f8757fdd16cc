"""Web archives and embeddings, on small rows made up for the tests."""

import hashlib

import numpy as np

from planloom.llm import near_vectors, warc
from planloom.session import Scratch, list_names


def test_archive_round_trip(spark):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 100
    rows = [(1, "http://a/", page), (2, "http://b/\r\nx", page), (3, None, None), (4, "u", "small"), (5, "u", "small"),
            (6, "u", page), (6, "u", page), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    warc.register(spark)
    for compression in ("none", "gzip"):
        path = Scratch(spark, "test").new_path("warc")
        warc.write_pages(pages, path, compression)
        records = spark.read.format("warc").load(path)
        found = sorted(warc.page_records(records).collect(), key=lambda r: r.page_id or 0)
        for row, (page_id, _, html) in zip(found, sorted(rows, key=lambda r: r[0] or 0)):
            payload = (html or "").encode()
            assert (row.page_id, row.payload_bytes) == (page_id, len(payload))
            assert row.payload_digest == hashlib.sha1(payload).hexdigest()
            copied = html == page and page_id != 6
            assert (row.record_type, row.refers_to) == (("revisit", 6) if copied else ("response", None))
        revisits = records.where("record_type = 'revisit'").select("record_id", "payload_length")
        assert revisits.count() == 3
    warc.write_pages(pages.limit(0), path + "-empty")


def test_archives_are_compressed_unless_told_otherwise(spark):
    path = Scratch(spark, "test").new_path("warc")
    warc.write_pages(spark.createDataFrame([(1, "http://a/", "<p>a</p>")], "page_id BIGINT, url STRING, html STRING"), path)
    names = [name for name in list_names(spark, path) if name[0] not in "._"]
    assert names and all(name.endswith(".gz") for name in names)


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    vectors = np.concatenate([base, base[:20] + rng.normal(scale=0.05, size=(20, 8)), base[:5]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 8, 1), (102, [float("nan")] * 8, 1), (103, [None] * 8, 1), (104, base[0].tolist(), None),
           (105, [], 0), (106, [1.0, 2.0], 0), (107, [float("inf")] + [1.0] * 7, 0)]
    found = near_vectors.near_vector_groups(
        spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(unit)) % 2
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    reach = near
    for _ in range(6):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    assert len(found) == len(rows) + len(odd)
    for row in found:
        if row.vec_id < 100:
            assert (row.n_links, row.component_id) == (near[row.vec_id].sum() - 1, reach[row.vec_id].argmax())
        else:
            assert (row.n_links, row.component_id, row.kept) == (0, row.vec_id, True)
