"""Hard negatives against a search through all pairs, on small rows made up for the tests."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from planloom.llm import hard_negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 47), (70, 65, 130), (5, 90, 3), (0, 4, 7)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(1)
    for top in (300, 1 << 28):
        a, b = rng.integers(-top, top, shape[:2]), rng.integers(-top, top, shape[1:])
        assert (hard_negatives.strassen(a, b, leaf=8) == a @ b).all()


def all_pairs(rows):
    found = []
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        score = {i: int(np.dot(vector, other)) for i, other, _ in rows}
        same = sorted((i for i, _, other in rows if other == label and i != anchor), key=lambda i: (-score[i], i))
        for positive in same[:5]:
            window = sorted((i for i, _, other in rows if other != label
                             and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]), key=lambda i: (-score[i], i))
            found += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(window[:10], 1)]
    return sorted(found)


def test_equals_all_pairs(spark, monkeypatch):
    for name, rows in (("ANCHOR_ROWS", 7), ("CANDIDATE_ROWS", 60), ("TILE_ROWS", 16)):
        monkeypatch.setattr(hard_negatives, name, rows)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 6)).round(1)
    vectors[50:60] = vectors[50]
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, rng.integers(0, 3, 300)))]
    odd = [(1000, None, 1), (1010, [float("nan")] * 6, 1), (1020, [None] * 6, 1), (1030, vectors[0].tolist(), None),
           (1040, [float("inf")] * 6, 1), (1050, [], 1), (None, vectors[0].tolist(), 1), (1060, [0.5], 9)]
    table = spark.createDataFrame([(*row, "extra") for row in rows + odd + rows[:40]],
                                  "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT, vector STRING")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    whole = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows]
    assert sorted(tuple(row) for row in found.collect()) == all_pairs(whole)
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).collect() == []
    assert hard_negatives.hard_negatives(table, F.lit(False)).collect() == []
