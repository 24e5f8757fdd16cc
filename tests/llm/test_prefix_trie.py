"""The conversation trie against plain counting of prefixes; all conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from planloom.llm import prefix_trie


def count_prefixes(talks):
    """Rows of the trie over {conv_id: [(role, text)]}, by looking at every prefix of every conversation."""
    members = defaultdict(list)
    for conv_id, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv_id)
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(prefix))
        rows.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
                     sum(len(p) == len(prefix) + 1 for p in below),
                     sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below) for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def made_up_talks(count):
    rng = random.Random(4)
    turns = [("user", "Hi"), ("user", "Grüß dich"), ("assistant", ""), ("assistant", "Hello! 🙂"), ("", "a\x00b"), ("user", "x" * 5000)]
    return {rng.randrange(-50, 10 ** 12) if i % 9 else i: [turns[min(rng.randrange(9), 5)] for _ in range(rng.randrange(7))]
            for i in range(count)}


@pytest.mark.parametrize("range_bytes", [prefix_trie.RANGE_BYTES, 700])
def test_equals_plain_counting(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(prefix_trie, "RANGE_BYTES", range_bytes)
    talks = made_up_talks(200) | {10 ** 13 + i: [("user", "Hi"), ("assistant", "Yes?")] for i in range(9000, 9200)}
    rows = [(conv_id, turn if turn else None, role or None, text or None, "extra")
            for conv_id, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    rows.append((None, 1, "user", "belongs to nothing", "extra"))
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn INT, role STRING, text STRING, key STRING").repartition(7)
    every = spark.createDataFrame([(c,) for c in talks] * 2, "conv_id BIGINT")
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns, every).collect()), key=str) == sorted(count_prefixes(talks), key=str)


def test_without_conversations(spark):
    turns = spark.createDataFrame([], "conv_id BIGINT, turn INT, role STRING, text STRING")
    assert prefix_trie.prefix_trie(turns).collect() == []


def test_branches_grow_through_all_layouts():
    branches = prefix_trie.Branches()
    order = random.Random(1).sample(range(256), 256)
    for count, byte in enumerate(order, 1):
        branches.add(byte, f"node {byte}")
        assert len(list(branches)) == count
        assert branches.layout == next(i for i, size in enumerate(branches.SIZES) if count <= size)
        assert all(branches.find(b) == (f"node {b}" if b in order[:count] else None) for b in range(256))
