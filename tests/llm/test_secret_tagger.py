"""The secret tagger on secrets that no pattern matches, and its decoder against all possible tags."""

from itertools import product

import numpy as np

from planloom.llm import crf, secrets
from planloom.llm.crf import ChainCrf


def test_decoders_find_the_best_of_all_tags(monkeypatch):
    monkeypatch.setattr(crf, "BLOCK_STEPS", 3)
    rng = np.random.default_rng(1)
    model = ChainCrf(4, 3)
    model.emission, model.transition = rng.normal(size=(4, 3)), 2 * rng.normal(size=(3, 3))
    lengths = [5, 0, 8, 1, 3, 7, 6]
    first = np.concatenate([[0], np.cumsum(lengths)])
    features = rng.normal(size=(first[-1], 4))
    scores = features @ model.emission
    best = []
    for a, b in zip(first[:-1], first[1:]):
        value = lambda tags: (sum(scores[a + i, tag] for i, tag in enumerate(tags))
                              + sum(model.transition[pair] for pair in zip(tags, tags[1:])))
        best += max(product(range(3), repeat=b - a), key=value)
    assert model.decode(features, first).tolist() == best
    assert model.decode_long(scores, first).tolist() == best


def test_secrets_that_no_pattern_matches(spark):
    # Made-up prose and made-up credentials that protect nothing.
    rng = np.random.default_rng(7)
    vocabulary = ["".join(rng.choice(list("abdefgilmnorstu"), rng.integers(2, 10))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choice(vocabulary, n))
    plain = [(i, prose(80) + f". On 12.05.2024 {prose(5)}, {prose(60)} a.b{i}@example.org {prose(9)}") for i in range(400)]
    model = secrets.fit_tagger(spark.createDataFrame(plain, "doc_id BIGINT, text STRING"))
    hidden = ["the password is Tr0ub4dor&3", "passwd: hUnt", "login with token xKqWzRtP", 'passphrase "correct horse battery staple"',
              'my password is "bluebird"', "secret was Zx9!pq", "the pwd is 7gH2kLmQ9", "password Gr4nd-P14no!22"]
    texts = [(i, f"{prose(30)} {hidden[i % len(hidden)]} {prose(30)}" if i < 80 else f"{prose(30)} the token of {prose(30)}")
             for i in range(160)]
    found = {r.doc_id: r for r in secrets.scan_texts(spark.createDataFrame(texts, "doc_id BIGINT, text STRING"), model).collect()}
    assert all(r.n_assign + r.n_access + r.n_hex == 0 for r in found.values())
    hits = 0
    for i, text in texts[:80]:
        secret = hidden[i % len(hidden)]
        end = text.index(secret) + len(secret)
        hits += any(int(span.split(":")[2]) == end for span in found[i].spans.split(",") if span)
    alarms = sum(found[i].spans != "" for i in range(80, 160))
    print(f"recall {hits / 80:.2f}, false alarms {alarms / 80:.2f}")
    assert hits >= 64 and alarms <= 2


def test_every_word_of_every_text_is_learned_from(spark):
    # Made-up prose.
    texts = [(i, "the wind went over the low hills " * (1 + i % 40)) for i in range(3000)] + [(3000, "rain " * 300_000)]
    table = spark.createDataFrame(texts, "doc_id BIGINT, text STRING").select("text")
    learned = table.mapInArrow(secrets._learn, "words BIGINT, weights ARRAY<DOUBLE>").selectExpr("sum(words)").first()[0]
    assert learned >= sum(len(text.split()) for _, text in texts)
