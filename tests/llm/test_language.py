"""Language models against plain Kneser-Ney models, on texts made up for the tests."""

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from planloom.llm import language
from planloom.llm import words as W

TEXTS = [
    ("en", "The night was long, and the wind went over the low hills with rain."), ("en", "rain and wind; then a calm day"),
    ("de", "Die Nacht war lang und der Wind ging mit Regen durch das stille Tal"), ("de", "ein stiller Tag, ein Wind!"),
    ("uk", "ніч була довга, і вітер ішов над полем"), ("en", ""), ("uk", "... 12"),
]
ASKED = ["the rain and wind", "Der Wind.", "", "!?", "вітер і ніч", "x", "the rain and wind", "жж zz 語"]


def padded(text):
    spoken = re.sub(r"[\W\d_]+", " ", text.lower()).strip()
    return f"    {spoken} " if spoken else ""


def plain_bits(texts, letters, asked):
    """Bits per letter of ``asked`` under one model, by the textbook recursion."""
    counts = {4: Counter(t[i - 3:i + 1] for t in map(padded, texts) for i in range(4, len(t)))}
    for size in (3, 2, 1):
        counts[size] = Counter(gram[1:] for gram in counts[size + 1])
    following = {size: defaultdict(list) for size in counts}
    for size, grams in counts.items():
        for gram, n in grams.items():
            following[size][gram[:-1]].append(n)

    def probability(gram):
        if not gram:
            return 1 / (1 + letters)
        size, lower = len(gram), probability(gram[1:])
        after = following[size][gram[:-1]]
        if not after:
            return lower
        once, twice = (sum(n == k for n in counts[size].values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        return (max(0, counts[size][gram] - discount) + discount * len(after) * lower) / sum(after)

    text = padded(asked)
    ends = range(4, len(text))
    return sum(-math.log2(probability(text[i - 3:i + 1])) for i in ends) / max(1, len(ends))


@pytest.fixture(scope="module")
def models(spark):
    rows = [(i, lang, text) for i, (lang, text) in enumerate(TEXTS)]
    return language.learn(spark.createDataFrame(rows, "doc_id BIGINT, lang STRING, text STRING"))


def judge(models, texts):
    (_, _, data, offsets), = W.text_chunks(pa.array(texts))
    return models.judge(data, offsets)[0]


def test_models_equal_plain_ones(models):
    assert models.langs == ["de", "en", "uk"]
    letters = len(set("".join(padded(text) for _, text in TEXTS)))
    for text, bits in zip(ASKED, judge(models, ASKED)):
        expected = [plain_bits([t for lang, t in TEXTS if lang == name], letters, text) for name in models.langs]
        assert bits == pytest.approx(expected, rel=1e-5), text


def test_a_text_scores_the_same_alone_and_among_others(models):
    together = judge(models, ASKED)
    assert all(judge(models, [text])[0].tolist() == bits.tolist() for text, bits in zip(ASKED, together))


def test_models_in_many_shards_equal_those_in_one(spark, models, monkeypatch):
    monkeypatch.setattr(language, "SHARD_ROWS", 100)
    rows = [(i, lang, text) for i, (lang, text) in enumerate(TEXTS)]
    split = language.learn(spark.createDataFrame(rows, "doc_id BIGINT, lang STRING, text STRING"))
    assert split.shards >= 4 and models.shards == 1
    assert judge(split, ASKED).tolist() == judge(models, ASKED).tolist()


def test_usual_range_comes_from_all_documents(spark):
    texts = ["the rain and wind", "a calm day with little wind"]
    rows = spark.range(20_001).selectExpr("id AS doc_id", "'en' AS lang", f"IF(id <= 10000, '{texts[0]}', '{texts[1]}') AS text")
    for learned, median in ((rows, texts[0]), (rows.where("doc_id > 0").union(rows.where("doc_id = 20000")), texts[1])):
        models = language.learn(learned)
        assert models.usual[0] == pytest.approx(judge(models, [median])[0][0])
