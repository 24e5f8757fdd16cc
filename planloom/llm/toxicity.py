"""Toxicity of texts by a weighted lexicon that is learned from labelled documents."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.llm import words as W
from planloom.llm.samples import sample_rows

#: Labelled documents that the lexicon and its weights are fitted on.
FIT_DOCUMENTS = 10_000
#: Terms kept at most, and toxic texts that must hold a term.
MOST_TERMS, LEAST_TEXTS = 300, 5
#: A term must be this many standard deviations more frequent in toxic texts than in all.
LEAST_DEVIATIONS = 4.0

#: Characters that stand in for letters: digits and signs, then Cyrillic and Greek look-alikes.
LOOK_ALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ո": "n",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
#: Harmless phrases in which a word of the lexicon may stand.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "sore loser", "trash bag")
_PARTS = re.compile(r"[^\W_]+")


class _Folding(dict):
    """Translation of characters: look-alikes to their letters, what is no letter to a space."""

    def __missing__(self, code: int) -> int | str:
        char = chr(code)
        self[code] = LOOK_ALIKES.get(char, code if char.isalpha() else " ")
        return self[code]


_folding = _Folding()


def fold(text: str) -> str:
    """Lower-case letters with look-alikes resolved and single spaces between and around the words."""
    return f" {' '.join(text.lower().translate(_folding).split())} "


@dataclass
class Lexicon:
    """Weights of terms, and the logistic curve from a text's weight to its score."""
    weights: dict[str, float]
    slope: float = 1.0
    middle: float = 1.0
    base: float = 0.01
    exceptions: tuple[str, ...] = EXCEPTIONS
    _automaton: object = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def weigh(self, text: str) -> float:
        """Sum of the terms' weights, less those in exception phrases, by the root of the text's length."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._automaton.add_word(f" {term} ", weight)
            for phrase in self.exceptions:
                held = sum(self.weights.get(word, 0.0) for word in phrase.split())
                self._automaton.add_word(f" {phrase} ", -held)
            self._automaton.make_automaton()
        folded = fold(text)
        total = sum(weight for _, weight in self._automaton.iter(folded)) if self.weights or self.exceptions else 0.0
        return max(0.0, total) / math.log2(8 + len(folded) / 6)

    def score(self, text: str) -> float:
        """Probability that the text is toxic; ``base`` if it holds no term."""
        weight = self.weigh(text)
        if weight <= 1e-9:
            return self.base
        return max(self.base, 1 / (1 + math.exp(-min(50.0, max(-50.0, self.slope * (weight - self.middle))))))


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn terms that mark toxic texts from ``labels`` (doc_id, toxic 0 or 1).

    Terms are the words that are far more frequent in toxic texts than by chance.
    Texts that share the 5-word shingle with the lowest hash count as one, as
    they mostly are copies of each other, so the words of a toxic text that was
    copied often get no weight. Without labels of both kinds, the lexicon is empty.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    chosen = sample_rows(known.dropDuplicates(["doc_id"]), FIT_DOCUMENTS)

    def split(batches):
        for batch in batches:
            words = [sorted(set(fold(text or "").split())) for text in batch.column(1).to_pylist()]
            family = []
            for _, _, data, offsets in W.text_chunks(batch.column(1)):
                hashes, _, first = W.shingles(W.split_words(data, offsets, fold=True))
                family += [int(hashes[a:b].min()) >> 1 if b > a else 0 for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(family, pa.int64()),
                                              pa.array(words, pa.list_(pa.string()))],
                                             names=["toxic", "family", "words"])

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("toxic").cast("int"), "text")
            .mapInArrow(split, "toxic INT, family BIGINT, words ARRAY<STRING>").toPandas())
    if not len(rows) or rows.toxic.nunique() < 2:
        return Lexicon({})
    rows = rows.sort_values(["family", "toxic"]).drop_duplicates("family")
    everywhere, in_toxic = Counter(), Counter()
    for toxic, words in zip(rows.toxic, rows.words):
        everywhere.update(words)
        if toxic:
            in_toxic.update(words)
    share = rows.toxic.mean()
    surplus = {word: (hits - share * everywhere[word]) / math.sqrt(share * (1 - share) * everywhere[word] + 1)
               for word, hits in in_toxic.items() if hits >= max(LEAST_TEXTS, 0.5 * everywhere[word])}
    terms = sorted((w for w, deviations in surplus.items() if deviations >= LEAST_DEVIATIONS),
                   key=lambda w: (-surplus[w], w))[:MOST_TERMS]
    lexicon = Lexicon({w: math.log((in_toxic[w] + 0.5) / (everywhere[w] - in_toxic[w] + 0.5))
                       - math.log(share / (1 - share)) for w in terms})
    unmarked = rows.toxic[[not lexicon.weights.keys() & set(words) for words in rows.words]]
    lexicon.base = float(min(0.49, unmarked.mean())) if len(unmarked) else 0.49
    return _set_curve(lexicon, docs, chosen)


def _set_curve(lexicon: Lexicon, docs: DataFrame, chosen: DataFrame) -> Lexicon:
    """Fit the logistic curve to the weights of sampled texts that hold a term."""
    def weigh(batches):
        for batch in batches:
            weights = [lexicon.weigh(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64())],
                                             names=["toxic", "weight"])

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("toxic").cast("int"), "text")
            .mapInArrow(weigh, "toxic INT, weight DOUBLE").where("weight > 0")).toPandas()
    if len(rows):
        x, y = rows.weight.to_numpy(), rows.toxic.to_numpy()
        a, b = 1.0, 0.0
        for _ in range(2000):
            error = y - 1 / (1 + np.exp(-np.clip(a * x + b, -50, 50)))
            a += 0.1 * ((error * x).mean() - 0.01 * a)
            b += 0.1 * (error.mean() - 0.01 * b)
        lexicon.slope = max(a, 0.1)
        lexicon.middle = -b / lexicon.slope
    return lexicon


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score each whole text: doc_id, score (0 to 1, higher if a toxic label is likelier) and predicted (score >= 0.5).

    Null and empty texts hold no term and get the score of such texts. Repeated
    rows are scored each; other columns are ignored.
    """
    def score(batches):
        for batch in batches:
            scores = [lexicon.score(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(score, "doc_id BIGINT, score DOUBLE")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
