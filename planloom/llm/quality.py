"""Quality of documents: rule counts, and lines labelled as content or boilerplate."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.llm import words as W
from planloom.llm.crf import ChainCrf
from planloom.llm.samples import sample_rows

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
#: Labelled documents that the line model is fitted on.
FIT_DOCUMENTS = 4_000
#: Share of a document's words that must stand in content lines.
LEAST_CONTENT = 0.5

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_UPPER = np.isin(np.arange(256), range(0x41, 0x5B))
_IS_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
_IS_DIGIT = np.isin(np.arange(256), range(0x30, 0x3A))
_IS_MARK = ~_IS_LETTER & ~_IS_DIGIT & ~W.IS_SPACE
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = 13


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Running count of ``flags`` before each edge."""
    return np.concatenate([[0], np.cumsum(flags)])[edges]


class _Lines:
    """Lines of a chunk of texts that hold a word: where they begin, their texts, words and features."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, words: W.Words):
        breaks = np.flatnonzero(data == 0x0A)
        start = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
        start = start[start < len(data)]
        end = np.append(start[1:], len(data))[:len(start)]
        end = end - (data[end - 1] == 0x0A)
        first = np.searchsorted(words.start, start)
        count = np.diff(np.append(first, len(words.start)))
        some = count > 0
        self.start, self.end, self.first, self.words = start[some], end[some], first[some], count[some]
        self.text = np.searchsorted(offsets, self.start, "right") - 1
        #: Where each text's lines begin.
        self.of_text = np.searchsorted(self.text, np.arange(len(offsets)))
        self.hash = W.hash_ranges(data, self.start, self.end) if len(self.start) else np.zeros(0, np.uint64)

    def features(self, data: np.ndarray, words: W.Words) -> np.ndarray:
        n = np.maximum(self.end - self.start, 1)
        share = lambda table: (_sums(table[data], self.end) - _sums(table[data], self.start)) / n
        last = self.first + self.words
        same = np.concatenate([[False], words.hash[1:] == words.hash[:-1]])
        repeated = (_sums(same, last) - _sums(same, np.minimum(self.first + 1, last))) / self.words
        size = (self.end - self.start) / self.words
        mark_at_end = _IS_MARK[data[words.end - 1]]
        marked = (_sums(mark_at_end, last) - _sums(mark_at_end, self.first)) / self.words
        lone = mark_at_end & (words.end - words.start == 1)
        lone = (_sums(lone, last) - _sums(lone, self.first)) / self.words
        return np.column_stack([
            np.ones(len(n)), 4 * share(_IS_UPPER), 4 * share(_IS_MARK), 4 * share(_IS_SYMBOL), 4 * share(_IS_DIGIT),
            2 * repeated, 2 * marked, repeated > 0.3, marked > 0.6, self.words < 4, np.log1p(self.words) / 5,
            np.clip(size, 0, 20) / 10, 4 * lone])


def _count_base(data: np.ndarray, offsets: np.ndarray, words: W.Words, lines: _Lines) -> list[np.ndarray]:
    per_text = lambda flags: np.diff(_sums(flags, offsets))
    distinct, first = W.distinct_per_text(lines.hash, lines.of_text)
    dup_lines = np.diff(lines.of_text) - np.diff(first)

    counts = np.diff(words.first)
    hashes, at, first = W.shingles(words, WINDOW_WORDS)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), np.diff(first))
    whole = counts[text.astype(np.int64)] >= WINDOW_WORDS
    keys, at = ((text << np.uint64(54)) | (hashes >> np.uint64(10)))[whole], at[whole]
    order = np.argsort(keys)
    same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    edges = np.zeros(len(words.hash) + WINDOW_WORDS + 1, np.int64)
    twice = at[np.unique(np.concatenate([order[same], order[same + 1]]))]
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + WINDOW_WORDS, -1)
    repeated = np.diff(_sums(np.cumsum(edges)[:len(words.hash)] > 0, words.first))
    return [counts, per_text(((data & 0xC0) != 0x80) & ~W.IS_SPACE[data]), per_text(_IS_SYMBOL[data]), dup_lines,
            repeated]


def fit_lines(docs: DataFrame, labels: DataFrame) -> ChainCrf:
    """Learn to tell content lines from boilerplate.

    There are no labels of lines, so those of a document that is labelled good
    (``labels`` has doc_id and quality, 0 or 1) count as content and those of a
    bad one as boilerplate. Without labels, every line is content.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    chosen = sample_rows(known.dropDuplicates(["doc_id"]), FIT_DOCUMENTS)

    def collect(batches):
        for batch in batches:
            for lo, hi, data, offsets in W.text_chunks(batch.column(1)):
                words = W.split_words(data, offsets)
                lines = _Lines(data, offsets, words)
                features = lines.features(data, words).astype(np.float32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, hi - lo),
                    pa.ListArray.from_arrays(pa.array(lines.of_text * FEATURES, pa.int32()),
                                             pa.array(features.reshape(-1)))], names=["quality", "features"])

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("quality").cast("int"), "text")
            .mapInArrow(collect, "quality INT, features ARRAY<FLOAT>")).toPandas()
    model = ChainCrf(FEATURES, 2)
    model.emission[0, 1] = 1
    if len(rows):
        features = np.concatenate(rows.features.tolist()).reshape(-1, FEATURES).astype(np.float64)
        length = rows.features.map(len).to_numpy() // FEATURES
        model.fit(features, np.repeat(rows.quality.to_numpy(), length), np.concatenate([[0], np.cumsum(length)]))
    return model


def rate_documents(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Counts and verdict for each whole text.

    Words are runs of characters other than space and U+0009-U+000D. Returns
    one row per input row: doc_id, n_words, word_chars (code points in words),
    n_symbols (of #*$%&|<>), n_dup_lines (lines with a word that equal an earlier
    line), n_repeat_words (words in 5-word windows that the text has twice or
    more), base_failed (under 10 words, or over 20% repeated words), content
    (share of words in lines that the model marks as content) and kept: not
    base_failed, and at least half of the words are content. Null texts have no
    words. Repeated rows are rated each; other columns are ignored.
    """
    def rate(batches):
        for batch in batches:
            for lo, hi, data, offsets in W.text_chunks(batch.column(1)):
                words = W.split_words(data, offsets)
                lines = _Lines(data, offsets, words)
                base = _count_base(data, offsets, words, lines)
                content = model.decode(lines.features(data, words), lines.of_text) * lines.words
                share = np.diff(_sums(content, lines.of_text)) / np.maximum(base[0], 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), *map(pa.array, base), pa.array(share)],
                    names=["doc_id", *BASE, "content"])

    schema = ", ".join(["doc_id BIGINT", *(f"{name} BIGINT" for name in BASE), "content DOUBLE"])
    rated = docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(rate, schema)
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return rated.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content") >= LEAST_CONTENT))
