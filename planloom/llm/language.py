"""Language of texts by character language models.

One interpolated Kneser-Ney model of 4-grams is learned per language from
labelled documents. Texts are read as lower-case letters, with every run of
other characters as one gap. The languages' models share sorted arrays of n-gram
hashes, stored in shards, with a column of values per language.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planloom.llm import words as W
from planloom.session import Scratch

ORDER = 4
UNKNOWN = "und"
#: Rows of the models in a shard, about.
SHARD_ROWS = 4_000_000
#: Shards that a worker process keeps in memory.
SHARDS_IN_MEMORY = 8
#: Ranks of the limits of rejection among all labelled documents are right to one in this many.
RANK_ACCURACY = 100_000
#: Bits per character over the highest normal cross-entropy from which on a text is rejected.
SLACK_BITS = 0.5
#: Characters of normal text that a text's own cross-entropy is averaged with before it is judged.
PRIOR_CHARACTERS = 50


@cache
def _letters() -> np.ndarray:
    """Lower-case letter of each code point below U+10000, 0 for what is no letter."""
    found = np.zeros(1 << 16, np.uint32)
    for code in range(1 << 16):
        if (char := chr(code)).isalpha():
            found[code] = ord(low) if len(low := char.lower()) == 1 else code
    return found


def read_letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters and gaps (0) of a chunk of texts, and where each text begins.

    Every text has one gap before its first letter and one after its last, whatever stands
    there; a text without letters is a single gap. Letters beyond U+FFFF count as themselves.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    if len(data) and data.max() < 0x80:
        first = offsets
    else:
        first = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letters = np.where(codes < 1 << 16, _letters()[codes & 0xFFFF], codes)
    letters = np.insert(letters, np.repeat(first, 2)[1:-1], 0)
    first = first + 2 * np.arange(len(first))
    first[-1] = len(letters)
    keep = np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])
    keep[first[:-1]] = True
    return letters[keep], np.concatenate([[0], np.cumsum(keep)])[first]


def _ngrams(letters: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ORDER-grams (16 bits a letter) that end at each letter or gap after a text's opening gap."""
    wide = letters.astype(np.uint64) & np.uint64(0xFFFF)
    grams = wide.copy()
    text = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(letters))))
    for back in range(1, ORDER):
        before = np.zeros(len(wide), np.uint64)
        before[back:] = np.where(text[back:] == text[:-back], wide[:-back], 0)
        grams |= before << np.uint64(16 * back)
    ends = np.ones(len(letters), bool)
    ends[first] = False
    return grams[ends], text[ends]


def _count(batches):
    """Number of each n-gram by language in a partition."""
    merged: dict[str, list] = {}

    def merge(parts):
        grams, which = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(which, np.concatenate([c for _, c in parts])).astype(np.int64)

    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lo, hi, data, offsets in W.text_chunks(batch.column(1)):
            letters, first = read_letters(data, offsets)
            grams, text = _ngrams(letters, first[:-1])
            for lang in set(langs[lo:hi]):
                parts = merged.setdefault(lang, [])
                parts.append(np.unique(grams[(langs[lo:hi] == lang)[text]], return_counts=True))
                if len(parts) > 16:
                    merged[lang] = [merge(parts)]
    for lang, parts in merged.items():
        grams, counts = merge(parts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)),
                                          pa.array(counts)], names=["lang", "gram", "count"])


def _levels(counts: DataFrame) -> DataFrame:
    """Counts of all orders: (size, lang, gram, number).

    The highest order counts occurrences. Each lower one counts the different letters
    before an n-gram, so it has one row for each n-gram of the order above.
    """
    level = counts.select(F.lit(ORDER).alias("size"), "lang", "gram", F.col("count").alias("number"))
    levels = level
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * size) - 1)).alias("gram")
        level = level.groupBy("lang", shorter).agg(F.count(F.lit(1)).alias("number"))
        level = level.select(F.lit(size).alias("size"), "lang", "gram", "number")
        levels = levels.union(level)
    return levels


def _parameters(levels: DataFrame) -> DataFrame:
    """What the models add up: (lang, size, is_history, gram, value).

    For an n-gram, its discounted share of what follows its history; for a history, the weight
    of the next lower order less 1, so that 0 stands for n-grams and histories that were
    never seen. The discount of a language and order is once / (once + 2 * twice), from the
    numbers of n-grams counted once and twice, or 0.5 if there are none of either.
    """
    once, twice = (F.count_if(F.col("number") == times) for times in (1, 2))
    discounts = levels.groupBy("size", "lang").agg(
        F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5).alias("discount"))
    levels = levels.withColumn("history", F.shiftrightunsigned("gram", 16))
    histories = (levels.groupBy("size", "lang", "history").agg(F.sum("number").alias("total"), F.count("*").alias("kinds"))
                 .join(discounts, ["size", "lang"]))
    grams = levels.join(histories, ["size", "lang", "history"]).select(
        "lang", "size", F.lit(False).alias("is_history"), "gram",
        ((F.col("number") - F.col("discount")) / F.col("total")).alias("value"))
    return grams.union(histories.select("lang", "size", F.lit(True), "history",
                                        F.col("discount") * F.col("kinds") / F.col("total") - 1))


def _keys(grams: np.ndarray, size: int | np.ndarray, is_history: bool | np.ndarray) -> np.ndarray:
    """Hash under which an n-gram or history of an order is stored."""
    kind = 2 * np.asarray(size, np.uint64) + np.asarray(is_history, np.uint64)
    return W.mix(W.mix(grams) + kind).view(np.int64)


def _hash_rows(batches, langs: list[str], shards: int):
    column = {lang: i for i, lang in enumerate(langs)}
    for batch in batches:
        grams = batch.column("gram").to_numpy().view(np.uint64)
        keys = _keys(grams, batch.column("size").to_numpy(), batch.column("is_history").to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays(
            [pa.array((keys & (shards - 1)).astype(np.int32)), pa.array(keys),
             pa.array([column[lang] for lang in batch.column("lang").to_pylist()], pa.int32()),
             batch.column("value").cast(pa.float32())], names=["shard", "key", "lang", "value"])


@lru_cache(maxsize=SHARDS_IN_MEMORY)
def _shard(path: str, shard: int, langs: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a shard, and their values with a column per language."""
    files, folder = fs.FileSystem.from_uri(f"{path}/shard={shard}")
    if files.get_file_info(folder).type == fs.FileType.NotFound:
        return np.zeros(0, np.int64), np.zeros((0, langs), np.float32)
    rows = pq.read_table(folder, filesystem=files, columns=["key", "lang", "value"], partitioning=None)
    keys, lang, value = (rows.column(name).to_numpy() for name in ("key", "lang", "value"))
    new = np.diff(keys, prepend=keys[:1] - 1) != 0
    values = np.zeros((int(new.sum()), langs), np.float32)
    values[np.cumsum(new) - 1, lang] = value
    return keys[new], values


@dataclass
class LanguageModels:
    """Kneser-Ney models of all languages, stored as sorted hash arrays in shards below ``path``."""
    langs: list[str]
    path: str = ""
    shards: int = 1
    #: Probability of a letter that says nothing about the language.
    floor: float = 1.0
    #: Cross-entropy in bits from which on a text is rejected, and the usual one, by language.
    limits: np.ndarray | None = None
    usual: np.ndarray | None = None

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Stored values of each key, a column per language; 0 where there is none."""
        found = np.zeros((len(keys), len(self.langs)))
        shard = keys & (self.shards - 1)
        for number in np.unique(shard).tolist():
            own = np.flatnonzero(shard == number)
            stored, values = _shard(self.path, number, len(self.langs))
            at = np.searchsorted(stored, keys[own])
            hit = np.flatnonzero(at < len(stored))
            hit = hit[stored[at[hit]] == keys[own[hit]]]
            found[own[hit]] = values[at[hit]]
        return found

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Probability of each n-gram's last letter after the others: one column per language."""
        result = np.full((len(grams), len(self.langs)), self.floor)
        for size in range(1, ORDER + 1):
            part = grams & np.uint64((1 << 16 * size) - 1)
            result *= 1 + self._find(_keys(part >> np.uint64(16), size, True))
            result += self._find(_keys(part, size, False))
        return result

    def judge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy of each text in bits per letter or gap (texts x languages), and its number of letters."""
        letters, first = read_letters(data, offsets)
        grams, _ = _ngrams(letters, first[:-1])
        begin = first - np.arange(len(first))
        sizes = np.diff(begin)
        bits = np.zeros((len(sizes), len(self.langs)))
        some = sizes > 0
        if some.any():
            different, which = np.unique(grams, return_inverse=True)
            each = -np.log2(self.probabilities(different))
            bits[some] = np.add.reduceat(each[which], begin[:-1][some], axis=0)
        return bits / np.maximum(sizes, 1)[:, None], np.add.reduceat(letters != 0, first[:-1], dtype=np.int64)


def learn(docs: DataFrame) -> LanguageModels:
    """Learn from all of ``docs`` (doc_id, text, lang); rows without a language are passed over.

    Every n-gram counts, however rare. The models are computed and stored by Spark, in a folder
    below the checkpoint folder that stays for as long as texts are to be identified;
    tasks read the shards that they need.
    """
    scratch = Scratch(docs.sparkSession, "language")
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    counts = (known.select("lang", "text").mapInArrow(_count, "lang STRING, gram BIGINT, count BIGINT")
              .groupBy("lang", "gram").agg(F.sum("count").alias("count")))
    levels = scratch.store(_levels(scratch.store(counts, "counts")), "levels")
    found = levels.where("size = 1").agg(F.collect_set("lang").alias("langs"), F.count_distinct("gram").alias("letters")).first()
    langs = sorted(found.langs)
    if not langs:
        scratch.clear()
        return LanguageModels([])
    shards = 1 << ((levels.count() - 1) // SHARD_ROWS).bit_length()
    path = f"{scratch.root}/models"
    (_parameters(levels)
     .mapInArrow(lambda batches: _hash_rows(batches, langs, shards), "shard INT, key BIGINT, lang INT, value FLOAT")
     .repartition(shards, "shard").sortWithinPartitions("shard", "key").write.partitionBy("shard").parquet(path))
    scratch.clear()
    models = LanguageModels(langs, path, shards, 1 / (1 + found.letters), np.full(len(langs), np.inf), np.zeros(len(langs)))
    judged = known.select("lang", "text").mapInArrow(lambda batches: _calibrate(batches, models), "lang STRING, bits DOUBLE, letters BIGINT")
    judged = scratch.store(judged.where("letters > 0"), "judged")
    medians = judged.groupBy("lang").agg(F.percentile_approx("bits", 0.5, RANK_ACCURACY).alias("usual"))
    steady = _steady(F.col("bits"), F.col("letters"), F.col("usual"))
    ranges = judged.join(medians, "lang").groupBy("lang", "usual").agg(F.percentile_approx(steady, 0.999, RANK_ACCURACY).alias("highest"))
    limits, usual = models.limits.copy(), models.usual.copy()
    for row in ranges.collect():  # one row per language
        i = langs.index(row.lang)
        usual[i], limits[i] = row.usual, row.highest + SLACK_BITS
    scratch.clear()
    return replace(models, limits=limits, usual=usual)


def _steady(bits, letters, usual):
    return (bits * letters + usual * PRIOR_CHARACTERS) / (letters + PRIOR_CHARACTERS)


def _calibrate(batches, models: LanguageModels):
    column = {lang: i for i, lang in enumerate(models.langs)}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for lo, hi, data, offsets in W.text_chunks(batch.column(1)):
            bits, letters = models.judge(data, offsets)
            own = [column.get(lang, 0) for lang in langs[lo:hi]]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), pa.array(bits[range(hi - lo), own]),
                                              pa.array(letters.astype(np.int64))], names=["lang", "bits", "letters"])


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Language of each whole text by the lowest cross-entropy per letter.

    Returns one row per input row: doc_id, lang_pred, score (0 to 1, the share of
    the best model in the probability of 20 typical letters), bits (cross-entropy
    per letter) and accepted. Null texts, texts without a letter, and all texts if
    no language was learned are ``und`` with score 0 and are not accepted. A text
    is also rejected if its best cross-entropy is far above that language's
    usual range; lang_pred then still names the nearest one. Ties go to the
    language that sorts first. Other columns are ignored.
    """
    def predict(batches):
        langs = np.array([*models.langs, UNKNOWN], object)
        for batch in batches:
            for lo, hi, data, offsets in W.text_chunks(batch.column(1)):
                best = np.full(hi - lo, len(models.langs))
                score, lowest, accepted = np.zeros(hi - lo), np.zeros(hi - lo), np.zeros(hi - lo, bool)
                if models.langs:
                    bits, letters = models.judge(data, offsets)
                    spoken = letters > 0
                    nearest = bits.argmin(axis=1)
                    lowest = bits.min(axis=1)
                    best[spoken] = nearest[spoken]
                    score[spoken] = (1 / np.exp2(20 * (lowest[:, None] - bits)).sum(axis=1))[spoken]
                    steady = _steady(lowest, letters, models.usual[nearest])
                    accepted = spoken & (steady <= models.limits[nearest])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(langs[best], pa.string()), pa.array(score),
                     pa.array(lowest), pa.array(accepted)], names=["doc_id", "lang_pred", "score", "bits", "accepted"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(
        predict, "doc_id BIGINT, lang_pred STRING, score DOUBLE, bits DOUBLE, accepted BOOLEAN")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the fifth by id that models never learn from; rows without an id are."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))
