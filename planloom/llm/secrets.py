"""Secrets in texts: patterns, and a sequence model that finds what the patterns miss."""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.llm import words as W
from planloom.llm.crf import ChainCrf

#: Kinds of spans, in the order in which spans with the same start are listed; the model's come last.
KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Every match of ASSIGN holds one of these, in lower case.
ASSIGN_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 8, 16, 32

#: Bytes of texts, and words at most, that the model takes one step for.
FIT_BYTES, FIT_WORDS = 1 << 18, 1 << 17
#: Steps that the model takes for the first texts of a task.
FIRST_ROUNDS = 80
#: Parts of words that announce a secret.
CUES = ("passw", "passphrase", "passcode", "pwd", "secret", "token", "api_key", "apikey", "api-key", "credential", "login")
#: Statements put into the texts that the model is fitted on: with a secret, and with a cue only.
WITH_SECRET = ("{cue}: {secret}", "{cue} = {secret}", "{cue} is {secret}", "{cue} {secret}", "{cue} was {secret}")
CUE_ONLY = ("{cue} {words}", "the {cue} is {words}", "a {cue} was {words}", "{words} {cue}. {words}")
OUTSIDE, BEGIN, INSIDE = range(3)
_DISGUISE = str.maketrans("aeiost", "431057")
_SPACE = re.compile(r"\s")
MASK = "[secret]"

_IS_DIGIT = np.isin(np.arange(256), range(0x30, 0x3A))
_IS_HEX = _IS_DIGIT | np.isin(np.arange(256), range(0x61, 0x67))
#: Class of each byte: sign, digit, small letter, capital, part of a character beyond ASCII.
_CLASS = np.select([_IS_DIGIT, np.isin(np.arange(256), range(0x61, 0x7B)), np.isin(np.arange(256), range(0x41, 0x5B)),
                    np.arange(256) >= 0x80], [1, 2, 3, 4]).astype(np.uint8)
_is_one_of = lambda signs: np.isin(np.arange(256), list(signs))
_IS_QUOTE, _IS_ASSIGNING, _IS_STOP = map(_is_one_of, (b"\"'`", b":=", b".,;!?)"))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches, in order.

    Matches of a kind are found from left to right without overlap; those that
    are too short are then dropped. A run of hex digits is matched whole, so it
    can be asked for its length at once.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _texts_with_patterns(data: np.ndarray, offsets: np.ndarray) -> set[int]:
    """Numbers of the texts that may match a pattern, found on the bytes of the whole chunk."""
    at = []
    for blob, names in ((W.LOWER[data].tobytes(), ASSIGN_NAMES), (data.tobytes(), (b"AKIA",))):
        for name in names:
            at += _places(blob, name)
    # A gap before each text keeps a run of hex digits from reaching into the next text.
    spaced = np.insert(_IS_HEX[data], offsets[:-1], False)
    edges = np.flatnonzero(np.diff(spaced, prepend=False, append=False))
    runs = edges[::2][np.diff(edges)[::2] >= LEAST_HEX]
    texts = set((np.searchsorted(offsets, at, "right") - 1).tolist())
    return texts | set((np.searchsorted(offsets + np.arange(len(offsets)), runs, "right") - 1).tolist())


def _places(blob: bytes, name: bytes) -> list[int]:
    found, place = [], blob.find(name)
    while place >= 0:
        found.append(place)
        place = blob.find(name, place + 1)
    return found


def _describe(data: np.ndarray, words: W.Words) -> list[np.ndarray]:
    """Features of every word, each as flags: its shape, its neighbours, and the text it stands in."""
    start, end = words.start, words.end
    texts = np.diff(words.first)
    place = np.arange(len(start)) - np.repeat(words.first[:-1], texts)
    left = np.repeat(words.first[1:], texts) - np.arange(len(start)) - 1

    def count(flags, start=start):
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int32)])
        return sums[end] - sums[start]

    def before(flags, steps=1):
        moved = np.zeros(len(flags), bool)
        moved[steps:] = flags[:-steps]
        return moved & (place >= steps)

    def often(flags):
        """Whether more than one in twenty words of the text has the flag."""
        sums = np.concatenate([[0], np.cumsum(flags)])[words.first]
        return np.repeat(20 * np.diff(sums) > texts, texts)

    classes = _CLASS[data]
    size = end - start
    digits, small, capitals, wide = (count(classes == kind) for kind in range(1, 5))
    changes = count(np.diff(classes, prepend=classes[:1]) != 0, start + 1)
    opens, closes = _IS_QUOTE[data[start]], _IS_QUOTE[data[end - 1]]
    stops = _IS_STOP[data[end - 1]]
    signs = size - digits - small - capitals - wide
    inner_signs = signs - (classes[start] == 0) - (classes[end - 1] == 0) > 0
    inner_capitals = (small > 0) & (capitals > (classes[start] == 3))
    digits_and_letters = (digits > 0) & (small + capitals > 0)
    mixed = digits_and_letters | inner_capitals
    cue = np.zeros(len(start), bool)
    blob = W.LOWER[data].tobytes()
    for name in CUES:
        cue[np.searchsorted(start, _places(blob, name.encode()), "right") - 1] = True
    after_cue = before(cue) | before(cue, 2) | before(cue, 3)
    assigned = before(_IS_ASSIGNING[data[end - 1]])
    following = np.zeros(len(start), bool)
    following[:-1] = cue[1:]
    return [np.ones(len(start), bool), size >= 8, size >= 12, size >= 20, size >= 32, digits_and_letters, inner_capitals,
            inner_signs, mixed & inner_signs, changes >= 3, changes >= 6, mixed & (4 * changes > size), small + stops == size,
            digits + signs == size, wide > 0, count(data == ord("@")) > 0, count(data == ord("/")) > 1,
            count(_IS_HEX[data]) + signs == size, opens, closes, before(opens), before(closes), before(stops), assigned, cue,
            before(cue), before(cue, 2), before(cue, 3), following & (left > 0), after_cue & assigned, after_cue & mixed,
            after_cue & opens, after_cue & (signs == size), often(digits > 0), often(mixed)]


FEATURES = len(_describe(np.frombuffer(b"a", np.uint8), W.split_words(np.frombuffer(b"a", np.uint8), np.array([0, 1]))))


def _code_points(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Code points of a text before each place in its bytes."""
    return np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])[places]


def _invent_secret(rng: random.Random, words: list[str]) -> str:
    """A secret as people write them: random signs, a disguised word, mixed letters, a short word, or a quoted phrase."""
    letters = string.ascii_letters
    draw = lambda signs, low, high: "".join(rng.choices(signs, k=rng.randrange(low, high)))
    word = rng.choice(words)
    match rng.randrange(5):
        case 0:
            return draw(letters + string.digits, 8, 40)
        case 1:
            return word.capitalize().translate(_DISGUISE) + draw("!#$%&*+-_", 1, 3) + draw(string.digits, 1, 4)
        case 2:
            return draw(letters, 8, 15)
        case 3:
            return f'"{word}"'
        case _:
            return '"' + " ".join(rng.choices(words, k=rng.randrange(3, 6))) + '"'


def _lessons(text: str):
    """Whole texts to learn from, with the spans of those secrets that no pattern need find, in code points.

    The first is the text with an invented secret and a statement that only sounds like one put into it. If patterns find
    assigned secrets, the second is the text without what announces them. The same
    text always gives the same lessons.
    """
    rng = random.Random(zlib.crc32(text.encode()))
    words = [word for word in rng.choices(text.split() or [""], k=40) if word.isalpha()]
    lesson, spans = text, []
    if words:
        gaps = [_SPACE.search(text, rng.randrange(len(text))) for _ in range(2)]
        first, second = sorted(gap.end() if gap else 0 for gap in gaps)
        lesson = text[:first]
        for forms, rest in zip(rng.sample((WITH_SECRET, CUE_ONLY), 2), (text[first:second], text[second:])):
            cue = rng.choice(("password", "passphrase", "secret", "token", "login", "pwd"))
            before, has_secret, after = rng.choice(forms).partition("{secret}")
            before, after = (part.format(cue=cue, words=" ".join(rng.choices(words, k=3))) for part in (before, after))
            secret = _invent_secret(rng, words) if has_secret else ""
            if secret:
                spans.append((len(lesson) + len(before), len(lesson) + len(before) + len(secret)))
            lesson += f"{before}{secret}{after} {rest}"
    yield lesson, spans
    parts, spans, end, size = [], [], 0, 0
    named = text.encode().lower()
    for match in ASSIGN.finditer(text) if any(name in named for name in ASSIGN_NAMES) else ():
        if len(match[2]) >= LEAST_ASSIGNED:
            parts += [text[end:match.start()], match[2]]
            size += match.start() - end + len(match[2])
            spans.append((size - len(match[2]), size))
            end = match.end()
    if spans:
        yield "".join(parts) + text[end:], spans


def _tagged_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tags and features of all words of the texts' lessons, and where each lesson's words begin."""
    lessons = [lesson for text in texts for lesson in _lessons(text)]
    encoded = [lesson.encode() for lesson, _ in lessons]
    offsets = np.concatenate([[0], np.cumsum([len(lesson) for lesson in encoded])]).astype(np.int64)
    data = np.frombuffer(b"".join(encoded), np.uint8)
    words = W.split_words(data, offsets)
    tags = np.zeros(len(words.start), np.int64)
    if not len(tags):
        return tags, np.zeros((0, FEATURES), bool), words.first
    begin, end, starts = np.split(_code_points(data, np.concatenate([words.start, words.end, offsets[:-1]])),
                                  [len(tags), 2 * len(tags)])
    spans = np.array([(start + a, start + b) for start, (lesson, hidden) in zip(starts.tolist(), lessons)
                      for a, b in sorted({*hidden, *((a, b) for a, _, b in pattern_spans(lesson))})], np.int64).reshape(-1, 2)
    for lo, hi in zip(np.searchsorted(end, spans[:, 0], "right").tolist(), np.searchsorted(begin, spans[:, 1]).tolist()):
        tags[lo:hi] = INSIDE
        tags[lo:min(lo + 1, hi)] = BEGIN
    return tags, np.stack(_describe(data, words), axis=1), words.first


def _learn(batches):
    """The weights of a task's model after each of its steps, and the number of words that the step was for."""
    model, rounds = ChainCrf(FEATURES, 3), FIRST_ROUNDS
    for batch in batches:
        for lo, hi, _, _ in W.text_chunks(batch.column(0), FIT_BYTES):
            tags, features, first = _tagged_words(batch.column(0).slice(lo, hi - lo).to_pylist())
            for a in range(0, len(tags), FIT_WORDS):
                part = slice(a, min(a + FIT_WORDS, len(tags)))
                model.fit(features[part].astype(np.float32), tags[part], np.clip(first, part.start, part.stop) - a, rounds)
                rounds = 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.stop - a], pa.int64()), pa.array([model.weights().tolist()], pa.list_(pa.float64()))],
                    names=["words", "weights"])


def fit_tagger(docs: DataFrame) -> ChainCrf:
    """Learn to tag the words of a text as a secret's beginning, its inside, or outside.

    The model learns from every word of all documents: from the secrets that the patterns find, also
    with their cues taken away, and from invented secrets put into the texts, which no
    pattern need match. Each task learns from its own texts, step by step; the model is the mean over
    all steps of all tasks. Only that mean, a number per weight, reaches the driver.
    """
    steps = docs.where("text IS NOT NULL").select("text").mapInArrow(_learn, "words BIGINT, weights ARRAY<DOUBLE>")
    mean = F.sum(F.col("words") * F.col("weight")) / F.sum("words")
    # Rounded, as the order in which Spark adds numbers up may differ between runs.
    rows = (steps.select("words", F.posexplode("weights").alias("place", "weight"))
            .groupBy("place").agg(F.round(mean, 6).alias("weight")).orderBy("place").collect())
    model = ChainCrf(FEATURES, 3)
    model.emission[0, OUTSIDE] = 1
    return model.set_weights(np.array([row.weight for row in rows])) if rows else model


def _find(data: np.ndarray, offsets: np.ndarray, model: ChainCrf):
    """For each text of a chunk with secrets: its number, its text, pattern spans and all spans."""
    words = W.split_words(data, offsets)
    tagged: dict[int, list[tuple[int, int]]] = {}
    if len(words.start):
        scores = np.zeros((len(words.start), model.tags))
        for flags, weights in zip(_describe(data, words), model.emission):
            scores[flags] += weights
        tags = model.decode_long(scores, words.first)
        secret = np.flatnonzero(tags != OUTSIDE)
        texts = np.searchsorted(words.first, secret, "right") - 1
        for text in np.unique(texts).tolist():
            own = secret[texts == text]
            whole = data[offsets[text]:offsets[text + 1]]
            begin, end = (_code_points(whole, edge[own] - offsets[text]).tolist() for edge in (words.start, words.end))
            spans = tagged.setdefault(text, [])
            for i, (word, a, b) in enumerate(zip(own.tolist(), begin, end)):
                if tags[word] == INSIDE and i and own[i - 1] == word - 1:
                    spans[-1] = (spans[-1][0], b)
                else:
                    spans.append((a, b))
    for text in _texts_with_patterns(data, offsets) | set(tagged):
        whole = data[offsets[text]:offsets[text + 1]].tobytes().decode("utf-8", "replace")
        base = pattern_spans(whole)
        more = [(a, 3, b) for a, b in tagged.get(text, []) if not any(a < y and b > x for x, _, y in base)]
        yield text, whole, base, sorted(base + more)


def scan_texts(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Find secrets in each whole text.

    Returns one row per input row: doc_id, n_assign, n_access and n_hex (pattern
    matches of each kind), base_sha256 (SHA-256 of those spans as text) and spans
    (all spans, with those that the model adds outside the patterns' spans). A
    span is kind:start:end in code points, end exclusive; spans are joined by
    commas in order of start, then kind. Null texts are empty; repeated rows are
    scanned each; other columns are ignored.
    """
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    def scan(batches):
        write = lambda spans: ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)
        for batch in batches:
            for lo, hi, data, offsets in W.text_chunks(batch.column(1)):
                rows = [(0, 0, 0, hashlib.sha256(b"").hexdigest(), "")] * (hi - lo)
                for text, _, base, spans in _find(data, offsets, model):
                    kinds = [kind for _, kind, _ in base]
                    rows[text] = (*(kinds.count(kind) for kind in range(3)),
                                  hashlib.sha256(write(base).encode()).hexdigest(), write(spans))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 3, *[pa.string()] * 2))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *columns], names=names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(
        scan, "doc_id BIGINT, n_assign BIGINT, n_access BIGINT, n_hex BIGINT, base_sha256 STRING, spans STRING")


def mask_texts(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by [secret], and ``n_chars``, if there, set to the new length.

    Every row stays, in one pass over the table; texts without secrets and other
    columns are unchanged.
    """
    def mask(batches):
        for batch in batches:
            texts = batch.column("text")
            changed: dict[int, str] = {}
            for lo, _, data, offsets in W.text_chunks(texts):
                changed |= {lo + text: _mask(whole, spans) for text, whole, _, spans in _find(data, offsets, model)
                            if spans}
            if changed:
                hit = np.zeros(len(texts), bool)
                hit[list(changed)] = True
                new = pa.array([changed[i] for i in sorted(changed)], texts.type)
                batch = batch.set_column(batch.schema.get_field_index("text"), "text",
                                         pc.replace_with_mask(texts, pa.array(hit), new))
            yield batch

    masked = docs.mapInArrow(mask, docs.schema)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def _mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, end = [], 0
    for a, _, b in spans:
        if a >= end:
            parts += [text[end:a], MASK]
        end = max(end, b)
    return "".join(parts) + text[end:]
