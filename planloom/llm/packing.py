"""Token ids of documents and their packing into training sequences."""

from __future__ import annotations

import os
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planloom.llm import words as W
from planloom.session import Scratch

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Entries of the piece cache of one Python worker; it starts afresh when full.
CACHED_PIECES = 1_000_000
#: Documents of one length that are numbered together.
STRETCH_ROWS = 200_000

_SPACE, _LETTER, _DIGIT, _SIGN, _APOSTROPHE, _OTHER = range(6)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[33:127] = _SIGN
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KIND[0x30:0x3A] = _DIGIT
_KIND[0x27] = _APOSTROPHE
_KIND[W.IS_SPACE] = _SPACE
#: Where a tokenizer that splits letters, digits and signs always starts a new token, whatever stands around.
_CUT = np.zeros((6, 6), bool)
_CUT[_LETTER, [_DIGIT, _SIGN, _APOSTROPHE]] = True
_CUT[_DIGIT, [_LETTER, _DIGIT, _SIGN, _APOSTROPHE]] = True
_CUT[_SIGN, [_LETTER, _DIGIT]] = True


class _Encoder:
    """Token ids of texts, encoding each distinct piece of text once.

    Texts are lower-cased by the tokenizer and no token spans white space or
    the cuts above, so the ids of a text are those of its pieces in turn. Only
    added tokens, which the tokenizer finds in texts as they stand, can span
    cuts; texts that hold one are encoded whole.

    Known pieces are kept in sorted arrays, which take a few bytes for each, so
    a worker that has met a million of them stays small.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [W.LOWER[np.frombuffer(token.content.encode(), np.uint8)].tobytes()
                      for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self):
        #: Hashes of the known pieces in order, and for each the place of its first id << 32 | number of ids.
        self.known, self.places = np.zeros((2, 0), np.uint64)
        self.flat = array("I")

    def _learn(self, piece: bytes) -> int:
        if piece.isalpha():
            ids = [token.id for token in self.tokenizer.model.tokenize(piece.decode())]
        else:
            ids = self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids
        place = len(self.flat) << 32 | len(ids)
        self.flat.extend(ids)
        return place

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key is or belongs among the known ones, and whether it is new."""
        at = np.searchsorted(self.known, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != keys[inside]
        return at, new

    def _with_added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> list[int]:
        """Numbers of the texts that may hold an added token, in any case."""
        lower, at = W.LOWER[data].tobytes(), []
        for token in self.added:
            place = lower.find(token)
            while place >= 0:
                at.append(place)
                place = lower.find(token, place + 1)
        return np.unique(np.searchsorted(offsets, at, "right") - 1).tolist()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a chunk of texts, each followed by END_ID, and where each text's begin."""
        whole = self._with_added_tokens(data, offsets)
        if not whole:
            return self._encode_pieces(data, offsets)
        rest, encoded = data.copy(), []
        for text in whole:
            a, b = offsets[text], offsets[text + 1]
            encoded.append(self.tokenizer.encode(data[a:b].tobytes().decode(), add_special_tokens=False).ids)
            rest[a:b] = ord(" ")
        ids, first = self._encode_pieces(rest, offsets)
        more = np.zeros(len(offsets), np.int64)
        more[np.array(whole) + 1] = [len(own) for own in encoded]
        ids = np.insert(ids, np.repeat(first[whole], more[np.array(whole) + 1]), np.concatenate(encoded))
        return ids.astype(np.uint32), first + np.cumsum(more)

    def _encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > CACHED_PIECES:
            self.clear()
        n_texts = len(offsets) - 1
        if not len(data):
            return np.full(n_texts, END_ID, np.uint32), np.arange(n_texts + 1)
        data = W.LOWER[data]
        kind = _KIND[data]
        starts = np.concatenate([[True], (kind[:-1] == _SPACE) | _CUT[kind[:-1], kind[1:]]])
        starts[offsets[:-1][offsets[:-1] < len(data)]] = True
        ends = np.concatenate([starts[1:] | (kind[1:] == _SPACE), [True]])
        in_piece = kind != _SPACE
        start, end = np.flatnonzero(starts & in_piece), np.flatnonzero(ends & in_piece) + 1
        if not len(start):
            return np.full(n_texts, END_ID, np.uint32), np.arange(n_texts + 1)
        distinct, at, which = np.unique(W.hash_ranges(data, start, end), return_index=True, return_inverse=True)
        place, new = self._find(distinct)
        if new.any():
            text = data.tobytes()
            learned = np.array([self._learn(text[start[i]:end[i]]) for i in at[new].tolist()], np.uint64)
            self.known = np.insert(self.known, place[new], distinct[new])
            self.places = np.insert(self.places, place[new], learned)
            place = np.searchsorted(self.known, distinct)
        places = self.places[place][which]
        begin, count = (places >> np.uint64(32)).astype(np.int64), (places & np.uint64(0xFFFFFFFF)).astype(np.int64)
        before = np.concatenate([[0], np.cumsum(count)])
        ids = np.asarray(self.flat)[np.repeat(begin - before[:-1], count) + np.arange(before[-1])]
        text_first = before[np.searchsorted(start, offsets)]
        first = text_first + np.arange(n_texts + 1)
        out = np.full(len(ids) + n_texts, END_ID, np.uint32)
        out[np.arange(len(ids)) + np.repeat(np.arange(n_texts), np.diff(text_first))] = ids
        return out, first


_encoders: dict[str, _Encoder] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Token ids of each document, cut into pieces that fit a sequence.

    ``tokenizer`` is the path of a word-level BPE file of the tokenizers library
    that lower-cases and drops white space; executors must be able to read it.
    Id 1 ends each document. Only documents of more than ``capacity`` ids are
    cut, each piece but the last to the full length. Null texts are empty.

    Returns doc_id, piece (from 0), start (ids before it), length, ids_crc32
    (checksum of its ids as little-endian 32-bit numbers) and, if asked, ids.
    """
    def cut(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer not in _encoders:
            _encoders[tokenizer] = _Encoder(tokenizer)
        for batch in batches:
            for lo, hi, data, offsets in W.text_chunks(batch.column(1)):
                ids, first = _encoders[tokenizer].encode(data, offsets)
                pieces = -(-np.diff(first) // capacity)
                text = np.repeat(np.arange(hi - lo), pieces)
                number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = first[text] + number * capacity
                end = np.minimum(start + capacity, first[text + 1])
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(start.tolist(), end.tolist())]
                columns = [batch.column(0).slice(lo, hi - lo).take(pa.array(text)), pa.array(number, pa.int32()),
                           pa.array(number * capacity), pa.array(end - start), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(start, len(ids)), pa.int32()),
                                                            pa.array(ids.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT" + ", ids ARRAY<INT>" * with_ids
    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(cut, schema)


class _OpenBins:
    """Open sequences by free room, with a segment tree that finds the tightest room that is enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)
        self.bins: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]

    def put(self, room: int, first: int, count: int) -> None:
        if count and room:
            self.bins[room].append((first, count))
            self._mark(room)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """A run of equally full sequences with the least room >= length: (room, first, count)."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        first, count = self.bins[room].pop()
        self._mark(room)
        return room, first, count

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.open[node] = bool(self.bins[room])
        while node > 1:
            node >>= 1
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for ``counts[length]`` items of each length, longest first.

    Equal items go to equally full sequences in runs, so the work depends on
    the number of lengths and not on that of the items. Returns rows of (length,
    number of the run's first item among those of its length, items for each
    sequence, first sequence, place in the sequence where the run starts).
    """
    bins, plan, used = _OpenBins(capacity), [], 0
    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            found = bins.take(length)
            if found is None:
                found = capacity, used, -(-left // (capacity // length))
                used += found[2]
            room, first, count = found
            each = room // length
            full = min(count, left // each)
            plan.append((length, placed, each, first, capacity - room))
            bins.put(room - each * length, first, full)
            rest = 0
            if full < count:
                rest = left - full * each
                bins.put(room - rest * length, first + full, 1)
                bins.put(room, first + full + 1, count - full - 1)
            placed += full * each + rest
            left -= full * each + rest
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack pieces into as few sequences of at most ``capacity`` tokens as best-fit decreasing needs.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``); all its columns
    are returned with sequence_id and offset (where the piece starts in its
    sequence; sequences have no gaps). An empty table gives an empty result;
    repeated rows are packed each.

    Best fit only looks at lengths, so the driver packs the histogram of lengths, at
    most ``capacity`` rows at any scale. Items of a length are numbered in
    stretches, so a length that most documents share is spread over tasks, and
    each finds its place in the plan by its number.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    stored = scratch.store(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in stored.groupBy("length").count().collect()}
    plan = best_fit_decreasing(counts, capacity)
    starts = (plan[:, 0] << 48) | plan[:, 1]
    order = np.argsort(starts)
    starts, plan = starts[order], plan[order]

    def place(batches):
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("__number").to_numpy()
            run = plan[np.searchsorted(starts, (length << 48) | number, "right") - 1]
            ahead = number - run[:, 1]
            kept = batch.select(names)
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(run[:, 3] + ahead // run[:, 2]),
                 pa.array(run[:, 4] + ahead % run[:, 2] * length)], names=[*names, "sequence_id", "offset"])

    names = pieces.columns
    stretches = max(16, sum(counts.values()) // STRETCH_ROWS)
    numbered = stored.withColumn("__stretch", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(stretches)))
    before = Window.partitionBy("length").orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (numbered.groupBy("length", "__stretch").count()
               .select("length", "__stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__earlier")))
    within = F.row_number().over(Window.partitionBy("length", "__stretch").orderBy("doc_id", "piece")) - 1
    numbered = (numbered.withColumn("__number", within.cast("bigint")).join(earlier, ["length", "__stretch"])
                .withColumn("__number", F.col("__number") + F.col("__earlier")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return scratch.finish(numbered.select(*names, "__number").mapInArrow(
        place, f"{schema}, sequence_id BIGINT, offset BIGINT"))
