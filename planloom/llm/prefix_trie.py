"""Shared beginnings of conversations, as a trie over their turns.

A turn becomes an id of fixed width: a hash of its role and text, then the
text's length, big-endian. A conversation is the row of its turn ids, read as bytes.
Distinct conversations are sorted into ranges, and each range is built into an adaptive
radix tree: nodes hold their common bytes in one piece, and their branches in a
layout that grows with their number. Only depths at which a turn ends are nodes
of the result.

A node whose conversations lie in several ranges is reported by each with its
part. To count nothing twice, each tree also holds the last conversation before
its range and the first one after it, as guests.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planloom.session import Scratch

HASH_BYTES, LENGTH_BYTES = 16, 4
TURN_BYTES = HASH_BYTES + LENGTH_BYTES
#: Bytes of turn ids that one tree is built from, about.
RANGE_BYTES = 4 << 20
#: Conversation ids that are joined into one text at most: those equal but for their last 12 bits.
ID_BITS = 12

_MEASURES = "n_convs BIGINT, n_children BIGINT, n_leaves BIGINT, saved_tokens BIGINT"
_NODE = f"conv_id BIGINT, depth BIGINT, parent_conv_id BIGINT, {_MEASURES}, ends_sha256 STRING, node BINARY, parent BINARY"


class Branches:
    """Branches of a tree node by their first byte.

    Up to 4 and then up to 16 stand in order beside their bytes. Up to 48 are
    found by a table that gives each byte a place; beyond that each byte has its own place.
    """
    SIZES = (4, 16, 48, 256)

    def __init__(self):
        self.layout = 0
        self.keys = bytearray()
        self.nodes: list = []

    def find(self, byte: int):
        if self.layout == 3:
            return self.nodes[byte]
        if self.layout == 2:
            return self.nodes[self.keys[byte] - 1] if self.keys[byte] else None
        at = self.keys.find(byte)
        return self.nodes[at] if at >= 0 else None

    def add(self, byte: int, node) -> None:
        if self.layout < 3 and len(self.nodes) == self.SIZES[self.layout]:
            self._grow()
        if self.layout == 3:
            self.nodes[byte] = node
        elif self.layout == 2:
            self.nodes.append(node)
            self.keys[byte] = len(self.nodes)
        else:
            at = bisect_left(self.keys, byte)
            self.keys.insert(at, byte)
            self.nodes.insert(at, node)

    def _grow(self) -> None:
        self.layout += 1
        if self.layout == 2:
            places = bytearray(256)
            for place, byte in enumerate(self.keys, 1):
                places[byte] = place
            self.keys = places
        elif self.layout == 3:
            self.nodes = [self.nodes[place - 1] if place else None for place in self.keys]

    def __iter__(self):
        return (node for node in self.nodes if node is not None)


class TreeNode:
    """Bytes that all keys below share, then a value where a key ends here, and branches."""
    __slots__ = ("path", "value", "branches")

    def __init__(self, path: bytes, value=None):
        self.path, self.value, self.branches = path, value, Branches()


def _shared_length(a: bytes, b: bytes) -> int:
    """Number of equal bytes that ``a`` and ``b`` begin with."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: TreeNode, key: bytes, value) -> None:
    """Put ``value`` at the end of ``key``; a node is split where the key leaves its path."""
    node, at = root, 0
    while True:
        if not key.startswith(node.path, at):
            shared = _shared_length(node.path, key[at:at + len(node.path)])
            rest = TreeNode(node.path[shared:], node.value)
            rest.branches, node.branches = node.branches, Branches()
            node.path, node.value = node.path[:shared], None
            node.branches.add(rest.path[0], rest)
        at += len(node.path)
        if at == len(key):
            node.value = value
            return
        below = node.branches.find(key[at])
        if below is None:
            node.branches.add(key[at], TreeNode(key[at:], value))
            return
        node = below


class _Part:
    """What is known of all conversations below a place in the tree."""
    __slots__ = ("n_convs", "conv_id", "n_leaves", "saved", "tops", "before", "after", "deeper")

    def __init__(self):
        self.n_convs = self.n_leaves = self.saved = 0
        self.conv_id = None
        self.tops: list[list] = []  # uppermost nodes so far, which wait for their parent
        self.before = self.after = self.deeper = False

    def take(self, other: _Part) -> None:
        self.n_convs += other.n_convs
        self.n_leaves += other.n_leaves
        self.saved += other.saved
        self.lower(other.conv_id)
        if len(self.tops) < len(other.tops):
            self.tops, other.tops = other.tops, self.tops
        self.tops += other.tops
        self.before |= other.before
        self.after |= other.after
        self.deeper |= other.deeper

    def lower(self, conv_id: int | None) -> None:
        if self.conv_id is None or conv_id is not None and conv_id < self.conv_id:
            self.conv_id = conv_id


def _prefix_ids(key: bytes | None) -> list[bytes]:
    """A hash of each beginning of whole turns, the empty one included."""
    hasher = sha256()
    ids = [hasher.digest()]
    for at in range(0, len(key or b""), TURN_BYTES):
        hasher.update(key[at:at + TURN_BYTES])
        ids.append(hasher.digest())
    return ids


def tree_rows(keys: list[tuple[bytes, int, int, str]], before: bytes | None = None, after: bytes | None = None) -> list[list]:
    """Rows of all nodes over (key, smallest conversation, number of conversations, hash of their ids).

    ``before`` and ``after`` are the neighbouring keys outside the range. Nodes that they are
    below too may also be in other ranges: these rows hold this range's part, and an id.
    """
    root = TreeNode(b"")
    for key, conv_id, n_convs, ends in keys:
        insert(root, key, (conv_id, n_convs, ends))
    for guest, place in ((before, -1), (after, 1)):
        if guest is not None:
            insert(root, guest, (None, 0, place))
    before_ids, after_ids = _prefix_ids(before), _prefix_ids(after)
    order = [(root, -1, 0)]
    for i, (node, _, start) in enumerate(order):
        order += [(below, i, start + len(node.path)) for below in node.branches]
    parts = [_Part() for _ in order]
    rows = []

    def close(part: _Part, depth: int, length: int, ends: str | None) -> None:
        """Make a node for the turn that ends here."""
        if part.n_convs:
            own = not part.before
            part.n_leaves += own and not part.deeper
            part.saved += (part.n_convs - own) * length
            open_id = before_ids[depth] if part.before else after_ids[depth] if part.after else None
            for child in part.tops:
                child[2], child[9] = (part.conv_id, None) if open_id is None else (None, open_id)
            children = sum(child[10] for child in part.tops)
            row = [part.conv_id, depth, None, part.n_convs, children, part.n_leaves, part.saved, ends, open_id, None, own]
            rows.append(row)
            part.tops = [row]
        part.deeper = True

    for (node, up, start), part in zip(reversed(order), reversed(parts)):
        end, ends = start + len(node.path), None
        if node.value:
            conv_id, n_convs, ends = node.value
            part.n_convs += n_convs
            part.lower(conv_id)
            if not n_convs:
                part.before, part.after, ends = part.before or ends < 0, part.after or ends > 0, None
        for depth in range(end // TURN_BYTES, start // TURN_BYTES, -1):
            stop = depth * TURN_BYTES - start
            close(part, depth, int.from_bytes(node.path[max(0, stop - LENGTH_BYTES):stop]), ends)
            ends = None
        if up >= 0:
            parts[up].take(part)
        else:
            close(part, 0, 0, ends)
    return [row[:10] for row in rows]


def _build_range(block: pa.Table) -> pa.Table:
    """Nodes of one range of conversations."""
    guests = dict(zip(*(block.filter(pc.field("place") != 0).column(c).to_pylist() for c in ("place", "key"))))
    own = block.filter(pc.field("place") == 0)
    keys = list(zip(*(own.column(c).to_pylist() for c in ("key", "conv_id", "n_convs", "ends_sha256"))))
    rows = tree_rows(keys, guests.get(-1), guests.get(1))
    kinds = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary()]
    names = [column.split()[0] for column in _NODE.split(", ")]
    return pa.table([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names=names)


def _hash_ends(batches):
    """One row per distinct conversation; rows arrive in the order of their ids, which are hashed as they pass."""
    current, done = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if current and current[0] == row["sequence"]:
                current[4].update(b",")
                current[3] += row["n_convs"]
            else:
                if current:
                    done.append(current)
                current = [row["sequence"], row["key"], row["conv_id"], row["n_convs"], sha256()]
            current[4].update(row["ids"].encode())
        if done:
            yield _distinct_rows(done)
            done = []
    if current:
        yield _distinct_rows([current])


def _distinct_rows(rows: list[list]) -> pa.RecordBatch:
    _, keys, conv_ids, counts, hashers = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.binary()), pa.array(conv_ids, pa.int64()), pa.array(counts, pa.int64()),
         pa.array([h.hexdigest() for h in hashers])], names=["key", "conv_id", "n_convs", "ends_sha256"])


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, key): the turn ids of each conversation in the order of turn (null first), role and turn id.

    Only ids of 20 bytes per turn are brought together, not texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.concat(F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * HASH_BYTES),
                       F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), turn_id.alias("turn_id"))))
    keys = (turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
            .agg(F.unhex(F.array_join(F.transform(ordered, lambda t: t["turn_id"]), "")).alias("key")))
    if conversations is None:
        return keys
    every = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")).distinct()
    return every.join(keys, "conv_id", "left").withColumn("key", F.coalesce("key", F.unhex(F.lit(""))))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all beginnings that conversations share, one row per node.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as
    empty. Turns are taken in the order of turn, nulls first, then of role and of a hash of the text.
    A repeated row is a turn of its own, and rows without conv_id are left out.
    ``conversations`` may list all conv_ids, to count those without turns too. Other
    columns are ignored. Without conversations the result is empty.

    A node stands for a distinct sequence of first turns; the root has none.
    Returns conv_id (smallest conversation that begins so), depth (number of turns),
    parent_conv_id (conv_id of the node one turn shorter), n_convs, n_children,
    n_leaves (childless nodes in its subtree, itself included), saved_tokens
    (characters of text that are stored once instead of once per
    conversation, over its subtree) and ends_sha256 (of the ids of the conversations that end here,
    ascending, joined by commas).

    Conversations that are equal are merged first, in groups of ids, so very
    many copies of one conversation are spread over tasks.
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    chunks = (conversation_keys(turns, conversations).withColumn("sequence", F.sha2("key", 256))
              .groupBy("sequence", F.shiftright("conv_id", ID_BITS).alias("chunk"))
              .agg(F.first("key").alias("key"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                   F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    distinct = scratch.store(chunks.repartition("sequence").sortWithinPartitions("sequence", "chunk").mapInArrow(
        _hash_ends, "key BINARY, conv_id BIGINT, n_convs BIGINT, ends_sha256 STRING"), "distinct")

    size = distinct.agg(F.sum(F.length("key") + TURN_BYTES)).first()[0] or 0
    ranges = scratch.store(distinct.repartitionByRange(-(-size // RANGE_BYTES) or 1, "key")
                           .withColumns({"part": F.spark_partition_id(), "place": F.lit(0)}), "ranges")
    edges = ranges.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    in_order = Window.orderBy("part")  # one row per range
    beside = edges.select("part", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))
    neighbours = beside.select("part", F.lit(-1).alias("place"), F.col("before").alias("key")).union(
        beside.select("part", F.lit(1), "after"))
    nodes = scratch.store(ranges.unionByName(neighbours.where("key IS NOT NULL"), True).groupBy("part")
                          .applyInArrow(_build_range, _NODE), "nodes")

    measures = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spanning = scratch.store(
        nodes.where("node IS NOT NULL").groupBy("node", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *measures, F.max("ends_sha256").alias("ends_sha256"),
             F.max("parent").alias("parent")), "spanning")
    whole = nodes.where("node IS NULL").unionByName(spanning, True)
    above = spanning.select(F.col("node").alias("parent"), F.col("conv_id").alias("above_id"))
    waiting = whole.where("parent IS NOT NULL").join(above, "parent").withColumn("parent_conv_id", F.col("above_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    return scratch.finish(whole.where("parent IS NULL").select(*columns).unionByName(waiting.select(*columns)))
