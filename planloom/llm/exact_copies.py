"""Exact copies of texts by Grace hash deduplication.

Texts are dealt to partitions by their digest, and each partition is read once
past an open-addressing table that compares complete contents. A table takes in
new contents until it is full. Contents that it then has no room for are spilled,
with all their copies, to a table in the shared scratch folder, and are dealt out again
by other bits of their digest, until none are left.

Copies within one input partition are merged before any text is shuffled, so
a text that a third of all rows repeat crosses the network once per partition.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.llm import words as W
from planloom.session import Scratch

#: Contents that one table holds at most.
TABLE_BYTES = 128 << 20
#: What an entry takes beside its content.
_ENTRY_BYTES = 200


class ContentTable:
    """Open-addressing table from complete contents to the row that brought each of them first."""

    def __init__(self, most_bytes: int):
        self.free_bytes = most_bytes
        self.slots = [-1] * 1024
        self.entries: list[tuple[int, bytes, int]] = []

    def first_row(self, digest: bytes, content: bytes, row: int) -> int | None:
        """First row with this content; ``row`` itself if the content is new, None if there is no room for it."""
        start = int.from_bytes(digest[:8], "little")
        at = self._find(start, content)
        if self.slots[at] >= 0:
            return self.entries[self.slots[at]][2]
        if self.entries and self.free_bytes < len(content) + _ENTRY_BYTES:
            return None
        self.free_bytes -= len(content) + _ENTRY_BYTES
        self.slots[at] = len(self.entries)
        self.entries.append((start, content, row))
        if 2 * len(self.entries) > len(self.slots):
            self._grow()
        return row

    def _find(self, start: int, content: bytes | None) -> int:
        """Slot of an equal content, or else the first empty slot on the way."""
        mask = len(self.slots) - 1
        at = start & mask
        while (entry := self.slots[at]) >= 0:
            if self.entries[entry][0] == start and self.entries[entry][1] == content:
                break
            at = (at + 1) & mask
        return at

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        for number, (start, _, _) in enumerate(self.entries):
            self.slots[self._find(start, None)] = number


def _merge_partition(batches, most_bytes: int):
    """Each row's first equal row within the partition; only that one keeps its content."""
    table = ContentTable(most_bytes)
    for batch in batches:
        for lo, hi, data, offsets in W.text_chunks(batch.column("text")):
            folded, ends = W.LOWER[data].tobytes(), offsets.tolist()
            rows = batch.column("row").slice(lo, hi - lo)
            contents = [folded[a:b] for a, b in zip(ends, ends[1:])]
            digests = [sha256(content).digest() for content in contents]
            first = [table.first_row(*entry) for entry in zip(digests, contents, rows.to_pylist())]
            first = [row if found is None else found for found, row in zip(first, rows.to_pylist())]
            kept = [content if found == row else None for content, found, row in zip(contents, first, rows.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [rows, batch.column("doc_id").slice(lo, hi - lo), pa.array(first, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(kept, pa.binary())],
                names=["row", "doc_id", "first_row", "digest", "content"])


def _match(batches, most_bytes: int):
    """The first row with each row's content; rows for which the table had no room keep their content."""
    table = ContentTable(most_bytes)
    for batch in batches:
        digests, contents = batch.column("digest"), batch.column("content")
        found = pa.array([table.first_row(*entry) for entry in
                          zip(digests.to_pylist(), contents.to_pylist(), batch.column("row").to_pylist())], pa.int64())
        left = [pc.if_else(found.is_null(), values, pa.scalar(None, values.type)) for values in (digests, contents)]
        yield pa.RecordBatch.from_arrays([batch.column("row"), found, *left],
                                         names=["row", "group_row", "digest", "content"])


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group texts that are equal after lower-casing A-Z; of each group the row with the largest id stays.

    Returns one row per input row: doc_id, keep_id (id of the row that stays),
    group_size, kept, and text_sha256 (lower-case hex, of the lower-cased text
    in UTF-8). A null text counts as empty, and empty texts are copies of each
    other. Exactly one row of a group stays: of rows that share the largest id, any
    one of them; a row without an id only if no row of its group has one. Other
    columns are ignored. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "exact-copies")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("bigint").alias("doc_id"),
                        F.col(text_column).alias("text"))
    merged = scratch.store(texts.mapInArrow(lambda batches: _merge_partition(batches, table_bytes),
                                            "row BIGINT, doc_id BIGINT, first_row BIGINT, digest BINARY, content BINARY"),
                           "merged")
    open_rows, matched = merged.where("row = first_row").select("row", "digest", "content"), None
    level = 0
    while True:
        dealt = open_rows.repartition(F.xxhash64("digest", F.lit(level)))
        found = scratch.store(dealt.mapInArrow(lambda batches: _match(batches, table_bytes),
                                               "row BIGINT, group_row BIGINT, digest BINARY, content BINARY"), f"level-{level}")
        settled = found.where("group_row IS NOT NULL").select(F.col("row").alias("first_row"), "group_row")
        matched = settled if matched is None else matched.union(settled)
        open_rows = found.where("group_row IS NULL").select("row", "digest", "content")
        if open_rows.isEmpty():
            break
        level += 1
    top = F.struct("doc_id", "row")
    parts = merged.groupBy("first_row").agg(F.max(top).alias("top"), F.count("*").alias("size")).join(matched, "first_row")
    groups = parts.groupBy("group_row").agg(F.max("top").alias("top"), F.sum("size").alias("group_size"))
    facts = parts.select("first_row", "group_row").join(groups, "group_row").drop("group_row")
    return scratch.finish(
        merged.drop("content").join(facts, "first_row")
        .select("doc_id", F.col("top.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("top.row")).alias("kept"),
                F.lower(F.hex("digest")).alias("text_sha256")))
