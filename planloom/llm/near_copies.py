"""Near-copies of documents: MinHash with tensored banding, then exact checks.

Documents are compared as sets of 5-word shingles. Two small collections of
band keys are computed per document, each key from two minhashes; a table key
joins one key of either collection. 9 + 9 keys thus serve 81 tables of four
minhashes with 36 minhash functions instead of 324. Two documents with a
similarity of 0.75 share no table in about 1 of 900 cases, with 0.85 in 1 of
50,000. Documents are brought together by their left keys; whether they also share
a right key, and so a table, is seen from the minhashes. Every link is confirmed on the full
shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planloom.llm import words as W
from planloom.llm.links import components
from planloom.session import Scratch

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BAND_KEYS = 9
MINHASHES = 4 * BAND_KEYS
#: Pairs that agree in fewer minhashes are not checked: at 0.75, 27 of 36 are expected and under 14 seen once in 10^6.
LEAST_AGREEING = 14
#: Parts that the members of one bucket are spread over; a part is a bit of a long.
PARTS = 64
#: Rows on either side of one comparison; a larger bucket is compared in several.
BLOCK_ROWS = 512

_SIGNATURE = ("doc_id BIGINT, n_shingles BIGINT, set_a BIGINT, set_b BIGINT, minhashes ARRAY<INT>, "
              "left_keys ARRAY<BIGINT>")


def _long_lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, pa.array(values.reshape(-1)))


def _sign(batches):
    """Signature of each text's shingle set; texts without words have size 0 and zeros."""
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 1 << 63, MINHASHES, np.uint64) * np.uint64(2) + np.uint64(1)
    flips = rng.integers(0, 1 << 63, MINHASHES, np.uint64)
    places = np.arange(1, BAND_KEYS + 1, dtype=np.uint64)
    for batch in batches:
        for lo, hi, data, offsets in W.text_chunks(batch.column(1)):
            hashes, _, first = W.shingles(W.split_words(data, offsets, fold=True), SHINGLE_WORDS)
            distinct, first = W.distinct_per_text(hashes, first)
            counts = np.diff(first)
            some, begin = counts > 0, first[:-1][counts > 0]
            sums = np.zeros((2, hi - lo), np.uint64)
            lowest = np.zeros((hi - lo, MINHASHES), np.uint32)
            if len(begin):
                for row, seed in enumerate((0x51, 0xA7)):
                    sums[row, some] = np.add.reduceat(W.mix(distinct + np.uint64(seed)), begin)
                for i, (factor, flip) in enumerate(zip(factors, flips)):
                    lowest[some, i] = np.minimum.reduceat((distinct ^ flip) * factor, begin) >> np.uint64(32)
            wide = lowest[:, :2 * BAND_KEYS].astype(np.uint64)
            keys = W.mix(W.mix((wide[:, 0::2] << np.uint64(32)) | wide[:, 1::2]) + places).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(lo, hi - lo), pa.array(counts), pa.array(sums[0].view(np.int64)),
                pa.array(sums[1].view(np.int64)), _long_lists(lowest.view(np.int32)),
                _long_lists(keys)], names=["doc_id", "n_shingles", "set_a", "set_b", "minhashes", "left_keys"])


def _gather_sets(batches):
    """The distinct shingle hashes of each text."""
    for batch in batches:
        for lo, hi, data, offsets in W.text_chunks(batch.column(1)):
            hashes, _, first = W.shingles(W.split_words(data, offsets, fold=True), SHINGLE_WORDS)
            distinct, first = W.distinct_per_text(hashes, first)
            lists = pa.ListArray.from_arrays(first.astype(np.int32), pa.array(distinct.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), lists], names=["doc_id", "shingles"])


def _sizes_fit(a: str, b: str) -> Column:
    return F.expr(f"100 * least({a}, {b}) >= {SIMILARITY_PERCENT} * greatest({a}, {b})")


def _hashes_agree(a: str, b: str) -> Column:
    return F.expr(f"size(filter(zip_with({a}, {b}, (x, y) -> x = y), same -> same)) >= {LEAST_AGREEING}")


def _confirm(pairs: DataFrame, signed: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough; sizes and minhashes rule out chance pairs first."""
    facts = signed.select("rep", "n_shingles", "minhashes")
    likely = scratch.store(
        pairs.join(facts.toDF("a", "a_size", "a_hashes"), "a").join(facts.toDF("b", "b_size", "b_hashes"), "b")
        .where(_sizes_fit("a_size", "b_size") & _hashes_agree("a_hashes", "b_hashes"))
        .select("a", "b").distinct(), "likely")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return scratch.store(
        likely.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
        .where(100 * shared >= SIMILARITY_PERCENT * (F.size("a_set") + F.size("b_set") - shared))
        .select("a", "b"), "links")


def _with_bucket_facts(members: DataFrame, *facts: Column) -> DataFrame:
    """``members`` with aggregates over their bucket.

    The aggregates are combined before they are shuffled, and joined back by bucket and part of
    its members, so a bucket of very many members is spread over tasks.
    """
    members = members.withColumn("part", F.pmod(F.xxhash64("rep"), F.lit(PARTS)).cast("int"))
    found = (members.groupBy("bucket").agg(*facts, F.expr("bit_or(shiftleft(1L, part))").alias("parts"))
             .withColumn("part", F.explode(F.expr(f"filter(sequence(0, {PARTS - 1}), i -> getbit(parts, i) = 1)")))
             .drop("parts"))
    return members.join(found, ["bucket", "part"]).drop("part")


def _rows_of(block: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column, and where each row's begin."""
    lists = block.column(name).combine_chunks()
    return lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])


def _likely_pairs(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the block's own side, rows of the other side, and which pairs of them have to be compared in full.

    These share a table, are in different groups, and are not ruled out by sizes and minhashes.
    A pair that shares several buckets is compared in the first.
    """
    side = block.column("own").to_numpy()
    own, others = np.flatnonzero(side), np.flatnonzero(~side)
    hashes = _rows_of(block, "minhashes")[0].reshape(-1, MINHASHES)
    x, y = hashes[own], hashes[others]
    place = block.column("place")[0].as_py()
    agreeing = np.zeros((len(own), len(others)), np.int8)
    earlier, right = np.zeros((2, *agreeing.shape), bool)
    for key in range(2 * BAND_KEYS):
        first, second = (x[:, None, i] == y[None, :, i] for i in (2 * key, 2 * key + 1))
        agreeing += first
        agreeing += second
        if key < place:
            earlier |= first & second
        elif key >= BAND_KEYS:
            right |= first & second
    size, rep, component, outside = (block.column(c).to_numpy() for c in ("n_shingles", "rep", "component", "outside"))
    least, most = (f(size[own][:, None], size[others]) for f in (np.minimum, np.maximum))
    return own, others, (right & ~earlier & (agreeing >= LEAST_AGREEING) & (100 * least >= SIMILARITY_PERCENT * most)
                         & (component[own][:, None] != component[others])
                         & (~outside[others] | (rep[own][:, None] > rep[others])))


def _keep_likely(block: pa.Table) -> pa.Table:
    """The rows of a block that are in a likely pair."""
    own, others, likely = _likely_pairs(block)
    return block.take(pa.array(np.concatenate([own[likely.any(axis=1)], others[likely.any(axis=0)]])))


def _link_groups(block: pa.Table) -> pa.Table:
    """Links between groups of a block: all likely pairs are compared, but those that links found before have joined."""
    own, others, likely = _likely_pairs(block)
    shingles, first = _rows_of(block, "shingles")
    codes = np.unique(shingles, return_inverse=True)[1]
    marked = np.zeros(len(codes), bool)
    rep, group = block.column("rep").to_numpy(), block.column("component").to_numpy().copy()
    size, links = np.diff(first), []
    for row, partners in zip(own, likely):
        rest = others[partners & (group[others] != group[row])]
        if not len(rest):
            continue
        mine = codes[first[row]:first[row + 1]]
        marked[mine] = True
        shared = np.array([np.count_nonzero(marked[codes[first[i]:first[i + 1]]]) for i in rest])
        marked[mine] = False
        for other in rest[100 * shared >= SIMILARITY_PERCENT * (size[row] + size[rest] - shared)]:
            if group[other] != group[row]:
                links.append((rep[row], rep[other]))
                group[group == group[other]] = group[row]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _links_between_groups(members: DataFrame, grouped: DataFrame, signed: DataFrame, sets: DataFrame,
                          scratch: Scratch) -> DataFrame:
    """Links (a, b) between members of one bucket that are in different groups so far; no pair stays untried.

    Members outside the group of the bucket's center are compared with all members, in
    blocks of bounded size. Shingle sets go only to the blocks that need them.
    """
    rows = (members.join(grouped.withColumnRenamed("node", "rep"), "rep", "left")
            .withColumn("component", F.coalesce("component", "rep")))
    rows = _with_bucket_facts(rows, F.max(F.struct("met", "rep", "component")).alias("center"))
    rows = rows.select("bucket", "place", "rep", "component", (F.col("component") != F.col("center.component")).alias("outside"))
    blocks = lambda count: F.ceil(count / BLOCK_ROWS).cast("int")
    rows = _with_bucket_facts(rows, blocks(F.count_if("outside")).alias("own_blocks"), blocks(F.count("*")).alias("blocks"))
    rows = scratch.store(rows.where("own_blocks > 0").join(signed.select("rep", "n_shingles", "minhashes"), "rep"), "divided")
    columns = ["bucket", "place", "rep", "component", "outside", "n_shingles", "minhashes"]
    at = lambda count: F.pmod(F.xxhash64("rep"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = rows.where("outside").select(*columns, F.lit(True).alias("own"), at("own_blocks").alias("own_block"),
                                       every("blocks").alias("block"))
    others = rows.select(*columns, F.lit(False).alias("own"), every("own_blocks").alias("own_block"),
                         at("blocks").alias("block"))
    block = ["bucket", "own_block", "block"]
    both = own.unionByName(others)
    likely = scratch.store(both.groupBy(*block).applyInArrow(_keep_likely, both.schema), "likely")
    return scratch.store(likely.join(sets.withColumnRenamed("doc_id", "rep"), "rep").groupBy(*block)
                         .applyInArrow(_link_groups, "a BIGINT, b BIGINT"), "links")


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of 0.75 or more.

    Words are lower-cased in A-Z. A document with fewer than five words has
    its whole sequence as its one shingle. Groups are the connected components
    of all links.

    Returns one row per input row: doc_id, n_shingles (size of its set),
    component_id (smallest doc_id in its group) and kept (doc_id =
    component_id). A null text or one without words has size 0 and is linked
    with nothing. Rows that share a doc_id count as one document, and all of
    them get a row. A row without an id is kept and is in no group. Other
    columns are ignored. An empty table gives an empty result.

    Documents with equal sets are merged before the search, so a group of
    exact copies costs one row per bucket however large it is. Members of a
    bucket are first compared with its center, the member that met most others:
    copies of one text differ less from the text than from each other. Then all
    members that are still in different groups are compared.
    """
    scratch = Scratch(docs.sparkSession, "near-copies")
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    signatures = scratch.store(texts.mapInArrow(_sign, _SIGNATURE), "signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    signed = scratch.store(
        signatures.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set)
        .agg(F.min("doc_id").alias("rep"), *[F.first(c).alias(c) for c in ("minhashes", "left_keys")]),
        "sets-once")

    buckets = _with_bucket_facts(signed.select("rep", F.posexplode("left_keys").alias("place", "bucket")),
                                 F.count("*").alias("size")).where("size > 1")
    buckets = scratch.store(buckets, "buckets")
    met = buckets.groupBy("rep").agg(F.sum("size").alias("met"))
    members = scratch.store(buckets.join(met, "rep").select("rep", "place", "bucket", "met"), "members")

    # Always a merge join: the ids grow with the table, so they are no side to broadcast.
    in_bucket = members.select(F.col("rep").alias("doc_id")).distinct().hint("merge")
    sets = scratch.store(texts.join(in_bucket, "doc_id", "left_semi").select("doc_id", "text")
                         .mapInArrow(_gather_sets, "doc_id BIGINT, shingles ARRAY<BIGINT>"), "sets")

    centered = _with_bucket_facts(members, F.max(F.struct("met", "rep")).alias("center")).where("rep <> center.rep")
    pairs = centered.select(F.greatest("rep", "center.rep").alias("a"), F.least("rep", "center.rep").alias("b")).distinct()
    links = _confirm(pairs, signed, sets, scratch)
    more = _links_between_groups(members, components(links, scratch), signed, sets, scratch)
    grouped = components(links.union(more), scratch)

    found = (signed.select(*same_set, "rep").join(grouped.withColumnRenamed("node", "rep"), "rep", "left")
             .select(*same_set, F.coalesce("component", "rep").alias("component")))
    lowest = F.coalesce("component", "doc_id")
    return scratch.finish(
        signatures.select("doc_id", *same_set).join(found, same_set, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), lowest).alias("component_id"),
                F.coalesce(F.col("doc_id") == lowest, F.lit(True)).alias("kept")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-copies, all columns unchanged.

    Of rows that share a doc_id one stays; rows without an id all stay.
    """
    groups = near_copy_groups(docs)
    dropped = groups.where("NOT kept").select("doc_id").distinct()
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    once = docs.join(dropped.union(repeated), "doc_id", "left_anti")
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)
