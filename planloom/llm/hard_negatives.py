"""Hard negatives for contrastive training, from exact integer products.

Vectors are scaled to integers. Tiles of anchors and candidates are
multiplied by Strassen's recursion, exactly. Each tile's best candidates go into
heaps of fixed length, one per anchor for its positives and one per anchor and
positive for the negatives in its window of scores. Heaps merge: tile by tile
within a task, and then, already cut to their length, across tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planloom.session import Scratch

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: Scores of negatives, in percent of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Anchors and candidates that one task takes at a time, and candidates in one tile of it.
ANCHOR_ROWS, CANDIDATE_ROWS, TILE_ROWS = 1_024, 8_192, 2_048
#: A matrix with a side of this length or less is multiplied directly.
LEAF = 32
_NONE = np.iinfo(np.int64).min


def _direct_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product; in floating point where no sum can reach 2**53, as that is many times faster."""
    if not a.size or not b.size:
        return np.zeros((a.shape[0], b.shape[1]), np.int64)
    top = [max(abs(int(x.min())), abs(int(x.max()))) for x in (a, b)]
    if top[0] * top[1] * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Product of two int64 matrices with seven half-sized products per step; odd sides are padded with zeros."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= leaf:
        return _direct_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    both = strassen(a11 + a22, b11 + b22, leaf)
    low_left = strassen(a21 + a22, b11, leaf)
    top_right = strassen(a11, b12 - b22, leaf)
    bottom = strassen(a22, b21 - b11, leaf)
    top = strassen(a11 + a12, b22, leaf)
    product = np.block([[both + bottom - top + strassen(a12 - a22, b21 + b22, leaf), top_right + top],
                        [low_left + bottom, both - low_left + top_right + strassen(a21 - a11, b11 + b12, leaf)]])
    return product[:rows, :columns]


class Heaps:
    """The best candidates of each of many searches, best first: higher scores, then smaller ids."""

    def __init__(self, searches: int, length: int):
        self.scores = np.full((searches, length), _NONE)
        self.ids = np.zeros((searches, length), np.int64)

    def merge(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in more candidates, one row of them per search; those scored _NONE don't count."""
        length = self.scores.shape[1]
        scores, ids = np.hstack([self.scores, scores]), np.hstack([self.ids, ids])
        best = np.lexsort((ids, ~scores), axis=1)[:, :length]
        self.scores, self.ids = (np.take_along_axis(x, best, axis=1) for x in (scores, ids))


def _matrix(rows: pa.Table) -> np.ndarray:
    values = rows.column("vector").combine_chunks()
    return values.flatten().to_numpy().reshape(len(rows), -1)


def _tiles(block: pa.Table):
    """Anchors of a block, and tile by tile its candidates in the order of their ids with all scores."""
    side = block.column("own")
    anchors, candidates = block.filter(side), block.filter(pc.invert(side)).sort_by("vec_id")
    yield anchors
    if len(anchors) and len(candidates):
        left = _matrix(anchors)
        for at in range(0, len(candidates), TILE_ROWS):
            tile = candidates.slice(at, TILE_ROWS)
            yield tile, strassen(left, _matrix(tile).T)


def _rank(scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of each row from the highest, and their ids; ``ids`` ascend, so a stable sort settles ties."""
    order = np.argsort(~scores, axis=1, kind="stable")
    return np.take_along_axis(scores, order, axis=1), ids[order]


def _find_positives(block: pa.Table) -> pa.Table:
    """The best other rows of each anchor of the block."""
    tiles = _tiles(block)
    ids = next(tiles).column("vec_id").to_numpy()
    heaps = Heaps(len(ids), POSITIVES)
    for tile, scores in tiles:
        others = tile.column("vec_id").to_numpy()
        scores[ids[:, None] == others] = _NONE
        ranked = _rank(scores, others)
        heaps.merge(*(x[:, :POSITIVES] for x in ranked))
    anchor, place = np.nonzero(heaps.scores != _NONE)
    return pa.table({"anchor_id": ids[anchor], "positive_id": heaps.ids[anchor, place],
                     "positive_score": heaps.scores[anchor, place]})


def _percent(scores: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of the scores, rounded down, without leaving 64 bits."""
    return scores // 100 * percent + scores % 100 * percent // 100


def _find_negatives(block: pa.Table) -> pa.Table:
    """The best rows of other labels within the window of each anchor's positives."""
    tiles = _tiles(block)
    anchors = next(tiles)
    positives = anchors.column("positives").combine_chunks()
    search = np.repeat(np.arange(len(anchors)), positives.value_lengths().to_numpy())
    positive_ids, positive_scores = (positives.flatten().field(name).to_numpy() for name in ("id", "score"))
    most = _percent(positive_scores, MOST_PERCENT)
    least = -_percent(-positive_scores, LEAST_PERCENT)
    labels = anchors.column("label_number").to_numpy()
    heaps = Heaps(len(search), NEGATIVES)
    for tile, scores in tiles:
        scores[labels[:, None] == tile.column("label_number").to_numpy()] = _NONE
        scores, others = _rank(scores, tile.column("vec_id").to_numpy())
        above = np.array([np.searchsorted(~scores[row], ~top) for row, top in zip(search, most)], np.int64)
        place = above[:, None] + np.arange(NEGATIVES)
        inside = place < scores.shape[1]
        place = np.where(inside, place, 0)
        found = scores[search[:, None], place]
        heaps.merge(np.where(inside & (found >= least[:, None]), found, _NONE), others[search[:, None], place])
    row, place = np.nonzero(heaps.scores != _NONE)
    return pa.table({"anchor_id": anchors.column("vec_id").to_numpy()[search[row]], "positive_id": positive_ids[row],
                     "positive_score": positive_scores[row], "negative_id": heaps.ids[row, place],
                     "negative_score": heaps.scores[row, place]})


def _in_blocks(anchors: DataFrame, candidates: DataFrame, keys: list[str]):
    """Bring each anchor together with each candidate of the same ``keys`` once, in groups of bounded size."""
    blocks = lambda count, rows: F.ceil(count / rows).cast("int")
    sizes = (candidates.groupBy(*keys).agg(blocks(F.count("*"), CANDIDATE_ROWS).alias("blocks"))
             .join(anchors.groupBy(*keys).agg(blocks(F.count("*"), ANCHOR_ROWS).alias("own_blocks")), keys))
    place = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = anchors.join(sizes, keys).withColumns({"own": F.lit(True), "own_block": place("own_blocks")})
    others = candidates.join(sizes, keys).withColumns({"own": F.lit(False), "block": place("blocks")})
    both = own.withColumn("block", every("blocks")).unionByName(others.withColumn("own_block", every("own_blocks")), True)
    return both.drop("blocks", "own_blocks").groupBy(*keys, "own_block", "block")


def _best(found: DataFrame, search: list[str], score: str, row: str, most: int) -> DataFrame:
    """Merge the heaps of all tasks; each task cuts its own to length before they are shuffled."""
    order = Window.partitionBy(*search).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Rows of other labels that are nearly as close to an anchor as its positives are.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` selects the anchors
    by those columns. Each component x counts as floor(256 * x); scores are
    inner products, and ties go to the smaller vec_id. An anchor's positives are the 5 best
    other rows of its label. Returned are, for each anchor and positive, the 10 best rows of other
    labels whose score is 30 to 90 percent of the positive's: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows without vec_id, label or vector and those with null or non-finite
    components take no part. Of rows that share a vec_id, one counts: that with
    the smallest label, then vector. Only vectors of equal length are compared. Scores must
    fit into 64 bits. Other columns are ignored, and an empty table or one without
    anchors gives an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    rows = scratch.store(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
        .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
        .select(F.col("vec_id").cast("bigint"), F.xxhash64("label").alias("label_number"), whole.alias("vector"),
                F.size("embedding").alias("length"), is_anchor.alias("anchor")), "rows")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    found = _in_blocks(anchors, rows, ["label_number", "length"]).applyInArrow(
        _find_positives, "anchor_id BIGINT, positive_id BIGINT, positive_score BIGINT")
    positives = (_best(found, ["anchor_id"], "positive_score", "positive_id", POSITIVES).groupBy("anchor_id")
                 .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score")))
                      .alias("positives")).withColumnRenamed("anchor_id", "vec_id"))
    anchors = scratch.store(anchors.join(positives, "vec_id"), "anchors")
    found = _in_blocks(anchors, rows, ["length"]).applyInArrow(
        _find_negatives, "anchor_id BIGINT, positive_id BIGINT, positive_score BIGINT, negative_id BIGINT, negative_score BIGINT")
    ranked = _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES)
    return scratch.finish(ranked.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score",
                                        "negative_score"))
