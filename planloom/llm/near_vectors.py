"""Near-copies among embeddings: spherical k-means cells and blocked cosine products."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.llm.links import components
from planloom.session import Scratch

LEAST_COSINE = 0.98
#: Vectors that the cell centers are fitted on at most; every vector is then assigned.
FIT_VECTORS = 20_000
VECTORS_PER_CELL = 2_000
MOST_CELLS = 64
#: Rows on either side of one cosine product; a larger cell is compared in several.
BLOCK_ROWS = 2_048


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.array(vectors.tolist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(units: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Centers of ``cells`` groups of unit vectors by cosine."""
    centers = units[np.linspace(0, len(units) - 1, cells).astype(int)]
    for _ in range(rounds):
        nearest = (units @ centers.T).argmax(axis=1)
        for cell in range(cells):
            total = units[nearest == cell].sum(axis=0)
            if (norm := np.linalg.norm(total)) > 1e-9:
                centers[cell] = total / norm
    return centers


def _compare(block: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between the block's own vectors and those of the cell.

    Each linked vector is joined to the smallest id that it reaches within the
    block, so a group of near-copies gives one row per vector and not per pair.
    """
    own, others = block[block.own], block[~block.own]
    empty = pd.DataFrame({"node": [], "links": [], "low": []}).astype("int64")
    if own.empty or others.empty:
        return empty
    near = _units(own.vector) @ _units(others.vector).T >= least
    own_ids, other_ids = own.node.to_numpy(), others.node.to_numpy()
    near &= own_ids[:, None] != other_ids
    rows, columns = near.any(axis=1), near.any(axis=0)
    if not rows.any():
        return empty
    near, copies = near[rows][:, columns], others.copies.to_numpy()[columns]
    own_ids, other_ids = own_ids[rows], other_ids[columns]
    own_low, other_low = own_ids, other_ids
    most = np.iinfo(np.int64).max
    while True:
        own_next = np.minimum(own_low, np.where(near, other_low, most).min(axis=1))
        other_next = np.minimum(other_low, np.where(near, own_next[:, None], most).min(axis=0))
        if (own_next == own_low).all() and (other_next == other_low).all():
            break
        own_low, other_low = own_next, other_next
    return pd.DataFrame({"node": np.concatenate([own_ids, other_ids]),
                         "links": np.concatenate([near @ copies, np.zeros(len(other_ids), np.int64)]),
                         "low": np.concatenate([own_low, other_low])})


def near_vector_groups(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least_cosine``.

    ``vectors`` has vec_id, embedding and label. Returns one row per input row:
    vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable by links) and kept (vec_id = component_id). Vectors that
    are null, empty, zero or hold null or non-finite components, and those without
    label or vec_id, are linked with nothing and kept. Vectors of different lengths
    are not compared. Repeated rows are vectors of their own and link with
    each other; different vectors with one vec_id are one node. Other columns
    are ignored; an empty table gives an empty result.

    Equal vectors are merged first. The others go to the cell of their nearest
    center and also to each cell whose border is so near that a linked vector
    may lie beyond it, so no link is lost between cells. Cells are compared in
    blocks of bounded size, spread over tasks.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"),
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    same = ["label", "hash_a", "hash_b"]
    rows = rows.withColumns({"hash_a": F.xxhash64("vector"), "hash_b": F.xxhash64(F.lit(7), "vector")})
    distinct = scratch.store(
        rows.where("usable").groupBy(*same).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"),
                                                F.first("vector").alias("vector")), "distinct")
    sample = distinct.orderBy("hash_a", "node").limit(FIT_VECTORS).select("vector").toPandas().vector
    lengths = sample.map(len)
    centers = {}
    for length in lengths.unique():
        units = _units(sample[lengths == length])
        cells = min(len(units), MOST_CELLS, max(4, distinct.count() // VECTORS_PER_CELL))
        centers[int(length)] = spherical_kmeans(units, cells)
    reach = np.sqrt(2 - 2 * least_cosine) + 1e-9

    def assign(batches):
        for batch in batches:
            for length, part in batch.groupby(batch.vector.map(len)):
                if length not in centers:
                    yield part.assign(cell=0, home=True)
                    continue
                center = centers[length]
                near = _units(part.vector) @ center.T
                home = near.argmax(axis=1)
                apart = np.linalg.norm(center[home][:, None] - center, axis=2)
                row, cell = np.nonzero(near.max(axis=1, keepdims=True) - near <= reach * apart)
                yield part.iloc[row].assign(cell=cell, home=cell == home[row])

    assigned = scratch.store(
        distinct.select("label", "node", "copies", "vector").mapInPandas(
            assign, f"label {dict(distinct.dtypes)['label']}, node BIGINT, copies BIGINT, vector ARRAY<DOUBLE>, cell INT, home BOOLEAN")
        .withColumn("length", F.size("vector")), "cells")
    cell = ["label", "length", "cell"]
    sizes = assigned.groupBy(*cell).agg(
        F.ceil(F.count_if("home") / BLOCK_ROWS).alias("own_blocks"), F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"),
        F.count("*").alias("size")).where("size > 1 AND own_blocks > 0").drop("size")
    placed = assigned.join(sizes, cell)
    place = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), (F.col(blocks) - 1).cast("int")))
    columns = [*cell, "node", "copies", "vector"]
    own = placed.where("home").select(*columns, F.lit(True).alias("own"), place("own_blocks").alias("own_block"),
                                      every("blocks").alias("block"))
    others = placed.select(*columns, F.lit(False).alias("own"), every("own_blocks").alias("own_block"),
                           place("blocks").alias("block"))
    linked = scratch.store(own.unionByName(others).groupBy(*cell, "own_block", "block").applyInPandas(
        lambda block: _compare(block, least_cosine), "node BIGINT, links BIGINT, low BIGINT"), "linked")
    groups = components(linked.select(F.col("node").alias("a"), F.col("low").alias("b")), scratch)
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    found = (distinct.select(*same, "node", "copies").join(counts, "node", "left").join(groups, "node", "left")
             .select(*same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                     F.coalesce("component", "node").alias("component"), F.lit(True).alias("usable")))
    component = F.coalesce("component", "vec_id")
    return scratch.finish(
        rows.drop("vector").join(found, [*same, "usable"], "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
                component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
