"""Approximate nearest neighbours by inner product, found through a few stable projections.

A Gaussian projection to ``DIMENSIONS`` numbers keeps distances in this sense: the squared
projected distance over the squared true distance follows a chi-square law with that many
degrees of freedom.  A kd-tree over the projections yields neighbours in the order of their
projected distance; each is verified on its full vector, and a query ends once the chi-square
law says that a closer vector would have been met by now."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm import vectors as V

#: Projected dimensions (even, for the closed form of the chi-square law) and leaf size.
DIMENSIONS, LEAF_ROWS = 8, 256
#: A query stops when a closer vector would have been met with this probability.
CONFIDENCE = 0.97
SEED = 20_240
INDEX_SCHEMA = "shard int, size int, leaf int, low array<double>, high array<double>, ids array<array<long>>, vectors array<double>"


def projection(size: int) -> np.ndarray:
    """The same matrix wherever it is needed; one more row than components (see ``lifted``)."""
    return np.random.default_rng([SEED, size]).standard_normal((size + 1, DIMENSIONS))


def lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Add a component that gives every vector the length ``norm``.  Queries get a zero there,
    which makes the largest inner product the smallest distance."""
    rest = np.sqrt(np.maximum(norm**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest])


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function for ``DIMENSIONS`` degrees of freedom."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(DIMENSIONS // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf.  Cells are halved at the median row of their widest side, so
    equal points can't make a leaf larger."""
    leaves, cells = [], [np.arange(len(points))]
    while cells:
        rows = cells.pop()
        if len(rows) <= LEAF_ROWS:
            leaves.append(rows)
            continue
        side = np.ptp(points[rows], axis=0).argmax()
        rows = rows[np.argpartition(points[rows, side], len(rows) // 2)]
        cells += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return leaves


def build_index(candidates: DataFrame, norm: float, shards: int, k: int) -> DataFrame:
    """The leaves of one kd-tree per shard, a row each: its box in the projected space, and
    the distinct vectors in it with their ids.  ``norm`` is at least every vector's length."""
    groups = V.group_equal(candidates, k + 1).withColumns(
        {"size": F.size("vector"), "shard": V.part_of(F.col("ids")[0], shards)})

    def leaves(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(rows["vector"].to_numpy())
        points = lifted(matrix, norm) @ projection(key[1])
        ids = rows["ids"].to_numpy()
        return pd.DataFrame([
            (key[0], key[1], i, points[at].min(0), points[at].max(0), list(ids[at]), matrix[at].ravel())
            for i, at in enumerate(kd_leaves(points))
        ], columns=["shard", "size", "leaf", "low", "high", "ids", "vectors"])

    return groups.groupBy("shard", "size").applyInPandas(leaves, INDEX_SCHEMA)


def search_leaves(queries: np.ndarray, low: np.ndarray, high: np.ndarray, leaves: list[np.ndarray], first_ids: list[np.ndarray],
                  norm: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(query row, leaf, row in leaf, score) of the k best vectors found for each query.

    In each round every open query verifies its next leaf in the order of projected distance."""
    points = np.column_stack([queries, np.zeros(len(queries))]) @ projection(queries.shape[1])
    bounds = sum(np.maximum(np.maximum(low[:, i] - points[:, i, None], points[:, i, None] - high[:, i]), 0) ** 2 for i in range(DIMENSIONS))
    order = bounds.argsort(1)
    lengths = (queries**2).sum(1)
    found = [np.zeros(0, int), np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0, np.int64)]
    worst = np.full(len(queries), -np.inf)  # the k-th best score so far
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        nearest = order[active, step]
        distance = np.maximum(lengths[active] + norm**2 - 2 * worst[active], 1e-300)
        going = chi_square(bounds[active, nearest] / distance) < CONFIDENCE
        active, nearest = active[going], nearest[going]
        if not len(active):
            break
        new = [found]
        for leaf in np.unique(nearest):
            rows = active[nearest == leaf]
            scores = queries[rows] @ leaves[leaf].T
            query, at = np.nonzero(scores >= worst[rows, None])
            new.append([rows[query], np.full(len(at), leaf), at, scores[query, at], first_ids[leaf][at]])
        found = [np.concatenate(x) for x in zip(*new, strict=True)]
        best = V.ranked(found[3], found[0], found[4], k)
        found = [x[best] for x in found]
        last = np.flatnonzero(np.r_[found[0][1:] != found[0][:-1], True])
        full = np.bincount(found[0], minlength=len(queries))[found[0][last]] == k
        worst[found[0][last[full]]] = found[3][last[full]]
    return found[0], found[1], found[2], found[3]


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's k vectors with the (approximately) largest inner product: query_id, rank
    from 1, vec_id and score, the exact inner product in double precision.

    Equal scores go to the smaller id and a query never finds its own id; with fewer than k
    candidates all are returned, and an empty side gives no rows.  Only vectors of the same
    length are compared.  Null and zero vectors and those with null or non-finite components
    take no part.  Extra columns are ignored."""
    nonzero = F.exists("vector", lambda x: x != 0)
    candidates = V.usable_vectors(vectors, id_col, vector_col).filter(nonzero)
    wanted = V.usable_vectors(queries, id_col, vector_col).filter(nonzero)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows, norm = candidates.agg(F.count("*"), F.max(length)).first()
    norm = float(norm or 0) * (1 + 1e-9)
    shards = V.parts_for(rows, V.SHARD_ROWS, vectors.sparkSession.sparkContext.defaultParallelism)
    blocks = V.parts_for(wanted.count(), V.BLOCK_ROWS, 1)

    def search(key: tuple, index: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(block):
            return V.expand_ids(np.zeros(0, np.int64), [], np.zeros(0), key[1], k)
        leaves = [x.reshape(-1, key[0]) for x in index["vectors"]]
        first_ids = [np.fromiter((ids[0] for ids in leaf), np.int64, len(leaf)) for leaf in index["ids"]]
        low, high = np.stack(index["low"].to_numpy()), np.stack(index["high"].to_numpy())
        query, leaf, row, score = search_leaves(np.stack(block["wanted"].to_numpy()), low, high, leaves, first_ids, norm, k + 1)
        ids = index["ids"].to_numpy()
        return V.expand_ids(block["query_id"].to_numpy()[query], [ids[i][j] for i, j in zip(leaf, row, strict=True)], score, key[1], k)

    index = build_index(candidates, norm, shards, k)
    lists = V.search_tiles(index, wanted, shards, blocks, search, V.LIST_SCHEMA.format(score="double"))
    return V.merge_lists(lists, shards, k)
