"""Exact top-k search by inner product over integer vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm import vectors as V

#: Queries scored at once inside a tile, which bounds the matrix of scores.
ROWS_AT_ONCE = 256


def quantized(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector) with every component x turned into floor(scale * x); see ``usable_vectors``
    for the rows left out.  Components beyond 64 bits become the nearest 64-bit integer."""
    rows = V.usable_vectors(vectors, id_col, vector_col)
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("long")))


def top_products(queries: np.ndarray, shard: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, shard row, score) of each query's k largest products with the shard's rows,
    equal scores going to the earlier row.  Products are exact: doubles hold every integer
    below 2**53, and Python integers take over where a sum could pass that."""
    n = len(shard)
    k = min(k, n)
    largest = float(np.abs(queries).max()) * float(np.abs(shard).max()) * shard.shape[1]
    if largest * n >= 2**62 or largest >= 2**53:
        scores = queries.astype(object) @ shard.astype(object).T
        scores = np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)
        best = np.argsort(-scores.astype(object), axis=1, kind="stable")[:, :k]
    else:
        scores = (queries.astype(np.float64) @ shard.astype(np.float64).T).astype(np.int64)
        keys = scores * n + np.arange(n - 1, -1, -1)  # distinct, and in order of score and row
        best = np.argpartition(keys, n - k, axis=1)[:, n - k :]
    return np.repeat(np.arange(len(queries)), k), best.ravel(), np.take_along_axis(scores, best, 1).ravel()


def exact_top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's k candidates with the largest inner product: query_id, rank from 1, vec_id
    and score.  Both inputs are (id, vector) with integer components and unique ids.

    Equal scores go to the smaller id and a query never finds its own id; with fewer than k
    candidates all are returned, and an empty side gives no rows.  Only vectors of the same
    length are compared.  Queries and candidates are cut into blocks and shards; each tile is
    one matrix product with a partial selection, and the lists are merged as a tree."""
    spark = candidates.sparkSession
    cores = spark.sparkContext.defaultParallelism
    shards = V.parts_for(candidates.count(), V.SHARD_ROWS, cores)
    blocks = V.parts_for(queries.count(), V.BLOCK_ROWS, 1)
    groups = V.group_equal(candidates, k + 1).select(
        "ids", "vector", F.size("vector").alias("size"), V.part_of(F.col("ids")[0], shards).alias("shard"))

    def search(key: tuple, shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = [V.expand_ids(np.zeros(0, np.int64), [], np.zeros(0, np.int64), key[1], k)]
        if len(shard) and len(block):
            ids = shard["ids"].to_numpy()
            ids = ids[(by_id := np.argsort([x[0] for x in ids], kind="stable"))]
            matrix, wanted = np.stack(shard["vector"].to_numpy())[by_id], np.stack(block["wanted"].to_numpy())
            for at in V.slices(len(wanted), ROWS_AT_ONCE):
                query, row, score = top_products(wanted[at], matrix, k + 1)
                out.append(V.expand_ids(block["query_id"].to_numpy()[at][query], list(ids[row]), score, key[1], k))
        return pd.concat(out)

    lists = V.search_tiles(groups, queries, shards, blocks, search, V.LIST_SCHEMA.format(score="long"))
    return V.merge_lists(lists, shards, k)
