"""What both vector searches share: usable vectors, the grouping of equal vectors, the tiles
that queries and candidates meet in, and the merging of ranked lists."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidate vectors and queries in one tile.  A tile is all that a task holds at once.
SHARD_ROWS, BLOCK_ROWS = 32_768, 8_192
#: Lists that one step of the merge tree joins.
FAN_IN = 16
LIST_SCHEMA = "query_id long, shard int, vec_id long, score {score}"


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) in double precision, one row per id.  Rows with a null id, and vectors that
    are null, empty or hold a null or non-finite component, are left out; where an id is
    repeated, its smallest vector counts.  Other columns are ignored."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)))
    return rows.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & finite).groupBy("id").agg(F.min("vector").alias("vector"))


def group_equal(vectors: DataFrame, keep: int) -> DataFrame:
    """One row per distinct vector with its ``keep`` smallest ids.  Equal vectors score the
    same and ties go to the smaller id, so no list of ``keep`` - 1 can need another copy."""
    copies = Window.partitionBy("vector").orderBy("id")
    first = vectors.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= keep)
    return first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))


def parts_for(rows: int, most: int, parallelism: int) -> int:
    """Parts of at most ``most`` rows on average, and enough of them to keep every core busy."""
    return max(1, math.ceil(rows / most), min(parallelism, math.ceil(rows / 2_048)))


def part_of(key: str | Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def search_tiles(candidates: DataFrame, queries: DataFrame, shards: int, blocks: int, search: Callable, schema: str) -> DataFrame:
    """Every block of queries meets every shard of candidates once, in a tile of its own.

    ``candidates`` has columns ``shard`` and ``size``; ``queries`` are (id, vector) and reach
    ``search`` as query_id and wanted.  Vectors of different lengths never share a tile."""
    left = candidates.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = queries.select(F.col("id").alias("query_id"), F.col("vector").alias("wanted"), F.size("vector").alias("size"), part_of("id", blocks).alias("block"))
    right = right.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    tile = ["size", "shard", "block"]
    return left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInPandas(search, schema)


def ranked(score: np.ndarray, query: np.ndarray, first_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best entries, best first; equal scores go to the smaller id."""
    order = np.lexsort((first_id, -score, query))
    own = query[order]
    starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]]) if len(own) else np.zeros(0, int)
    rank = np.arange(len(own)) - np.repeat(starts, np.diff(np.r_[starts, len(own)]))
    return order[rank < k]


def expand_ids(query_ids: np.ndarray, ids: list, score: np.ndarray, shard: int, k: int) -> pd.DataFrame:
    """One row per (query, id) from the best distinct vectors: a vector's row becomes one for
    each of its ids, without the query's own, and k are left for each query."""
    sizes = np.fromiter(map(len, ids), int, len(ids))
    flat = np.concatenate(ids) if ids else np.zeros(0, np.int64)
    query, value = np.repeat(query_ids, sizes), np.repeat(score, sizes)
    other = query != flat
    query, flat, value = query[other], flat[other], value[other]
    best = ranked(value, query, flat, k)
    return pd.DataFrame({"query_id": query[best], "shard": np.int32(shard), "vec_id": flat[best], "score": value[best]})


def merge_lists(lists: DataFrame, shards: int, k: int) -> DataFrame:
    """Merge the lists of all shards as a tree: each step joins the lists of ``FAN_IN`` shards
    and keeps k entries, so no step ever holds more than FAN_IN * k entries of a query."""
    best = [F.desc("score"), F.asc("vec_id")]
    while True:
        shards = math.ceil(shards / FAN_IN)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN).cast("int"))
        lists = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "shard").orderBy(*best)))
        lists = lists.filter(F.col("rank") <= k)
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")


def slices(rows: int, step: int) -> Iterator[slice]:
    return (slice(at, at + step) for at in range(0, rows, step))
