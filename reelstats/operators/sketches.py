"""Bounded-memory estimates: distinct raters (HyperLogLog++), medians (Greenwald-Khanna
quantile sketch), heavy hitters (Misra-Gries summaries) and a reproducible sample."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions import valid_ratings
from reelstats.session import checkpoint_root, stored, tasks_for


#: Films whose sketches one task holds (12 kB each), and ratings from which on a film's are not read by one task alone.
FILMS_PER_TASK, BUSY_FILM = 10_000, 1_000_000


def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.01, busy_film: int = BUSY_FILM) -> DataFrame:
    """HyperLogLog++ per film.  The ratings are dealt out by film, to more tasks the more films
    there are, so each task only holds the sketches of its own films.  The few films with more
    than ``busy_film`` ratings are sketched where their ratings are read, and these sketches merged.
    The estimate depends only on the set of hashed ids, so it is deterministic."""
    rows = valid_ratings(ratings).select("movie_id", "user_id")
    sizes = stored(rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("size")))
    busy = F.broadcast(sizes.where(F.col("size") > busy_film).select("movie_id"))
    tasks = tasks_for(ratings.sparkSession, sizes.count(), FILMS_PER_TASK)
    parts = rows.join(busy, "movie_id", "left_anti").repartition(tasks, "movie_id"), rows.join(busy, "movie_id", "left_semi")
    few, many = (x.groupBy("movie_id").agg(F.approx_count_distinct("user_id", rsd=rsd).cast("long").alias("approx_users")) for x in parts)
    return few.unionByName(many)


def approx_median_rating(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """A quantile sketch per film: the returned median is one of the film's ratings with a
    rank error of at most rating_count / accuracy."""
    return (valid_ratings(ratings).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("rating_count"),
                 F.percentile_approx("rating", 0.5, accuracy).alias("median_rating")))


_SUMMARY = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("count", T.LongType())])


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary with ``counters`` counters, merged batch by batch.
    Emits (film, lower-bound count) rows plus one (NULL, rows seen) row."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            kept = kept.add(batch["movie_id"].value_counts(), fill_value=0).astype("int64")
            if len(kept) > counters:
                cut = kept.nlargest(counters + 1).iloc[-1]
                kept = kept[kept > cut] - cut
        out = pd.DataFrame({"movie_id": kept.index.astype("int64"), "count": kept.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"movie_id": [None], "count": [seen]})], ignore_index=True).astype(
            {"movie_id": "Int64", "count": "int64"})

    return summarize


def heavy_hitters(ratings: DataFrame, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Films holding at least ``share`` of the valid ratings, in one pass.

    Each task keeps a Misra-Gries summary of k = ceil(1/error) counters over its rows, so
    memory is bounded by k whatever the data size.  Summaries are mergeable: summing a
    film's counters over all tasks gives a lower bound within error * T of its true
    count (T = all valid rows).  Films whose merged estimate reaches (share - error) * T
    are returned; every film at or above ``share`` is among them, and none below
    share - 2 * error can be.  The merged summary (at most k rows per task) is
    checkpointed, so the rating log is read once and T comes from the summary itself."""
    checkpoint_root(ratings.sparkSession)
    counters = int(-(-1 // error))
    summary = (valid_ratings(ratings).select("movie_id")
               .mapInPandas(_misra_gries(counters), _SUMMARY)
               .groupBy("movie_id").agg(F.sum("count").alias("est_count"))).checkpoint()
    total = summary.where(F.col("movie_id").isNull()).first()
    threshold = (share - error) * (total.est_count if total is not None else 0)
    return (summary.where(F.col("movie_id").isNotNull() & (F.col("est_count") >= F.lit(threshold)))
            .select("movie_id", F.col("est_count").cast("long").alias("est_count")))


def keep_fraction(row_id: list[Column], fraction: float, seed: int) -> Column:
    """Independent Bernoulli(fraction) draw per row, from a hash of the seed and a stable
    row identity: the same seed and input give the same sample on any partitioning."""
    h = F.xxhash64(F.lit(seed), *row_id)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)) < F.lit(fraction)


def sample_per_movie(ratings: DataFrame, row_id: list[Column], fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Each valid row kept independently with probability ``fraction``.  Every film is
    sampled at the same rate, so the sample is stratified by film and its per-film means
    are unbiased; no per-film state is needed, so a hot film costs nothing extra."""
    return (valid_ratings(ratings).where(keep_fraction(row_id, fraction, seed))
            .select("user_id", "movie_id", "rating", "ts"))
