"""Per-film scores: means, mergeable (sum, count) pairs, top-N lists and the catalog join.

Every aggregation here is algebraic (sum, count, avg, min, max), so Spark
combines partial results map-side before the shuffle: a film holding a large
share of the log costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions import digit_sums, digits_value, exact_mean, exact_sum, merge_digits, valid_ratings
from reelstats.session import stored


def mean_rating(ratings: DataFrame, key: str = "movie_id", value: str = "rating") -> DataFrame:
    """Unrounded mean of the valid ratings per film, no minimum vote count."""
    return (valid_ratings(ratings).groupBy(key)
            .agg(exact_mean(value).alias("mean_rating")))


def rating_counts(ratings: DataFrame, key: str = "movie_id") -> DataFrame:
    """Per film: number and mean of valid ratings."""
    return (valid_ratings(ratings).groupBy(key)
            .agg(F.count(F.lit(1)).alias("rating_count"), exact_mean("rating").alias("mean_rating")))


def project_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Each valid rating as a (film, rating sum, count of one) triple, ready to merge."""
    return valid_ratings(ratings).select(
        "movie_id", F.col("rating").alias("rating_sum"), F.lit(1).cast("long").alias("rating_count"))


def partial_sum_count(ratings: DataFrame, split: F.Column) -> DataFrame:
    """Partial (sum, count) pairs per film and per value of ``split``.  The sums stay in digits,
    because a sum that is rounded before it is merged would depend on the split."""
    return (valid_ratings(ratings).groupBy("movie_id", split.alias("_split"))
            .agg(digit_sums("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count"))
            .drop("_split"))


def merge_sum_count(pairs: DataFrame) -> DataFrame:
    """Merge (sum, count) pairs per film, whose sums are numbers or digits; the mean is 0.0 for a
    zero count."""
    in_digits = isinstance(pairs.schema["rating_sum"].dataType, T.StructType)
    total = digits_value(merge_digits("rating_sum")) if in_digits else exact_sum("rating_sum")
    return (pairs.groupBy("movie_id")
            .agg(total.alias("rating_sum"), F.sum("rating_count").cast("long").alias("rating_count"))
            .withColumn("mean_rating",
                        F.coalesce(F.try_divide("rating_sum", "rating_count"), F.lit(0.0))))


def top_n(scores: DataFrame, n: int, score: str = "mean_rating", key: str = "movie_id") -> DataFrame:
    """The ``n`` best rows by score, ties to the smaller key.  Plans as TakeOrderedAndProject:
    each task keeps its own n best, and only n rows per task reach the final merge."""
    return scores.orderBy(F.desc(score), F.asc(key)).limit(n)


def top_n_distinct_scores(scores: DataFrame, n: int, score: str = "mean_rating", key: str = "movie_id") -> DataFrame:
    """The ``n`` highest distinct scores, one film per score: the film whose id is greatest
    when compared as decimal text, the way a score-keyed map keeps its last write."""
    one_per_score = (scores.groupBy(score)
                     .agg(F.max_by(key, F.col(key).cast("string")).alias(key)))
    return one_per_score.orderBy(F.desc(score)).limit(n).select(key, score)


# Largest top-N list broadcast to the catalog join; a longer list is joined by the planner.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Broadcast ``df`` when its row count is known to be at most ``MAX_BROADCAST_ROWS``
    (``max_rows`` is that bound, e.g. the N of a top-N); otherwise leave the choice to the
    planner and AQE, which broadcast only below the measured-size threshold."""
    return F.broadcast(df) if max_rows is not None and max_rows <= MAX_BROADCAST_ROWS else df


def weighted_top_rated(ratings: DataFrame, n: int = 10, prior_votes: int = 50) -> DataFrame:
    """Top films by a damped mean that pulls films with few votes toward the global mean:
    score = (v * R + m * C) / (v + m), with v the film's valid ratings, R their mean, C the
    mean of all valid ratings and m = ``prior_votes``; ties go to the smaller id.

    The log is aggregated once into per-film totals (stored once, one row
    per film); C is read from those totals as a single number."""
    per_film = stored(valid_ratings(ratings).groupBy("movie_id")
                .agg(F.count(F.lit(1)).alias("rating_count"), digit_sums("rating").alias("_digits")))
    overall = per_film.agg((digits_value(merge_digits("_digits")) / F.sum("rating_count")).alias("c")).first().c
    per_film = per_film.withColumn("_sum", digits_value("_digits"))
    m = F.lit(float(prior_votes))
    scored = per_film.select(
        "movie_id", "rating_count", (F.col("_sum") / F.col("rating_count")).alias("mean_rating"),
        ((F.col("_sum") + m * F.lit(overall)) / (F.col("rating_count") + m)).alias("weighted_score"))
    return top_n(scored, n, score="weighted_score")


def join_catalog(scores: DataFrame, movies: DataFrame, max_score_rows: int | None = None) -> DataFrame:
    """Inner equi-join of scores to the raw catalog.  Unmatched rows drop, repeated catalog
    ids multiply.  ``max_score_rows`` is a proven bound on the score side (a top-N list)."""
    side = bounded_broadcast(scores, max_score_rows)
    return side.join(movies.select("movie_id", "raw_title", "genres"), "movie_id", "inner")


def top_rated_report(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Mean per film, the ``n`` best (ties to the smaller id), then the catalog rows of the
    winners.  The limit comes before the join, so a winner missing from the catalog
    shortens the report."""
    best = top_n(mean_rating(ratings), n)
    return (join_catalog(best, movies, max_score_rows=n)
            .select("movie_id", "mean_rating", "raw_title", "genres")
            .orderBy(F.desc("mean_rating"), F.asc("movie_id")))


def ranked_top_rated_report(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """The top-rated report with rank = 1 + the number of distinct reported films with a
    strictly higher mean (ties share a rank; repeated catalog rows share their film's).
    The n-row top list is stored once, so the log is aggregated once; ranks
    are computed over the winners present in the catalog, a bounded set of at most n."""
    best = stored(top_n(mean_rating(ratings), n))
    catalog = movies.select("movie_id", "raw_title", "genres")
    listed = bounded_broadcast(best, n).join(catalog.select("movie_id"), "movie_id", "left_semi")
    ranks = listed.withColumn("rank", F.rank().over(Window.orderBy(F.desc("mean_rating"))).cast("int"))
    return (bounded_broadcast(ranks, n).join(catalog, "movie_id")
            .select("rank", "movie_id", "mean_rating", "raw_title", "genres")
            .orderBy("rank", "movie_id"))
