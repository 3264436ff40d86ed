"""Catalog-aware breakdowns: genres, decades and the tagged-film report.

Ratings are always reduced to one (sum, count) row per film before they meet the
catalog, so the joins move per-film aggregates rather than the rating log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import digit_sums, digits_value, exact_mean, merge_digits, valid_ratings
from reelstats.operators.catalog import film_decades, film_genres


def film_totals(ratings: DataFrame) -> DataFrame:
    """(sum in digits, count) of valid ratings per film: the per-film aggregate every breakdown joins."""
    return (valid_ratings(ratings).groupBy("movie_id")
            .agg(digit_sums("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count")))


def _group_means(members: DataFrame, totals: DataFrame, group: str) -> DataFrame:
    joined = members.join(totals, "movie_id", "left")
    return (joined.groupBy(group)
            .agg(F.count_distinct("movie_id").alias("movie_count"),
                 F.coalesce(F.sum("rating_count"), F.lit(0)).cast("long").alias("rating_count"),
                 digits_value(merge_digits("rating_sum")).alias("_sum"))
            .withColumn("mean_rating", F.when(F.col("rating_count") > 0, F.col("_sum") / F.col("rating_count")))
            .drop("_sum"))


def genre_breakdown(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Films, valid ratings and mean rating per vocabulary genre."""
    return _group_means(film_genres(movies), film_totals(ratings), "genre")


def decade_mean_rating(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Films, valid ratings and mean rating per release decade."""
    return _group_means(film_decades(movies), film_totals(ratings), "decade")


def genre_top_n(ratings: DataFrame, movies: DataFrame, n: int = 5) -> DataFrame:
    """The n best films per genre.  row_number() <= n lets Spark insert a partial
    per-group limit before the shuffle (WindowGroupLimit), so a genre sends at most
    n rows per task to its final ranking."""
    scores = (valid_ratings(ratings).groupBy("movie_id")
              .agg(exact_mean("rating").alias("mean_rating"), F.count(F.lit(1)).alias("rating_count")))
    w = Window.partitionBy("genre").orderBy(F.desc("mean_rating"), F.asc("movie_id"))
    return (film_genres(movies).join(scores, "movie_id")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("genre", F.col("rank").cast("int"), "movie_id", "mean_rating", "rating_count"))


def tagged_movie_report(ratings: DataFrame, tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog rows of films that are both rated and tagged, with mean, rating and tag counts."""
    scores = (valid_ratings(ratings).groupBy("movie_id")
              .agg(exact_mean("rating").alias("mean_rating"), F.count(F.lit(1)).alias("rating_count")))
    trimmed = F.regexp_replace(F.col("tag"), r"\A\s+|\s+\z", "")
    tag_totals = (tags.where(F.col("tag").isNotNull() & (trimmed != ""))
                  .groupBy("movie_id").agg(F.count(F.lit(1)).alias("tag_count")))
    return (scores.join(tag_totals, "movie_id")
            .join(movies.select("movie_id", "raw_title"), "movie_id")
            .select("movie_id", "raw_title", "mean_rating", "rating_count", "tag_count"))


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and vocabulary genre: valid ratings given, their mean, and affinity = that
    mean minus the user's mean over all of their valid ratings (catalogued or not).
    A film listed with a genre on several catalog rows counts once.

    Each rating takes its film's genres along to its user's task, which only keeps totals per user
    and genre; the total over all ratings has no genre."""
    films = film_genres(movies).groupBy("movie_id").agg(F.collect_set("genre").alias("genres"))
    rated = (valid_ratings(ratings).where("user_id IS NOT NULL").join(films, "movie_id", "left")
             .select("user_id", "rating", "genres").repartition("user_id"))
    groups = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("genres", F.array().cast("array<string>")))
    totals = (rated.select("user_id", "rating", F.explode(groups).alias("genre")).groupBy("user_id", "genre")
              .agg(F.count(F.lit(1)).alias("rating_count"), exact_mean("rating").alias("mean_rating")))
    user_mean = F.max(F.when(F.col("genre").isNull(), F.col("mean_rating"))).over(Window.partitionBy("user_id"))
    return (totals.withColumn("affinity", F.col("mean_rating") - user_mean).where("genre IS NOT NULL")
            .select("user_id", "genre", "rating_count", "mean_rating", "affinity"))
