"""Films that the catalog lists under several ids, and the film table that a site shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import digit_sums, digits_value, exact_mean, merge_digits, valid_ratings
from reelstats.functions.unicode import normalize_tag
from reelstats.operators.catalog import title_part, year_part
from reelstats.operators.messages import blocked_users
from reelstats.operators.profiles import latest_ratings
from reelstats.session import stored


def same_films(movies: DataFrame) -> DataFrame:
    """(movie_id, film_id) for every catalog id: ids that share a year and a normalized title are
    one film, also by way of a third id, and the smallest of them names it.

    Each round gives all ids with a common title the smallest name among them, and then every id
    the name that its own name has by now.  That shortcut halves the way that is left, so long
    chains take few rounds.  A title shared by very many ids costs one row per task and title."""
    titles = movies.where("movie_id IS NOT NULL").select("movie_id", year_part().alias("year"), normalize_tag(title_part()).alias("title"))
    links = stored(titles.where("year IS NOT NULL AND title IS NOT NULL").distinct())
    names = stored(titles.select("movie_id", F.col("movie_id").alias("film_id")).distinct())
    while True:
        per_title = links.join(names, "movie_id").groupBy("year", "title").agg(F.min("film_id").alias("least"))
        nearest = links.join(per_title, ["year", "title"]).groupBy("movie_id").agg(F.min("least").alias("least"))
        # the whole group behind an old name follows its smallest new one
        moved = names.join(nearest, "movie_id").groupBy("film_id").agg(F.min("least").alias("to"))
        renamed = names.join(moved, "film_id", "left").select("movie_id", F.coalesce("to", "film_id").alias("film_id"))
        onward = renamed.select(F.col("movie_id").alias("film_id"), F.col("film_id").alias("further"))
        renamed = stored(renamed.join(onward, "film_id").select("movie_id", F.col("further").alias("film_id")))
        if renamed.join(names, ["movie_id", "film_id"], "left_anti").isEmpty():
            return renamed
        names = renamed


def merge_duplicate_films(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each catalog id's film, and the valid ratings of all of the film's ids with their mean."""
    films = stored(same_films(movies))
    per_id = valid_ratings(ratings).groupBy("movie_id").agg(digit_sums("rating").alias("digits"), F.count(F.lit(1)).alias("n"))
    totals = films.join(per_id, "movie_id").groupBy("film_id").agg(
        F.sum("n").alias("rating_count"), digits_value(merge_digits("digits")).alias("total"))
    return films.join(totals, "film_id", "left").select(
        "movie_id", "film_id", F.coalesce("rating_count", F.lit(0)).alias("rating_count"), (F.col("total") / F.col("rating_count")).alias("mean_rating"))


def film_directory(catalog: DataFrame, ratings: DataFrame, tag_counts: DataFrame, blocklist: DataFrame) -> DataFrame:
    """One row per film of ``catalog`` (one entry per id): title, year, genres, the number and mean
    of users' latest ratings without those of blocked users, and the most used tag.

    ``tag_counts`` has movie_id, tag and tag_count.  Of equally frequent tags the first counts."""
    current = latest_ratings(ratings.join(blocked_users(blocklist), "user_id", "left_anti"))
    scores = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"), exact_mean("rating").alias("mean_rating"))
    tags = tag_counts.groupBy("movie_id").agg(F.min(F.struct((-F.col("tag_count")).alias("often"), "tag"))["tag"].alias("top_tag"))
    return (catalog.join(scores, "movie_id", "left").join(tags, "movie_id", "left")
            .select("movie_id", title_part().alias("title"), year_part().alias("year"), "genres",
                    F.coalesce("rating_count", F.lit(0)).alias("rating_count"), "mean_rating", "top_tag"))
