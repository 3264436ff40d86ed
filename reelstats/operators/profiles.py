"""Profiles and data-quality summaries of the rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import exact_mean, is_finite, is_valid_rating, utc_date, utc_year, valid_ratings
from reelstats.session import tasks_for

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
#: Ratings whose raters, or whose films, one task tells apart.
ROWS_PER_TASK = 1_000_000


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per finite rating value (film may be unknown); -0.0 groups with 0.0."""
    return (ratings.where(is_finite("rating"))
            .select((F.col("rating") + F.lit(0.0)).alias("rating"))
            .groupBy("rating").agg(F.count(F.lit(1)).alias("rating_count")))


def ratings_by_year(ratings: DataFrame) -> DataFrame:
    """Valid ratings, raters, films and mean per UTC year of the rating time."""
    return (valid_ratings(ratings).where(F.col("ts").isNotNull())
            .groupBy(utc_year("ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("rating_count"),
                 F.count_distinct("user_id").alias("distinct_users"),
                 F.count_distinct("movie_id").alias("distinct_movies"),
                 exact_mean("rating").alias("mean_rating")))


def movie_rating_trend(ratings: DataFrame) -> DataFrame:
    """Valid ratings and mean rating per film and UTC calendar month ('yyyy-MM') of ts."""
    month = F.date_format(utc_date("ts"), "yyyy-MM")
    return (valid_ratings(ratings).where(F.col("ts").isNotNull())
            .groupBy("movie_id", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("rating_count"), exact_mean("rating").alias("mean_rating")))


def user_activity_stats(ratings: DataFrame) -> DataFrame:
    """Per user: valid ratings, distinct films, mean given and first and last rating time.

    The rows are dealt out in ranges of users, to more tasks the more rows there are.  A user with
    very many ratings is split between tasks by film.  Each task sorts its rows and counts a film at
    its first rating, which takes less memory than totals of every user and film."""
    tasks = tasks_for(ratings.sparkSession, ratings.count(), ROWS_PER_TASK)
    of_film = Window.partitionBy("user_id", "movie_id").orderBy("ts")
    return (valid_ratings(ratings).repartitionByRange(tasks, "user_id", "movie_id")
            .withColumn("nth_of_film", F.row_number().over(of_film)).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("rating_count"),
                 F.count_if(F.col("nth_of_film") == 1).alias("distinct_movies"),
                 exact_mean("rating").alias("mean_rating"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per film: valid ratings, distinct raters, mean, sample deviation, extremes and time span.

    Raters are told apart in memory, so the rows are first dealt out in ranges of films, to more
    tasks the more rows there are.  A film with very many ratings is split between tasks by user."""
    tasks = tasks_for(ratings.sparkSession, ratings.count(), ROWS_PER_TASK)
    return (valid_ratings(ratings).repartitionByRange(tasks, "movie_id", "user_id").groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("rating_count"),
                 F.count_distinct("user_id").alias("distinct_users"),
                 exact_mean("rating").alias("mean_rating"),
                 F.stddev_samp("rating").alias("stddev_rating"),
                 F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def top_rated_min_votes(ratings: DataFrame, n: int = 10, min_votes: int = 50) -> DataFrame:
    """The n best films by mean among films with at least ``min_votes`` valid ratings."""
    scores = (valid_ratings(ratings).groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("rating_count"), exact_mean("rating").alias("mean_rating"))
              .where(F.col("rating_count") >= min_votes))
    return scores.orderBy(F.desc("mean_rating"), F.asc("movie_id")).limit(n)


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct rows; Spark's grouping treats NULL = NULL, NaN = NaN and -0.0 = 0.0."""
    return ratings.select(*RATING_COLUMNS).distinct()


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each film: valid rows, greatest ts (NULL lowest),
    highest rating on a tie.  A max over (ts, rating) is a semilattice join, so any
    order or slicing of the input, and any rerun, gives the same table."""
    best = F.max(F.struct(F.col("ts"), F.col("rating"))).alias("best")
    return (valid_ratings(ratings).groupBy("user_id", "movie_id").agg(best)
            .select("user_id", "movie_id", F.col("best.rating").alias("rating"), F.col("best.ts").alias("ts")))


def merge_latest_ratings(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new log rows into an existing current-ratings table."""
    return latest_ratings(current.select(*RATING_COLUMNS).unionByName(updates.select(*RATING_COLUMNS)))


def rating_quality_report(ratings: DataFrame) -> DataFrame:
    """One-row summary.  The ratings are dealt out once by user and film, to more tasks the more
    there are, and each task sorts its own.  Equal rows then share a rank, so every row after the
    first of a rank is a repeat, and a second rank means that the user rated the film anew."""
    r = F.col("rating")
    half_steps = r * F.lit(2.0)
    on_scale = (r >= 0.5) & (r <= 5.0) & (half_steps == F.floor(half_steps))
    tasks = tasks_for(ratings.sparkSession, ratings.count(), ROWS_PER_TASK)
    of_pair = Window.partitionBy("user_id", "movie_id").orderBy("rating", "ts")
    rows = (ratings.select("user_id", "movie_id", (r + F.lit(0.0)).alias("rating"), "ts")  # -0.0 becomes 0.0
            .repartition(tasks, "user_id", "movie_id")
            .withColumn("repeat", F.row_number().over(of_pair) > F.rank().over(of_pair))
            .withColumn("variant", F.dense_rank().over(of_pair)))
    return rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("movie_id").isNull()).alias("null_movie"),
        F.count_if(r.isNull()).alias("null_rating"),
        F.count_if(r.isNotNull() & ~is_finite(r)).alias("nonfinite_rating"),
        F.count_if(is_finite(r) & ~on_scale).alias("off_scale_rating"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(F.col("ts") == 0).alias("zero_ts"),
        F.count_if("repeat").alias("repeated_rows"),
        F.count_if(F.col("movie_id").isNotNull() & (F.col("variant") == 2) & ~F.col("repeat")).alias("rerated_pairs"),
    )


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated films missing from the catalog.  Ratings are reduced to one row per film
    before the anti-join, so the join moves per-film counts, not the log."""
    per_film = (ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id")
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.count(F.when(is_valid_rating(), F.lit(1))).alias("valid_count")))
    return per_film.join(movies.select("movie_id"), "movie_id", "left_anti")


def user_retention(ratings: DataFrame) -> DataFrame:
    """Per year in which users first rated and year since: the cohort's users, those who rated
    in that year, and their share.  A user's rows shrink to a set of years before anything is
    counted, so very active users cost no more than others."""
    known = valid_ratings(ratings).where(F.col("ts").isNotNull() & (F.col("ts") != 0))
    years = known.select("user_id", utc_year("ts").alias("year")).where(F.col("year").isNotNull())
    users = years.groupBy("user_id").agg(F.min("year").alias("cohort_year"), F.collect_set("year").alias("years"))
    active = users.select("cohort_year", F.explode("years").alias("year")).groupBy("cohort_year", "year").agg(
        F.count(F.lit(1)).alias("active_users"))
    first = active.where("year = cohort_year").select("cohort_year", F.col("active_users").alias("cohort_users"))
    return active.join(first, "cohort_year").select(
        "cohort_year", "year", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def blocklist_impact(ratings: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Films that blocked users rated: all and blocked ratings, and the mean with and without them."""
    blocked = blocklist.select("user_id").distinct().withColumn("_blocked", F.lit(True))
    rows = valid_ratings(ratings).select("user_id", "movie_id", "rating").join(blocked, "user_id", "left")
    return (rows.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("rating_count"), F.count("_blocked").alias("blocked_count"),
                 exact_mean("rating").alias("mean_rating"),
                 exact_mean(F.when(F.col("_blocked").isNull(), F.col("rating"))).alias("clean_mean_rating"))
            .where("blocked_count > 0"))
