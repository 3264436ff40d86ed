"""Sittings at which users rate films."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import exact_mean

HOUR = 3600


def _starts(*group: str, before: str, gap: int) -> F.Column:
    """True where more than ``gap`` seconds lie between ``first_ts`` and the greatest ``before`` of
    the group's earlier rows; also where the difference is too large for 64 bits."""
    earlier = Window.partitionBy(*group).orderBy("first_ts").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(before).over(earlier)
    return last.isNull() | F.coalesce(F.try_subtract("first_ts", last) > gap, F.lit(True))


def rating_sessions(ratings: DataFrame, gap: int = 1800, once_per: str | None = None) -> DataFrame:
    """The sessions of each user, which end after more than ``gap`` seconds without a rating:
    first and last time, ratings, distinct films and mean.  ``ts`` is in seconds and not NULL.
    Rows with the same ``once_per``, if that names a column, are copies of one rating.

    A user's ratings are never sorted in one place.  The seconds of each hour are cut into runs
    by themselves, and only the runs, of which an hour has few, are put in order and joined to
    sessions.  The ratings then find their session through the hour.  Copies don't change when a
    user was active, so they are only left out of the ratings."""
    hour = F.floor(F.col("ts") / HOUR).alias("hour")
    once = ratings.dropDuplicates([once_per]) if once_per else ratings
    rows = once.select("user_id", "movie_id", "rating", "ts", hour)
    times = ratings.select("user_id", hour, F.col("ts").alias("first_ts")).distinct()
    in_hour = Window.partitionBy("user_id", "hour").orderBy("first_ts")
    run = F.max(F.when(F.col("new"), F.col("first_ts"))).over(in_hour)
    runs = (times.withColumn("new", _starts("user_id", "hour", before="first_ts", gap=gap)).withColumn("run", run)
            .groupBy("user_id", "hour", "run").agg(F.min("first_ts").alias("first_ts"), F.max("first_ts").alias("last_ts")))
    of_user = Window.partitionBy("user_id").orderBy("first_ts")
    session = F.max(F.when(F.col("new"), F.col("first_ts"))).over(of_user)
    joined = runs.withColumn("new", _starts("user_id", before="last_ts", gap=gap)).withColumn("session", session)
    found = rows.join(joined.select("user_id", "hour", "first_ts", "last_ts", "session"), ["user_id", "hour"])
    return (found.where(F.col("ts").between(F.col("first_ts"), F.col("last_ts"))).groupBy("user_id", "session")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("rating_count"),
                 F.count_distinct("movie_id").alias("distinct_movies"), exact_mean("rating").alias("mean_rating"))
            .drop("session"))
