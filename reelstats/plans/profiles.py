"""Rating-log profiles, quality summaries and maintained tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import utc_year
from reelstats.operators import profiles as P
from reelstats.session import read_table, work_area
from reelstats.sources.tables import merge_into_buckets, read_current, read_written, write_partitions, write_version

VALID = "movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating)"

RATING_HISTOGRAM_SQL = """
SELECT rating + 0.0 AS rating, count(*) AS rating_count FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating) GROUP BY 1
"""

RATINGS_BY_YEAR_SQL = f"""
SELECT CAST(year(epoch_ms(ts * 1000)) AS INT) AS year, count(*) AS rating_count,
       count(DISTINCT user_id) AS distinct_users, count(DISTINCT movie_id) AS distinct_movies,
       avg(rating) AS mean_rating
FROM ratings WHERE {VALID} AND ts IS NOT NULL GROUP BY 1
"""

USER_ACTIVITY_STATS_SQL = f"""
SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS distinct_movies,
       avg(rating) AS mean_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE {VALID} GROUP BY user_id
"""

MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, count(*) AS rating_count, count(DISTINCT user_id) AS distinct_users,
       avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
       min(rating) AS min_rating, max(rating) AS max_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE {VALID} GROUP BY movie_id
"""

RATING_QUALITY_REPORT_SQL = """
WITH d AS (SELECT user_id, movie_id, rating, ts, count(*) AS m FROM ratings GROUP BY ALL),
pairs AS (SELECT user_id, movie_id FROM d WHERE movie_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
SELECT (SELECT count(*) FROM ratings) AS total_rows,
       (SELECT count(*) FROM ratings WHERE movie_id IS NULL) AS null_movie,
       (SELECT count(*) FROM ratings WHERE rating IS NULL) AS null_rating,
       (SELECT count(*) FROM ratings WHERE isnan(rating) OR isinf(rating)) AS nonfinite_rating,
       (SELECT count(*) FROM ratings WHERE NOT isnan(rating) AND NOT isinf(rating)
          AND NOT (rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2))) AS off_scale_rating,
       (SELECT count(*) FROM ratings WHERE ts IS NULL) AS null_ts,
       (SELECT count(*) FROM ratings WHERE ts = 0) AS zero_ts,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM d) AS repeated_rows,
       (SELECT count(*) FROM pairs) AS rerated_pairs
"""

DEDUPE_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings"

UPSERT_LATEST_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) AS k
  FROM ratings WHERE {VALID}) WHERE k = 1
"""

RATINGS_YEARLY_TABLE_SQL = """
SELECT user_id, movie_id, rating, ts, CAST(year(epoch_ms(ts * 1000)) AS INT) AS year FROM ratings
"""

MOVIE_RATING_TREND_SQL = f"""
SELECT movie_id, strftime(epoch_ms(ts * 1000), '%Y-%m') AS month, count(*) AS rating_count, avg(rating) AS mean_rating
FROM ratings WHERE {VALID} AND ts IS NOT NULL GROUP BY ALL
"""

ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS row_count,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating)) AS valid_count
FROM ratings WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
"""


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each finite rating value occurs."""
    return P.rating_histogram(_ratings(spark, tables_dir))


def ratings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating volume, raters, films and mean per UTC calendar year."""
    return P.ratings_by_year(_ratings(spark, tables_dir))


def movie_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each film's reception moves: ratings and mean per film and month."""
    return P.movie_rating_trend(_ratings(spark, tables_dir))


def user_activity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user activity: ratings, films, mean given and active period."""
    return P.user_activity_stats(_ratings(spark, tables_dir))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-film rating profile: count, raters, mean, spread, extremes and time span."""
    return P.movie_rating_stats(_ratings(spark, tables_dir))


def rating_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality summary: missing, non-finite, off-scale, zero-time and repeated rows."""
    return P.rating_quality_report(_ratings(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated films missing from the catalog, which silently shorten the top-rated report."""
    return P.orphan_ratings(_ratings(spark, tables_dir), read_table(spark, tables_dir, "movies"))


def dedupe_ratings(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Write the distinct rows as a new version of ``table``; readers switch to it only
    once every file is committed."""
    table = table or work_area(spark, "dedupe_ratings")
    write_version(P.dedupe_ratings(_ratings(spark, tables_dir)), table)
    return read_current(spark, table)


# A bucket of the current-ratings table starts with at most this many log rows, about 1 GB.
ROWS_PER_BUCKET = 50_000_000


def upsert_latest_ratings(spark: SparkSession, tables_dir: str, table: str | None = None,
                          buckets: int | None = None) -> DataFrame:
    """Merge the rating log into the current-ratings ``table`` (created when absent), which
    is hash-bucketed by user: only the buckets of users in the log are read and rewritten.
    A pair is replaced only by a later row; rerunning the merge changes nothing.  A new table
    gets ``buckets`` buckets, by default as many as the log's size asks for, and at least 8."""
    table = table or work_area(spark, "current_ratings")
    log = _ratings(spark, tables_dir).select(*P.RATING_COLUMNS)
    buckets = buckets or max(8, -(-log.count() // ROWS_PER_BUCKET))
    merge_into_buckets(spark, table, log, "user_id", buckets, P.merge_latest_ratings)
    return read_written(spark, table, log.schema)


def ratings_yearly_table(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Write the log partitioned by the UTC year of ``ts``; a rerun replaces only the
    year partitions it writes.  Reads of one year then touch one folder."""
    table = table or work_area(spark, "ratings_by_year_table")
    rows = _ratings(spark, tables_dir).withColumn("year", utc_year("ts"))
    write_partitions(rows, table, ["year"])
    return read_written(spark, table, rows.schema).select("user_id", "movie_id", "rating", "ts", F.col("year").cast("int"))


USER_RETENTION_SQL = f"""
WITH y AS (SELECT DISTINCT user_id, CAST(year(epoch_ms(ts * 1000)) AS INT) AS year FROM ratings
           WHERE {VALID} AND ts IS NOT NULL AND ts <> 0),
c AS (SELECT user_id, min(year) AS cohort_year FROM y GROUP BY user_id),
n AS (SELECT cohort_year, count(*) AS cohort_users FROM c GROUP BY cohort_year)
SELECT cohort_year, year, cohort_users, count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM y JOIN c USING (user_id) JOIN n USING (cohort_year) GROUP BY cohort_year, year, cohort_users
"""

BLOCKLIST_IMPACT_SQL = f"""
WITH r AS (SELECT movie_id, rating, user_id IN (SELECT user_id FROM blocklist) AS blocked FROM ratings WHERE {VALID})
SELECT movie_id, count(*) AS rating_count, count(*) FILTER (blocked) AS blocked_count, avg(rating) AS mean_rating,
       avg(rating) FILTER (NOT blocked) AS clean_mean_rating
FROM r GROUP BY movie_id HAVING count(*) FILTER (blocked) > 0
"""


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each starting year still rate films in later years."""
    return P.user_retention(_ratings(spark, tables_dir))


def blocklist_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far blocked users' ratings move each film's mean."""
    return P.blocklist_impact(_ratings(spark, tables_dir), read_table(spark, tables_dir, "blocklist"))
