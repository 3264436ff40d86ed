"""Top-rated reports and per-film score jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import tsv_line
from reelstats.operators import ratings as R
from reelstats.operators.profiles import top_rated_min_votes as _top_min_votes
from reelstats.session import read_table, stored, work_area
from reelstats.sources.tsv import write_tsv

VALID = "movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating)"

MEAN_RATING_SQL = f"""
SELECT movie_id, avg(rating) AS mean_rating FROM ratings WHERE {VALID} GROUP BY movie_id
"""

TOP_RATED_MOVIES_SQL = f"""
WITH best AS (
  SELECT movie_id, avg(rating) AS mean_rating FROM ratings WHERE {VALID}
  GROUP BY movie_id ORDER BY mean_rating DESC, movie_id LIMIT 10)
SELECT b.movie_id, b.mean_rating, m.raw_title, m.genres
FROM best b JOIN movies m USING (movie_id)
ORDER BY b.mean_rating DESC, b.movie_id
"""

RANKED_REPORT_SQL = f"""
WITH best AS (
  SELECT movie_id, avg(rating) AS mean_rating FROM ratings WHERE {VALID}
  GROUP BY movie_id ORDER BY mean_rating DESC, movie_id LIMIT 10),
report AS (SELECT b.movie_id, b.mean_rating, m.raw_title, m.genres FROM best b JOIN movies m USING (movie_id)),
ranks AS (SELECT movie_id, CAST(rank() OVER (ORDER BY mean_rating DESC) AS INT) AS rank
          FROM (SELECT DISTINCT movie_id, mean_rating FROM report))
SELECT r.rank, p.movie_id, p.mean_rating, p.raw_title, p.genres FROM report p JOIN ranks r USING (movie_id)
ORDER BY r.rank, p.movie_id
"""

TOP_N_SQL = f"""
SELECT movie_id, avg(rating) AS mean_rating FROM ratings WHERE {VALID}
GROUP BY movie_id ORDER BY mean_rating DESC, movie_id LIMIT 100
"""

TOP_N_DISTINCT_SCORES_SQL = f"""
WITH s AS (SELECT movie_id, avg(rating) AS mean_rating FROM ratings WHERE {VALID} GROUP BY movie_id)
SELECT arg_max(movie_id, CAST(movie_id AS VARCHAR)) AS movie_id, mean_rating
FROM s GROUP BY mean_rating ORDER BY mean_rating DESC LIMIT 100
"""

JOIN_CATALOG_SQL = f"""
WITH s AS (SELECT movie_id, avg(rating) AS mean_rating FROM ratings WHERE {VALID} GROUP BY movie_id)
SELECT s.movie_id, s.mean_rating, m.raw_title, m.genres FROM s JOIN movies m USING (movie_id)
"""

MERGE_SUM_COUNT_SQL = f"""
WITH p AS (SELECT movie_id, sum(rating) AS s, count(*) AS c FROM ratings WHERE {VALID}
           GROUP BY movie_id, user_id % 7)
SELECT movie_id, sum(s) AS rating_sum, CAST(sum(c) AS BIGINT) AS rating_count,
       CASE WHEN sum(c) = 0 THEN 0.0 ELSE sum(s) / sum(c) END AS mean_rating
FROM p GROUP BY movie_id
"""

PROJECT_RATING_PAIRS_SQL = f"""
SELECT movie_id, rating AS rating_sum, CAST(1 AS BIGINT) AS rating_count FROM ratings WHERE {VALID}
"""

TOP_RATED_MIN_VOTES_SQL = f"""
SELECT movie_id, count(*) AS rating_count, avg(rating) AS mean_rating FROM ratings WHERE {VALID}
GROUP BY movie_id HAVING count(*) >= 50 ORDER BY mean_rating DESC, movie_id LIMIT 10
"""


WEIGHTED_TOP_RATED_SQL = f"""
WITH f AS (SELECT movie_id, count(*) AS v, sum(rating) AS s FROM ratings WHERE {VALID} GROUP BY movie_id),
c AS (SELECT sum(s) / sum(v) AS c FROM f)
SELECT movie_id, v AS rating_count, s / v AS mean_rating, (s + 50 * c) / (v + 50) AS weighted_score
FROM f, c ORDER BY weighted_score DESC, movie_id LIMIT 10
"""


def top_rated_movies(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n: int = 10) -> DataFrame:
    """The n films with the highest mean rating joined to their catalog rows, written as
    headerless TSV (mean_rating, raw_title, genres) to ``out_dir``, replacing earlier output.

    Plan: scan (movie_id, rating) → partial/final HashAggregate → TakeOrderedAndProject(n)
    → broadcast of those n rows into the catalog scan.  The n-row top list is stored
    once so the written report and the returned one share one aggregation;
    nothing else is materialised."""
    ratings = read_table(spark, tables_dir, "ratings").select("movie_id", "rating")
    movies = read_table(spark, tables_dir, "movies")
    best = stored(R.top_n(R.mean_rating(ratings), n))
    report = (R.join_catalog(best, movies, max_score_rows=n)
              .select("movie_id", "mean_rating", "raw_title", "genres")
              .orderBy(F.desc("mean_rating"), F.asc("movie_id")))
    write_tsv(report, out_dir or work_area(spark, "top_rated_movies"),
              ["mean_rating", "raw_title", "genres"], single_file=True)
    return report


def ranked_report(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The top-rated report with a competition rank (tied means share a rank)."""
    return R.ranked_top_rated_report(read_table(spark, tables_dir, "ratings").select("movie_id", "rating"),
                                     read_table(spark, tables_dir, "movies"), n)


def mean_rating(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unrounded mean per film as its own job, stored as ``movie_id<TAB>mean`` text."""
    means = R.mean_rating(read_table(spark, tables_dir, "ratings").select("movie_id", "rating"))
    out = out_dir or work_area(spark, "mean_rating")
    means.select(tsv_line("movie_id", "mean_rating").alias("value")).write.mode("overwrite").text(out)
    fields = F.split("value", "\t", -1)
    return spark.read.text(out).select(F.get(fields, 0).cast("bigint").alias("movie_id"),
                                       F.get(fields, 1).cast("double").alias("mean_rating"))


def top_n(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n films with the highest mean rating, ties to the smaller id."""
    return R.top_n(R.mean_rating(read_table(spark, tables_dir, "ratings")), n)


def top_n_distinct_scores(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n highest distinct mean scores, one film per score (greatest id as text)."""
    return R.top_n_distinct_scores(R.mean_rating(read_table(spark, tables_dir, "ratings")), n)


def join_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-film means joined to every catalog row of the film."""
    scores = R.mean_rating(read_table(spark, tables_dir, "ratings"))
    return R.join_catalog(scores, read_table(spark, tables_dir, "movies")).select(
        "movie_id", "mean_rating", "raw_title", "genres")


def merge_sum_count(spark: SparkSession, tables_dir: str, splits: int = 7) -> DataFrame:
    """Partial (sum, count) pairs per film and user-id bucket, merged per film."""
    ratings = read_table(spark, tables_dir, "ratings")
    partials = R.partial_sum_count(ratings, F.pmod(F.col("user_id"), F.lit(splits)))
    return R.merge_sum_count(partials)


def project_rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid rating as a (film, rating sum, count of one) triple."""
    return R.project_rating_pairs(read_table(spark, tables_dir, "ratings"))


def top_rated_min_votes(spark: SparkSession, tables_dir: str, n: int = 10, min_votes: int = 50) -> DataFrame:
    """The n best films by mean among films with at least ``min_votes`` valid ratings."""
    return _top_min_votes(read_table(spark, tables_dir, "ratings"), n, min_votes)


def weighted_top_rated(spark: SparkSession, tables_dir: str, n: int = 10, prior_votes: int = 50) -> DataFrame:
    """Top films by vote-damped mean, so a film with two perfect ratings does not outrank
    a film rated well by thousands."""
    return R.weighted_top_rated(read_table(spark, tables_dir, "ratings"), n, prior_votes)
