"""Catalog, genre, decade and tag jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import breakdowns as B
from reelstats.operators import catalog as C
from reelstats.operators import tags as TG
from reelstats.session import read_table, work_area
from reelstats.sources.tsv import read_tsv_lines, write_tsv

VALID = "movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating)"
GENRE_LIST = ("'Action','Adventure','Animation','Children''s','Comedy','Crime','Documentary','Drama',"
              "'Fantasy','Film-Noir','Horror','Musical','Mystery','Romance','Sci-Fi','Thriller','War','Western'")

CLEAN_MOVIES_SQL = r"""
SELECT movie_id, regexp_split_to_array(raw_title, '\([0-9]{4}\)')[1] AS title,
       CAST(NULLIF(regexp_extract(raw_title, '\(([0-9]{4})\)', 1), '') AS INT) AS year,
       NULLIF(genres, '') AS genres
FROM movies
"""

DUPLICATE_CATALOG_IDS_SQL = """
SELECT movie_id, count(*) AS row_count, count(DISTINCT raw_title) AS distinct_titles,
       count(DISTINCT genres) AS distinct_genres
FROM movies GROUP BY movie_id HAVING count(*) > 1
"""

_TOKENS = """
tokens AS (SELECT DISTINCT rid, movie_id, token FROM (
  SELECT row_number() OVER () AS rid, movie_id, unnest(string_split(genres, '|')) AS token
  FROM movies WHERE genres IS NOT NULL) WHERE token <> '')
"""

GENRE_VOCABULARY_CHECK_SQL = f"""
WITH {_TOKENS}
SELECT token, count(*) AS row_count, token IN ({GENRE_LIST}) AS in_vocabulary FROM tokens GROUP BY token
"""

_FILM_GENRES = f"""
{_TOKENS}, fg AS (SELECT DISTINCT movie_id, token AS genre FROM tokens WHERE token IN ({GENRE_LIST})),
totals AS (SELECT movie_id, sum(rating) AS s, count(*) AS c FROM ratings WHERE {VALID} GROUP BY movie_id)
"""

GENRE_BREAKDOWN_SQL = f"""
WITH {_FILM_GENRES}
SELECT genre, count(DISTINCT fg.movie_id) AS movie_count, CAST(coalesce(sum(c), 0) AS BIGINT) AS rating_count,
       CASE WHEN coalesce(sum(c), 0) > 0 THEN sum(s) / sum(c) END AS mean_rating
FROM fg LEFT JOIN totals USING (movie_id) GROUP BY genre
"""

GENRE_TOP_N_SQL = f"""
WITH {_FILM_GENRES},
scores AS (SELECT movie_id, avg(rating) AS mean_rating, count(*) AS rating_count FROM ratings
           WHERE {VALID} GROUP BY movie_id),
ranked AS (SELECT genre,
                  CAST(row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, movie_id) AS INT) AS rank,
                  movie_id, mean_rating, rating_count FROM fg JOIN scores USING (movie_id))
SELECT * FROM ranked WHERE rank <= 5
"""

DECADE_MEAN_RATING_SQL = rf"""
WITH fd AS (SELECT DISTINCT movie_id, y - y % 10 AS decade FROM (
   SELECT movie_id, CAST(NULLIF(regexp_extract(raw_title, '\(([0-9]{{4}})\)', 1), '') AS INT) AS y FROM movies)
   WHERE y IS NOT NULL),
totals AS (SELECT movie_id, sum(rating) AS s, count(*) AS c FROM ratings WHERE {VALID} GROUP BY movie_id)
SELECT decade, count(DISTINCT fd.movie_id) AS movie_count, CAST(coalesce(sum(c), 0) AS BIGINT) AS rating_count,
       CASE WHEN coalesce(sum(c), 0) > 0 THEN sum(s) / sum(c) END AS mean_rating
FROM fd LEFT JOIN totals USING (movie_id) GROUP BY decade
"""

TAGGED_MOVIE_REPORT_SQL = rf"""
WITH s AS (SELECT movie_id, avg(rating) AS mean_rating, count(*) AS rating_count FROM ratings
           WHERE {VALID} GROUP BY movie_id),
t AS (SELECT movie_id, count(*) AS tag_count FROM tags
      WHERE tag IS NOT NULL AND regexp_replace(tag, '^\s+|\s+$', '', 'g') <> '' GROUP BY movie_id)
SELECT movie_id, m.raw_title, s.mean_rating, s.rating_count, t.tag_count
FROM s JOIN t USING (movie_id) JOIN movies m USING (movie_id)
"""

_NORMALIZED_TAGS = r"""
nt AS (SELECT user_id, movie_id,
   NULLIF(regexp_replace(regexp_replace(lower(nfc_normalize(tag)), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
          '[ \t\r\n]+', ' ', 'g'), '') AS tag
   FROM tags WHERE tag IS NOT NULL)
"""

TAG_COUNTS_SQL = f"""
WITH {_NORMALIZED_TAGS}
SELECT tag, count(*) AS tag_count, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT movie_id) AS distinct_movies FROM nt WHERE tag IS NOT NULL GROUP BY tag
"""

TOP_TAGS_PER_MOVIE_SQL = f"""
WITH {_NORMALIZED_TAGS},
c AS (SELECT movie_id, tag, count(*) AS tag_count FROM nt WHERE tag IS NOT NULL GROUP BY ALL),
r AS (SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY tag_count DESC, tag COLLATE C) AS INT)
        AS rank, tag, tag_count FROM c)
SELECT * FROM r WHERE rank <= 3
"""

USER_GENRE_AFFINITY_SQL = f"""
WITH {_FILM_GENRES},
cells AS (SELECT user_id, movie_id, sum(rating) AS s, count(*) AS n FROM ratings WHERE {VALID} GROUP BY ALL),
overall AS (SELECT user_id, sum(s) / sum(n) AS um FROM cells GROUP BY user_id),
g AS (SELECT user_id, genre, sum(n) AS rating_count, sum(s) / sum(n) AS mean_rating
      FROM cells JOIN fg USING (movie_id) GROUP BY ALL)
SELECT user_id, genre, CAST(rating_count AS BIGINT) AS rating_count, mean_rating, mean_rating - um AS affinity
FROM g JOIN overall USING (user_id)
"""

SINK_TSV_SQL = """
SELECT concat_ws(chr(9), CAST(movie_id AS VARCHAR), coalesce(raw_title, ''), coalesce(genres, '')) AS line FROM movies
"""


def _movies(spark, tables_dir):
    return read_table(spark, tables_dir, "movies")


def clean_movies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split titles into title and year and expose the catalog as tab-separated text rows
    (movie_id, title, year, genres; NULL as empty) at ``out_dir``."""
    cleaned = C.clean_movies(_movies(spark, tables_dir))
    write_tsv(cleaned, out_dir or work_area(spark, "clean_movies"))
    return cleaned


def duplicate_catalog_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog ids listed more than once and how their entries differ."""
    return C.duplicate_catalog_ids(_movies(spark, tables_dir))


def genre_vocabulary_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every genre token used in the catalog and whether it is a vocabulary genre."""
    return C.genre_vocabulary_check(_movies(spark, tables_dir))


def genre_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating and volume per vocabulary genre."""
    return B.genre_breakdown(read_table(spark, tables_dir, "ratings"), _movies(spark, tables_dir))


def genre_top_n(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n highest-rated films in each genre."""
    return B.genre_top_n(read_table(spark, tables_dir, "ratings"), _movies(spark, tables_dir), n)


def decade_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating of films per release decade parsed from their titles."""
    return B.decade_mean_rating(read_table(spark, tables_dir, "ratings"), _movies(spark, tables_dir))


def tagged_movie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, mean rating, rating count and tag count of films both rated and tagged."""
    return B.tagged_movie_report(read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "tags"),
                                 _movies(spark, tables_dir))


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each tag is used, with case, spacing and Unicode-form variants merged."""
    return TG.tag_counts(read_table(spark, tables_dir, "tags"))


def top_tags_per_movie(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The n most used tags of each film."""
    return TG.top_tags_per_movie(read_table(spark, tables_dir, "tags"), n)


def sink_tsv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalog as headerless TSV (movie_id, raw_title, genres) and read it back
    as lines.  Writing again to the same folder leaves only the newer output."""
    out = out_dir or work_area(spark, "catalog_tsv")
    write_tsv(_movies(spark, tables_dir), out, ["movie_id", "raw_title", "genres"])
    return read_tsv_lines(spark, out)


def user_genre_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each user likes each genre relative to their own average rating."""
    return B.user_genre_affinity(read_table(spark, tables_dir, "ratings"), _movies(spark, tables_dir))
