"""Jobs that put together what is known about each film."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import films as FO
from reelstats.operators.profiles import RATING_COLUMNS
from reelstats.operators.tags import movie_tag_counts
from reelstats.plans.catalog import VALID
from reelstats.plans.logs import INGEST_RATINGS_SQL, INGEST_TAGS_SQL, write_ingested
from reelstats.plans.messages import DECODED
from reelstats.plans.streams import STREAM_CATALOG_REFRESH_SQL
from reelstats.session import read_table, work_area
from reelstats.sources import delimited as D
from reelstats.sources.tables import read_current, write_partitions, write_version
from reelstats.sources.topic import decode_messages, valid_rating_messages
from reelstats.streaming.catalog_jobs import POSITION, last_entries

_YEAR = r"CAST(NULLIF(regexp_extract(raw_title, '\(([0-9]{4})\)', 1), '') AS INT)"
_TITLE = r"regexp_split_to_array(raw_title, '\([0-9]{4}\)')[1]"
_NORMAL = r"trim(regexp_replace(lower(nfc_normalize({x})), '[ \t\r\n]+', ' ', 'g'))"

MERGE_DUPLICATE_FILMS_SQL = f"""
WITH RECURSIVE t AS (SELECT movie_id, {_YEAR} AS year, {_NORMAL.format(x=_TITLE)} AS title FROM movies),
e AS (SELECT DISTINCT a.movie_id AS a, b.movie_id AS b FROM t a JOIN t b USING (year, title) WHERE title <> ''),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
f AS (SELECT m.movie_id, coalesce(min(r.b), m.movie_id) AS film_id FROM (SELECT DISTINCT movie_id FROM movies) m
      LEFT JOIN r ON r.a = m.movie_id GROUP BY m.movie_id),
s AS (SELECT film_id, count(*) AS n, avg(rating) AS mean FROM ratings JOIN f USING (movie_id) WHERE {VALID} GROUP BY film_id)
SELECT movie_id, film_id, coalesce(n, 0) AS rating_count, mean AS mean_rating FROM f LEFT JOIN s USING (film_id)
"""

FILM_DIRECTORY_SQL = f"""
WITH {DECODED},
every AS (SELECT user_id, movie_id, rating, ts FROM ({INGEST_RATINGS_SQL}) WHERE NOT isinf(rating)
          UNION ALL SELECT user_id, movie_id, rating, ts FROM v WHERE user_id IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) AS k
      FROM every WHERE user_id NOT IN (SELECT user_id FROM blocklist)),
s AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS mean_rating FROM k WHERE k = 1 GROUP BY movie_id),
n AS (SELECT movie_id, {_NORMAL.format(x="tag")} AS top_tag FROM ({INGEST_TAGS_SQL})),
g AS (SELECT movie_id, top_tag, count(*) AS n FROM n WHERE top_tag <> '' GROUP BY movie_id, top_tag),
b AS (SELECT movie_id, top_tag FROM g QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY n DESC, encode(top_tag)) = 1)
SELECT movie_id, {_TITLE} AS title, {_YEAR} AS year, genres, coalesce(rating_count, 0) AS rating_count, mean_rating, top_tag
FROM ({STREAM_CATALOG_REFRESH_SQL}) LEFT JOIN s USING (movie_id) LEFT JOIN b USING (movie_id)
"""


def merge_duplicate_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The film that each catalog id belongs to, with the ratings of all ids of that film."""
    return FO.merge_duplicate_films(read_table(spark, tables_dir, "movies"), read_table(spark, tables_dir, "ratings"))


def film_directory(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The film table of the site, from the raw log lines, the topic and the blocklist, stored as a
    new version of ``table``; readers see the old table or the whole new one.

    Malformed lines and undecodable messages are set aside under ``<table>_inputs``.  A rating that
    is loaded or delivered twice counts once."""
    table = (table or work_area(spark, "film_directory")).rstrip("/")
    lines = read_table(spark, tables_dir, "log_lines")
    parsed = {"ratings": D.parse_ratings(lines), "tags": D.parse_tags(lines),
              "movies": D.parse_movies(lines, keep_columns=tuple(POSITION))}
    accepted = {kind: write_ingested(rows, f"{table}_inputs/{kind}").where("status = 'accepted'") for kind, rows in parsed.items()}
    messages = decode_messages(read_table(spark, tables_dir, "rating_messages"), keep=("partition", "offset", "value"))
    write_partitions(messages.where("NOT decodable").select("partition", "offset", "value", F.lit("topic").alias("origin")),
                     f"{table}_inputs/messages", ["origin"])
    live = valid_rating_messages(messages).where("user_id IS NOT NULL")
    ratings = accepted["ratings"].select(*RATING_COLUMNS).unionByName(live.select(*RATING_COLUMNS))
    films = FO.film_directory(last_entries(accepted["movies"]), ratings, movie_tag_counts(accepted["tags"].select("movie_id", "tag", "ts")),
                              read_table(spark, tables_dir, "blocklist"))
    write_version(films, table)
    return read_current(spark, table)
