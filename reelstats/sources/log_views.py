"""A folder of raw log files as SQL tables, and the line cleaners as SQL functions.

The views hold SQL text, so each statement lists the folder anew and sees files that have landed
since.  Only the columns and lines that a statement needs are parsed."""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelstats.functions.values import DECIMAL_TEXT, INT_TEXT
from reelstats.sources.tables import hadoop_fs
from reelstats.sources.text import CODEC_SUFFIX, URI_PREFIX, root_path

#: Functions for statements, by their signature.  Each may use those before it.
FUNCTIONS = {
    "is_int_text(text STRING) RETURNS BOOLEAN": f"coalesce(text RLIKE r'{INT_TEXT}' AND try_cast(text AS BIGINT) IS NOT NULL, false)",
    "is_decimal_text(text STRING) RETURNS BOOLEAN": f"coalesce(text RLIKE r'{DECIMAL_TEXT}', false)",
    "tab_separated(line STRING) RETURNS STRING": r"replace(line, '::', '\t')",
    "movie_line_fields(line STRING) RETURNS ARRAY<STRING>": r"split(regexp_replace(line, r'(::)+\z', ''), '::', -1)",
    "is_movie_line(line STRING) RETURNS BOOLEAN": "size(movie_line_fields(line)) >= 2 AND is_int_text(get(movie_line_fields(line), 0))",
    "movie_line_genres(line STRING) RETURNS STRING":
        "CASE WHEN size(movie_line_fields(line)) >= 3 THEN nullif(element_at(movie_line_fields(line), -1), '') END",
    "film_title(raw_title STRING) RETURNS STRING": r"get(split(raw_title, r'\([0-9]{4}\)', -1), 0)",
    "film_year(raw_title STRING) RETURNS INT": r"try_cast(regexp_extract(raw_title, r'\(([0-9]{4})\)', 1) AS INT)",
    "clean_movie_line(line STRING) RETURNS STRING": r"""CASE WHEN is_movie_line(line)
        THEN concat_ws('\t', try_cast(get(movie_line_fields(line), 0) AS BIGINT), coalesce(film_title(get(movie_line_fields(line), 1)), ''),
                       coalesce(CAST(film_year(get(movie_line_fields(line), 1)) AS STRING), ''), coalesce(movie_line_genres(line), ''))
        ELSE tab_separated(line) END""",
}

_READ = r"""
  SELECT substr(regexp_replace(url_decode(replace(regexp_replace(_metadata.file_path, r'{codec}', ''), '+', '%2B')), r'{uri}', ''), {skip})
           AS file_name,
         _metadata.file_block_start AS block, monotonically_increasing_id() AS place, regexp_replace(value, r'\r\z', '') AS line
  FROM text.`{folder}` WITH (lineSep = '\n', recursiveFileLookup = true)"""
#: A log's lines, numbered within their block of the file, plus the lines of the blocks before.
#: A statement that doesn't ask for ``line_no`` does neither.
LINES = f"""
(SELECT file_name, line, CAST(row_number() OVER (PARTITION BY file_name, block ORDER BY place) + coalesce((
   SELECT max(lines) FROM (
     SELECT file_name, block, sum(count(*)) OVER (PARTITION BY file_name ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lines
     FROM ({_READ}) GROUP BY file_name, block) AS before
   WHERE before.file_name = read.file_name AND before.block = read.block), 0) AS INT) AS line_no
 FROM ({_READ}) AS read)"""
_FIELDS = "split(line, '::', -1)"
VIEWS = {
    "ratings": f"""
SELECT file_name, line_no, try_cast(f[0] AS BIGINT) AS user_id, try_cast(f[1] AS BIGINT) AS movie_id,
       try_cast(f[2] AS DOUBLE) AS rating, try_cast(f[3] AS BIGINT) AS ts
FROM (SELECT *, {_FIELDS} AS f FROM {{lines}})
WHERE size(f) = 4 AND is_int_text(get(f, 0)) AND is_int_text(get(f, 1)) AND is_decimal_text(get(f, 2)) AND is_int_text(get(f, 3))""",
    "tags": f"""
SELECT file_name, line_no, try_cast(f[0] AS BIGINT) AS user_id, try_cast(f[1] AS BIGINT) AS movie_id,
       nullif(f[2], '') AS tag, try_cast(f[3] AS BIGINT) AS ts
FROM (SELECT *, {_FIELDS} AS f FROM {{lines}})
WHERE size(f) = 4 AND is_int_text(get(f, 0)) AND is_int_text(get(f, 1)) AND is_int_text(get(f, 3))""",
    "movies": """
SELECT file_name, line_no, try_cast(movie_line_fields(line)[0] AS BIGINT) AS movie_id,
       nullif(movie_line_fields(line)[1], '') AS raw_title, movie_line_genres(line) AS genres
FROM {lines} WHERE is_movie_line(line)""",
}


def create_cleaners(spark: SparkSession, temporary: bool = True) -> None:
    """Offer the functions of ``FUNCTIONS`` to SQL: among them ``tab_separated`` and
    ``clean_movie_line``, the two cleaners of log lines.  Catalyst puts their text in place of a
    call, so they cost what the same expression costs."""
    for signature, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE {'TEMPORARY ' * temporary}FUNCTION {signature} RETURN {body}")


def create_log_views(spark: SparkSession, root: str, temporary: bool = True) -> None:
    """Offer the files under ``root/ratings``, ``root/tags`` and ``root/movies`` to SQL as
    ``ratings_log``, ``tags_log`` and ``movies_log``, with the rows and columns of typed ingest.

    With ``temporary=False`` they are stored in the session's catalog, where other sessions find
    them.  A folder that is missing is created, so that files can land in it later."""
    create_cleaners(spark, temporary)
    root = root.rstrip("/")
    for kind, select in VIEWS.items():
        fs, folder = hadoop_fs(spark, f"{root}/{kind}")
        fs.mkdirs(folder)
        lines = LINES.format(codec=CODEC_SUFFIX, uri=URI_PREFIX, skip=len(root_path(spark, root)) + 2, folder=f"{root}/{kind}".replace("`", "``"))
        spark.sql(f"CREATE OR REPLACE {'TEMPORARY ' * temporary}VIEW {kind}_log AS {select.format(lines=lines)}")
