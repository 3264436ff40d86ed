"""Jobs over the raw '::'-delimited log lines: typed ingest with quarantine, delimiter
normalisation, the cleaning catalog scan and per-kind line quality.

Ingest writes accepted and quarantined lines in one pass, as the two ``status``
partitions of one table, so the log is read once and both outputs commit together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import strip_bom, strip_trailing_cr, tsv_line
from reelstats.operators import catalog as C
from reelstats.schemas import RATINGS_DDL, TAGS_DDL
from reelstats.session import read_table, work_area
from reelstats.sources import delimited as D
from reelstats.sources.tables import read_written, write_partitions

ACCEPTED, QUARANTINED = "accepted", "quarantined"

# Shared SQL: cleaned, non-empty lines of one kind, split on '::'; then the field checks.
_LINES = r"""
c0 AS (SELECT line_id, file_name, line_no,
         CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS v0
       FROM log_lines WHERE starts_with(file_name, '{kind}/')),
c AS (SELECT line_id, file_name, line_no,
        CASE WHEN suffix(v0, chr(13)) THEN substr(v0, 1, length(v0) - 1) ELSE v0 END AS v FROM c0),
f AS (SELECT *, string_split(v, '::') AS p FROM c WHERE v <> '')
"""
SQL_INT_TEXT = "(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"
SQL_DECIMAL_TEXT = "regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?')"
_RATING_OK = ("len(p) = 4 AND " + SQL_INT_TEXT.format(x="p[1]") + " AND " + SQL_INT_TEXT.format(x="p[2]") + " AND "
              + SQL_DECIMAL_TEXT.format(x="p[3]") + " AND " + SQL_INT_TEXT.format(x="p[4]"))
_TAG_OK = ("len(p) = 4 AND " + SQL_INT_TEXT.format(x="p[1]") + " AND " + SQL_INT_TEXT.format(x="p[2]") + " AND "
           + SQL_INT_TEXT.format(x="p[4]"))

INGEST_RATINGS_SQL = f"""
WITH {_LINES.format(kind='ratings')}
SELECT file_name, line_no, TRY_CAST(p[1] AS BIGINT) AS user_id, TRY_CAST(p[2] AS BIGINT) AS movie_id,
       TRY_CAST(p[3] AS DOUBLE) AS rating, TRY_CAST(p[4] AS BIGINT) AS ts
FROM f WHERE {_RATING_OK}
"""

INGEST_TAGS_SQL = f"""
WITH {_LINES.format(kind='tags')}
SELECT file_name, line_no, TRY_CAST(p[1] AS BIGINT) AS user_id, TRY_CAST(p[2] AS BIGINT) AS movie_id,
       NULLIF(p[3], '') AS tag, TRY_CAST(p[4] AS BIGINT) AS ts
FROM f WHERE {_TAG_OK}
"""

INGEST_DELIMITED_SQL = f"""
WITH {_LINES.format(kind='ratings')}
SELECT file_name, line_no,
       CASE WHEN {_RATING_OK} THEN TRY_CAST(p[1] AS BIGINT) END AS user_id,
       CASE WHEN {_RATING_OK} THEN TRY_CAST(p[2] AS BIGINT) END AS movie_id,
       CASE WHEN {_RATING_OK} THEN TRY_CAST(p[3] AS DOUBLE) END AS rating,
       CASE WHEN {_RATING_OK} THEN TRY_CAST(p[4] AS BIGINT) END AS ts,
       CASE WHEN NOT ({_RATING_OK}) THEN v END AS corrupt_record
FROM f
"""

_MOVIE_FIELDS = r"""
m AS (SELECT *, string_split(regexp_replace(v, '(::)+$', ''), '::') AS q FROM f),
mv AS (SELECT *, len(q) >= 2 AND """ + SQL_INT_TEXT.format(x="q[1]") + """ AS ok FROM m)
"""

INGEST_MOVIES_SQL = f"""
WITH {_LINES.format(kind='movies')}, {_MOVIE_FIELDS}
SELECT file_name, line_no, TRY_CAST(q[1] AS BIGINT) AS movie_id, NULLIF(q[2], '') AS raw_title,
       CASE WHEN len(q) >= 3 THEN NULLIF(q[-1], '') END AS genres
FROM mv WHERE ok
"""

NORMALIZE_DELIMITERS_SQL = "SELECT line_id, replace(value, '::', chr(9)) AS value FROM log_lines"

SCAN_WITH_CLEANER_SQL = rf"""
WITH {_LINES.format(kind='movies')}, {_MOVIE_FIELDS}
SELECT line_id, CASE WHEN ok THEN concat_ws(chr(9), CAST(TRY_CAST(q[1] AS BIGINT) AS VARCHAR),
          coalesce(regexp_split_to_array(NULLIF(q[2], ''), '\([0-9]{{4}}\)')[1], ''),
          coalesce(regexp_extract(NULLIF(q[2], ''), '\(([0-9]{{4}})\)', 1), ''),
          coalesce(CASE WHEN len(q) >= 3 THEN NULLIF(q[-1], '') END, ''))
       ELSE replace(v, '::', chr(9)) END AS value
FROM mv
"""

LOG_LINE_QUALITY_REPORT_SQL = f"""
WITH r AS (WITH {_LINES.format(kind='ratings')} SELECT count(*) FILTER (WHERE NOT ({_RATING_OK})) AS bad FROM f),
t AS (WITH {_LINES.format(kind='tags')} SELECT count(*) FILTER (WHERE NOT ({_TAG_OK})) AS bad FROM f),
mo AS (WITH {_LINES.format(kind='movies')}, {_MOVIE_FIELDS} SELECT count(*) FILTER (WHERE NOT ok) AS bad FROM mv),
base AS (
  SELECT split_part(file_name, '/', 1) AS kind, count(DISTINCT file_name) AS files, count(*) AS lines,
         count(DISTINCT file_name) FILTER (WHERE line_no = 1 AND starts_with(value, chr(65279))) AS bom_files,
         count(*) FILTER (WHERE suffix(value, chr(13))) AS crlf_lines,
         count(*) FILTER (WHERE (CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2)
                                      ELSE value END) IN ('', chr(13))) AS blank_lines,
         count(*) FILTER (WHERE octet_length(encode(value)) > 1000) AS long_lines
  FROM log_lines GROUP BY 1)
SELECT kind, files, lines, bom_files, crlf_lines, blank_lines,
       CASE kind WHEN 'ratings' THEN (SELECT bad FROM r) WHEN 'tags' THEN (SELECT bad FROM t)
                 WHEN 'movies' THEN (SELECT bad FROM mo) ELSE 0 END AS invalid_lines, long_lines
FROM base
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def write_ingested(parsed: DataFrame, table: str) -> DataFrame:
    """Accepted and quarantined lines in one pass, as ``status`` partitions of ``table``, which is
    returned."""
    rows = parsed.withColumn("status", F.when(F.col("_valid"), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED))).drop("_valid")
    rows.write.mode("overwrite").partitionBy("status").parquet(table)
    return read_written(parsed.sparkSession, table, rows.schema)


def _ingest(parsed: DataFrame, table: str, columns: list[str], policy: str, what: str):
    if policy == "fail":
        bad = parsed.where(~F.col("_valid"))
        if count := bad.count():  # for inspection; rows accepted earlier stay
            write_partitions(bad.drop("_valid").withColumn("status", F.lit(QUARANTINED)), table, ["status"])
        D.raise_on_malformed(count, what)
    rows = write_ingested(parsed, table)
    if policy == "keep":
        return rows.select(*columns, "corrupt_record")
    return rows.where(F.col("status") == ACCEPTED).select(*columns)


def ingest_ratings(spark: SparkSession, tables_dir: str, table: str | None = None, policy: str = "drop") -> DataFrame:
    """Typed ratings from the 'ratings/' lines; malformed lines are quarantined with file,
    line number and raw text.  ``policy``: fail, drop (default) or keep."""
    parsed = D.parse_ratings(_lines(spark, tables_dir))
    return _ingest(parsed, table or work_area(spark, "ratings_ingest"),
                   ["file_name", "line_no", "user_id", "movie_id", "rating", "ts"], policy, "ratings")


def ingest_tags(spark: SparkSession, tables_dir: str, table: str | None = None, policy: str = "drop") -> DataFrame:
    """Typed tags from the 'tags/' lines, tag text kept byte for byte; malformed lines are quarantined."""
    parsed = D.parse_tags(_lines(spark, tables_dir))
    return _ingest(parsed, table or work_area(spark, "tags_ingest"),
                   ["file_name", "line_no", "user_id", "movie_id", "tag", "ts"], policy, "tags")


def ingest_movies(spark: SparkSession, tables_dir: str, table: str | None = None, policy: str = "drop") -> DataFrame:
    """The catalog from the 'movies/' lines (id, title, last field as genres); malformed lines are quarantined."""
    parsed = D.parse_movies(_lines(spark, tables_dir))
    return _ingest(parsed, table or work_area(spark, "movies_ingest"),
                   ["file_name", "line_no", "movie_id", "raw_title", "genres"], policy, "movies")


def ingest_delimited(spark: SparkSession, tables_dir: str, schema: str = RATINGS_DDL, prefix: str = "ratings/",
                     policy: str = "keep") -> DataFrame:
    """Generic typed ingest from a declared schema; under ``keep`` a bad line keeps its
    cleaned raw text in ``corrupt_record`` and every typed field is NULL."""
    parsed = D.parse_delimited(D.clean_lines(_lines(spark, tables_dir), prefix), schema)
    return D.apply_policy(parsed, policy)


def normalize_delimiters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every line with each '::' replaced by a tab (left to right, non-overlapping), written
    as one text output line per input line, one output folder per source file, each part
    file in line order.  Rows are rebalanced by file first, so a task writes to few
    folders and a very large file is split over several tasks."""
    lines = _lines(spark, tables_dir).select("line_id", "file_name", "line_no",
                                             F.replace(F.col("value"), F.lit("::"), F.lit("\t")).alias("value"))
    (lines.hint("rebalance", "file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "value")
     .write.mode("overwrite").partitionBy("file_name").text(out_dir or work_area(spark, "normalized_logs")))
    return lines.select("line_id", "value")


def movie_line_cleaner(value: Column) -> Column:
    """Rewrite a catalog line as tab-separated id, title, year, genres (NULL parts empty);
    a line that does not parse only has its '::' separators replaced by tabs."""
    valid, movie_id, raw_title, genres = D.movie_fields(value)
    return F.when(valid, tsv_line(movie_id, C.title_part(raw_title), C.year_part(raw_title), genres)).otherwise(
        F.replace(value, F.lit("::"), F.lit("\t")))


def scan_with_cleaner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog lines rewritten by the cleaning scan into tab-separated id, title, year and genres."""
    lines = D.clean_lines(_lines(spark, tables_dir), "movies/")
    return lines.select("line_id", movie_line_cleaner(F.col("value")).alias("value"))


def log_line_quality_report(spark: SparkSession, tables_dir: str, long_line_bytes: int = 1000) -> DataFrame:
    """Per source kind: files, lines, BOM files, CRLF lines, blank, invalid and long lines,
    in one aggregation over the lines (validity is a per-kind expression, not a union)."""
    lines = _lines(spark, tables_dir)
    kind = F.substring_index("file_name", "/", 1)
    first = F.col("line_no") == 1
    cleaned = strip_trailing_cr(strip_bom("value", first))
    ratings_ok, _ = D.delimited_check(cleaned, RATINGS_DDL)
    tags_ok, _ = D.delimited_check(cleaned, TAGS_DDL)
    movies_ok = D.movie_fields(cleaned)[0]
    ok = (F.when(kind == "ratings", ratings_ok).when(kind == "tags", tags_ok)
          .when(kind == "movies", movies_ok).otherwise(F.lit(True)))
    blank = cleaned == ""
    return (lines.select(kind.alias("kind"), "file_name",
                         (first & F.col("value").startswith("﻿")).alias("bom"),
                         F.col("value").endswith("\r").alias("crlf"), blank.alias("blank"),
                         (~blank & ~ok).alias("invalid"),
                         (F.octet_length("value") > long_line_bytes).alias("long"))
            .groupBy("kind")
            .agg(F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct(F.when(F.col("bom"), F.col("file_name"))).alias("bom_files"),
                 *[F.count(F.when(F.col(c), F.lit(1))).alias(f"{c}_lines")
                   for c in ("crlf", "blank", "invalid", "long")]))
