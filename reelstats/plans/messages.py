"""Reports over the rating topic, read as a table (the replayed topic)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import messages as M
from reelstats.session import read_table

# Decoding in SQL: a UTF-8 JSON object; ids and ts integers, rating a number; else undecodable.
DECODED = """
raw AS (SELECT *, TRY(decode(value)) AS txt FROM rating_messages),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt::JSON END AS js FROM raw),
dec AS (SELECT *, coalesce(js IS NOT NULL AND json_type(js) = 'OBJECT'
    AND NOT regexp_matches(txt, ':[ \t\n\r]*[-+]?(NaN|Infinity)')
    AND coalesce(json_type(js, '$.user_id') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
    AND coalesce(json_type(js, '$.movie_id') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
    AND coalesce(json_type(js, '$.ts') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
    AND coalesce(json_type(js, '$.rating') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL'), true), false)
    AS decodable FROM j),
d AS (SELECT *, CASE WHEN decodable THEN TRY_CAST(json_extract(js, '$.user_id') AS BIGINT) END AS user_id,
        CASE WHEN decodable THEN TRY_CAST(json_extract(js, '$.movie_id') AS BIGINT) END AS movie_id,
        CASE WHEN decodable THEN TRY_CAST(json_extract(js, '$.rating') AS DOUBLE) END AS rating,
        CASE WHEN decodable THEN TRY_CAST(json_extract(js, '$.ts') AS BIGINT) END AS ts FROM dec),
v AS (SELECT * FROM d WHERE decodable AND movie_id IS NOT NULL AND rating IS NOT NULL
        AND NOT isnan(rating) AND NOT isinf(rating))
"""

MESSAGE_PARTITION_SUMMARY_SQL = f"""
WITH {DECODED}
SELECT topic, partition, count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT decodable) AS undecodable,
       count(*) FILTER (WHERE key IS NOT NULL) AS keyed
FROM d GROUP BY topic, partition
"""

MESSAGE_LATENESS_REPORT_SQL = f"""
WITH {DECODED}, l AS (SELECT date_trunc('hour', timestamp) AS hour_start,
                             CAST(floor(epoch(timestamp)) AS BIGINT) - ts AS lag_s
                      FROM d WHERE decodable AND ts IS NOT NULL)
SELECT hour_start, CASE WHEN lag_s < 0 THEN 'ahead' WHEN lag_s < 10 THEN '0-10s' WHEN lag_s < 60 THEN '10-60s'
                        WHEN lag_s < 600 THEN '1-10min' WHEN lag_s < 3600 THEN '10min-1h'
                        WHEN lag_s < 86400 THEN '1h-1d' ELSE '1d+' END AS lag_bucket,
       count(*) AS messages, max(lag_s) AS max_lag_s
FROM l GROUP BY ALL
"""

STREAM_INSPECT_MESSAGES_SQL = f"""
WITH {DECODED}
SELECT "offset", partition, TRY(decode(key)) AS key, movie_id FROM d
"""

STREAM_SUBSCRIBE_SQL = f"""
WITH {DECODED}
SELECT partition, "offset", user_id, movie_id, rating, ts FROM d WHERE decodable
"""

STREAM_BATCH_MEAN_SQL = f"""
WITH {DECODED}
SELECT to_timestamp(floor(epoch_ms(timestamp) / 3000) * 3) AS batch_start, movie_id,
       sum(rating) AS rating_sum, count(*) AS rating_count, sum(rating) / count(*) AS mean_rating
FROM v GROUP BY ALL
"""

STREAM_SLIDING_HOT_MOVIES_SQL = f"""
WITH {DECODED},
w AS (SELECT to_timestamp((floor(epoch(timestamp) / 60) - k) * 60) AS window_start, movie_id, rating
      FROM v, range(0, 5) AS r(k))
SELECT window_start, movie_id, count(*) AS message_count, avg(rating) AS mean_rating FROM w GROUP BY ALL
"""

STREAM_BLOCKLIST_FILTER_SQL = f"""
WITH {DECODED}
SELECT partition, "offset", user_id, movie_id, rating, ts FROM d
WHERE decodable AND (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM blocklist WHERE user_id IS NOT NULL))
"""

BLOCKLIST_WINDOWED_TOP_N_SQL = f"""
WITH {DECODED},
c AS (SELECT to_timestamp(floor(epoch(timestamp) / 600) * 600) AS window_start, movie_id,
             count(*) AS message_count, avg(rating) AS mean_rating
      FROM v WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM blocklist WHERE user_id IS NOT NULL)
      GROUP BY ALL),
r AS (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start
             ORDER BY message_count DESC, movie_id) AS INT) AS rank, movie_id, message_count, mean_rating FROM c)
SELECT * FROM r WHERE rank <= 3
"""

STREAM_DEDUPE_MESSAGES_SQL = """
SELECT partition, "offset", timestamp, value FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS k
  FROM rating_messages WHERE value IS NOT NULL) WHERE k = 1
"""

STREAM_RUNNING_MEAN_SQL = f"""
WITH {DECODED}
SELECT movie_id, sum(rating) AS rating_sum, count(*) AS rating_count, sum(rating) / count(*) AS mean_rating
FROM v GROUP BY movie_id
"""


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_messages")


def message_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: volume, offset and time range, missing and undecodable values."""
    return M.partition_summary(_messages(spark, tables_dir))


def message_lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival hour: valid messages by how far they lag their event time."""
    return M.lateness_report(_messages(spark, tables_dir))


def inspect_messages_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset, partition, key and film id of every message of the topic table."""
    return M.inspect_messages(_messages(spark, tables_dir))


def batch_means_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch means over the replayed topic, batches being 3-second arrival intervals."""
    means = M.batch_means(_messages(spark, tables_dir))
    return means.select(F.timestamp_millis("batch_start_ms").alias("batch_start"), "movie_id", "rating_sum",
                        "rating_count", "mean_rating")


def sliding_windows_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and mean per film over 5-minute windows sliding every minute, over the topic table."""
    return M.sliding_window_means(M.slide_sums(_messages(spark, tables_dir)))


def blocklist_filter_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages of users not on the blocklist, over the topic table."""
    return M.blocklist_filtered(_messages(spark, tables_dir), read_table(spark, tables_dir, "blocklist"))


def blocklist_windowed_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most-rated films per 10-minute window after removing blocked users."""
    return M.windowed_top_n(_messages(spark, tables_dir), read_table(spark, tables_dir, "blocklist"))


def first_deliveries_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first delivery of every distinct message value, over the topic table."""
    return M.first_deliveries(_messages(spark, tables_dir))
