"""Streaming jobs run over the topic table as a replay: the table is the topic, read
from its earliest offset by a file-stream source, drained with an availableNow
trigger, and the job's output table is returned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.profiles import RATING_COLUMNS
from reelstats.operators.snapshots import snapshot_range
from reelstats.plans.logs import INGEST_MOVIES_SQL
from reelstats.plans.messages import (DECODED, STREAM_BATCH_MEAN_SQL, STREAM_BLOCKLIST_FILTER_SQL,
                                      STREAM_DEDUPE_MESSAGES_SQL, STREAM_INSPECT_MESSAGES_SQL, STREAM_RUNNING_MEAN_SQL,
                                      STREAM_SLIDING_HOT_MOVIES_SQL, STREAM_SUBSCRIBE_SQL)
from reelstats.plans.profiles import upsert_latest_ratings
from reelstats.schemas import MOVIES_DDL, RATINGS_DDL
from reelstats.session import read_table, work_area
from reelstats.sources.snapshots import compact_day, read_snapshots
from reelstats.sources.tables import read_written
from reelstats.sources.topic import encode_messages, publish
from reelstats.streaming import topic_jobs as TJ
from reelstats.streaming.catalog_jobs import refresh_catalog

HOT_MOVIES_STREAM_SQL = f"""
WITH {DECODED},
b AS (SELECT CAST(floor(epoch_ms(timestamp) / 3000) * 3000 AS BIGINT) AS snapshot_ms, movie_id, avg(rating) AS m
      FROM v GROUP BY ALL)
SELECT lpad(CAST(snapshot_ms AS VARCHAR), 15, '0') || '-01-' || CAST(movie_id AS VARCHAR) AS row_key,
       snapshot_ms, movie_id, m AS mean_rating, strftime(epoch_ms(snapshot_ms), '%Y-%m-%d %H:%M:%S') AS time
FROM b
"""

ARCHIVE_MESSAGES_SQL = f"""
WITH {DECODED}
SELECT partition, "offset", timestamp, CAST(timestamp AS DATE) AS message_date, value AS raw, decodable,
       user_id, movie_id, rating, ts FROM d
"""

HOT_MOVIE_HISTORY_SQL = f"""
SELECT * FROM ({HOT_MOVIES_STREAM_SQL}) WHERE movie_id = 17 AND snapshot_ms BETWEEN 1777878000000 AND 1777881601000
ORDER BY row_key
"""

MERGE_TOPIC_INTO_RATINGS_SQL = f"""
WITH {DECODED},
every AS (SELECT user_id, movie_id, rating, ts FROM ratings
          WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND NOT isinf(rating)
          UNION ALL SELECT user_id, movie_id, rating, ts FROM d
          WHERE decodable AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isinf(rating)),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) AS k FROM every)
SELECT user_id, movie_id, rating, ts FROM k WHERE k = 1
"""

STREAM_CATALOG_REFRESH_SQL = f"""
WITH e AS (SELECT m.*, l.file_mtime, l.line_id FROM ({INGEST_MOVIES_SQL}) m JOIN log_lines l USING (file_name, line_no)),
k AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY file_mtime DESC, file_name DESC, line_no DESC,
                                   line_id DESC) AS k FROM e)
SELECT movie_id, raw_title, genres FROM k WHERE k = 1
"""

# Sessions end where more than 1800 seconds lie between a user's rating and the one before it.
STREAM_USER_SESSIONS_SQL = f"""
WITH {DECODED},
u AS (SELECT DISTINCT ON (value) user_id, movie_id, rating, ts FROM v WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, ts::HUGEINT - lag(ts) OVER w > 1800 AS new FROM u WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM g)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rating_count, count(DISTINCT movie_id) AS distinct_movies,
       avg(rating) AS mean_rating
FROM s GROUP BY user_id, session
"""


__all__ = ["STREAM_RUNNING_MEAN_SQL", "STREAM_SUBSCRIBE_SQL", "HOT_MOVIES_STREAM_SQL", "ARCHIVE_MESSAGES_SQL",
           "STREAM_BATCH_MEAN_SQL", "STREAM_BLOCKLIST_FILTER_SQL", "STREAM_DEDUPE_MESSAGES_SQL",
           "STREAM_INSPECT_MESSAGES_SQL", "STREAM_SLIDING_HOT_MOVIES_SQL"]


def topic_source(tables_dir: str, name: str = "rating_messages") -> str:
    """A file-stream path for a topic table stored as ``<dir>/<name>.parquet``: a glob that
    matches exactly that file (the file source needs a folder or a glob)."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def hot_movies_stream(spark: SparkSession, tables_dir: str, table: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Stream the topic into the snapshot table (each batch's per-film means) and return the written rows."""
    area = work_area(spark, "hot_movies_stream")
    table = table or f"{area}/snapshots"
    TJ.hot_movies_stream(spark, topic_source(tables_dir), table, checkpoint or f"{area}/checkpoint")
    return read_snapshots(spark, table).select("row_key", "snapshot_ms", "movie_id", "mean_rating", "time")


def stream_subscribe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into typed rating rows, undecodable messages set aside, and return the rows."""
    area = work_area(spark, "subscribe")
    TJ.subscribe(spark, topic_source(tables_dir), f"{area}/ratings", f"{area}/checkpoint")
    return read_written(spark, f"{area}/ratings", TJ.SUBSCRIBED)


def archive_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every message, raw and decoded, into a date-partitioned table exactly once."""
    area = work_area(spark, "archive")
    TJ.archive(spark, topic_source(tables_dir), f"{area}/messages", f"{area}/checkpoint")
    rows = read_written(spark, f"{area}/messages", TJ.ARCHIVED)
    return rows.select("partition", "offset", "timestamp", "message_date", "raw", "decodable", "user_id", "movie_id", "rating", "ts")


def stream_running_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running rating totals per film kept in checkpointed streaming state."""
    area = work_area(spark, "running_mean")
    TJ.running_mean(spark, topic_source(tables_dir), f"{area}/totals", f"{area}/checkpoint",
                    state_partitions=spark.sparkContext.defaultParallelism)
    return TJ.read_running_mean(spark, f"{area}/totals")


def stream_event_time_window_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-film means in one-minute event-time windows closed by a ten-minute watermark."""
    area = work_area(spark, "event_time_windows")
    TJ.event_time_window_means(spark, topic_source(tables_dir), f"{area}/windows", f"{area}/checkpoint",
                               state_partitions=spark.sparkContext.defaultParallelism)
    return read_written(spark, f"{area}/windows", TJ.WINDOW_MEANS)


def stream_publish(spark: SparkSession, tables_dir: str, target: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Encode every rating row as a keyless JSON message and publish it to a topic-shaped
    table, then read the messages back.  (:func:`reelstats.sources.topic.publish` with
    ``fmt="kafka"`` sends the same messages to a broker.)"""
    target = target or work_area(spark, "published_topic")
    publish(encode_messages(read_table(spark, tables_dir, "ratings")), fmt, target)
    return spark.read.format(fmt).load(target).select("key", "value")


def stream_batch_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-film mean within each 3-second batch of the stream, nothing carried over."""
    area = work_area(spark, "batch_means")
    TJ.batch_mean_stream(spark, topic_source(tables_dir), f"{area}/means", f"{area}/checkpoint")
    return TJ.read_batch_means(spark, f"{area}/means").select(
        F.timestamp_millis("batch_start_ms").alias("batch_start"), "movie_id", "rating_sum", "rating_count",
        "mean_rating")


def stream_blocklist_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream with blocked users' messages removed by a stream-static anti-join."""
    area = work_area(spark, "blocklist_filter")
    TJ.blocklist_filtered_stream(spark, topic_source(tables_dir), read_table(spark, tables_dir, "blocklist"),
                                 f"{area}/kept", f"{area}/checkpoint")
    return read_written(spark, f"{area}/kept", TJ.SUBSCRIBED)


def stream_dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest delivery of every distinct message value, independent of batch boundaries."""
    area = work_area(spark, "first_deliveries")
    TJ.dedupe_stream(spark, topic_source(tables_dir), f"{area}/firsts", f"{area}/checkpoint")
    return TJ.read_first_deliveries(spark, f"{area}/firsts")


def stream_inspect_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset, partition, key and film id of every message, written by a streaming query."""
    area = work_area(spark, "inspect")
    TJ.inspect_stream(spark, topic_source(tables_dir), f"{area}/messages", f"{area}/checkpoint")
    return read_written(spark, f"{area}/messages", TJ.INSPECTED)


def stream_sliding_hot_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and mean per film over sliding 5-minute windows, from the stream's one-minute sums."""
    area = work_area(spark, "sliding_windows")
    TJ.sliding_window_stream(spark, topic_source(tables_dir), f"{area}/windows", f"{area}/checkpoint")
    return TJ.read_sliding_windows(spark, f"{area}/windows")


def stream_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users' sittings of live ratings, which end after 30 minutes without one."""
    area = work_area(spark, "user_sessions")
    TJ.session_stream(spark, topic_source(tables_dir), f"{area}/ratings", f"{area}/checkpoint")
    return TJ.read_sessions(spark, f"{area}/ratings")


def hot_movie_history(spark: SparkSession, tables_dir: str, movie_id: int = 17, start_ms: int = 1777878000000,
                      end_ms: int = 1777881600000, slack_ms: int = 1000, table: str | None = None) -> DataFrame:
    """Stream the topic into a snapshot table, compact the days that the range touches, and
    read one film's per-batch means in that range back from the table."""
    area = work_area(spark, "hot_movie_history")
    table = table or f"{area}/snapshots"
    TJ.hot_movies_stream(spark, topic_source(tables_dir), table, f"{area}/checkpoint")
    day, last = (dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date() for ms in (start_ms, end_ms + slack_ms))
    first = day
    while day <= last:
        compact_day(spark, read_snapshots(spark, table, day, day), table, day)
        day += dt.timedelta(days=1)
    return snapshot_range(read_snapshots(spark, table, first, last), start_ms, end_ms, movie_id, slack_ms)


def merge_topic_into_ratings(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The current-ratings table of the rating log, brought up to date with the rating topic."""
    area = work_area(spark, "live_ratings")
    table = table or f"{area}/ratings"
    upsert_latest_ratings(spark, tables_dir, table)
    TJ.merge_ratings(spark, topic_source(tables_dir), table, f"{area}/checkpoint")
    return read_written(spark, table, RATINGS_DDL).select(*RATING_COLUMNS)


def stream_catalog_refresh(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The film catalog after all catalog lines: the last entry of each film."""
    area = work_area(spark, "catalog_refresh")
    table = table or f"{area}/catalog"
    refresh_catalog(spark, topic_source(tables_dir, "log_lines"), table, f"{area}/checkpoint")
    return read_written(spark, table, MOVIES_DDL)
