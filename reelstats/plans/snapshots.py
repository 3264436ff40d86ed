"""Jobs over the snapshot table that the streaming job writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import snapshots as S
from reelstats.session import read_table, work_area
from reelstats.plans.messages import DECODED
from reelstats.sources.snapshots import SCHEMA, compact_day
from reelstats.sources.tables import committed_versions, read_current, read_written, write_version

SNAPSHOT_ROWS_SQL = """
SELECT lpad(CAST(ts * 1000 AS VARCHAR), 15, '0') || '-01-' || CAST(movie_id AS VARCHAR) AS row_key,
       ts * 1000 AS snapshot_ms, movie_id, rating AS mean_rating,
       strftime(epoch_ms(ts * 1000), '%Y-%m-%d %H:%M:%S') AS time
FROM ratings WHERE ts IS NOT NULL AND movie_id IS NOT NULL
"""

SNAPSHOT_CURRENT_STATE_SQL = """
SELECT row_key, snapshot_ms, movie_id, mean_rating, time, run_id, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY run_id DESC, batch_id DESC) AS k FROM hot_snapshots)
WHERE k = 1
"""

SNAPSHOT_LATEST_PER_MOVIE_SQL = """
SELECT movie_id, snapshot_ms, mean_rating, run_id FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY snapshot_ms DESC, run_id DESC) AS k FROM hot_snapshots)
WHERE k = 1
"""

SNAPSHOT_MEAN_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT ON (row_key) movie_id, snapshot_ms, mean_rating FROM hot_snapshots)
SELECT movie_id, snapshot_ms, mean_rating,
       lag(snapshot_ms) OVER w AS prev_snapshot_ms, lag(mean_rating) OVER w AS prev_mean_rating,
       mean_rating - lag(mean_rating) OVER w AS change
FROM d WINDOW w AS (PARTITION BY movie_id ORDER BY snapshot_ms)
"""

SNAPSHOT_RANGE_SQL = """
SELECT DISTINCT ON (row_key) row_key, snapshot_ms, movie_id, mean_rating, time FROM hot_snapshots
WHERE snapshot_ms BETWEEN 1777878000000 AND 1777881600000 + 1000 AND movie_id = 17
ORDER BY row_key
"""

SNAPSHOT_RUN_AUDIT_SQL = """
WITH k AS (SELECT run_id, batch_id, row_key, count(*) AS copies, any_value(movie_id) AS movie_id,
                  min(snapshot_ms) AS ms,
                  bool_or(isnan(mean_rating) OR lower(CAST(mean_rating AS VARCHAR)) = 'nan') AS nan
           FROM hot_snapshots GROUP BY ALL),
b AS (SELECT run_id, batch_id, max(copies) > 1 AS retried FROM k GROUP BY ALL)
SELECT run_id, count(DISTINCT batch_id) AS batches, count(DISTINCT row_key) AS rows,
       CAST(sum(copies) AS BIGINT) AS written_rows,
       (SELECT count(*) FROM b WHERE b.run_id = k.run_id AND retried) AS retried_batches,
       count(DISTINCT movie_id) AS movies, min(ms) AS first_ms, max(ms) AS last_ms,
       count(DISTINCT CASE WHEN nan THEN row_key END) AS nan_means
FROM k GROUP BY run_id
"""

STREAM_UPSERT_SNAPSHOTS_SQL = """
WITH s AS (SELECT run_id, min(snapshot_ms) AS start_ms FROM hot_snapshots GROUP BY run_id),
l AS (SELECT run_id, movie_id, arg_max(snapshot_ms, snapshot_ms) AS snapshot_ms,
             arg_max(mean_rating, snapshot_ms) AS mean_rating FROM hot_snapshots GROUP BY ALL)
SELECT l.run_id, lpad(CAST(s.start_ms AS VARCHAR), 15, '0') || '-01-' || CAST(l.movie_id AS VARCHAR) AS row_key,
       l.movie_id, l.snapshot_ms, l.mean_rating
FROM l JOIN s USING (run_id)
"""

SNAPSHOT_COMPACTION_SQL = """
SELECT row_key, snapshot_ms, movie_id, mean_rating, time, snapshot_date, run_id, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY run_id DESC, batch_id DESC) AS k FROM hot_snapshots
  WHERE snapshot_date = DATE '2026-05-04')
WHERE k = 1
"""

SNAPSHOT_BACKFILL_SQL = f"""
WITH {DECODED},
p AS (SELECT min(snapshot_ms) // 3000 * 3000 AS lo, max(snapshot_ms) // 3000 * 3000 + 3000 AS hi
      FROM hot_snapshots WHERE run_id = 'run-legacy'),
kept AS (SELECT DISTINCT ON (row_key) row_key, snapshot_ms, movie_id, mean_rating, time, false AS repaired
         FROM hot_snapshots WHERE run_id <> 'run-legacy'),
b AS (SELECT CAST(floor(epoch_ms(timestamp) / 3000) * 3000 AS BIGINT) AS snapshot_ms, movie_id, avg(rating) AS m
      FROM v, p WHERE epoch_ms(timestamp) >= lo AND epoch_ms(timestamp) < hi GROUP BY ALL),
n AS (SELECT lpad(CAST(snapshot_ms AS VARCHAR), 15, '0') || '-01-' || CAST(movie_id AS VARCHAR) AS row_key,
             snapshot_ms, movie_id, m AS mean_rating, strftime(epoch_ms(snapshot_ms), '%Y-%m-%d %H:%M:%S') AS time,
             true AS repaired FROM b)
SELECT * FROM kept UNION ALL SELECT * FROM n WHERE row_key NOT IN (SELECT row_key FROM kept)
"""


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hot_snapshots")


def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings as (ts * 1000, film, rating) triples formatted as snapshot rows.  A time too large
    for 64 bits in milliseconds gives a row whose key and times are NULL."""
    ratings = read_table(spark, tables_dir, "ratings").where(F.col("ts").isNotNull() & F.col("movie_id").isNotNull())
    return S.snapshot_rows(ratings.select(F.try_multiply(F.col("ts"), F.lit(1000)).alias("snapshot_ms"), "movie_id",
                                          F.col("rating").alias("mean_rating")))


def snapshot_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot table resolved to one row per row key, retried writes collapsed."""
    return S.current_state(_snapshots(spark, tables_dir),
                           ["snapshot_ms", "movie_id", "mean_rating", "time", "run_id", "batch_id"])


def snapshot_latest_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent stored per-batch mean of every film."""
    return S.latest_per_movie(_snapshots(spark, tables_dir))


def snapshot_mean_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's change in stored mean from one snapshot to the next."""
    return S.mean_changes(_snapshots(spark, tables_dir))


def snapshot_range(spark: SparkSession, tables_dir: str, start_ms: int = 1777878000000,
                   end_ms: int = 1777881600000, movie_id: int | None = 17, slack_ms: int = 1000) -> DataFrame:
    """One film's snapshots between two batch times, with one second of slack after the end."""
    return S.snapshot_range(_snapshots(spark, tables_dir), start_ms, end_ms, movie_id, slack_ms)


def snapshot_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches, rows, retried batches, films and time span of every streaming run."""
    return S.run_audit(_snapshots(spark, tables_dir))


def stream_upsert_snapshots(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Replay the stored batches as run-keyed writes into a snapshot table and read its
    current state: one row per run and film (see also ``operators.snapshots.run_keyed_state``,
    the same result computed directly)."""
    from reelstats.plans.streams import topic_source
    from reelstats.streaming.snapshot_jobs import run_keyed_current, upsert_run_keyed

    area = work_area(spark, "run_keyed_snapshots")
    table = table or f"{area}/table"
    upsert_run_keyed(spark, topic_source(tables_dir, "hot_snapshots"), table, f"{area}/checkpoint")
    return run_keyed_current(spark, table)


def snapshot_compaction(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2026, 5, 4),
                        table: str | None = None) -> DataFrame:
    """Compact one day of the snapshot table into a few files and read that day back."""
    table = table or work_area(spark, "snapshot_table")
    version = compact_day(spark, _snapshots(spark, tables_dir), table, day)
    rows = read_written(spark, version, SCHEMA).withColumn("snapshot_date", F.lit(day))
    return rows.select(*S.SNAPSHOT_ALL)


def snapshot_backfill(spark: SparkSession, tables_dir: str, run_id: str = "run-legacy",
                      table: str | None = None) -> DataFrame:
    """Repair the snapshot table after a faulty run: its rows are replaced by means recomputed
    from the topic.  The repaired table is a new version of ``table``, so readers see the old
    rows or the repaired ones, and a later repair starts from it."""
    table = table or work_area(spark, "repaired_snapshots")
    stored = read_current(spark, table) if committed_versions(spark, table) else _snapshots(spark, tables_dir)
    write_version(S.replace_run(stored, read_table(spark, tables_dir, "rating_messages"), run_id), table)
    return read_current(spark, table).select(*S.SNAPSHOT_COLUMNS, "repaired")
