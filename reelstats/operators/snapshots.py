"""The per-batch snapshot table: building rows, resolving retried writes, range reads,
trends and audits.

Rows that share a row key are retried writes of one batch.  They are collapsed with
an aggregation keyed by row key (partial aggregation first), never by collecting a
key's rows in one place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import snapshot_row_key, utc_datetime_text
from reelstats.operators.messages import BATCH_MS, batch_means
from reelstats.schemas import SNAPSHOT_COLUMNS

SNAPSHOT_ALL = SNAPSHOT_COLUMNS + ["snapshot_date", "run_id", "batch_id"]


def snapshot_rows(triples: DataFrame, ms: str = "snapshot_ms", movie: str = "movie_id",
                  mean: str = "mean_rating", keep: Sequence[str] = ()) -> DataFrame:
    """(batch time ms, film, mean) triples as snapshot rows with key and readable UTC time."""
    return triples.select(
        snapshot_row_key(ms, movie).alias("row_key"), F.col(ms).cast("long").alias("snapshot_ms"),
        F.col(movie).alias("movie_id"), F.col(mean).alias("mean_rating"),
        utc_datetime_text(ms).alias("time"), *keep)


def current_state(snapshots: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per row key: the write with the highest (run_id, batch_id)."""
    columns = columns or [c for c in SNAPSHOT_ALL if c in snapshots.columns and c != "row_key"]
    latest = F.max_by(F.struct(*columns), F.struct("run_id", "batch_id")).alias("w")
    return snapshots.groupBy("row_key").agg(latest).select("row_key", "w.*")


def collapse_copies(snapshots: DataFrame) -> DataFrame:
    """Retried copies are identical, so any one row per key stands for all of them."""
    return snapshots.dropDuplicates(["row_key"])


def latest_per_movie(snapshots: DataFrame) -> DataFrame:
    """Each film's most recent stored snapshot: time, mean and run."""
    newest = F.max(F.struct("snapshot_ms", "run_id", "mean_rating")).alias("w")
    return (snapshots.groupBy("movie_id").agg(newest)
            .select("movie_id", "w.snapshot_ms", "w.mean_rating", "w.run_id"))


def mean_changes(snapshots: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Change of each film's stored mean from one snapshot to the next (NaN propagates).

    A film's history is never sorted in one task: snapshots are ordered within (film,
    time bucket) groups, and the first snapshot of a bucket takes as predecessor the last
    snapshot of the film's nearest earlier non-empty bucket.  The predecessor lookup runs
    over one row per (film, bucket), so every group is bounded by the batches in a bucket."""
    rows = (collapse_copies(snapshots).select("movie_id", "snapshot_ms", "mean_rating")
            .withColumn("_bucket", F.floor(F.col("snapshot_ms") / F.lit(bucket_ms))))
    within = Window.partitionBy("movie_id", "_bucket").orderBy("snapshot_ms")
    ordered = (rows.withColumn("_prev_ms", F.lag("snapshot_ms").over(within))
               .withColumn("_prev_mean", F.lag("mean_rating").over(within)))
    tails = (rows.groupBy("movie_id", "_bucket")
             .agg(F.max_by(F.struct("snapshot_ms", "mean_rating"), F.col("snapshot_ms")).alias("_tail")))
    before = tails.select("movie_id", "_bucket",
                          F.lag("_tail").over(Window.partitionBy("movie_id").orderBy("_bucket")).alias("_before"))
    first_in_bucket = F.col("_prev_ms").isNull()
    return (ordered.join(before, ["movie_id", "_bucket"], "left")
            .select("movie_id", "snapshot_ms", "mean_rating",
                    F.when(first_in_bucket, F.col("_before.snapshot_ms")).otherwise(F.col("_prev_ms"))
                    .alias("prev_snapshot_ms"),
                    F.when(first_in_bucket, F.col("_before.mean_rating")).otherwise(F.col("_prev_mean"))
                    .alias("prev_mean_rating"))
            .withColumn("change", F.col("mean_rating") - F.col("prev_mean_rating")))


def _utc_day(ms: int) -> dt.date:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).date()


def snapshot_range(snapshots: DataFrame, start_ms: int, end_ms: int, movie_id: int | None = None,
                   slack_ms: int = 1000) -> DataFrame:
    """Rows with start_ms <= snapshot_ms <= end_ms + slack_ms (numeric, both inclusive),
    optionally for one film, one row per key, ordered by key.  The snapshot_date bounds
    let a date-partitioned table skip every other day's folders."""
    upper = end_ms + slack_ms
    cond = F.col("snapshot_ms").between(start_ms, upper)
    if "snapshot_date" in snapshots.columns:
        cond = cond & F.col("snapshot_date").between(F.lit(_utc_day(start_ms)), F.lit(_utc_day(upper)))
    if movie_id is not None:
        cond = cond & (F.col("movie_id") == movie_id)
    return collapse_copies(snapshots.where(cond)).select(*SNAPSHOT_COLUMNS).orderBy("row_key")


def run_audit(snapshots: DataFrame) -> DataFrame:
    """Per streaming run: batches, row keys, stored rows, retried batches, films, time span and NaN means."""
    per_key = (snapshots.groupBy("run_id", "batch_id", "row_key")
               .agg(F.count(F.lit(1)).alias("copies"), F.first("movie_id").alias("movie_id"),
                    F.min("snapshot_ms").alias("ms"), F.max(F.isnan("mean_rating").cast("int")).alias("nan")))
    retried = (per_key.groupBy("run_id", "batch_id").agg(F.max("copies").alias("max_copies"))
               .groupBy("run_id").agg(F.count(F.when(F.col("max_copies") > 1, F.lit(1))).alias("retried_batches")))
    totals = per_key.groupBy("run_id").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct("row_key").alias("rows"),
        F.sum("copies").cast("long").alias("written_rows"),
        F.count_distinct("movie_id").alias("movies"),
        F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"),
        F.count_distinct(F.when(F.col("nan") == 1, F.col("row_key"))).alias("nan_means"))
    return (totals.join(retried, "run_id")
            .select("run_id", "batches", "rows", "written_rows", "retried_batches", "movies", "first_ms",
                    "last_ms", "nan_means"))


def run_keyed_state(snapshots: DataFrame) -> DataFrame:
    """Final state after replaying stored batches in run-keyed mode: every write of a run
    is keyed by the run's start time, so each film keeps the row of its latest batch."""
    starts = snapshots.groupBy("run_id").agg(F.min("snapshot_ms").alias("run_start_ms"))
    latest = (snapshots.groupBy("run_id", "movie_id")
              .agg(F.max_by(F.struct("snapshot_ms", "mean_rating"), F.col("snapshot_ms")).alias("w")))
    return (latest.join(starts, "run_id")
            .select("run_id", snapshot_row_key("run_start_ms", "movie_id").alias("row_key"), "movie_id",
                    "w.snapshot_ms", "w.mean_rating"))


def replace_run(snapshots: DataFrame, messages: DataFrame, run_id: str) -> DataFrame:
    """Snapshot rows without those of a faulty run, plus the means of the messages from the
    run's period, marked ``repaired``.  Rows of other runs win over recomputed ones with the
    same key.  Without rows of that run nothing changes."""
    if "repaired" not in snapshots.columns:
        snapshots = snapshots.withColumn("repaired", F.lit(False))
    columns = [*SNAPSHOT_COLUMNS, "run_id", "repaired"]
    kept = collapse_copies(snapshots.where(F.col("run_id") != run_id)).select(*columns)
    first, last = (snapshots.where(F.col("run_id") == run_id)
                   .agg(F.min("snapshot_ms"), F.max("snapshot_ms")).first())
    if first is None:
        return kept
    start, end = first // BATCH_MS * BATCH_MS, (last // BATCH_MS + 1) * BATCH_MS
    period = messages.where((F.col("timestamp") >= F.timestamp_millis(F.lit(start)))
                            & (F.col("timestamp") < F.timestamp_millis(F.lit(end))))
    rows = (snapshot_rows(batch_means(period), ms="batch_start_ms")
            .select("*", F.lit(f"{run_id}-repaired").alias("run_id"), F.lit(True).alias("repaired")))
    return kept.unionByName(rows.join(kept.select("row_key"), "row_key", "left_anti"))
