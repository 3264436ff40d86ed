"""Streaming jobs fed by the rating topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions import DIGITS, digit_sums, digits_value, exact_mean, floor_ms, merge_digits, utc_date
from reelstats.operators.messages import (BATCH_MS, batch_sums, drop_blocked, first_deliveries, inspect_messages,
                                          means_of_sums, slide_sums, sliding_window_means)
from reelstats.operators.profiles import RATING_COLUMNS, latest_ratings, merge_latest_ratings
from reelstats.operators.sessions import rating_sessions
from reelstats.operators.snapshots import snapshot_rows
from reelstats.schemas import RATINGS_DDL
from reelstats.sources.snapshots import PART_COLUMNS, write_batch
from reelstats.sources.tables import merge_into_buckets, read_written, write_partitions
from reelstats.sources.topic import decodable, decode_messages, decode_ratings, message_id, read_topic_stream, valid_rating_messages
from reelstats.streaming.runner import run, run_id_for, with_state_partitions

QUARANTINE_COLUMNS = ["partition", "offset", "value"]
# The tables that the jobs write, for readers.
SUBSCRIBED = "partition INT, offset BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"
ARCHIVED = ("partition INT, offset BIGINT, timestamp TIMESTAMP, message_date DATE, raw BINARY, decodable BOOLEAN, user_id BIGINT, "
            "movie_id BIGINT, rating DOUBLE, ts BIGINT")
INSPECTED = "offset BIGINT, partition INT, key STRING, movie_id BIGINT"
WINDOW_MEANS = "window_start TIMESTAMP, window_end TIMESTAMP, movie_id BIGINT, rating_count BIGINT, mean_rating DOUBLE"
_SUMS = f"movie_id BIGINT, rating_digits {DIGITS}, rating_count BIGINT"
_INTERVAL_SUMS = f"batch_start_ms BIGINT, {_SUMS}"
_DELIVERIES = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"


def _quarantine(decoded: DataFrame, batch_id: int, path: str) -> None:
    """Undecodable and NULL-valued messages of a decoded batch, with partition, offset and
    raw value, written to the batch's own partition of ``path``."""
    bad = decoded.where(~F.col("decodable")).select(*QUARANTINE_COLUMNS,
                                                     F.lit(batch_id).cast("long").alias("batch_id"))
    write_partitions(bad, path, ["batch_id"])


def hot_movies_batch(batch: DataFrame, batch_id: int, table: str, quarantine: str, run_id: str,
                     batch_time: str = "arrival") -> None:
    """One micro-batch: the ratings of each film and interval, written as snapshot rows with
    their sum and count.  An interval may span micro-batches; ``read_snapshots`` adds up its
    parts, so its mean doesn't depend on where Spark cut the topic.

    ``batch_time="arrival"`` (replay) assigns messages to the epoch-aligned 3-second
    interval of their timestamp; ``"trigger"`` uses the batch's own time, captured as a
    column before ``foreachBatch`` so a retried batch reuses it."""
    start_ms = floor_ms("timestamp", BATCH_MS) if batch_time == "arrival" else F.unix_millis("_trigger_time")
    batch = batch.persist()
    try:
        _quarantine(decode_messages(batch, keep=QUARANTINE_COLUMNS), batch_id, quarantine)
        sums = batch_sums(batch, start_ms)
        means = sums.withColumn("mean_rating", digits_value("rating_digits") / F.col("rating_count"))
        rows = snapshot_rows(means, ms="batch_start_ms", keep=PART_COLUMNS)
        rows = (rows
                .withColumn("snapshot_date", utc_date(F.floor(F.col("snapshot_ms") / 1000)))
                .withColumn("run_id", F.lit(run_id)).withColumn("batch_id", F.lit(batch_id).cast("long")))
        write_batch(rows, table)
    finally:
        batch.unpersist()


def hot_movies_stream(spark: SparkSession, source: str, table: str, checkpoint: str, fmt: str = "parquet",
                      batch_time: str = "arrival", run_id: str | None = None, options: dict | None = None,
                      max_per_trigger: int | None = None, trigger: str | None = None) -> StreamingQuery | None:
    """Consume the topic from the earliest offset and write each micro-batch's per-film
    means to the snapshot table (partitioned by snapshot_date, run_id, batch_id).
    Undecodable messages go to ``<table>_quarantine`` with partition and offset."""
    run_id = run_id or run_id_for(checkpoint)
    stream = read_topic_stream(spark, source, fmt, options, max_per_trigger)
    if batch_time != "arrival":
        stream = stream.withColumn("_trigger_time", F.current_timestamp())
    quarantine = table.rstrip("/") + "_quarantine"
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: hot_movies_batch(df, bid, table, quarantine, run_id, batch_time))
    return run(writer, checkpoint, trigger)


def subscribe_batch(batch: DataFrame, batch_id: int, table: str, quarantine: str) -> None:
    """One micro-batch of the subscriber: quarantine and typed rows, idempotent per batch id.
    Each message is decoded once; both outputs are written from the decoded batch."""
    decoded = decode_messages(batch, keep=[*QUARANTINE_COLUMNS, "message_id"]).persist()
    try:
        _quarantine(decoded, batch_id, quarantine)
        rows = (decoded.where("decodable").drop("decodable", "value")
                .withColumn("batch_id", F.lit(batch_id).cast("long")))
        write_partitions(rows, table, ["batch_id"])
    finally:
        decoded.unpersist()


def subscribe(spark: SparkSession, source: str, table: str, checkpoint: str, fmt: str = "parquet",
              options: dict | None = None, max_per_trigger: int | None = None,
              trigger: str | None = None) -> StreamingQuery | None:
    """Decode every message into typed rows; undecodable and NULL values are set aside
    with partition, offset and raw value."""
    stream = read_topic_stream(spark, source, fmt, options, max_per_trigger)
    quarantine = table.rstrip("/") + "_quarantine"
    writer = stream.writeStream.foreachBatch(lambda df, bid: subscribe_batch(df, bid, table, quarantine))
    return run(writer, checkpoint, trigger)


def subscribe_once(spark: SparkSession, source: str, table: str, checkpoint: str, fmt: str = "parquet", remember: str = "7 days",
                   options: dict | None = None, max_per_trigger: int | None = None, trigger: str | None = None,
                   state_partitions: int | None = None) -> StreamingQuery | None:
    """:func:`subscribe` for a topic whose publishers may send a message again: a message id that
    was received in the last ``remember`` is skipped, and rows carry their ``message_id``.

    The state holds the ids of that time only.  It goes by when a message is received, not by its
    own time, so a message never counts as late."""
    spark = with_state_partitions(spark, state_partitions)
    stream = read_topic_stream(spark, source, fmt, options, max_per_trigger, headers=True)
    received = stream.select("partition", "offset", "value", message_id().alias("message_id"), F.current_timestamp().alias("received"))
    once = received.withWatermark("received", remember).dropDuplicatesWithinWatermark(["message_id"])
    quarantine = table.rstrip("/") + "_quarantine"
    writer = once.writeStream.foreachBatch(lambda df, bid: subscribe_batch(df, bid, table, quarantine))
    return run(writer, checkpoint, trigger)


def archive(spark: SparkSession, source: str, table: str, checkpoint: str, fmt: str = "parquet",
            options: dict | None = None, max_per_trigger: int | None = None,
            trigger: str | None = None) -> StreamingQuery | None:
    """Archive every message, raw and decoded, into a table partitioned by UTC message
    date.  The file sink's commit log makes the archive exactly-once across restarts."""
    stream = read_topic_stream(spark, source, fmt, options, max_per_trigger)
    ok, parsed = decodable("value")
    rows = stream.select(
        "partition", "offset", "timestamp",
        utc_date(F.unix_seconds("timestamp")).alias("message_date"),
        F.col("value").alias("raw"), ok.alias("decodable"),
        *[F.when(ok, parsed[f]).alias(f) for f in ("user_id", "movie_id", "rating", "ts")])
    writer = rows.writeStream.format("parquet").partitionBy("message_date").option("path", table)
    return run(writer, checkpoint, trigger)


def running_mean(spark: SparkSession, source: str, table: str, checkpoint: str, fmt: str = "parquet",
                 options: dict | None = None, max_per_trigger: int | None = None,
                 trigger: str | None = None, state_partitions: int | None = None) -> StreamingQuery | None:
    """Running (sum, count) per film over the whole stream, kept in the checkpointed state
    store; each micro-batch appends the films it changed, partitioned by batch id."""
    spark = with_state_partitions(spark, state_partitions)
    decoded = decode_ratings(read_topic_stream(spark, source, fmt, options, max_per_trigger), keep=())
    totals = decoded.groupBy("movie_id").agg(digit_sums("rating").alias("rating_digits"),
                                             F.count(F.lit(1)).alias("rating_count"))

    def write(df: DataFrame, batch_id: int) -> None:
        write_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")), table, ["batch_id"])

    return run(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def read_running_mean(spark: SparkSession, table: str) -> DataFrame:
    """Current totals: each film's row from the latest batch that updated it."""
    latest = F.max_by(F.struct("rating_digits", "rating_count"), F.col("batch_id")).alias("t")
    totals = read_written(spark, table, f"{_SUMS}, batch_id BIGINT").groupBy("movie_id").agg(latest)
    return means_of_sums(totals.select("movie_id", "t.*")).select("movie_id", "rating_sum", "rating_count", "mean_rating")


def event_time_window_means(spark: SparkSession, source: str, table: str, checkpoint: str, fmt: str = "parquet",
                            window: str = "1 minute", watermark: str = "10 minutes", options: dict | None = None,
                            max_per_trigger: int | None = None,
                            trigger: str | None = None, state_partitions: int | None = None) -> StreamingQuery | None:
    """Per-film mean in event-time windows of the decoded ``ts``; a window is emitted once
    the watermark (latest event time minus ``watermark``) passes its end, and later events
    for it are dropped.  Windows still open when the stream stops stay in the state.  Times outside the years
    1 to 9999 are no event times; such messages are left out."""
    spark = with_state_partitions(spark, state_partitions)
    decoded = decode_ratings(read_topic_stream(spark, source, fmt, options, max_per_trigger), keep=())
    events = decoded.where(utc_date("ts").isNotNull()).withColumn("event_time", F.timestamp_seconds("ts"))
    means = (events.withWatermark("event_time", watermark)
             .groupBy(F.window("event_time", window).alias("w"), "movie_id")
             .agg(F.count(F.lit(1)).alias("rating_count"), exact_mean("rating").alias("mean_rating"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "movie_id",
                     "rating_count", "mean_rating"))
    return run(means.writeStream.outputMode("append").format("parquet").option("path", table), checkpoint, trigger)


def blocklist_filtered_stream(spark: SparkSession, source: str, blocklist: DataFrame, table: str, checkpoint: str,
                              fmt: str = "parquet", options: dict | None = None,
                              trigger: str | None = None) -> StreamingQuery | None:
    """Stream-static anti-join: messages of blocked users are dropped before any
    aggregation; the kept decoded messages are appended to ``table``."""
    decoded = decode_messages(read_topic_stream(spark, source, fmt, options)).where("decodable")
    kept = drop_blocked(decoded, blocklist).select("partition", "offset", "user_id", "movie_id", "rating", "ts")
    return run(kept.writeStream.format("parquet").option("path", table), checkpoint, trigger)


def batch_mean_stream(spark: SparkSession, source: str, table: str, checkpoint: str, fmt: str = "parquet",
                      options: dict | None = None, max_per_trigger: int | None = None,
                      trigger: str | None = None) -> StreamingQuery | None:
    """Per-film (sum, count, mean) within each 3-second batch of arrival time, appended per
    micro-batch; nothing is carried from one batch to the next."""
    stream = read_topic_stream(spark, source, fmt, options, max_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_partitions(batch_sums(batch).withColumn("batch_id", F.lit(batch_id).cast("long")), table, ["batch_id"])

    return run(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def read_batch_means(spark: SparkSession, table: str) -> DataFrame:
    """Per-film sum, count and mean of every batch, its parts from all micro-batches added up."""
    parts = read_written(spark, table, _INTERVAL_SUMS).groupBy("batch_start_ms", "movie_id")
    return means_of_sums(parts.agg(merge_digits("rating_digits").alias("rating_digits"), F.sum("rating_count").alias("rating_count")))


def dedupe_stream(spark: SparkSession, source: str, table: str, checkpoint: str, fmt: str = "parquet",
                  options: dict | None = None, max_per_trigger: int | None = None,
                  trigger: str | None = None) -> StreamingQuery | None:
    """Earliest delivery (timestamp, partition, offset) of every distinct message value.
    Each micro-batch writes its own per-value minimum (a partial aggregate, so a value
    redelivered many times costs one row per task); :func:`read_first_deliveries` takes
    the minimum over batches, so the result does not depend on batch boundaries."""
    stream = read_topic_stream(spark, source, fmt, options, max_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = first_deliveries(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_partitions(firsts, table, ["batch_id"])

    return run(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def read_first_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """Earliest delivery per value over all written micro-batches."""
    return first_deliveries(read_written(spark, table, _DELIVERIES))


def session_stream(spark: SparkSession, source: str, table: str, checkpoint: str, fmt: str = "parquet", options: dict | None = None,
                   max_per_trigger: int | None = None, trigger: str | None = None) -> StreamingQuery | None:
    """Keep the topic's timed ratings, one for each distinct message of a micro-batch, for
    :func:`read_sessions`.  A late rating can join two sessions, so none is closed in the stream."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rated = valid_rating_messages(decode_messages(batch.dropDuplicates(["value"]), keep=("value",)))
        timed = rated.where("user_id IS NOT NULL AND ts IS NOT NULL").select("value", *RATING_COLUMNS)
        # Telling messages apart has just spread the rows evenly, so they are written as they are.
        write_partitions(timed.withColumn("batch_id", F.lit(batch_id).cast("long")), table, ["batch_id"], rebalance=False)

    return run(read_topic_stream(spark, source, fmt, options, max_per_trigger).writeStream.foreachBatch(write), checkpoint, trigger)


def read_sessions(spark: SparkSession, table: str, gap: int = 1800) -> DataFrame:
    """Users' sessions over all messages so far; one that was delivered again counts once."""
    return rating_sessions(read_written(spark, table, f"value BINARY, {RATINGS_DDL}"), gap, once_per="value")


def windowed_top_n_stream(spark: SparkSession, source: str, blocklist: DataFrame, table: str, checkpoint: str,
                          length: str = "10 minutes", watermark: str = "1 minute", n: int = 3, fmt: str = "parquet",
                          options: dict | None = None, max_per_trigger: int | None = None,
                          trigger: str | None = None, state_partitions: int | None = None) -> StreamingQuery | None:
    """Most-rated films per tumbling arrival-time window, blocked users removed.

    Counts per (window, film) are kept in the state store and emitted in append mode once
    the watermark passes the window's end, so every film of a window arrives in the same
    micro-batch, where the window is ranked.  Windows still open when the stream stops
    are not reported."""
    spark = with_state_partitions(spark, state_partitions)
    decoded = decode_ratings(read_topic_stream(spark, source, fmt, options, max_per_trigger), keep=("timestamp",))
    counts = (drop_blocked(decoded, blocklist).withWatermark("timestamp", watermark)
              .groupBy(F.window("timestamp", length).alias("w"), "movie_id")
              .agg(F.count(F.lit(1)).alias("message_count"), exact_mean("rating").alias("mean_rating")))

    def write(batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy("window_start").orderBy(F.desc("message_count"), F.asc("movie_id"))
        ranked = (batch.select(F.col("w.start").alias("window_start"), "movie_id", "message_count", "mean_rating")
                  .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
                  .select("window_start", F.col("rank").cast("int"), "movie_id", "message_count", "mean_rating",
                          F.lit(batch_id).cast("long").alias("batch_id")))
        write_partitions(ranked, table, ["batch_id"])

    return run(counts.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)


def inspect_stream(spark: SparkSession, source: str, table: str, checkpoint: str, fmt: str = "parquet",
                   options: dict | None = None, max_per_trigger: int | None = None,
                   trigger: str | None = None) -> StreamingQuery | None:
    """Offset, partition, key text and film id of every message, appended to ``table``."""
    rows = inspect_messages(read_topic_stream(spark, source, fmt, options, max_per_trigger))
    return run(rows.writeStream.format("parquet").option("path", table), checkpoint, trigger)


def sliding_window_stream(spark: SparkSession, source: str, table: str, checkpoint: str, slide_ms: int = 60_000,
                          fmt: str = "parquet", options: dict | None = None, max_per_trigger: int | None = None,
                          trigger: str | None = None) -> StreamingQuery | None:
    """Rating sums per film and interval of arrival time, appended per micro-batch; windows are
    put together on read by :func:`read_sliding_windows`, so the stream keeps no state."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_partitions(slide_sums(batch, slide_ms).withColumn("batch_id", F.lit(batch_id).cast("long")), table, ["batch_id"])

    return run(read_topic_stream(spark, source, fmt, options, max_per_trigger).writeStream.foreachBatch(write),
               checkpoint, trigger)


def read_sliding_windows(spark: SparkSession, table: str, length_ms: int = 300_000, slide_ms: int = 60_000) -> DataFrame:
    """Volume and mean per film in every sliding window over all written micro-batches."""
    return sliding_window_means(read_written(spark, table, _INTERVAL_SUMS), length_ms, slide_ms)


def merge_ratings(spark: SparkSession, source: str, table: str, checkpoint: str, buckets: int = 64, fmt: str = "parquet",
                  options: dict | None = None, max_per_trigger: int | None = None,
                  trigger: str | None = None) -> StreamingQuery | None:
    """Merge the topic's ratings into a current-ratings table that is bucketed by user (into
    ``buckets``, if it is new).  A pair keeps its latest rating, so redelivered messages and
    retried micro-batches change nothing."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rated = valid_rating_messages(decode_messages(batch)).where(F.col("user_id").isNotNull())
        updates = latest_ratings(rated.select(*RATING_COLUMNS)).persist()
        try:
            merge_into_buckets(batch.sparkSession, table, updates, "user_id", buckets, merge_latest_ratings)
        finally:
            updates.unpersist()

    return run(read_topic_stream(spark, source, fmt, options, max_per_trigger).writeStream.foreachBatch(write),
               checkpoint, trigger)
