"""Operators over decoded rating messages.  They work unchanged on a streaming
DataFrame (inside a streaming query or ``foreachBatch``) and on a replayed topic table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import digit_sums, digits_value, exact_mean, floor_ms, hour_start, merge_digits
from reelstats.sources.topic import decodable, decode_messages, decode_ratings

BATCH_MS = 3_000


def partition_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: volume, offset and time range, NULL, undecodable and keyed messages."""
    ok, _ = decodable("value")
    return (messages.withColumn("_ok", ok).groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
                 F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("null_values"),
                 F.count(F.when(F.col("value").isNotNull() & ~F.col("_ok"), F.lit(1))).alias("undecodable"),
                 F.count(F.when(F.col("key").isNotNull(), F.lit(1))).alias("keyed")))


# Lag buckets: (exclusive upper bound in seconds, label); 'ahead' below 0, '1d+' above.
LAG_BUCKETS = [(10, "0-10s"), (60, "10-60s"), (600, "1-10min"), (3600, "10min-1h"), (86400, "1h-1d")]


def lateness_report(messages: DataFrame) -> DataFrame:
    """Per UTC hour of arrival and lag bucket: messages and the largest lag (seconds)."""
    decoded = decode_messages(messages, keep=("timestamp",)).where(F.col("decodable") & F.col("ts").isNotNull())
    lag = F.col("lag_s")
    # a lag beyond 64 bits, which only a time near the smallest or largest value has
    furthest = F.when(F.col("ts") < 0, F.lit(2**63 - 1)).otherwise(F.lit(-(2**63)))
    bucket = F.when(lag < 0, F.lit("ahead"))
    for upper, label in LAG_BUCKETS:
        bucket = bucket.when(lag < upper, F.lit(label))
    bucket = bucket.otherwise(F.lit("1d+"))
    return (decoded.select(hour_start("timestamp").alias("hour_start"),
                           F.coalesce(F.try_subtract(F.unix_seconds("timestamp"), F.col("ts")), furthest).alias("lag_s"))
            .withColumn("lag_bucket", bucket)
            .groupBy("hour_start", "lag_bucket")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("lag_s").alias("max_lag_s")))


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Offset, partition, key text and (for decodable messages) film id of every message."""
    decoded = decode_messages(messages, keep=("partition", "offset", "key"))
    return decoded.select("offset", "partition", F.col("key").cast("string").alias("key"), "movie_id")


def subscribed_rows(messages: DataFrame) -> DataFrame:
    """Typed rating rows of the decodable messages."""
    decoded = decode_messages(messages)
    return decoded.where("decodable").select("partition", "offset", "user_id", "movie_id", "rating", "ts")


def batch_sums(messages: DataFrame, batch_start_ms: F.Column | None = None) -> DataFrame:
    """Rating total (in digits) and count per film within each batch; ``batch_start_ms`` assigns
    messages to batches (default: the epoch-aligned 3-second interval of the message timestamp,
    which is how a replay reproduces a 3-second trigger)."""
    start = batch_start_ms if batch_start_ms is not None else floor_ms("timestamp", BATCH_MS)
    decoded = decode_ratings(messages.withColumn("_batch_ms", start), keep=("_batch_ms",))
    return (decoded.groupBy("_batch_ms", "movie_id")
            .agg(digit_sums("rating").alias("rating_digits"), F.count(F.lit(1)).alias("rating_count"))
            .withColumnRenamed("_batch_ms", "batch_start_ms"))


def means_of_sums(sums: DataFrame) -> DataFrame:
    """Sum and mean as numbers in place of totals in digits."""
    return (sums.withColumn("rating_sum", digits_value("rating_digits")).drop("rating_digits")
            .withColumn("mean_rating", F.col("rating_sum") / F.col("rating_count")))


def batch_means(messages: DataFrame, batch_start_ms: F.Column | None = None) -> DataFrame:
    """Sum, count and mean of each film's ratings within each batch (see :func:`batch_sums`)."""
    return means_of_sums(batch_sums(messages, batch_start_ms))


def slide_sums(messages: DataFrame, slide_ms: int = 60_000) -> DataFrame:
    """Rating total and count per film and ``slide_ms`` interval of arrival time."""
    return batch_sums(messages, floor_ms("timestamp", slide_ms))


def sliding_window_means(sums: DataFrame, length_ms: int = 300_000, slide_ms: int = 60_000) -> DataFrame:
    """Valid messages and mean rating per film in sliding windows, whose length is a multiple
    of the slide, from :func:`slide_sums` of any number of batches.  Each interval is added up
    once before it is copied into the windows that hold it."""
    by_interval = sums.groupBy("batch_start_ms", "movie_id").agg(merge_digits("rating_digits").alias("s"), F.sum("rating_count").alias("n"))
    start = F.explode(F.sequence(F.col("batch_start_ms") - (length_ms - slide_ms), "batch_start_ms", F.lit(slide_ms)))
    return (by_interval.select(start.alias("ms"), "movie_id", "s", "n").groupBy("ms", "movie_id")
            .agg(F.sum("n").alias("message_count"), (digits_value(merge_digits("s")) / F.sum("n")).alias("mean_rating"))
            .select(F.timestamp_millis("ms").alias("window_start"), "movie_id", "message_count", "mean_rating"))


def blocked_users(blocklist: DataFrame) -> DataFrame:
    """Distinct blocked user ids (repeated listings count once)."""
    return blocklist.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def drop_blocked(decoded: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Anti-join to the distinct blocked users; a NULL user id never matches, so it stays.
    The planner broadcasts the blocklist when its measured size is under the broadcast
    threshold and shuffles both sides otherwise."""
    return decoded.join(blocked_users(blocklist), "user_id", "left_anti")


def blocklist_filtered(messages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Decodable messages of users not on the blocklist."""
    decoded = decode_messages(messages).where("decodable")
    return drop_blocked(decoded, blocklist).select("partition", "offset", "user_id", "movie_id", "rating", "ts")


def windowed_top_n(messages: DataFrame, blocklist: DataFrame, length: str = "10 minutes", n: int = 3) -> DataFrame:
    """The n most-rated films per tumbling arrival-time window, blocked users removed; a
    partial per-window limit runs before the shuffle."""
    decoded = decode_ratings(messages, keep=("timestamp",))
    counts = (drop_blocked(decoded, blocklist)
              .groupBy(F.window("timestamp", length).start.alias("window_start"), "movie_id")
              .agg(F.count(F.lit(1)).alias("message_count"), exact_mean("rating").alias("mean_rating")))
    w = Window.partitionBy("window_start").orderBy(F.desc("message_count"), F.asc("movie_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("window_start", F.col("rank").cast("int"), "movie_id", "message_count", "mean_rating"))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per distinct non-NULL value: its first delivery by (timestamp, partition,
    offset).  A min per value is order-independent, so batch boundaries cannot matter;
    partial aggregation keeps a heavily redelivered value to one row per task."""
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("f")
    return (messages.where(F.col("value").isNotNull()).groupBy("value").agg(first)
            .select("f.partition", "f.offset", "f.timestamp", "value"))
