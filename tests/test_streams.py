"""Streaming jobs: micro-batch means, restarts on the same checkpoint, retried batches and
exactly-once archiving, driven by topic files landing one at a time."""

import glob
import os

import pandas as pd
from pyspark.sql import functions as F

from reelstats.sources.snapshots import read_snapshots
from reelstats.schemas import TOPIC_SCHEMA
from reelstats.streaming import topic_jobs as TJ
from reelstats.streaming.runner import run_id_for
from reelstats.streaming.snapshot_jobs import SNAPSHOT_SCHEMA, run_keyed_current, upsert_run_keyed

T0 = 1_700_000_001_000  # a multiple of 3000 ms


def land_topic_file(spark, folder, name, messages, first_offset=0):
    """Write one file of (ms, movie, rating) messages with Kafka's columns.  The messages
    are made up for the tests; a message without a film becomes the junk value b"junk"."""
    rows = [("ratings", 0, first_offset + i, ms, None, f'{{"movie_id":{m},"rating":{r}}}'.encode() if m else b"junk")
            for i, (ms, m, r) in enumerate(messages)]
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, ms BIGINT, key BINARY, value BINARY")
    df = df.select("topic", "partition", "offset", F.timestamp_millis("ms").alias("timestamp"), "key", "value")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


BATCH0 = [(T0, 195, 2), (T0 + 100, 195, 2), (T0 + 200, 7, 4), (T0 + 300, None, None)]
BATCH1 = [(T0 + 3000, 195, 3), (T0 + 3100, 195, 5)]


def test_hot_movies_stream_means_per_batch_and_resumes_after_restart(spark, scratch):
    topic, table, ckpt = f"{scratch}/topic", f"{scratch}/snapshots", f"{scratch}/ckpt"
    land_topic_file(spark, topic, "b0", BATCH0)
    TJ.hot_movies_stream(spark, f"{topic}/*", table, ckpt, max_per_trigger=1)
    land_topic_file(spark, topic, "b1", BATCH1, first_offset=10)
    TJ.hot_movies_stream(spark, f"{topic}/*", table, ckpt, max_per_trigger=1)
    rows = read_snapshots(spark, table).orderBy("snapshot_ms", "movie_id").collect()
    assert [(r.snapshot_ms - T0, r.movie_id, r.mean_rating, r.batch_id) for r in rows] == [
        (0, 7, 4.0, 0), (0, 195, 2.0, 0), (3000, 195, 4.0, 1)]
    assert {r.run_id for r in rows} == {run_id_for(ckpt)}
    quarantined = spark.read.parquet(f"{table}_quarantine").collect()
    assert [(r.partition, r.offset, bytes(r.value)) for r in quarantined] == [(0, 3, b"junk")]


def test_files_that_land_late_with_an_old_time_are_read(spark, scratch):
    day = 86_400
    for name, age in (("new", 0), ("old", 30 * day)):
        land_topic_file(spark, f"{scratch}/topic", name, BATCH1)
        spark.createDataFrame([("k", 1, 7, 1.0, "", None, name, 0)], SNAPSHOT_SCHEMA).coalesce(1).write.parquet(f"{scratch}/rows/{name}")
        for path in glob.glob(f"{scratch}/*/{name}/*.parquet"):
            os.utime(path, (os.path.getmtime(path) - age,) * 2)
        TJ.archive(spark, f"{scratch}/topic/*", f"{scratch}/archive", f"{scratch}/ckpt1")
        upsert_run_keyed(spark, f"{scratch}/rows/*", f"{scratch}/runs", f"{scratch}/ckpt2")
    assert spark.read.parquet(f"{scratch}/archive").count() == 2 * len(BATCH1)
    assert run_keyed_current(spark, f"{scratch}/runs").count() == 2


def test_retried_batch_rewrites_identical_rows(spark, scratch):
    topic, table = f"{scratch}/topic", f"{scratch}/snapshots"
    land_topic_file(spark, topic, "b0", BATCH0)
    batch = spark.read.schema(TOPIC_SCHEMA).parquet(f"{topic}/b0")
    TJ.hot_movies_batch(batch, 0, table, f"{table}_q", "run-x")
    first = sorted(map(tuple, read_snapshots(spark, table).collect()))
    TJ.hot_movies_batch(batch, 0, table, f"{table}_q", "run-x")
    assert sorted(map(tuple, read_snapshots(spark, table).collect())) == first


def test_archive_is_exactly_once_across_restarts(spark, scratch):
    topic, table, ckpt = f"{scratch}/topic", f"{scratch}/archive", f"{scratch}/ckpt"
    land_topic_file(spark, topic, "b0", BATCH0)
    TJ.archive(spark, f"{topic}/*", table, ckpt)
    TJ.archive(spark, f"{topic}/*", table, ckpt)
    land_topic_file(spark, topic, "b1", BATCH1, first_offset=10)
    TJ.archive(spark, f"{topic}/*", table, ckpt)
    rows = spark.read.parquet(table).collect()
    assert sorted(r.offset for r in rows) == [0, 1, 2, 3, 10, 11]
    assert [r.decodable for r in sorted(rows, key=lambda r: r.offset)] == [True, True, True, False, True, True]


def test_running_mean_continues_after_restart(spark, scratch):
    topic, table, ckpt = f"{scratch}/topic", f"{scratch}/totals", f"{scratch}/ckpt"
    land_topic_file(spark, topic, "b0", BATCH0)
    TJ.running_mean(spark, f"{topic}/*", table, ckpt)
    land_topic_file(spark, topic, "b1", BATCH1, first_offset=10)
    TJ.running_mean(spark, f"{topic}/*", table, ckpt)
    got = {r.movie_id: (r.rating_sum, r.rating_count, r.mean_rating) for r in TJ.read_running_mean(spark, table).collect()}
    assert got == {195: (12.0, 4, 3.0), 7: (4.0, 1, 4.0)}


def test_run_keyed_state_keeps_one_row_per_film_per_run(spark, scratch):
    from reelstats.operators.snapshots import run_keyed_state
    topic, table = f"{scratch}/topic", f"{scratch}/table"
    land_topic_file(spark, topic, "b0", BATCH0)
    land_topic_file(spark, topic, "b1", BATCH1, first_offset=10)
    TJ.hot_movies_stream(spark, f"{topic}/*", table, f"{scratch}/ckpt", max_per_trigger=1)
    assert read_snapshots(spark, table).count() == 3
    state = run_keyed_state(read_snapshots(spark, table)).collect()
    assert sorted((r.movie_id, r.mean_rating) for r in state) == [(7, 4.0), (195, 4.0)]
    assert {r.row_key for r in state} == {f"{T0:015d}-01-7", f"{T0:015d}-01-195"}


def test_event_time_windows_close_after_the_watermark_and_drop_late_events(spark, scratch):
    topic, table, ckpt = f"{scratch}/topic", f"{scratch}/windows", f"{scratch}/ckpt"
    t = T0 // 1000 // 60 * 60  # a whole minute, in seconds

    def land(name, events, first_offset):
        rows = [("ratings", 0, first_offset + i, (t + 3600) * 1000, None,
                 f'{{"movie_id":{m},"rating":{r},"ts":{t + minute * 60}}}'.encode())
                for i, (minute, m, r) in enumerate(events)]
        df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, ms BIGINT, key BINARY, value BINARY")
        df.select("topic", "partition", "offset", F.timestamp_millis("ms").alias("timestamp"), "key", "value") \
            .coalesce(1).write.parquet(f"{topic}/{name}")

    land("b0", [(0, 5, 4.0), (0, 5, 2.0), (20, 5, 5.0)], 0)
    TJ.event_time_window_means(spark, f"{topic}/*", table, ckpt)
    land("b1", [(1, 5, 1.0), (15, 5, 3.0)], 10)  # minute 1 is behind the 10-minute watermark
    TJ.event_time_window_means(spark, f"{topic}/*", table, ckpt)
    land("b2", [(40, 6, 1.0)], 20)  # moves the watermark to minute 30
    TJ.event_time_window_means(spark, f"{topic}/*", table, ckpt)
    got = sorted(((r.window_start.timestamp() - t) / 60, r.movie_id, r.rating_count, r.mean_rating)
                 for r in spark.read.parquet(table).collect())
    assert got == [(0.0, 5, 2, 3.0), (15.0, 5, 1, 3.0), (20.0, 5, 1, 5.0)]


def test_streaming_publish_writes_each_message_once(spark, scratch):
    from reelstats.sources.topic import decode_published, encode_messages, publish_stream
    src, target, ckpt = f"{scratch}/rows", f"{scratch}/topic", f"{scratch}/ckpt"
    spark.createDataFrame([(1, 2, 3.5, 4), (1, 2, 3.5, 4), (5, None, float("nan"), 6)],
                          "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT").write.parquet(src)
    stream = spark.readStream.schema("user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT").parquet(src)
    query = publish_stream(encode_messages(stream), "parquet", target, ckpt)
    query.processAllAvailable()
    query.stop()
    rows = decode_published(spark.read.parquet(target)).collect()
    assert sorted((r.user_id, r.movie_id) for r in rows) == [(1, 2), (1, 2), (5, None)]


def test_dedupe_keeps_the_earliest_copy_whatever_the_batches(spark, scratch):
    topic, table, ckpt = f"{scratch}/topic", f"{scratch}/firsts", f"{scratch}/ckpt"
    land_topic_file(spark, topic, "b0", [(T0 + 5000, 1, 4.0), (T0 + 100, 2, 3.0)], first_offset=0)
    land_topic_file(spark, topic, "b1", [(T0 + 1000, 1, 4.0), (T0 + 9000, 2, 3.0)], first_offset=10)
    TJ.dedupe_stream(spark, f"{topic}/*", table, ckpt, max_per_trigger=1)
    got = sorted((r.offset, r.timestamp.timestamp()) for r in TJ.read_first_deliveries(spark, table).collect())
    assert got == [(1, (T0 + 100) / 1000), (10, (T0 + 1000) / 1000)]


def test_trigger_time_mode_gives_one_batch_time_per_micro_batch(spark, scratch):
    topic, table, ckpt = f"{scratch}/topic", f"{scratch}/snapshots", f"{scratch}/ckpt"
    land_topic_file(spark, topic, "b0", BATCH0)
    land_topic_file(spark, topic, "b1", BATCH1, first_offset=10)
    TJ.hot_movies_stream(spark, f"{topic}/*", table, ckpt, batch_time="trigger", max_per_trigger=1)
    rows = read_snapshots(spark, table).collect()
    times = {}
    for r in rows:
        times.setdefault(r.batch_id, set()).add(r.snapshot_ms)
        assert r.row_key == f"{r.snapshot_ms:015d}-01-{r.movie_id}"
    assert sorted(times) == [0, 1] and all(len(v) == 1 for v in times.values())
    assert sorted((r.batch_id, r.movie_id, r.mean_rating) for r in rows) == [(0, 7, 4.0), (0, 195, 2.0), (1, 195, 4.0)]


def test_windowed_top_n_ranks_each_closed_window_without_blocked_users(spark, scratch):
    topic, table, ckpt = f"{scratch}/topic", f"{scratch}/top", f"{scratch}/ckpt"
    w0 = T0 // 600_000 * 600_000 + 600_000  # start of a 10-minute window

    def land(name, rows, first):
        data = [("ratings", 0, first + i, ms, None, f'{{"user_id":{u},"movie_id":{m},"rating":{r}}}'.encode())
                for i, (ms, u, m, r) in enumerate(rows)]
        df = spark.createDataFrame(data, "topic STRING, partition INT, offset BIGINT, ms BIGINT, key BINARY, value BINARY")
        df.select("topic", "partition", "offset", F.timestamp_millis("ms").alias("timestamp"), "key", "value") \
            .coalesce(1).write.parquet(f"{topic}/{name}")

    land("b0", [(w0 + 1000, 1, 10, 4.0), (w0 + 2000, 2, 10, 2.0), (w0 + 3000, 3, 11, 5.0), (w0 + 4000, 4, 12, 1.0),
                (w0 + 5000, 5, 12, 3.0), (w0 + 6000, 9, 13, 5.0), (w0 + 7000, 9, 13, 5.0), (w0 + 8000, 9, 13, 5.0)], 0)
    land("b1", [(w0 + 1_300_000, 1, 10, 1.0)], 10)  # 21 minutes later: closes the first window
    blocklist = spark.createDataFrame([(9, "spam")], "user_id BIGINT, reason STRING")
    TJ.windowed_top_n_stream(spark, f"{topic}/*", blocklist, table, ckpt, max_per_trigger=1)
    got = sorted((r.window_start.timestamp() * 1000 - w0, r.rank, r.movie_id, r.message_count, r.mean_rating)
                 for r in spark.read.parquet(table).collect())
    assert got == [(0, 1, 10, 2, 3.0), (0, 2, 12, 2, 2.0), (0, 3, 11, 1, 5.0)]


def test_sliding_windows_over_several_batches_keep_each_windows_latest_totals(spark, scratch):
    topic, table, ckpt = f"{scratch}/topic", f"{scratch}/windows", f"{scratch}/ckpt"
    land_topic_file(spark, topic, "b0", [(T0, 5, 4.0), (T0 + 30_000, 5, 2.0)])
    land_topic_file(spark, topic, "b1", [(T0 + 40_000, 5, 3.0)], first_offset=10)
    TJ.sliding_window_stream(spark, f"{topic}/*", table, ckpt, max_per_trigger=1)
    got = {int(r.window_start.timestamp() * 1000): (r.message_count, r.mean_rating)
           for r in TJ.read_sliding_windows(spark, table).collect()}
    events = [(T0, 4.0), (T0 + 30_000, 2.0), (T0 + 40_000, 3.0)]
    expected = {}
    for ms, r in events:
        minute = ms // 60_000 * 60_000
        for start in range(minute - 4 * 60_000, minute + 1, 60_000):
            expected.setdefault(start, []).append(r)
    assert got == {k: (len(v), sum(v) / len(v)) for k, v in expected.items()}


def test_run_keyed_replay_in_two_waves_equals_the_direct_state(spark, data_root, scratch):
    from reelstats.operators.snapshots import run_keyed_state
    from reelstats.streaming.snapshot_jobs import run_keyed_current, upsert_run_keyed
    snaps = spark.read.parquet(f"{data_root}/sf0.001/hot_snapshots.parquet")
    cut = snaps.approxQuantile("snapshot_ms", [0.5], 0.0)[0]
    src, table, ckpt = f"{scratch}/stored", f"{scratch}/table", f"{scratch}/ckpt"
    snaps.where(F.col("snapshot_ms") <= cut).coalesce(1).write.parquet(f"{src}/a")
    upsert_run_keyed(spark, f"{src}/*", table, ckpt)
    snaps.where(F.col("snapshot_ms") > cut).coalesce(1).write.parquet(f"{src}/b")
    upsert_run_keyed(spark, f"{src}/*", table, ckpt)
    upsert_run_keyed(spark, f"{src}/*", table, ckpt)
    got = sorted(map(tuple, run_keyed_current(spark, table).collect()), key=str)
    assert got == sorted(map(tuple, run_keyed_state(snaps).collect()), key=str)


def test_a_continuous_run_returns_a_query_the_caller_stops(spark, scratch):
    topic, table, ckpt = f"{scratch}/topic", f"{scratch}/snapshots", f"{scratch}/ckpt"
    land_topic_file(spark, topic, "b0", BATCH0)
    query = TJ.hot_movies_stream(spark, f"{topic}/*", table, ckpt, trigger="1 second")
    try:
        query.processAllAvailable()
        land_topic_file(spark, topic, "b1", BATCH1, first_offset=10)
        query.processAllAvailable()
    finally:
        query.stop()
    rows = read_snapshots(spark, table).collect()
    assert sorted((r.snapshot_ms - T0, r.movie_id, r.mean_rating) for r in rows) == [
        (0, 7, 4.0), (0, 195, 2.0), (3000, 195, 4.0)]
