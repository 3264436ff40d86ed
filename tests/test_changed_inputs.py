"""Reruns over changed inputs, results across micro-batches, later batches, and extreme values.
All messages and ratings are made up for these tests."""

import datetime as dt
import shutil

import pytest
from reelstats.operators.snapshots import run_keyed_state
from reelstats.plans import reports
from reelstats.sources.snapshots import compact_day, read_snapshots
from reelstats.sources.topic import decode_messages, decode_ratings
from reelstats.streaming import topic_jobs
from reelstats.streaming.snapshot_jobs import run_keyed_current, upsert_run_keyed

START = 1_777_878_000_000
RATINGS = "user_id long, movie_id long, rating double, ts long"


def land(spark, folder, name, messages):
    """One file of the topic: (ms after START, JSON text) pairs."""
    rows = [("t", 0, i, dt.datetime.fromtimestamp((START + ms) / 1000, dt.timezone.utc), None, text.encode()) for i, (ms, text) in enumerate(messages)]
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def rated(movie, rating):
    return f'{{"user_id":1,"movie_id":{movie},"rating":{rating},"ts":5}}'


@pytest.mark.parametrize("job", [reports.top_rated_movies, reports.ranked_report, reports.weighted_top_rated])
def test_a_report_follows_its_input(spark, scratch, job):
    other = f"{scratch}/other"
    for folder, rating in ((scratch, 1.0), (other, 4.0)):
        spark.createDataFrame([(1, 7, rating, 9)], RATINGS).write.parquet(f"{folder}/ratings.parquet")
    spark.createDataFrame([(7, "A (1999)", "Drama")], "movie_id long, raw_title string, genres string").write.parquet(f"{scratch}/movies.parquet")
    assert job(spark, scratch).first().mean_rating == 1.0
    shutil.rmtree(f"{scratch}/ratings.parquet")
    shutil.copytree(f"{other}/ratings.parquet", f"{scratch}/ratings.parquet")
    spark.catalog.refreshByPath(f"{scratch}/ratings.parquet")
    assert job(spark, scratch).first().mean_rating == 4.0


def test_an_interval_over_two_micro_batches_has_one_mean(spark, scratch):
    land(spark, f"{scratch}/topic", "a", [(0, rated(7, 2)), (10, rated(7, 2))])
    land(spark, f"{scratch}/topic", "b", [(20, rated(7, 5))])
    topic_jobs.hot_movies_stream(spark, f"{scratch}/topic/*", f"{scratch}/hot", f"{scratch}/c1", max_per_trigger=1)
    assert [r.mean_rating for r in read_snapshots(spark, f"{scratch}/hot").collect()] == [3.0]
    topic_jobs.batch_mean_stream(spark, f"{scratch}/topic/*", f"{scratch}/means", f"{scratch}/c2", max_per_trigger=1)
    assert [(r.rating_count, r.mean_rating) for r in topic_jobs.read_batch_means(spark, f"{scratch}/means").collect()] == [(3, 3.0)]


def test_batches_after_a_compaction_are_kept(spark, scratch):
    table, day = f"{scratch}/hot", dt.datetime.fromtimestamp(START / 1000, dt.timezone.utc).date()
    for name, movie, rating in (("a", 7, 2), ("b", 7, 4), ("c", 8, 5)):
        land(spark, f"{scratch}/topic", name, [(0, rated(movie, rating))])
        topic_jobs.hot_movies_stream(spark, f"{scratch}/topic/*", table, f"{scratch}/ckpt")
        before = sorted((r.movie_id, r.mean_rating) for r in read_snapshots(spark, table).collect())
        compact_day(spark, read_snapshots(spark, table), table, day)
        assert sorted((r.movie_id, r.mean_rating) for r in read_snapshots(spark, table).collect()) == before
    assert before == [(7, 3.0), (8, 5.0)]


def test_run_keys_do_not_depend_on_the_order_of_files(spark, scratch):
    schema = "row_key string, snapshot_ms long, movie_id long, mean_rating double, time string, snapshot_date date, run_id string, batch_id long"
    day = dt.date(1970, 1, 1)
    for i, (ms, run) in enumerate([(2000, "a"), (1000, "a"), (1000, "b")]):
        spark.createDataFrame([("k", ms, 7, float(ms), "", day, run, 0)], schema).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        upsert_run_keyed(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/ckpt")
    got = {(r.run_id, r.row_key, r.mean_rating) for r in run_keyed_current(spark, f"{scratch}/out").collect()}
    assert got == {("a", "000000000001000-01-7", 2000.0), ("b", "000000000001000-01-7", 1000.0)}


def test_a_run_may_start_with_junk(spark, scratch):
    land(spark, f"{scratch}/topic", "a", [(0, "junk")])
    topic_jobs.hot_movies_stream(spark, f"{scratch}/topic/*", f"{scratch}/hot", f"{scratch}/ckpt")
    land(spark, f"{scratch}/topic", "b", [(0, rated(7, 5))])
    topic_jobs.hot_movies_stream(spark, f"{scratch}/topic/*", f"{scratch}/hot", f"{scratch}/ckpt")
    assert run_keyed_state(read_snapshots(spark, f"{scratch}/hot")).count() == 1


def test_messages_are_one_object_and_means_need_only_film_and_rating(spark):
    texts = [rated(2, 3), rated(2, 3) + ' {"x":1}', rated(2, 3) + "garbage}", rated(2, 3) + ',"z":{}', rated(2, 3) + "],[{}",
             '{"user_id":"abc","movie_id":2,"rating":3}', '{"movie_id":2,"rating":3,"ts":"x"}', '{"movie_id":"2","rating":3}']
    messages = spark.createDataFrame([(i, bytearray(x.encode())) for i, x in enumerate(texts)], "offset long, value binary")
    assert [r.offset for r in decode_messages(messages).where("decodable").orderBy("offset").collect()] == [0]
    assert [r.offset for r in decode_ratings(messages, keep=("offset",)).orderBy("offset").collect()] == [0, 5, 6]


def test_second_snapshot_repair_changes_nothing(spark, sf001, scratch):
    from reelstats.plans.snapshots import snapshot_backfill

    first = sorted(map(str, snapshot_backfill(spark, sf001, table=f"{scratch}/repaired").collect()))
    assert sorted(map(str, snapshot_backfill(spark, sf001, table=f"{scratch}/repaired").collect())) == first
