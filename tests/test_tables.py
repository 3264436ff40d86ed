"""All-or-nothing table versions and snapshot-day compaction."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from reelstats.operators.snapshots import current_state
from reelstats.session import read_table
from reelstats.sources.snapshots import compact_day, read_snapshots, write_batch
from reelstats.sources.tables import committed_versions, read_current, write_version


def rows(df):
    return sorted(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


def test_readers_see_the_newest_committed_version_only(spark, scratch):
    table = f"{scratch}/t"
    write_version(spark.range(3), table)
    write_version(spark.range(5), table)
    os.makedirs(f"{table}/v-99999999999999999999-crashed")  # a write that never committed
    assert len(committed_versions(spark, table)) == 2
    assert read_current(spark, table).count() == 5


def test_compacting_a_day_keeps_its_current_rows_and_other_days(spark, data_root, scratch):
    table = f"{scratch}/snapshots"
    snaps = read_table(spark, f"{data_root}/sf0.001", "hot_snapshots")
    other_day = (snaps.limit(5).withColumn("snapshot_date", F.lit(dt.date(2026, 5, 3)))
                 .withColumn("row_key", F.concat("row_key", F.lit("-earlier"))))
    write_batch(snaps.unionByName(other_day), table)
    before = rows(current_state(read_snapshots(spark, table)))
    compact_day(spark, read_snapshots(spark, table), table, dt.date(2026, 5, 4), files=2)
    after = read_snapshots(spark, table)
    assert rows(current_state(after)) == before
    day = after.where(F.col("snapshot_date") == F.lit(dt.date(2026, 5, 4)))
    assert day.count() == day.select("row_key").distinct().count()
    assert after.where(F.col("snapshot_date") == F.lit(dt.date(2026, 5, 3))).count() == 5
    compact_day(spark, read_snapshots(spark, table), table, dt.date(2026, 5, 4), files=2)
    assert rows(current_state(read_snapshots(spark, table))) == before


def test_bucketed_merge_rewrites_only_touched_buckets(spark, scratch):
    from reelstats.operators.profiles import latest_ratings, merge_latest_ratings
    from reelstats.sources.tables import merge_into_buckets
    table = f"{scratch}/current"
    schema = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"
    first = spark.createDataFrame([(u, 1, 3.0, 10) for u in range(1, 40)], schema)
    merge_into_buckets(spark, table, first, "user_id", 8, merge_latest_ratings)
    stamps = {d: os.path.getmtime(f"{table}/{d}") for d in os.listdir(table) if d.startswith("bucket=")}
    later = spark.createDataFrame([(5, 1, 4.5, 20), (5, 2, 1.0, 5), (7, 1, 2.0, 1)], schema)  # user 7's row is older
    merge_into_buckets(spark, table, later, "user_id", 8, merge_latest_ratings)
    merge_into_buckets(spark, table, later, "user_id", 8, merge_latest_ratings)
    got = rows(spark.read.parquet(table).select("user_id", "movie_id", "rating", "ts"))
    assert got == rows(latest_ratings(first.unionByName(later)))
    touched = {r.b for r in later.select(F.pmod(F.xxhash64("user_id"), F.lit(8)).alias("b")).collect()}
    changed = {d for d, t in stamps.items() if os.path.getmtime(f"{table}/{d}") != t}
    assert changed == {f"bucket={b}" for b in touched}


def test_a_later_merge_keeps_the_bucket_count_the_table_was_made_with(spark, scratch):
    from reelstats.operators.profiles import latest_ratings, merge_latest_ratings
    from reelstats.sources.tables import merge_into_buckets
    table = f"{scratch}/current"
    schema = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"
    first = spark.createDataFrame([(u, 1, 3.0, 10) for u in range(1, 30)], schema)
    merge_into_buckets(spark, table, first, "user_id", 8, merge_latest_ratings)
    later = spark.createDataFrame([(u, 1, 4.0, 20) for u in range(1, 30, 3)], schema)
    merge_into_buckets(spark, table, later, "user_id", 5, merge_latest_ratings)
    got = rows(spark.read.parquet(table).select("user_id", "movie_id", "rating", "ts"))
    assert got == rows(latest_ratings(first.unionByName(later)))


def test_compacting_a_day_the_stream_wrote(spark, data_root, scratch):
    from reelstats.plans.streams import topic_source
    from reelstats.streaming.topic_jobs import hot_movies_stream
    table = f"{scratch}/snapshots"
    hot_movies_stream(spark, topic_source(f"{data_root}/sf0.001"), table, f"{scratch}/ckpt")
    before = rows(current_state(read_snapshots(spark, table)))
    days = {r.snapshot_date for r in read_snapshots(spark, table).select("snapshot_date").distinct().collect()}
    for day in days:
        compact_day(spark, read_snapshots(spark, table), table, day)
    assert rows(current_state(read_snapshots(spark, table))) == before
    assert read_snapshots(spark, table).count() == len(before)
