"""The physical plans the jobs rely on for scale: pruned scans, pushed filters,
two-phase top-N, broadcast of bounded sides, partition pruning, per-group limits,
and no row-at-a-time Python in the rating pipelines."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from reelstats.operators import breakdowns as B
from reelstats.operators import profiles as P
from reelstats.operators import ratings as R
from reelstats.operators import sketches as SK
from reelstats.operators import snapshots as S
from reelstats.session import read_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def tree_of(df) -> str:
    """The operators of the plan, without their details."""
    return plan_of(df).split("\n\n")[0]


def test_top_rated_report_plan(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    plan = plan_of(R.top_rated_report(ratings, read_table(spark, sf001, "movies")))
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "IsNotNull(movie_id)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_mean_rating_aggregates_partially_before_the_shuffle(spark, sf001):
    plan = plan_of(R.mean_rating(read_table(spark, sf001, "ratings")))
    assert plan.count("HashAggregate") >= 2
    assert "partial_sum" in plan


def test_genre_top_n_limits_each_group_before_the_shuffle(spark, sf001):
    plan = plan_of(B.genre_top_n(read_table(spark, sf001, "ratings"), read_table(spark, sf001, "movies")))
    assert "WindowGroupLimit" in plan


def test_snapshot_range_prunes_date_partitions(spark, sf001, scratch):
    snaps = read_table(spark, sf001, "hot_snapshots")
    table = f"{scratch}/snaps"
    snaps.write.partitionBy("snapshot_date").parquet(table)
    ranged = S.snapshot_range(spark.read.parquet(table), 1777878000000, 1777881600000, 17)
    plan = plan_of(ranged)
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    assert dt.date(2026, 5, 4).isoformat() in plan
    assert "PushedFilters" in plan and "EqualTo(movie_id,17)" in plan


def test_blocklist_join_does_not_pull_python(spark, sf001):
    from reelstats.operators.messages import blocklist_filtered
    plan = plan_of(blocklist_filtered(read_table(spark, sf001, "rating_messages"), read_table(spark, sf001, "blocklist")))
    assert "LeftAnti" in plan
    assert "PythonUDF" not in plan


def test_tsv_sink_stays_in_codegen(spark, sf001):
    from reelstats.functions import tsv_line
    plan = plan_of(read_table(spark, sf001, "movies").select(tsv_line("movie_id", "raw_title", "genres")))
    assert "* Project" in plan


def test_a_one_year_read_of_the_yearly_table_touches_one_folder(spark, sf001, scratch):
    from reelstats.plans.profiles import ratings_yearly_table
    table = f"{scratch}/by_year"
    ratings_yearly_table(spark, sf001, table)
    plan = plan_of(spark.read.parquet(table).where("year = 2000").select("movie_id", "rating"))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "= 2000)" in plan


def test_stream_then_range_read_prunes_by_day(spark, sf001, scratch):
    from reelstats.plans.streams import topic_source
    from reelstats.sources.snapshots import read_snapshots
    from reelstats.streaming.topic_jobs import hot_movies_stream
    table = f"{scratch}/snapshots"
    hot_movies_stream(spark, topic_source(sf001), table, f"{scratch}/ckpt")
    ranged = S.snapshot_range(read_snapshots(spark, table), 1777878000000, 1777881600000, 17)
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan_of(ranged)
    rows = ranged.collect()
    assert rows and all(r.movie_id == 17 and 1777878000000 <= r.snapshot_ms <= 1777881601000 for r in rows)
    assert [r.row_key for r in rows] == sorted(r.row_key for r in rows)


def test_genre_affinity_keeps_totals_of_users_and_genres_only(spark, sf001):
    plan = plan_of(B.user_genre_affinity(read_table(spark, sf001, "ratings"), read_table(spark, sf001, "movies")))
    keys = [line for line in plan.splitlines() if line.startswith("Keys") and "user_id" in line]
    assert keys and all("genre" in line and "movie_id" not in line for line in keys)


@pytest.fixture
def few_partitions(spark):
    """Other shuffles get 8 partitions, whatever the session was set to."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_more_ratings_are_dealt_to_more_tasks_for_film_statistics(spark, few_partitions, monkeypatch):
    ratings = spark.range(1000).selectExpr("id % 90 AS user_id", "id % 7 AS movie_id", "3.5D AS rating", "id AS ts")
    monkeypatch.setattr(P, "ROWS_PER_TASK", 10)
    stats = P.movie_rating_stats(ratings)
    assert re.search(r"rangepartitioning\(movie_id#\d+L? ASC NULLS FIRST, user_id#\d+L? ASC NULLS FIRST, 100\)", plan_of(stats))
    assert {(r.movie_id, r.rating_count, r.distinct_users) for r in stats.collect()} == {
        (m, len(range(m, 1000, 7)), len({i % 90 for i in range(m, 1000, 7)})) for m in range(7)}


def test_more_ratings_are_dealt_to_more_tasks_for_user_statistics(spark, few_partitions, monkeypatch):
    ratings = spark.range(1000).selectExpr("IF(id < 300, 0, id % 7) AS user_id", "id % 90 AS movie_id", "3.5D AS rating", "id AS ts")
    monkeypatch.setattr(P, "ROWS_PER_TASK", 10)
    stats = P.user_activity_stats(ratings)
    plan = plan_of(stats)
    assert re.search(r"rangepartitioning\(user_id#\d+L? ASC NULLS FIRST, movie_id#\d+L? ASC NULLS FIRST, 100\)", plan)
    keys = [line for line in plan.splitlines() if line.startswith("Keys")]
    assert keys and not any("movie_id" in line for line in keys)
    films = {u: [i % 90 for i in range(1000) if (0 if i < 300 else i % 7) == u] for u in range(7)}
    assert {(r.user_id, r.rating_count, r.distinct_movies) for r in stats.collect()} == {(u, len(x), len({*x})) for u, x in films.items()}


def test_the_quality_report_deals_out_ratings_once(spark, few_partitions, monkeypatch):
    ratings = spark.range(1000).selectExpr("id % 7 AS user_id", "id % 90 AS movie_id", "3.5D AS rating", "id % 500 AS ts")
    monkeypatch.setattr(P, "ROWS_PER_TASK", 10)
    report = P.rating_quality_report(ratings)
    assert tree_of(report).count("Exchange") == 2  # the last one moves a single row of each task
    dealt = re.findall(r"hashpartitioning\((\w+)#\d+L?, (\w+)#\d+L?, (\d+)\)", plan_of(report))
    assert {*dealt} == {("user_id", "movie_id", "100")}


def test_more_films_are_dealt_to_more_tasks_for_sketches(spark, few_partitions, monkeypatch):
    ratings = spark.range(3000).selectExpr("id AS user_id", "IF(id < 1000, 0, id % 500) AS movie_id", "3.5D AS rating")
    monkeypatch.setattr(SK, "FILMS_PER_TASK", 5)
    raters = SK.approx_distinct_raters(ratings, busy_film=500)
    assert re.search(r"hashpartitioning\(movie_id#\d+L?, 100\)", plan_of(raters))
    plain = ratings.groupBy("movie_id").agg(F.approx_count_distinct("user_id", 0.01).alias("approx_users"))
    assert sorted(raters.collect()) == sorted(plain.collect())
