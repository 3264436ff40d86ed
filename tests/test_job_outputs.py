"""What the jobs leave behind: merged and versioned tables, partition-scoped reruns,
per-file text outputs, quarantines and error policies."""

import os

import pytest
from pyspark.sql import functions as F

from reelstats.plans import logs, profiles, reports
from reelstats.streaming import topic_jobs as TJ
from tests.test_streams import BATCH0, BATCH1, land_topic_file


def test_upsert_is_idempotent_when_rerun(spark, sf001, scratch):
    table = f"{scratch}/current"
    first = sorted(map(tuple, profiles.upsert_latest_ratings(spark, sf001, table).collect()))
    second = sorted(map(tuple, profiles.upsert_latest_ratings(spark, sf001, table).collect()))
    assert first == second


def test_yearly_table_rerun_replaces_only_its_years(spark, sf001, scratch):
    table = f"{scratch}/by_year"
    full = profiles.ratings_yearly_table(spark, sf001, table)
    full_count = full.count()
    years = {r.year for r in full.select("year").distinct().collect()}
    one_year = max(y for y in years if y is not None)
    sub = f"{scratch}/one_year_tables"
    os.makedirs(sub)
    spark.read.parquet(f"{sf001}/ratings.parquet").where(
        F.year(F.timestamp_seconds("ts")) == one_year).write.parquet(f"{sub}/ratings.parquet")
    again = profiles.ratings_yearly_table(spark, sub, table)
    assert again.count() == full_count
    assert {r.year for r in again.select("year").distinct().collect()} == years


def test_normalized_logs_are_written_per_source_file(spark, sf001, scratch):
    out = f"{scratch}/normalized"
    result = logs.normalize_delimiters(spark, sf001, out)
    per_file = spark.read.text(out).groupBy("file_name").count().collect()
    expected = spark.read.parquet(f"{sf001}/log_lines.parquet").groupBy("file_name").count().collect()
    assert sorted(map(tuple, per_file)) == sorted(map(tuple, expected))
    assert result.count() == sum(r["count"] for r in expected)


def test_report_text_replaces_earlier_output(spark, sf001, scratch):
    out = f"{scratch}/report"
    reports.top_rated_movies(spark, sf001, out)
    report = reports.top_rated_movies(spark, sf001, out).collect()
    lines = [r.value for r in spark.read.text(out).collect()]
    assert len(lines) == len(report)
    assert lines[0].split("\t")[0] == str(report[0].mean_rating)


def test_subscriber_sets_undecodable_messages_aside_and_resumes(spark, scratch):
    topic, table, ckpt = f"{scratch}/topic", f"{scratch}/decoded", f"{scratch}/ckpt"
    land_topic_file(spark, topic, "b0", BATCH0)
    TJ.subscribe(spark, f"{topic}/*", table, ckpt)
    land_topic_file(spark, topic, "b1", BATCH1, first_offset=10)
    TJ.subscribe(spark, f"{topic}/*", table, ckpt)
    TJ.subscribe(spark, f"{topic}/*", table, ckpt)
    assert sorted(r.offset for r in spark.read.parquet(table).collect()) == [0, 1, 2, 10, 11]
    assert [(r.offset, bytes(r.value)) for r in spark.read.parquet(f"{table}_quarantine").collect()] == [(3, b"junk")]
