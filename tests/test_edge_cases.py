"""Small hand-built inputs with the awkward rows each operator must handle."""

import bz2
import gzip
import os
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from reelstats.functions import utc_datetime_text
from reelstats.operators import catalog as C
from reelstats.operators import profiles as P
from reelstats.operators import ratings as R
from reelstats.operators import snapshots as S
from reelstats.operators.messages import batch_means
from reelstats.sources.topic import decode_messages
from reelstats.sources.tsv import read_tsv_lines, read_tsv_scores, write_tsv

RATINGS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"


def lines_df(spark, kind, values):
    return spark.createDataFrame([(f"{kind}/a.dat", i + 1, v) for i, v in enumerate(values)],
                                 "file_name STRING, line_no INT, value STRING")


def test_title_and_year_split_keeps_trailing_space(spark):
    movies = spark.createDataFrame(
        [(7738, "That's The Way I Like It (a.k.a. Forever Fever) (1998)", "Comedy|Drama|Romance"),
         (1, "No Year", "Drama"), (2, "Twice (1984) Remake (2004)", "Drama"), (5, "(1998)", "Drama"),
         (6, "Bad (19?)", ""), (7, None, None)], "movie_id BIGINT, raw_title STRING, genres STRING")
    got = {r.movie_id: (r.title, r.year, r.genres) for r in C.clean_movies(movies).collect()}
    assert got[7738] == ("That's The Way I Like It (a.k.a. Forever Fever) ", 1998, "Comedy|Drama|Romance")
    assert got[1] == ("No Year", None, "Drama")
    assert got[2] == ("Twice ", 1984, "Drama")
    assert got[5] == ("", 1998, "Drama")
    assert got[6] == ("Bad (19?)", None, None)
    assert got[7] == (None, None, None)


def test_tsv_sink_writes_null_as_empty_and_never_quotes(spark, scratch):
    df = spark.createDataFrame([(4.5, 'A "b" ', None, "c")], "a DOUBLE, b STRING, c STRING, d STRING")
    out = os.path.join(scratch, "tsv")
    write_tsv(df, out)
    write_tsv(df, out)
    assert [r.line for r in read_tsv_lines(spark, out).collect()] == ['4.5\tA "b" \t\tc']


def test_tsv_scores_round_trip_keeps_null_and_nan(spark, scratch):
    df = spark.createDataFrame([(1, 2.5), (2, None), (None, float("nan")), (3, 1e-7)], "movie_id BIGINT, rating DOUBLE")
    out = os.path.join(scratch, "scores")
    write_tsv(df, out)
    got = sorted((r.movie_id or -1, "nan" if r.score != r.score else r.score) for r in read_tsv_scores(spark, out).collect())
    assert got == sorted([(1, 2.5), (2, None), (-1, "nan"), (3, 1e-7)], key=lambda t: (t[0], str(t[1])))


def test_user_activity_with_missing_values_and_repeated_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 10, 4.0, 100), (1, 10, 4.0, 100), (1, 11, 1.0, None), (1, None, 5.0, 7), (1, 12, None, 8), (1, 13, nan, 9),
            (None, 10, 2.0, 5), (None, 11, 3.0, -5), (2, 10, inf, 1), (3, 10, 0.5, None)]
    got = P.user_activity_stats(spark.createDataFrame(rows, RATINGS))
    assert {tuple(r) for r in got.collect()} == {(1, 3, 2, 3.0, 100, 100), (None, 2, 2, 2.5, -5, 5), (3, 1, 1, 0.5, None, None)}
    assert P.user_activity_stats(spark.createDataFrame([], RATINGS)).count() == 0


def test_quality_report_on_repeats_of_missing_and_odd_values(spark):
    nan = float("nan")
    rows = [(1, 10, 0.0, 5), (1, 10, -0.0, 5), (1, 10, 0.0, 6), (1, 10, -0.0, 6), (1, 10, 0.0, None),  # 3 distinct rows
            (1, 11, nan, 0), (1, 11, nan, 0), (1, 11, float("inf"), 0), (2, 11, None, None), (2, 11, None, None),
            (3, None, 4.0, 1), (3, None, 4.5, 1), (3, None, 4.5, 1), (None, 12, 4.0, 1), (None, 12, 4.0, 2), (4, 12, 4.2, 1)]
    draw = random.Random(1)
    draw.shuffle(rows)
    got = P.rating_quality_report(spark.createDataFrame(rows, RATINGS)).first().asDict()
    assert got == {"total_rows": 16, "null_movie": 3, "null_rating": 2, "nonfinite_rating": 3, "off_scale_rating": 6,
                   "null_ts": 3, "zero_ts": 3, "repeated_rows": 5, "rerated_pairs": 3}
    assert set(P.rating_quality_report(spark.createDataFrame([], RATINGS)).first()) == {0}


def test_merge_of_partial_pairs(spark):
    pairs = spark.createDataFrame([(7, 2.0, 1), (7, 10.0, 3)], "movie_id BIGINT, rating_sum DOUBLE, rating_count BIGINT")
    assert [tuple(r) for r in R.merge_sum_count(pairs).collect()] == [(7, 12.0, 4, 3.0)]


def test_top_n_ties(spark):
    scores = spark.createDataFrame([(9, 5.0), (10, 5.0), (3, 4.0), (4, 3.0)], "movie_id BIGINT, mean_rating DOUBLE")
    assert [r.movie_id for r in R.top_n(scores, 2).collect()] == [9, 10]
    assert [r.movie_id for r in R.top_n_distinct_scores(scores, 2).collect()] == [9, 3]


def test_report_drops_winner_missing_from_catalog_and_multiplies_repeats(spark):
    ratings = spark.createDataFrame([(1, 9, 5.0, 1), (1, 10, 5.0, 1), (1, 3, 4.0, 1), (1, 4, 3.0, 1)], RATINGS)
    movies = spark.createDataFrame([(9, "Nine", "Drama"), (3, "Three", None), (3, "Three again", "War")],
                                   "movie_id BIGINT, raw_title STRING, genres STRING")
    assert [r.movie_id for r in R.top_rated_report(ratings, movies, 2).collect()] == [9]
    assert sorted(r.raw_title for r in R.top_rated_report(ratings, movies, 3).collect()) == ["Nine", "Three",
                                                                                           "Three again"]


def test_per_batch_mean_is_not_a_running_mean(spark):
    t0 = 1_700_000_001_000  # a multiple of 3000 ms
    msgs = [(t0, 195, 2), (t0 + 500, 195, 2), (t0 + 900, 7, 4), (t0 + 3000, 195, 3), (t0 + 3100, 195, 5)]
    df = spark.createDataFrame(
        [Row(partition=0, offset=i, timestamp=None, ms=ms, value=f'{{"movie_id":{m},"rating":{r}}}'.encode())
         for i, (ms, m, r) in enumerate(msgs)], "partition INT, offset BIGINT, timestamp TIMESTAMP, ms BIGINT, value BINARY")
    df = df.withColumn("timestamp", F.timestamp_millis("ms"))
    got = sorted((r.batch_start_ms - t0, r.movie_id, r.mean_rating) for r in batch_means(df).collect())
    assert got == [(0, 7, 4.0), (0, 195, 2.0), (3000, 195, 4.0)]


def test_snapshot_key_and_time(spark):
    df = spark.createDataFrame([(1700000000000, 195, 4.0), (999, 1, 1.0)], "ms BIGINT, movie_id BIGINT, m DOUBLE")
    rows = {r.movie_id: r for r in S.snapshot_rows(df, ms="ms", mean="m").collect()}
    assert rows[195].row_key == "001700000000000-01-195"
    assert rows[195].time == "2023-11-14 22:13:20"
    assert rows[1].time == "1970-01-01 00:00:00"


def test_utc_text_for_negative_times(spark):
    df = spark.createDataFrame([(-1,), (-86_400_000,)], "ms BIGINT")
    assert [r.t for r in df.select(utc_datetime_text("ms").alias("t")).collect()] == ["1969-12-31 23:59:59",
                                                                                     "1969-12-31 00:00:00"]


def test_snapshot_range_bounds_are_inclusive_with_slack(spark):
    rows = [(f"{ms:015d}-01-1", ms, 1, 1.0, "t") for ms in (999, 1000, 3000, 3001)] + [("000000000001000-01-1", 1000, 1, 1.0, "t")]
    df = spark.createDataFrame(rows, "row_key STRING, snapshot_ms BIGINT, movie_id BIGINT, mean_rating DOUBLE, time STRING")
    assert [r.snapshot_ms for r in S.snapshot_range(df, 1000, 2000).collect()] == [1000, 3000]


def test_strict_message_decoding(spark):
    # Made-up message values: valid, junk, non-standard JSON and wrong member types.
    values = [b'{"user_id":1,"movie_id":2,"rating":3.5,"ts":4}', b"{}", b"junk", b'{"movie_id":2,"rating":NaN}',
              b"[]", b"null", b'{"movie_id":2} x', b'{"movie_id":2,"rating":"4.5"}', b'{"movie_id":1.5}',
              b"\xff\xfe", None, b" {'movie_id':2} ", b'{"movie_id":2,"extra":true}']
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition INT, offset BIGINT, value BINARY")
    got = {r.offset: (r.decodable, r.movie_id) for r in decode_messages(df).collect()}
    assert [got[i][0] for i in range(len(values))] == [True, True, False, False, False, False, False, False, False,
                                                       False, False, False, True]
    assert got[0][1] == 2 and got[1][1] is None and got[12][1] == 2


def test_snapshot_range_without_a_film_returns_every_film(spark):
    rows = [(f"{ms:015d}-01-{m}", ms, m, 1.0, "t") for ms in (1000, 2000, 5000) for m in (1, 2)]
    df = spark.createDataFrame(rows, "row_key STRING, snapshot_ms BIGINT, movie_id BIGINT, mean_rating DOUBLE, time STRING")
    got = [(r.snapshot_ms, r.movie_id) for r in S.snapshot_range(df, 1000, 1000).collect()]
    assert got == [(1000, 1), (1000, 2), (2000, 1), (2000, 2)]
