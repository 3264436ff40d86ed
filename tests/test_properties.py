"""Laws: results do not depend on partitioning or slicing; round trips are exact;
approximate answers stay inside their error bounds; iterative jobs equal a brute force."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelstats.operators import profiles as P
from reelstats.operators import ratings as R
from reelstats.operators import sketches as SK
from reelstats.session import read_table
from reelstats.sources.topic import decode_published, encode_messages

RATINGS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"


def odd_ratings(spark, n=3000, seed=5):
    """Made-up ratings with NULLs, NaN, infinities, repeats and a hot film."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        movie = 17 if rnd.random() < 0.3 else rnd.choice([None, *range(1, 60)])
        rating = rnd.choice([None, float("nan"), float("inf"), -1.0, 0.0, *[k / 2 for k in range(1, 11)]] + [3.0] * 5)
        rows.append((rnd.randrange(1, 80), movie, rating, rnd.choice([None, 0, rnd.randrange(10**9)])))
    rows += rows[:200]
    return spark.createDataFrame(rows, RATINGS)


def rows_of(df):
    """Rows as sortable tuples: NULL and NaN become markers that sort with any value."""
    def key(v):
        if v is None:
            return (0, 0.0)
        if isinstance(v, float) and math.isnan(v):
            return (2, 0.0)
        return (1, v)
    return sorted(tuple(key(v) for v in r) for r in df.collect())


def test_means_do_not_depend_on_partitioning(spark):
    df = odd_ratings(spark)
    base = rows_of(R.mean_rating(df.repartition(1)))
    assert rows_of(R.mean_rating(df.repartition(13, "user_id"))) == base


@pytest.mark.parametrize("splits", [1, 2, 7, 31])
def test_merged_partials_equal_the_unsplit_mean(spark, splits):
    df = odd_ratings(spark)
    merged = R.merge_sum_count(R.partial_sum_count(df, F.pmod(F.col("user_id"), F.lit(splits))))
    direct = {r.movie_id: r.mean_rating for r in R.mean_rating(df).collect()}
    got = {r.movie_id: r.mean_rating for r in merged.collect()}
    assert got.keys() == direct.keys()
    assert all(math.isclose(got[k], direct[k], rel_tol=1e-12) for k in got)


def test_latest_ratings_merge_in_any_slices(spark):
    df = odd_ratings(spark)
    whole = rows_of(P.latest_ratings(df))
    a, b = df.randomSplit([0.5, 0.5], seed=3)
    sliced = P.merge_latest_ratings(P.latest_ratings(b), a)
    assert rows_of(sliced) == whole
    assert rows_of(P.merge_latest_ratings(sliced, df)) == whole


def test_published_messages_decode_back_to_the_rows(spark):
    df = odd_ratings(spark, 500)
    encoded = encode_messages(df)
    assert encoded.where(F.col("key").isNotNull()).count() == 0
    sample = encoded.first().value.decode()
    assert sample.startswith("{") and '"' in sample
    assert rows_of(decode_published(encoded)) == rows_of(df)


def test_heavy_hitters_stay_in_bounds_when_counters_overflow(spark):
    rnd = random.Random(1)
    movies = [1] * 3000 + [2] * 1200 + [3] * 700 + [rnd.randrange(10, 5000) for _ in range(5000)]
    rnd.shuffle(movies)
    df = spark.createDataFrame([(1, m, 3.0, 1) for m in movies], RATINGS).repartition(4)
    share, error = 0.1, 0.02
    got = {r.movie_id: r.est_count for r in SK.heavy_hitters(df, share, error).collect()}
    total, counts = len(movies), pd.Series(movies).value_counts()
    assert {1, 2} <= set(got)
    assert all(counts[m] >= (share - 2 * error) * total for m in got)
    assert all(0 <= counts[m] - got[m] <= error * total for m in got)


def test_sample_is_reproducible_and_unbiased(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    row_id = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    a = rows_of(SK.sample_per_movie(ratings, row_id, 0.1, 7))
    b = rows_of(SK.sample_per_movie(ratings.repartition(5), row_id, 0.1, 7))
    assert a == b
    valid = ratings.where("movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)").count()
    assert abs(len(a) - 0.1 * valid) <= 4 * math.sqrt(0.09 * valid)
    assert rows_of(SK.sample_per_movie(ratings, row_id, 0.1, 8)) != a


def test_snapshot_changes_do_not_depend_on_the_bucket_size(spark, sf001):
    from reelstats.operators.snapshots import mean_changes
    snaps = read_table(spark, sf001, "hot_snapshots")
    base = rows_of(mean_changes(snaps, bucket_ms=10**15))
    assert rows_of(mean_changes(snaps, bucket_ms=7_000)) == base
    assert rows_of(mean_changes(snaps, bucket_ms=3_600_000)) == base
