"""Sums and means that are the same bit for bit in any order of the rows."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from reelstats.functions import exact_mean, exact_sum
from reelstats.operators import ratings as R
from reelstats.operators.messages import batch_means

SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"


def test_films_with_the_same_ratings_tie_in_any_order(spark):
    orders = list(itertools.permutations([0.1, 0.2, 0.3, 4.7]))
    rows = [(i, film, x, i) for film, order in enumerate(orders) for i, x in enumerate(order)]
    scores = R.mean_rating(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    assert len({r.mean_rating for r in scores.collect()}) == 1
    assert [r.movie_id for r in R.top_n_distinct_scores(scores, 5).collect()] == [9]  # '9' is the greatest text
    assert [r.movie_id for r in R.top_n(scores, 5).collect()] == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("splits", [1, 2, 7, 50])
def test_any_split_gives_the_same_totals(spark, splits):
    draw = random.Random(4)
    rows = [(i, i % 3, draw.choice([0.1, 0.7, 3.3, 4.9, -0.2]), i) for i in range(500)]
    ratings = spark.createDataFrame(rows, SCHEMA).repartition(splits)
    merged = R.merge_sum_count(R.partial_sum_count(ratings, F.pmod("user_id", F.lit(splits))))
    got = {r.movie_id: (r.rating_sum, r.mean_rating) for r in merged.collect()}
    for film in range(3):
        total = math.fsum(x for _, m, x, _ in rows if m == film)
        count = sum(m == film for _, m, _, _ in rows)
        assert got[film] == (total, total / count)
    assert {r.movie_id: r.mean_rating for r in R.mean_rating(ratings).collect()} == {k: v[1] for k, v in got.items()}


@pytest.mark.parametrize("values", [[], [None], [0.0], [-0.5, None, 0.25], [1e300, 1.5], [2.0**24, 0.5], [1e-9] * 10, [-3.3, 3.3]])
def test_sums_of_odd_values(spark, values):
    found = spark.createDataFrame([(x,) for x in values], "x DOUBLE").agg(exact_sum("x").alias("total"), exact_mean("x").alias("mean")).first()
    known = [x for x in values if x is not None]
    if not known:
        assert found.total is None and found.mean is None
    else:
        assert found.total == pytest.approx(math.fsum(known), abs=1e-20) and found.mean == pytest.approx(math.fsum(known) / len(known), abs=1e-20)


def test_means_of_a_topic_interval(spark):
    rows = [(film, x) for film, order in enumerate([(0.1, 0.2, 0.3), (0.3, 0.2, 0.1)]) for x in order]
    messages = spark.createDataFrame(rows, "movie_id BIGINT, rating DOUBLE").coalesce(1).select(
        F.timestamp_seconds(F.lit(0)).alias("timestamp"), F.to_json(F.struct("movie_id", "rating")).cast("binary").alias("value"))
    assert len({r.mean_rating for r in batch_means(messages).collect()}) == 1
