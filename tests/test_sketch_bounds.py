"""Approximate answers against exact counts computed in pandas, within their stated bounds."""

import numpy as np
import pandas as pd
import pytest

from reelstats.operators import sketches as SK
from reelstats.session import read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    path = f"{data_root}/sf0.01"
    ratings = pd.read_parquet(f"{path}/ratings.parquet")
    valid = ratings[ratings.movie_id.notna() & ratings.rating.notna() & np.isfinite(ratings.rating)]
    return read_table(spark, path, "ratings"), valid


def test_distinct_raters_within_ten_percent(tables):
    ratings, valid = tables
    got = SK.approx_distinct_raters(ratings).toPandas().set_index("movie_id").approx_users
    exact = valid.groupby("movie_id").user_id.nunique()
    assert set(got.index) == set(exact.index)
    err = (got - exact.reindex(got.index)).abs()
    small = exact.reindex(got.index) < 20
    assert (err[small] <= 2).all() and (err[~small] <= 0.1 * exact.reindex(got.index)[~small]).all()
    again = SK.approx_distinct_raters(ratings.repartition(7)).toPandas().set_index("movie_id").approx_users
    assert again.sort_index().equals(got.sort_index())


def test_median_is_a_rating_of_the_film_near_the_middle(tables):
    ratings, valid = tables
    got = SK.approx_median_rating(ratings).toPandas()
    by_film = {m: np.sort(g.rating.values) for m, g in valid.groupby("movie_id")}
    assert len(got) == len(by_film)
    for row in got.itertuples():
        values = by_film[row.movie_id]
        n = len(values)
        assert row.rating_count == n and row.median_rating in values
        lo, hi = np.searchsorted(values, row.median_rating, "left"), np.searchsorted(values, row.median_rating, "right")
        assert min(abs(k - 0.5 * n) for k in range(lo, hi + 1)) <= 0.01 * n + 1


def test_heavy_hitters_on_the_rating_log(tables):
    ratings, valid = tables
    got = SK.heavy_hitters(ratings).toPandas().set_index("movie_id").est_count
    total, counts = len(valid), valid.movie_id.value_counts()
    assert set(counts[counts >= 0.01 * total].index) <= set(got.index)
    assert not set(counts[counts < 0.005 * total].index) & set(got.index)
    assert ((counts.reindex(got.index) - got).abs() <= 0.001 * total).all()
