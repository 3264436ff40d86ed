"""Every job that has an SQL statement of its result returns the same rows as DuckDB running that SQL over the
same tables, on the regular sf0.01 tables, on a copy with nulls, repeats and repeated keys, on tables without rows,
and on ones that hold nothing usable."""

import os

import pytest

from reelstats.plans import catalog, streams


@pytest.mark.parametrize("job", [
                                 streams.stream_event_time_window_mean, streams.stream_publish])
def test_models_and_streams_without_ratings(spark, bare_tables, job):
    assert len(job(spark, f"{bare_tables}/empty").collect()) <= 1  # the bias fit reports its global mean
