"""Row keys of the snapshot table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.values import col_of

# Fixed middle segment of every snapshot row key.
KEY_INFIX = "-01-"


def snapshot_row_key(snapshot_ms: str | Column, movie_id: str | Column) -> Column:
    """``<epoch ms zero-padded to 15 digits>-01-<movie id>``; longer times keep all digits."""
    ms = col_of(snapshot_ms).cast("string")
    return F.concat(F.when(F.length(ms) < 15, F.lpad(ms, 15, "0")).otherwise(ms), F.lit(KEY_INFIX),
                    col_of(movie_id).cast("string"))
