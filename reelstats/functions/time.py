"""Time expressions computed from epoch values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.values import col_of

MS_PER_DAY = 86_400_000
# Days since 1970 of 0001-01-01 and 9999-12-31.
DATE_DAYS = (-719_162, 2_932_896)


def utc_date(epoch_seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds; NULL outside the years 1 to 9999."""
    day = F.floor(col_of(epoch_seconds) / F.lit(86_400))
    return F.date_from_unix_date(F.when(day.between(*DATE_DAYS), day).cast("int"))


def utc_year(epoch_seconds: str | Column) -> Column:
    """UTC calendar year of epoch seconds."""
    return F.year(utc_date(epoch_seconds))


def utc_datetime_text(epoch_ms: str | Column) -> Column:
    """Epoch milliseconds as 'yyyy-MM-dd HH:mm:ss' in UTC, milliseconds dropped."""
    ms = col_of(epoch_ms)
    day = F.floor(ms / F.lit(MS_PER_DAY))
    day = F.when(day.between(*DATE_DAYS), day).cast("int")
    secs = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(1000)).cast("int")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"), F.lit(" "),
        two(F.floor(secs / 3600)), F.lit(":"), two(F.floor(F.pmod(secs, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(secs, F.lit(60))),
    )


def floor_ms(ts: str | Column, interval_ms: int) -> Column:
    """Start of the epoch-aligned interval holding a timestamp, in epoch milliseconds."""
    return F.floor(F.unix_millis(col_of(ts)) / F.lit(interval_ms)).cast("long") * F.lit(interval_ms)


def hour_start(ts: str | Column) -> Column:
    """Timestamp truncated to the UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_of(ts)) / F.lit(3600)) * F.lit(3600))
