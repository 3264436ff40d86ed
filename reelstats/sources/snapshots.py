"""Storage of the snapshot table: per-batch partitions plus compacted days.

Batches land as ``<table>/snapshot_date=…/run_id=…/batch_id=…`` written with
dynamic partition overwrite, so a retried batch replaces exactly its own folder.
Compacting a day writes the day's current rows as a new committed version under
``<table>/_compacted/snapshot_date=…/v-…``; readers take the newest committed
version of a compacted day and the batches that it doesn't cover, such as later ones.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import DIGITS, digits_value, merge_digits
from reelstats.operators.snapshots import SNAPSHOT_ALL, current_state
from reelstats.schemas import SNAPSHOT_PARTITIONS
from reelstats.sources.tables import committed_versions, hadoop_fs, write_partitions, write_version

COMPACTED = "_compacted"


# What a batch saw of a film's ratings in an interval; NULL in rows from other writers.
PART_COLUMNS = ["rating_digits", "rating_count"]
SCHEMA = (f"row_key STRING, snapshot_ms BIGINT, movie_id BIGINT, mean_rating DOUBLE, time STRING, rating_digits {DIGITS}, "
          "rating_count BIGINT, snapshot_date DATE, run_id STRING, batch_id BIGINT")


def write_batch(rows: DataFrame, table: str) -> None:
    """Write snapshot rows into their (snapshot_date, run_id, batch_id) partitions."""
    write_partitions(rows.select(*SNAPSHOT_ALL, *[c for c in PART_COLUMNS if c in rows.columns]), table, SNAPSHOT_PARTITIONS)


def day_folders(spark: SparkSession, folder: str, first: dt.date | None, last: dt.date | None) -> dict[dt.date, str]:
    """The folders of the days from ``first`` to ``last``, found by listing ``folder`` itself only."""
    fs, root = hadoop_fs(spark, folder)
    names = [x.getPath().getName() for x in fs.listStatus(root)] if fs.exists(root) else []
    days = {dt.date.fromisoformat(x.split("=", 1)[1]): f"{folder}/{x}" for x in names if re.fullmatch(r"snapshot_date=\d{4}-\d\d-\d\d", x)}
    return {day: path for day, path in sorted(days.items()) if (first or day) <= day <= (last or day)}


def _merge_parts(rows: DataFrame) -> DataFrame:
    """One row per run and key: totals and counts of its batches added up, or the latest batch's
    mean where they aren't known.  Filters on the key's columns still reach the scan."""
    keys = ["snapshot_date", "run_id", "row_key", "snapshot_ms", "movie_id", "time"]
    merged = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"), F.max_by("mean_rating", "batch_id").alias("_latest"),
                                     merge_digits("rating_digits").alias("rating_digits"), F.sum("rating_count").alias("rating_count"))
    mean = F.coalesce(digits_value("rating_digits") / F.col("rating_count"), F.col("_latest"))
    return merged.withColumn("mean_rating", mean).select(*SNAPSHOT_ALL, *PART_COLUMNS)


def read_snapshots(spark: SparkSession, table: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """All stored snapshot rows, or those of the days from ``first`` to ``last``: each compacted
    day's newest version, and every batch that it doesn't cover.  A version covers a run's batches
    up to the last one that it has rows of.

    A streaming table gains a folder every few seconds.  Only those of the wanted days are
    listed, and the schema is declared, so no file is opened to find it out."""
    table = table.rstrip("/")
    days = day_folders(spark, table, first, last)
    reader = spark.read.schema(SCHEMA).option("basePath", table)
    out = reader.parquet(*days.values()) if days else spark.createDataFrame([], SCHEMA)
    compacted = []
    for day, folder in day_folders(spark, f"{table}/{COMPACTED}", first, last).items():
        if versions := committed_versions(spark, folder):
            rows = spark.read.schema(SCHEMA).parquet(f"{folder}/{versions[-1]}")
            compacted.append(rows.withColumn("snapshot_date", F.lit(day)))
    if compacted:
        versions = reduce(DataFrame.unionByName, compacted)
        covered = versions.groupBy("snapshot_date", "run_id").agg(F.max("batch_id").alias("last")).collect()
        for row in covered:
            out = out.where(~((F.col("snapshot_date") == F.lit(row.snapshot_date)) & (F.col("run_id") == row.run_id)
                              & (F.col("batch_id") <= row.last)))
        out = out.unionByName(versions)
    return _merge_parts(out)


ROWS_PER_FILE = 4_000_000


def compact_day(spark: SparkSession, snapshots: DataFrame, table: str, day: dt.date, files: int | None = None) -> str:
    """Write one day's current rows (retried copies collapsed) as a few files, about
    ``ROWS_PER_FILE`` rows each unless ``files`` is given.

    The files are ranges of (film, time) and sorted by it.  A read of one film then opens few of
    them, and the statistics in those let it skip all other rows.  A crash before the commit
    leaves no visible version; rerunning writes the same rows again."""
    day_rows = snapshots.where(F.col("snapshot_date") == F.lit(day))
    if files is None:
        files = max(1, -(-day_rows.count() // ROWS_PER_FILE))
    rows = current_state(day_rows, [c for c in [*SNAPSHOT_ALL, *PART_COLUMNS] if c in day_rows.columns and c != "row_key"])
    target = f"{table.rstrip('/')}/{COMPACTED}/snapshot_date={day.isoformat()}"
    ranges = rows.drop("snapshot_date").repartitionByRange(files, "movie_id", "snapshot_ms")
    return write_version(ranges.sortWithinPartitions("movie_id", "snapshot_ms"), target)
