"""Replaying stored snapshot rows as batch writes into a run-keyed snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.operators.snapshots import SNAPSHOT_ALL, run_keyed_state
from reelstats.sources.tables import read_written, write_partitions
from reelstats.sources.topic import MAX_FILE_AGE
from reelstats.streaming.runner import run

SNAPSHOT_SCHEMA = ("row_key STRING, snapshot_ms BIGINT, movie_id BIGINT, mean_rating DOUBLE, time STRING, "
                   "snapshot_date DATE, run_id STRING, batch_id BIGINT")


def upsert_run_keyed(spark: SparkSession, source: str, table: str, checkpoint: str, fmt: str = "parquet",
                     max_files_per_trigger: int = 1_000, trigger: str | None = None) -> StreamingQuery | None:
    """Write stored per-batch rows into ``table``, which keeps one row per run and film when
    read through :func:`run_keyed_current`.  Each micro-batch lands in its own (snapshot_date,
    run_id, replay_batch) partition, so a retried one replaces exactly its rows, and neither
    their order nor the first file seen of a run matters."""
    stream = (spark.readStream.schema(SNAPSHOT_SCHEMA).format(fmt)
              .option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", MAX_FILE_AGE).load(source))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*SNAPSHOT_ALL, F.lit(batch_id).cast("long").alias("replay_batch"))
        write_partitions(rows, table, ["snapshot_date", "run_id", "replay_batch"])

    return run(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def run_keyed_current(spark: SparkSession, table: str) -> DataFrame:
    """One row per (run, film): a key with the run's start time, and the film's latest batch."""
    return run_keyed_state(read_written(spark, table, SNAPSHOT_SCHEMA))
