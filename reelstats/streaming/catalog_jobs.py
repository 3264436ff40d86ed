"""Keeping the film catalog current from a stream of catalog lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.sources import delimited as D
from reelstats.sources.tables import merge_into_buckets, write_partitions
from reelstats.streaming.runner import run

LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, file_mtime TIMESTAMP, value STRING"
#: What decides which of two entries of a film is the later one.
POSITION = ["file_mtime", "file_name", "line_no", "line_id"]
#: Catalogs are small beside the rating log; one bucket is rewritten for each film that changes.
CATALOG_BUCKETS = 8


def last_entries(entries: DataFrame) -> DataFrame:
    """The last entry of each film, whole: a NULL title or genre list replaces an earlier one."""
    last = F.max_by(F.struct("raw_title", "genres", *POSITION), F.struct(*POSITION)).alias("last")
    return entries.groupBy("movie_id").agg(last).select("movie_id", "last.*")


def refresh_catalog(spark: SparkSession, source: str, table: str, checkpoint: str, fmt: str = "parquet",
                    max_files_per_trigger: int = 1_000, buckets: int = CATALOG_BUCKETS,
                    trigger: str | None = None) -> StreamingQuery | None:
    """Read log lines as a stream and make each valid catalog line the entry of its film in
    ``table``, unless a later line already is.  The order in which the lines are read doesn't
    matter.  Malformed lines go to ``<table>_quarantine``."""
    lines = (spark.readStream.schema(LINE_SCHEMA).format(fmt).option("maxFilesPerTrigger", max_files_per_trigger)
             .option("maxFileAge", "36500d").load(source))

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = D.parse_movies(batch, keep_columns=tuple(POSITION)).persist()
        try:
            bad = parsed.where(~F.col("_valid")).select("file_name", "line_no", "corrupt_record")
            write_partitions(bad.withColumn("batch_id", F.lit(batch_id).cast("long")),
                             table.rstrip("/") + "_quarantine", ["batch_id"])
            entries = last_entries(parsed.where("_valid"))
            merge_into_buckets(batch.sparkSession, table, entries, "movie_id", buckets,
                               lambda current, new: last_entries(current.unionByName(new)))
        finally:
            parsed.unpersist()

    return run(lines.writeStream.foreachBatch(write), checkpoint, trigger)
