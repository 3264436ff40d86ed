"""Starting and draining streaming queries."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_id_for(checkpoint: str) -> str:
    """One run id per checkpoint: batch ids restart with a new checkpoint."""
    return "run-" + hashlib.sha1(checkpoint.encode()).hexdigest()[:10]


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start with a checkpoint; ``trigger=None`` drains what is available and stops
    (availableNow), otherwise it is a processing-time interval such as '3 seconds'."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; errors surface to the caller."""
    query = start(writer, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None) -> StreamingQuery | None:
    """Drain and stop when ``trigger`` is None; otherwise start a continuous query with
    that processing-time interval and return it (the caller stops it)."""
    if trigger is None:
        drain(writer, checkpoint)
        return None
    return start(writer, checkpoint, trigger)


def follow(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None) -> StreamingQuery | None:
    """Like :func:`run`, for sources that Spark can't drain by itself: micro-batches follow each
    other until nothing is left, each within the source's own limit.  If data arrive faster than
    they are read, draining doesn't end."""
    if trigger is not None:
        return start(writer, checkpoint, trigger)
    query = start(writer, checkpoint, "0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return None


def with_state_partitions(spark: SparkSession, partitions: int | None) -> SparkSession:
    """A session for a stateful streaming query with ``partitions`` state-store partitions.
    The count is fixed when a checkpoint is first used, so it is set on a child session
    (same SparkContext, own SQL settings) instead of changing the caller's session."""
    if partitions is None:
        return spark
    child = spark.newSession()
    child.conf.set("spark.sql.shuffle.partitions", str(int(partitions)))
    return child
