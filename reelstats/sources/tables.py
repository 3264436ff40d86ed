"""Table writes with all-or-nothing visibility on plain Parquet folders.

A *versioned* table keeps each full write in its own ``v-<time>-<id>`` folder.
Spark's commit protocol writes ``_SUCCESS`` only once every task has committed,
and readers resolve the newest folder that has it: a reader sees the old version
or the new one, never a mix, and a crashed write is simply never visible.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.session import checkpoint_root


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system and path object for a path (works for any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Version folders of a table whose write committed, oldest first."""
    fs, root = hadoop_fs(spark, table)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None,
                  files_per_partition: int | None = None) -> str:
    """Write ``df`` as the next version of ``table``; returns the version folder."""
    version = f"{table.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if files_per_partition is not None:
        df = df.repartition(files_per_partition, *(partition_by or []))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed version of a versioned table."""
    versions = committed_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table}")
    return spark.read.parquet(f"{table.rstrip('/')}/{versions[-1]}")


def read_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The columns ``schema`` of a table that a job has written.  A write without rows leaves no
    file, and a stream that found nothing not even a folder; both read as a table without rows."""
    fs, folder = hadoop_fs(spark, path)
    none = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(none.columns) if fs.exists(folder) else none


def write_partitions(df: DataFrame, path: str, partition_by: list[str], rebalance: bool = True) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    ``rebalance`` first redistributes the rows by the partition columns with Spark's
    REBALANCE hint: each task then writes to few partition folders, AQE sizes the files
    and splits a partition value that holds a large share of the rows, so neither
    tasks x values small files nor one huge task appear."""
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def bucket_of(key: str, buckets: int) -> F.Column:
    """Stable hash bucket of a key column."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


BUCKETS_FILE = "_bucket_count"


def _bucket_count(spark: SparkSession, table: str, requested: int) -> int:
    """The bucket count a bucketed table was created with (recorded beside its data),
    or ``requested`` for a new table, which is then recorded."""
    path = f"{table.rstrip('/')}/{BUCKETS_FILE}"
    try:
        return int(spark.read.text(path).first().value)
    except AnalysisException:
        spark.createDataFrame([(str(requested),)], "value STRING").coalesce(1).write.text(path)
        return requested


def merge_into_buckets(spark: SparkSession, table: str, updates: DataFrame, key: str, buckets: int,
                       merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge ``updates`` into a table hash-bucketed by ``key`` (``bucket=k`` folders),
    rewriting only the buckets the updates touch.

    The bucket count is fixed when the table is created (``buckets``) and read back on
    every later merge, so rows of one key always meet in the same bucket.  Current rows
    are read only from the touched buckets (the list of touched bucket numbers, at most
    the bucket count, becomes a partition filter, so every other folder is skipped at
    planning time), merged with ``merge(current, updates)``, checkpointed so the job
    never overwrites files it is still reading (a first write reads nothing and skips
    that), and written back with dynamic partition overwrite.  A rerun of the same merge
    gives the same table when ``merge`` is idempotent."""
    checkpoint_root(spark)
    try:
        existing = spark.read.parquet(table)
    except AnalysisException:
        existing = None
    buckets = _bucket_count(spark, table, buckets)
    upd = updates.withColumn("bucket", bucket_of(key, buckets))
    if existing is None:
        merged = merge(upd.limit(0).drop("bucket"), upd.drop("bucket"))
        merged = merged.withColumn("bucket", bucket_of(key, buckets))
    else:
        touched = [r.bucket for r in upd.select("bucket").distinct().collect()]
        current = existing.where(F.col("bucket").isin(touched)).drop("bucket")
        merged = merge(current, upd.drop("bucket"))
        merged = merged.withColumn("bucket", bucket_of(key, buckets)).checkpoint()
    write_partitions(merged, table, ["bucket"])
