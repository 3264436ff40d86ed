"""Session construction and the shared work area.

Jobs that write outputs or checkpoints put them under the folder named by the
cluster's ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage (HDFS, object store); a machine-local temporary folder is only chosen
when Spark runs in local mode and nothing was configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app_name: str = "reelstats",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.  ``master=None``
    keeps the master given by spark-submit; size ``shuffle_partitions`` to the largest
    shuffle (about its bytes / 256 MB), AQE coalesces the small ones."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only in local mode when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="reelstats-ckpt-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, for results that several
    plans read.  Unlike a cache it is never matched to another run over changed input."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_area(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/reelstats-work/{name}-{uuid.uuid4().hex[:12]}"


def tasks_for(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """How many tasks to deal ``rows`` to, so that none gets many more than ``rows_per_task``; at
    least as many as in any other shuffle."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task))


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Load one Parquet table of a table folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
