"""Headerless, unquoted tab-separated text results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import tsv_line


def write_tsv(df: DataFrame, path: str, columns: Sequence[str] | None = None, single_file: bool = False) -> None:
    """Write rows as tab-joined text, NULL as empty text, replacing earlier output.
    No quoting, escaping or trimming.  ``single_file`` is for small ordered reports."""
    cols = list(columns or df.columns)
    lines = df.select(tsv_line(*cols).alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("overwrite").text(path)


def read_tsv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text output read back as one row per line."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def read_tsv_scores(spark: SparkSession, path: str) -> DataFrame:
    """Stored ``id<TAB>score`` lines back as (movie_id, score); empty fields are NULL,
    'NaN' and 'Infinity' read as themselves."""
    fields = F.split(F.col("value"), "\t", -1)
    return spark.read.option("lineSep", "\n").text(path).select(
        F.get(fields, 0).try_cast("bigint").alias("movie_id"),
        F.when(F.get(fields, 1) != "", F.get(fields, 1)).try_cast("double").alias("score"))
