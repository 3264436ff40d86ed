"""Jobs on text files: loading a folder, publishing and counting as files land in any order,
and a catalog whose entries replace each other."""

import os

from pyspark.sql import functions as F
from reelstats.streaming.catalog_jobs import refresh_catalog

NOW, MONTH_AGO = 1_700_000_000, 1_697_000_000


def land(path, text, mtime=NOW):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_catalog_keeps_the_last_entry_whatever_order_lines_are_read_in(spark, scratch):
    lines = [(1, "movies/a", 1, NOW, "10::Old::Drama"), (2, "movies/a", 2, NOW, "11::Stays::Drama"),
             (3, "movies/b", 1, NOW, "10::New"), (4, "movies/b", 2, NOW, "no id::x"), (5, "tags/c", 1, NOW, "10::Tag")]
    for i, line in enumerate(reversed(lines)):
        df = spark.createDataFrame([line], "line_id BIGINT, file_name STRING, line_no INT, s BIGINT, value STRING")
        (df.select("line_id", "file_name", "line_no", F.timestamp_seconds("s").alias("file_mtime"), "value")
         .write.parquet(f"{scratch}/lines/{i}"))
        if i % 2 == 0:
            refresh_catalog(spark, f"{scratch}/lines/*", f"{scratch}/catalog", f"{scratch}/ckpt")
    rows = spark.read.parquet(f"{scratch}/catalog").select("movie_id", "raw_title", "genres").collect()
    assert sorted(map(tuple, rows)) == [(10, "New", None), (11, "Stays", "Drama")]
    assert [r.corrupt_record for r in spark.read.parquet(f"{scratch}/catalog_quarantine").collect()] == ["no id::x"]
