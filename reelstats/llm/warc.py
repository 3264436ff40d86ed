"""WARC archives: pages framed as records, and an audit that finds where two copies differ.

Each copy's records are hashed, and the hashes of ordered offset ranges form a tree for every
volume.  Equal roots mean equal volumes; under unequal ones only the branches that differ are
followed, down to the damaged records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import work_area

#: Pages of one volume, bytes of the lowest offset ranges, and ranges that one above them joins.
VOLUME_PAGES, RANGE_BYTES, FAN_OUT = 10_000, 1 << 20, 16
LEAVES_SCHEMA = "copy int, volume long, place long, hash string, id long"


def warc_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, volume, offset, record): every page as a WARC response record at its byte offset.

    Volumes hold consecutive ids in order.  Null addresses and pages are written as empty."""
    body = F.coalesce(html_col, F.lit(""))
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url_col, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.concat(head, body, F.lit("\r\n\r\n")).alias("record"))
    rows = rows.withColumn("volume", F.floor(F.col("id") / VOLUME_PAGES))
    before = Window.partitionBy("volume").orderBy("id", "record").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0))
    return rows.select("id", "volume", offset.alias("offset"), "record")


def _leaves(records: DataFrame, copy: int) -> DataFrame:
    """A hash for every offset; records repeated there count once."""
    hashed = records.select("volume", "offset", "id", F.sha2(F.coalesce("record", F.lit("")), 256).alias("hash"))
    hashes = F.array_join(F.array_sort(F.collect_set("hash")), " ")
    rows = hashed.filter("volume IS NOT NULL AND offset IS NOT NULL").groupBy("volume", "offset").agg(hashes.alias("hash"), F.min("id").alias("id"))
    return rows.select(F.lit(copy).alias("copy"), F.col("volume").cast("long"), F.col("offset").cast("long").alias("place"), "hash", "id")


def _above(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes that join ``width`` neighbouring places each, hashed over their children in order."""
    children = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda x: F.concat_ws(":", x["place"], x["hash"])), ",")
    return nodes.groupBy("copy", "volume", F.floor(F.col("place") / width).alias("place")).agg(F.sha2(children, 256).alias("hash"))


def _copy(column: str, copy: int) -> Column:
    return F.max(F.when(F.col("copy") == copy, F.col(column)))


def audit_copies(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which two copies of an archive differ: volume, offset, the record's id,
    ``state`` (changed, missing or extra in the replica) and both hashes.

    Both inputs have columns id, volume, offset and record; others are ignored, as are rows
    without a volume or offset.  Null records count as empty.  Equal copies give no rows.
    Hashes go to the shared work folder, so records are read once."""
    spark = original.sparkSession
    folder = work_area(spark, "fixity")
    _leaves(original, 0).unionByName(_leaves(replica, 1)).write.parquet(f"{folder}/0")
    levels = [spark.read.schema(LEAVES_SCHEMA).parquet(f"{folder}/0")]
    widths = [RANGE_BYTES]
    last = (levels[0].agg(F.max("place")).first()[0] or 0) // RANGE_BYTES
    while True:
        _above(levels[-1], widths[-1]).write.parquet(f"{folder}/{len(levels)}")
        levels.append(spark.read.schema("copy int, volume long, place long, hash string").parquet(f"{folder}/{len(levels)}"))
        if not last:
            break
        last //= FAN_OUT
        widths.append(FAN_OUT)
    differing = None
    for nodes in reversed(levels):
        if differing is not None:
            parent = F.floor(F.col("place") / widths.pop()).alias("parent")
            nodes = nodes.select("*", parent).join(differing, ["volume", "parent"], "left_semi")
        sides = [_copy("hash", 0).alias("original_hash"), _copy("hash", 1).alias("replica_hash")]
        ids = [F.coalesce(_copy("id", 0), _copy("id", 1)).alias("id")] if nodes.columns.count("id") else []
        found = nodes.groupBy("volume", "place").agg(*sides, *ids).filter(~F.col("original_hash").eqNullSafe(F.col("replica_hash")))
        differing = found.select("volume", F.col("place").alias("parent"))
    state = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("original_hash").isNull(), "extra").otherwise("changed")
    return found.select("volume", F.col("place").alias("offset"), "id", state.alias("state"), "original_hash", "replica_hash")
