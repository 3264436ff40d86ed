"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import work_area


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, both long); a component
    is named by its smallest node.  Nodes without a link don't appear.

    Every round hangs each node's larger neighbours, then each node's other neighbours, under
    the smallest neighbour, until every link leads to a component's smallest node.  No step
    copies a node's links to another, so a node with very many stays one sum per task and row.
    Rounds are written to the shared checkpoint folder, so a lost executor costs no earlier
    round and the plan doesn't grow."""
    spark = links.sparkSession
    folder = work_area(spark, "components")

    def stored(rows: DataFrame) -> DataFrame:
        rows.write.parquet(path := f"{folder}/{uuid.uuid4().hex[:8]}")
        return spark.read.schema("a long, b long").parquet(path)

    def sign(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def star(rows: DataFrame, larger: bool) -> DataFrame:
        """Link each node's neighbours (only the larger ones, or only the smaller) to the least of them and itself."""
        both = rows.unionByName(rows.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else rows
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        joined = both.join(least, "a")
        hung = joined.filter(F.col("b") > F.col("a")) if larger else joined
        out = hung.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            out = out.unionByName(least.select("a", F.col("least").alias("b")))
        return out.filter("a != b").distinct()

    rows = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    before = sign(rows)
    while before[0]:
        rows = stored(star(star(rows, True), False))
        if (now := sign(rows)) == before:
            break
        before = now
    roots = rows.select(F.col("b").alias("node")).distinct()
    return rows.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
