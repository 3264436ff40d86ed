"""Tag usage with case, spacing and Unicode-form variants merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.unicode import is_ascii, normalize_tag


def normalized_tags(tags: DataFrame) -> DataFrame:
    """Tag rows with the tag normalized; tags that normalize to nothing are dropped.
    ASCII tags are normalized by JVM expressions alone; only the other tags pass through
    the Unicode-normalisation UDF."""
    others = [c for c in tags.columns if c != "tag"]
    ascii_rows = tags.where(is_ascii("tag")).select(*others, normalize_tag("tag", ascii_only=True).alias("tag"))
    other_rows = tags.where(~is_ascii("tag")).select(*others, normalize_tag("tag").alias("tag"))
    return ascii_rows.unionByName(other_rows).where(F.col("tag").isNotNull())


def tag_counts(tags: DataFrame) -> DataFrame:
    """Uses, distinct users and distinct films per normalized tag."""
    return (normalized_tags(tags).groupBy("tag")
            .agg(F.count(F.lit(1)).alias("tag_count"),
                 F.count_distinct("user_id").alias("distinct_users"),
                 F.count_distinct("movie_id").alias("distinct_movies")))


def movie_tag_counts(tags: DataFrame) -> DataFrame:
    """Uses and latest time of each normalized tag on each film.  Tags are counted as typed
    first, so only distinct spellings are normalized."""
    typed = tags.groupBy("movie_id", "tag").agg(F.count(F.lit(1)).alias("tag_count"), F.max("ts").alias("last_ts"))
    return add_tag_counts(normalized_tags(typed))


def add_tag_counts(counts: DataFrame) -> DataFrame:
    """Add up partial counts of (film, tag) pairs."""
    return counts.groupBy("movie_id", "tag").agg(F.sum("tag_count").alias("tag_count"), F.max("last_ts").alias("last_ts"))


def top_tags_per_movie(tags: DataFrame, n: int = 3) -> DataFrame:
    """The n most used normalized tags of each film; a partial per-film limit runs before the shuffle."""
    counts = movie_tag_counts(tags)
    w = Window.partitionBy("movie_id").orderBy(F.desc("tag_count"), F.asc("tag"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("movie_id", F.col("rank").cast("int"), "tag", "tag_count"))
