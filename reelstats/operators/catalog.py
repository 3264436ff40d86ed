"""Catalog cleaning and genre/decade membership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import col_of, nullif_empty
from reelstats.schemas import GENRES

# A release year: '(' + four ASCII digits + ')'.
YEAR_PATTERN = r"\(([0-9]{4})\)"


def title_part(raw_title: str | F.Column = "raw_title") -> F.Column:
    """Text before the first '(dddd)', trailing space kept; the whole title without one."""
    return F.get(F.split(col_of(raw_title), r"\([0-9]{4}\)", 2), 0)


def year_part(raw_title: str | F.Column = "raw_title") -> F.Column:
    """Release year: the four digits of the first '(dddd)', NULL without one."""
    return nullif_empty(F.regexp_extract(col_of(raw_title), YEAR_PATTERN, 1)).cast("int")


def clean_movies(movies: DataFrame) -> DataFrame:
    """Split catalog titles into title and release year; '' genres become NULL."""
    return movies.select(
        "movie_id", title_part().alias("title"), year_part().alias("year"), nullif_empty("genres").alias("genres"))


def genre_tokens(movies: DataFrame) -> DataFrame:
    """(movie_id, token) for each distinct non-empty '|'-separated token of a catalog row."""
    return (movies.where(F.col("genres").isNotNull())
            .select("movie_id", F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("token"))
            .where(F.col("token") != ""))


def film_genres(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) for vocabulary genres, exact and case-sensitive."""
    return (genre_tokens(movies).where(F.col("token").isin(GENRES))
            .select("movie_id", F.col("token").alias("genre")).distinct())


def genre_vocabulary_check(movies: DataFrame) -> DataFrame:
    """Every genre token with the catalog rows using it and whether it is in the vocabulary."""
    return (genre_tokens(movies).groupBy("token")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("in_vocabulary", F.col("token").isin(GENRES)))


def film_decades(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, decade) over the catalog rows that carry a year."""
    year = year_part()
    return (movies.select("movie_id", (year - F.pmod(year, F.lit(10))).alias("decade"))
            .where(F.col("decade").isNotNull()).distinct())


def duplicate_catalog_ids(movies: DataFrame) -> DataFrame:
    """Catalog ids listed more than once, with their distinct titles and genre lists."""
    return (movies.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("raw_title").alias("distinct_titles"),
                 F.count_distinct("genres").alias("distinct_genres"))
            .where(F.col("row_count") > 1))


def catalog_ids(movies: DataFrame) -> DataFrame:
    """Distinct film ids of the catalog."""
    return movies.select("movie_id").distinct()
