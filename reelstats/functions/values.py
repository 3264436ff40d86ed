"""Validity predicates for ratings and typed text fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INF = float("inf")

# Optionally signed decimal integer, whole string (\A..\z so no line terminator slips through).
INT_TEXT = r"\A[+-]?[0-9]+\z"
# Optionally signed digits with an optional '.' fraction: no exponent, comma, word, NaN or Infinity.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def is_valid_rating(rating: str | Column = "rating", movie: str | Column | None = "movie_id") -> Column:
    """A rating counts when its film is known and the value is finite; no range check."""
    ok = is_finite(rating)
    return ok if movie is None else col_of(movie).isNotNull() & ok


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating counts: film known, value finite."""
    return ratings.where(is_valid_rating())


def is_int_text(c: str | Column) -> Column:
    """Text that is a signed decimal integer fitting 64 bits."""
    c = col_of(c)
    return F.coalesce(c.rlike(INT_TEXT) & c.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal_text(c: str | Column) -> Column:
    """Text that is a signed decimal without exponent, comma or words."""
    c = col_of(c)
    return F.coalesce(c.rlike(DECIMAL_TEXT), F.lit(False))


def nullif_empty(c: str | Column) -> Column:
    """NULL for empty text, the text otherwise."""
    c = col_of(c)
    return F.when(c != F.lit(""), c)
