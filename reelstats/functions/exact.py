"""Sums and means that don't depend on the order of the rows.

Doubles are rounded whenever they are added, so a plain sum changes with the order in which Spark
happens to add the rows, and two films with the same ratings can get different means.  Here every
value is cut into whole numbers of ``DIGIT_BITS`` bits.  Those are added without rounding, and only
the totals become a double again."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.values import col_of

#: Size of a digit; a 64-bit total then holds half a billion times a thousand rows (2**39).
DIGIT_BITS = 24
#: Digits behind the binary point.  A smaller rest of a value, below 2**-72, is left out.
FRACTION_DIGITS = 3
#: The SQL type of such a total.
DIGITS = "STRUCT<" + ", ".join(f"d{i}: BIGINT" for i in range(FRACTION_DIGITS + 1)) + ", large: DOUBLE>"
#: Values from here on, which no rating scale has, are added as doubles.
LARGE = float(2**DIGIT_BITS)


_NAMES = [*(f"d{i}" for i in range(FRACTION_DIGITS + 1)), "large"]


def _totals(value: Column) -> list[Column]:
    """Aggregates: the totals of each digit, the whole number first, and that of large values."""
    value = value.cast("double")
    small = F.abs(value) < LARGE
    rest, digits = F.when(small, value).when(value.isNotNull(), 0.0), []
    for _ in range(FRACTION_DIGITS + 1):
        digits.append(rest.cast("long"))
        rest = (rest - digits[-1]) * LARGE
    return [*map(F.sum, digits), F.sum(F.when(~small, value))]


def _value(totals: list[Column]) -> Column:
    *digits, large = totals
    total = digits.pop().cast("double")
    while digits:
        total = total / LARGE + digits.pop()
    return total + F.coalesce(large, F.lit(0.0))


def digit_sums(value: str | Column) -> Column:
    """Aggregate: the total of ``value`` as a struct of whole numbers, to be added up further by
    :func:`merge_digits` or turned into a number by :func:`digits_value`."""
    return F.struct(*[x.alias(name) for name, x in zip(_NAMES, _totals(col_of(value)), strict=True)])


def merge_digits(sums: str | Column) -> Column:
    """Aggregate: the total of the results of :func:`digit_sums` over parts of the rows."""
    return F.struct(*[F.sum(col_of(sums)[x]).alias(x) for x in _NAMES])


def digits_value(sums: str | Column) -> Column:
    """The double that a struct of digit sums stands for; NULL if no value was added."""
    return _value([col_of(sums)[x] for x in _NAMES])


def exact_sum(value: str | Column) -> Column:
    """Aggregate: the sum of the values that aren't NULL, the same in any order of the rows."""
    return _value(_totals(col_of(value)))


def exact_mean(value: str | Column) -> Column:
    """Aggregate: the mean of the values that aren't NULL, the same in any order of the rows."""
    return F.try_divide(exact_sum(value), F.count(value))
