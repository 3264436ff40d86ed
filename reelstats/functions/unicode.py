"""Unicode normalisation, the one expression Spark has no built-in for."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from reelstats.functions.values import col_of


@pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC")


def nfc(c: str | Column) -> Column:
    """Unicode NFC form of a string column (Arrow-batched pandas UDF)."""
    return _nfc(col_of(c))


def is_ascii(c: str | Column) -> Column:
    """True for text made only of ASCII characters (which is already in NFC)."""
    return col_of(c).rlike(r"\A[\x00-\x7F]*\z")


def normalize_tag(c: str | Column, ascii_only: bool = False) -> Column:
    """NFC, Unicode lower case, trim and collapse white space (space, tab, CR, LF); '' becomes
    NULL.  ``ascii_only`` skips the NFC step for text known to be ASCII."""
    composed = col_of(c) if ascii_only else nfc(c)
    trimmed = F.regexp_replace(F.lower(composed), r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")
    collapsed = F.regexp_replace(trimmed, r"[ \t\r\n]+", " ")
    return F.when(collapsed != F.lit(""), collapsed)
