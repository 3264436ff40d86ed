"""Line clean-up and text output expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.values import col_of

BOM = "﻿"


def strip_bom(c: str | Column, first_line: Column | None = None) -> Column:
    """Drop a leading byte-order mark; only on a file's first line when ``first_line`` is given."""
    c = col_of(c)
    cut = F.when(c.startswith(BOM), c.substr(F.lit(2), F.length(c))).otherwise(c)
    return cut if first_line is None else F.when(first_line, cut).otherwise(c)


def strip_trailing_cr(c: str | Column) -> Column:
    """Drop one trailing carriage return (the CR of a CRLF line ending)."""
    c = col_of(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def utf8_length(c: str | Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(col_of(c))


def tsv_line(*cols: str | Column) -> Column:
    """Tab-join columns as text, writing NULL as empty text so columns never shift."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws("\t", *parts)
