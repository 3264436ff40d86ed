"""Column expressions shared by the operators.  All are built-in Spark
expressions (JVM side, inside whole-stage codegen) except ``nfc``, which
needs Unicode normalisation and runs as an Arrow-batched pandas UDF."""

from reelstats.functions.values import (
    col_of, is_finite, is_valid_rating, valid_ratings, is_int_text, is_decimal_text, nullif_empty,
)
from reelstats.functions.text import strip_bom, strip_trailing_cr, tsv_line, utf8_length
from reelstats.functions.time import utc_year, utc_date, utc_datetime_text, floor_ms, hour_start
from reelstats.functions.exact import DIGITS, digit_sums, digits_value, exact_mean, exact_sum, merge_digits
from reelstats.functions.keys import snapshot_row_key
