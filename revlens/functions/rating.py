"""Lenient star-rating parsing from raw score text.

Scores arrive as text such as ``5``, ``5.0``, `` 4 ``, ``4.7``, ``abc`` or ``1e1``. A score is
read when, with edge white space removed, it is a plain decimal number; the rating is its value
truncated toward zero, if that fits a 32-bit int. Everything else is NULL. The integer part is
taken from the text itself, so no floating-point rounding is involved, and the whole thing
works the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, or a point and digits.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# Sign and integer digits of such a number.
SIGN_AND_DIGITS = r"^([+-]?)([0-9]*)"
# The characters that count as edge white space.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_rating(score) -> Column:
    """Integer star rating from raw score text, or NULL when the text is not a number."""
    s = F.btrim(_col(score).cast("string"), F.lit(WHITESPACE))
    sign = F.regexp_extract(s, SIGN_AND_DIGITS, 1)
    digits = F.regexp_extract(s, SIGN_AND_DIGITS, 2)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(s.rlike(DECIMAL_PATTERN), whole.try_cast("int"))
