"""Report labels: signed counts for diverging charts and printable numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_count(rating, count, negative: int = 1) -> Column:
    """The count, negated for the negative rating."""
    return F.when(_col(rating) == negative, -_col(count)).otherwise(_col(count))


def polarity(signed) -> Column:
    return F.when(_col(signed) < 0, F.lit("negative")).otherwise(F.lit("positive"))


def thousands_label(value) -> Column:
    """Absolute value with comma thousands separators and no decimals: 2100 gives '2,100'."""
    return F.format_number(F.abs(_col(value)), 0)
