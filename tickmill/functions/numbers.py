"""Numeric text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmill.functions.text import strip_space

# Plain decimal or exponent notation, optionally signed. NaN, Infinity,
# thousands separators and any other text do not match.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(col: Column) -> Column:
    """Decimal text to double; anything unreadable or out of range is NULL."""
    text = strip_space(col)
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
