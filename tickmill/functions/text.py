"""String normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, so tabs, no-break and ideographic spaces count too.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def normalise_symbol(col: Column) -> Column:
    """Symbol as configured in a watchlist: trimmed and lower-cased."""
    return F.lower(strip_space(col))
