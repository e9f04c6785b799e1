"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def folded(c) -> Column:
    """Trimmed, lower-cased text for case-blind flag comparisons."""
    return F.lower(F.trim(col(c)))


def blank(c) -> Column:
    """True when a text value is null or empty after trimming."""
    return F.coalesce(F.trim(col(c)) == F.lit(""), F.lit(True))


def present(c) -> Column:
    """True when a value is neither null nor blank text."""
    return ~blank(col(c).cast("string"))
