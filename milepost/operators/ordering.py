"""Total orders given as column names, usable both as sort orders and as
comparable struct keys for ``min_by``-style aggregation.

An order is a list of column names; a leading ``-`` means descending. Nulls
always sort last, in both directions, as the reports expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse(order: list[str]) -> list[tuple[str, bool]]:
    """``["a", "-b"]`` -> ``[("a", True), ("b", False)]`` (name, ascending)."""
    return [(o[1:], False) if o.startswith("-") else (o, True) for o in order]


def sort_exprs(order: list[str]) -> list[Column]:
    """Sort orders for ``orderBy`` and window specs; nulls last."""
    return [F.col(n).asc_nulls_last() if asc else F.col(n).desc_nulls_last()
            for n, asc in parse(order)]


def _descending_value(df: DataFrame, name: str) -> Column:
    kind = df.schema[name].dataType.typeName()
    c = F.col(name)
    if kind in ("timestamp", "timestamp_ntz"):
        return -F.unix_micros(c.cast("timestamp"))
    if kind == "date":
        return -F.unix_date(c).cast("long")
    if kind in ("byte", "short", "integer", "long", "float", "double") or kind.startswith("decimal"):
        return -c
    raise TypeError(f"descending order on {kind} column {name!r} is not supported as a key")


def sort_key(df: DataFrame, order: list[str]) -> Column:
    """A struct that compares like the order (nulls last), for ``min_by``/``min``."""
    fields = []
    for i, (name, asc) in enumerate(parse(order)):
        fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append((F.col(name) if asc else _descending_value(df, name)).alias(f"v{i}"))
    return F.struct(*fields)
