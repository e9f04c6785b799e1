"""Wide and long reshaping of milestone tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def wide_name(milestone: str, measure: str) -> str:
    """``'Phase 3 Start', 'FORECAST'`` -> ``'PHASE_3_START_FORECAST'``."""
    return f"{milestone.replace(' ', '_').upper()}_{measure}"


def pivot_milestones(df: DataFrame, keys: list[str], name: str, measures: dict[str, str],
                     names: list[str]) -> DataFrame:
    """Minimum of each measure per key and listed name, taken independently.

    ``measures`` maps a suffix to a value column, e.g. {'FORECAST':
    'plan_finish', 'PERCENT': 'pct_complete'}. Columns come out in ``names``
    order. This is one grouped aggregation with conditional minimums, so it
    combines map-side and a large key costs no more than a small one. Every
    key with any row gets an output row.
    """
    aggs = [F.min(F.when(F.col(name) == F.lit(n), F.col(src))).alias(wide_name(n, suffix))
            for n in names for suffix, src in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


def spread_occurrences(df: DataFrame, keys: list[str], name: str, measures: dict[str, str],
                       names: list[str]) -> DataFrame:
    """One sparse wide row per input row whose name is listed; no aggregation."""
    cols = [F.when(F.col(name) == F.lit(n), F.col(src)).alias(wide_name(n, suffix))
            for n in names for suffix, src in measures.items()]
    return df.where(F.col(name).isin(names)).select(*keys, *cols)


def unpivot_columns(df: DataFrame, ids: list[str], labels: dict[str, str], name: str,
                    value: str) -> DataFrame:
    """Wide to long with a display label per column; null values are kept."""
    return df.unpivot(ids, list(labels), name, value) \
        .withColumn(name, F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
                    [F.col(name)])
