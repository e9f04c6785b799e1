"""Unions, distinct rows and key comparisons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_sources(frames: list[DataFrame], tag: str | None = None,
                  labels: list[str] | None = None) -> DataFrame:
    """Union all by column name; absent columns are null; optional source tag."""
    if not frames:
        raise ValueError("union_sources needs at least one table")
    if tag:
        frames = [f.withColumn(tag, F.lit(label)) for f, label in zip(frames, labels, strict=True)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_common(frames: list[DataFrame]) -> DataFrame:
    """Union all over the columns every table has, in the first table's order."""
    common = [c for c in frames[0].columns if all(c in f.columns for f in frames[1:])]
    return reduce(lambda a, b: a.unionByName(b), [f.select(*common) for f in frames])


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return (df.select(*columns) if columns else df).distinct()


def compare_keys(left: DataFrame, right: DataFrame, keys: list[str],
                 labels: tuple[str, str, str] = ("both", "left only", "right only"),
                 out: str = "side") -> DataFrame:
    """Each distinct key of either side, labelled by where it occurs.

    One full join of the two distinct key sets: each side is reduced first,
    so the join sees one row per key.
    """
    lk = left.select(*keys).distinct().withColumn("_l", F.lit(True))
    rk = right.select(*keys).distinct().withColumn("_r", F.lit(True))
    j = lk.join(rk, on=keys, how="full")
    return j.select(*keys, F.when(F.col("_l") & F.col("_r"), F.lit(labels[0]))
                    .when(F.col("_l"), F.lit(labels[1])).otherwise(F.lit(labels[2])).alias(out))
