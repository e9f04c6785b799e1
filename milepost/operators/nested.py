"""Grouping into records and lists, and reshaping nested values.

Every nesting is a grouped aggregation of structs (combined map-side) with a
sorted result, so the order of records never depends on partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milepost.operators import windows
from milepost.operators.ordering import sort_exprs, sort_key
from milepost.session import saved


def group_extremes(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Minimum and maximum of ``column`` per group."""
    return df.groupBy(*keys).agg(F.min(column).alias(f"min_{column}"), F.max(column).alias(f"max_{column}"))


def join_labels(df: DataFrame, keys: list[str], label: str, sep: str = ", ", distinct: bool = True,
                out: str | None = None) -> DataFrame:
    """Labels of each group, trimmed, blanks dropped, sorted and joined."""
    t = F.trim(F.col(label))
    values = F.collect_set(F.when(t != "", t)) if distinct else F.collect_list(F.when(t != "", t))
    return df.groupBy(*keys).agg(F.array_join(F.array_sort(values), sep).alias(out or f"{label}s"))


def collapse_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the first non-null value of every other column in ``order``."""
    rank = sort_key(df, order)
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.min(F.when(F.col(c).isNotNull(), F.struct(rank.alias("k"), F.col(c).alias("v"))))
                                   ["v"].alias(c) for c in others])


def sort_rows(df: DataFrame, order: list[str], limit: int | None = None) -> DataFrame:
    """Sort by several keys, nulls last in both directions; optionally the first rows."""
    out = df.orderBy(*sort_exprs(order))
    return out.limit(limit) if limit is not None else out


def nest_records(df: DataFrame, keys: list[str], columns: list[str], out: str,
                 order: list[str] | None = None) -> DataFrame:
    """Per key, a list of records of ``columns`` sorted by ``order`` (default:
    the columns themselves)."""
    order = order or columns
    entry = F.struct(F.struct(*[F.col(c) for c in order]).alias("_o"), F.struct(*[F.col(c) for c in columns])
                     .alias("_r"))
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("_l")).select(
        *keys, F.transform("_l", lambda e: e["_r"]).alias(out))


def by_length(df: DataFrame, keys: list[str], size: int) -> tuple[DataFrame, DataFrame]:
    """The rows of groups of at most ``size`` rows, and those of longer groups. The rows are written once."""
    rows = saved(df, "groups")
    longer = rows.groupBy(*[F.col(k).alias("_of_" + k) for k in keys]).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > size)
    same = [F.col(k).eqNullSafe(F.col("_of_" + k)) for k in keys]
    longer = F.broadcast(longer.drop("_size"))  # one for every ``size`` rows at most
    return rows.join(longer, same, "left_anti"), rows.join(longer, same, "left_semi")


def in_parts(df: DataFrame, keys: list[str], order: list[str], size: int, out: str = "part") -> DataFrame:
    """Each row with the number, from 0, of its part of the group's list in ``order``: ``size`` rows make a part.

    Lists grouped by part as well stay short, however many rows a key has.
    Only groups that need several parts are put in order.
    """
    whole, longer = by_length(df, keys, size)
    numbered = windows.number_rows(longer, keys, order, name=out).withColumn(out, F.floor((F.col(out) - 1) / size).cast("int"))
    return whole.withColumn(out, F.lit(0)).unionByName(numbered)


def nest_levels(df: DataFrame, levels: list[tuple[list[str], str]], leaf: list[str]) -> DataFrame:
    """A tree built innermost first: ``levels`` lists, from the outside in, the
    columns identifying a node and the name of its child list; ``leaf`` the
    columns of the innermost records. Example: [(["program"], "projects"),
    (["project_code", "stage"], "milestones")] with leaf ["milestone", "date"]."""
    out, record = df, leaf
    for i in range(len(levels) - 1, -1, -1):
        outer = [k for keys, _ in levels[:i] for k in keys]
        own, name = levels[i]
        out = nest_records(out, outer + own, record, name)
        record = own + [name]
    return out


def first_record(df: DataFrame, keys: list[str], columns: list[str], order: list[str], out: str) -> DataFrame:
    """A key's first row (in ``order``) as one record; null when all its fields are blank."""
    rank = sort_key(df, order)
    rec = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.min_by(rec, rank).alias(out))
    present = reduce(lambda a, b: a | b, [F.col(f"{out}.{c}").isNotNull() & (F.col(f"{out}.{c}").cast("string") != "")
                                          for c in columns])
    return picked.withColumn(out, F.when(present, F.col(out)))


def _integerize(dtype: T.DataType, c: Column, path: str, text: set[str]) -> Column:
    if isinstance(dtype, (T.FloatType, T.DoubleType)) or isinstance(dtype, T.StringType) and path in text:
        return c.try_cast("long")
    if isinstance(dtype, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[_integerize(f.dataType, c[f.name], f"{path}.{f.name}", text).alias(f.name)
                                                for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda e: _integerize(dtype.elementType, e, path, text))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda _, v: _integerize(dtype.valueType, v, path, text))
    return c


def integerize_nested(df: DataFrame, columns: list[str] | None = None, text: list[str] | None = None) -> DataFrame:
    """Numbers with decimals become integers, cut toward zero, at every depth of the named columns.

    ``text`` lists the paths (``column.field``) of texts that hold integers and
    become such too; what is no number there becomes null.
    """
    chosen, paths = columns or df.columns, set(text or [])
    return df.select(*[_integerize(f.dataType, F.col(f.name), f.name, paths).alias(f.name) if f.name in chosen
                       else F.col(f.name) for f in df.schema.fields])


def flatten_children(df: DataFrame, keep: list[str], children: str, prefix: str = "child_") -> DataFrame:
    """One row per element of the array column ``children`` (with its 0-based
    position), element fields prefixed; rows without children keep one row."""
    elem = df.schema[children].dataType.elementType
    rows = df.select(*keep, F.posexplode_outer(F.when(F.size(children) > 0, F.col(children)))
                     .alias("position", "_c"))
    return rows.select(*keep, "position", *[F.col(f"_c.{f.name}").alias(prefix + f.name) for f in elem.fields])


def split_labels(c: Column, sep: str = ",", mode: str = "explode") -> Column:
    """Split a delimited list into trimmed, non-empty items; ``mode='explode'``
    gives one row per item, ``'distinct'`` the list without repeats, joined."""
    items = F.filter(F.transform(F.split(c, sep), lambda x: F.trim(x)), lambda x: x != "")
    if mode == "explode":
        return F.explode(items)
    if mode == "distinct":
        return F.array_join(F.array_distinct(items), sep)
    raise ValueError(f"unknown mode {mode!r}")


def coerce_numbers(c: Column, mode: str = "floor", default: float | None = None) -> Column:
    """``floor``: whole numbers; ``truncate``: fill with ``default`` then cut
    toward zero; ``parse``: text to double, null when it does not parse."""
    if mode == "floor":
        return F.floor(c)
    if mode == "truncate":
        filled = F.coalesce(c, F.lit(default if default is not None else 0))
        return filled.cast("double").cast("long")
    if mode == "parse":
        return F.trim(c.cast("string")).try_cast("double")
    raise ValueError(f"unknown mode {mode!r}")


def guid_from_url(url: Column, segment: int = -2) -> Column:
    """A GUID taken from one segment of a URL path (default: the next to last)."""
    parts = F.split(F.regexp_replace(url, r"[?#].*$", ""), "/")
    return F.element_at(parts, segment)


def version_after(c: Column, sep: str = "_") -> Column:
    """The part after the first separator (up to the next one), or null without one."""
    return F.when(F.locate(sep, c) > 0, F.split(c, sep).getItem(1))


def code_stem(c: Column) -> Column:
    """A code without its last character."""
    return F.substring(c, F.lit(1), F.length(c) - 1)


def presentation_id(code: Column, label: Column, date: Column) -> Column:
    """Code, label and the date's year concatenated."""
    return F.concat(code, label, F.date_format(date, "yyyy"))
