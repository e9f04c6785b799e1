"""Per-group ordering operators: first row, numbering, anchors, lags, fills.

Group-wise work is written so that no group has to fit in one task: a first
row per key is a partial ``min_by`` aggregation (combined map-side), values
from an anchor row are joined back (adaptive execution splits a skewed join
partition), and row numbers are counted within pieces of the order and then
shifted by the sizes of the pieces before.
Other plain windows run only over inputs already reduced to a bounded number
of rows per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.dates import fractional_months
from milepost.operators.ordering import sort_exprs, sort_key
from milepost.session import saved


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the first in ``order`` (nulls last), all columns kept."""
    payload = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(F.min_by(F.struct(*payload), sort_key(df, order)).alias("_first")))
    return picked.select(*keys, "_first.*").select(*df.columns)


def rows_at_minimum(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Every row tied at its group's non-null minimum of ``column``."""
    mins = df.groupBy(*[F.col(k).alias("_mk_" + k) for k in keys]).agg(F.min(column).alias("_min"))
    cond = [F.col(k).eqNullSafe(F.col("_mk_" + k)) for k in keys] + [F.col(column) == F.col("_min")]
    return df.join(mins, on=cond, how="left_semi")


def in_pieces(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The rows cut into pieces of even size by a sample of their order, with the number of each one's ``_piece``.

    Each piece holds the rows between two places of the whole order, whatever
    the values are. They are written once, as a second sample would cut them elsewhere.
    """
    ranged = df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys], *sort_exprs(order))
    return saved(ranged.withColumn("_piece", F.spark_partition_id()), "pieces")


def number_rows(df: DataFrame, keys: list[str], order: list[str], name: str = "rn", short: bool = False) -> DataFrame:
    """Add a 1-based row number per key group in ``order`` (which must be total).

    Rows are numbered within pieces of the table, and the sizes of the group's
    earlier pieces are added, so a group that holds much of the table is
    numbered by many tasks. With no keys the whole table is one group. Groups
    known to be ``short`` are numbered by one task each, where the rows are.
    """
    if short:
        return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_exprs(order))).cast("long"))
    rows = in_pieces(df, keys, order)
    held = [*keys, "_piece"]
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a piece can have begun in an earlier one, so there are fewer offsets than pieces.
    offsets = (rows.groupBy(*held).agg(F.count(F.lit(1)).alias("_size")).withColumn("_offset", F.sum("_size").over(before))
               .where("_offset > 0").select(*[F.col(c).alias("_of_" + c) for c in held], "_offset"))
    same = [F.col(c).eqNullSafe(F.col("_of_" + c)) for c in held]
    within = F.row_number().over(Window.partitionBy(*held).orderBy(*sort_exprs(order)))
    return (rows.withColumn("_within", within).join(F.broadcast(offsets), on=same, how="left")
            .select(*df.columns, (F.coalesce("_offset", F.lit(0)) + F.col("_within")).cast("long").alias(name)))


def number_repeats(df: DataFrame, keys: list[str], label: str, order: list[str],
                   out: str = "label", short: bool = False) -> DataFrame:
    """Repeated names within a group become ``X``, ``X1``, ``X2`` in ``order``; ``short`` as in ``number_rows``."""
    numbered = number_rows(df, keys + [label], order, name="_rep", short=short)
    return numbered.withColumn(
        out, F.when(F.col("_rep") == 1, F.col(label))
        .otherwise(F.concat(F.col(label), (F.col("_rep") - 1).cast("string")))).drop("_rep")


def anchor_values(df: DataFrame, keys: list[str], event: str, anchors: dict[str, list[str]],
                  order: list[str] | None = None) -> DataFrame:
    """Per key, the values held on the row of each named anchor event.

    ``anchors`` maps an event name to the columns wanted from its row; the
    output has the keys plus ``<event>:<column>`` columns. All anchors come
    from one grouped aggregation (combined map-side). If a key has several
    rows of an anchor event, the first in ``order`` is used (any, without).
    """
    order = order or keys
    key_struct = sort_key(df, order)
    aggs = []
    for name, cols in anchors.items():
        picked = F.min_by(F.struct(*[F.col(c).alias(c) for c in cols]),
                          F.when(F.col(event) == F.lit(name), key_struct))
        aggs.append(picked.alias(name))
    grouped = df.groupBy(*[F.col(k).alias("_ak_" + k) for k in keys]).agg(*aggs)
    return grouped.select(*["_ak_" + k for k in keys],
                          *[F.col(f"`{name}`.`{c}`").alias(f"{name}:{c}")
                            for name, cols in anchors.items() for c in cols])


def with_anchors(df: DataFrame, keys: list[str], event: str, anchors: dict[str, list[str]],
                 order: list[str] | None = None) -> DataFrame:
    """Left-join each row to its key's anchor values (``<event>:<column>``)."""
    values = anchor_values(df, keys, event, anchors, order)
    cond = [F.col(k) == F.col("_ak_" + k) for k in keys]
    return df.join(values, on=cond, how="left").drop(*["_ak_" + k for k in keys])


def _drop_anchor_columns(df: DataFrame, anchors: dict[str, list[str]]) -> DataFrame:
    return df.drop(*[f"{name}:{c}" for name, cols in anchors.items() for c in cols])


def _a(anchor: str, column: str) -> Column:
    return F.col(f"`{anchor}:{column}`")


def after_anchor(event: str, anchor: str, date: str) -> Column:
    """True on rows that are not the anchor and are dated on or after it."""
    return (~F.col(event).eqNullSafe(F.lit(anchor))) & (F.col(date) >= _a(anchor, date))


def fill_from_anchor(df: DataFrame, keys: list[str], event: str, anchor: str, column: str,
                     order: list[str] | None = None, after_only: str | None = None) -> DataFrame:
    """Fill nulls in ``column`` with the value on the key's anchor row.

    By default every row is filled; with ``after_only`` naming a date column
    only rows dated on or after the anchor are.
    """
    spec = {anchor: list(dict.fromkeys([column] + ([after_only] if after_only else [])))}
    joined = with_anchors(df, keys, event, spec, order)
    fill = F.coalesce(F.col(column), _a(anchor, column))
    if after_only:
        fill = F.when(F.col(after_only) >= _a(anchor, after_only), fill).otherwise(F.col(column))
    return _drop_anchor_columns(joined.withColumn(column, fill), spec)


def anchor_measures(df: DataFrame, keys: list[str], event: str, date: str,
                    measures: dict[str, tuple[str, str | None, str]], order: list[str] | None = None) -> DataFrame:
    """Several anchor-relative measures from one anchor aggregation and one join.

    ``measures`` maps an output column to (anchor event, row column, anchor
    column): the output is ``row column - anchor's column`` in fractional
    months, or the anchor's value itself without a row column. Each is null on its anchor's row, on rows undated or dated before
    that anchor, and for keys without it. This one function expresses the
    variance to an anchor value, the time elapsed since the anchor's own date,
    the time since a milestone date held on the anchor row, and the value as it
    stood at the anchor.
    """
    spec: dict[str, list[str]] = {}
    for anchor, _, acol in measures.values():
        spec.setdefault(anchor, [date])
        if acol not in spec[anchor]:
            spec[anchor].append(acol)
    joined = with_anchors(df, keys, event, spec, order)
    out = joined.withColumns({
        name: F.when(after_anchor(event, anchor, date),
                     fractional_months(F.col(rcol), _a(anchor, acol)) if rcol else _a(anchor, acol))
        for name, (anchor, rcol, acol) in measures.items()})
    return _drop_anchor_columns(out, spec)


def with_previous(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Each row with ``_p_<column>``, the values on the row before it within its key, or null on the first.

    The previous row is found by joining row numbers, which keeps a large group
    spread over many tasks.
    """
    numbered = number_rows(df, keys, order, name="_rn")
    prev = numbered.select(*[F.col(k).alias("_pk_" + k) for k in keys], (F.col("_rn") + 1).alias("_prn"),
                           *[F.col(c).alias("_p_" + c) for c in columns])
    cond = [F.col(k).eqNullSafe(F.col("_pk_" + k)) for k in keys] + [F.col("_rn") == F.col("_prn")]
    return numbered.join(prev, on=cond, how="left").select(*df.columns, *["_p_" + c for c in columns])


def change_from_previous(df: DataFrame, keys: list[str], order: list[str],
                         columns: dict[str, str]) -> DataFrame:
    """``out = value - previous row's value`` within a key in ``order``.

    Date columns give fractional months (days / 30.42), numbers a plain difference.
    """
    srcs = list(dict.fromkeys(columns.values()))

    def diff(src: str) -> Column:
        kind = df.schema[src].dataType.typeName()
        if kind in ("timestamp", "timestamp_ntz", "date"):
            return fractional_months(F.col(src), F.col("_p_" + src))
        return F.col(src) - F.col("_p_" + src)

    return with_previous(df, keys, order, srcs).withColumns({out: diff(src) for out, src in columns.items()}) \
        .drop(*["_p_" + c for c in srcs])


def backfill(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Fill nulls from the nearest later row (in ``order``) that has a value.

    Meant for inputs with a handful of rows per key (for example one row per
    plan type), so a window per key is cheap.
    """
    reversed_order = [o[1:] if o.startswith("-") else "-" + o for o in order]
    w = (Window.partitionBy(*keys).orderBy(*sort_exprs(reversed_order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in columns})
