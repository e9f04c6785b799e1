"""Joins used by the reports: corrections, force lists, lookups, as-of matches.

None of these hints a join strategy for tables that grow with the data; the
planner broadcasts a side only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-plans with
measured sizes (and splits skewed partitions), so every join keeps a
sort-merge path for sides that turn out large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.common import folded
from milepost.operators.windows import keep_first


def key_condition(left: DataFrame, right: DataFrame, keys: list[str] | dict[str, str],
                  null_safe: bool = False) -> Column:
    pairs = keys.items() if isinstance(keys, dict) else [(k, k) for k in keys]
    parts = [(left[a].eqNullSafe(right[b]) if null_safe else left[a] == right[b]) for a, b in pairs]
    return reduce(lambda x, y: x & y, parts)


def join_tables(left: DataFrame, right: DataFrame, on: list[str] | dict[str, str], how: str = "inner",
                suffixes: tuple[str, str] = ("_x", "_y"), null_safe: bool = False) -> DataFrame:
    """Equi-join on shared or renamed keys; other clashing names get suffixes.

    Shared key columns appear once (coalesced for full joins).
    """
    pairs = list(on.items()) if isinstance(on, dict) else [(k, k) for k in on]
    lkeys = {a for a, _ in pairs}
    rkeys = {b for _, b in pairs}
    clash = (set(left.columns) - lkeys) & (set(right.columns) - rkeys)
    cond = key_condition(left, right, dict(pairs), null_safe)
    joined = left.join(right, cond, how)
    out = []
    for a, b in pairs:
        if a == b:
            if how in ("full", "outer", "full_outer"):
                out.append(F.coalesce(left[a], right[b]).alias(a))
            elif how in ("right", "right_outer"):
                out.append(right[b].alias(a))
            else:
                out.append(left[a].alias(a))
        else:
            out.extend([left[a], right[b]])
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    out += [left[c].alias(c + suffixes[0]) if c in clash else left[c]
            for c in left.columns if c not in lkeys]
    out += [right[c].alias(c + suffixes[1]) if c in clash else right[c]
            for c in right.columns if c not in rkeys]
    return joined.select(*out)


def join_all(frames: list[DataFrame], on: list[str], how: str = "inner") -> DataFrame:
    """Fold a list of tables with the same join; refuses an empty list."""
    if not frames:
        raise ValueError("join_all needs at least one table")
    return reduce(lambda a, b: join_tables(a, b, on, how), frames)


def first_patch(patch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first patch row per key (rows with a null key match nothing)."""
    usable = patch
    for k in keys:
        usable = usable.where(F.col(k).isNotNull())
    return keep_first(usable, keys, order)


def override_values(df: DataFrame, patch: DataFrame, keys: list[str], order: list[str],
                    columns: list[str] | None = None) -> DataFrame:
    """Non-null cells of the first patch row per key replace the row's values.

    Only columns both tables share are patched; patch rows without a matching
    row insert nothing. Applying the same patch twice changes nothing more.
    """
    shared = [c for c in (columns or df.columns) if c in patch.columns and c not in keys]
    first = first_patch(patch.select(*keys, *shared, *[o.lstrip("-") for o in order
                                                        if o.lstrip("-") not in shared + keys]),
                        keys, order)
    first = first.select(*[F.col(k).alias("_pk_" + k) for k in keys],
                         *[F.col(c).alias("_p_" + c) for c in shared])
    joined = df.join(first, on=[F.col(k) == F.col("_pk_" + k) for k in keys], how="left")
    return joined.select(*[F.coalesce(F.col("_p_" + c), F.col(c)).alias(c) if c in shared else F.col(c)
                           for c in df.columns])


def blank_values(df: DataFrame, patch: DataFrame, keys: list[str], order: list[str],
                 columns: list[str]) -> DataFrame:
    """For a matched key, a null patch cell erases the value; others change nothing."""
    first = first_patch(patch.select(*keys, *columns, *[o.lstrip("-") for o in order
                                                         if o.lstrip("-") not in columns + keys]),
                        keys, order)
    first = first.select(*[F.col(k).alias("_pk_" + k) for k in keys], F.lit(True).alias("_matched"),
                         *[F.col(c).alias("_p_" + c) for c in columns])
    joined = df.join(first, on=[F.col(k) == F.col("_pk_" + k) for k in keys], how="left")
    return joined.select(*[
        F.when(F.col("_matched") & F.col("_p_" + c).isNull(), F.lit(None).cast(df.schema[c].dataType))
        .otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in df.columns])


def batch_update(df: DataFrame, updates: DataFrame, key: str, order: list[str],
                 columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Apply the winning update per key to ``columns``, blanks included.

    The update first in ``order`` wins (pass a descending order for "last
    update wins"). Returns (updated table, update keys that match no row).
    """
    extra = [o.lstrip("-") for o in order if o.lstrip("-") not in columns + [key]]
    win = keep_first(updates.where(F.col(key).isNotNull()).select(key, *columns, *extra), [key], order)
    win = win.select(F.col(key).alias("_uk"), F.lit(True).alias("_matched"),
                     *[F.col(c).alias("_u_" + c) for c in columns])
    joined = df.join(win, on=F.col(key) == F.col("_uk"), how="left")
    updated = joined.select(*[F.when(F.col("_matched"), F.col("_u_" + c)).otherwise(F.col(c)).alias(c)
                              if c in columns else F.col(c) for c in df.columns])
    misses = win.join(df.select(F.col(key).alias("_dk")), on=F.col("_uk") == F.col("_dk"),
                      how="left_anti").select(F.col("_uk").alias(key))
    return updated, misses


def directive_flags(force: DataFrame, key: str, directive: str = "force") -> DataFrame:
    """Per key, whether it is listed ``in`` and/or ``out`` (trimmed, case-blind)."""
    d = folded(directive)
    return force.groupBy(key).agg(F.bool_or(d == "in").alias("_in"), F.bool_or(d == "out").alias("_out"))


def force_in_out(df: DataFrame, force: DataFrame, key: str, eligible: Column,
                 directive: str = "force") -> DataFrame:
    """Eligible rows not forced out, plus ineligible rows forced in (out wins).

    Adds ``how``: 'eligible' or 'forced in'.
    """
    flags = directive_flags(force.where(F.col(key).isNotNull()), key, directive) \
        .withColumnRenamed(key, "_fk")
    joined = df.join(flags, on=F.col(key) == F.col("_fk"), how="left")
    is_in = F.coalesce(F.col("_in"), F.lit(False))
    is_out = F.coalesce(F.col("_out"), F.lit(False))
    ok = F.coalesce(eligible, F.lit(False))
    kept = joined.where(~is_out & (ok | is_in))
    return kept.select(*df.columns,
                       F.when(ok, F.lit("eligible")).otherwise(F.lit("forced in")).alias("how"))


def out_lists(force: DataFrame, keys: tuple[str, str], directive: str = "force") -> DataFrame:
    out = force.where(folded(directive) == "out")
    return out.select(*keys)


def force_out_flags(df: DataFrame, force: DataFrame, keys: tuple[str, str] = ("project_code", "baseline_event"),
                    directive: str = "force") -> DataFrame:
    """Add ``dropped_independent`` and ``dropped_pairs`` for an out list.

    Independent: the row's first key is some out row's and its second key is
    some (possibly other) out row's. Pairs: one out row has both. Null list
    values match nothing.
    """
    a, b = keys
    out = out_lists(force, keys, directive)
    firsts = out.where(F.col(a).isNotNull()).select(a).distinct().withColumn("_fa", F.lit(True))
    seconds = out.where(F.col(b).isNotNull()).select(b).distinct().withColumn("_fb", F.lit(True))
    pairs = (out.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(a, b).distinct()
             .withColumn("_fp", F.lit(True)))
    j = df.join(firsts, on=a, how="left").join(seconds, on=b, how="left").join(pairs, on=[a, b], how="left")
    return j.select(*df.columns,
                    (F.coalesce(F.col("_fa"), F.lit(False)) & F.coalesce(F.col("_fb"), F.lit(False)))
                    .alias("dropped_independent"),
                    F.coalesce(F.col("_fp"), F.lit(False)).alias("dropped_pairs"))


def force_out_pairs(df: DataFrame, force: DataFrame, keys: tuple[str, str] = ("project_code", "baseline_event"),
                    match: str = "independent", directive: str = "force") -> DataFrame:
    """Drop rows on the out list, by independent membership or exact pairs."""
    flagged = force_out_flags(df, force, keys, directive)
    col = "dropped_independent" if match == "independent" else "dropped_pairs"
    return flagged.where(~F.col(col)).select(*df.columns)


def lookup_with_default(df: DataFrame, lookup: DataFrame, keys: list[str], value: str,
                        fallback: dict[str, str], out: str | None = None) -> DataFrame:
    """Exact match on ``keys``, else the row matching ``fallback`` overrides.

    ``fallback`` maps key columns to constants (e.g. {'fip_fih': 'FIP'}): the
    lookup row with the same other keys and those constants. An exact match
    with a null value stays null. ``lookup`` is a small control table.
    """
    out = out or value
    exact = lookup.select(*[F.col(k).alias("_e_" + k) for k in keys],
                          F.col(value).alias("_e_v"), F.lit(True).alias("_e_hit"))
    fb = lookup
    for k, v in fallback.items():
        fb = fb.where(F.col(k) == F.lit(v))
    other = [k for k in keys if k not in fallback]
    if not other:
        raise ValueError("fallback must leave at least one key to match on")
    fb = keep_first(fb.select(*other, value), other, other)
    fb = fb.select(*[F.col(k).alias("_f_" + k) for k in other], F.col(value).alias("_f_v"))
    j = df.join(exact, on=reduce(lambda x, y: x & y,
                                               [df[k] == exact["_e_" + k] for k in keys]), how="left")
    j = j.join(fb, on=reduce(lambda x, y: x & y, [j[k] == fb["_f_" + k] for k in other]),
               how="left")
    return j.select(*df.columns, F.when(F.col("_e_hit"), F.col("_e_v")).otherwise(F.col("_f_v")).alias(out))


def new_rows(df: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is not yet in ``known``."""
    return df.join(known.select(*keys).distinct(), on=keys, how="left_anti")


def flag_exists(df: DataFrame, other: DataFrame, key: str, out: str, other_key: str | None = None,
                yes: str = "Y", no: str = "N") -> DataFrame:
    """``out`` is ``yes`` when ``other`` has at least one row with the row's key."""
    ok = other_key or key
    keys = other.select(F.col(ok).alias("_fk")).where(F.col("_fk").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    j = df.join(keys, on=F.col(key) == F.col("_fk"), how="left")
    return j.select(*df.columns,
                    F.when(F.col("_hit"), F.lit(yes)).otherwise(F.lit(no)).alias(out))


def flag_transitioned(df: DataFrame, key: str = "project_code", predecessor: str = "discovery_code",
                      out: str = "transitioned") -> DataFrame:
    """``Y`` when the row's code is some row's predecessor code, else ``N``."""
    return flag_exists(df, df, key, out, other_key=predecessor)


def borrow_from_sibling(df: DataFrame, key: str, kind: str, donor: str, receiver: str,
                        columns: list[str]) -> DataFrame:
    """Receiver rows take ``columns`` from the donor row of the same key, even null.

    Keys with only a donor row gain a receiver row. Returns receiver rows.
    """
    d = df.where(F.col(kind) == donor).select(key, *[F.col(c).alias("_d_" + c) for c in columns],
                                              F.lit(True).alias("_has_donor"))
    r = df.where(F.col(kind) == receiver)
    j = r.join(d, on=key, how="full")
    keep = [c for c in df.columns if c not in columns and c not in (key, kind)]
    return j.select(key, F.lit(receiver).alias(kind), *keep,
                    *[F.col("_d_" + c).alias(c) for c in columns]).select(*df.columns)


def truncate_projection(df: DataFrame, keys: list[str], date: str, curve: str, events_col: str,
                        events: list[str], planned: str = "Planned", projected: str = "Projected") -> DataFrame:
    """Cut projected points after the last planned date of the same curve.

    For the listed events, a projected row survives only if dated on or before
    its group's latest planned date; groups with no dated plan lose all
    projected rows. Other rows pass unchanged.
    """
    limits = (df.where((F.col(curve) == planned) & F.col(events_col).isin(events))
              .groupBy(*[F.col(k).alias("_tk_" + k) for k in keys]).agg(F.max(date).alias("_plan_end")))
    j = df.join(limits, on=[F.col(k).eqNullSafe(F.col("_tk_" + k)) for k in keys], how="left") \
        .select(*df.columns, "_plan_end")
    governed = F.coalesce(F.col(events_col).isin(events) & (F.col(curve) == projected), F.lit(False))
    keep = ~governed | F.coalesce(F.col(date) <= F.col("_plan_end"), F.lit(False))
    return j.where(keep).drop("_plan_end")


def asof_snapshot_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str, right_ts: str,
                       how: str = "inner") -> DataFrame:
    """Attach every right row of the nearest snapshot time to each left row.

    Per key, the nearest snapshot is the first at or after the left time, else
    the latest before it. Undated snapshots are ignored. All right rows at
    that time are attached (ties survive). ``how='left'`` keeps left rows
    without a match (undated, or no dated snapshot) once with nulls.

    The snapshot times of a key are gathered in one list (snapshots are taken
    on a calendar, so it is short however many rows they have), and every left
    row picks its time from that list: no row waits for the others of its key.
    """
    rcols = [c for c in right.columns if c not in keys]
    clash = sorted(set(rcols) & set(left.columns))
    if clash:
        raise ValueError(f"columns on both sides: {clash}")
    calendar = right.where(F.col(right_ts).isNotNull()).groupBy(*[F.col(k).alias("_mk_" + k) for k in keys]) \
        .agg(F.collect_set(right_ts).alias("_times"))
    later = F.array_min(F.filter("_times", lambda t: t >= F.col(left_ts)))
    match = F.when(F.col(left_ts).isNotNull(), F.coalesce(later, F.array_max("_times")))
    join_how = "left" if how == "left" else "inner"
    lm = left.join(calendar, on=[F.col(k) == F.col("_mk_" + k) for k in keys], how=join_how) \
        .select(*left.columns, match.alias("_match"))
    if how != "left":
        lm = lm.where(F.col("_match").isNotNull())
    r = right.where(F.col(right_ts).isNotNull()).select(
        *[F.col(k).alias("_rk_" + k) for k in keys], F.col(right_ts).alias("_rt"),
        *[F.col(c).alias("_rv_" + c) for c in rcols])
    cond = [F.col(k) == F.col("_rk_" + k) for k in keys] + [F.col("_match") == F.col("_rt")]
    out = lm.join(r, on=cond, how=join_how)
    return out.select(*left.columns, *[F.col("_rv_" + c).alias(c) for c in rcols])
