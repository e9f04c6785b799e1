"""Baseline variance: how far each project's filing dates slipped per baseline.

The job merges the history and current baseline sources, drops current rows
on the out list, keeps one row per (project, baseline event), overlays the
first hand-kept correction per key, fills NDA dates from their MAA twins, and
derives seven cycle times plus variances against the DP3 and Actual PPS
baselines. Two long tables (reasons and milestone dates) are written beside
the wide one from the same corrected rows.

Plan shape: control tables (force list, corrections) are reduced to one row
per key with partial aggregation before they meet the baselines; the first
row per (project, event) is a ``min_by`` aggregation; anchor values are
joined back on the project key. No window runs over raw baseline rows.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.dates import cycle_months
from milepost.operators import joins, reshape, rules, sets, windows
from milepost.sources import writers
from milepost.session import saved, scratch_path
from milepost.tables import load

KEYS = ["project_code", "baseline_event"]
DATE_COLUMNS = ["baseline_date", "dp3", "pps", "phase_3_start", "lslv_nda_submission",
                "lslv_maa_submission", "nda_submission", "maa_submission", "nda_approval", "maa_approval"]
REASON_COLUMNS = ["pps_reason", "lslv_reason", "submission_reason", "pps_to_sub_reason"]

# NDA dates missing on a baseline are taken from their MAA twins; phase 3
# start falls back to PPS.
TWIN_FILLS = {
    "nda_submission": "maa_submission",
    "lslv_nda_submission": "lslv_maa_submission",
    "nda_approval": "maa_approval",
    "phase_3_start": "pps",
}

# Cycle times in report months: output column -> (start, end).
CYCLE_TIMES = {
    "ct_p3_nda_lslv": ("phase_3_start", "lslv_nda_submission"),
    "ct_p3_nda_sub": ("phase_3_start", "nda_submission"),
    "ct_p3_nda_appr": ("phase_3_start", "nda_approval"),
    "ct_p3_maa_sub": ("phase_3_start", "maa_submission"),
    "ct_nda_lslv_sub": ("lslv_nda_submission", "nda_submission"),
    "ct_maa_lslv_sub": ("lslv_maa_submission", "maa_submission"),
    "ct_nda_sub_appr": ("nda_submission", "nda_approval"),
}

# Long-table labels in output order.
REASON_LABELS = {
    "pps_reason": "PPS",
    "lslv_reason": "LSLV",
    "submission_reason": "Submission",
    "pps_to_sub_reason": "PPS to Submission",
}
MILESTONE_LABELS = {
    "phase_3_start": "Phase 3 Start",
    "lslv_nda_submission": "NDA LSLV",
    "nda_submission": "NDA Submission",
    "nda_approval": "NDA Approval",
    "maa_submission": "MAA Submission",
}

# Baseline columns a correction may patch (its own row_id and entry time are not data).
CORRECTED = ["baseline_date", "phase_3_start", "pps", "nda_submission", "maa_submission", "nda_approval",
             "pps_reason"]

FIRST_BASELINE_ORDER = ["baseline_date", "row_id"]
FIRST_CORRECTION_ORDER = ["entered_at", "row_id"]

WIDE_COLUMNS = ["project_code", "baseline_event", "baseline_date", "phase_3_start", "nda_submission",
                "nda_approval", "maa_submission", *CYCLE_TIMES, "var_nda_sub_dp3",
                "months_since_dp3", "months_since_pps"]


def select_baselines(baselines: DataFrame, corrections: DataFrame, force_list: DataFrame) -> DataFrame:
    """Force-out, one row per (project, event), corrections applied, twins filled."""
    flagged = joins.force_out_flags(baselines, force_list, ("project_code", "baseline_event"))
    kept = flagged.where(~((F.col("source") == "current") & F.col("dropped_independent"))) \
        .select(*baselines.columns)
    first = windows.keep_first(kept, KEYS, FIRST_BASELINE_ORDER)
    fixed = joins.override_values(first, corrections, KEYS, FIRST_CORRECTION_ORDER, CORRECTED)
    return fixed.withColumns({c: F.coalesce(F.col(c), F.col(twin)) for c, twin in TWIN_FILLS.items()})


def variance_table(selected: DataFrame) -> DataFrame:
    """The wide report: cycle times and variances against the DP3 and PPS anchors."""
    out = selected.withColumns({name: cycle_months(F.col(end), F.col(start))
                                for name, (start, end) in CYCLE_TIMES.items()})
    out = windows.anchor_measures(out, ["project_code"], "baseline_event", "baseline_date", {
        "var_nda_sub_dp3": ("DP3", "nda_submission", "nda_submission"),
        "months_since_dp3": ("DP3", "baseline_date", "baseline_date"),
        "months_since_pps": ("Actual PPS", "baseline_date", "baseline_date"),
    })
    return out.select(*WIDE_COLUMNS)


def reasons_long(selected: DataFrame) -> DataFrame:
    return reshape.unpivot_columns(selected, ["project_code", "baseline_event", "baseline_date"],
                                   REASON_LABELS, "reason_type", "reason")


def milestones_long(selected: DataFrame) -> DataFrame:
    return reshape.unpivot_columns(selected, ["project_code", "baseline_event"],
                                   MILESTONE_LABELS, "milestone", "milestone_date")


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (load(spark, tables_dir, "baselines"), load(spark, tables_dir, "corrections"),
            load(spark, tables_dir, "force_list"))


def baseline_variance(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the baseline report's three tables; returns the wide one, per project and baseline event."""
    paths = write_baseline_report(spark, tables_dir, target or scratch_path(spark, "baseline-report"))
    return spark.read.parquet(paths["baseline_variance"])


def baseline_reasons_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four slippage reasons per kept baseline, one row each (null reasons kept)."""
    return reasons_long(select_baselines(*_inputs(spark, tables_dir)))


def baseline_milestones_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five corrected milestone dates per kept baseline, one row each."""
    return milestones_long(select_baselines(*_inputs(spark, tables_dir)))


def write_baseline_report(spark: SparkSession, tables_dir: str, target_dir: str) -> dict[str, str]:
    """Write the wide, reasons and milestones tables from one corrected selection.

    The selection is stored once, so the three writes do not recompute
    the force-out, de-duplication and correction joins.
    """
    selected = saved(select_baselines(*_inputs(spark, tables_dir)), "baselines")
    paths = {
        "baseline_variance": f"{target_dir}/baseline_variance",
        "baseline_reasons_long": f"{target_dir}/baseline_reasons_long",
        "baseline_milestones_long": f"{target_dir}/baseline_milestones_long",
    }
    writers.write_table(variance_table(selected), paths["baseline_variance"])
    writers.write_table(reasons_long(selected), paths["baseline_reasons_long"])
    writers.write_table(milestones_long(selected), paths["baseline_milestones_long"])
    return paths


def write_empty_typed_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Create the wide report's table empty, with its schema, if it is absent."""
    target = target or scratch_path(spark, "baseline_report_empty")
    template = variance_table(select_baselines(*_inputs(spark, tables_dir)))
    writers.create_empty_table(template, target)
    return spark.read.parquet(target)


def baseline_plan_at_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filing plan as it stood at DP3, and the months since the dates held at DP3 and Actual PPS."""
    selected = select_baselines(*_inputs(spark, tables_dir))
    measures = {
        "pps_at_dp3": ("DP3", None, "phase_3_start"),
        "nda_sub_at_dp3": ("DP3", None, "nda_submission"),
        "months_since_dp3_date": ("DP3", "baseline_date", "dp3"),
        "months_since_pps_date": ("Actual PPS", "baseline_date", "phase_3_start"),
    }
    return windows.anchor_measures(selected, ["project_code"], "baseline_event", "baseline_date", measures) \
        .select(*KEYS, "baseline_date", *measures)


# --- KPI snapshots -------------------------------------------------------

KPI_SENTINELS = ["", "nan", "null", "00:00.0"]


def clean_kpi_le(c="kpi_le"):
    """Latest-estimate text trimmed; blanks and sentinel spellings become null."""
    t = F.trim(F.col(c))
    return F.when(F.lower(t).isin(KPI_SENTINELS), F.lit(None).cast("string")).otherwise(t)


def baseline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept baseline with every KPI row of its nearest snapshot."""
    selected = select_baselines(*_inputs(spark, tables_dir)).select(*KEYS, "baseline_date")
    kpis = load(spark, tables_dir, "kpi_snapshots").withColumn("kpi_le", clean_kpi_le())
    matched = joins.asof_snapshot_join(selected, kpis, ["project_code"], "baseline_date",
                                       "snapshot_date", how="inner")
    return matched.select("project_code", "baseline_event", "baseline_date", "snapshot_date",
                          "goal_kpi_number", "goal_status", "kpi_status", "kpi_le", "kpi_source")


def asof_kpi_join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-snapshot KPI rows for every raw baseline row, unmatched kept."""
    left = load(spark, tables_dir, "baselines", ["row_id", "project_code", "baseline_date"])
    kpis = load(spark, tables_dir, "kpi_snapshots",
                ["project_code", "snapshot_date", "goal_kpi_number", "kpi_status"])
    return joins.asof_snapshot_join(left, kpis, ["project_code"], "baseline_date", "snapshot_date",
                                    how="left")


# --- Single operators over the raw baselines -----------------------------

def force_out_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each baseline row with whether the out list drops it, both ways."""
    b = load(spark, tables_dir, "baselines", ["row_id", "project_code", "baseline_event"])
    return joins.force_out_flags(b, load(spark, tables_dir, "force_list"))


PATCHED = ["baseline_date", "phase_3_start", "pps", "nda_submission", "maa_submission", "nda_approval"]


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baselines with the first correction per key overlaid (non-null cells win)."""
    b = load(spark, tables_dir, "baselines", ["row_id", *KEYS, *PATCHED, "pps_reason"])
    return joins.override_values(b, load(spark, tables_dir, "corrections"), KEYS, FIRST_CORRECTION_ORDER,
                                 CORRECTED)


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every correction of a baseline still does when corrections are applied.

    ``outcome`` is 'no target' without a baseline for its key, 'overruled' when
    another correction is taken for that key, 'changes' when it alters a value,
    else 'no effect'. ``values_changed`` counts the values it alters.
    """
    corrections = load(spark, tables_dir, "corrections").where(F.col("baseline_event").isNotNull())
    targets = load(spark, tables_dir, "baselines", ["row_id", *KEYS, *CORRECTED]).dropDuplicates(["row_id"])
    taken = joins.first_patch(corrections, KEYS, FIRST_CORRECTION_ORDER).select(
        *KEYS, F.col("row_id").alias("_taken"), *[F.col(c).alias("_p_" + c) for c in CORRECTED])
    changed = reduce(operator.add, [(F.col("_p_" + c).isNotNull() & ~F.col("_p_" + c).eqNullSafe(F.col(c))).cast("long")
                                    for c in CORRECTED])
    effects = targets.join(taken, on=KEYS).groupBy(*KEYS).agg(F.first("_taken").alias("_taken"), F.sum(changed).alias("_changed"))
    outcome = rules.classify([(F.col("_taken").isNull(), "no target"), (F.col("_taken") != F.col("row_id"), "overruled"),
                              (F.col("_changed") > 0, "changes")], "no effect")
    return corrections.join(effects, on=KEYS, how="left").select(
        "row_id", *KEYS, outcome.alias("outcome"),
        F.when(F.col("_taken") == F.col("row_id"), F.col("_changed")).otherwise(0).cast("long").alias("values_changed"))


def blank_by_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baselines with values erased where the first correction holds a null."""
    b = load(spark, tables_dir, "baselines", ["row_id", *KEYS, *PATCHED])
    return joins.blank_values(b, load(spark, tables_dir, "corrections"), KEYS, FIRST_CORRECTION_ORDER,
                              PATCHED)


def fill_dp3_from_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null dp3 dates filled from the project's (first) DP3 baseline row."""
    b = load(spark, tables_dir, "baselines", ["row_id", *KEYS, "baseline_date", "dp3"])
    filled = windows.fill_from_anchor(b, ["project_code"], "baseline_event", "DP3", "dp3",
                                      order=FIRST_BASELINE_ORDER)
    return filled.select("row_id", *KEYS, "dp3")


def baseline_change_from_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of NDA submission against the previous distinct baseline, in months."""
    b = load(spark, tables_dir, "baselines").distinct() \
        .select("row_id", "project_code", "baseline_date", "nda_submission")
    return windows.change_from_previous(b, ["project_code"], ["baseline_date", "row_id"],
                                        {"change_months": "nda_submission"})


def union_baseline_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History and current rows unioned by name, tagged by source."""
    b = load(spark, tables_dir, "baselines")
    history = b.where(F.col("source") == "history").drop(*REASON_COLUMNS)
    current = b.where(F.col("source") == "current")
    tagged = sets.union_sources([history, current], tag="tag", labels=["history", "current"])
    return tagged.select("row_id", "project_code", "baseline_event", "baseline_date", "pps_reason", "tag")


# --- Reference SQL (DuckDB, tables registered as views by name) ---------

_SELECTION_SQL = """
out_rows AS (
  SELECT project_code, baseline_event FROM force_list WHERE lower(trim(force)) = 'out'
),
kept AS (
  SELECT * FROM baselines b
  WHERE NOT (b.source = 'current'
    AND b.project_code IN (SELECT project_code FROM out_rows WHERE project_code IS NOT NULL)
    AND b.baseline_event IN (SELECT baseline_event FROM out_rows WHERE baseline_event IS NOT NULL))
),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY project_code, baseline_event
                                 ORDER BY baseline_date ASC NULLS LAST, row_id) AS rn
    FROM kept) WHERE rn = 1
),
corr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY project_code, baseline_event
                                 ORDER BY entered_at, row_id) AS rn
    FROM corrections WHERE baseline_event IS NOT NULL) WHERE rn = 1
),
patched AS (
  SELECT f.row_id, f.project_code, f.baseline_event,
    coalesce(c.baseline_date, f.baseline_date) AS baseline_date,
    coalesce(c.pps, f.pps) AS pps, f.dp3,
    coalesce(c.phase_3_start, f.phase_3_start) AS phase_3_start,
    f.lslv_nda_submission, f.lslv_maa_submission,
    coalesce(c.nda_submission, f.nda_submission) AS nda_submission,
    coalesce(c.maa_submission, f.maa_submission) AS maa_submission,
    coalesce(c.nda_approval, f.nda_approval) AS nda_approval,
    f.maa_approval,
    coalesce(c.pps_reason, f.pps_reason) AS pps_reason,
    f.lslv_reason, f.submission_reason, f.pps_to_sub_reason
  FROM firsts f LEFT JOIN corr c
    ON f.project_code = c.project_code AND f.baseline_event = c.baseline_event
),
selected AS (
  SELECT * REPLACE (
    coalesce(nda_submission, maa_submission) AS nda_submission,
    coalesce(lslv_nda_submission, lslv_maa_submission) AS lslv_nda_submission,
    coalesce(nda_approval, maa_approval) AS nda_approval,
    coalesce(phase_3_start, pps) AS phase_3_start)
  FROM patched
)"""


def _ct(end: str, start: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0::DOUBLE) / 30.42"


def _fm(end: str, start: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 86400000000.0::DOUBLE) / 30.42"


BASELINE_VARIANCE_SQL = f"""
WITH {_SELECTION_SQL}
SELECT s.project_code, s.baseline_event, s.baseline_date, s.phase_3_start, s.nda_submission,
  s.nda_approval, s.maa_submission,
  {_ct('s.lslv_nda_submission', 's.phase_3_start')} AS ct_p3_nda_lslv,
  {_ct('s.nda_submission', 's.phase_3_start')} AS ct_p3_nda_sub,
  {_ct('s.nda_approval', 's.phase_3_start')} AS ct_p3_nda_appr,
  {_ct('s.maa_submission', 's.phase_3_start')} AS ct_p3_maa_sub,
  {_ct('s.nda_submission', 's.lslv_nda_submission')} AS ct_nda_lslv_sub,
  {_ct('s.maa_submission', 's.lslv_maa_submission')} AS ct_maa_lslv_sub,
  {_ct('s.nda_approval', 's.nda_submission')} AS ct_nda_sub_appr,
  CASE WHEN s.baseline_event <> 'DP3' AND s.baseline_date >= d.baseline_date
       THEN {_fm('s.nda_submission', 'd.nda_submission')} END AS var_nda_sub_dp3,
  CASE WHEN s.baseline_event <> 'DP3' AND s.baseline_date >= d.baseline_date
       THEN {_fm('s.baseline_date', 'd.baseline_date')} END AS months_since_dp3,
  CASE WHEN s.baseline_event <> 'Actual PPS' AND s.baseline_date >= p.baseline_date
       THEN {_fm('s.baseline_date', 'p.baseline_date')} END AS months_since_pps
FROM selected s
LEFT JOIN selected d ON d.project_code = s.project_code AND d.baseline_event = 'DP3'
LEFT JOIN selected p ON p.project_code = s.project_code AND p.baseline_event = 'Actual PPS'
"""

BASELINE_PLAN_AT_ANCHOR_SQL = f"""
WITH {_SELECTION_SQL}
SELECT s.project_code, s.baseline_event, s.baseline_date,
  CASE WHEN s.baseline_event <> 'DP3' AND s.baseline_date >= d.baseline_date THEN d.phase_3_start END AS pps_at_dp3,
  CASE WHEN s.baseline_event <> 'DP3' AND s.baseline_date >= d.baseline_date THEN d.nda_submission END AS nda_sub_at_dp3,
  CASE WHEN s.baseline_event <> 'DP3' AND s.baseline_date >= d.baseline_date
       THEN {_fm('s.baseline_date', 'd.dp3')} END AS months_since_dp3_date,
  CASE WHEN s.baseline_event <> 'Actual PPS' AND s.baseline_date >= p.baseline_date
       THEN {_fm('s.baseline_date', 'p.phase_3_start')} END AS months_since_pps_date
FROM selected s
LEFT JOIN selected d ON d.project_code = s.project_code AND d.baseline_event = 'DP3'
LEFT JOIN selected p ON p.project_code = s.project_code AND p.baseline_event = 'Actual PPS'
"""

BASELINE_REASONS_LONG_SQL = f"""
WITH {_SELECTION_SQL}
SELECT project_code, baseline_event, baseline_date, 'PPS' AS reason_type, pps_reason AS reason FROM selected
UNION ALL SELECT project_code, baseline_event, baseline_date, 'LSLV', lslv_reason FROM selected
UNION ALL SELECT project_code, baseline_event, baseline_date, 'Submission', submission_reason FROM selected
UNION ALL SELECT project_code, baseline_event, baseline_date, 'PPS to Submission', pps_to_sub_reason FROM selected
"""

BASELINE_MILESTONES_LONG_SQL = f"""
WITH {_SELECTION_SQL}
SELECT project_code, baseline_event, 'Phase 3 Start' AS milestone, phase_3_start AS milestone_date FROM selected
UNION ALL SELECT project_code, baseline_event, 'NDA LSLV', lslv_nda_submission FROM selected
UNION ALL SELECT project_code, baseline_event, 'NDA Submission', nda_submission FROM selected
UNION ALL SELECT project_code, baseline_event, 'NDA Approval', nda_approval FROM selected
UNION ALL SELECT project_code, baseline_event, 'MAA Submission', maa_submission FROM selected
"""

_KPI_MATCH_SQL = """
snaps AS (SELECT DISTINCT project_code, snapshot_date FROM kpi_snapshots WHERE snapshot_date IS NOT NULL),
wants AS (SELECT DISTINCT project_code, baseline_date FROM {left} WHERE baseline_date IS NOT NULL),
matched AS (
  SELECT w.project_code, w.baseline_date,
    coalesce(
      (SELECT min(s.snapshot_date) FROM snaps s
        WHERE s.project_code = w.project_code AND s.snapshot_date >= w.baseline_date),
      (SELECT max(s.snapshot_date) FROM snaps s
        WHERE s.project_code = w.project_code AND s.snapshot_date < w.baseline_date)) AS snap
  FROM wants w
)"""

BASELINE_KPIS_SQL = f"""
WITH {_SELECTION_SQL},
{_KPI_MATCH_SQL.format(left='selected')}
SELECT s.project_code, s.baseline_event, s.baseline_date, k.snapshot_date, k.goal_kpi_number,
  k.goal_status, k.kpi_status,
  CASE WHEN lower(trim(k.kpi_le)) IN ('', 'nan', 'null', '00:00.0') THEN NULL ELSE trim(k.kpi_le) END AS kpi_le,
  k.kpi_source
FROM selected s
JOIN matched m ON m.project_code = s.project_code AND m.baseline_date = s.baseline_date
JOIN kpi_snapshots k ON k.project_code = s.project_code AND k.snapshot_date = m.snap
"""

ASOF_KPI_JOIN_LEFT_SQL = f"""
WITH {_KPI_MATCH_SQL.format(left='baselines')}
SELECT b.row_id, b.project_code, b.baseline_date, k.snapshot_date, k.goal_kpi_number, k.kpi_status
FROM baselines b
LEFT JOIN matched m ON m.project_code = b.project_code AND m.baseline_date = b.baseline_date
LEFT JOIN kpi_snapshots k ON k.project_code = b.project_code AND k.snapshot_date = m.snap
"""

FORCE_OUT_PAIRS_SQL = """
WITH out_rows AS (SELECT project_code, baseline_event FROM force_list WHERE lower(trim(force)) = 'out')
SELECT b.row_id, b.project_code, b.baseline_event,
  (b.project_code IN (SELECT project_code FROM out_rows WHERE project_code IS NOT NULL)
   AND b.baseline_event IN (SELECT baseline_event FROM out_rows WHERE baseline_event IS NOT NULL))
   AS dropped_independent,
  EXISTS (SELECT 1 FROM out_rows o WHERE o.project_code = b.project_code
          AND o.baseline_event = b.baseline_event) AS dropped_pairs
FROM baselines b
"""

_FIRST_CORRECTION_SQL = """
corr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY project_code, baseline_event
                                 ORDER BY entered_at, row_id) AS rn
    FROM corrections WHERE baseline_event IS NOT NULL) WHERE rn = 1
)"""

APPLY_CORRECTIONS_SQL = f"""
WITH {_FIRST_CORRECTION_SQL}
SELECT b.row_id, b.project_code, b.baseline_event,
  coalesce(c.baseline_date, b.baseline_date) AS baseline_date,
  coalesce(c.phase_3_start, b.phase_3_start) AS phase_3_start,
  coalesce(c.pps, b.pps) AS pps,
  coalesce(c.nda_submission, b.nda_submission) AS nda_submission,
  coalesce(c.maa_submission, b.maa_submission) AS maa_submission,
  coalesce(c.nda_approval, b.nda_approval) AS nda_approval,
  coalesce(c.pps_reason, b.pps_reason) AS pps_reason
FROM baselines b LEFT JOIN corr c
  ON b.project_code = c.project_code AND b.baseline_event = c.baseline_event
"""

_CHANGED_SQL = " + ".join(f"(c.{c} IS NOT NULL AND c.{c} IS DISTINCT FROM b.{c})::INT" for c in CORRECTED)

CORRECTION_AUDIT_SQL = f"""
WITH listed AS (
  SELECT *, row_number() OVER (PARTITION BY project_code, baseline_event ORDER BY entered_at, row_id) AS place
  FROM corrections WHERE baseline_event IS NOT NULL
),
effects AS (
  SELECT c.row_id, c.project_code, c.baseline_event, c.place, count(b.row_id) AS targets, sum({_CHANGED_SQL}) AS changed
  FROM listed c LEFT JOIN (SELECT DISTINCT * FROM baselines) b
    ON b.project_code = c.project_code AND b.baseline_event = c.baseline_event
  GROUP BY ALL
)
SELECT row_id, project_code, baseline_event,
  CASE WHEN targets = 0 THEN 'no target' WHEN place > 1 THEN 'overruled' WHEN changed > 0 THEN 'changes' ELSE 'no effect' END,
  CASE WHEN targets > 0 AND place = 1 THEN changed ELSE 0 END
FROM effects
"""

BLANK_BY_CORRECTIONS_SQL = f"""
WITH {_FIRST_CORRECTION_SQL}
SELECT b.row_id, b.project_code, b.baseline_event,
  CASE WHEN c.row_id IS NOT NULL AND c.baseline_date IS NULL THEN NULL ELSE b.baseline_date END AS baseline_date,
  CASE WHEN c.row_id IS NOT NULL AND c.phase_3_start IS NULL THEN NULL ELSE b.phase_3_start END AS phase_3_start,
  CASE WHEN c.row_id IS NOT NULL AND c.pps IS NULL THEN NULL ELSE b.pps END AS pps,
  CASE WHEN c.row_id IS NOT NULL AND c.nda_submission IS NULL THEN NULL ELSE b.nda_submission END AS nda_submission,
  CASE WHEN c.row_id IS NOT NULL AND c.maa_submission IS NULL THEN NULL ELSE b.maa_submission END AS maa_submission,
  CASE WHEN c.row_id IS NOT NULL AND c.nda_approval IS NULL THEN NULL ELSE b.nda_approval END AS nda_approval
FROM baselines b LEFT JOIN corr c
  ON b.project_code = c.project_code AND b.baseline_event = c.baseline_event
"""

FILL_DP3_FROM_ANCHOR_SQL = """
WITH anchor AS (
  SELECT project_code, dp3 FROM (
    SELECT project_code, dp3, row_number() OVER (PARTITION BY project_code
      ORDER BY baseline_date ASC NULLS LAST, row_id) AS rn
    FROM baselines WHERE baseline_event = 'DP3') WHERE rn = 1
)
SELECT b.row_id, b.project_code, b.baseline_event, coalesce(b.dp3, a.dp3) AS dp3
FROM baselines b LEFT JOIN anchor a ON a.project_code = b.project_code
"""

BASELINE_CHANGE_FROM_PREVIOUS_SQL = """
WITH d AS (SELECT DISTINCT * FROM baselines)
SELECT row_id, project_code, baseline_date, nda_submission,
  ((epoch_us(nda_submission) - epoch_us(lag(nda_submission) OVER w)) / 86400000000.0::DOUBLE) / 30.42
    AS change_months
FROM d
WINDOW w AS (PARTITION BY project_code ORDER BY baseline_date ASC NULLS LAST, row_id)
"""

UNION_BASELINE_SOURCES_SQL = """
SELECT row_id, project_code, baseline_event, baseline_date,
  CASE WHEN source = 'history' THEN NULL ELSE pps_reason END AS pps_reason, source AS tag
FROM baselines WHERE source IN ('history', 'current')
"""
