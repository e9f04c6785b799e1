"""What to expect, and how good past expectations were: approvals ahead,
enrollment at its present pace, the accuracy of monthly forecasts, and
benchmarks of the way from candidate selection to first-in-human.

Every job reduces the large table to one row per project, study or day count
with partial aggregation before anything is joined or ranked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.common import folded
from milepost.functions.dates import cycle_months, fractional_days
from milepost.operators import joins, windows
from milepost.plans.cycle_times import _TARGETS_SQL, fip_fih_by_category, targets_table, with_target
from milepost.plans.milestones import _PROBABILITY_SQL, AS_OF, STAGE_CHANCES, stage_probability_of
from milepost.tables import load

APPROVALS = ["NDA Approval", "MAA Approval", "JNDA Approval", "CNDA Approval"]
# Shares of projects still open that count as half and a quarter, whatever the rounding of their products.
ROUNDING = 1e-9
# Subjects a day below which an enrollment curve is flat.
FLAT_PACE = 1e-9


# --- Approvals ahead ----------------------------------------------------------

def approval_outlook(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per category, approval and year: how many ongoing projects plan it, and how many to expect.

    A project counts once per approval, in the year of its earliest plan still
    ahead. ``expected`` adds up the chances of reaching it; ``unrated`` counts
    the projects without one.
    """
    rows = load(spark, tables_dir, "milestones", ["project_code", "milestone", "plan_finish", "pct_complete"])
    ahead = rows.where(F.col("milestone").isin(APPROVALS) & (F.col("plan_finish") > F.lit(as_of))
                       & (F.col("pct_complete").isNull() | (F.col("pct_complete") != 100)))
    planned = ahead.groupBy("project_code", "milestone").agg(F.year(F.min("plan_finish")).alias("year"))
    projects = load(spark, tables_dir, "projects", ["project_code", "status", "business_category", *STAGE_CHANCES])
    rated = planned.join(projects.where(folded("status") == "ongoing"), on="project_code") \
        .withColumn("chance", stage_probability_of(F.col("milestone")))
    return rated.groupBy("business_category", "milestone", "year").agg(
        F.count(F.lit(1)).alias("planned"), F.coalesce(F.sum("chance"), F.lit(0.0)).alias("expected"),
        F.count_if(F.col("chance").isNull()).alias("unrated"))


# --- Accuracy of forecasts ------------------------------------------------------

def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def with_median(rows: DataFrame, keys: list[str], value: str, totals: DataFrame, count: str, out: str) -> DataFrame:
    """``totals`` (a row per key, with the group's size in ``count``) and the exact median of ``value``.

    The rows are numbered in order over all tasks and only the middle one or
    two of a group are looked at, so no task holds a group.
    """
    placed = windows.number_rows(rows.select(*keys, value), keys, [value], name="_place")
    joined = joins.join_tables(placed, totals, keys, null_safe=True)
    middle = joined.where(F.col("_place").between(F.floor((F.col(count) + 1) / 2), F.floor(F.col(count) / 2) + 1))
    return middle.groupBy(*totals.columns).agg(F.avg(value).alias(out))


def forecast_accuracy(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """How far monthly first-in-human forecasts lay from the date reached, by category and months ahead.

    Errors are in days, positive when the milestone came later than forecast.
    """
    reached = load(spark, tables_dir, "projects", ["project_code", "business_category", "fih"]).where(F.col("fih") <= F.lit(as_of))
    made = load(spark, tables_dir, "forecast_history", ["project_code", "forecast", "p_date"]).where(F.col("forecast").isNotNull())
    keys = ["business_category", "months_ahead"]
    errors = made.join(reached, on="project_code").where(F.col("p_date") <= F.to_date("fih")).select(
        "business_category", (_month_number(F.col("fih")) - _month_number(F.col("p_date"))).cast("int").alias("months_ahead"),
        fractional_days("fih", "forecast").alias("error")).withColumn("miss", F.abs("error"))
    totals = errors.groupBy(*keys).agg(F.count(F.lit(1)).alias("forecasts"), F.avg("error").alias("mean_error_days"))
    return with_median(errors, keys, "miss", totals, "forecasts", "median_miss_days")


# --- Enrollment at its present pace ---------------------------------------------

def enrollment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each study will have randomized its planned subjects at its actual pace, against the plan.

    The pace is the slope of the least-squares line through the distinct points
    of the actual randomization curve. Studies with points on fewer than two
    dates have no row; without a rising line, planned subjects or a planned
    end, ``days_late`` is null.
    """
    points = load(spark, tables_dir, "enrollment_points").where(
        (F.col("event") == "Randomization") & (F.col("curve_type") == "Actual") & F.col("event_date").isNotNull())
    pairs = points.select(F.col("protocol_id").alias("study_number"), "event_date", "subjects").distinct() \
        .withColumn("day", fractional_days("event_date", F.lit(AS_OF)))
    lines = pairs.groupBy("study_number").agg(
        F.count(F.lit(1)).alias("points"), F.regr_slope("subjects", "day").alias("slope"), F.avg("day").alias("mean_day"),
        F.avg("subjects").alias("mean_subjects"), (F.min("day") < F.max("day")).alias("has_line")).where("has_line")
    studies = load(spark, tables_dir, "studies", ["study_number", "planned_subjects", "plan_100"])
    pace = F.when(F.abs("slope") < FLAT_PACE, 0.0).otherwise(F.col("slope"))
    finish = F.col("mean_day") + (F.col("planned_subjects") - F.col("mean_subjects")) / F.col("subjects_per_day")
    return lines.join(studies, on="study_number").withColumn("subjects_per_day", pace).select(
        "study_number", "points", "subjects_per_day",
        F.when((F.col("subjects_per_day") > 0) & (F.col("planned_subjects") > 0),
               finish - fractional_days("plan_100", F.lit(AS_OF))).alias("days_late"))


# --- Benchmarks -------------------------------------------------------------------

def still_open(durations: DataFrame, keys: list[str], time: str, ended: str) -> DataFrame:
    """Per key and duration, the Kaplan-Meier share of cases still open after it.

    Cases that have not ended yet count as open up to their duration. The
    windows run over one row per duration, not over cases.
    """
    counts = durations.groupBy(*keys, time).agg(F.count(F.lit(1)).alias("_cases"), F.count_if(ended).alias("_ended"))
    later = Window.partitionBy(*keys).orderBy(F.desc(time))
    so_far = Window.partitionBy(*keys).orderBy(time)
    risk = counts.withColumn("_risk", F.sum("_cases").over(later))
    # The share can reach 0 only at a group's longest duration, where every case left ends.
    kept = F.when(F.col("_ended") < F.col("_risk"), F.log1p(-F.col("_ended") / F.col("_risk")))
    return risk.withColumn("_log", F.sum(kept).over(so_far)).select(
        *keys, time, "_cases", "_ended",
        F.when(F.col("_ended") == F.col("_risk"), 0.0).otherwise(F.exp("_log")).alias("open_share"))


def cycle_time_benchmarks(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Typical months from candidate selection to first-in-human per modality and class, and the share on target.

    Ongoing projects that have not reached it count as open for as long as they
    have been under way; other projects without it are left out.
    """
    now = F.lit(as_of)
    projects = load(spark, tables_dir, "projects", ["modality", "research_unit", "business_category", "status", "cs", "fih"])
    reached = F.coalesce(F.col("fih") <= now, F.lit(False))
    taken = fip_fih_by_category(projects).where(F.col("cs") <= now).withColumn("reached", reached).where(
        F.when(F.col("reached"), F.col("fih") >= F.col("cs")).otherwise(folded("status") == "ongoing"))
    keys = ["modality", "fip_fih"]
    months = taken.select(F.trim("modality").alias("modality"), "fip_fih", "reached",
                          cycle_months(F.when(F.col("reached"), F.col("fih")).otherwise(now), F.col("cs")).alias("months"))
    shares = with_target(still_open(months, keys, "months", F.col("reached")), targets_table(spark))

    def first_at(share: float) -> Column:
        return F.min(F.when(F.col("open_share") <= share + ROUNDING, F.col("months")))

    after_target = F.coalesce(F.min(F.when(F.col("months") <= F.col("target"), F.col("open_share"))), F.lit(1.0))
    return shares.groupBy(*keys, "target").agg(
        F.sum("_cases").alias("projects"), F.sum("_ended").alias("reached"), first_at(0.5).alias("median_months"),
        first_at(0.25).alias("p75_months"), after_target.alias("_open")).select(
        *keys, "projects", "reached", "median_months", "p75_months", "target",
        F.when(F.col("target").isNotNull(), 1 - F.col("_open")).alias("on_target"))


# --- Reference SQL (DuckDB) -----------------------------------------------------

APPROVAL_OUTLOOK_SQL = f"""
WITH ahead AS (
  SELECT project_code, milestone, year(min(plan_finish)) AS year FROM milestones
  WHERE milestone IN ('NDA Approval', 'MAA Approval', 'JNDA Approval', 'CNDA Approval')
    AND plan_finish > TIMESTAMPTZ '2025-06-30 00:00:00+00' AND pct_complete IS DISTINCT FROM 100
  GROUP BY ALL
),
rated AS (
  SELECT p.business_category, a.milestone, a.year, {_PROBABILITY_SQL.format(m='a.milestone')} AS chance
  FROM ahead a JOIN projects p USING (project_code) WHERE lower(trim(p.status)) = 'ongoing'
)
SELECT business_category, milestone, year, count(*), coalesce(sum(chance), 0), count(*) - count(chance)
FROM rated GROUP BY ALL
"""

FORECAST_ACCURACY_SQL = """
WITH errors AS (
  SELECT p.business_category, date_diff('month', date_trunc('month', f.p_date), date_trunc('month', p.fih::DATE)) AS months_ahead,
    (epoch_us(p.fih) - epoch_us(f.forecast)) / 86400e6 AS error
  FROM forecast_history f JOIN projects p USING (project_code)
  WHERE p.fih <= TIMESTAMPTZ '2025-06-30 00:00:00+00' AND f.forecast IS NOT NULL AND f.p_date <= p.fih::DATE
)
SELECT business_category, months_ahead, count(*), avg(error), median(abs(error)) FROM errors GROUP BY ALL
"""

ENROLLMENT_FORECAST_SQL = """
WITH pairs AS (
  SELECT DISTINCT protocol_id AS study_number, epoch_us(event_date) / 86400e6 - 20000 AS day, subjects FROM enrollment_points
  WHERE event = 'Randomization' AND curve_type = 'Actual' AND event_date IS NOT NULL
),
lines AS (
  SELECT study_number, count(*) AS points, regr_slope(subjects, day) AS slope, avg(day) AS day, avg(subjects) AS subjects
  FROM pairs GROUP BY study_number HAVING count(DISTINCT day) > 1
)
SELECT study_number, points, CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END,
  CASE WHEN slope >= 1e-9 AND planned_subjects > 0
    THEN l.day + (planned_subjects - l.subjects) / slope - (epoch_us(plan_100) / 86400e6 - 20000) END
FROM lines l JOIN studies USING (study_number)
"""

CYCLE_TIME_BENCHMARKS_SQL = f"""
WITH {_TARGETS_SQL},
p AS (
  SELECT trim(modality) AS modality, cs, fih, coalesce(fih <= TIMESTAMPTZ '2025-06-30 00:00:00+00', false) AS reached,
    CASE WHEN research_unit IN ('RU Delta', 'Partnering') OR trim(modality) = 'Vaccine' OR business_category = 'Vaccines'
         THEN 'FIP' ELSE 'FIH' END AS fip_fih, lower(trim(status)) = 'ongoing' AS ongoing
  FROM projects WHERE cs <= TIMESTAMPTZ '2025-06-30 00:00:00+00'
),
cases AS (
  SELECT modality, fip_fih, reached,
    floor((epoch_us(CASE WHEN reached THEN fih ELSE TIMESTAMPTZ '2025-06-30 00:00:00+00' END) - epoch_us(cs)) / 86400e6) / 30.42 AS t
  FROM p WHERE CASE WHEN reached THEN fih >= cs ELSE ongoing END
),
steps AS (
  SELECT a.modality, a.fip_fih, a.t, 1 - a.ended / (SELECT count(*) FROM cases c WHERE c.modality IS NOT DISTINCT FROM a.modality
                                                  AND c.fip_fih = a.fip_fih AND c.t >= a.t) AS factor
  FROM (SELECT modality, fip_fih, t, count(*) FILTER (reached) AS ended FROM cases GROUP BY ALL) a
),
shares AS (SELECT *, product(factor) OVER (PARTITION BY modality, fip_fih ORDER BY t) AS share FROM steps),
groups AS (SELECT modality, fip_fih, count(*) AS projects, count(*) FILTER (reached) AS reached FROM cases GROUP BY ALL),
aimed AS (
  SELECT g.*, coalesce(e.target, d.target) AS target FROM groups g
  LEFT JOIN targets e ON e.modality = g.modality AND e.fip_fih = g.fip_fih
  LEFT JOIN targets d ON d.modality = g.modality AND d.fip_fih = 'FIP'
)
SELECT a.modality, a.fip_fih, a.projects, a.reached, min(t) FILTER (share <= 0.5 + 1e-9), min(t) FILTER (share <= 0.25 + 1e-9),
  a.target, CASE WHEN a.target IS NOT NULL THEN 1 - coalesce(min(share) FILTER (t <= a.target), 1) END
FROM aimed a JOIN shares s ON s.modality IS NOT DISTINCT FROM a.modality AND s.fip_fih = a.fip_fih
GROUP BY a.modality, a.fip_fih, a.projects, a.reached, a.target
"""
