"""Milestone plans: numbering, pivots, next and last events, filings,
achievements, regional sisters and success probabilities.

The milestones table holds one row per planned or achieved milestone of a
project and plan type (DX, XFN, 70D); a row may be repeated (same ``row_id``).
A few projects own a large share of all rows, so every per-project result here
is a grouped aggregation (combined map-side before the shuffle) or a join of
rows against a table already reduced to one row per key. Row numbering is the
``number_rows`` over pieces of the order, which spreads one large group over many
tasks; short plans are numbered by one task each. Arrays and maps per project are built only where the project's list is
itself the output.
"""

from __future__ import annotations

import datetime as dt
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.common import blank, folded
from milepost.operators import joins, nested, reshape, windows
from milepost.operators.rules import recode
from milepost.tables import load

AS_OF = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)
ACHIEVEMENT_YEAR = 2025

# Milestones spread wide by the pivots, in column order.
PIVOT_NAMES = ["CS", "FIH", "PoC", "Phase 3 Start", "NDA Submission", "MAA Submission",
               "JNDA Submission", "CNDA Submission"]
PIVOT_MEASURES = {"FORECAST": "plan_finish", "PERCENT": "pct_complete"}

# Regulatory submissions: milestone name, short label, region. The label
# order (NDA, MAA, JNDA, CNDA) names tied earliest filings; the region order
# (US, EU, China, Japan) lists regions filing in the earliest year.
SUBMISSIONS = [
    ("NDA Submission", "NDA", "US"),
    ("MAA Submission", "MAA", "EU"),
    ("JNDA Submission", "JNDA", "Japan"),
    ("CNDA Submission", "CNDA", "China"),
]
LABEL_ORDER = ["NDA", "MAA", "JNDA", "CNDA"]
REGION_ORDER = ["US", "EU", "China", "Japan"]

# Milestones whose completion this year counts as an achievement.
ACHIEVEMENT_NAMES = ["CS", "FIH", "PoC", "Phase 3 Start", "NDA Submission", "MAA Submission",
                     "NDA Approval", "MAA Approval"]

# Plan types in the order a missing forecast is borrowed from.
PLAN_TYPE_ORDER = ["DX", "XFN", "70D"]

# Stage success probabilities multiplied up to a milestone.
STAGE_CHANCES = ["p_preclinical", "p_1", "p_2a", "p_2b"]
# Milestones by the number of stages that must succeed before them; others have no probability.
STAGES_BEFORE = {
    1: ["IND Submission", "IND Approval", "FIH"],
    2: ["PSS"],
    3: ["Phase 2b Start"],
    4: ["PoC", "Phase 3 Start", "NDA Submission", "NDA Approval", "MAA Submission", "MAA Approval",
        "JNDA Submission", "JNDA Approval", "CNDA Submission", "CNDA Approval"],
}

# Milestones read off the project row for the nearest past and future event.
EARLY_COLUMNS = [("cs", "CS"), ("reg_tox_start", "Tox Start"), ("nco", "NCO"),
                 ("ind_submitted", "IND Submitted"), ("ind_approval", "IND Approval"),
                 ("fih", "FIH"), ("fip", "FIP")]

MICROS_PER_DAY = 86_400_000_000


def distinct_rows(milestones: DataFrame) -> DataFrame:
    """Collapse copies of the same row (rows equal in ``row_id`` are copies)."""
    return milestones.dropDuplicates(["row_id"])


def named_rows(milestones: DataFrame) -> DataFrame:
    return distinct_rows(milestones).where(F.col("milestone").isNotNull())


# --- Numbering, labels and lists --------------------------------------------

LABEL_ORDER_BY = ["plan_finish", "row_id"]
# A plan of up to so many rows is numbered by one task, a longer one by several.
ROWS_PER_TASK = 10_000


def numbered_labels(rows: DataFrame, short: bool = False) -> DataFrame:
    """``label``: X, X1, X2 ... per (project, name) by plan_finish then row_id; ``short`` if every plan is."""
    return windows.number_repeats(rows, ["project_code"], "milestone", LABEL_ORDER_BY, out="label", short=short)


def number_repeated_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = named_rows(load(spark, tables_dir, "milestones", ["row_id", "project_code", "milestone",
                                                             "plan_finish"]))
    whole, longer = nested.by_length(rows, ["project_code"], ROWS_PER_TASK)
    numbered = numbered_labels(whole, short=True).unionByName(numbered_labels(longer))
    return numbered.select("row_id", "project_code", "milestone", "label")


def dated_labels() -> Column:
    """A group's labels of dated rows, by date descending, ties by label ascending."""
    entry = F.struct((-F.unix_micros(F.col("plan_finish"))).alias("k"), F.col("label").alias("label"))
    return F.transform(F.sort_array(F.collect_list(F.when(F.col("plan_finish").isNotNull(), entry))), lambda e: e["label"])


def label_list(numbered: DataFrame) -> DataFrame:
    return numbered.groupBy("project_code").agg(dated_labels().alias("labels"))


def milestone_label_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = named_rows(load(spark, tables_dir, "milestones", ["row_id", "project_code", "milestone",
                                                             "plan_finish"]))
    return label_list(numbered_labels(rows.where(F.col("plan_finish").isNotNull())))


def labelled_map(numbered: DataFrame, keys: tuple[str, ...] = ("project_code",), **others: Column) -> DataFrame:
    """Per project (and its part, in ``keys``), label -> {date, pcnt}; a label held twice keeps the earlier row.

    ``others`` are further aggregates of the same groups.
    """
    first = windows.number_rows(numbered, ["project_code", "label"], LABEL_ORDER_BY, name="_use", short=True)
    entry = F.struct(F.col("label"), F.struct(F.col("plan_finish").alias("date"),
                                              F.col("pct_complete").alias("pcnt")))
    return first.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.when(F.col("_use") == 1, entry))).alias("milestones"),
                                    *[c.alias(name) for name, c in others.items()])


def milestone_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = named_rows(load(spark, tables_dir, "milestones", ["row_id", "project_code", "milestone",
                                                             "plan_finish", "pct_complete"]))
    whole, longer = nested.by_length(rows, ["project_code"], ROWS_PER_TASK)
    # A short plan moves to one task once, and is numbered and mapped there.
    numbered = [numbered_labels(whole.repartition("project_code"), short=True), numbered_labels(longer)]
    return labelled_map(numbered[0]).unionByName(labelled_map(numbered[1]))


def joined_descriptors(values: Column, sep: str) -> Column:
    """Distinct values sorted by code point and joined; null when none."""
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), sep))


def descriptor_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = load(spark, tables_dir, "milestones", ["project_code", "milestone", "descriptor"]) \
        .where(F.col("milestone").isNotNull())
    d = F.trim(F.col("descriptor"))
    return (rows.groupBy("project_code", "milestone")
            .agg(F.collect_set(F.when(d != "", d)).alias("_d"))
            .select("project_code", "milestone", joined_descriptors(F.col("_d"), "; ").alias("descriptors")))


# --- Row-level rules -------------------------------------------------------

def display_date(pct: Column, target: Column, forecast: Column) -> Column:
    """Target date (or forecast) at 0%, the actual date at 100%, else null."""
    return F.when(pct == 0, F.coalesce(target, forecast)).when(pct == 100, forecast)


def milestone_display_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = load(spark, tables_dir, "milestones", ["row_id", "project_code", "milestone", "plan_finish", "gem",
                                                  "pct_complete"])
    return rows.select("row_id", "project_code", "milestone",
                       display_date(F.col("pct_complete"), F.col("gem"), F.col("plan_finish"))
                       .alias("display_date"))


def event_label(name: Column, descriptor: Column) -> Column:
    """``name descriptor``, or the name alone when the descriptor is blank."""
    return F.when(blank(descriptor), name).otherwise(F.concat(name, F.lit(" "), F.trim(descriptor)))


def next_event(rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each project's single earliest row after ``as_of`` (ties: least row_id)."""
    future = rows.where((F.col("plan_finish") > F.lit(as_of)) & F.col("milestone").isNotNull())
    first = windows.keep_first(future.select("project_code", "milestone", "descriptor", "plan_finish", "row_id"),
                               ["project_code"], ["plan_finish", "row_id"])
    return first.select("project_code", event_label(F.col("milestone"), F.col("descriptor")).alias("label"),
                        "plan_finish", "row_id")


def next_milestone_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_event(load(spark, tables_dir, "milestones"), AS_OF)


def _tied_names(dates: dict[str, Column], at: Column) -> Column:
    names = F.concat_ws("/", *[F.when(d == at, F.lit(n)) for n, d in dates.items()])
    return F.when(at.isNotNull(), names)


def nearest_named(dates: dict[str, Column], as_of: dt.datetime, prefix: str = "") -> list[Column]:
    """Nearest date strictly after and strictly before ``as_of`` and the names tied there."""
    t = F.lit(as_of)
    nxt = F.least(*[F.when(d > t, d) for d in dates.values()])
    last = F.greatest(*[F.when(d < t, d) for d in dates.values()])
    return [_tied_names(dates, nxt).alias(prefix + "next_name"), nxt.alias(prefix + "next_date"),
            _tied_names(dates, last).alias(prefix + "last_name"), last.alias(prefix + "last_date")]


def next_last(rows: DataFrame, names: list[str], as_of: dt.datetime) -> DataFrame:
    """Per project, the listed milestones nearest after and before ``as_of``."""
    wide = rows.groupBy("project_code").agg(
        *[F.min(F.when(F.col("milestone") == n, F.col("plan_finish"))).alias(f"_d{i}")
          for i, n in enumerate(names)])
    dates = {n: F.col(f"_d{i}") for i, n in enumerate(names)}
    return (wide.where(F.coalesce(*dates.values()).isNotNull())
            .select("project_code", *nearest_named(dates, as_of)))


def next_last_milestone(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = load(spark, tables_dir, "milestones", ["project_code", "milestone", "plan_finish"])
    return next_last(rows.where(F.col("milestone").isin(PIVOT_NAMES)), PIVOT_NAMES, AS_OF)


def nearest_columns(columns: list[tuple[str, str]], as_of: dt.datetime, prefix: str = "") -> list[Column]:
    """Nearest past and future among date columns by whole-day offset.

    The offset truncates toward zero, so a date within a day of ``as_of`` is
    both the last and the next; ties go to the earlier column.
    """
    t = F.unix_micros(F.lit(as_of))

    def entry(i: int, c: str, label: str, sign: int) -> Column:
        off = ((F.unix_micros(F.col(c)) - t) / F.lit(MICROS_PER_DAY)).cast("long")
        return F.when(off * sign >= 0, F.struct(off.alias("o"), F.lit(-i if sign < 0 else i).alias("i"),
                                                F.lit(label).alias("label"), F.col(c).alias("date")))

    past = F.array_max(F.array_compact(F.array(*[entry(i, c, lbl, -1) for i, (c, lbl) in enumerate(columns)])))
    future = F.array_min(F.array_compact(F.array(*[entry(i, c, lbl, 1) for i, (c, lbl) in enumerate(columns)])))
    return [past["label"].alias(prefix + "last_label"), past["date"].alias(prefix + "last_date"),
            future["label"].alias(prefix + "next_label"), future["date"].alias(prefix + "next_date")]


def nearest_early_milestone(spark: SparkSession, tables_dir: str) -> DataFrame:
    projects = load(spark, tables_dir, "projects", ["project_code"] + [c for c, _ in EARLY_COLUMNS])
    return projects.select("project_code", *nearest_columns(EARLY_COLUMNS, AS_OF))


# --- Pivots -------------------------------------------------------------------

def pivot_rows(milestones: DataFrame) -> DataFrame:
    return reshape.pivot_milestones(milestones, ["project_code", "proj_type"], "milestone", PIVOT_MEASURES,
                                    PIVOT_NAMES)


def milestone_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = load(spark, tables_dir, "milestones", ["project_code", "proj_type", "milestone", "plan_finish",
                                                  "pct_complete"])
    return pivot_rows(rows)


def milestone_occurrence_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = load(spark, tables_dir, "milestones", ["row_id", "project_code", "milestone", "plan_finish",
                                                  "pct_complete"])
    return reshape.spread_occurrences(rows, ["row_id", "project_code"], "milestone", PIVOT_MEASURES,
                                      PIVOT_NAMES)


def borrow_from_sibling_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The XFN plan's FIH columns come from the DX plan, even when null."""
    wide = milestone_pivot(spark, tables_dir).select("project_code", "proj_type", "FIH_FORECAST",
                                                     "FIH_PERCENT")
    xfn = joins.borrow_from_sibling(wide, "project_code", "proj_type", "DX", "XFN",
                                    ["FIH_FORECAST", "FIH_PERCENT"])
    return xfn.select("project_code", "FIH_FORECAST", "FIH_PERCENT")


def backfill_plan_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A missing FIH forecast takes the next plan type's value, DX -> XFN -> 70D."""
    wide = milestone_pivot(spark, tables_dir).select("project_code", "proj_type", "FIH_FORECAST")
    rank = F.array_position(F.array(*[F.lit(t) for t in PLAN_TYPE_ORDER]), F.col("proj_type"))
    ordered = wide.withColumn("_rank", F.when(rank > 0, rank))
    return windows.backfill(ordered, ["project_code"], ["_rank"], ["FIH_FORECAST"]).drop("_rank")


# --- Filings ------------------------------------------------------------------

def submission_dates(rows: DataFrame) -> DataFrame:
    """Per project: the least date of each submission, the least of those, and
    the descriptors of submission rows dated on it.

    One aggregation to (project, date) and one to project, both combined
    map-side; a row dated on the earliest date is necessarily of a type whose
    own minimum is that date.
    """
    names = [n for n, _, _ in SUBMISSIONS]
    sub = rows.where(F.col("milestone").isin(names) & F.col("plan_finish").isNotNull())
    d = F.trim(F.col("descriptor"))
    per_day = sub.groupBy("project_code", "plan_finish").agg(
        F.collect_set("milestone").alias("_types"), F.collect_set(F.when(d != "", d)).alias("_descs"))
    per_project = per_day.groupBy("project_code").agg(
        *[F.min(F.when(F.array_contains("_types", n), F.col("plan_finish"))).alias(label)
          for n, label, _ in SUBMISSIONS],
        F.min("plan_finish").alias("earliest_date"),
        F.min_by("_descs", "plan_finish").alias("_descs"))
    return per_project


def describe_earliest(wide: DataFrame) -> DataFrame:
    kinds = F.concat_ws("/", *[F.when(F.col(lbl) == F.col("earliest_date"), F.lit(lbl)) for lbl in LABEL_ORDER])
    descs = F.when(F.size("_descs") > 0,
                   F.concat(F.lit(" ("), F.array_join(F.array_sort("_descs"), ", "), F.lit(")"))).otherwise("")
    return wide.select("project_code", "earliest_date", kinds.alias("earliest_type"),
                       F.concat(kinds, descs).alias("description"))


def earliest_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = load(spark, tables_dir, "milestones", ["project_code", "milestone", "descriptor", "plan_finish"])
    return describe_earliest(submission_dates(rows))


def regions_in_first_year(wide: DataFrame) -> DataFrame:
    region_of = {label: region for _, label, region in SUBMISSIONS}
    label_of = {region: label for label, region in region_of.items()}
    first_year = F.year(F.col("earliest_date"))
    regions = F.concat_ws("/", *[F.when(F.year(F.col(label_of[r])) == first_year, F.lit(r)) for r in REGION_ORDER])
    return wide.select("project_code", first_year.alias("first_year"), regions.alias("regions"))


def earliest_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = load(spark, tables_dir, "milestones", ["project_code", "milestone", "descriptor", "plan_finish"])
    return regions_in_first_year(submission_dates(rows))


# --- Achievements -----------------------------------------------------------

def transitioned_codes(projects: DataFrame) -> DataFrame:
    """Codes that are some project's discovery code."""
    return projects.select(F.col("discovery_code").alias("project_code")) \
        .where(F.col("project_code").isNotNull()).distinct()


def transitioned_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    projects = load(spark, tables_dir, "projects", ["project_code", "discovery_code"])
    return joins.flag_transitioned(projects).select("project_code", "transitioned")


def achievement_label(name: Column, descriptor: Column) -> Column:
    return F.when(blank(descriptor), F.concat(name, F.lit(" Achieved"))) \
        .otherwise(F.concat(name, F.lit("("), F.trim(descriptor), F.lit(") Achieved")))


def achieved_in(year: int) -> Column:
    return (F.col("pct_complete") == 100) & (F.year("plan_finish") == year)


def achievements(milestones: DataFrame, projects: DataFrame, year: int = ACHIEVEMENT_YEAR,
                 names: list[str] = ACHIEVEMENT_NAMES) -> DataFrame:
    """Distinct (project, label) for listed milestones completed in ``year``,
    skipping projects that transitioned into another code."""
    done = milestones.where(F.col("milestone").isin(names) & achieved_in(year))
    kept = done.join(transitioned_codes(projects), on="project_code", how="left_anti")
    return kept.select("project_code", achievement_label(F.col("milestone"), F.col("descriptor")).alias("label")) \
        .distinct()


def year_achievements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return achievements(load(spark, tables_dir, "milestones"), load(spark, tables_dir, "projects"))


def achievement_lists(achieved: DataFrame, out: str = "achievements") -> DataFrame:
    """Per project, its labels sorted and joined by ', ' as the run stores them."""
    return achieved.groupBy("project_code").agg(
        F.array_join(F.array_sort(F.collect_set("label")), ", ").alias(out))


def ld_status(milestones: DataFrame, projects: DataFrame, year: int = ACHIEVEMENT_YEAR) -> DataFrame:
    """Lead-discovery rows of 70D plans after the LD rules, with this year's achievement.

    Rule 1 applies to ongoing projects at stage LD whose stage began when the
    project was created: internal projects lose their LD date and percent,
    external ones take the stage start and 100% where missing. Rule 2 marks
    ``LD Achieved`` on ongoing, not transitioned projects completed this year.
    """
    flagged = joins.flag_transitioned(projects.select("project_code", "discovery_code", "status", "stage",
                                                      "stage_start", "created", "project_source"))
    rows = milestones.where(F.col("milestone") == "LD").join(flagged, on="project_code", how="inner")
    ongoing = folded("status") == "ongoing"
    rule = (F.col("proj_type") == "70D") & ongoing & (F.col("stage") == "LD") & \
        (F.col("stage_start") == F.col("created"))
    source = folded("project_source")
    internal = F.coalesce(rule & (source == "internal"), F.lit(False))
    external = F.coalesce(rule & (source == "external"), F.lit(False))
    ts_null = F.lit(None).cast("timestamp")
    rows = rows.withColumns({
        "plan_finish": F.when(internal, ts_null)
        .when(external, F.coalesce(F.col("plan_finish"), F.col("stage_start"))).otherwise(F.col("plan_finish")),
        "pct_complete": F.when(internal, F.lit(None).cast("double"))
        .when(external, F.coalesce(F.col("pct_complete"), F.lit(100.0))).otherwise(F.col("pct_complete")),
    })
    achieved = F.coalesce(ongoing & (F.col("transitioned") == "N") & achieved_in(year), F.lit(False))
    return rows.select("row_id", "project_code", "plan_finish", "pct_complete",
                       F.when(achieved, F.lit("LD Achieved")).alias("achievement"))


def ld_status_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld_status(load(spark, tables_dir, "milestones"), load(spark, tables_dir, "projects"))


# --- Probabilities and goals -----------------------------------------------

def stage_probability_of(name: Column) -> Column:
    """Product of the stage probabilities before the milestone ``name``; null for a milestone without stages."""
    out = F.lit(None).cast("double")
    for stages, names in STAGES_BEFORE.items():
        product = reduce(operator.mul, [F.col(c) for c in STAGE_CHANCES[:stages]])
        out = F.when(name.isin(names), product).otherwise(out)
    return out


def stage_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = load(spark, tables_dir, "milestones", ["project_code", "milestone"]) \
        .where(F.col("milestone").isNotNull()).distinct()
    projects = load(spark, tables_dir, "projects", ["project_code"] + STAGE_CHANCES)
    return pairs.join(projects, on="project_code", how="inner") \
        .select("project_code", "milestone", stage_probability_of(F.col("milestone")).alias("probability"))


def milestone_goals(spark: SparkSession, tables_dir: str, first_year: int = 2024,
                    last_year: int = 2026) -> DataFrame:
    """Per project and milestone, the earliest-finishing occurrence starting in the year range."""
    rows = load(spark, tables_dir, "milestones", ["row_id", "project_code", "milestone", "plan_start",
                                                  "plan_finish", "pct_complete"])
    year = F.year("plan_start")
    cand = rows.where(F.col("milestone").isNotNull() & year.between(first_year, last_year))
    first = windows.keep_first(cand, ["project_code", "milestone"], ["plan_finish", "row_id"])
    projects = load(spark, tables_dir, "projects", ["project_code", "business_category"] + STAGE_CHANCES)
    return first.join(projects, on="project_code", how="inner").select(
        "project_code", "milestone", "row_id", "plan_start", "plan_finish", "pct_complete", "business_category",
        stage_probability_of(F.col("milestone")).alias("probability"))


# Early milestones that goals are presented for, and the names shown for categories.
PRESENTED_GOALS = ["LD", "CS", "FIH", "PoC", "PSS"]
COMPOUND_TYPES = {"Biologic": "Bio", "Vaccine": "Vx", "Small Molecule": "SM"}
SHOWN_CATEGORIES = {"Oncology": "Oncology-Solid"}


def goal_presentation_list(spark: SparkSession, tables_dir: str, first_year: int = 2023,
                           last_year: int = 2028) -> DataFrame:
    """Each live project's next planned early milestones as presentations show them, ties included.

    A project is live while it is ongoing or a placeholder, or if it achieved a milestone this year.
    """
    rows = load(spark, tables_dir, "milestones", ["row_id", "project_code", "milestone", "plan_start", "plan_finish"])
    goals = rows.where(F.col("milestone").isin(PRESENTED_GOALS) & F.year("plan_start").between(first_year, last_year))
    nearest = windows.rows_at_minimum(goals.distinct(), ["project_code", "milestone"], "plan_finish")
    achieved = year_achievements(spark, tables_dir).select("project_code").distinct().withColumn("achieved", F.lit(True))
    live = load(spark, tables_dir, "projects").join(achieved, "project_code", "left") \
        .where(folded("status").isin("ongoing", "placeholder") | F.col("achieved"))
    return nearest.join(live, "project_code").select(
        "row_id", "project_code", "milestone",
        F.concat("project_code", "milestone", F.year("plan_finish").cast("string")).alias("identifier"),
        F.date_format("plan_start", "yyyy-MM-dd").alias("target_date"),
        recode(F.trim("modality"), COMPOUND_TYPES).alias("compound_type"),
        recode("business_category", SHOWN_CATEGORIES).alias("business_category"),
        F.coalesce("stage", F.lit("N/A")).alias("stage"),
        stage_probability_of(F.col("milestone")).alias("probability"))


# --- Regional sister projects -----------------------------------------------

SISTERS = {"japan": ("japan_code", "JNDA Submission"), "china": ("china_code", "CNDA Submission")}


def sister_milestones(projects: DataFrame, milestones: DataFrame) -> DataFrame:
    """Each project's Japan and China sisters' submission as date, percent and target."""
    linked = projects.where(F.col("japan_code").isNotNull() | F.col("china_code").isNotNull()) \
        .select("project_code", "japan_code", "china_code")
    out = linked
    for region, (code_col, name) in SISTERS.items():
        first = windows.keep_first(
            milestones.where(F.col("milestone") == name).select("project_code", "plan_finish", "pct_complete", "gem",
                                                                "row_id"),
            ["project_code"], ["plan_finish", "row_id"])
        first = first.select(F.col("project_code").alias(f"_{region}_code"),
                             F.col("plan_finish").alias(f"{region}_date"),
                             F.col("pct_complete").alias(f"{region}_pcnt"),
                             F.col("gem").alias(f"{region}_gem"))
        out = out.join(first, on=F.col(code_col) == F.col(f"_{region}_code"), how="left") \
            .drop(f"_{region}_code")
    return out.select("project_code", "japan_date", "japan_pcnt", "japan_gem", "china_date", "china_pcnt",
                      "china_gem")


def regional_sister_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sister_milestones(load(spark, tables_dir, "projects"), load(spark, tables_dir, "milestones"))


# --- Reference SQL (DuckDB) -----------------------------------------------

_PIVOT_SQL_NAMES = [(n, n.replace(" ", "_").upper()) for n in PIVOT_NAMES]

_NUMBERED_SQL = """
numbered AS (
  SELECT row_id, project_code, milestone, plan_finish, pct_complete,
    CASE WHEN rn = 1 THEN milestone ELSE milestone || (rn - 1)::VARCHAR END AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY project_code, milestone
                                     ORDER BY plan_finish ASC NULLS LAST, row_id) AS rn
        FROM (SELECT DISTINCT * FROM milestones WHERE milestone IS NOT NULL {extra}))
)"""

NUMBER_REPEATED_MILESTONES_SQL = "WITH " + _NUMBERED_SQL.format(extra="") + """
SELECT row_id, project_code, milestone, label FROM numbered
"""

MILESTONE_LABEL_LIST_SQL = "WITH " + _NUMBERED_SQL.format(extra="AND plan_finish IS NOT NULL") + """
SELECT project_code, list(label ORDER BY plan_finish DESC, label ASC) AS labels FROM numbered GROUP BY project_code
"""

MILESTONE_MAP_SQL = "WITH " + _NUMBERED_SQL.format(extra="") + """,
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project_code, label
                                              ORDER BY plan_finish ASC NULLS LAST, row_id) AS k FROM numbered)
  WHERE k = 1
)
SELECT project_code, map_from_entries(list(struct_pack(k := label, v := struct_pack(date := plan_finish,
  pcnt := pct_complete)))) AS milestones
FROM firsts GROUP BY project_code
"""

DESCRIPTOR_LABELS_SQL = """
SELECT project_code, milestone,
  string_agg(DISTINCT nullif(trim(descriptor), ''), '; ' ORDER BY nullif(trim(descriptor), '')) AS descriptors
FROM milestones WHERE milestone IS NOT NULL GROUP BY project_code, milestone
"""

MILESTONE_DISPLAY_DATE_SQL = """
SELECT row_id, project_code, milestone,
  CASE WHEN pct_complete = 0 THEN coalesce(gem, plan_finish) WHEN pct_complete = 100 THEN plan_finish END
    AS display_date
FROM milestones
"""

NEXT_MILESTONE_EVENT_SQL = """
SELECT project_code,
  CASE WHEN descriptor IS NULL OR trim(descriptor) = '' THEN milestone ELSE milestone || ' ' || trim(descriptor) END
    AS label, plan_finish, row_id
FROM (SELECT *, row_number() OVER (PARTITION BY project_code ORDER BY plan_finish, row_id) AS rn
      FROM milestones WHERE plan_finish > TIMESTAMPTZ '2025-06-30 00:00:00+00' AND milestone IS NOT NULL)
WHERE rn = 1
"""


def _next_last_sql() -> str:
    dates = ", ".join(f"min(plan_finish) FILTER (WHERE milestone = '{n}') AS d{i}"
                      for i, n in enumerate(PIVOT_NAMES))
    ds = [f"d{i}" for i in range(len(PIVOT_NAMES))]
    t = "TIMESTAMPTZ '2025-06-30 00:00:00+00'"
    nxt = "least(" + ", ".join(f"CASE WHEN {d} > {t} THEN {d} END" for d in ds) + ")"
    last = "greatest(" + ", ".join(f"CASE WHEN {d} < {t} THEN {d} END" for d in ds) + ")"

    def names(at: str) -> str:
        return ("CASE WHEN " + at + " IS NOT NULL THEN concat_ws('/', " +
                ", ".join(f"CASE WHEN {d} = {at} THEN '{n}' END" for d, n in zip(ds, PIVOT_NAMES)) + ") END")

    return f"""
WITH w AS (SELECT project_code, {dates} FROM milestones GROUP BY project_code),
x AS (SELECT *, {nxt} AS next_date, {last} AS last_date FROM w WHERE coalesce({", ".join(ds)}) IS NOT NULL)
SELECT project_code, {names('next_date')} AS next_name, next_date, {names('last_date')} AS last_name, last_date
FROM x
"""


NEXT_LAST_MILESTONE_SQL = _next_last_sql()


def _nearest_early_sql() -> str:
    t = "TIMESTAMPTZ '2025-06-30 00:00:00+00'"
    parts = []
    for i, (c, label) in enumerate(EARLY_COLUMNS):
        parts.append(f"SELECT project_code, {i} AS i, '{label}' AS label, {c} AS d, "
                     f"trunc((epoch_us({c}) - epoch_us({t})) / 86400000000.0)::BIGINT AS o "
                     f"FROM projects WHERE {c} IS NOT NULL")
    long = " UNION ALL ".join(parts)
    return f"""
WITH l AS ({long}),
past AS (SELECT project_code, arg_min(struct_pack(label := label, d := d), struct_pack(a := -o, i := i)) AS p
         FROM l WHERE o <= 0 GROUP BY project_code),
fut AS (SELECT project_code, arg_min(struct_pack(label := label, d := d), struct_pack(a := o, i := i)) AS f
        FROM l WHERE o >= 0 GROUP BY project_code)
SELECT p.project_code, past.p.label AS last_label, past.p.d AS last_date, fut.f.label AS next_label,
  fut.f.d AS next_date
FROM projects p LEFT JOIN past ON past.project_code = p.project_code LEFT JOIN fut ON fut.project_code = p.project_code
"""


NEAREST_EARLY_MILESTONE_SQL = _nearest_early_sql()

MILESTONE_PIVOT_SQL = "SELECT project_code, proj_type, " + ", ".join(
    f"min(plan_finish) FILTER (WHERE milestone = '{n}') AS {w}_FORECAST, "
    f"min(pct_complete) FILTER (WHERE milestone = '{n}') AS {w}_PERCENT" for n, w in _PIVOT_SQL_NAMES) + \
    "\nFROM milestones GROUP BY project_code, proj_type\n"

MILESTONE_OCCURRENCE_SPREAD_SQL = "SELECT row_id, project_code, " + ", ".join(
    f"CASE WHEN milestone = '{n}' THEN plan_finish END AS {w}_FORECAST, "
    f"CASE WHEN milestone = '{n}' THEN pct_complete END AS {w}_PERCENT" for n, w in _PIVOT_SQL_NAMES) + \
    "\nFROM milestones WHERE milestone IN (" + ", ".join(f"'{n}'" for n in PIVOT_NAMES) + ")\n"

BORROW_FROM_SIBLING_PLAN_SQL = f"""
WITH p AS ({MILESTONE_PIVOT_SQL}),
dx AS (SELECT * FROM p WHERE proj_type = 'DX'), xfn AS (SELECT * FROM p WHERE proj_type = 'XFN')
SELECT coalesce(x.project_code, d.project_code) AS project_code, d.FIH_FORECAST, d.FIH_PERCENT
FROM xfn x FULL JOIN dx d ON d.project_code = x.project_code
"""

BACKFILL_PLAN_TYPES_SQL = f"""
WITH p AS ({MILESTONE_PIVOT_SQL}),
r AS (SELECT project_code, proj_type, FIH_FORECAST,
        CASE proj_type WHEN 'DX' THEN 1 WHEN 'XFN' THEN 2 WHEN '70D' THEN 3 END AS rk FROM p)
SELECT project_code, proj_type,
  coalesce(FIH_FORECAST, (SELECT r2.FIH_FORECAST FROM r r2 WHERE r2.project_code = r.project_code
    AND r2.rk > r.rk AND r2.FIH_FORECAST IS NOT NULL ORDER BY r2.rk LIMIT 1)) AS FIH_FORECAST
FROM r
"""

_SUBMISSION_SQL = """
s AS (SELECT * FROM milestones WHERE plan_finish IS NOT NULL
      AND milestone IN ('NDA Submission', 'MAA Submission', 'JNDA Submission', 'CNDA Submission')),
w AS (
  SELECT project_code,
    min(plan_finish) FILTER (WHERE milestone = 'NDA Submission') AS NDA,
    min(plan_finish) FILTER (WHERE milestone = 'MAA Submission') AS MAA,
    min(plan_finish) FILTER (WHERE milestone = 'JNDA Submission') AS JNDA,
    min(plan_finish) FILTER (WHERE milestone = 'CNDA Submission') AS CNDA,
    min(plan_finish) AS earliest_date
  FROM s GROUP BY project_code
)"""

EARLIEST_SUBMISSION_SQL = "WITH " + _SUBMISSION_SQL + """,
t AS (
  SELECT w.*, concat_ws('/', CASE WHEN NDA = earliest_date THEN 'NDA' END, CASE WHEN MAA = earliest_date THEN 'MAA' END,
    CASE WHEN JNDA = earliest_date THEN 'JNDA' END, CASE WHEN CNDA = earliest_date THEN 'CNDA' END) AS earliest_type
  FROM w
),
d AS (
  SELECT t.project_code, string_agg(DISTINCT nullif(trim(s.descriptor), ''), ', '
                                    ORDER BY nullif(trim(s.descriptor), '')) AS descs
  FROM t JOIN s ON s.project_code = t.project_code AND s.plan_finish = t.earliest_date
  GROUP BY t.project_code
)
SELECT t.project_code, t.earliest_date, t.earliest_type,
  t.earliest_type || CASE WHEN d.descs IS NOT NULL THEN ' (' || d.descs || ')' ELSE '' END AS description
FROM t LEFT JOIN d ON d.project_code = t.project_code
"""

EARLIEST_REGIONS_SQL = "WITH " + _SUBMISSION_SQL + """
SELECT project_code, year(earliest_date)::INTEGER AS first_year,
  concat_ws('/', CASE WHEN year(NDA) = year(earliest_date) THEN 'US' END,
    CASE WHEN year(MAA) = year(earliest_date) THEN 'EU' END,
    CASE WHEN year(CNDA) = year(earliest_date) THEN 'China' END,
    CASE WHEN year(JNDA) = year(earliest_date) THEN 'Japan' END) AS regions
FROM w
"""

TRANSITIONED_PROJECTS_SQL = """
SELECT project_code, CASE WHEN project_code IN (SELECT discovery_code FROM projects WHERE discovery_code IS NOT NULL)
  THEN 'Y' ELSE 'N' END AS transitioned
FROM projects
"""

YEAR_ACHIEVEMENTS_SQL = """
SELECT DISTINCT project_code,
  CASE WHEN descriptor IS NULL OR trim(descriptor) = '' THEN milestone || ' Achieved'
       ELSE milestone || '(' || trim(descriptor) || ') Achieved' END AS label
FROM milestones
WHERE milestone IN ('CS', 'FIH', 'PoC', 'Phase 3 Start', 'NDA Submission', 'MAA Submission', 'NDA Approval',
                    'MAA Approval')
  AND pct_complete = 100 AND year(plan_finish) = 2025
  AND project_code NOT IN (SELECT discovery_code FROM projects WHERE discovery_code IS NOT NULL)
"""

LD_STATUS_UPDATE_SQL = """
WITH t AS (SELECT DISTINCT discovery_code FROM projects WHERE discovery_code IS NOT NULL),
j AS (
  SELECT m.row_id, m.project_code, m.plan_finish, m.pct_complete,
    coalesce(lower(trim(p.status)) = 'ongoing', false) AS ongoing,
    coalesce(m.proj_type = '70D' AND lower(trim(p.status)) = 'ongoing' AND p.stage = 'LD'
             AND p.stage_start = p.created, false) AS rule,
    lower(trim(p.project_source)) AS src, p.stage_start,
    m.project_code IN (SELECT discovery_code FROM t) AS transitioned
  FROM milestones m JOIN projects p ON p.project_code = m.project_code
  WHERE m.milestone = 'LD'
),
u AS (
  SELECT row_id, project_code, ongoing, transitioned,
    CASE WHEN rule AND src = 'internal' THEN NULL
         WHEN rule AND src = 'external' THEN coalesce(plan_finish, stage_start) ELSE plan_finish END AS plan_finish,
    CASE WHEN rule AND src = 'internal' THEN NULL
         WHEN rule AND src = 'external' THEN coalesce(pct_complete, 100.0) ELSE pct_complete END AS pct_complete
  FROM j
)
SELECT row_id, project_code, plan_finish, pct_complete,
  CASE WHEN ongoing AND NOT transitioned AND pct_complete = 100 AND year(plan_finish) = 2025 THEN 'LD Achieved' END
    AS achievement
FROM u
"""

_PROBABILITY_SQL = """
CASE WHEN {m} IN ('IND Submission', 'IND Approval', 'FIH') THEN p_preclinical
     WHEN {m} = 'PSS' THEN p_preclinical * p_1
     WHEN {m} = 'Phase 2b Start' THEN p_preclinical * p_1 * p_2a
     WHEN {m} IN ('PoC', 'Phase 3 Start') OR regexp_full_match({m}, '(NDA|MAA|JNDA|CNDA) (Submission|Approval)')
       THEN p_preclinical * p_1 * p_2a * p_2b END"""

STAGE_PROBABILITY_SQL = f"""
SELECT m.project_code, m.milestone, {_PROBABILITY_SQL.format(m='m.milestone')} AS probability
FROM (SELECT DISTINCT project_code, milestone FROM milestones WHERE milestone IS NOT NULL) m
JOIN projects p ON p.project_code = m.project_code
"""

MILESTONE_GOALS_SQL = f"""
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project_code, milestone
                                              ORDER BY plan_finish ASC NULLS LAST, row_id) AS rn
                 FROM milestones WHERE milestone IS NOT NULL AND year(plan_start) BETWEEN 2024 AND 2026)
  WHERE rn = 1
)
SELECT c.project_code, c.milestone, c.row_id, c.plan_start, c.plan_finish, c.pct_complete, p.business_category,
  {_PROBABILITY_SQL.format(m='c.milestone')} AS probability
FROM c JOIN projects p ON p.project_code = c.project_code
"""

GOAL_PRESENTATION_LIST_SQL = f"""
WITH goals AS (
  SELECT DISTINCT row_id, project_code, milestone, plan_start, plan_finish FROM milestones
  WHERE milestone IN ('LD', 'CS', 'FIH', 'PoC', 'PSS') AND year(plan_start) BETWEEN 2023 AND 2028
    AND plan_finish IS NOT NULL
),
nearest AS (SELECT * FROM goals QUALIFY rank() OVER (PARTITION BY project_code, milestone ORDER BY plan_finish) = 1)
SELECT g.row_id, g.project_code, g.milestone, g.project_code || g.milestone || year(g.plan_finish) AS identifier,
  strftime(g.plan_start, '%Y-%m-%d') AS target_date,
  CASE trim(modality) WHEN 'Biologic' THEN 'Bio' WHEN 'Vaccine' THEN 'Vx' WHEN 'Small Molecule' THEN 'SM'
    ELSE trim(modality) END AS compound_type,
  CASE business_category WHEN 'Oncology' THEN 'Oncology-Solid' ELSE business_category END AS business_category,
  coalesce(stage, 'N/A') AS stage, {_PROBABILITY_SQL.format(m='g.milestone')} AS probability
FROM nearest g JOIN projects p ON p.project_code = g.project_code
WHERE lower(trim(status)) IN ('ongoing', 'placeholder')
  OR p.project_code IN (SELECT project_code FROM ({YEAR_ACHIEVEMENTS_SQL}))
"""

REGIONAL_SISTER_MILESTONES_SQL = """
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project_code, milestone
                                              ORDER BY plan_finish ASC NULLS LAST, row_id) AS rn
                 FROM milestones WHERE milestone IN ('JNDA Submission', 'CNDA Submission'))
  WHERE rn = 1
)
SELECT p.project_code, j.plan_finish AS japan_date, j.pct_complete AS japan_pcnt, j.gem AS japan_gem,
  c.plan_finish AS china_date, c.pct_complete AS china_pcnt, c.gem AS china_gem
FROM projects p
LEFT JOIN firsts j ON j.project_code = p.japan_code AND j.milestone = 'JNDA Submission'
LEFT JOIN firsts c ON c.project_code = p.china_code AND c.milestone = 'CNDA Submission'
WHERE p.japan_code IS NOT NULL OR p.china_code IS NOT NULL
"""
