"""Clinical studies: which studies to publish, their issue status, recruitment,
completion codes, projection gaps, contacts, enrollment curves and the study
documents built from them.

Every child table (issues, enrollment points) is reduced to one row per study
with a grouped aggregation before it meets the study rows, so assembling a
document is a chain of joins on ``study_number`` and the JSON is serialised on
the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.dates import date_encodings, format_date, fractional_days
from milepost.operators import joins, windows
from milepost.session import saved, scratch_path
from milepost.sources import feeds, writers
from milepost.tables import load

AS_OF = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)
HORIZON_DAYS = 90

# Priorities that put a proposed study in the published set.
PUBLISHED_PRIORITIES = ["P1", "P2", "P3"]

# Issue impact ranks: lower is more severe; anything unlisted ranks 0 and so
# outranks Red.
IMPACT_RANK = {"Red": 1, "Yellow": 2, "Gray": 3}

# Next-milestone names that select a planned enrollment date.
PLAN_BY_MILESTONE = {"25% Enrolled": "plan_25", "50% Enrolled": "plan_50", "75% Enrolled": "plan_75",
                     "100% Enrolled": "plan_100"}

# Enrollment events whose projections stop at the last planned date.
TRUNCATED_EVENTS = ["Screening", "Enrollment"]

MICROS_PER_DAY = 86_400_000_000


# --- Choosing studies -------------------------------------------------------

def cohort_condition(as_of: dt.datetime, horizon_days: int = HORIZON_DAYS,
                     priorities: list[str] = PUBLISHED_PRIORITIES) -> Column:
    proposed = F.coalesce(F.col("status") == "Proposed", F.lit(False))
    horizon = F.lit(as_of + dt.timedelta(days=horizon_days))
    return (~proposed
            | F.coalesce(F.col("priority").isin(priorities), F.lit(False))
            | F.coalesce(F.col("protocol_date") <= horizon, F.lit(False)))


def select_cohort(studies: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Studies not Proposed, or Proposed with a listed priority or a protocol
    date within the horizon; one row per study number."""
    return studies.where(cohort_condition(as_of)).select("study_number").distinct()


def study_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_cohort(load(spark, tables_dir, "studies", ["study_number", "status", "priority",
                                                             "protocol_date"]))


# --- Issues -----------------------------------------------------------------

def impact_rank(impact: Column) -> Column:
    out = F.lit(0)
    for name, rank in reversed(list(IMPACT_RANK.items())):
        out = F.when(impact == name, F.lit(rank)).otherwise(out)
    return out


def worst_status(issues: DataFrame) -> DataFrame:
    """Per study, the impact of its most severe issue (ties: least issue_id)."""
    ranked = issues.select("study_number", "issue_id", "impact", impact_rank(F.col("impact")).alias("_rank"))
    first = windows.keep_first(ranked, ["study_number"], ["_rank", "issue_id"])
    return first.select("study_number", F.col("impact").alias("status"))


def worst_issue_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return worst_status(load(spark, tables_dir, "study_issues", ["study_number", "issue_id", "impact"]))


def issues_by_category(issues: DataFrame) -> DataFrame:
    """Per (study, category), the issues as records by raised_at then issue_id."""
    entry = F.struct(F.col("raised_at"), F.col("issue_id"), F.col("impact"), F.col("summary"))
    grouped = issues.where(F.col("category").isNotNull()).groupBy("study_number", "category").agg(
        F.count(F.lit(1)).alias("count"), F.sort_array(F.collect_list(entry)).alias("_i"))
    return grouped.select("study_number", "category", "count", F.transform(
        "_i", lambda e: F.struct(e["impact"].alias("impact"), e["raised_at"].alias("raised_at"),
                                 e["summary"].alias("summary"))).alias("issues"))


def study_issues_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issues_by_category(load(spark, tables_dir, "study_issues"))


# --- Recruitment and completion -------------------------------------------

def percent_of_plan(actual: Column, planned: Column) -> Column:
    """Percent rounded half to even; -1 when nothing is planned; null if either is null."""
    return (F.when(actual.isNull() | planned.isNull(), F.lit(None).cast("long"))
            .when(planned == 0, F.lit(-1).cast("long"))
            .otherwise(F.bround(F.lit(100.0) * actual / planned, 0).cast("long")))


def recruitment_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    studies = load(spark, tables_dir, "studies", ["study_number", "randomized", "planned_subjects"])
    return studies.select("study_number", percent_of_plan(F.col("randomized"), F.col("planned_subjects"))
                          .alias("pct"))


def completion_flag(done: Column, pct: Column) -> Column:
    """1 if done; else 2 at or over plan, -1 under plan, 0 when unknown."""
    return (F.when(F.coalesce(done, F.lit(False)), F.lit(1))
            .when(pct >= 100, F.lit(2)).when(pct < 100, F.lit(-1)).otherwise(F.lit(0))).cast("int")


def study_completion_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    studies = load(spark, tables_dir, "studies", ["study_number", "status", "randomized", "planned_subjects"])
    pct = percent_of_plan(F.col("randomized"), F.col("planned_subjects"))
    return studies.select("study_number", completion_flag(F.col("status") == "Completed", pct).alias("flag"))


def selected_plan(selector: Column, plans: dict[str, str] = PLAN_BY_MILESTONE) -> Column:
    """The plan date named by ``selector``; null for other names."""
    out = F.lit(None).cast("timestamp")
    for name, column in reversed(list(plans.items())):
        out = F.when(selector == name, F.col(column)).otherwise(out)
    return out


def gap_days(projected: Column, planned: Column) -> Column:
    return (F.unix_micros(projected) - F.unix_micros(planned)) / F.lit(float(MICROS_PER_DAY))


def projection_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    studies = load(spark, tables_dir, "studies", ["study_number", "next_milestone", "projected",
                                                  *PLAN_BY_MILESTONE.values()])
    return studies.select("study_number", "next_milestone",
                          gap_days(F.col("projected"), selected_plan(F.col("next_milestone"))).alias("gap_days"))


def given_first(names: Column) -> Column:
    """``Surname,Given;...`` -> ``Given Surname;...``, splitting each item at its
    last comma; items without a comma are kept trimmed; empty items skipped."""
    items = F.filter(F.split(names, ";"), lambda x: F.trim(x) != "")

    def flip(item: Column) -> Column:
        cut = F.length(item) - F.locate(",", F.reverse(item)) + 1
        has_comma = F.locate(",", item) > 0
        surname = F.trim(F.substring(item, F.lit(1), cut - 1))
        given = F.trim(F.substring(item, cut + 1, F.length(item)))
        return F.when(has_comma, F.concat(given, F.lit(" "), surname)).otherwise(F.trim(item))

    return F.when(names.isNotNull(), F.array_join(F.transform(items, flip), ";"))


def format_contact_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    studies = load(spark, tables_dir, "studies", ["study_number", "poc_names"])
    return studies.select("study_number", given_first(F.col("poc_names")).alias("contacts"))


# --- Enrollment curves ------------------------------------------------------

def publishable_curves(points: DataFrame) -> DataFrame:
    """Projection cut at the last planned date for the truncated events;
    dates as feed text and subjects as text."""
    kept = joins.truncate_projection(points, ["protocol_id", "event"], "event_date", "curve_type", "event",
                                     TRUNCATED_EVENTS)
    return kept.select("protocol_id", "event", "curve_type",
                       format_date(F.col("event_date")).alias("event_date"),
                       F.col("subjects").cast("string").alias("subjects"))


def enrollment_curves(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the enrollment feed table and return its rows."""
    target = target or scratch_path(spark, "enrollment_feed")
    writers.write_table(publishable_curves(load(spark, tables_dir, "enrollment_points")), target)
    return spark.read.parquet(target)


# --- Study documents --------------------------------------------------------

def next_milestone_record(studies: DataFrame) -> Column:
    plan = selected_plan(F.col("next_milestone"))
    return F.when(F.col("next_milestone").isNotNull(), F.struct(
        F.col("next_milestone").alias("name"), F.col("projected").alias("projected"), plan.alias("planned"),
        gap_days(F.col("projected"), plan).alias("gap_days")))


def study_documents(studies: DataFrame, issues: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One nested record per published study: attributes, contacts, recruitment,
    completion, next milestone, planned enrollment dates, overall issue status
    and issues grouped by category."""
    cohort = select_cohort(studies, as_of)
    by_cat = issues_by_category(issues)
    grouped = by_cat.groupBy("study_number").agg(F.map_from_entries(F.collect_list(F.struct(
        "category", F.struct("count", "issues")))).alias("Issues"))
    status = worst_status(issues).withColumnRenamed("status", "continuity_status")
    pct = percent_of_plan(F.col("randomized"), F.col("planned_subjects"))
    base = studies.join(cohort, on="study_number", how="left_semi").select(
        "study_number", "project_code", "status", "priority", "protocol_date", "planned_subjects", "randomized",
        pct.alias("recruitment_pct"), completion_flag(F.col("status") == "Completed", pct).alias("completion_flag"),
        given_first(F.col("poc_names")).alias("contacts"),
        next_milestone_record(studies).alias("next_milestone"),
        F.struct(*[F.col(c).alias(c) for c in PLAN_BY_MILESTONE.values()]).alias("enrollment_plan"))
    return base.join(status, on="study_number", how="left").join(grouped, on="study_number", how="left")


def study_feed(spark: SparkSession, tables_dir: str, target: str | None = None,
               run_at: dt.datetime | None = None) -> DataFrame:
    """Publish the study documents as a sparse JSON feed under ``Study`` and
    return (study_number, record)."""
    docs = study_documents(load(spark, tables_dir, "studies"), load(spark, tables_dir, "study_issues"))
    records = saved(feeds.json_records(docs, "study_number"), "studies")
    feeds.write_json_feed(records, target or scratch_path(spark, "study_feed"), "Study",
                          run_at or dt.datetime.now(dt.timezone.utc), "study_number")
    return records


# Packed catalog milestones: label -> (date, percent, baseline) expressions
# over the study row widened with its enrollment curve ends. Twenty-six
# entries: the protocol date, four planned enrollment marks, the projected
# next milestone, and the first and last points of each enrollment event's
# planned and projected curves plus the first actual point.
CURVE_EVENTS = ["Site Activation", "Screening", "Enrollment", "Randomization"]


def _curve_col(event: str, curve: str, end: str) -> str:
    return f"{event.lower().replace(' ', '_')}_{curve.lower()}_{end}"


def catalog_spec() -> dict[str, tuple[str, str | None, str | None]]:
    spec: dict[str, tuple[str, str | None, str | None]] = {"Protocol Approved": ("protocol_date", None, None)}
    for name, column in PLAN_BY_MILESTONE.items():
        spec[name] = (column, "recruitment_pct", None)
    spec["Projected Next"] = ("projected", None, None)
    for event in CURVE_EVENTS:
        for curve in ("Planned", "Projected"):
            for end in ("first", "last"):
                spec[f"{event} {curve} {end.title()}"] = (
                    _curve_col(event, curve, end), None,
                    _curve_col(event, "Planned", end) if curve == "Projected" else None)
        spec[f"{event} Actual First"] = (_curve_col(event, "Actual", "first"), None,
                                         _curve_col(event, "Planned", "first"))
    return spec


def curve_ends(points: DataFrame) -> DataFrame:
    """Per protocol, first and last dates of every (event, curve) in one aggregation."""
    aggs = []
    for event in CURVE_EVENTS:
        for curve in ("Planned", "Projected", "Actual"):
            hit = (F.col("event") == event) & (F.col("curve_type") == curve)
            aggs.append(F.min(F.when(hit, F.col("event_date"))).alias(_curve_col(event, curve, "first")))
            aggs.append(F.max(F.when(hit, F.col("event_date"))).alias(_curve_col(event, curve, "last")))
    return points.groupBy(F.col("protocol_id").alias("study_number")).agg(*aggs)


def pack_columns(df: DataFrame, spec: dict[str, tuple[str, str | None, str | None]], out: str = "Milestones",
                 require_date: bool = False) -> DataFrame:
    """Fold each spec entry's columns into ``{date, pcnt, baseline}`` (null when
    all are empty) and drop the source columns. With ``require_date`` an entry
    needs a date and also carries its date encodings."""
    used = {c for triple in spec.values() for c in triple if c}
    packed = []
    for label, (d, p, b) in spec.items():
        date = F.col(d)
        pcnt = F.col(p).cast("double") if p else F.lit(None).cast("double")
        base = F.col(b) if b else F.lit(None).cast("timestamp")
        fields = [date.alias("date"), F.when(pcnt >= 0, pcnt).alias("pcnt"), base.alias("baseline")]
        if require_date:
            enc = date_encodings(date, "date")[1:]
            present = date.isNotNull()
            fields += enc
        else:
            present = date.isNotNull() | pcnt.isNotNull() | base.isNotNull()
        packed.append(F.struct(F.lit(label).alias("milestone"), F.when(present, F.struct(*fields)).alias("v")))
    entries = F.filter(F.array(*packed), lambda e: e["v"].isNotNull())
    keep = [c for c in df.columns if c not in used]
    return df.select(*keep, F.transform(entries, lambda e: F.struct(
        e["milestone"].alias("milestone"), *[e["v"][f].alias(f) for f in
                                             (["date", "pcnt", "baseline"] +
                                              (["date_string", "date_num", "date_excel"] if require_date else []))]))
        .alias(out))


def study_catalog(studies: DataFrame, points: DataFrame) -> DataFrame:
    ends = curve_ends(points)
    wide = studies.join(ends, on="study_number", how="left").withColumn(
        "recruitment_pct", percent_of_plan(F.col("randomized"), F.col("planned_subjects")))
    unused = [c for c in ends.columns if c.endswith("_actual_last")]
    wide = wide.withColumn("contacts", given_first(F.col("poc_names"))).drop("poc_names", "next_milestone",
                                                                            "randomized", *unused)
    return pack_columns(wide, catalog_spec(), require_date=True)


def study_catalog_feed(spark: SparkSession, tables_dir: str, target: str | None = None,
                       run_at: dt.datetime | None = None) -> DataFrame:
    """Publish study documents with packed milestones; return (study_number, record)."""
    docs = study_catalog(load(spark, tables_dir, "studies"), load(spark, tables_dir, "enrollment_points"))
    records = saved(feeds.json_records(docs, "study_number"), "studies")
    feeds.write_json_feed(records, target or scratch_path(spark, "study_catalog_feed"), "Studies",
                          run_at or dt.datetime.now(dt.timezone.utc), "study_number")
    return records


def enrollment_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per study and event, how far the latest actual count lies behind plan, in subjects and in days."""
    keys = ["protocol_id", "event"]
    points = load(spark, tables_dir, "enrollment_points").where(F.col("event_date").isNotNull())
    latest = points.where(F.col("curve_type") == "Actual").groupBy(*keys).agg(
        F.max(F.struct("event_date", "subjects")).alias("latest")) \
        .select(*keys, F.col("latest.event_date").alias("actual_date"), F.col("latest.subjects").alias("actual"))
    plan = points.where(F.col("curve_type") == "Planned").select(*keys, "event_date", "subjects")
    due = F.when(F.col("event_date") <= F.col("actual_date"), F.struct("event_date", "subjects"))
    compared = latest.join(plan, keys, "left").groupBy(*keys, "actual_date", "actual").agg(
        F.max(due)["subjects"].alias("due"), F.count("event_date").alias("planned_points"),
        F.min(F.when(F.col("subjects") >= F.col("actual"), F.col("event_date"))).alias("reached"))
    planned = F.coalesce("due", F.when(F.col("planned_points") > 0, F.lit(0.0)))
    return compared.select(*keys, "actual_date", "actual", planned.alias("planned"),
                           (planned - F.col("actual")).alias("behind"),
                           fractional_days("actual_date", "reached").alias("days_behind"))


# --- Reference SQL (DuckDB) -----------------------------------------------

STUDY_COHORT_SQL = """
SELECT DISTINCT study_number FROM studies
WHERE NOT coalesce(status = 'Proposed', false)
   OR coalesce(priority IN ('P1', 'P2', 'P3'), false)
   OR coalesce(protocol_date <= TIMESTAMPTZ '2025-06-30 00:00:00+00' + INTERVAL 90 DAY, false)
"""

WORST_ISSUE_STATUS_SQL = """
SELECT study_number, impact AS status FROM (
  SELECT *, row_number() OVER (PARTITION BY study_number ORDER BY
    CASE impact WHEN 'Red' THEN 1 WHEN 'Yellow' THEN 2 WHEN 'Gray' THEN 3 ELSE 0 END, issue_id) AS rn
  FROM study_issues) WHERE rn = 1
"""

STUDY_ISSUES_NESTED_SQL = """
SELECT study_number, category, count(*) AS count,
  list(struct_pack(impact := impact, raised_at := raised_at, summary := summary) ORDER BY raised_at, issue_id)
    AS issues
FROM study_issues WHERE category IS NOT NULL GROUP BY study_number, category
"""

_PCT_SQL = """CASE WHEN randomized IS NULL OR planned_subjects IS NULL THEN NULL
     WHEN planned_subjects = 0 THEN -1
     ELSE round_even(100.0 * randomized / planned_subjects, 0)::BIGINT END"""

RECRUITMENT_PERCENT_SQL = f"SELECT study_number, {_PCT_SQL} AS pct FROM studies"

STUDY_COMPLETION_FLAG_SQL = f"""
SELECT study_number, (CASE WHEN coalesce(status = 'Completed', false) THEN 1
  WHEN ({_PCT_SQL}) >= 100 THEN 2 WHEN ({_PCT_SQL}) < 100 THEN -1 ELSE 0 END)::INTEGER AS flag
FROM studies
"""

PROJECTION_GAP_SQL = """
SELECT study_number, next_milestone,
  (epoch_us(projected) - epoch_us(CASE next_milestone WHEN '25% Enrolled' THEN plan_25 WHEN '50% Enrolled' THEN plan_50
     WHEN '75% Enrolled' THEN plan_75 WHEN '100% Enrolled' THEN plan_100 END)) / 86400000000.0 AS gap_days
FROM studies
"""

ENROLLMENT_CURVES_SQL = """
WITH lim AS (
  SELECT protocol_id, event, max(event_date) AS plan_end FROM enrollment_points
  WHERE curve_type = 'Planned' AND event IN ('Screening', 'Enrollment') GROUP BY protocol_id, event
)
SELECT e.protocol_id, e.event, e.curve_type, strftime(e.event_date, '%Y/%m/%d') AS event_date,
  e.subjects::VARCHAR AS subjects
FROM enrollment_points e LEFT JOIN lim l ON l.protocol_id IS NOT DISTINCT FROM e.protocol_id AND l.event = e.event
WHERE NOT (e.event IN ('Screening', 'Enrollment') AND e.curve_type = 'Projected')
   OR coalesce(e.event_date <= l.plan_end, false)
"""

FORMAT_CONTACT_NAMES_SQL = """
SELECT study_number,
  CASE WHEN poc_names IS NOT NULL THEN array_to_string(list_transform(
    list_filter(string_split(poc_names, ';'), lambda x: trim(x) <> ''),
    lambda x: CASE WHEN position(',' IN x) > 0
              THEN trim(regexp_extract(x, ',([^,]*)$', 1)) || ' ' || trim(regexp_extract(x, '^(.*),', 1))
              ELSE trim(x) END), ';') END AS contacts
FROM studies
"""

ENROLLMENT_LAG_SQL = """
WITH points AS (SELECT * FROM enrollment_points WHERE event_date IS NOT NULL),
latest AS (
  SELECT protocol_id, event, event_date AS actual_date, max(subjects) AS actual FROM points p
  WHERE curve_type = 'Actual' AND event_date = (SELECT max(event_date) FROM points q WHERE q.curve_type = 'Actual'
    AND q.protocol_id = p.protocol_id AND q.event = p.event)
  GROUP BY ALL
),
compared AS (
  SELECT l.*,
    CASE WHEN count(p.event_date) > 0 THEN coalesce(
      arg_max(p.subjects, (p.event_date, p.subjects)) FILTER (p.event_date <= l.actual_date), 0) END AS planned,
    min(p.event_date) FILTER (p.subjects >= l.actual) AS reached
  FROM latest l LEFT JOIN points p
    ON p.protocol_id = l.protocol_id AND p.event = l.event AND p.curve_type = 'Planned'
  GROUP BY ALL
)
SELECT protocol_id, event, actual_date, actual, planned, planned - actual AS behind,
  (epoch_us(actual_date) - epoch_us(reached)) / 86400000000.0::DOUBLE AS days_behind
FROM compared
"""
