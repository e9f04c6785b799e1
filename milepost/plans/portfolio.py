"""Portfolio reports and documents built from the project master and the
milestone plans: the portfolio master table (with new achievements against
the stored runs), the regulatory extract, and the portfolio, catalog and
alliance feeds.

Each part is reduced to one row per project before the parts are joined on
``project_code``: pivots and filings are grouped aggregations, achievements
are a distinct set per project, and documents are serialised on executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.common import folded
from milepost.operators import joins, nested, reshape
from milepost.plans import milestones as ms
from milepost.plans import projects as pj
from milepost.session import saved, scratch_path
from milepost.sources import feeds
from milepost.sources.batches import BatchTable
from milepost.tables import load

AS_OF = ms.AS_OF
PREVIOUS_RUN = dt.datetime(2025, 5, 31, tzinfo=dt.timezone.utc)

# Reported status for each folded status spelling; other statuses drop out.
STATUS_MAP = {"ongoing": "Ongoing", "suspended": "Suspended", "completed": "Completed", "terminated": "Terminated"}
# Reported stage for each stage; other stages (and none) drop out.
STAGE_MAP = {"LD": "Lead Discovery", "LO": "Lead Optimisation", "CS": "Candidate Selected", "Phase 1": "Phase I",
             "Phase 2": "Phase II", "Phase 3": "Phase III", "Registration": "Registration", "Launched": "Launched"}

# Statuses whose projects are live for the regulatory extract.
LIVE_STATUSES = ["ongoing", "awaiting dev decision", "strategic hold"]
REGULATORY_NAMES = ["CS", "FIH", "PoC", "PSS", "Phase 3 Start", "NDA Submission", "NDA Approval", "MAA Submission",
                    "MAA Approval", "JNDA Submission", "JNDA Approval", "CNDA Submission", "CNDA Approval"]
# Filing milestones by region, in the order tied regions are listed.
FILINGS = {"submission": [("NDA Submission", "US"), ("MAA Submission", "EU"), ("CNDA Submission", "China"),
                          ("JNDA Submission", "Japan")],
           "approval": [("NDA Approval", "US"), ("MAA Approval", "EU"), ("CNDA Approval", "China"),
                        ("JNDA Approval", "Japan")]}


def mapped(c: Column, mapping: dict[str, str], fold: bool = False) -> Column:
    key = folded(c) if fold else c
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])[key]


# --- Portfolio master ---------------------------------------------------------

def plan_forecasts(milestones: DataFrame) -> DataFrame:
    """Per project, each pivot column from the first plan type (DX, XFN, 70D)
    that has a value - one aggregation over the pivot rows."""
    wide = ms.pivot_rows(milestones)
    rank = F.array_position(F.array(*[F.lit(t) for t in ms.PLAN_TYPE_ORDER]), F.col("proj_type"))
    wide = wide.where(rank > 0).withColumn("_rank", rank)
    values = [c for c in wide.columns if c not in ("project_code", "proj_type", "_rank")]
    return wide.groupBy("project_code").agg(
        *[F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("_rank").alias("r"), F.col(c).alias("v"))))["v"].alias(c)
          for c in values])


def achievement_rows(milestones: DataFrame, projects: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Achievements of ``as_of``'s year completed by ``as_of``: listed milestones
    and lead discovery, each keeping its own label."""
    upto = milestones.where(F.col("plan_finish") <= F.lit(as_of))
    listed = ms.achievements(upto, projects, year=as_of.year)
    ld = ms.ld_status(milestones, projects, year=as_of.year).where(
        F.col("achievement").isNotNull() & (F.col("plan_finish") <= F.lit(as_of)))
    return listed.unionByName(ld.select("project_code", F.col("achievement").alias("label"))).distinct()


def master(projects: DataFrame, milestones: DataFrame, achieved: DataFrame, as_of: dt.datetime) -> DataFrame:
    base = projects.select(
        "project_code", "discovery_code", mapped(F.col("status"), STATUS_MAP, fold=True).alias("status"),
        mapped(F.col("stage"), STAGE_MAP).alias("stage"), "business_category", "modality", "program",
        "research_unit")
    flagged = joins.flag_transitioned(base).where(F.col("status").isNotNull() & F.col("stage").isNotNull())
    earliest = ms.describe_earliest(ms.submission_dates(milestones)).select(
        "project_code", F.col("earliest_date").alias("earliest_submission"),
        F.col("earliest_type").alias("earliest_submission_type"),
        F.col("description").alias("earliest_submission_description"))
    nxt = ms.next_last(milestones.where(F.col("milestone").isin(ms.PIVOT_NAMES)), ms.PIVOT_NAMES, as_of)
    out = flagged
    for part in (plan_forecasts(milestones), earliest, ms.achievement_lists(achieved), nxt):
        out = out.join(part, on="project_code", how="left")
    return out.drop("discovery_code")


class AchievementRuns:
    """The achievements that each run of a recurring job found, one stored batch for each run.

    A run reads the earlier ones and then adds its own. One that fails stores
    nothing, and repeating a run over unchanged data reports nothing new.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.stored = BatchTable(spark, path, "project_code string, label string, is_new boolean, run_at timestamp")

    def add(self, found: DataFrame, run_at: dt.datetime) -> DataFrame:
        """Store a run's ``(project_code, label)`` pairs; returns those that no earlier run found."""
        run = self.stored.last() + 1
        known = self.stored.read(before=run).where("is_new").select("project_code", "label", F.lit(False).alias("is_new"))
        marked = found.join(known, ["project_code", "label"], "left")
        self.stored.write(run, marked.select("project_code", "label", F.coalesce("is_new", F.lit(True)).alias("is_new"), F.lit(run_at).alias("run_at")))
        return self.reported(run)

    def found(self, run: int) -> DataFrame:
        return self.stored.read(run, run + 1).select("project_code", "label")

    def reported(self, first: int = 0, last: int | None = None) -> DataFrame:
        """``(project_code, label, run_at)`` of what was new in a run, or in all from ``first`` on."""
        return self.stored.read(first, last).where("is_new").select("project_code", "label", "run_at")


def _stored_runs(spark: SparkSession, projects: DataFrame, milestones: DataFrame, runs: str | None, previous_as_of: dt.datetime) -> AchievementRuns:
    """The runs stored under ``runs``; without any, a run as of ``previous_as_of`` comes first."""
    held = AchievementRuns(spark, runs or scratch_path(spark, "achievement_runs"))
    if held.stored.last() < 0:
        held.add(achievement_rows(milestones, projects, previous_as_of), previous_as_of)
    return held


def portfolio_master(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF,
                     previous_as_of: dt.datetime = PREVIOUS_RUN, runs: str | None = None) -> DataFrame:
    """The master as of ``as_of``, with the achievements that no run stored under ``runs`` found before.

    This run's achievements are stored there too.
    """
    projects, milestones = load(spark, tables_dir, "projects"), load(spark, tables_dir, "milestones")
    held = _stored_runs(spark, projects, milestones, runs, previous_as_of)
    fresh = held.add(achievement_rows(milestones, projects, as_of), as_of)
    current = master(projects, milestones, held.found(held.stored.last()), as_of)
    return current.join(ms.achievement_lists(fresh, out="new_achievements"), on="project_code", how="left")


def new_achievements(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF,
                     previous_as_of: dt.datetime = PREVIOUS_RUN, runs: str | None = None) -> DataFrame:
    """One row per achievement of this run that no run stored under ``runs`` found before; this run is stored there too."""
    projects, milestones = load(spark, tables_dir, "projects"), load(spark, tables_dir, "milestones")
    held = _stored_runs(spark, projects, milestones, runs, previous_as_of)
    return held.add(achievement_rows(milestones, projects, as_of), as_of).select("project_code", "label")


def achievement_runs(spark: SparkSession, tables_dir: str, runs: str | None = None, year: int = ms.ACHIEVEMENT_YEAR) -> DataFrame:
    """What the monthly achievements job reported as new in each month of a year.

    Every run sees the milestone rows changed before the end of its month, and
    compares what it finds with the runs stored before it.
    """
    milestones, projects = load(spark, tables_dir, "milestones"), load(spark, tables_dir, "projects")
    changed = milestones.where(F.col("milestone").isin(ms.ACHIEVEMENT_NAMES) & ms.achieved_in(year))
    seen = saved(changed.select("project_code", "milestone", "descriptor", "plan_finish", "pct_complete", "updated_at"), "achieved-milestones")
    held = AchievementRuns(spark, runs or scratch_path(spark, "achievement_runs"))
    first = held.stored.last() + 1
    for month in range(1, 13):
        end = dt.datetime(year + month // 12, month % 12 + 1, 1, tzinfo=dt.timezone.utc)
        held.add(ms.achievements(seen.where(F.col("updated_at") < F.lit(end)), projects, year), dt.datetime(year, month, 1, tzinfo=dt.timezone.utc))
    return held.reported(first).select("project_code", "label", F.to_date("run_at").alias("run_month"))


# --- Regulatory extract -------------------------------------------------------

def earliest_with_regions(dates: dict[str, Column], prefix: str) -> list[Column]:
    """Least date and every region filing on it, in the fixed region order."""
    least = F.least(*dates.values())
    regions = F.concat_ws("/", *[F.when(d == least, F.lit(r)) for r, d in dates.items()])
    return [least.alias(f"earliest_{prefix}_date"), F.when(least.isNotNull(), regions).alias(f"earliest_{prefix}_region")]


def regulatory(projects: DataFrame, milestones: DataFrame) -> DataFrame:
    live = projects.where(folded("status").isin(LIVE_STATUSES)).select(
        "project_code", "status", "stage", "business_category", "modality")
    shown = milestones.where(F.col("milestone").isin(REGULATORY_NAMES)).withColumn(
        "display_date", F.to_date(ms.display_date(F.col("pct_complete"), F.col("gem"), F.col("plan_finish"))))
    wide = reshape.pivot_milestones(shown, ["project_code"], "milestone", {"DATE": "display_date"}, REGULATORY_NAMES)
    filings = milestones.where(F.col("milestone").isin([n for v in FILINGS.values() for n, _ in v]))
    mins = filings.groupBy("project_code").agg(*[
        F.min(F.when(F.col("milestone") == n, F.to_date("plan_finish"))).alias(f"_{kind}_{r}")
        for kind, pairs in FILINGS.items() for n, r in pairs])
    cols = []
    for kind, pairs in FILINGS.items():
        cols += earliest_with_regions({r: F.col(f"_{kind}_{r}") for _, r in pairs}, kind)
    return live.join(wide, on="project_code", how="left").join(mins.select("project_code", *cols),
                                                                on="project_code", how="left")


def regulatory_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regulatory(load(spark, tables_dir, "projects"), load(spark, tables_dir, "milestones"))


# --- Feeds ---------------------------------------------------------------------

# A project's document lists so many milestones; those of a longer plan follow in further records with a ``part`` number.
MILESTONES_PER_RECORD = 10_000
_PART = ("project_code", "part")


def milestone_parts(rows: DataFrame, size: int) -> DataFrame:
    """Per project and part of its plan, newest first: the map and the list of numbered labels.

    A plan that fits one record moves to one task and is labelled and listed
    there; longer ones are put in order by many tasks.
    """
    needed = rows.select("project_code", "milestone", "plan_finish", "pct_complete", "row_id").where(F.col("project_code").isNotNull())
    whole, longer = nested.by_length(needed, ["project_code"], size)
    whole = ms.numbered_labels(whole.repartition("project_code"), short=True).withColumn("part", F.lit(0))
    longer = nested.in_parts(ms.numbered_labels(longer), ["project_code"], ["-plan_finish", "label", "row_id"], size)
    lists = [ms.labelled_map(numbered, _PART, labels=ms.dated_labels()) for numbered in (whole, longer)]
    return lists[0].unionByName(lists[1]).withColumns({c: F.when(F.size(c) > 0, F.col(c)) for c in ("milestones", "labels")})


def with_parts(documents: DataFrame, parts: DataFrame) -> DataFrame:
    """A project's document with its first part, and a row with nothing but the lists for each other part."""
    out = documents.join(parts, "project_code", "left")
    return out.withColumns({c: F.when(F.coalesce("part", F.lit(0)) == 0, F.col(c)) for c in documents.columns if c != "project_code"})


APPROVAL_CODES_LOOKBACK_DAYS = 30
APPROVAL_NAMES = ["NDA Approval", "MAA Approval", "JNDA Approval", "CNDA Approval"]


def next_approval(milestones: DataFrame, as_of: dt.datetime, lookback_days: int = APPROVAL_CODES_LOOKBACK_DAYS
                  ) -> DataFrame:
    """Each project's earliest approval dated after ``as_of`` minus the lookback."""
    since = as_of - dt.timedelta(days=lookback_days)
    rows = milestones.where(F.col("milestone").isin(APPROVAL_NAMES))
    return ms.next_event(rows, since).select("project_code", F.struct(
        F.col("label").alias("name"), F.col("plan_finish").alias("date")).alias("next_approval"))


def portfolio_documents(projects: DataFrame, milestones: DataFrame, studies: DataFrame, baselines: DataFrame,
                        positions: DataFrame, as_of: dt.datetime = AS_OF, size: int = MILESTONES_PER_RECORD) -> DataFrame:
    nxt = ms.next_event(milestones, as_of).select("project_code", F.struct(
        F.col("label").alias("name"), F.col("plan_finish").alias("date")).alias("next_milestone"))
    appr = next_approval(milestones, as_of)
    sisters = ms.sister_milestones(projects, milestones)
    base = projects.select("project_code", "status", "stage", "business_category", "modality", "program",
                           "research_unit")
    for flag, table in (("has_studies", studies), ("has_baselines", baselines), ("has_positions", positions)):
        base = joins.flag_exists(base, table, "project_code", flag)
    out = base
    for part in (nxt, appr, sisters):
        out = out.join(part, on="project_code", how="left")
    return with_parts(out, milestone_parts(ms.named_rows(milestones), size))


def portfolio_feed(spark: SparkSession, tables_dir: str, target: str | None = None,
                   run_at: dt.datetime | None = None) -> DataFrame:
    """Publish one sparse JSON document per project under ``Portfolio``."""
    docs = portfolio_documents(*[load(spark, tables_dir, t) for t in
                                 ("projects", "milestones", "studies", "baselines", "positions")])
    records = saved(feeds.json_records(docs, "project_code", part="part"), "portfolio")
    feeds.write_json_feed(records, target or scratch_path(spark, "portfolio_feed"), "Portfolio",
                          run_at or dt.datetime.now(dt.timezone.utc), list(_PART))
    return records


ACTIVE_STATUSES = ["ongoing"]
DROPPED_STATUSES = ["terminated", "suspended"]


def catalog_documents(projects: DataFrame, milestones: DataFrame, positions: DataFrame, dropped: bool,
                      size: int = MILESTONES_PER_RECORD) -> DataFrame:
    """Active (or dropped) projects with Milestones and Asset_Team arrays.
    Text in the active catalog is made JSON-safe; the dropped one is left alone."""
    wanted = DROPPED_STATUSES if dropped else ACTIVE_STATUSES
    chosen = projects.where(folded("status").isin(wanted)).select(
        "project_code", "status", "stage", "business_category", "modality", "program")
    named = ms.named_rows(milestones.select("row_id", "project_code", "milestone", "descriptor", "plan_finish", "pct_complete")).join(chosen.select("project_code"), "project_code", "left_semi")
    miles = (nested.in_parts(named, ["project_code"], ["plan_finish", "milestone", "row_id"], size).groupBy(*_PART).agg(F.sort_array(F.collect_list(F.struct(
        F.col("plan_finish").alias("date"), F.col("milestone").alias("name"), F.col("descriptor").alias("desc"),
        F.col("pct_complete").alias("pcnt")))).alias("Milestones")))
    team = (positions.where(F.col("staff_id").isNotNull()).groupBy("project_code").agg(F.sort_array(F.collect_set(
        F.struct(F.col("staff_id").alias("staff_id"), F.col("position_id").alias("position"),
                 F.col("manager_status").alias("role")))).alias("Asset_Team")))
    docs = with_parts(chosen.join(team, on="project_code", how="left"), miles)
    if not dropped:
        docs = docs.withColumn("Milestones", F.transform("Milestones", lambda m: m.withField(
            "desc", pj.clean_text(m["desc"]))))
    return docs


def project_catalog_feed(spark: SparkSession, tables_dir: str, target: str | None = None,
                         run_at: dt.datetime | None = None) -> DataFrame:
    """Publish the active and dropped catalogs; return (project_code, catalog, record)."""
    target = target or scratch_path(spark, "project_catalog")
    run_at = run_at or dt.datetime.now(dt.timezone.utc)
    projects, milestones, positions = (load(spark, tables_dir, t) for t in ("projects", "milestones", "positions"))
    out = []
    for name, dropped in (("active", False), ("dropped", True)):
        records = saved(feeds.json_records(catalog_documents(projects, milestones, positions, dropped),
                                           "project_code", part="part"), "portfolio")
        feeds.write_json_feed(records, f"{target}/{name}", "Projects", run_at, list(_PART))
        out.append(records.withColumn("catalog", F.lit(name)))
    return out[0].unionByName(out[1]).select("project_code", "catalog", "part", "record")


def contract_codes(projects: DataFrame) -> DataFrame:
    """Codes under partner contracts: externally sourced projects' own and
    discovery codes."""
    ext = projects.where(folded("project_source") == "external")
    return ext.select(F.col("project_code").alias("code")).unionByName(
        ext.select(F.col("discovery_code").alias("code"))).where(F.col("code").isNotNull()).distinct()


def alliance_documents(milestones: DataFrame, projects: DataFrame, codes: DataFrame, size: int = MILESTONES_PER_RECORD) -> DataFrame:
    """Milestone documents (map and list) of projects whose own or discovery
    code is under contract."""
    under = pj.matched_by(projects, codes, "code").select("project_code", "matched_by")
    rows = ms.named_rows(milestones).join(under.select("project_code"), on="project_code", how="left_semi")
    return with_parts(under.join(projects.select("project_code", "discovery_code"), on="project_code", how="left"), milestone_parts(rows, size))


def alliance_feed(spark: SparkSession, tables_dir: str, target: str | None = None,
                  run_at: dt.datetime | None = None) -> DataFrame:
    """Publish one document per contracted project under ``Candidate``: its
    codes, how it matched, each numbered milestone label as a top-level field
    ({date, pcnt}) and the dated labels newest first."""
    projects = load(spark, tables_dir, "projects")
    docs = alliance_documents(load(spark, tables_dir, "milestones"), projects, contract_codes(projects))
    records = saved(feeds.json_records(docs, "project_code", splice="milestones", part="part"), "portfolio")
    feeds.write_json_feed(records, target or scratch_path(spark, "alliance_feed"), "Candidate",
                          run_at or dt.datetime.now(dt.timezone.utc), list(_PART))
    return records


# --- Reference SQL (DuckDB) -----------------------------------------------

# An achievement is new in the month in which the first row that shows it was last changed.
ACHIEVEMENT_RUNS_SQL = """
WITH achieved AS (
  SELECT project_code, updated_at,
    CASE WHEN descriptor IS NULL OR trim(descriptor) = '' THEN milestone || ' Achieved'
         ELSE milestone || '(' || trim(descriptor) || ') Achieved' END AS label
  FROM milestones
  WHERE pct_complete = 100 AND year(plan_finish) = 2025
    AND milestone IN (""" + ", ".join(f"'{n}'" for n in ms.ACHIEVEMENT_NAMES) + """)
    AND project_code NOT IN (SELECT discovery_code FROM projects WHERE discovery_code IS NOT NULL)
), firsts AS (SELECT project_code, label, min(updated_at) AS at_first FROM achieved GROUP BY ALL)
SELECT project_code, label, CAST(greatest(date_trunc('month', at_first), TIMESTAMP '2025-01-01') AS DATE) AS run_month
FROM firsts WHERE at_first < TIMESTAMP '2026-01-01'
"""

REGULATORY_EXTRACT_SQL = """
WITH live AS (
  SELECT project_code, status, stage, business_category, modality FROM projects
  WHERE lower(trim(status)) IN ('ongoing', 'awaiting dev decision', 'strategic hold')
), shown AS (
  SELECT project_code, milestone,
    CAST(CASE WHEN pct_complete = 0 THEN coalesce(gem, plan_finish) WHEN pct_complete = 100 THEN plan_finish END
         AS DATE) AS display_date
  FROM milestones
), wide AS (
  SELECT project_code, """ + ",\n    ".join(
    f"min(display_date) FILTER (WHERE milestone = '{n}') AS \"{reshape.wide_name(n, 'DATE')}\""
    for n in REGULATORY_NAMES) + """
  FROM shown WHERE milestone IN (""" + ", ".join(f"'{n}'" for n in REGULATORY_NAMES) + """)
  GROUP BY project_code
), filings AS (
  SELECT project_code,
    min(CAST(plan_finish AS DATE)) FILTER (WHERE milestone = 'NDA Submission') AS s_us,
    min(CAST(plan_finish AS DATE)) FILTER (WHERE milestone = 'MAA Submission') AS s_eu,
    min(CAST(plan_finish AS DATE)) FILTER (WHERE milestone = 'CNDA Submission') AS s_cn,
    min(CAST(plan_finish AS DATE)) FILTER (WHERE milestone = 'JNDA Submission') AS s_jp,
    min(CAST(plan_finish AS DATE)) FILTER (WHERE milestone = 'NDA Approval') AS a_us,
    min(CAST(plan_finish AS DATE)) FILTER (WHERE milestone = 'MAA Approval') AS a_eu,
    min(CAST(plan_finish AS DATE)) FILTER (WHERE milestone = 'CNDA Approval') AS a_cn,
    min(CAST(plan_finish AS DATE)) FILTER (WHERE milestone = 'JNDA Approval') AS a_jp
  FROM milestones GROUP BY project_code
), earliest AS (
  SELECT project_code, least(s_us, s_eu, s_cn, s_jp) AS s, least(a_us, a_eu, a_cn, a_jp) AS a, *
  FROM filings
)
SELECT l.*, w.* EXCLUDE (project_code),
  e.s AS earliest_submission_date,
  CASE WHEN e.s IS NOT NULL THEN concat_ws('/', CASE WHEN s_us = e.s THEN 'US' END, CASE WHEN s_eu = e.s THEN 'EU' END,
    CASE WHEN s_cn = e.s THEN 'China' END, CASE WHEN s_jp = e.s THEN 'Japan' END) END AS earliest_submission_region,
  e.a AS earliest_approval_date,
  CASE WHEN e.a IS NOT NULL THEN concat_ws('/', CASE WHEN a_us = e.a THEN 'US' END, CASE WHEN a_eu = e.a THEN 'EU' END,
    CASE WHEN a_cn = e.a THEN 'China' END, CASE WHEN a_jp = e.a THEN 'Japan' END) END AS earliest_approval_region
FROM live l LEFT JOIN wide w USING (project_code) LEFT JOIN earliest e USING (project_code)
"""
