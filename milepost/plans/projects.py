"""Project master jobs: key checks, batch updates, related-table flags,
validation counts, text clean-up, type inference, date encodings and the
small project feeds (JSON records, XML cells, program tree).

All of these are projections, one aggregation, or joins against key sets
reduced with ``distinct`` first; nothing is collected to the driver except
one-row validation counts.
"""

from __future__ import annotations

import datetime as dt
import html

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from milepost.functions.dates import date_encodings as encodings
from milepost.operators import joins, rules, sets
from milepost.operators.nested import group_extremes
from milepost.session import saved, scratch_path
from milepost.sources import feeds, writers
from milepost.tables import load


# --- Keys and flags ---------------------------------------------------------

def compare_project_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sets.compare_keys(load(spark, tables_dir, "projects"), load(spark, tables_dir, "milestones"),
                             ["project_code"], ("both", "projects only", "milestones only"))


def matched_by(projects: DataFrame, owners: DataFrame, owner_key: str = "project_code") -> DataFrame:
    """Projects whose own or discovery code owns a row of ``owners``, once each."""
    codes = owners.select(F.col(owner_key).alias("_code")).where(F.col("_code").isNotNull()).distinct()
    own = codes.select(F.col("_code").alias("_own"), F.lit(True).alias("_by_own"))
    disc = codes.select(F.col("_code").alias("_disc"), F.lit(True).alias("_by_disc"))
    j = (projects.select("project_code", "discovery_code")
         .join(own, F.col("project_code") == F.col("_own"), "left")
         .join(disc, F.col("discovery_code") == F.col("_disc"), "left"))
    by_own = F.coalesce(F.col("_by_own"), F.lit(False))
    by_disc = F.coalesce(F.col("_by_disc"), F.lit(False))
    return j.where(by_own | by_disc).select(
        "project_code", F.when(by_own & by_disc, F.lit("both")).when(by_own, F.lit("project"))
        .otherwise(F.lit("discovery")).alias("matched_by"))


def projects_with_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matched_by(load(spark, tables_dir, "projects"), load(spark, tables_dir, "studies"))


RELATED_TABLES = {"has_milestones": "milestones", "has_studies": "studies", "has_baselines": "baselines",
                  "has_positions": "positions"}


def related_table_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = load(spark, tables_dir, "projects", ["project_code"])
    for flag, table in RELATED_TABLES.items():
        out = joins.flag_exists(out, load(spark, tables_dir, table, ["project_code"]), "project_code", flag)
    return out


# --- Batch updates ---------------------------------------------------------

PROJECT_UPDATE_COLUMNS = ["cs", "fih", "modality"]
LAST_UPDATE_FIRST = ["-entered_at", "-row_id"]


def apply_project_updates(projects: DataFrame, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Project-level corrections as batch updates: the latest per project wins
    and replaces the columns even with nulls. Returns (projects, unmatched keys)."""
    updates = corrections.where(F.col("baseline_event").isNull())
    return joins.batch_update(projects, updates, "project_code", LAST_UPDATE_FIRST, PROJECT_UPDATE_COLUMNS)


def batch_update_projects(spark: SparkSession, tables_dir: str, unmatched_target: str | None = None) -> DataFrame:
    """Updated projects; update keys that match no project are written beside."""
    updated, unmatched = apply_project_updates(load(spark, tables_dir, "projects"),
                                               load(spark, tables_dir, "corrections"))
    writers.write_table(unmatched, unmatched_target or scratch_path(spark, "unmatched_updates"))
    return updated.select("project_code", *PROJECT_UPDATE_COLUMNS)


# --- Validation -------------------------------------------------------------

def percent_checks(pct: Column) -> dict[str, Column]:
    return {"null_pct": pct.isNull(), "not_whole": pct.isNotNull() & (pct != F.floor(pct)),
            "out_of_range": pct.isNotNull() & ((pct < 0) | (pct > 100))}


def validate_milestone_percent(spark: SparkSession, tables_dir: str, offenders_target: str | None = None) -> DataFrame:
    """One row of violation counts; offending rows are written beside with their row_id."""
    rows = load(spark, tables_dir, "milestones", ["row_id", "project_code", "milestone", "pct_complete"])
    checks = percent_checks(F.col("pct_complete"))
    offenders = rows.where(checks["not_whole"] | checks["out_of_range"])
    writers.write_table(offenders, offenders_target or scratch_path(spark, "percent_offenders"))
    return rules.validation_counts(rows, checks)


# --- Text -------------------------------------------------------------------

@pandas_udf(T.StringType())
def decode_entities(text: pd.Series) -> pd.Series:
    """HTML character references (named and numeric) decoded, per Arrow batch."""
    return text.map(lambda t: html.unescape(t) if isinstance(t, str) else t)


TAG = r"<[^>]*>"


def strip_html(c: Column) -> Column:
    """Decode entities first, then drop every '<...>' span (script and style text stays)."""
    return F.regexp_replace(decode_entities(c), TAG, "")


def html_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = load(spark, tables_dir, "pages", ["page_id", "html"])
    return pages.select("page_id", strip_html(F.col("html")).alias("text"))


# Characters the JSON feeds cannot carry as they are, and their stand-ins.
FEED_TEXT_REPLACEMENTS = [("[", "("), ("{", "("), ("]", ")"), ("}", ")"), ("\t", " ")]


def clean_text(c: Column, replacements: list[tuple[str, str]] = FEED_TEXT_REPLACEMENTS) -> Column:
    src = "".join(a for a, _ in replacements)
    dst = "".join(b for _, b in replacements)
    return F.translate(c, src, dst)


def clean_feed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    kpis = load(spark, tables_dir, "kpi_snapshots", ["project_code", "goal_kpi_number", "kpi_description"])
    return kpis.select("project_code", "goal_kpi_number", clean_text(F.col("kpi_description")).alias("kpi_description"))


KPI_TEXT_COLUMNS = ["goal_kpi_number", "goal_description", "goal_status", "kpi_description", "kpi_status",
                    "kpi_le", "kpi_source"]


def kpi_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.infer_column_types(load(spark, tables_dir, "kpi_snapshots"), KPI_TEXT_COLUMNS)


def date_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    projects = load(spark, tables_dir, "projects", ["project_code", "fih"]).where(F.col("fih").isNotNull())
    return projects.select("project_code", *encodings(F.col("fih"), "date"))


def project_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project, the span of its plan and how many studies, positions and baselines it has.

    Each table is summarised to a row per project before they are joined.
    """
    span = group_extremes(load(spark, tables_dir, "milestones"), ["project_code"], "plan_finish")
    counts = {"studies": "study_number", "positions": "position_row", "baselines": "row_id"}
    held = [load(spark, tables_dir, table, ["project_code", key]).distinct().groupBy("project_code")
            .agg(F.count(F.lit(1)).alias(table)) for table, key in counts.items()]
    projects = load(spark, tables_dir, "projects", ["project_code"])
    return joins.join_all([projects, span, *held], ["project_code"], "left").fillna(0, list(counts))


# --- Project feeds ----------------------------------------------------------

FEED_COLUMNS = ["project_code", "status", "stage", "modality", "fih"]
XML_COLUMNS = ["project_code", "stage", "modality"]


def json_feed_records(spark: SparkSession, tables_dir: str, target: str | None = None,
                      run_at: dt.datetime | None = None) -> DataFrame:
    """Sparse JSON record per project, published under ``Projects`` with run metadata."""
    projects = load(spark, tables_dir, "projects", FEED_COLUMNS)
    records = saved(feeds.json_records(projects, "project_code", FEED_COLUMNS, drop_blank=False), "projects")
    feeds.write_json_feed(records, target or scratch_path(spark, "projects_feed"), "Projects",
                          run_at or dt.datetime.now(dt.timezone.utc), "project_code")
    return records


def xml_feed_cells(spark: SparkSession, tables_dir: str, target: str | None = None,
                   run_at: dt.datetime | None = None) -> DataFrame:
    """One XML element per non-null cell; the channel feed is written beside."""
    projects = load(spark, tables_dir, "projects", XML_COLUMNS)
    cells = saved(feeds.xml_cells(projects, "project_code", XML_COLUMNS), "projects")
    feeds.write_xml_feed(cells, target or scratch_path(spark, "channel_feed"), "project_code",
                         run_at or dt.datetime.now(dt.timezone.utc))
    return cells.select("project_code", "column_name", "element")


def program_tree(projects: DataFrame, milestones: DataFrame) -> DataFrame:
    """Program -> projects (by code) -> milestones (by name, least date)."""
    firsts = (milestones.where(F.col("milestone").isNotNull() & F.col("plan_finish").isNotNull())
              .groupBy("project_code", "milestone").agg(F.min("plan_finish").alias("date")))
    per_project = firsts.groupBy("project_code").agg(
        F.sort_array(F.collect_list(F.struct("milestone", "date"))).alias("milestones"))
    rows = projects.select("program", "project_code", "stage").join(per_project, on="project_code", how="left")
    rows = rows.withColumn("milestones", F.coalesce(F.col("milestones"), F.array().cast(per_project.schema[
        "milestones"].dataType)))
    return rows.groupBy("program").agg(
        F.sort_array(F.collect_list(F.struct("project_code", "stage", "milestones"))).alias("projects"))


def program_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return program_tree(load(spark, tables_dir, "projects"), load(spark, tables_dir, "milestones"))


# --- Publishing ---------------------------------------------------------------

def publish_snapshot(spark: SparkSession, tables_dir: str, root: str | None = None,
                     as_of: dt.date | None = None, routes: dict[str, str] | None = None) -> DataFrame:
    """Publish the project feed records to each destination marked yes and
    return every copy written, tagged by its folder."""
    root = root or scratch_path(spark, "published")
    as_of = as_of or dt.date.today()
    routes = routes or {"portal": "Yes", "archive": "yes", "sandbox": "no"}
    destinations = {name: f"{root}/{name}" for name in routes}
    projects = load(spark, tables_dir, "projects", FEED_COLUMNS)
    records = feeds.json_records(projects, "project_code", FEED_COLUMNS, drop_blank=False)
    written = feeds.publish(records, "projects", routes, destinations, as_of)
    return sets.union_sources([spark.read.json(p).withColumn("copy", F.lit(p.rsplit("/", 2)[-2] + "/" +
                                                                           p.rsplit("/", 1)[-1]))
                               for p in written])


# --- Reference SQL (DuckDB) -----------------------------------------------

COMPARE_PROJECT_KEYS_SQL = """
WITH p AS (SELECT DISTINCT project_code FROM projects), m AS (SELECT DISTINCT project_code FROM milestones)
SELECT coalesce(p.project_code, m.project_code) AS project_code,
  CASE WHEN p.project_code IS NOT NULL AND m.project_code IS NOT NULL THEN 'both'
       WHEN p.project_code IS NOT NULL THEN 'projects only' ELSE 'milestones only' END AS side
FROM p FULL JOIN m ON p.project_code = m.project_code
"""

PROJECTS_WITH_STUDIES_SQL = """
WITH s AS (SELECT DISTINCT project_code FROM studies WHERE project_code IS NOT NULL),
f AS (SELECT project_code, project_code IN (SELECT project_code FROM s) AS o,
             coalesce(discovery_code IN (SELECT project_code FROM s), false) AS d FROM projects)
SELECT project_code, CASE WHEN o AND d THEN 'both' WHEN o THEN 'project' ELSE 'discovery' END AS matched_by
FROM f WHERE o OR d
"""

RELATED_TABLE_FLAGS_SQL = """
SELECT project_code,
  CASE WHEN project_code IN (SELECT project_code FROM milestones WHERE project_code IS NOT NULL) THEN 'Y' ELSE 'N' END
    AS has_milestones,
  CASE WHEN project_code IN (SELECT project_code FROM studies WHERE project_code IS NOT NULL) THEN 'Y' ELSE 'N' END
    AS has_studies,
  CASE WHEN project_code IN (SELECT project_code FROM baselines WHERE project_code IS NOT NULL) THEN 'Y' ELSE 'N' END
    AS has_baselines,
  CASE WHEN project_code IN (SELECT project_code FROM positions WHERE project_code IS NOT NULL) THEN 'Y' ELSE 'N' END
    AS has_positions
FROM projects
"""

BATCH_UPDATE_PROJECTS_SQL = """
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project_code ORDER BY entered_at DESC NULLS LAST,
                                               row_id DESC) AS rn
                 FROM corrections WHERE baseline_event IS NULL AND project_code IS NOT NULL) WHERE rn = 1
)
SELECT p.project_code, CASE WHEN u.project_code IS NOT NULL THEN u.cs ELSE p.cs END AS cs,
  CASE WHEN u.project_code IS NOT NULL THEN u.fih ELSE p.fih END AS fih,
  CASE WHEN u.project_code IS NOT NULL THEN u.modality ELSE p.modality END AS modality
FROM projects p LEFT JOIN u ON u.project_code = p.project_code
"""

VALIDATE_MILESTONE_PERCENT_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE pct_complete IS NULL) AS null_pct,
  count(*) FILTER (WHERE pct_complete IS NOT NULL AND pct_complete <> floor(pct_complete)) AS not_whole,
  count(*) FILTER (WHERE pct_complete < 0 OR pct_complete > 100) AS out_of_range
FROM milestones
"""

CLEAN_FEED_TEXT_SQL = """
SELECT project_code, goal_kpi_number, translate(kpi_description, '[{]}' || chr(9), '(())' || ' ') AS kpi_description
FROM kpi_snapshots
"""

DATE_ENCODINGS_SQL = """
SELECT project_code, fih::DATE AS date, strftime(fih::DATE, '%d-%b-%Y') AS date_string,
  epoch(fih::DATE::TIMESTAMP)::BIGINT AS date_num, (fih::DATE - DATE '1899-12-30')::BIGINT AS date_excel
FROM projects WHERE fih IS NOT NULL
"""

_XML_ESCAPE = ("replace(replace(replace(replace(replace({c}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
               "'\"', '&quot;'), '''', '&apos;')")

XML_FEED_CELLS_SQL = " UNION ALL ".join(
    f"SELECT project_code, '{c}' AS column_name, '<Value Name=\"{c}\">' || "
    f"{_XML_ESCAPE.format(c=c + '::VARCHAR')} || '</Value>' AS element FROM projects WHERE {c} IS NOT NULL"
    for c in XML_COLUMNS)

PROGRAM_FEED_SQL = """
WITH f AS (SELECT project_code, milestone, min(plan_finish) AS date FROM milestones
           WHERE milestone IS NOT NULL AND plan_finish IS NOT NULL GROUP BY ALL),
pm AS (SELECT project_code, list(struct_pack(milestone := milestone, date := date) ORDER BY milestone) AS ms
       FROM f GROUP BY project_code)
SELECT p.program, list(struct_pack(project_code := p.project_code, stage := p.stage,
  milestones := coalesce(pm.ms, [])) ORDER BY p.project_code) AS projects
FROM projects p LEFT JOIN pm ON pm.project_code = p.project_code GROUP BY p.program
"""


# --- Lineage --------------------------------------------------------------------

def trace_origins(projects: DataFrame) -> DataFrame:
    """Each project's origin through its discovery codes, the steps to it, and when the line began.

    Every pass doubles the steps that are known, by looking up where the
    project reached so far has got to itself. So a line of a thousand transitions takes
    ten joins. Passes end when one brings nothing new; what is still on its way
    then goes round in a circle and has no origin.
    """
    own = projects.select("project_code", "discovery_code", "created")
    parent = projects.select(F.col("project_code").alias("_code"), F.col("created").alias("_began"))
    found = F.col("_code").isNull()
    lines = own.join(parent, F.col("discovery_code") == F.col("_code"), "left").select(
        "project_code", F.coalesce("_code", "project_code").alias("reached"), F.when(found, 0).otherwise(1).cast("long").alias("steps"),
        F.least("created", "_began").alias("began"), found.alias("done"), F.lit(True).alias("news"))
    lines = saved(lines, "lineage")
    while not lines.where("news AND NOT done").isEmpty():
        ahead = lines.select(*[F.col(c).alias("_" + c) for c in ["project_code", "reached", "steps", "began", "done"]])
        open_lines = lines.where(~F.col("done")).join(ahead, F.col("reached") == F.col("_project_code")).select(
            "project_code", F.col("_reached").alias("reached"), (F.col("steps") + F.col("_steps")).alias("steps"),
            F.least("began", "_began").alias("began"), F.col("_done").alias("done"), (F.col("_began") < F.col("began")).alias("earlier"))
        step = saved(open_lines, "lineage-step")
        news = not step.where("done OR earlier").isEmpty()
        lines = saved(lines.where("done").withColumn("news", F.lit(False))
                      .unionByName(step.drop("earlier").withColumn("news", F.lit(news))), "lineage")
    return lines.select("project_code", F.when(F.col("done"), F.col("reached")).alias("origin_code"),
                        F.when(F.col("done"), F.col("steps")).alias("transitions"), "began")


def project_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every project traced back to the project it began as."""
    return trace_origins(load(spark, tables_dir, "projects", ["project_code", "discovery_code", "created"]))


PROJECT_LINEAGE_SQL = """
WITH RECURSIVE walk AS (
  SELECT project_code AS code, project_code AS here, discovery_code AS next, created, [project_code] AS passed, false AS circle
  FROM projects
  UNION ALL
  SELECT w.code, p.project_code, p.discovery_code, p.created, list_append(w.passed, p.project_code),
    list_contains(w.passed, p.project_code)
  FROM walk w JOIN projects p ON p.project_code = w.next WHERE NOT w.circle
),
lines AS (
  SELECT code, bool_or(circle) AS circle, arg_max(here, len(passed)) AS origin, max(len(passed)) - 1 AS steps, min(created) AS began
  FROM walk GROUP BY code
)
SELECT code, CASE WHEN NOT circle THEN origin END, CASE WHEN NOT circle THEN steps END, began FROM lines
"""


# --- Extracts -------------------------------------------------------------------

def write_category_extracts(projects: DataFrame, target: str, by: str = "business_category") -> DataFrame:
    """One UTF-8 CSV extract with header per category (null has its own);
    returns each project with the extract folder it went to."""
    writers.write_delimited(projects, target, split_by=by)
    folder = F.concat(F.lit(f"{by}="), F.coalesce(F.col(by), F.lit("__HIVE_DEFAULT_PARTITION__")))
    return projects.select("project_code", folder.alias("extract"))


def write_delimited_extracts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return write_category_extracts(load(spark, tables_dir, "projects"), target or scratch_path(spark, "extracts"))

PROJECT_OVERVIEW_SQL = """
SELECT p.project_code,
       (SELECT min(plan_finish) FROM milestones m WHERE m.project_code = p.project_code) AT TIME ZONE 'UTC',
       (SELECT max(plan_finish) FROM milestones m WHERE m.project_code = p.project_code) AT TIME ZONE 'UTC',
       (SELECT count(DISTINCT study_number) FROM studies s WHERE s.project_code = p.project_code),
       (SELECT count(DISTINCT position_row) FROM positions o WHERE o.project_code = p.project_code),
       (SELECT count(DISTINCT row_id) FROM baselines b WHERE b.project_code = p.project_code)
FROM projects p
"""
