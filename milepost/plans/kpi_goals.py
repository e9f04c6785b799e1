"""Goals and KPIs per project for the goals feed.

Each project's latest weekly KPI snapshot becomes one tree (and, in the feed,
one sparse JSON document): the project, its goals (number, description,
status) and under each goal its KPIs (description, status, latest estimate,
source). Statuses and estimates are cleaned the way the feeds show them:
trimmed, one spelling per status, and blank or sentinel text as null.

The latest snapshot is a grouped maximum joined back on (project, date), so
a project with many snapshots costs one partial aggregation, and only that
snapshot's rows are nested; a project's tree is as large as one snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators import nested
from milepost.plans.baselines import clean_kpi_le
from milepost.session import saved, scratch_path
from milepost.sources import feeds
from milepost.tables import load

# Status text that means "no status".
BLANK_STATUSES = ["", "nan", "none", "null"]

GOAL_COLUMNS = ["goal_kpi_number", "goal_description", "goal_status"]
KPI_COLUMNS = ["kpi_description", "kpi_status", "kpi_le", "kpi_source"]


def clean_status(c: Column) -> Column:
    """``' green '`` -> ``'Green'``; blank and 'nan' spellings -> null."""
    t = F.trim(c)
    return F.when(~F.lower(t).isin(BLANK_STATUSES), F.initcap(F.lower(t)))


def latest_snapshot_rows(kpis: DataFrame) -> DataFrame:
    """The rows of each project's latest dated snapshot."""
    dated = kpis.where(F.col("snapshot_date").isNotNull())
    latest = dated.groupBy(F.col("project_code").alias("_lp")).agg(F.max("snapshot_date").alias("_ld"))
    cond = (F.col("project_code") == F.col("_lp")) & (F.col("snapshot_date") == F.col("_ld"))
    return dated.join(latest, on=cond, how="left_semi")


def goal_tree(kpis: DataFrame) -> DataFrame:
    """(project_code, snapshot_date, goals[{goal..., kpis[{kpi...}]}]), goals
    and KPIs sorted by their fields."""
    rows = latest_snapshot_rows(kpis).select(
        "project_code", "snapshot_date", F.trim("goal_kpi_number").alias("goal_kpi_number"), "goal_description",
        clean_status(F.col("goal_status")).alias("goal_status"), "kpi_description",
        clean_status(F.col("kpi_status")).alias("kpi_status"), clean_kpi_le().alias("kpi_le"), "kpi_source")
    return nested.nest_levels(rows, [(["project_code", "snapshot_date"], "goals"), (GOAL_COLUMNS, "kpis")],
                              KPI_COLUMNS)


def kpi_goal_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goal_tree(load(spark, tables_dir, "kpi_snapshots"))


def kpi_goal_feed(spark: SparkSession, tables_dir: str, target: str | None = None,
                  run_at: dt.datetime | None = None) -> DataFrame:
    """Publish one sparse JSON document per project under ``KPIGoals``; return
    (project_code, record)."""
    records = saved(feeds.json_records(kpi_goal_tree(spark, tables_dir), "project_code"), "kpi-goals")
    feeds.write_json_feed(records, target or scratch_path(spark, "kpi_goal_feed"), "KPIGoals",
                          run_at or dt.datetime.now(dt.timezone.utc), "project_code")
    return records

