"""Tables in the layout of the reporting warehouse, which checks names, order and types on load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from milepost.functions.dates import normalize_timestamp
from milepost.operators import rules
from milepost.plans.projects import KPI_TEXT_COLUMNS
from milepost.tables import load

DATE_COLUMNS = ["stage_start", "cs", "reg_tox_start", "nco", "ind_submitted", "ind_approval", "fih", "fip"]
PROJECT_LAYOUT = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("PROJECT_CODE", "DISCOVERY_CODE", "STATUS", "STAGE", "MODALITY")]
    + [T.StructField("CREATED_YEAR", T.IntegerType())]
    + [T.StructField(name.upper(), T.TimestampType()) for name in DATE_COLUMNS]
    + [T.StructField("REMARK", T.StringType())])


def warehouse_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every project in the warehouse's columns, for appending to its table.

    Dates stand at 10:00 UTC, so that readers in Europe and America see the same
    day. ``REMARK`` is filled in by hand there and arrives empty.
    """
    projects = load(spark, tables_dir, "projects")
    dated = projects.withColumns({c: normalize_timestamp(c, "day_plus_10h") for c in DATE_COLUMNS}
                                 | {"created year": normalize_timestamp("created", "year")})
    return rules.conform_to_schema(rules.normalize_column_names(dated), PROJECT_LAYOUT, optional=["REMARK"])


def typed_kpi_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI snapshots with each text column in the type that all of its values have.

    Spellings of a missing value become null, in text columns too.
    """
    kpis = load(spark, tables_dir, "kpi_snapshots")
    types = rules.infer_column_types(kpis, KPI_TEXT_COLUMNS).collect()  # one row for each column
    return rules.cast_inferred(kpis, {r.column_name: r.inferred_type for r in types})


WAREHOUSE_PROJECTS_SQL = """
SELECT project_code, discovery_code, status, stage, modality, year(created AT TIME ZONE 'UTC'),
       date_trunc('day', stage_start AT TIME ZONE 'UTC') + INTERVAL 10 HOUR,
       date_trunc('day', cs AT TIME ZONE 'UTC') + INTERVAL 10 HOUR,
       date_trunc('day', reg_tox_start AT TIME ZONE 'UTC') + INTERVAL 10 HOUR,
       date_trunc('day', nco AT TIME ZONE 'UTC') + INTERVAL 10 HOUR,
       date_trunc('day', ind_submitted AT TIME ZONE 'UTC') + INTERVAL 10 HOUR,
       date_trunc('day', ind_approval AT TIME ZONE 'UTC') + INTERVAL 10 HOUR,
       date_trunc('day', fih AT TIME ZONE 'UTC') + INTERVAL 10 HOUR,
       date_trunc('day', fip AT TIME ZONE 'UTC') + INTERVAL 10 HOUR, NULL
FROM projects
"""

# The latest estimate is the one column whose values are all numbers.
TYPED_KPI_SNAPSHOTS_SQL = """
SELECT project_code, snapshot_date AT TIME ZONE 'UTC',
       CASE WHEN lower(trim(goal_kpi_number)) NOT IN ('', 'nan', 'null', '00:00.0') THEN trim(goal_kpi_number) END,
       CASE WHEN lower(trim(goal_description)) NOT IN ('', 'nan', 'null', '00:00.0') THEN trim(goal_description) END,
       CASE WHEN lower(trim(goal_status)) NOT IN ('', 'nan', 'null', '00:00.0') THEN trim(goal_status) END,
       CASE WHEN lower(trim(kpi_description)) NOT IN ('', 'nan', 'null', '00:00.0') THEN trim(kpi_description) END,
       CASE WHEN lower(trim(kpi_status)) NOT IN ('', 'nan', 'null', '00:00.0') THEN trim(kpi_status) END,
       TRY_CAST(CASE WHEN lower(trim(kpi_le)) NOT IN ('', 'nan', 'null', '00:00.0') THEN trim(kpi_le) END AS DOUBLE),
       CASE WHEN lower(trim(kpi_source)) NOT IN ('', 'nan', 'null', '00:00.0') THEN trim(kpi_source) END
FROM kpi_snapshots
"""
