"""Staffing status of project positions from field presence and dates.

Two rule sets exist: the current one, judged on the as-of day, and the
override one, which only applies where the override field says ``Open`` and is
judged a day later. Each is a first-match-wins list of named conditions, so
the whole job is one projection over the positions table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.rules import classify
from milepost.tables import load

CURRENT_DAY = dt.date(2025, 6, 30)
OVERRIDE_DAY = dt.date(2025, 7, 1)
NO_MATCH = "Incomplete"


def blank(df: DataFrame, name: str) -> Column:
    """Null, or empty after trimming for text columns."""
    c = F.col(name)
    if df.schema[name].dataType.typeName() == "string":
        return c.isNull() | (F.trim(c) == "")
    return c.isNull()


def all_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def staffed(df: DataFrame) -> Column:
    return all_of([~blank(df, c) for c in ("joining", "allocation_end", "position_id", "requisition", "rate")])


def current_rules(df: DataFrame, day: dt.date = CURRENT_DAY) -> list[tuple[Column, str]]:
    """The current rule set, in order."""
    d = F.lit(day)

    def b(c: str) -> Column:
        return blank(df, c)

    kept = b("descoped")
    managed = kept & ~b("manager_status")
    status = F.col("position_status")
    opening = (((b("position_id") | b("requisition")) & (status == "To Be Created"))
               | (~b("position_id") & b("requisition") & status.isin("Pending Approval", "Approved"))
               | (~b("position_id") & ~b("requisition") & (status == "Approved")))
    full = staffed(df)
    j, end, last = F.col("joining"), F.col("allocation_end"), F.col("last_day")
    return [
        (kept & b("manager_status") & b("extra_demand"), "Pipeline"),
        (managed & b("joining") & b("rate") & opening, "Open"),
        (managed & ~b("rate") & (j >= d) & b("extra_demand"), "Offered"),
        (managed & full & (j <= d) & (d < end) & b("extra_demand"), "Active"),
        (F.col("descoped") == "Descoped", "Descoped"),
        (managed & full & (j <= d) & (d <= end) & ~b("staff_id") & ~b("extra_demand"), "adlDemand"),
        (managed & full & (j <= d) & (end < d) & (b("last_day") | (last > d)), "Archive"),
        (managed & full & (last < d), "Exit"),
    ]


def override_rules(df: DataFrame, day: dt.date = OVERRIDE_DAY) -> list[tuple[Column, str]]:
    """The override rule set, in order; gated by ``status_override == 'Open'``."""
    d = F.lit(day)

    def b(c: str) -> Column:
        return blank(df, c)

    kept = b("descoped")
    gated = kept & (F.col("status_override") == "Open")
    full = staffed(df)
    j, end, last = F.col("joining"), F.col("allocation_end"), F.col("last_day")
    empty = all_of([b(c) for c in ("status_override", "position_id", "requisition", "rate", "extra_demand",
                                   "joining", "allocation_end", "last_day")])
    return [
        (kept & (F.col("position_status") == "To Be Created") & empty, "Pipeline"),
        (gated & b("joining") & b("rate"), "Open"),
        (gated & ~b("rate") & (j > d) & b("extra_demand"), "Offered"),
        (gated & full & (j <= d) & (d <= end) & b("extra_demand"), "Active"),
        (F.col("descoped") == "Descoped", "Descoped"),
        (gated & full & (j <= d) & (d <= end) & ~b("staff_id") & ~b("extra_demand"), "adlDemand"),
        (gated & full & (j <= d) & (end < d) & b("last_day"), "Archive"),
        (gated & full & (last < d), "Exit"),
    ]


def lifecycle_status(df: DataFrame, rules: list[tuple[Column, str]], out: str = "status") -> DataFrame:
    return df.withColumn(out, classify(rules, NO_MATCH))


def staffing_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    positions = load(spark, tables_dir, "positions")
    return lifecycle_status(positions, current_rules(positions)).select("position_row", "status")


def staffing_status_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    positions = load(spark, tables_dir, "positions")
    return lifecycle_status(positions, override_rules(positions)).select("position_row", "status")


def headcount_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and calendar month, the positions filled at any time in it and their mean rate."""
    end = F.least("allocation_end", "last_day")  # a null last day leaves the allocation's end
    filled = load(spark, tables_dir, "positions").withColumn("end", end).where(
        F.col("allocation_end").isNotNull() & (F.col("end") >= F.col("joining"))
        & ~F.col("descoped").eqNullSafe("Descoped"))
    months = F.sequence(F.trunc("joining", "month"), F.trunc("end", "month"), F.expr("INTERVAL 1 MONTH"))
    return filled.select("project_code", "rate", F.explode(months).alias("month")).groupBy("project_code", "month") \
        .agg(F.count(F.lit(1)).alias("headcount"), F.avg("rate").alias("mean_rate"))


# --- Reference SQL (DuckDB) -----------------------------------------------

def _b(c: str, text: bool = True) -> str:
    return f"({c} IS NULL OR trim({c}) = '')" if text else f"({c} IS NULL)"


_STAFFED = " AND ".join(f"NOT {_b(c, c not in ('joining', 'allocation_end', 'rate'))}"
                        for c in ("joining", "allocation_end", "position_id", "requisition", "rate"))

STAFFING_STATUS_SQL = f"""
SELECT position_row, CASE
  WHEN {_b('descoped')} AND {_b('manager_status')} AND {_b('extra_demand')} THEN 'Pipeline'
  WHEN {_b('descoped')} AND NOT {_b('manager_status')} AND {_b('joining', False)} AND {_b('rate', False)} AND (
       (({_b('position_id')} OR {_b('requisition')}) AND position_status = 'To Be Created')
    OR (NOT {_b('position_id')} AND {_b('requisition')} AND position_status IN ('Pending Approval', 'Approved'))
    OR (NOT {_b('position_id')} AND NOT {_b('requisition')} AND position_status = 'Approved')) THEN 'Open'
  WHEN {_b('descoped')} AND NOT {_b('manager_status')} AND rate IS NOT NULL AND joining >= DATE '2025-06-30'
       AND {_b('extra_demand')} THEN 'Offered'
  WHEN {_b('descoped')} AND NOT {_b('manager_status')} AND {_STAFFED} AND joining <= DATE '2025-06-30'
       AND DATE '2025-06-30' < allocation_end AND {_b('extra_demand')} THEN 'Active'
  WHEN descoped = 'Descoped' THEN 'Descoped'
  WHEN {_b('descoped')} AND NOT {_b('manager_status')} AND {_STAFFED} AND joining <= DATE '2025-06-30'
       AND DATE '2025-06-30' <= allocation_end AND NOT {_b('staff_id')} AND NOT {_b('extra_demand')} THEN 'adlDemand'
  WHEN {_b('descoped')} AND NOT {_b('manager_status')} AND {_STAFFED} AND joining <= DATE '2025-06-30'
       AND allocation_end < DATE '2025-06-30' AND (last_day IS NULL OR last_day > DATE '2025-06-30') THEN 'Archive'
  WHEN {_b('descoped')} AND NOT {_b('manager_status')} AND {_STAFFED} AND last_day < DATE '2025-06-30' THEN 'Exit'
  ELSE 'Incomplete' END AS status
FROM positions
"""

_GATE = f"{_b('descoped')} AND status_override = 'Open'"

STAFFING_STATUS_OVERRIDE_SQL = f"""
SELECT position_row, CASE
  WHEN {_b('descoped')} AND position_status = 'To Be Created' AND {_b('status_override')} AND {_b('position_id')}
       AND {_b('requisition')} AND rate IS NULL AND {_b('extra_demand')} AND joining IS NULL
       AND allocation_end IS NULL AND last_day IS NULL THEN 'Pipeline'
  WHEN {_GATE} AND joining IS NULL AND rate IS NULL THEN 'Open'
  WHEN {_GATE} AND rate IS NOT NULL AND joining > DATE '2025-07-01' AND {_b('extra_demand')} THEN 'Offered'
  WHEN {_GATE} AND {_STAFFED} AND joining <= DATE '2025-07-01' AND DATE '2025-07-01' <= allocation_end
       AND {_b('extra_demand')} THEN 'Active'
  WHEN descoped = 'Descoped' THEN 'Descoped'
  WHEN {_GATE} AND {_STAFFED} AND joining <= DATE '2025-07-01' AND DATE '2025-07-01' <= allocation_end
       AND NOT {_b('staff_id')} AND NOT {_b('extra_demand')} THEN 'adlDemand'
  WHEN {_GATE} AND {_STAFFED} AND joining <= DATE '2025-07-01' AND allocation_end < DATE '2025-07-01'
       AND last_day IS NULL THEN 'Archive'
  WHEN {_GATE} AND {_STAFFED} AND last_day < DATE '2025-07-01' THEN 'Exit'
  ELSE 'Incomplete' END AS status
FROM positions
"""

HEADCOUNT_BY_MONTH_SQL = """
WITH filled AS (
  SELECT project_code, rate, joining, least(allocation_end, coalesce(last_day, allocation_end)) AS until
  FROM positions WHERE joining IS NOT NULL AND allocation_end IS NOT NULL AND descoped IS DISTINCT FROM 'Descoped'
),
months AS (
  SELECT project_code, rate,
    unnest(generate_series(date_trunc('month', joining)::TIMESTAMP, until::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month
  FROM filled WHERE until >= joining
)
SELECT project_code, month, count(*) AS headcount, avg(rate) AS mean_rate FROM months GROUP BY ALL
"""
