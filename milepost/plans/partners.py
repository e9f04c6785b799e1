"""Partners and vendors: progress of the projects under contract, and a check of invoiced work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.common import blank
from milepost.plans.milestones import AS_OF
from milepost.tables import load

# --- Contracts ------------------------------------------------------------------

def covered_projects(contracts: DataFrame, projects: DataFrame) -> DataFrame:
    """Each contract with the projects whose own or discovery code it names; one row without a project for none."""
    codes = projects.select("project_code", F.explode(F.array_distinct(
        F.array("project_code", "discovery_code"))).alias("research_code")).where(~blank("research_code"))
    return contracts.select("contract_id", "partner", "research_code").join(codes, "research_code", "left") \
        .select("contract_id", "partner", "project_code")


def milestone_progress(milestones: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per project: its milestones, those achieved, and the next date among the others."""
    rows = milestones.where(F.col("milestone").isNotNull()) \
        .select("row_id", "project_code", "plan_finish", "pct_complete").distinct()
    achieved = F.coalesce(F.col("pct_complete") == 100, F.lit(False))
    return rows.groupBy("project_code").agg(
        F.count(F.lit(1)).alias("milestones"), F.count_if(achieved).alias("achieved"),
        F.min(F.when(~achieved & (F.col("plan_finish") > F.lit(as_of)), F.col("plan_finish"))).alias("next_date"))


def partner_contract_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned and achieved milestones, and the next date, of every project under each contract."""
    covered = covered_projects(load(spark, tables_dir, "partner_contracts"), load(spark, tables_dir, "projects"))
    progress = milestone_progress(load(spark, tables_dir, "milestones"))
    return covered.join(progress, "project_code", "left").select(
        "contract_id", "partner", "project_code", F.coalesce("milestones", F.lit(0)).alias("milestones"),
        F.coalesce("achieved", F.lit(0)).alias("achieved"), "next_date")


# --- Vendor invoices ---------------------------------------------------------------

ITEM = ("STRUCT<ID: STRING, ProjectCode: STRING, Month: STRUCT<Id: STRING>, Year: STRING, ManDays: STRING, "
        "VendorRateCard: STRING, VendorName: STRING, InvoiceAmount: STRING, Modified: STRING>")
AMOUNT = "decimal(20,9)"
TOTAL = "decimal(38,9)"


def _text(c: str) -> Column:
    return F.btrim(F.col(c), F.lit(" \t\r\n"))


def invoice_items(exports: DataFrame) -> DataFrame:
    """The newest occurrence of every invoiced item that names a project, with typed values."""
    listed = F.when(F.col("format") == "xml", F.from_xml("content", f"values ARRAY<{ITEM}>")["values"]) \
        .otherwise(F.from_json("content", f"Row ARRAY<{ITEM}>")["Row"])
    items = exports.select("path", F.explode(listed).alias("item")).select("path", "item.*") \
        .where(_text("ProjectCode") != "")
    typed = items.select(
        _text("ID").alias("id"), "path", _text("Modified").try_cast("timestamp").alias("modified"),
        F.struct(_text("VendorName").alias("vendor"), _text("Year").try_cast("int").alias("year"),
                 _text("Month.Id").try_cast("int").alias("month"), _text("ManDays").try_cast(AMOUNT).alias("man_days"),
                 _text("VendorRateCard").try_cast(AMOUNT).alias("rate"),
                 _text("InvoiceAmount").try_cast(AMOUNT).alias("invoiced")).alias("item"))
    return typed.groupBy("id").agg(F.max_by("item", F.struct("modified", "path", "item")).alias("item")) \
        .select("id", "item.*")


def vendor_invoice_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and month, invoiced amounts against man-days times rate, and the items that disagree."""
    items = invoice_items(load(spark, tables_dir, "list_exports")) \
        .withColumn("expected", F.col("man_days") * F.col("rate"))
    agrees = F.coalesce(F.col("invoiced") == F.col("expected"), F.lit(False))

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL).alias(c)

    return items.groupBy("vendor", "year", "month").agg(
        F.count(F.lit(1)).alias("items"), total("man_days"), total("invoiced"), total("expected"),
        F.count_if(~agrees).alias("mismatches"))


# --- Reference SQL (DuckDB) -----------------------------------------------

PARTNER_CONTRACT_PROGRESS_SQL = """
WITH rows AS (SELECT DISTINCT row_id, project_code, plan_finish, coalesce(pct_complete = 100, false) AS done
              FROM milestones WHERE milestone IS NOT NULL),
progress AS (
  SELECT project_code, count(*) AS milestones, count(*) FILTER (done) AS achieved,
    min(plan_finish) FILTER (NOT done AND plan_finish > TIMESTAMPTZ '2025-06-30 00:00:00+00') AS next_date
  FROM rows GROUP BY project_code)
SELECT c.contract_id, c.partner, p.project_code, coalesce(g.milestones, 0), coalesce(g.achieved, 0), g.next_date
FROM partner_contracts c
LEFT JOIN projects p ON trim(c.research_code) <> ''
  AND (p.project_code = c.research_code OR p.discovery_code = c.research_code)
LEFT JOIN progress g ON g.project_code = p.project_code
"""
