"""Delivered plan extracts: one staged table, and a quarantine for what does not fit.

An extract is comma-separated text with a header line, whose columns may stand
in any order and spelling. A load type is staged only if all of its files
arrived clean. What the load rejects replaces the earlier rejects of the
delivered load types, so loading the same files again changes nothing.

Each file's header is turned into column positions before its lines are spread
over rows, so one pass over the text parses files of every layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.common import blank
from milepost.functions.dates import MICROS_PER_DAY, parse_date
from milepost.operators.rules import classify, recode
from milepost.session import saved, scratch_path
from milepost.sources import writers
from milepost.tables import load

COLUMNS = ["project_code", "milestone", "plan_finish", "pct_complete"]
# A delivered column with this ending replaces the column it is named after.
PREFERRED_ENDING = "_iso"
# Old milestone spellings and the names used since.
MILESTONE_NAMES = {"ChinaSubmission": "China Submission", "Pos. ESoE": "Pos ESoE",
                   "Cmp Strt IDd": "Compound Selected"}

# One field after its comma: quoted text, in which two quotes stand for one, or anything without a comma.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
NUMBER = r"^(\d+\.?\d*|\.\d+)$"
WHITE_SPACE = " \t\r\n\f\x0b"


def split_fields(line: Column) -> Column:
    """The fields of a comma-separated line, without their quotes and outer white space."""
    def plain(field: Column) -> Column:
        inner = F.regexp_extract(field, '(?s)^"(.*)"$', 1)
        return F.btrim(F.when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1),
                              F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field), F.lit(WHITE_SPACE))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1)), plain)


def _folded_name(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, "[ _]", ""))


def _position(names: Column, column: str) -> Column:
    """The place of a column in the header, from 1; 0 where it is missing."""
    def at(name: str) -> Column:
        return F.array_position(names, name.replace("_", ""))

    preferred = at(column + PREFERRED_ENDING)
    return F.when(preferred > 0, preferred).otherwise(at(column))


def read_records(delivered: DataFrame) -> DataFrame:
    """One row per record with its fields as text and ``error``, null where it fits.

    A file that lacks a column gives one row, its header line.
    """
    lines = F.filter(F.split("content", "\n"), lambda line: line != "")
    files = delivered.select("path", "load_type", lines.alias("lines")) \
        .withColumn("header", F.coalesce(F.get("lines", F.lit(0)), F.lit(""))) \
        .withColumn("names", F.transform(split_fields(F.col("header")), _folded_name)) \
        .withColumn("places", F.array(*[_position(F.col("names"), c) for c in COLUMNS]))
    complete = ~F.array_contains("places", 0)
    held = F.when(complete, F.slice("lines", F.lit(2), F.greatest(F.size("lines") - 1, F.lit(0)))) \
        .otherwise(F.array("header"))
    rows = files.select("path", "load_type", "places", F.size("names").alias("width"), complete.alias("complete"),
                        F.explode(held).alias("line")).withColumn("fields", split_fields(F.col("line")))
    rows = rows.withColumns({c: F.when(F.col("complete"), F.get("fields", (F.col("places")[i] - 1).cast("int")))
                             for i, c in enumerate(COLUMNS)})
    error = classify([
        (~F.col("complete"), "missing column"),
        (F.size("fields") != F.col("width"), "wrong number of fields"),
        (blank("project_code") | blank("milestone"), "no project or milestone"),
        (~blank("plan_finish") & parse_date("plan_finish").isNull(), "not a date"),
        (~blank("pct_complete") & ~F.col("pct_complete").rlike(NUMBER), "not a number"),
    ])
    return rows.select("path", "load_type", "line", *COLUMNS, error.alias("error"))


def staged_rows(records: DataFrame) -> DataFrame:
    """Typed records of the load types without any reject."""
    spoiled = records.where(F.col("error").isNotNull()).select("load_type").distinct()
    clean = records.where(F.col("error").isNull()).join(spoiled, on="load_type", how="left_anti")
    return clean.select("path", "load_type", "project_code", recode("milestone", MILESTONE_NAMES).alias("milestone"),
                        parse_date("plan_finish").alias("plan_finish"),
                        F.col("pct_complete").try_cast("double").alias("pct_complete"))


def quarantine(records: DataFrame, delivered: DataFrame, earlier: DataFrame) -> DataFrame:
    """Earlier rejects of load types that were not delivered now, and this load's rejects."""
    fresh = records.where(F.col("error").isNotNull()).select(
        "load_type", F.col("path").alias("file"), "error", F.col("line").alias("rejected_record"))
    kept = earlier.join(delivered.select("load_type").distinct(), on="load_type", how="left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)


def load_extracts(delivered: DataFrame, earlier: DataFrame, target: str) -> dict[str, str]:
    """Write the stage table and the quarantine under ``target``; returns their paths."""
    records = saved(read_records(delivered), "plan-records")
    paths = {"stage": f"{target}/stage", "rejects": f"{target}/rejects"}
    writers.write_table(staged_rows(records), paths["stage"])
    writers.write_table(quarantine(records, delivered, earlier), paths["rejects"])
    return paths


def _load(spark: SparkSession, tables_dir: str, target: str | None) -> dict[str, str]:
    return load_extracts(load(spark, tables_dir, "delivered_files"), load(spark, tables_dir, "load_rejects"),
                         target or scratch_path(spark, "plan-extracts"))


def load_plan_extracts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The stage table after loading all delivered extracts."""
    return spark.read.parquet(_load(spark, tables_dir, target)["stage"])


def plan_extract_rejects(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The quarantine after loading all delivered extracts."""
    return spark.read.parquet(_load(spark, tables_dir, target)["rejects"])


# --- Changes of the delivered plans ---------------------------------------------

def plan_changes(staged: DataFrame, delivered: DataFrame, days: int = 30) -> DataFrame:
    """Milestones that the deliveries of the last ``days`` days added, moved or progressed.

    A project's milestone stands as in the newest file that holds it (ties: the
    greatest path), and there as in its latest, furthest record. Its state now
    is compared with the one ``days`` days before the last delivery.
    """
    files = delivered.select("path", F.unix_micros("modified").alias("_at"))
    last = files.agg(F.max("_at")).first()[0]
    before = F.lit(last).cast("long") - days * MICROS_PER_DAY
    record = F.struct("_at", "path", "plan_finish", "pct_complete")
    items = staged.join(files, on="path").groupBy("project_code", "milestone").agg(
        F.max(record).alias("now"), F.max(F.when(F.col("_at") <= before, record)).alias("was"))
    moved = ~F.col("was.plan_finish").eqNullSafe(F.col("now.plan_finish"))
    progressed = ~F.col("was.pct_complete").eqNullSafe(F.col("now.pct_complete"))
    change = classify([(F.col("was").isNull(), "added"), (moved, "moved"), (progressed, "progressed")])
    return items.select(
        "project_code", "milestone", change.alias("change"), F.col("was.plan_finish").alias("finish_before"),
        F.col("now.plan_finish").alias("finish_now"), F.date_diff("now.plan_finish", "was.plan_finish").alias("days_moved"),
        F.col("was.pct_complete").alias("pct_before"), F.col("now.pct_complete").alias("pct_now")).where("change IS NOT NULL")


def plan_changes_30_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milestones in the delivered plans that are new, moved or progressed within the last 30 days."""
    delivered = load(spark, tables_dir, "delivered_files")
    return plan_changes(staged_rows(saved(read_records(delivered), "plan-records")), delivered)
