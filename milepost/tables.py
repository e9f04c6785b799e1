"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str,
         columns: list[str] | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, optionally only some columns.

    Selecting early is not needed for pruning (Catalyst prunes the scan), but
    it documents which columns a job depends on. Dates and times of the tables
    are in UTC, so the session is set to it.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
