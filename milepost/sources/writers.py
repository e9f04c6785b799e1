"""Table sinks: full rewrites, appends, empty typed tables, partition rewrites
and delimited extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster file system."""
    return _exists(spark, path)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of ``column`` that a partitioned table has folders for; none if it does not exist."""
    if not _exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    names = [f.getPath().getName() for f in listed]
    return [n.removeprefix(f"{column}=") for n in names if n.startswith(f"{column}=")]


def write_table(df: DataFrame, target: str, mode: str = "overwrite", fmt: str = "parquet",
                max_records_per_file: int | None = None) -> None:
    """Write a whole table (``overwrite`` or ``append``) to a path."""
    w = df.write.mode(mode).format(fmt)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.save(target)


def create_empty_table(template: DataFrame, target: str, fmt: str = "parquet") -> bool:
    """Create an empty table with ``template``'s schema if ``target`` is absent.

    Returns True when the table was created. A second call leaves it as is.
    """
    spark = template.sparkSession
    if _exists(spark, target):
        return False
    spark.createDataFrame([], template.schema).write.format(fmt).mode("errorifexists").save(target)
    return True


def write_partitions(df: DataFrame, target: str, by: list[str], fmt: str = "parquet") -> None:
    """Rewrite only the partitions present in ``df``; others stay untouched.

    Uses dynamic partition overwrite, so rerunning the same input yields the
    same table. Rows are clustered by the partition columns first so each
    task writes few partition folders; a large partition is split over tasks.
    """
    (df.hint("rebalance", *by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*by).format(fmt).save(target))


def write_delimited(df: DataFrame, path: str, sep: str = ",", split_by: str | None = None,
                    header: bool = True) -> None:
    """UTF-8 delimited text with a header; one extract folder per ``split_by`` value."""
    w = df.write.mode("overwrite").option("header", header).option("sep", sep) \
        .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").option("escape", '"')
    if split_by:
        w = w.partitionBy(split_by)
    w.csv(path)
