"""Table sources: delimited text, exported list items (JSON or XML),
and relational databases.

Each reader returns a DataFrame that Spark reads in parallel splits; none of
them pulls data through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bookkeeping columns a list export carries besides its own fields.
LIST_SYSTEM_COLUMNS = ["odata.type", "odata.id", "odata.etag", "odata.editLink", "FileSystemObjectType", "Id",
                       "ServerRedirectedEmbedUri", "ServerRedirectedEmbedUrl", "ContentTypeId", "ComplianceAssetId",
                       "OData__UIVersionString", "GUID", "AuthorId", "EditorId", "Created", "Modified",
                       "Attachments"]


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = ",",
                   header: bool = True, keep_empty: bool = True) -> DataFrame:
    """CSV with a header, or headerless text with another separator.

    With ``keep_empty`` every field is read as text exactly as written: an
    empty field stays '' and 'NA' stays 'NA' (no null spellings), as the
    reporting extracts expect. Without a schema and without a header the
    columns are named ``_c0``, ``_c1``...
    """
    reader = spark.read.option("header", header).option("sep", sep).option("encoding", "UTF-8") \
        .option("multiLine", False)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if keep_empty:
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        df = df.fillna("", subset=text)
    return df


def read_list_export(spark: SparkSession, path: str, fmt: str = "json", key: str = "Title",
                     keep: list[str] | None = None, system: list[str] = LIST_SYSTEM_COLUMNS,
                     row_tag: str = "values") -> DataFrame:
    """Items of an exported list with a non-null ``key``, minus system columns
    not in ``keep``.

    ``fmt='json'`` reads one JSON item per line (or a JSON array with
    ``multiLine``); ``fmt='xml'`` reads every ``<values>`` element as a row.
    """
    if fmt == "json":
        items = spark.read.option("multiLine", False).json(path)
    elif fmt == "xml":
        items = (spark.read.format("xml").option("rowTag", row_tag)
                 .option("ignoreSurroundingSpaces", False).load(path))
    else:
        raise ValueError(f"unknown list export format {fmt!r}")
    drop = [c for c in items.columns if c in system and c not in (keep or [])]
    if key not in items.columns:
        raise KeyError(f"list export has no key column {key!r}")
    return items.where(F.col(f"`{key}`").isNotNull()).drop(*drop)


def read_sql(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
             lower: int | None = None, upper: int | None = None, partitions: int = 8,
             properties: dict[str, str] | None = None) -> DataFrame:
    """A SELECT result from a JDBC database, split into ``partitions`` range
    reads on a numeric column when one is given."""
    props = dict(properties or {})
    table = f"({query}) q"
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        raise ValueError("a partitioned read needs lower and upper bounds of the partition column")
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def _unzip_member(batches: Iterator[pd.DataFrame], member: str) -> Iterator[pd.DataFrame]:
    import io
    import zipfile

    for batch in batches:
        texts = []
        for content in batch["content"]:
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    texts.append(z.read(member).decode("utf-8"))
            except (zipfile.BadZipFile, KeyError):
                texts.append(None)
        yield batch[["path", "modified", "is_newest"]].assign(content=texts)


def read_members(archives: DataFrame, member: str) -> DataFrame:
    """The text of one member of each zip: (path, modified, is_newest, content).

    ``archives`` has the columns of Spark's binary files. They are opened inside
    the tasks; one without the member, or not a zip, gives null text. The newest
    archive is marked; of equally new ones it is that with the greatest path.
    """
    newest = archives.agg(F.max(F.struct("modificationTime", "path"))["path"].alias("path")) \
        .withColumn("newest", F.lit(True))
    marked = archives.join(newest, "path", "left").select(
        "path", F.col("modificationTime").alias("modified"), F.coalesce("newest", F.lit(False)).alias("is_newest"),
        "content")
    return marked.mapInPandas(lambda it: _unzip_member(it, member),
                              "path string, modified timestamp, is_newest boolean, content string")


def read_zipped_json(spark: SparkSession, path: str, member: str, schema: T.StructType | str | None = None,
                     latest_only: bool = False, glob: str = "*.zip") -> DataFrame:
    """One JSON member of each zip under ``path``, or of the newest zip only:
    (path, modified, json text[, doc]).

    The newest zip is found by its time and path, before any content is read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path) \
        .select("path", "modificationTime", "content")
    if latest_only:
        newest = files.agg(F.max(F.struct("modificationTime", "path")).alias("last")).select("last.*").first()
        files = files.where((F.col("modificationTime") == F.lit(newest["modificationTime"]))
                            & (F.col("path") == F.lit(newest["path"])))
    out = read_members(files, member).select("path", "modified", F.col("content").alias("json"))
    return out.withColumn("doc", F.from_json("json", schema)) if schema is not None else out
