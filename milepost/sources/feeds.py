"""Document feeds: sparse JSON records under a root name with a run metadata
block, XML cell feeds, and publishing to several destinations.

Records are serialised on the executors (``to_json`` over a struct). A feed
is a folder of text files which, joined in the order of their names, are one
document with one record to a line. It is written by a distributed sort, so no
task and no driver holds the whole feed, and it looks the same at every size.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milepost.sources import writers

RUN_DATE_FORMAT = "%d-%b-%Y"
RUN_DATE_TIME_FORMAT = "%m/%d/%Y %H:%M:%S"
FEED_DATE_PATTERN = "yyyy/MM/dd"

# Text values that count as empty in a feed and are left out.
EMPTY_TEXT = ["", "nan", "NaN", "None"]


def metadata(run_at: dt.datetime, source: str | None = None) -> dict[str, str]:
    """The run block every feed carries."""
    block = {"run_date": run_at.strftime(RUN_DATE_FORMAT), "run_date_time": run_at.strftime(RUN_DATE_TIME_FORMAT)}
    if source:
        block["Source"] = source
    return block


def _prune_type(dtype: T.DataType, c: Column, blanks: bool = True) -> Column:
    if isinstance(dtype, T.StringType):
        return F.when(~F.trim(c).isin(EMPTY_TEXT), c) if blanks else c
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), c)
    if isinstance(dtype, T.StructType):
        fields = [_prune_type(f.dataType, c[f.name], blanks).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.filter(F.transform(c, lambda e: _prune_type(dtype.elementType, e, blanks)), lambda e: e.isNotNull())
    if isinstance(dtype, T.MapType):
        return F.map_filter(F.transform_values(c, lambda _, v: _prune_type(dtype.valueType, v, blanks)),
                            lambda _, v: v.isNotNull())
    return c


def prune_empty(df: DataFrame, blanks: bool = True) -> DataFrame:
    """NaN (and, with ``blanks``, blank text and 'nan' spellings) become null
    fields at every depth, which the JSON writer leaves out; lists and maps lose
    such entries."""
    return df.select(*[_prune_type(f.dataType, F.col(f.name), blanks).alias(f.name) for f in df.schema.fields])


def feed_dates(df: DataFrame, pattern: str = FEED_DATE_PATTERN) -> DataFrame:
    """Top-level date and timestamp columns as feed text."""
    kinds = ("date", "timestamp", "timestamp_ntz")
    return df.withColumns({f.name: F.date_format(F.col(f.name), pattern)
                           for f in df.schema.fields if f.dataType.typeName() in kinds})


def json_records(df: DataFrame, key: str, columns: list[str] | None = None, out: str = "record",
                 date_pattern: str = FEED_DATE_PATTERN, drop_blank: bool = True,
                 splice: str | None = None, part: str | None = None) -> DataFrame:
    """``(key, record)`` with record a JSON object of ``columns`` in order,
    null (and, with ``drop_blank``, blank) fields left out, dates as text.
    With ``part``, the rows of that column but the first continue a document;
    they come after the key, as a column and, but for 0, in the record.

    With ``splice``, that map column's entries become top-level fields of the
    record after the others (a map key equal to another field's name is left
    out, so no key repeats).
    """
    cols = [c for c in (columns or df.columns) if c != splice]
    df = df.withColumn(part, F.when(F.col(part) > 0, F.col(part))) if part else df
    keys = [F.col("_feed_key").alias(key), *([F.coalesce(part, F.lit(0)).alias(part)] if part else [])]
    keyed = df.select(F.col(key).alias("_feed_key"), *cols, *([splice] if splice else []))
    pruned = prune_empty(feed_dates(keyed, date_pattern), drop_blank)
    options = {"timestampFormat": date_pattern, "dateFormat": date_pattern}
    record = F.to_json(F.struct(*cols), options)
    if not splice:
        return pruned.select(*keys, record.alias(out))
    entries = F.map_filter(F.col(splice), lambda k, _: ~k.isin(cols))
    parts = pruned.select(*keys, record.alias("_r"),
                          F.coalesce(F.to_json(entries, options), F.lit("{}")).alias("_e"))
    merged = (F.when(F.col("_e") == "{}", F.col("_r"))
              .when(F.col("_r") == "{}", F.col("_e"))
              .otherwise(F.concat(F.expr("substr(_r, 1, length(_r) - 1)"), F.lit(","), F.expr("substr(_e, 2)"))))
    return parts.select(key, *([part] if part else []), merged.alias(out))


def _write_document(head: str, lines: DataFrame, tail: str, path: str) -> str:
    """Write ``lines`` (sorted, one text column) between a first and a last line; returns ``path``."""
    def edge(text: str) -> DataFrame:
        return lines.sparkSession.range(0, 1, 1, 1).select(F.lit(text).alias("value"))

    edge(head).union(lines).union(edge(tail)).write.mode("overwrite").text(path)
    return path


def write_json_feed(records: DataFrame, path: str, root: str, run_at: dt.datetime, order: str | list[str],
                    record: str = "record", source: str | None = None) -> str:
    """Write ``{"Metadata": {...}, root: [records...]}``, records in ``order``.

    The files in ``path``, joined by name, are the document. Returns ``path``.
    """
    head = json.dumps({"Metadata": metadata(run_at, source)})[:-1] + f", {json.dumps(root)}: ["
    comma = F.when(F.monotonically_increasing_id() > 0, ",").otherwise("")  # the very first record has none before it
    lines = records.orderBy(*([order] if isinstance(order, str) else order), record).select(F.concat(comma, F.col(record)).alias("value"))
    return _write_document(head, lines, "]}", path)


def xml_escape(c: Column) -> Column:
    """Escape &, <, >, double and single quotes for text and attribute values."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def xml_cells(df: DataFrame, key: str, columns: list[str], element: str = "Value",
              attribute: str = "Name") -> DataFrame:
    """One row per non-null cell: (key, column_name, column_index, element text)."""
    cells = df.select(F.col(key).alias("_k"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("column_index"), F.lit(c).alias("column_name"),
                 F.col(c).cast("string").alias("v")) for i, c in enumerate(columns)])).alias("_c"))
    cells = cells.where(F.col("_c.v").isNotNull())
    text = F.concat(F.lit(f"<{element} {attribute}=\""), xml_escape(F.col("_c.column_name")), F.lit("\">"),
                    xml_escape(F.col("_c.v")), F.lit(f"</{element}>"))
    return cells.select(F.col("_k").alias(key), F.col("_c.column_name").alias("column_name"),
                        F.col("_c.column_index").alias("column_index"), text.alias("element"))


def write_xml_feed(cells: DataFrame, path: str, key: str, run_at: dt.datetime, root: str = "PortfolioData") -> str:
    """Write ``<root><dateCreated/><Rows>elements</Rows></root>``, elements
    column by column, then by key. The files in ``path``, joined by name, are the
    document. Returns ``path``."""
    head = f"<{root}><dateCreated>{run_at.strftime('%m-%d-%Y %H:%M:%S')}</dateCreated><Rows>"
    lines = cells.orderBy("column_index", key, "element").select(F.col("element").alias("value"))
    return _write_document(head, lines, f"</Rows></{root}>", path)


def publish(df: DataFrame, name: str, routes: dict[str, str], destinations: dict[str, str],
            as_of: dt.date, fmt: str = "json") -> list[str]:
    """Write ``df`` to every destination whose route is 'yes' (any case, trimmed).

    On the first day of the month a dated copy ``<name>_<yyyyMMdd>`` is also
    kept beside each current copy. Returns the paths written.
    """
    chosen = [d for d, flag in routes.items() if str(flag).strip().lower() == "yes"]
    unknown = [d for d in chosen if d not in destinations]
    if unknown:
        raise KeyError(f"no folder configured for destinations {unknown}")
    written = []
    for d in chosen:
        targets = [f"{destinations[d].rstrip('/')}/{name}"]
        if as_of.day == 1:
            targets.append(f"{destinations[d].rstrip('/')}/{name}_{as_of.strftime('%Y%m%d')}")
        for t in targets:
            writers.write_table(df, t, fmt=fmt)
            written.append(t)
    return written
