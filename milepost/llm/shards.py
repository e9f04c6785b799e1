"""Sharding by a two-pass external shuffle.

The first pass scatters the rows by seeded hash into buckets that fit in
memory; the second shuffles each bucket and writes it. The buckets in order
are one random order of all rows, which is cut into equal shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from milepost.session import scratch_path
from milepost.tables import load

SHARDS = 24
BUCKET_BYTES = 32 << 20


def fisher_yates(n: int, seed: int) -> np.ndarray:
    """A uniformly random order of ``n`` places: each place in turn swaps with a random one not yet passed."""
    order = np.arange(n)
    draws = (np.random.default_rng(seed).random(n) * np.arange(n, 0, -1)).astype(np.int64) + np.arange(n)
    for i, j in enumerate(draws.tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = 11, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` in random order to ``path``, a folder for each ``_shard``, and read them back.

    Row counts of the shards differ by at most one. ``_slot`` numbers a
    shard's rows from 0. The order depends on ``seed`` and the rows, not on
    how they were laid out. Null texts have no bytes, and of repeated rows each
    has its own slot. All columns are kept; they may not be named ``_shard``,
    ``_slot``, ``_bucket`` or ``_draw``.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    drawn = docs.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
    drawn = drawn.withColumn("_bucket", F.pmod("_draw", F.lit(buckets)))
    counts = drawn.groupBy(F.col("_bucket").alias("_of")).agg(F.count(F.lit(1)).alias("_held"))
    before = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)  # one row for each bucket
    places = counts.select("_of", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_before"), F.sum("_held").over(Window.partitionBy()).alias("_rows"))
    columns = docs.columns
    schema = StructType([*docs.schema, StructField("_shard", IntegerType()), StructField("_slot", LongType())])

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _buckets(batches):
            table = bucket.select(columns)
            first, rows = bucket.column("_before")[0].as_py(), bucket.column("_rows")[0].as_py()
            place = np.empty(len(table), np.int64)
            place[fisher_yates(len(table), hash((seed, first)) & 0xFFFFFFFF)] = np.arange(first, first + len(table))
            shard = place * shards // rows
            slot = place - -(-shard * rows // shards)
            table = table.append_column("_shard", pa.array(shard, pa.int32())).append_column("_slot", pa.array(slot, pa.int64()))
            yield from table.take(pa.array(np.argsort(place))).to_batches(max_chunksize=2000)

    spread = drawn.join(places, F.col("_bucket") == F.col("_of"))
    (spread.repartition(F.col("_bucket")).sortWithinPartitions("_bucket", "_draw", "doc_id")
     .select(*columns, "_bucket", "_before", "_rows").mapInArrow(shuffle, schema)
     .write.partitionBy("_shard").parquet(path))
    return docs.sparkSession.read.schema(schema).parquet(path)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole buckets from rows sorted by bucket."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        own = batch.column("_bucket").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if held and held[-1].column("_bucket")[0] != batch.column("_bucket")[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to shards in random order and report where each one is."""
    written = write_shards(load(spark, tables_dir, "documents"), scratch_path(spark, "shards"))
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("text_crc32"), F.lit("rows").alias("law"),
        F.col("_shard").alias("shard"), F.col("_slot").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
