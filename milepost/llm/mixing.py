"""Mixing sources to target weights with Sainte-Laguë apportionment.

The mix has a fixed number of blocks of equal size. A source with target T
claims them with the quotients T/1, T/3, T/5, ..., and the highest quotients get
them. Most are certain beforehand, so only the last few claims of each source
have to be ranked. Every shard gets an integer quota of each source's blocks,
and a seeded order of the documents decides which words fill them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.session import saved
from milepost.tables import load

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5  # words of the mix, as a share of all words
MOST_REPEATS = 2.0
BLOCK_WORDS = 16
SHARDS = 8
BUCKETS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                   most: float = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from one row of ``(source, source_size)`` for each source.

    Sources in order of code points, null last, take the weights in turn. A
    target stops at ``most`` times its source's size and the excess is shared
    again by weight: with the sources in order of ceiling per weight, those
    before some point stop and the others share the rest, so running sums
    settle it. The windows see one row for each source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))
    ceiling = F.col("source_size") * F.lit(most)
    order = Window.orderBy(ceiling / F.col("weight"), F.col("source").asc_nulls_last())
    before, on = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = F.sum("source_size").over(Window.partitionBy()) * F.lit(budget)
    level = (whole - F.coalesce(F.sum(ceiling).over(before), F.lit(0.0))) / F.sum("weight").over(on)
    rows = rows.withColumn("level", level).withColumn("stops", F.col("level") * F.col("weight") >= ceiling)
    shared = F.min(F.when(~F.col("stops"), F.struct(ceiling / F.col("weight"), "level"))).over(Window.partitionBy())["level"]
    return rows.select("source", "source_size", F.when(F.col("stops"), ceiling).otherwise(shared * F.col("weight")).alias("target"))


def apportioned(targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """``targets`` with the ``blocks`` of each source, which add up to all targets in blocks, rounded.

    At the mean size a source is due T / size blocks, rounded. The right size
    moves all sources together by at most half a block each, so a source's last
    claims, as many as its share of that and one more, decide. The windows see
    about five rows for each source.
    """
    every = Window.partitionBy()
    rows = targets.withColumns({"whole": F.sum("target").over(every), "sources": F.count(F.lit(1)).over(every)})
    total = F.greatest(F.round(F.col("whole") / block), F.lit(0)).cast("long")
    rows = rows.withColumn("total", total)
    due = F.when(F.col("whole") > 0, F.col("target") / F.col("whole") * F.col("total")).otherwise(0)
    open_claims = (F.ceil(due / F.greatest("total", F.lit(1)) * F.col("sources") / 2) + 1).cast("long")
    rows = rows.withColumn("certain", F.greatest(F.round(due).cast("long") - open_claims, F.lit(0)))
    claims = rows.withColumn("nth", F.explode(F.sequence(F.col("certain"), F.col("certain") + 2 * open_claims)))
    rank = F.row_number().over(Window.orderBy((F.col("target") / (2 * F.col("nth") + 1)).desc(), F.col("source").asc_nulls_last()))
    left = F.col("total") - F.sum(F.when(F.col("nth") == F.col("certain"), F.col("certain"))).over(every)
    won = claims.withColumn("won", (rank <= left) & (F.col("target") > 0))
    return won.groupBy("source", "source_size", "target").agg((F.first("certain") + F.count(F.when(F.col("won"), 1))).alias("blocks"))


def _overlap(start: Column, end: Column, limit: Column) -> Column:
    return F.greatest(F.least(end, limit) - start, F.lit(0))


def mix_sources(docs: DataFrame, seed: int = 7, block: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """How many words the mix takes of every document, and to which shards of the mix they go.

    The documents of a source are put in a seeded order and their words cut
    into blocks. The mix takes the first blocks of that order, as many as the
    source was given, beginning again when all are taken: nearly every
    document is taken whole, once or twice, or not at all. The shards get equal
    integer quotas of each source's blocks. ``first_pass`` and ``second_pass``
    are the words taken from the document's start each time, and ``shard`` and
    ``second_shard`` where they go, null if nothing is taken.

    Null and empty texts have size 0 and nothing is taken. Repeated rows count
    as documents of their own. Columns other than ``doc_id``, ``text`` and
    ``source`` are ignored. The order runs within hashed buckets of a source,
    whose sizes are then summed up, so a large source is spread over tasks.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    drawn = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = saved(docs.select("doc_id", "source", size.alias("size"), drawn.alias("drawn")), "sizes").withColumn(
        "bucket", F.pmod(F.col("drawn"), F.lit(BUCKETS)))
    totals = saved(rows.groupBy("source", "bucket").agg(F.sum("size").alias("held")), "buckets")
    targets = apportioned(source_targets(totals.groupBy("source").agg(F.sum("held").alias("source_size"))), block)
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (totals.withColumn("offset", F.coalesce(F.sum("held").over(before), F.lit(0)))
               .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
               .select("of", F.col("bucket").alias("in"), "offset", "source_size", "target", "blocks"))
    order = Window.partitionBy("source", "bucket").orderBy("drawn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.withColumn("end", F.sum("size").over(order))
              .join(buckets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
              .withColumn("end", F.col("end") + F.col("offset")).withColumn("start", F.col("end") - F.col("size")))
    given = F.col("blocks")
    held = F.ceil(F.col("source_size") / block).cast("long")
    taken = placed.withColumns({
        "first_pass": _overlap(F.col("start"), F.col("end"), given * block),
        "second_pass": _overlap(F.col("start"), F.col("end"), (given - held) * block)})
    number = F.floor(F.col("start") / block)

    def shard(taking: str, number: Column) -> Column:
        return F.when(F.col(taking) > 0, F.floor(number * shards / F.col("blocks")).cast("int"))

    return taken.select("doc_id", "size", "source_size", "target", (F.col("first_pass") + F.col("second_pass")).alias("taken"),
                        "source", "first_pass", "second_pass", shard("first_pass", number).alias("shard"),
                        shard("second_pass", number + held).alias("second_shard"), "drawn")


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``.

    A document taken in part keeps the words from its start; ``n_chars``, if
    present, follows. Documents without words are in no source's blocks and go.
    """
    mix = mix_sources(docs, seed)
    words = mix.where("taken > 0").groupBy("drawn", "size").agg(F.max("first_pass").alias("first"), F.max("second_pass").alias("second"))
    passes = F.explode(F.filter(F.array("first", "second"), lambda n: n > 0)).alias("words")
    rows = (docs.select(F.xxhash64(F.lit(seed), "doc_id", "text").alias("of"), F.struct("*").alias("row")).join(words, F.col("of") == F.col("drawn"))
            .select("row", "size", passes))
    text = F.col("row")["text"]
    start = F.regexp_extract(text, r"^[\x20\x09-\x0D]*", 0)
    cut = F.concat(start, F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0)), F.lit(1), F.col("words").cast("int")), ""))
    shorter = F.col("row").withField("text", cut)
    if "n_chars" in docs.columns:
        shorter = shorter.withField("n_chars", F.length(cut).cast(docs.schema["n_chars"].dataType))
    return rows.select(F.when(F.col("words") < F.col("size"), shorter).otherwise(F.col("row")).alias("row")).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when the sources are mixed to their weights."""
    return (mix_sources(load(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "shard", "second_shard"))
