"""How filters interact: what each one removes, alone and after the others, in every order.

A document's failures are a set of bits, one for each filter. Whatever the
order of the filters, what they remove depends only on how many documents have
each combination of bits, so the corpus is counted once.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.session import saved
from milepost.tables import load

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
WORD = r"[^\x20\x09-\x0D]+"
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")


def text_failures(text: Column) -> Column:
    """The bits of the filters that look at one text: too short, wordy, capitals, symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    fails = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(f, 1 << bit).otherwise(0) for bit, f in enumerate(fails)), F.lit(0))


def later_copies(texts: DataFrame) -> DataFrame:
    """The rows ``(doc_id, part, key, text)`` whose text a smaller ``doc_id`` has too.

    The text's hash finds those that may have a copy; only they are compared,
    each with the smallest id of its very text, however many copies there are.
    """
    often = saved(texts.groupBy("key").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("key"), "repeated-keys")
    alike = saved(texts.join(often, "key", "left_semi"), "alike")
    first = saved(alike.groupBy("key", "text").agg(F.min("doc_id").alias("least")), "first-copies").alias("f")
    rows = alike.alias("r")
    return rows.join(first, (F.col("r.key") == F.col("f.key")) & (F.col("r.text") == F.col("f.text")) & (F.col("r.doc_id") > F.col("f.least")), "left_semi")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, bits, documents, good, toxic)``: the documents of each language with each combination of failures."""
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("key", F.xxhash64("text"))
    row = ["doc_id", "part", "key"]
    failures = texts.select(*row, text_failures(F.col("text")).alias("bits"), F.lit(1).alias("rows")).union(
        later_copies(texts).select(*row, F.lit(REPEATED).alias("bits"), F.lit(0).alias("rows")))
    documents = failures.groupBy(*row).agg(F.bit_or("bits").alias("bits"), F.sum("rows").alias("rows"))
    marks = saved(labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("is_good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("is_toxic")), "marks")
    rows = documents.join(marks, F.col("doc_id") == F.col("labelled"), "left")
    return rows.groupBy("part", "bits").agg(
        F.sum("rows").alias("documents"), F.coalesce(F.sum(F.when(F.col("is_good"), F.col("rows"))), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.when(F.col("is_toxic"), F.col("rows"))), F.lit(0)).alias("toxic"))


def every_order(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter removes at every step of every order, from the counts of each combination of failures."""
    bit = {f: 1 << k for k, f in enumerate(filters)}
    steps = [{"filter_order": "".join(o), "step": k + 1, "own": bit[f], "earlier": sum(bit[x] for x in o[:k])}
             for o in permutations(filters) for k, f in enumerate(o)]
    each = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, earlier int>>")
    rows = counts.select("*", F.inline(each))
    here, before = F.col("bits").bitwiseAND(F.col("own")) > 0, F.col("bits").bitwiseAND(F.col("earlier")) > 0

    def total(of: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(of)).otherwise(0)).alias(of)

    found = rows.groupBy("part", "filter_order", "step", "own").agg(
        total("documents", ~here & ~before).alias("kept"), total("documents", here & ~before).alias("removed"),
        total("documents", here & before).alias("redundant"), total("documents", F.col("bits") == F.col("own")).alias("unique_fails"),
        total("good", here & ~before).alias("good_lost"), total("toxic", here & ~before).alias("toxic_lost"))
    shares = found.groupBy(F.col("part").alias("of"), F.col("own").alias("by")).agg(F.sum("removed").alias("shapley"))
    return found.join(shares, (F.col("part") == F.col("of")) & (F.col("own") == F.col("by"))).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for every language, order of the five filters and step, zeros included.

    The filters: A, under 100 words; B, under 80% distinct words; C, over 10%
    capitals; D, any of ``#$%&*|``; E, a text that a smaller ``doc_id`` has
    too. ``kept`` documents are left after the step, ``removed`` go at it,
    ``redundant`` fail its filter but went earlier, ``unique_fails`` fail no
    other filter; ``good_lost`` and ``toxic_lost`` are removed documents so
    labelled. ``shapley`` sums what the filter removes over all orders.

    A null text is empty, and a null language is the part ``''``. A row with a
    null ``doc_id`` has no labels and is never a copy of a smaller id, nor is a
    repeated row. Of repeated labels, any that says so counts. Other columns
    are ignored, and an empty table gives no rows.
    """
    return every_order(saved(failure_counts(docs, labels), "failure-counts"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the five filters interact over all documents."""
    return filter_audit(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
