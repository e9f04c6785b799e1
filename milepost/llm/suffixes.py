"""Exact dedup of long substrings by distributed prefix doubling.

Positions get a rank by what stands behind them, for longer and longer
stretches: equal stretches have equal ranks, Spark sorts and counts the ranks,
and a position leaves as soon as its stretch is unique. What is still shared at
the full length is repeated.

Ranks are needed for few positions only. In every window of a text some place
has the smallest hash, and equal windows have it at the same spot. All the
full-length stretches that have one such place in common form a *run* of
neighbouring starts, and share a *core*, the bytes that all of them hold. While
the core is unique the whole run is; when the run's complete reach is found
again, all of it is repeated; otherwise the run is cut into shorter ones with
longer cores, down to single starts.

Either every repeated stretch counts, or all but the first of its kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.strings import Names, mix, pieces, window_minimum
from milepost.session import saved
from milepost.tables import load

LENGTH = 400
# Fifty words of three letters: passages of that many words are found, common phrases are left alone.
PASSAGE = 200
_STRETCH = 1 << 17  # starts of a long text that are ranked at a time, to bound the memory
_SEED_BYTES = 8  # hashed at each place to find the smallest in a window
_GRIDS = (8, 1)  # widths of the runs after the first
_RUNS = "age long, text_key long, place int, first int, last int, half long, core long, reach long, n long"


def _runs(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts that have the smallest place of their window in common: place, first, last, ranks."""
    width = length - 2 * (length // 5)
    half = length // 5
    names = Names(text)
    seeds = mix(names.rolling(min(_SEED_BYTES, length - width + 1))) & np.uint64(0xFFFFFFFF00000000)
    smallest = window_minimum(seeds | np.arange(len(seeds), dtype=np.uint64), width)[:len(text) - length + 1]
    place = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    last = np.append(first[1:], len(place)) - 1
    place = place[first]
    near, far = names.of(place, place + half), names.of(place + half, place + 2 * half)
    core = mix(near * np.uint64(3) + far)
    return place, first, last, near, core, _reach(names, place, first, last, length), np.ones(len(place), np.int64)


def _reach(names: Names, place: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    return mix(names.of(first, last + length) + (place - first).astype(np.uint64))


def _first_ranks(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ages, keys = batch.column("age").to_numpy(), batch.column("text_key").to_numpy()
            for at, texts in pieces(batch.column("text")):
                found = [(np.full(len(r[0]), ages[at + k]), np.full(len(r[0]), keys[at + k]), *(c + begin for c in r[:3]), *r[3:])
                         for k, t in enumerate(texts) for begin in range(0, len(t) - length + 1, _STRETCH)
                         for r in (_runs(np.frombuffer(t, np.uint8)[begin:begin + _STRETCH + length - 1], length),)]
                if found:
                    yield _batch([np.concatenate(c) for c in zip(*found, strict=True)])
    return run


def _batch(columns: list[np.ndarray]) -> pa.RecordBatch:
    kinds = (np.int64, np.int64, np.int32, np.int32, np.int32, np.int64, np.int64, np.int64, np.int64)
    arrays = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(k)) for c, k in zip(columns, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, ["age", "text_key", "place", "first", "last", "half", "core", "reach", "n"])


def _finer_ranks(length: int, grid: int):
    """Cut runs on a grid counted from their place, so that equal starts fall into equal cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for age, key, text, runs in zip(*(batch.column(c) for c in ("age", "text_key", "text", "runs")), strict=True):
                names = Names(np.frombuffer(text.as_py().encode(), np.uint8))
                place, first, last = (runs.values.field(c).to_numpy().astype(np.int64) for c in ("place", "first", "last"))
                low, high = (place - last) // grid, (place - first) // grid
                cells = high - low + 1
                of = np.repeat(np.arange(len(cells)), cells)
                cell = np.arange(len(of)) - np.repeat(np.cumsum(cells) - cells, cells) + low[of]
                place, first, last = place[of], first[of], last[of]
                early, late = place - cell * grid - grid + 1, place - cell * grid
                first, last = np.maximum(first, early), np.minimum(last, late)
                core = mix(names.of(late, early + length) + cell.astype(np.uint64))
                found.append((np.full(len(of), age.as_py()), np.full(len(of), key.as_py()), place, first, last, core, core, _reach(names, place, first, last, length), runs.values.field("n").to_numpy()[of]))
            if found:
                yield _batch([np.concatenate(c) for c in zip(*found, strict=True)])
    return run


def repeated_spans(texts: DataFrame, length: int = LENGTH, keep_first: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(text_key, first, last)``: starts of ``length`` bytes that also stand elsewhere; and the texts concerned.

    ``texts`` has a row ``(age, text_key, text)`` for every document, copies
    included. A text is known by its key, so copies are found as repeats of
    each other and share their spans. With ``keep_first``, each stretch is left
    out where it stands first: in the text of the smallest ``(age, text_key)``,
    whose copies count as one.
    """
    # Ranking twice takes less than writing all ranks down. The first half of the core, then all of it: unique stretches leave early.
    ranked = texts.mapInArrow(_first_ranks(length), _RUNS)
    half = ranked.groupBy("half").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("half")
    runs = ranked.join(half, "half", "left_semi").drop("half")
    core = runs.groupBy("core").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("core")
    runs = saved(runs.join(core, "core", "left_semi"), "runs")
    shared = saved(texts.drop("age").join(runs.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"]), "shared-texts")
    spans = None
    for grid in (*_GRIDS, None):
        reaches = saved(runs.groupBy("core", "reach").agg(
            F.sum("n").alias("n"), F.min(F.struct("age", "text_key", "place", "first", "last")).alias("one")), "reaches")
        if keep_first:
            again = reaches.where("n > 1").select("core", "reach", F.col("one.text_key").alias("of"), F.col("one.place").alias("at"))
            found = runs.join(again, ["core", "reach"]).where("text_key <> of or place <> at").select("text_key", "first", "last")
        else:
            again = reaches.where("n > 1").select("core", "reach")
            found = runs.where("n = 1").join(again, ["core", "reach"], "left_semi").select("text_key", "first", "last")
        spans = found if spans is None else spans.union(found)
        if grid is None:
            return spans, shared
        # Open are runs whose core is shared but whose reach is not; one run of each other reach goes along to compare with.
        # Where the first of a kind is kept, those that stand for several are open too.
        unsettled = reaches.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1" if keep_first else "kinds > 1 and least = 1")
        of_text = (reaches.join(unsettled, "core", "left_semi").groupBy("one.text_key")
                   .agg(F.min("one.age").alias("age"), F.collect_list(F.struct("one.place", "one.first", "one.last", F.lit(1).cast("long").alias("n") if keep_first else "n")).alias("runs")))
        runs = saved(shared.join(of_text, "text_key").select("age", "text_key", "text", "runs").mapInArrow(_finer_ranks(length, grid), _RUNS).drop("half"), "runs")


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, kept, removed, n_spans = batch.column("text_key"), [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, spans.values.field("first").to_numpy(), 1)
                np.add.at(change, spans.values.field("last").to_numpy() + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                n_spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays([keys, pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()),
                                              pa.array([k.decode(errors="ignore") for k in kept], pa.string())],
                                             ["text_key", "kept", "n_removed", "n_spans", "kept_text"])
    return run


def without_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """For each distinct text with repeated bytes: ``(text_key, kept, n_removed, n_spans, kept_text)``.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    anywhere else, in the same text or another; overlapping repeats count.
    With ``keep_first``, the string stays where it stands first: in the text
    with the smallest ``doc_id`` (null last, ties by hash).
    ``kept`` are the remaining bytes; ``kept_text`` leaves out characters cut in two. Null and short
    texts have no repeats; a repeated row makes its text repeated.
    """
    age = F.coalesce("doc_id", F.lit((1 << 63) - 1)) if keep_first else F.lit(0)
    texts = docs.where(F.octet_length("text") >= length).select(age.cast("long").alias("age"), F.xxhash64("text").alias("text_key"), "text")
    spans, shared = repeated_spans(texts, length, keep_first)
    spans = spans.groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    hit = shared.join(spans, "text_key").select("text_key", "text", "spans")
    return saved(hit.mapInArrow(_remove(length), "text_key long, kept binary, n_removed long, n_spans long, kept_text string"), "kept")


def strip_repeats(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """The documents without passages that stand in an earlier one, with all their columns, whatever their names.

    Every repeated string of ``length`` bytes stays where it stands first, so
    no text leaves the corpus altogether. Equal texts keep the same. A text that
    is nothing but repeats goes. Parts of characters at a cut are dropped, and
    ``n_chars``, if present, follows.
    """
    cut = without_repeats(docs, length, keep_first=True).select("text_key", "kept_text")
    row = docs.select(F.xxhash64("text").alias("of"), F.struct("*").alias("row"))
    new = row.join(cut, F.col("of") == F.col("text_key"), "left").where("kept_text is null or kept_text <> ''")
    changed = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType))
    return new.select(F.when(F.col("kept_text").isNull(), F.col("row")).otherwise(changed).alias("row")).select("row.*")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that stand anywhere else.

    ``kept_sha256`` is the hash of the remaining bytes; ``text`` is the remaining text, without characters cut in two.
    """
    docs = load(spark, tables_dir, "documents")
    cut = without_repeats(docs).select("text_key", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "kept_text")
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole_sha256"), F.xxhash64("text").alias("text_key"),
                        text.alias("whole_text"))
    return whole.join(cut, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"), F.coalesce("kept_text", "whole_text").alias("text"))
