"""Substring dedup by line hashing: of equal lines or passages in the whole corpus, the earliest stays.

Lines are compared as they stand, and also as the words run on: a passage may
begin and end inside a line. For that, lines of a fixed number of words are
hashed, and those that stand twice lead to the passages around them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.strings import IS_SPACE, Names, joined, mix, pieces, window_minimum, words
from milepost.session import saved
from milepost.tables import load

PASSAGE = 50  # words
_BLANK = r"[\x20\x09-\x0D]+"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
# First two bytes of characters in scripts without spaces: Thai and Lao, Burmese, Khmer, Chinese and Japanese, rare ideographs.
_UNSPACED = np.array([0xE0B8, 0xE0BC, 0xE180, 0xE183, 0xE19E, 0xE1A0, 0xE380, 0xEA00, 0xF0A0, 0xF0C0])


def _line_spans(text: str, lines: set[int]) -> list[dict[str, int]]:
    said = text.split("\n")
    starts = accumulate((len(s) + 1 for s in said), initial=0)
    return [{"start": at, "end": at + len(s)} for i, (at, s) in enumerate(zip(starts, said, strict=False)) if i in lines]


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the numbered ``lines`` out of each text, in one pass over it."""
    for batch in batches:
        texts, removed = [], []
        for text, lines in zip(batch.column("text"), batch.column("lines"), strict=True):
            said, gone = text.as_py() or "", set(lines.as_py() or ())
            texts.append("\n".join(s for i, s in enumerate(said.split("\n")) if i not in gone))
            removed.append(_line_spans(said, gone))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, _SPANS)], ["doc_id", "text", "removed"])


def _id() -> F.Column:
    return F.coalesce("doc_id", F.lit(-(1 << 63)))


def _later(digests: DataFrame, *by: str) -> DataFrame:
    """The places whose digest also stands at an earlier place."""
    first = digests.groupBy(*by).agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first <> last")
    return digests.join(first, [*by]).where("place <> first").select("place.*")


def _later_lines(docs: DataFrame) -> DataFrame:
    """``(id, key, lines)``: the numbers of the lines that stood earlier, for each text that has some."""
    place = F.struct(_id().alias("id"), "key", "line")
    lines = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.posexplode(F.split("text", "\n", -1)).alias("line", "said"))
    plain = F.trim(F.regexp_replace(F.lower("said"), _BLANK, " "))
    said = lines.withColumn("plain", plain).where("plain <> ''")
    digests = saved(said.select(place.alias("place"), F.xxhash64("plain").alias("digest"), F.crc32(F.encode("plain", "utf-8")).alias("check")), "lines")
    return _later(digests, "digest", "check").groupBy("id", "key").agg(F.collect_set("line").alias("lines"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """For every document the text that stays, and where the lines that go stood in it.

    Lines are compared after lower-casing and with white space narrowed to
    single spaces. Of equal lines, the one in the document with the smallest
    ``(doc_id, text hash)``, first in it, stays. That holds for lines of any
    length, with or without spaces between the words; blank lines all stay.
    ``removed`` holds the other lines' ``start`` and ``end`` in characters of
    the original text, without the line feed, which goes with the line.

    Null texts count as empty, null ids rank first, and of wholly repeated rows
    each keeps the lines, as nothing tells them apart. Other columns are
    ignored. Lines are summarised by hash before they meet their documents
    again; texts move once.
    """
    return _with(docs, _later_lines(docs)).select(F.col("doc_id").cast("long"), "text", "lines").mapInArrow(
        _without_lines, "doc_id long, text string, removed array<struct<start:int,end:int>>")


def _with(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Every document with what was found in it."""
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("of"))
    return texts.join(found, (F.col("of") == F.col("key")) & (_id() == F.col("id")), "left")


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; in scripts without spaces each character is one."""
    start, end = words(data)
    lead = np.flatnonzero(data >= 0xE0)
    alone = lead[np.searchsorted(_UNSPACED, data[lead].astype(np.int64) << 8 | data[lead + 1], "right") % 2 == 1]
    if not len(alone):
        return start, end
    cuts = np.setdiff1d(np.concatenate([alone, alone + 3 + (data[alone] >= 0xF0)]), np.concatenate([start, end]))
    return np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))


class _Stretches:
    """Hashes of words that follow one another in some texts, by the number of the first word."""

    def __init__(self, texts: list[bytes], length: int):
        data, starts = joined(texts)
        start, end = _words(data)
        self.begins = np.searchsorted(start, starts)  # of each text, plus the end
        self.names = Names(Names(data).of(start, end))
        self.of = np.repeat(np.arange(len(texts)), np.diff(self.begins))
        whole = np.arange(len(start)) + length <= self.begins[self.of + 1]
        self.first = np.flatnonzero(whole)  # of every stretch of ``length`` words within one text
        self.hashes = self.names.of(self.first, self.first + length)


def _rows(batch: pa.RecordBatch, row: int, found: _Stretches, taken: np.ndarray, **hashes: np.ndarray) -> pa.RecordBatch:
    text = found.of[taken]
    columns = {c: batch.column(c).take(pa.array(row + text)) for c in ("id", "key")} | {"at": pa.array((taken - found.begins[text]).astype(np.int32))}
    return pa.RecordBatch.from_pydict(columns | {k: pa.array(v.view(np.int64)) for k, v in hashes.items()})


def _marked_lines(length: int):
    """Lines of half a passage, and the hash of all passages around each.

    Of the lines in a passage the one with the smallest hash is taken, so equal
    passages have it in common.
    """
    half = length // 2
    spare = length - half

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in pieces(batch.column("plain")):
                found = _Stretches(texts, half)
                if len(found.first) <= spare:
                    continue
                order = found.hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(found.first), dtype=np.uint64)
                taken = np.unique(window_minimum(order, spare + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
                line, text = found.first[taken], found.of[found.first[taken]]
                start, end = np.maximum(line - spare, found.begins[text]), np.minimum(line + length, found.begins[text + 1])
                around = mix(found.names.of(start, end) + (line - start).astype(np.uint64))
                long = end - start >= length
                yield _rows(batch, row, found, line[long], line=found.hashes[taken][long], around=around[long])
    return run


def _passages_around(length: int):
    """Every passage that holds one of the ``lines``, which are known by their first word."""
    spare = length - length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch.column("lines")
            for row, texts in pieces(batch.column("plain")):
                found = _Stretches(texts, length)
                change = np.zeros(len(found.of) + 1, np.int32)
                for k, begin in enumerate(found.begins[:-1]):
                    line = begin + lines[row + k].values.to_numpy()
                    np.add.at(change, np.maximum(line - spare, begin), 1)
                    np.add.at(change, line + 1, -1)
                near = np.cumsum(change)[found.first] > 0
                yield _rows(batch, row, found, found.first[near], passage=found.hashes[near])
    return run


def _later_passages(docs: DataFrame, length: int) -> DataFrame:
    """``(id, key, spans)``: the words, from ``start`` to ``end``, that stood earlier in passages; for each text that has some.

    Lines that have all passages around them in common are settled by one hash.
    Where that differs, one line of each kind goes on, and its passages are
    compared one by one.
    """
    texts = docs.select(_id().alias("id"), F.xxhash64("doc_id", "text").alias("key"), F.lower("text").alias("plain"))
    # Marking the lines twice takes less than writing them all down.
    marked = texts.mapInArrow(_marked_lines(length), "id long, key long, at int, line long, around long")
    # Those that stand twice are stored, so that the join can split the places of a very common line.
    twice = saved(marked.groupBy("line").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("line"), "common-lines")
    place = F.struct("id", "key", "at").alias("place")
    lines = saved(marked.join(twice, "line", "left_semi").select("line", "around", place), "marked-lines")
    kinds = saved(lines.groupBy("line", "around").agg(F.min("place").alias("first"), F.max("place").alias("last")), "kinds")
    settled = lines.join(kinds.where("first <> last").drop("last"), ["line", "around"]).where("place <> first").select("place.*")
    several = kinds.groupBy("line").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("line")
    unsettled = kinds.join(several, "line", "left_semi").groupBy("first.id", "first.key").agg(F.collect_set("first.at").alias("lines"))
    passages = saved(texts.join(unsettled, ["id", "key"]).mapInArrow(_passages_around(length), "id long, key long, at int, passage long"), "passages")
    later = _later(passages.select("passage", place), "passage")
    start = F.col("at") - (length - length // 2)
    spans = settled.withColumn("start", start).union(later.withColumn("start", F.col("at")))
    span = F.struct("start", (F.col("at") + length).alias("end"))
    return spans.groupBy("id", "key").agg(F.collect_set(span).alias("spans"))


def _cut(text: str, spans: pa.StructArray) -> tuple[str, list[dict[str, int]]]:
    data, _ = joined([text.encode()])
    start, end = _words(data)
    change = np.zeros(len(start) + 1, np.int32)
    np.add.at(change, np.maximum(spans.field("start").to_numpy(), 0), 1)
    np.add.at(change, np.minimum(spans.field("end").to_numpy(), len(start)), -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    char = np.cumsum((data & 0xC0) != 0x80) - 1  # the line feed behind the text is the last
    first, last = char[start[edges[0::2]]], char[end[edges[1::2] - 1]]
    # White space behind a passage stays where there is none before it, so that no words grow together.
    behind = np.where((first == 0) | IS_SPACE[data[start[edges[0::2]] - 1]], char[np.append(start, len(data) - 1)[edges[1::2]]], last)
    kept = [text[a:b] for a, b in zip([0, *behind], [*first, len(text)], strict=True)]
    return "".join(kept), [{"start": a, "end": b} for a, b in zip(first.tolist(), last.tolist(), strict=True)]


def _without_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed, repeated = [], [], []
        for text, spans, lines in zip(*(batch.column(c) for c in ("text", "spans", "lines")), strict=True):
            said = text.as_py() or ""
            kept, gone = _cut(said, spans.values) if spans.is_valid else (said, [])
            texts.append(kept)
            removed.append(gone)
            repeated.append(_line_spans(said, set(lines.as_py())) if lines.is_valid else [])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, _SPANS), pa.array(repeated, _SPANS)],
                                         ["doc_id", "text", "removed", "repeated_lines"])


def repeated_passages(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """For every document the text without passages that stood earlier, where those were, and which lines stood earlier.

    A word goes if it lies in ``length`` words that also stand, in the same
    order, in a document with a smaller ``(doc_id, text hash)`` or further up
    in its own. Passages may begin and end anywhere; case and white space don't
    count, and in scripts without spaces every character is a word. White
    space behind a passage goes with it if there is some before it. Shorter repeats stay, as texts that
    have nothing else in common share them too; ``repeated_lines`` tells where
    whole lines of any length are repeated, as in the function of that name.
    Both columns hold ``start`` and ``end`` in characters of the original text.

    Null texts and ids and repeated rows are treated as there. Every repeated
    passage is found; equal 64-bit hashes count as equal words.
    """
    found = _later_passages(docs, length).join(_later_lines(docs), ["id", "key"], "full")
    return _with(docs, found).select(F.col("doc_id").cast("long"), "text", "spans", "lines").mapInArrow(
        _without_passages, "doc_id long, text string, removed array<struct<start:int,end:int>>, repeated_lines array<struct<start:int,end:int>>")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that stood earlier in the corpus."""
    return repeated_passages(load(spark, tables_dir, "documents"))
