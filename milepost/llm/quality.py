"""Quality rules: word counts, repeats, and bands of compression ratios.

Text that repeats itself compresses far better than prose, and random strings
hardly compress at all. What is usual depends on the length, so each band of
lengths has its own limits, for whole documents and for chunks of one size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from milepost.llm.strings import IS_SPACE, Names, joined, mix, pieces, words
from milepost.tables import load

# For texts of at least so many bytes: the least and the greatest size after
# compression, as a share of the size before. Manuals, licences and messages in
# 18 languages mostly lie between 0.25 and 0.5 from 4,000 bytes on, the long ones
# and those in scripts of three bytes a letter lowest; filled-in templates and
# repeated passages lie below 0.2.
WHOLE_LIMITS = ((0, 0.0, 9.9), (300, 0.28, 0.85), (1000, 0.22, 0.75), (4000, 0.2, 0.65), (16000, 0.18, 0.6))
CHUNK_BYTES = 4096
CHUNK_LIMITS = (0.2, 0.7)
# Share of a text's whole chunks that may lie outside the limits.
ODD_CHUNKS = 0.25
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_LETTERS = np.arange(256) & 0xC0 != 0x80  # bytes that begin a code point
_INSIDE = _LETTERS & ~IS_SPACE


def _per_text(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[starts])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur twice or more, and which are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return twice, later


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and repeated words of each text."""
    data, starts = joined(texts)
    names = Names(data)
    first, end = words(data)
    before = np.searchsorted(first, starts)
    n_words = np.diff(before)
    owner = np.repeat(np.arange(len(texts)), n_words)
    word = names.of(first, end)
    repeated = np.zeros(len(word), bool)
    if len(word) > 2:
        window = word[:-2] * np.uint64(3) + mix(word[1:-1]) * np.uint64(5) + mix(word[2:] + np.uint64(7))
        inside = np.flatnonzero(owner[2:] == owner[:-2])
        twice = inside[_repeats(mix(window[inside] + owner[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))[0]]
        for k in range(3):
            repeated[twice + k] = True
    feeds = np.flatnonzero(data == 10)
    begin = np.append(0, feeds[:-1] + 1)
    full = np.flatnonzero(np.searchsorted(first, feeds) > np.searchsorted(first, begin))
    begin, feeds = begin[full], feeds[full]
    of = np.searchsorted(starts, begin, "right") - 1
    again = _repeats(mix(names.of(begin, feeds) + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))[1]
    return {
        "n_words": n_words.astype(np.int64), "word_chars": _per_text(_INSIDE[data], starts),
        "n_symbols": _per_text(_SYMBOLS[data], starts),
        "n_dup_lines": np.bincount(of[again], minlength=len(texts)).astype(np.int64),
        "n_repeat_words": np.bincount(owner[repeated], minlength=len(texts)).astype(np.int64),
    }


def in_bands(text: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Compression ratio of a text, the share of its whole chunks outside their limits, and the verdict."""
    if not text:
        return 1.0, 0.0, True
    ratio = len(packer.compress(text)) / len(text)
    low, high = next((a, b) for size, a, b in reversed(WHOLE_LIMITS) if len(text) >= size)
    whole = len(text) // CHUNK_BYTES
    odd = 0
    for k in range(whole):
        share = len(packer.compress(text[k * CHUNK_BYTES:(k + 1) * CHUNK_BYTES])) / CHUNK_BYTES
        odd += not CHUNK_LIMITS[0] <= share <= CHUNK_LIMITS[1]
    return ratio, odd / max(whole, 1), low <= ratio <= high and odd <= ODD_CHUNKS * whole


def judge(texts: list[bytes]) -> dict[str, np.ndarray]:
    """All measures of each text, ``base_failed`` and ``kept``."""
    found = measure(texts)
    packer = zstandard.ZstdCompressor(level=1, write_checksum=False, write_content_size=False)
    ratio, odd, passed = zip(*(in_bands(t, packer) for t in texts), strict=True)
    failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
    return found | {"base_failed": failed, "kept": ~failed & np.array(passed), "ratio": np.array(ratio), "odd_chunks": np.array(odd)}


def _verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in pieces(batch.column("text")):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(at, len(texts)).cast(pa.int64())} | judge(texts))


def _passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in pieces(batch.column("text")):
            yield batch.slice(at, len(texts)).filter(pa.array(judge(texts)["kept"]))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row of measures and the verdict for every document, repeated rows included.

    Null and empty texts have no words and fail the base rules. Columns other
    than ``doc_id`` and ``text`` are ignored. Nothing is shuffled.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _verdicts, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
                   " base_failed boolean, kept boolean, ratio double, odd_chunks double")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents whose verdict is ``kept``, with all their columns."""
    return docs.mapInArrow(_passing, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_verdicts(load(spark, tables_dir, "documents"))
