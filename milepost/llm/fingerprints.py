"""Document fingerprints by locally consistent parsing.

A text is cut into phrases, the phrases into longer phrases, and so on up to
one phrase for the whole text. Where a phrase begins depends only on the few
symbols around it (deterministic coin tossing), so a passage is cut alike
wherever it stands and two texts that share it share the names of the phrases
inside it. A fingerprint is the name of the whole text and a weighted sample
of its phrase names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.strings import mix, power
from milepost.tables import load

SAMPLE = 64
_NONE = np.uint32(0xFFFFFFFF)
_RUN = np.uint64(0xD1B54A32D192ED03)
_LETTERS = mix(np.arange(1, 65537, dtype=np.uint64))


def _toss(before: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which neighbours differ, plus the own value of that bit."""
    one = own.dtype.type(1)
    low = before ^ own
    low &= ~low + one
    label = np.bitwise_count(low - one)
    label += label
    label += (own & low) != 0
    return label


def _phrase_starts(symbols: np.ndarray, head: np.ndarray) -> np.ndarray:
    """Where phrases of at least two symbols start; ``head`` marks each text's first symbol.

    Neighbours differ. Four tosses bring 32-bit symbols to labels below 6, in
    which a local maximum comes every few symbols; phrases start there.
    """
    first = np.flatnonzero(head)
    for _ in range(4):
        label = np.empty(len(symbols), np.uint8)
        label[1:] = _toss(symbols[:-1], symbols[1:])
        label[first] = symbols[first] & 1
        symbols = label
    rises = symbols[1:] > symbols[:-1]
    top = np.zeros(len(symbols), bool)
    top[1:-1] = rises[:-1] & (symbols[1:-1] > symbols[2:])
    top[np.minimum(first + 1, len(top) - 1)] = False  # a text's second symbol stays with its first
    top[first - 1] = False  # and its last with the one before
    top[first] = True
    return np.flatnonzero(top)


def parse(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each text the name of its whole parse, and its sample of phrase names.

    A phrase's rank in the sample is a number drawn from its name, divided by
    its length: the chance to be sampled follows the length, so no layer of
    the parse crowds out the others. A run of one symbol counts as one symbol.
    """
    symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0] + [len(t) for t in texts])
    head = np.zeros(len(symbols) + 1, bool)
    head[starts] = True
    head = head[:-1]
    roots, ranked = np.zeros(len(texts), np.uint64), []
    names, begin, end, owner = None, None, None, None
    while len(symbols):
        same = (symbols if names is None else names)
        fresh = head.copy()
        fresh[1:] |= same[1:] != same[:-1]
        at = np.flatnonzero(fresh)
        times = _gaps(at, len(same))
        if names is None:
            symbols, head, begin, end = symbols[at], head[at], at, np.append(at[1:], len(same))
            names = _LETTERS[symbols & np.uint32(0xFFFF)] + (symbols >> np.uint32(16))
            owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(starts))[at]
        elif len(at) < len(same):
            names, owner, head, begin, end = names[at], owner[at], head[at], begin[at], end[at + times - 1]
        runs = np.flatnonzero(times > 1)
        names[runs] = mix(names[runs] + times[runs].astype(np.uint64) * _RUN)
        done = head & np.append(head[1:], True)
        if done.any():
            texts_done = owner[done].astype(np.int64)
            roots[texts_done] = names[done]
            ranked.append(_ranks(owner[done], names[done], (end - begin)[done]))
            names, begin, end, owner, head = (x[~done] for x in (names, begin, end, owner, head))
            if not len(names):
                break
        at = _phrase_starts(names.astype(np.uint32), head)
        names = mix(np.add.reduceat(names * power("up", len(names)), at) * power("down", len(names))[at])
        begin, end, owner, head = begin[at], end[np.append(at[1:], len(end)) - 1], owner[at], head[at]
        ranked.append(_ranks(owner, names, end - begin))
    ranks = np.sort(np.concatenate(ranked)) if ranked else np.zeros(0, np.uint64)
    ranks = ranks[np.append(True, ranks[1:] != ranks[:-1])[:len(ranks)]]
    cuts = np.searchsorted(ranks, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    return roots, [ranks[a:min(a + SAMPLE, b)].astype(np.uint32) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _gaps(at: np.ndarray, end: int) -> np.ndarray:
    gaps = np.empty_like(at)
    np.subtract(at[1:], at[:-1], out=gaps[:-1])
    gaps[-1] = end - at[-1]
    return gaps


def _ranks(owner: np.ndarray, names: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The owner in the upper half, and in the lower the bits of the drawn number, which sort like it."""
    drawn = (((names >> np.uint64(40)).astype(np.float32) + np.float32(1)) / length.astype(np.float32)).view(np.uint32)
    return owner << np.uint64(32) | drawn


def written(root: int, sample: np.ndarray) -> str:
    """A fingerprint as text: 16 hex digits of the whole text's name, then 8 for each sampled phrase."""
    return f"{int(root):016x}{sample.astype('>u4').tobytes().hex()}"


def likeness(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Shared share of the phrases of each pair of samples, from 0 to 1 (two empty texts: 1)."""
    rows = np.full((len(one), 2 * SAMPLE), _NONE)
    for i, (a, b) in enumerate(zip(one, other, strict=True)):
        rows[i, :len(a)], rows[i, SAMPLE:SAMPLE + len(b)] = a, b
    rows.sort(axis=1)
    real = rows != _NONE
    again = np.zeros_like(real)
    again[:, 1:] = (rows[:, 1:] == rows[:, :-1]) & real[:, 1:]
    count = np.cumsum(real & ~again, axis=1)
    total = np.minimum(count[:, -1], SAMPLE)
    shared = (again & (count <= SAMPLE)).sum(axis=1)
    return np.where(total == 0, 1.0, shared / np.maximum(total, 1))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of (piece, guest, id): each row's text, edited with the text of the row after it."""
    waiting = None
    for batch in batches:
        at = 0
        texts = [t or "" for t in batch.column("text").to_pylist()]
        pieces, guests, ids = (batch.column(c).to_pylist() for c in ("piece", "guest", "doc_id"))
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size + len(texts[end]) <= 600_000):
                size += len(texts[end])
                end += 1
            roots, samples = parse(texts[at:end])
            pairs = []
            for i in range(at, end):
                row = (pieces[i], ids[i], texts[i], roots[i - at], samples[i - at])
                if waiting is not None and waiting[0] == row[0]:
                    pairs.append((waiting, row))
                    waiting = None
                if not guests[i]:
                    waiting = row
            at = end
            if not pairs:
                continue
            edited = [a[2][:len(a[2]) - len(a[2]) // 2] + b[2][:len(a[2]) // 2] for a, b in pairs]
            edited_roots, edited_samples = parse(edited)
            own = [a[4] for a, _ in pairs]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([a[1] for a, _ in pairs], pa.int64()),
                "n_chars": pa.array([len(a[2]) for a, _ in pairs], pa.int64()),
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": [written(a[3], a[4]) for a, _ in pairs],
                "edited_fingerprint": [written(r, s) for r, s in zip(edited_roots, edited_samples, strict=True)],
                "near_edited": likeness(own, edited_samples),
                "near_next": likeness(own, [b[4] for _, b in pairs]),
            })


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its second half replaced by the next document's start.

    The next document is the one after it by ``doc_id`` (after the last, the
    first). Null texts count as empty; null ids come first; rows that repeat
    an id follow each other by text. Other columns are ignored.

    Each document goes to the piece of the id range it lies in, and each
    piece's first one also to the piece before, so texts move once and a task
    holds two documents at a time whatever the size of its piece. The driver
    sees two ids for each piece.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"))
    cuts = sorted(set(rows.approxQuantile("place", [i / n for i in range(1, n)], 0.2 / n))) if n > 1 else []
    rows = rows.withColumn("piece", F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda c: c <= F.col("place"))))
    heads = sorted(rows.groupBy("piece").agg(F.min("place")).collect())
    if heads:
        before = {p: heads[i - 1][0] for i, (p, _) in enumerate(heads)}
        known = dict(map(tuple, heads))
        look = lambda of, kind: F.element_at(F.array(*[F.lit(of.get(p)) for p in range(len(cuts) + 1)]).cast(f"array<{kind}>"), F.col("piece") + 1)
        own, guest = (F.struct(p.cast("int").alias("piece"), F.lit(g).alias("guest")) for p, g in ((F.col("piece"), 0), (look(before, "int"), 1)))
        rows = rows.withColumn("to", F.explode(F.when(F.col("place") == look(known, "bigint"), F.array(own, guest)).otherwise(F.array(own))))
        rows = rows.select("to.piece", "to.guest", "doc_id", "text", "place")
    else:
        rows = rows.withColumn("guest", F.lit(0))
    return (rows.repartitionById(len(cuts) + 1, F.col("piece"))
            .sortWithinPartitions("piece", "guest", "place", "text").select("piece", "guest", "doc_id", "text")
            .mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string,"
                                  " edited_fingerprint string, near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to the next document."""
    return fingerprint_edits(load(spark, tables_dir, "documents"))
