"""BPE encoding by tree concatenation, and decoding.

A text is cut in halves, and these again, down to leaves that are encoded on
their own. At each join only what touches it can change: unsplit text that was
cut in two is encoded anew in a window around the cut, and the window grows
until its tokens agree with those of both sides. BPE tokens are right as soon
as every neighbouring two are, so one token in common on each side is enough.
"""

from __future__ import annotations

import os
import re
import string
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from milepost.llm.strings import pieces
from milepost.tables import load

VOCABULARY = "word_bpe_49k.json"
LEAF_CHARS = 2048
_UNSPLIT = re.compile(r"[^ \n]+")  # every tokenizer with word ends splits at these two
_STOPS = ".,;:!?%&$#*()"
_WORDS = re.compile(rf"[^\W_]++(?=[{_STOPS}]++[ \n])|[^ \n]+")  # the same, and stops after a word stand apart
_SHORT = 64
_KNOWN = 400_000


@lru_cache(maxsize=2)
def encoder_for(path: str, leaf_chars: int) -> TreeEncoder:
    """One encoder for all tasks that a Python process runs."""
    return TreeEncoder(path, leaf_chars)


class TreeEncoder:
    """Encodes and decodes with a tokenizer that splits text at white space and drops it."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.leaf = leaf_chars
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.known = _Known(self.tokenizer, self.tokens)
        self.token_texts = pa.array(self.tokens, pa.string())
        self.added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        coded = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.runs = _WORDS if all(coded(a + b) == coded(a) + coded(b) for a in "a1é" for b in _STOPS) else _UNSPLIT
        self.folds = coded(string.ascii_uppercase) == coded(string.ascii_lowercase)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text, without added special tokens."""
        return self.encode_lists(texts).to_pylist()

    def encode_lists(self, texts: list[str]) -> pa.ListArray:
        """The same as one Arrow array."""
        trees = [self._leaves(self._folded(t)) for t in texts]
        found = []
        for tree in trees:
            while len(tree) > 1:  # joins neighbours, level by level
                tree = [self._join(*tree[i:i + 2]) if i + 1 < len(tree) else tree[i] for i in range(0, len(tree), 2)]
            found.append(tree[0][0])
        ids, ends = self.known.ids_of(found)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, special tokens included."""
        if self.tokenizer.decoder is None:  # tokens are then simply set apart by spaces
            return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.token_texts.take(ids.values)), " ")
        return pa.array(self.tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())

    def _folded(self, text: str) -> str:
        """The text in lower case where the tokenizer sees no difference, so that fewer runs are new."""
        if not (self.folds and text.isascii()):
            return text
        lower = text.lower()
        return text if any(t in lower for t in self.added) else lower

    def _leaves(self, text: str) -> list[tuple[list, bool, bool]]:
        """Each leaf's unsplit runs, and whether its first and last character belong to one."""
        n = 1
        while len(text) > n * self.leaf:
            n *= 2
        cuts = [len(text) * i // n for i in range(n + 1)]
        leaves = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            part = text[a:b]
            leaves.append((self.runs.findall(part), part[:1] not in ("", " ", "\n"), part[-1:] not in ("", " ", "\n")))
        return leaves

    def _join(self, left: tuple, right: tuple) -> tuple:
        (a, a_first, a_last), (b, b_first, b_last) = left, right
        if not (a_last and b_first):
            return a + b, a_first, b_last
        return a[:-1] + [self._across(a[-1], b[0])] + b[1:], a_first, b_last

    def _across(self, a: str | Run, b: str | Run) -> str | Run:
        """One run from the two parts of it."""
        if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= _SHORT:
            return a + b  # the window is the whole run
        a, b = (x if isinstance(x, Run) else self._run(x) for x in (a, b))
        text, cut, width = a.text + b.text, len(a.text), _SHORT // 2
        while True:
            i, j = a.token_ending(cut - width), b.token_ending(width)
            start = a.spans[i - 1][1] if i else 0
            end = cut + (b.spans[j - 1][1] if j < len(b.ids) else len(b.text))
            window = self._run(text[start:end])
            left = 0, 0
            if start:
                left = _agree(a, i, window, start, 0, cut)
            right = len(window.ids), len(b.ids)
            if end < len(text):
                right = _agree_after(window, start, b, cut)
            if left and right and left[1] <= right[0]:
                middle = slice(left[1], right[0])
                return Run(text, a.ids[:left[0]] + window.ids[middle] + b.ids[right[1]:],
                           a.spans[:left[0]] + [(s + start, e + start) for s, e in window.spans[middle]]
                           + [(s + cut, e + cut) for s, e in b.spans[right[1]:]])
            width *= 2

    def _run(self, text: str) -> Run:
        e = self.tokenizer.encode(text, add_special_tokens=False)
        return Run(text, e.ids, e.offsets)


class _Known(dict):
    """Places of short runs' ids in one array, learned in batches; others are encoded when asked for."""

    def __init__(self, tokenizer: Tokenizer, tokens: list[str]):
        super().__init__()
        self.tokenizer = tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.array([bool(suffix) and t.endswith(suffix) for t in tokens])
        self.ids, self.starts = array("i"), array("q", [0])

    def __missing__(self, run: str | Run) -> int:
        """Where the ids of a run stand that is too long to remember."""
        self.ids.extend(run.ids if isinstance(run, Run) else self.tokenizer.encode(run, add_special_tokens=False).ids)
        self.starts.append(len(self.ids))
        return len(self.starts) - 2

    def learn(self, runs: set[str | Run]) -> None:
        new = [r for r in runs if isinstance(r, str) and len(r) <= _SHORT]
        words = [r for r in new if r.isascii() and r.isalpha()]
        if words and self._learn_words(words):
            new = [r for r in new if not (r.isascii() and r.isalpha())]
        for run, coded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self[run] = len(self.starts) - 1
            self.ids.extend(coded.ids)
            self.starts.append(len(self.ids))

    def _learn_words(self, words: list[str]) -> bool:
        """Encode words of letters at once, which takes half the time, if each has one word end to tell them apart."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, np.int32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words) or ends[-1] != len(ids):
            return False
        self.update(zip(words, range(len(self.starts) - 1, len(self.starts) - 1 + len(words)), strict=True))
        self.starts.frombytes((ends + len(self.ids)).astype(np.int64).tobytes())
        self.ids.frombytes(ids.tobytes())
        return True

    def ids_of(self, rows: list[list[str | Run]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows' runs, and where each row's begin, plus the end."""
        if len(self.starts) > _KNOWN:
            self.clear()
            self.ids, self.starts = array("i"), array("q", [0])
        first = np.zeros(len(rows) + 1, np.int64)
        np.cumsum([len(r) for r in rows], out=first[1:])
        runs = list(chain.from_iterable(rows))
        at = np.fromiter(map(self.get, runs, repeat(-1)), np.int64, len(runs))
        new = np.flatnonzero(at < 0)
        self.learn({runs[i] for i in new})
        at[new] = [self[runs[i]] for i in new]
        starts, ids = np.array(self.starts), np.array(self.ids, np.int32)
        sizes = starts[at + 1] - starts[at]
        ends = np.zeros(len(at) + 1, np.int64)
        np.cumsum(sizes, out=ends[1:])
        return ids[np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], sizes)], ends[first]


class Run:
    """Unsplit text with its tokens and where they stand in it."""

    def __init__(self, text: str, ids: list[int], spans: list[tuple[int, int]]):
        self.text, self.ids, self.spans = text, ids, spans

    def token_ending(self, at: int) -> int:
        """How many tokens end at or before a place."""
        low, high = 0, len(self.ids)
        while low < high:
            mid = (low + high) // 2
            low, high = (mid + 1, high) if self.spans[mid][1] <= at else (low, mid)
        return low


def _clean(run: Run, k: int) -> bool:
    """Whether token ``k`` starts with a character of its own, which normalising leaves apart from those before."""
    if k == 0 or k == len(run.ids):
        return True
    at = run.spans[k][0]
    return run.spans[k - 1][1] <= at and unicodedata.category(run.text[at])[0] != "M" and not 0x1160 <= ord(run.text[at]) <= 0x11FF


def _agree(a: Run, i: int, window: Run, start: int, k: int, cut: int) -> tuple[int, int] | None:
    """After which token the left side and the window can change over: the first they share."""
    while i < len(a.ids) and k < len(window.ids):
        x, y = a.spans[i], window.spans[k]
        y = y[0] + start, y[1] + start
        if x == y and a.ids[i] == window.ids[k] and _clean(a, i + 1) and _clean(window, k + 1) and x[1] < cut:
            return i + 1, k + 1
        i, k = (i + 1, k) if x[1] < y[1] else (i, k + 1) if y[1] < x[1] else (i + 1, k + 1)
    return None


def _agree_after(window: Run, start: int, b: Run, cut: int) -> tuple[int, int] | None:
    """Before which token the window and the right side can change over: the last they share."""
    k, j = len(window.ids) - 2, b.token_ending(len(window.text) + start - cut) - 1  # the window's last token may be cut
    while k >= 0 and j >= 0:
        x, y = window.spans[k], b.spans[j]
        x = x[0] + start - cut, x[1] + start - cut
        if x == y and window.ids[k] == b.ids[j] and _clean(window, k) and _clean(b, j) and x[0] > 0:
            return k, j
        k, j = (k - 1, j) if x[0] > y[0] else (k, j - 1) if y[0] > x[0] else (k - 1, j - 1)
    return None


def encode_documents(docs: DataFrame, vocabulary: str | None = None, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every document, repeated rows included.

    ``vocabulary`` is a tokenizer file that every executor can read; by default
    the word BPE in the folder that ``TOKENIZER_DIR`` names there. Null texts
    count as empty and have no tokens. Other columns are ignored. Nothing is
    shuffled and a task holds a few megabytes of text at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), leaf_chars)
        for batch in batches:
            for at, texts in pieces(batch.column("text")):
                ids = encoder.encode_lists([t.decode() for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)).cast(pa.int64()), ids, encoder.decode(ids)], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of what they decode to."""
    coded = encode_documents(load(spark, tables_dir, "documents"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
