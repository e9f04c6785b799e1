"""Licence scan: an exact set-similarity join of text blocks with licence notices.

A text is cut into overlapping blocks, twice as long as a notice and half a
block apart, so that a whole notice always lies in one of them. A block holds a
notice when at least nine in ten of the notice's distinct words stand in it, in
any order. Words are ordered by how often the whole corpus has them, rarest
first, and three filters leave few blocks to compare:

* prefix: a block that holds a notice has one of the notice's rarest words;
* length: it has at least as many words as must be shared;
* position: behind the first shared word, both have enough words left.

Phrases that name a licence are looked up as well, word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.strings import TO_LOWER, Names, joined, pieces
from milepost.tables import load

PERCENT = 90

# A phrase that names a licence, and the licence's label.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

# Notices as authors put them into their works, and the label of the licence or of its version.
NOTICES = (
    ("licensed under the gnu general public license version 3", "gpl-3.0"),
    ("licensed under the gnu general public license version 2", "gpl-2.0"),
    ("licensed under the apache license version 2.0", "apache-2.0"),
    ("released under the mit license", "mit"),
    ("licensed under cc by 4.0", "cc-by"),
    ("licensed under cc by nc 4.0", "cc-by-nc"),
    ("licensed under cc by sa 4.0", "cc-by-sa"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public"
     " license as published by the free software foundation either version 3 of the license or at your option any later"
     " version", "gpl"),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at"
     " http www apache org licenses license 2.0", "apache-2.0"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
     " documentation files the software to deal in the software without restriction including without limitation the"
     " rights to use copy modify merge publish distribute sublicense and or sell copies of the software", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the"
     " following conditions are met", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
     " granted provided that the above copyright notice and this permission notice appear in all copies", "isc"),
    ("this source code form is subject to the terms of the mozilla public license v 2.0", "mpl-2.0"),
    ("this work is licensed under a creative commons attribution 4.0 international license", "cc-by"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
)

# Words: ASCII letters and digits, and everything beyond ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def text_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit names of the lower-cased words of all texts, and where each text's words begin, plus the end."""
    data, starts = joined(texts)
    data = TO_LOWER[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], _IN_WORD[data]]).astype(np.int8)))
    first, end = edges[0::2], edges[1::2]
    return Names(data).of(first, end), np.searchsorted(first, starts)


class Notices:
    """Phrases and notices as word numbers; the numbers follow the words' frequency, the rarest first."""

    def __init__(self, phrases: tuple, notices: tuple, percent: int, times: dict[int, int] | None = None):
        spelled = [text_words([text.encode()])[0] for text, _ in (*phrases, *notices)]
        vocabulary = np.unique(np.concatenate(spelled))
        order = np.lexsort((vocabulary, [(times or {}).get(int(name.view(np.int64)), 0) for name in vocabulary]))
        self.names, self.rank = vocabulary, np.argsort(order)
        numbered = [self.numbers(s) for s in spelled]
        self.phrases = [(n, label) for n, (_, label) in zip(numbered, phrases, strict=False)]
        self.notices = [(np.unique(n), len(n), -(-percent * len(np.unique(n)) // 100), label)
                        for n, (_, label) in zip(numbered[len(phrases):], notices, strict=True)]

    def numbers(self, names: np.ndarray) -> np.ndarray:
        """Each word's number, or -1 for a word that stands in no notice."""
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        return np.where(self.names[at] == names, self.rank[at], -1)

    def phrase_places(self, words: np.ndarray) -> list[tuple[str, np.ndarray]]:
        """Where each phrase begins in one text's word numbers."""
        places = []
        for phrase, label in self.phrases:
            at = np.flatnonzero(words[:max(len(words) - len(phrase) + 1, 0)] == phrase[0])
            for k in range(1, len(phrase)):
                at = at[words[at + k] == phrase[k]]
            places.append((label, at))
        return places

    def blocks(self, words: np.ndarray) -> Iterator[tuple[str, int, int, float]]:
        """``(label, first word, end, share)`` of every block that holds a notice; the share is of the notice's words."""
        for notice, length, needed, label in self.notices:
            rare = np.flatnonzero(np.isin(words, notice[:len(notice) - needed + 1]))
            for block in np.unique(np.concatenate([rare // length, np.maximum(rare // length - 1, 0)])).tolist():
                first, end = block * length, min((block + 2) * length, len(words))
                if end - first < needed:
                    continue
                held = np.unique(words[first:end])
                held = held[np.searchsorted(held, 0):]
                both = np.isin(notice, held)
                at = int(both.argmax())
                if min(len(notice) - at, len(held) - int(np.searchsorted(held, notice[at]))) < needed:
                    continue
                if both.sum() >= needed:
                    yield label, first, end, float(both.sum() / len(notice))


def _count(phrases: tuple, notices: tuple) -> Callable:
    """How often each word of the notices stands in a task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Notices(phrases, notices, PERCENT)
        times = np.zeros(len(known.names) + 1, np.int64)
        for batch in batches:
            for _, texts in pieces(batch.column("text")):
                times += np.bincount(known.numbers(text_words(texts)[0]) + 1, minlength=len(times))
        yield pa.RecordBatch.from_arrays([pa.array(known.names.view(np.int64)), pa.array(times[1:][known.rank])], ["word", "times"])
    return run


def _scan(known: Notices) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in pieces(batch.column("text")):
                names, starts = text_words(texts)
                words, rows = known.numbers(names), []
                for first, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                    own = words[first:end]
                    named = known.phrase_places(own)
                    places = np.concatenate([p for _, p in named])
                    found = list(known.blocks(own))
                    base = {label for label, p in named if len(p)}
                    rows.append({
                        "n_words": end - first, "n_base": len(places), "first_word": min(places.tolist(), default=None),
                        "last_word": max(places.tolist(), default=None), "base_labels": ",".join(sorted(base)),
                        "labels": ",".join(sorted(base | {f[0] for f in found})),
                        "score": 1.0 if base else max((f[3] for f in found), default=0.0),
                        "blocks": [dict(zip(("label", "first", "end", "share"), f, strict=True)) for f in found]})
                ids = batch.column("doc_id").slice(at, len(texts)).cast(pa.int64())
                yield pa.RecordBatch.from_struct_array(pa.array(rows, _ROW)).add_column(0, "doc_id", ids)
    return run


_ROW = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                  ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
                  ("blocks", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])))])
_COLUMNS = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double,"
            " blocks array<struct<label string, first long, end long, share double>>")


def scan_licences(docs: DataFrame, phrases: tuple = PHRASES, notices: tuple = NOTICES, percent: int = PERCENT) -> DataFrame:
    """The licences that each document names or is under.

    ``n_base`` places name a licence, the first and last of them at the words
    ``first_word`` and ``last_word`` (from 0; null without any), under
    ``base_labels``. ``labels`` has those and the labels of the notices found in
    ``blocks``, the word ranges that hold them. ``score`` is 1 where a licence
    is named, or else the greatest share of a notice found, or 0.

    A null text is empty and has no words; repeated rows and null ids each give
    a row; other columns are ignored. Only the counts of the notices' own words
    reach the driver, whatever the size of the corpus.
    """
    texts = docs.select("doc_id", "text")
    counted = texts.select("text").mapInArrow(_count(phrases, notices), "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    known = Notices(phrases, notices, percent, {r["word"]: r["times"] for r in counted.collect()})
    return texts.mapInArrow(_scan(known), _COLUMNS)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences of every document."""
    return scan_licences(load(spark, tables_dir, "documents")).drop("blocks")
