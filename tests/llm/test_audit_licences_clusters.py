"""Filter audit, licence scan and clustering against brute-force versions over small made-up rows."""

import hashlib
import math
import random
import re
import sys
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from rows import documents, odd_texts, prose

from milepost.llm import audit, clusters, licences

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failing(doc_id, text, smallest):
    words = WORD.findall(text)
    return {f for f, fails in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and text in smallest and smallest[text] < doc_id}.items() if fails}


def test_filter_audit_matches_plain_counting(spark):
    texts = [*odd_texts(), "A FULL CAPITAL TEXT", "costs 5 $", prose(8, 150), prose(8, 150), prose(8, 150), "UP " * 120]
    docs = documents(spark, texts)
    docs = docs.selectExpr("*", "source as lang", "'x' as part", "1 as bits", "2 as rows")
    marks = [(0, 1, 0), (0, 1, None), (1, 1, 1), (3, 0, 1), (None, 1, 1), (22, 1, 1), (25, 1, 0), (99, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    rows = [(r.doc_id, r.lang or "", r.text or "") for r in docs.collect()]
    smallest = {}
    for i, _, text in rows:
        if i is not None:
            smallest[text] = min(i, smallest.get(text, i))
    good, toxic = ({m[0] for m in marks if m[k] == 1 and m[0] is not None} for k in (1, 2))
    parts = defaultdict(list)
    for i, part, text in rows:
        parts[part].append((i, failing(i, text, smallest)))
    want, removed_by = {}, Counter()
    for part, held in parts.items():
        for order in permutations("ABCDE"):
            left = held
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                fails = sum(f in d[1] for d in held)
                removed_by[part, f] += len(gone)
                want[part, "".join(order), step] = (len(left), len(gone), fails - len(gone), sum(d[1] == {f} for d in held),
                                                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone))
    got = audit.filter_audit(docs, labels).collect()
    assert {tuple(r[:3]): tuple(r[3:9]) for r in got} == want
    assert len(got) == len(want) == 3 * 600
    assert all(r.shapley == removed_by[r.part, r.filter_order[r.step - 1]] for r in got)


NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as"
          " published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")


def blocks_by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    for notice, label in licences.NOTICES:
        own = re.findall("[a-z0-9]+", notice)
        for first in range(0, max(len(words), 1), len(own)):
            block = words[first:first + 2 * len(own)]
            share = len(set(own) & set(block)) / len(set(own))
            if share >= licences.PERCENT / 100 - 1e-9:
                yield label, first, first + len(block), share


def test_licence_scan_matches_comparing_every_block(spark):
    # Made-up texts around licence notices.
    texts = [
        *odd_texts(), NOTICE, prose(1, 700) + " " + NOTICE + " " + prose(2, 90), NOTICE.replace("redistribute", "share").replace("option", "choice"),
        " ".join(NOTICE.split()[:20]), "Licensed under the Apache License, Version 2.0.", "Licensed under the License, Version 2.0.",
        "x" + "Licensed under CC BY-NC 4.0.", "Licensed, under CC-BY-NC 4.0; licensed under CC BY-NC 4.0 and the MIT License. MIT license",
        "Released under the mit\tLICENSE", "MIT licenses", "émit license", "the version 3 license that this is licensed under: GNU General Public",
        "license mit " * 300, "Apache\nLicense", "4.0 cc by"]
    docs = documents(spark, texts)
    got = licences.scan_licences(docs.selectExpr("*", "'x' as labels", "1 as n_words")).collect()
    assert len(got) == docs.count()
    text_of = defaultdict(list)
    for r in docs.collect():
        text_of[r.doc_id].append(r.text or "")
    found = set()
    want = Counter()
    for i, own in text_of.items():
        for text in own:
            words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
            places = [(k, label) for phrase, label in licences.PHRASES for k in range(len(words))
                      if words[k:k + len(phrase.split())] == phrase.split()]
            blocks = sorted(set(blocks_by_hand(text)))
            base = {label for _, label in places}
            found |= {b[0] for b in blocks}
            want[i, len(words), len(places), min(places, default=[None])[0], max(places, default=[None])[0], ",".join(sorted(base)),
                 ",".join(sorted(base | {b[0] for b in blocks})),
                 round(1.0 if base else max((b[3] for b in blocks), default=0.0), 9), tuple(blocks)] += 1
    assert Counter((*r[:7], round(r.score, 9), tuple(sorted(set(tuple(b) for b in r.blocks)))) for r in got) == want
    assert {"gpl", "apache-2.0", "cc-by-nc", "mit", "gpl-3.0"} <= found


def cluster_by_hand(rows, k, rounds, seed):
    kept = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    digest = {i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest() for i, _ in kept}
    centroids = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, digest[r[0]], r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        for n, vectors in groups.items():
            centroids[n] = [sum(c) // len(vectors) for c in zip(*vectors, strict=True)]
    return Counter((i, nearest(v)[1], nearest(v)[0], hashlib.sha256(",".join(map(str, centroids[nearest(v)[1]])).encode()).hexdigest()) for i, v in kept)


@pytest.mark.parametrize("k", [1, 7, 500])
def test_clusters_match_comparing_all_distances(spark, k):
    r = random.Random(k)
    rows = [(i, [r.choice([-1, 0, 1]) * r.randrange(4) / 100 for _ in range(3)]) for i in range(300)]  # many ties
    rows += [rows[5], (6, rows[7][1]), (None, [0.1, 0.2, 0.3]), (400, None), (401, []), (402, [1.0, 2.0]), (403, [1.0, None, 2.0]),
             (404, [1.0, float("nan"), 2.0]), (405, [1.0, float("-inf"), 2.0]), (406, [500.0, -500.0, 0.0])]
    table = spark.createDataFrame([(*x, 1) for x in rows], "vec_id long, embedding array<float>, cluster int")
    f32 = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    got = clusters.cluster_vectors(table, clusters=k, rounds=3, components=3).collect()
    assert Counter((x.vec_id, x.cluster, x.distance, x.centroid_sha256) for x in got) == cluster_by_hand(f32, k, 3, clusters.SEED)
    inertia = Counter()
    for x in got:
        inertia[x.cluster] += x.distance
    assert all(x.cluster_inertia == inertia[x.cluster] and x.inertia == sum(inertia.values()) for x in got)


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert audit.filter_audit(docs.selectExpr("*", "source as lang"), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
    assert licences.scan_licences(docs).count() == 0
    assert clusters.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
