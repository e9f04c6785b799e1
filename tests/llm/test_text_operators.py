"""Operators on texts against plain versions of the same rules, over small odd rows."""

import hashlib
import os
import re
import sys
from collections import Counter, defaultdict
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from rows import documents, odd_texts, prose

from milepost.llm import encoding, fingerprints, lines, quality, similarity, suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_fingerprints_compare_each_text_with_its_edit(spark):
    got = fingerprints.fingerprint_edits(documents(spark)).collect()
    rows = sorted(((-(1 << 63) if r.doc_id is None else r.doc_id, r.text or "", r.doc_id) for r in documents(spark).collect()),
                  key=lambda r: (r[0], r[1].encode()))
    want = Counter()
    for (_, text, i), (_, after, _) in zip(rows, rows[1:] + rows[:1], strict=True):
        half = len(text) // 2
        want[i, len(text), hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == want
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_fingerprints_find_a_passage_at_any_offset():
    passage = prose(1, 400)
    texts = [passage, prose(2, 3) + passage, prose(3, 400), passage]
    roots, samples = fingerprints.parse(texts)
    shifted, other = fingerprints.likeness([samples[0]] * 2, samples[1:3])
    assert shifted > 0.8 and other < 0.2
    assert fingerprints.written(roots[0], samples[0]) == fingerprints.written(roots[3], samples[3])
    alone = [fingerprints.parse([t]) for t in texts]
    assert [int(r[0]) for r, _ in alone] == roots.tolist()


def test_quality_counts_match_plain_counting(spark):
    got = {(r.doc_id, r.n_words, r.word_chars): r for r in quality.quality_verdicts(documents(spark)).collect()}
    for row in documents(spark).collect():
        text = row.text or ""
        words, windows = WORD.findall(text), defaultdict(list)
        for k in range(len(words) - 2):
            windows[tuple(words[k:k + 3])].append(k)
        repeated = {k + d for at in windows.values() if len(at) > 1 for k in at for d in range(3)}
        seen, again = set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        r = got[row.doc_id, len(words), sum(map(len, words))]
        assert (r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (sum(text.count(c) for c in "#*$%&|<>"), again, len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_compression_bands_reject_repetition_and_noise():
    noise = hashlib.shake_256(b"made up").hexdigest(6000)
    varied = " ".join(noise[i:i + 7] for i in range(0, 9000, 7))
    padded = prose(1, 1500) + " " + " ".join(f"w{i % 60}" for i in range(6000))
    kept = quality.judge([prose(1, 3000, 400).encode(), padded.encode(), hashlib.shake_256(b"x").digest(9000)])["kept"]
    assert not kept[1] and not kept[2]
    assert quality.judge([varied.encode()])["ratio"][0] > 0.5


def test_compression_bands_keep_long_prose_and_reject_templates():
    from pydoc_data.topics import topics  # the Python manual

    manual = [t.encode() for t in topics.values() if len(t) >= 4000]
    found = quality.judge(manual)
    assert len(manual) > 20 and (found["kept"] == ~found["base_failed"]).all() and found["kept"].sum() > 20
    packer = quality.zstandard.ZstdCompressor(level=1)
    whole = b"\n".join(manual)
    assert len(whole) > 1 << 18 and quality.in_bands(whole, packer)[2]
    # Made-up price lists: few of their words repeat in a row of three.
    prices = "".join(f"Room {i * 7919 % 997} costs {i * 104729 % 9973} today.\n" for i in range(1500)).encode()
    lists = quality.judge([prices[:n] for n in (1500, 5000, 30000)])
    assert not lists["base_failed"].any() and not lists["kept"].any()
    assert not quality.in_bands(manual[0][:900] * 40, packer)[2]


@pytest.mark.parametrize("leaf", [16, 2048])
def test_encoding_equals_encoding_at_once(spark, leaf):
    plain = encoding.TreeEncoder(os.path.join(os.environ["TOKENIZER_DIR"], encoding.VOCABULARY)).tokenizer
    got = Counter((r.doc_id, tuple(r.ids), r.decoded) for r in encoding.encode_documents(documents(spark), leaf_chars=leaf).collect())
    want = Counter()
    for r in documents(spark).collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id, tuple(ids), plain.decode(ids, skip_special_tokens=False)] += 1
    assert got == want


def test_a_word_is_learned_once_whatever_its_case_and_the_stops_after_it():
    coder = encoding.TreeEncoder(os.path.join(os.environ["TOKENIZER_DIR"], encoding.VOCABULARY))
    text = "Harbour. harbour, HARBOUR!! harbour"
    assert coder.encode([text])[0] == coder.tokenizer.encode(text, add_special_tokens=False).ids
    assert set(coder.known) == {"harbour", ".", ",", "!!"}
    special = "<|ENDOFTEXT|> <|endoftext|>"  # only the second is a special token
    assert coder.encode([special])[0] == coder.tokenizer.encode(special, add_special_tokens=False).ids


def test_joins_inside_long_unsplit_text():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    path = os.path.join(os.environ["TOKENIZER_DIR"], encoding.VOCABULARY)
    coder = encoding.TreeEncoder(path, 7)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.sampled_from(["ing", "'s", "'ll", "!", "9", "é", "ȩ́", "日", "Ab", "th", " ", "<|endoftext|>", "İ"]), max_size=150))
    def check(parts):
        text = "".join(parts)
        assert coder.encode([text])[0] == coder.tokenizer.encode(text, add_special_tokens=False).ids

    check()


@pytest.mark.parametrize("length", [12, 400])
def test_repeated_bytes_match_brute_force(spark, length):
    docs = documents(spark, [t for t in odd_texts() if t is None or len(t) < 5000]).cache()
    got = {r.text_key: r for r in suffixes.without_repeats(docs, length).collect()}
    texts = [(r.text or "").encode() for r in docs.collect()]
    starts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    keys = [r[0] for r in docs.selectExpr("xxhash64(text)").collect()]
    for key, text in zip(keys, texts, strict=True):
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if starts[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        if spans:
            assert (bytes(got[key].kept), got[key].n_removed, got[key].n_spans) == (kept, sum(gone), spans)
        else:
            assert key not in got


def test_substring_dedup_returns_the_remaining_text(spark, scratch):
    shared, head, tail = prose(40, 150), prose(41, 80), prose(42, 80)
    texts = [f"{head} #{shared}# {tail}", f"<{shared}>", prose(43, 200), shared[:399], "é" * 199 + "a", None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/shared/documents.parquet")
    got = {r.doc_id: r for r in suffixes.substring_dedup(spark, f"{scratch}/shared").collect()}
    assert [got[i].text for i in range(7)] == [f"{head} ## {tail}", "<>", *texts[2:5], "", ""]
    for r in got.values():
        assert r.kept_sha256 == hashlib.sha256(r.text.encode()).hexdigest()
        assert len(r.text.encode()) == r.n_bytes - r.n_removed


def test_stripped_documents_keep_columns_and_lose_later_repeats(spark):
    docs = documents(spark)
    got = suffixes.strip_repeats(docs)
    assert got.columns == docs.columns
    rows = got.collect()
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    assert {r.text for r in rows} >= {prose(7, 60), "", None, "one", odd_texts()[0]}
    assert sum(prose(2, 90) in (r.text or "") for r in rows) == 1


def test_a_passage_of_fifty_words_stays_in_one_document_only(spark):
    short = " ".join(f"a{i:02d}" for i in range(50)) + " and"  # words of three letters
    passages = [short, prose(50, 60), prose(51, 300)]
    texts = {i: f"{prose(60 + i, 90)} {p} {prose(90 + i, 40)}" for i, p in enumerate(passages * 3, 5)}
    texts[30] = prose(30, 100) + " " + " ".join(prose(31, 20).split(" ")[:15])
    texts[31] = prose(32, 100) + " " + " ".join(prose(31, 20).split(" ")[:15])  # a short phrase in common
    docs = spark.createDataFrame(sorted(texts.items(), reverse=True), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in suffixes.strip_repeats(docs).collect()}
    for n, passage in enumerate(passages):
        assert [i for i in got if passage in got[i]] == [5 + n]
    assert got[30] == texts[30] and got[31] == texts[31]
    for i in got:
        assert got[i].startswith(texts[i][:300]) and got[i].endswith(texts[i][-100:])


@pytest.mark.parametrize("length", [12, 200])
def test_every_repeated_string_stays_where_it_stands_first(spark, length):
    texts = [t for t in odd_texts() if t and len(t) < 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.text_key: bytes(r.kept) for r in suffixes.without_repeats(docs, length, keep_first=True).collect()}
    keys = [r[0] for r in docs.selectExpr("xxhash64(text)").collect()]
    seen = {}
    for key, text in zip(keys, map(str.encode, texts), strict=True):
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen.setdefault(text[i:i + length], (key, i)) != (key, i):
                gone[i:i + length] = [True] * length
        assert got.get(key, text) == bytes(b for b, g in zip(text, gone, strict=True) if not g)


def _shingles(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _check_links(docs):
    got = similarity.link_documents(docs).collect()
    rows = [(r.doc_id, _shingles(r.text)) for r in docs.collect()]
    near = [[j for j, (_, b) in enumerate(rows) if a and b and 100 * len(a & b) >= 80 * len(a | b)] for _, a in rows]
    want, seen = Counter(), {}
    for i in range(len(rows)):
        if i not in seen:
            group, todo = set(), [i]
            while todo:
                k = todo.pop()
                if k not in group:
                    group.add(k)
                    todo += near[k]
            ids = [rows[k][0] for k in group or {i} if rows[k][0] is not None]
            seen |= dict.fromkeys(group | {i}, min(ids, default=None))
        want[rows[i][0], len(rows[i][1]), seen[i], max(len(near[i]) - 1, 0)] += 1
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in got) == want


def test_links_match_all_pairs(spark):
    _check_links(documents(spark))


def test_links_in_families_of_several_blocks(spark, monkeypatch):
    import random

    r = random.Random(5)
    base = prose(9, 150).split(" ")
    texts = []
    for _ in range(60):
        words = list(base)
        for _ in range(r.randrange(7)):
            words[r.randrange(len(words))] = f"n{r.randrange(10**6)}"
        texts.append(" ".join(words))
    monkeypatch.setattr(similarity, "FAMILY_BLOCK", 25)
    _check_links(documents(spark, texts))


def test_pages_with_a_common_footer_are_no_family(spark):
    # Made-up pages: 60 words of their own above a footer of 80 words; the last two are near copies.
    footer = " ".join(f"footer{i}" for i in range(80))
    texts = [" ".join(f"p{n}w{i}" for i in range(60)) + " " + footer for n in range(300)]
    texts.append(texts[-1].replace("p299w30 ", "other "))
    names = similarity.shingle_sets([t.encode() for t in texts])
    sets = spark.createDataFrame([(i, s.view("int64").tolist()) for i, s in enumerate(names)], "set_id long, names array<long>")
    families = {}
    for r in similarity.tie_families(sets).collect():
        families.setdefault(r.component, set()).add(r.node)
    assert [f for f in families.values() if len(f) > 1] == [{299, 300}]
    _check_links(documents(spark, texts))


def test_search_looks_up_what_is_fewer(monkeypatch):
    lookups, among = [], similarity.among
    monkeypatch.setattr(similarity, "among", lambda values, row: lookups.append(len(values)) or among(values, row))

    def check(texts):
        lookups.clear()
        sets = [set(s.tolist()) for s in similarity.shingle_sets([t.encode() for t in texts])]
        for q, found in similarity.search(similarity.shingle_sets([t.encode() for t in texts])):
            assert found.tolist() == [i for i, s in enumerate(sets) if i != q and 100 * len(s & sets[q]) >= 80 * len(s | sets[q])]
        return len(lookups)

    long = prose(21, 900)
    assert check([long, prose(22, 10) + " " + long, prose(23, 700), long[:len(long) // 2]]) == 2  # one for each copy, not for each list
    many = [prose(24, 30) + f" {i}" for i in range(60)]
    assert 0 < check([*many, prose(25, 3)]) < 60 * 30  # one for each list, not for each copy


def test_ties_are_worked_out_once(spark, monkeypatch):
    tied, components = [], similarity.components
    monkeypatch.setattr(similarity, "components", lambda links: tied.append(links) or components(links))
    rows = [(1, [1, 2, 3, 4, 5]), (1, [1, 2, 3, 4, 5]), (2, [1, 2, 3, 4, 5, 6]), (3, [7, 8]), (4, []), (5, None), (None, [1, 2, 3, 4, 5])]
    sets = spark.createDataFrame(rows, "set_id long, names array<long>")
    assert {r.node: r.component for r in similarity.tie_families(sets).collect() if r.node in (1, 2)} == {1: 1, 2: 1}
    plan = tied[0]._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in plan and "Window" not in plan and "Generate" not in plan


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = similarity.one_of_each(docs)
    assert kept.columns == docs.columns
    texts = Counter(r.text for r in kept.collect())
    assert texts[odd_texts()[0]] == 1 and odd_texts()[2] not in texts
    assert texts[None] == 1 and texts[""] == 1 and texts[prose(7, 60)] == 1


def test_unrelated_documents_stay_whatever_their_ids(spark):
    texts = [(None, prose(1, 80)), (None, prose(2, 80)), (5, prose(3, 80)), (5, prose(4, 80)), (5, prose(4, 80)), (None, prose(4, 80)), (6, prose(3, 80) + " end")]
    kept = similarity.one_of_each(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter(texts[:4])


def test_earliest_of_equal_lines_stays(spark):
    docs = spark.createDataFrame([
        (2, "A line of five words\nown words are here alone"), (1, "a  line of FIVE words\nshort\nshort"),
        (3, "short\na line of five words\na line of five words"), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: (r.text, [tuple(s) for s in r.removed]) for r in lines.repeated_lines(docs).collect()}
    assert got == {1: ("a  line of FIVE words\nshort", [(28, 33)]), 2: ("own words are here alone", [(0, 20)]),
                   3: ("", [(0, 5), (6, 26), (27, 47)]), 4: ("", []), 5: ("", [])}
    assert lines.repeated_lines(documents(spark)).count() == documents(spark).count()


def _passages_by_hand(docs, length):
    """The same rule word by word: a word goes if it lies in ``length`` words that stood earlier."""
    seen, kept = set(), {}
    for doc_id, text in sorted(docs):
        found = text.lower().split()
        gone = set()
        for i in range(len(found) - length + 1):
            passage = tuple(found[i:i + length])
            if passage in seen:
                gone.update(range(i, i + length))
            seen.add(passage)
        kept[doc_id] = [w for i, w in enumerate(text.split()) if i not in gone]
    return kept


def test_passages_that_begin_and_end_inside_lines_are_found(spark):
    shared, short = prose(31, 60), prose(32, 49)
    texts = [prose(n, 40 + n) + " " + (shared, short)[n % 2].upper() + " " + prose(50 + n, 30) for n in range(12)]
    texts += [texts[3], shared, "é " + shared.replace(" ", " \n ") + " é", "la la la " * 40, prose(33, 3000), prose(34, 10) + prose(33, 3000)[700:9000], "", "one"]
    docs = list(enumerate(texts))
    got = lines.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text.split() for r in got} == _passages_by_hand(docs, 50)
    for r in got:
        # What is left and what was removed make up the text.
        removed = sum(len(texts[r.doc_id][s.start:s.end].split()) for s in r.removed)
        assert removed + len(r.text.split()) == len(texts[r.doc_id].split())
    assert [len(r.removed) for r in sorted(got)[:4]] == [0, 0, 1, 0]


def test_documents_that_share_only_short_lines_stay_whole(spark):
    # Made-up pages that share a footer, and two that share a paragraph written without spaces.
    paragraph = "同じ段落が空白なしで書かれている。" * 5
    docs = [(1, f"one\nAll rights reserved.\n{paragraph}"), (2, "two\nall rights  reserved."), (3, f"three{paragraph}\nthree"), (None, None)]
    got = {r.doc_id: (r.text, [tuple(s) for s in r.removed], [tuple(s) for s in r.repeated_lines])
           for r in lines.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[2] == (docs[1][1], [], [(4, 25)]) and got[None] == ("", [], [])
    assert got[3] == ("three\nthree", [(5, 5 + len(paragraph))], [])
    assert lines.repeated_passages(documents(spark)).count() == documents(spark).count()


def test_short_lines_and_lines_without_spaces_are_compared(spark):
    # Made-up pages that share a footer and a paragraph written without spaces.
    paragraph = "同じ段落が空白なしで書かれている。" * 5
    docs = spark.createDataFrame([(1, f"one\n\n{paragraph}\nAll rights reserved."), (2, f"two\n\n{paragraph}\n \nall rights  reserved.")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.repeated_lines(docs).collect()}
    assert got == {1: f"one\n\n{paragraph}\nAll rights reserved.", 2: "two\n\n "}
