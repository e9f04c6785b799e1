"""Archives, mixing, chats and shards: exact round trips and the rules that results must keep."""

import base64
import hashlib
import re
import sys
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from rows import documents, odd_texts, prose

from milepost.llm import archives, chats, encoding, fingerprints, lines, mixing, quality, shards, similarity, suffixes


def test_payloads_move_once_on_their_way_to_the_archives(spark, capsys):
    pages = spark.createDataFrame([(i, f"http://a/{i}", "x" * (i % 3)) for i in range(30)], "page_id long, url string, html string")
    archives.placed_records(pages).explain("formatted")
    shuffles = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part]
    assert len(shuffles) > 1 and sum("payload" in part.split("Arguments")[0] for part in shuffles) == 1


@pytest.mark.parametrize("frame", [300, 1 << 20])
def test_archives_round_trip(spark, scratch, frame):
    pages = [(1, "http://a.example/ü x", "<p>same</p>"), (2, None, "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u", None), (4, "u", ""),
             (5, "u", "long " * 900), (2, "v", "<p>other</p>"), (None, "u", "<p>same</p>"), (7, "u", "größe 日本")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, file string")
    index = archives.write_archives(table, f"file://{scratch}/warc", frame_bytes=frame)
    got = Counter(tuple(r) for r in archives.read_archives(index, f"file://{scratch}/warc").collect())
    newest, left = {}, Counter()
    for i, _, html in pages:
        newest[html or ""] = max((x for x in (newest.get(html or ""), i) if x is not None), default=None)
    want = Counter()
    for i, _, html in pages:
        data = (html or "").encode()
        first = i == newest[html or ""] and not left[html or ""]
        left[html or ""] += i == newest[html or ""]
        want[i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if first else "revisit", None if first else newest[html or ""]] += 1
    assert got == want
    assert index.select("record_id").distinct().count() == len(pages)


def test_bundles_are_plain_zstandard(tmp_path):
    import io

    import zstandard

    out = io.BytesIO()
    bundle = archives.BundleWriter(out, 100)
    places = [bundle.add(bytes([i]) * 60) for i in range(5)]
    bundle.close()
    data = out.getvalue()
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read() == b"".join(bytes([i]) * 60 for i in range(5))
    reader = archives.BundleReader(io.BytesIO(data), len(data))
    assert [reader.read(*places[i], 60) for i in (3, 0, 4)] == [bytes([i]) * 60 for i in (3, 0, 4)]


def test_mix_meets_targets(spark):
    docs = documents(spark, [prose(i, 20 + i) for i in range(200)] + odd_texts())
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    taken, sizes, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.taken
        sizes[r.source] += r.size
        targets[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert sum(sizes.values()) == sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect())
    want, open_sources, left = {}, {"a": 3.0, "b": 1.0, None: 2.0}, 1.5 * sum(sizes.values())
    while open_sources:
        share = {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
        above = [s for s in share if share[s] > 2 * sizes[s]]
        for s in above or list(share):
            want[s] = 2 * sizes[s] if above else share[s]
            left -= want[s]
            del open_sources[s]
    for s, target in want.items():
        assert targets[s] == pytest.approx(target)
        assert abs(taken[s] - target) <= 2 * mixing.BLOCK_WORDS
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert Counter((r.doc_id, r.size, r.taken) for r in rows) == Counter((r.doc_id, r.size, r.taken) for r in again)


def test_blocks_go_to_the_highest_quotients(spark):
    import random

    r = random.Random(3)
    for n, block in ((1, 16), (3, 16), (12, 5), (40, 1), (25, 100)):
        targets = {f"s{i:02d}": r.choice([0.0, 24.0, r.uniform(0, 50), r.uniform(0, 5000)]) for i in range(n)}
        table = spark.createDataFrame([(s, 1, t) for s, t in targets.items()], "source string, source_size long, target double")
        got = {x.source: x.blocks for x in mixing.apportioned(table, block).collect()}
        want = dict.fromkeys(targets, 0)
        for _ in range(int(sum(targets.values()) / block + 0.5)):
            want[min(targets, key=lambda s: (-targets[s] / (2 * want[s] + 1), s))] += 1
        assert got == want


def test_stages_allow_any_column_names(spark):
    names = ["_key", "_kept", "_text_key", "_drawn", "_size", "_first", "_second", "_words", "row", "of", "key", "kept_text", "drawn", "words", "age"]
    docs = documents(spark).selectExpr("doc_id", "text", "source", "n_chars", *[f"doc_id as {n}" for n in names])
    for stage in (quality.keep_good, similarity.one_of_each, suffixes.strip_repeats, mixing.mixed_documents):
        got = stage(docs)
        assert got.columns == docs.columns
        assert all(x[n] == x.doc_id for x in got.collect() for n in names)


def test_shards_get_equal_quotas_of_sources_taken_twice(spark):
    docs = spark.createDataFrame([(i, prose(i, 32), "a" if i < 100 else "b") for i in range(1000)], "doc_id long, text string, source string")
    held = defaultdict(int)
    for r in mixing.mix_sources(docs).where("source = 'a'").collect():
        assert (r.first_pass, r.second_pass) == (32, 32)
        held[r.shard] += r.first_pass
        held[r.second_shard] += r.second_pass
    assert sorted(held) == list(range(mixing.SHARDS))
    assert all(abs(n - 6400 / mixing.SHARDS) <= 64 for n in held.values())


def test_mixed_documents_hold_the_words_taken(spark):
    docs = documents(spark, [prose(i, 20 + i) for i in range(60)])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    count = lambda rows: sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows)
    want = sum(r.taken for r in mixing.mix_sources(docs.dropDuplicates()).collect())
    assert count(mixing.mixed_documents(docs.dropDuplicates()).collect()) == want
    assert all(r.n_chars == len(r.text) for r in mixed.collect())


def test_every_participant_gets_a_view(spark):
    # Made-up dialogues.
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hello <|im_end|>"), (1, 2, "bob", None), (1, 3, "ann", "bye\nnow"), (1, 3, "ann", "bye\nnow"),
             (2, 0, "system", "alone"), (3, None, None, "who"), (None, 200, "ann", "later")]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, speaker string")
    got = {(r.conv_id, r.speaker, r.part): r for r in chats.rotate_perspectives(table).collect()}
    assert set(got) == {(1, "ann", 0), (1, "bob", 0), (3, "unknown", 0), (None, "ann", 1)}
    r = got[1, "ann", 0]
    assert r.text == ("<|im_start|>system\nrules<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n<|im_start|>user name=bob\n<|im_end|>\n"
                      + "<|im_start|>assistant\nbye\nnow<|im_end|>\n" * 2)
    assert [r.text[s.start:s.end] for s in r.learned] == ["hello < |im_end|><|im_end|>", "bye\nnow<|im_end|>", "bye\nnow<|im_end|>"]
    b = got[1, "bob", 0]
    assert [b.text[s.start:s.end] for s in b.learned] == ["<|im_end|>"] and "user name=ann\nbye" in b.text


def test_every_part_of_a_long_dialogue_begins_with_its_context(spark):
    # A made-up dialogue.
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "a"), (1, 4, "bob", "b"), (1, 5, "system", "be brief"), (1, 6, "ann", "c"), (1, 9, "ann", "d")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.part: r for r in chats.rotate_perspectives(table, 4).where("speaker = 'ann'").collect()}
    said = {part: re.findall(r"<\|im_start\|>(.*)\n(.*)<\|im_end\|>\n", r.text) for part, r in got.items()}
    kind, brief = ("system", "be kind"), ("system", "be brief")
    assert said == {0: [kind, ("assistant", "a")], 1: [kind, ("user name=bob", "b"), brief, ("assistant", "c")], 2: [kind, brief, ("assistant", "d")]}
    assert {part: [r.text[s.start:s.end] for s in r.learned] for part, r in got.items()} == {
        0: ["a<|im_end|>"], 1: ["c<|im_end|>"], 2: ["d<|im_end|>"]}
    assert {part: r.n_turns for part, r in got.items()} == {0: 2, 1: 4, 2: 3}


def test_views_need_no_python(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plan = chats.rotate_perspectives(table)._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
    assert chats.rotate_perspectives(table).count() == 0


def test_shards_hold_all_rows_in_gapless_slots(spark, scratch):
    docs = documents(spark, [prose(i, 5 + i % 50) for i in range(500)] + odd_texts())
    got = shards.write_shards(docs, f"{scratch}/one", bucket_bytes=20_000)
    rows = got.collect()
    assert Counter(tuple(r)[:7] for r in rows) == Counter(map(tuple, docs.collect()))
    slots = defaultdict(list)
    for r in rows:
        slots[r._shard].append(r._slot)
    assert len(slots) == 24 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = shards.write_shards(docs.repartition(3), f"{scratch}/two", bucket_bytes=20_000).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))
    order = [r.doc_id for r in sorted(rows, key=lambda r: (r._shard, r._slot)) if r.doc_id is not None]
    assert sum(a < b for a, b in zip(order, order[1:], strict=False)) / len(order) == pytest.approx(0.5, abs=0.1)
    assert zlib.crc32(b"") == 0


def test_fisher_yates_reaches_every_order():
    found = Counter(tuple(shards.fisher_yates(3, seed).tolist()) for seed in range(3000))
    assert len(found) == 6 and min(found.values()) > 400


def test_empty_tables(spark, scratch):
    none = documents(spark, [])
    results = [fingerprints.fingerprint_edits(none), quality.quality_verdicts(none), encoding.encode_documents(none), lines.repeated_lines(none), lines.repeated_passages(none),
               suffixes.without_repeats(none), suffixes.strip_repeats(none), similarity.link_documents(none), similarity.one_of_each(none),
               mixing.mix_sources(none), mixing.mixed_documents(none), shards.write_shards(none, f"{scratch}/none")]
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results.append(archives.read_archives(archives.write_archives(pages, f"file://{scratch}/warc"), f"file://{scratch}/warc"))
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_columns_until_the_last_stage(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        columns = docs.columns
        docs = corpus_pipeline.saved(stage(spark, docs, f"{data_root}/sf0.001"), name.replace(" ", "-"))
        assert docs.count() > 0.3 * before
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    assert docs.columns == ["doc_id", "ids", "decoded"]
