"""General operators on small rows built by the tests, including odd rows
(nulls, blanks, ties, repeats)."""

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from milepost.operators import nested, windows
from milepost.sources import readers


def test_group_extremes_and_labels(spark):
    df = spark.createDataFrame([("a", 3, " x"), ("a", 1, "y "), ("a", None, "x"), ("b", 2, ""), ("b", 2, None)],
                               "k string, v int, l string")
    ext = {r.k: (r.min_v, r.max_v) for r in nested.group_extremes(df, ["k"], "v").collect()}
    assert ext == {"a": (1, 3), "b": (2, 2)}
    labels = {r.k: r.ls for r in nested.join_labels(df, ["k"], "l", out="ls").collect()}
    assert labels == {"a": "x, y", "b": ""}


def test_collapse_first_takes_first_non_null_per_column(spark):
    df = spark.createDataFrame([("a", 1, None, "p"), ("a", 2, "q", None), ("a", 3, "r", "s"), ("b", None, None, None)],
                               "k string, o int, c1 string, c2 string")
    got = {r.k: (r.c1, r.c2) for r in nested.collapse_first(df, ["k"], ["o"]).collect()}
    assert got == {"a": ("q", "p"), "b": (None, None)}


def test_sort_rows_nulls_last_both_ways(spark):
    df = spark.createDataFrame([(None, 1), (2, 2), (1, 3), (2, 1)], "a int, b int")
    assert [tuple(r) for r in nested.sort_rows(df, ["-a", "b"]).collect()] == [(2, 1), (2, 2), (1, 3), (None, 1)]
    assert [tuple(r) for r in nested.sort_rows(df, ["a", "b"], limit=2).collect()] == [(1, 3), (2, 1)]


def test_nest_levels_builds_sorted_tree(spark):
    df = spark.createDataFrame([("P1", "B", "s2", "m2", 2), ("P1", "A", "s1", "m1", 1), ("P1", "A", "s1", "m0", 5),
                                ("P2", "C", None, "m9", 9)],
                               "program string, project string, stage string, milestone string, d int")
    tree = nested.nest_levels(df, [(["program"], "projects"), (["project", "stage"], "milestones")],
                              ["milestone", "d"])
    got = {r.program: [(p.project, p.stage, [(m.milestone, m.d) for m in p.milestones]) for p in r.projects]
           for r in tree.collect()}
    assert got == {"P1": [("A", "s1", [("m0", 5), ("m1", 1)]), ("B", "s2", [("m2", 2)])],
                   "P2": [("C", None, [("m9", 9)])]}


def test_first_record_null_when_blank(spark):
    df = spark.createDataFrame([("a", 2, "late", None), ("a", 1, "early", dt.date(2025, 1, 1)), ("b", 1, "", None)],
                               "k string, o int, name string, d date")
    got = {r.k: r.rec for r in nested.first_record(df, ["k"], ["name", "d"], ["o"], "rec").collect()}
    assert got["a"].name == "early" and got["b"] is None


def test_integerize_and_flatten(spark):
    df = spark.createDataFrame([(1, [(1.0, "x"), (2.5, "y")]), (2, [])],
                               "id int, kids array<struct<v:double,t:string>>")
    ints = nested.integerize_nested(df, ["kids"]).collect()
    assert [(k.v, k.t) for k in ints[0].kids] == [(1, "x"), (2, "y")]
    deep = spark.createDataFrame([({"a": -1.5}, ("007", "8")), (None, ("x", None))], "m map<string,double>, s struct<n:string,t:string>")
    got = nested.integerize_nested(deep, text=["s.n"]).collect()
    assert [(r.m, tuple(r.s)) for r in got] == [({"a": -1}, (7, "8")), (None, (None, None))]
    flat = nested.flatten_children(df, ["id"], "kids").orderBy("id", "position").collect()
    assert [(r.id, r.position, r.child_v) for r in flat] == [(1, 0, 1.0), (1, 1, 2.5), (2, None, None)]


def test_labels_numbers_and_identifiers(spark):
    df = spark.createDataFrame([(" a, b ,,a ", "2.7", "https://h/m/guid-1/v2?x=1", "sim_v3_x", "AB12C")],
                               "l string, n string, u string, s string, c string")
    r = df.select(nested.split_labels(F.col("l"), ",", "distinct").alias("d"),
                  nested.coerce_numbers(F.col("n"), "parse").alias("p"),
                  nested.coerce_numbers(F.col("n").cast("double"), "truncate").alias("t"),
                  nested.guid_from_url(F.col("u")).alias("g"), nested.version_after(F.col("s")).alias("v"),
                  nested.code_stem(F.col("c")).alias("stem"),
                  nested.presentation_id(F.col("c"), F.lit("FIH"), F.lit(dt.date(2026, 3, 1))).alias("pid")).first()
    assert (r.d, r.p, r.t, r.g, r.v, r.stem, r.pid) == ("a,b", 2.7, 2, "guid-1", "v3", "AB12", "AB12CFIH2026")
    rows = df.select(nested.split_labels(F.col("l")).alias("x")).collect()
    assert [x.x for x in rows] == ["a", "b", "a"]


def test_number_rows_is_gapless_per_group_across_pieces(spark):
    # one group far larger than the others, spread over many pieces
    data = [("hot", i * 7) for i in range(500)] + [("cold", i) for i in range(7)] + [(None, 1), (None, 0)]
    df = spark.createDataFrame(data, "k string, o int")
    got = windows.number_rows(df, ["k"], ["o"]).collect()
    assert len(got) == len(data)
    _assert_gapless(got)
    whole = windows.number_rows(df, [], ["k", "o"]).collect()
    assert sorted(r.rn for r in whole) == list(range(1, len(data) + 1))


def _assert_gapless(got):
    by = {}
    for r in got:
        by.setdefault(r.k, []).append((r.o, r.rn))
    for k, pairs in by.items():
        pairs.sort()
        assert [rn for _, rn in pairs] == list(range(1, len(pairs) + 1)), k


def test_read_zipped_json_latest_only(spark, scratch):
    # made-up archives for the test
    for i, body in enumerate(['{"a": 1}', '{"a": 2}']):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr("manifest.json", body)
        path = os.path.join(scratch, f"f{i}.zip")
        with open(path, "wb") as f:
            f.write(buf.getvalue())
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    with open(os.path.join(scratch, "bad.zip"), "wb") as f:
        f.write(b"not a zip")
    os.utime(os.path.join(scratch, "bad.zip"), (1_600_000_000, 1_600_000_000))
    allz = readers.read_zipped_json(spark, scratch, "manifest.json", "a int").collect()
    assert sorted((r.json is None, r.doc.a if r.doc else None) for r in allz) == [(False, 1), (False, 2), (True, None)]
    latest = readers.read_zipped_json(spark, scratch, "manifest.json", "a int", latest_only=True).collect()
    assert [r.doc.a for r in latest] == [2]


def test_feeds_of_any_number_of_files_are_one_document(spark, scratch):
    import datetime as dt
    import glob
    import json
    import xml.etree.ElementTree as ET

    from compare import feed_text
    from milepost.sources import feeds

    df = spark.createDataFrame([(f"K{i:03d}", i, "x" * (i % 7)) for i in range(200)] + [("K999", None, "nan")],
                               "k string, n int, t string")
    run_at = dt.datetime(2025, 7, 1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files for few rows
    try:
        for rows in (df, df.limit(1), df.limit(0)):
            path = feeds.write_json_feed(feeds.json_records(rows, "k"), f"{scratch}/feed", "Items", run_at, "k")
            doc = json.loads(feed_text(path))
            assert doc["Metadata"]["run_date"] == "01-Jul-2025"
            assert [r["k"] for r in doc["Items"]] == sorted(r.k for r in rows.collect())
        feeds.write_json_feed(feeds.json_records(df, "k"), path, "Items", run_at, "k")
        assert len(glob.glob(f"{path}/part-*.txt")) > 4
        cells = feeds.xml_cells(df, "k", ["k", "n"])
        root = ET.fromstring(feed_text(feeds.write_xml_feed(cells, f"{scratch}/xml", "k", run_at)))
        assert [v.text for v in root.iter("Value")] == sorted(r.k for r in df.collect()) + [str(i) for i in range(200)]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_json_records_splice_map_fields_to_top_level(spark):
    import json

    from milepost.sources import feeds

    df = spark.createDataFrame(
        [("a", "x", {"CS": 1, "FIH": None}), ("b", None, {}), ("c", "z", None), ("d", None, {"k": 2, "name": 3}),
         ("e", " ", {"name": 9})],
        "k string, name string, m map<string, int>")
    got = {r.k: json.loads(r.record) for r in feeds.json_records(df, "k", splice="m").collect()}
    assert got == {"a": {"k": "a", "name": "x", "CS": 1}, "b": {"k": "b"}, "c": {"k": "c", "name": "z"},
                   "d": {"k": "d"}, "e": {"k": "e"}}


def test_origins_of_long_lines_and_circles(spark):
    from milepost.plans.projects import trace_origins

    # Made-up codes: a line of 21 projects, a circle of three with a tail, a project that names itself, an unknown code.
    day = [dt.datetime(2020, 1, 1) + dt.timedelta(days=n) for n in range(40)]
    line = [(f"L{n}", f"L{n - 1}" if n else None, day[30 - n]) for n in range(21)]
    circle = [("A", "B", day[5]), ("B", "C", day[3]), ("C", "A", day[4]), ("T", "A", day[1]), ("S", "S", day[7]), ("U", "gone", day[8])]
    table = spark.createDataFrame(line + circle, "project_code string, discovery_code string, created timestamp")
    got = {r.project_code: tuple(r)[1:] for r in trace_origins(table).collect()}
    want = {f"L{n}": ("L0", n, day[30 - n]) for n in range(21)}
    want |= {c: (None, None, day[3]) for c in "ABC"} | {"T": (None, None, day[1]), "S": (None, None, day[7]), "U": ("U", 0, day[8])}
    assert got == want
    assert trace_origins(table.limit(0)).collect() == []
