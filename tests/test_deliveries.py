"""Delivered extracts and exported lists against plain-Python readings of the same files."""

import csv
import datetime as dt
import json
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from compare import duck
from milepost.plans import extracts, partners

NAMES = {"ChinaSubmission": "China Submission", "Pos. ESoE": "Pos ESoE", "Cmp Strt IDd": "Compound Selected"}


def as_date(text):
    for pattern, shape in (("%Y-%m-%d", r"\d{4}-\d\d-\d\d"), ("%m/%d/%Y", r"\d\d/\d\d/\d{4}")):
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, pattern).date()
            except ValueError:
                return None
    return None


def read_extracts(files):
    """Good rows and rejected lines of (path, load_type, content) by the csv module."""
    good, bad = [], []
    for path, load_type, content in files:
        lines = [line for line in content.split("\n") if line] or [""]
        names = [re.sub("[ _]", "", n).lower() for n in next(csv.reader([lines[0]]), [])]
        wanted = ["projectcode", "milestone", "planfinishiso" if "planfinishiso" in names else "planfinish",
                  "pctcomplete"]
        if not set(wanted) <= set(names):
            bad.append((load_type, path, lines[0]))
            continue
        for line in lines[1:]:
            fields = [f.strip() for f in next(csv.reader([line]))]
            if len(fields) != len(names):
                bad.append((load_type, path, line))
                continue
            project, milestone, finish, percent = (fields[names.index(w)] for w in wanted)
            if not project or not milestone or finish and not as_date(finish) \
                    or percent and not re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", percent):
                bad.append((load_type, path, line))
                continue
            good.append((path, load_type, project, NAMES.get(milestone, milestone), as_date(finish) if finish else None,
                         float(percent) if percent else None))
    spoiled = {b[0] for b in bad}
    return [g for g in good if g[1] not in spoiled], bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extracts_match_a_plain_reading(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    con = duck(tables)
    files = con.execute("SELECT path, load_type, content FROM delivered_files").fetchall()
    good, bad = read_extracts(files)
    assert Counter(map(tuple, extracts.load_plan_extracts(spark, tables).collect())) == Counter(good)
    delivered = {f[1] for f in files}
    earlier = con.execute("SELECT load_type, file, rejected_record FROM load_rejects").fetchall()
    rejects = extracts.plan_extract_rejects(spark, tables).collect()
    assert Counter((r.load_type, r.file, r.rejected_record) for r in rejects) == \
        Counter(bad + [e for e in earlier if e[0] not in delivered])


def test_odd_extracts_and_a_second_load(spark, scratch):
    # made-up extracts for the test
    files = [
        ("a", "clean", 'Pct Complete,REMARK,plan_finish,Plan Finish_ISO,milestone,PROJECT_CODE\n\n'
                       '5.,"a, ""b""",oops,2024-02-29,"Pos. ESoE", P1 \n,,,,CS,P1\n'),
        ("b", "bad date", "project_code,milestone,plan_finish,pct_complete\nP1,CS,02/30/2024,1\nP1,CS,,1\n"),
        ("c", "bad number", "project_code,milestone,plan_finish,pct_complete\nP1,CS,,1.2.3\n"),
        ("d", "bad width", "project_code,milestone,plan_finish,pct_complete\nP1,CS,,1,\n ,CS,,1\n"),
        ("e", "no column", "project_code,milestone,pct_complete\nP1,CS,1\nP2,CS,1\n"),
        ("f", "empty", "\n"),
        ("g", "header only", "project_code,milestone,plan_finish,pct_complete"),
    ]
    delivered = spark.createDataFrame([(p, t, c) for p, t, c in files], "path string, load_type string, content string")
    earlier = spark.createDataFrame([("clean", "old", None, "x"), ("other", "old", None, "y")],
                                    "load_type string, file string, error string, rejected_record string")
    good, bad = read_extracts(files)
    assert len(good) == 2 and len(bad) == 6
    for _ in range(2):
        paths = extracts.load_extracts(delivered, earlier, scratch)
        assert Counter(map(tuple, spark.read.parquet(paths["stage"]).collect())) == Counter(good)
        rejects = spark.read.parquet(paths["rejects"]).collect()
        assert Counter((r.load_type, r.file, r.rejected_record) for r in rejects) == \
            Counter(bad + [("other", "old", "y")])
        assert all(r.error for r in rejects if r.load_type != "other")
        earlier = spark.createDataFrame(rejects, earlier.schema)


def listed_items(path, fmt, content):
    if fmt == "json":
        for item in json.loads(content, parse_float=str, parse_int=str)["Row"]:
            yield path, item | {"Month": (item.get("Month") or {}).get("Id")}
    else:
        for node in ET.fromstring(content).iter("values"):
            yield path, {c.tag: c.text for c in node} | {"Month": node.findtext("Month/Id")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vendor_invoices_match_a_plain_reading(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    newest = {}
    for row in duck(tables).execute("SELECT path, format, content FROM list_exports").fetchall():
        for path, item in listed_items(*row):
            item = {k: v.strip() for k, v in item.items() if isinstance(v, str)}
            if not item.get("ProjectCode"):
                continue
            rank = (dt.datetime.fromisoformat(item["Modified"]), path)
            if item["ID"] not in newest or rank > newest[item["ID"]][0]:
                newest[item["ID"]] = (rank, item)
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0), 0])
    for _, item in newest.values():
        days, rate, amount = (Decimal(item[k]) if item.get(k) else None
                              for k in ("ManDays", "VendorRateCard", "InvoiceAmount"))
        expected = days * rate if days is not None and rate is not None else None
        sums = want[(item["VendorName"], int(item["Year"]), int(item["Month"]))]
        for i, v in enumerate((1, days, amount, expected, int(amount is None or amount != expected))):
            sums[i] += v or 0
    got = {(r.vendor, r.year, r.month): [r["items"], r.man_days, r.invoiced, r.expected, r.mismatches]
           for r in partners.vendor_invoice_check(spark, tables).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plan_changes(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    files = duck(tables).execute("SELECT path, load_type, content, modified FROM delivered_files").fetchall()
    good, bad = read_extracts([f[:3] for f in files])
    spoiled, when = {b[0] for b in bad}, {f[0]: f[3] for f in files}
    before = max(when.values()) - dt.timedelta(days=30)
    records = defaultdict(list)
    for path, load_type, project, milestone, finish, percent in good:
        if load_type not in spoiled:
            known = (finish is not None, finish or dt.date.min, percent is not None, percent or 0.0)
            records[project, milestone].append(((when[path], path, known), (finish, percent)))
    want = {}
    for key, held in records.items():
        now = max(held)[1]
        was = max((h for h in held if h[0][0] <= before), default=(None, None))[1]
        if was != now:
            change = "added" if was is None else "moved" if was[0] != now[0] else "progressed"
            was = was or (None, None)
            days = (now[0] - was[0]).days if now[0] and was[0] else None
            want[key] = (change, was[0], now[0], days, was[1], now[1])
    got = extracts.plan_changes_30_days(spark, tables).collect()
    assert {(r.project_code, r.milestone): tuple(r)[2:] for r in got} == want and len(got) == len(want)
    assert {w[0] for w in want.values()} >= {"added", "moved"}


def test_plan_changes_of_single_milestones(spark):
    # made-up deliveries for the test: the old files are exactly 30 days older than the last one
    new, old = dt.datetime(2025, 3, 31), dt.datetime(2025, 3, 1)
    delivered = spark.createDataFrame([("a", old), ("b", old), ("c", new)], "path string, modified timestamp")
    day, later = dt.date(2025, 5, 1), dt.date(2025, 5, 4)
    staged = spark.createDataFrame([
        ("a", "P", "on its way", day, 25.0), ("c", "P", "on its way", day, 50.0),
        ("a", "P", "first dated", None, None), ("c", "P", "first dated", day, None),
        ("a", "P", "tied files", day, 0.0), ("b", "P", "tied files", later, 0.0), ("c", "P", "tied files", later, 0.0),
        ("a", "P", "not delivered again", day, 0.0), ("c", "P", "new", None, None),
        ("b", "P", "two records", day, 0.0), ("c", "P", "two records", None, 100.0), ("c", "P", "two records", later, 0.0),
    ], "path string, project_code string, milestone string, plan_finish date, pct_complete double")
    got = {r.milestone: tuple(r)[2:] for r in extracts.plan_changes(staged, delivered).collect()}
    assert got == {
        "on its way": ("progressed", day, day, 0, 25.0, 50.0), "first dated": ("moved", None, day, None, None, None),
        "new": ("added", None, None, None, None, None), "two records": ("moved", day, later, 3, 0.0, 0.0)}
    assert extracts.plan_changes(staged.limit(0), delivered.limit(0)).collect() == []
