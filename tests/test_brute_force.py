"""Queries without a SQL statement, checked against plain-Python versions
computed from the same Parquet tables, and feeds checked by reading them back."""

import glob
import html
import json
import math
import re
import datetime as dt

import pyarrow.parquet as pq
import pytest

from compare import feed_text

from milepost.plans import projects as pr
from milepost.plans import studies as st

SCALES = ["sf0.01", "odd"]


def rows(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("scale", SCALES)
def test_html_to_text(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    want = {r["page_id"]: None if r["html"] is None else re.sub(r"<[^>]*>", "", html.unescape(r["html"]))
            for r in rows(tables, "pages")}
    got = {r.page_id: r.text for r in pr.html_to_text(spark, tables).collect()}
    assert got == want


def test_html_entities_decoded_before_tags(spark):
    # made-up markup for the test
    df = spark.createDataFrame([(1, "a &lt;b&gt; c<script>x()</script>&amp;amp; &#65;&#x42;"), (2, None)],
                               "page_id long, html string")
    got = {r.page_id: r.text for r in df.select("page_id", pr.strip_html(df.html).alias("text")).collect()}
    assert got == {1: "a  cx()&amp; AB", 2: None}


def _infer(values):
    present = [v.strip() for v in values if v is not None and v.strip().lower() not in ("", "nan", "null", "00:00.0")]
    if not present:
        return "string"
    if all(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v) for v in present):
        return "double"

    def is_ts(v):
        for f in ("%Y-%m-%dT%H:%M:%S%z", "%Y-%m-%dT%H:%M:%S.%f%z", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S",
                  "%Y-%m-%d"):
            try:
                dt.datetime.strptime(v, f)
                return True
            except ValueError:
                pass
        return False

    return "timestamp" if all(is_ts(v) for v in present) else "string"


@pytest.mark.parametrize("scale", SCALES)
def test_kpi_column_types(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    data = rows(tables, "kpi_snapshots")
    want = {c: _infer([r[c] for r in data]) for c in pr.KPI_TEXT_COLUMNS}
    got = {r.column_name: r.inferred_type for r in pr.kpi_column_types(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_json_feed_round_trip(spark, data_root, scale, scratch):
    tables = f"{data_root}/{scale}"
    run_at = dt.datetime(2025, 6, 30, 8, 5, 9)
    records = pr.json_feed_records(spark, tables, target=f"{scratch}/feed", run_at=run_at)
    projects = rows(tables, "projects")
    want = {}
    for p in projects:
        rec = {}
        for c in pr.FEED_COLUMNS:
            v = p[c]
            if v is None:
                continue
            rec[c] = v.strftime("%Y/%m/%d") if isinstance(v, dt.datetime) else v
        want[p["project_code"]] = rec
    got = {r.project_code: json.loads(r.record) for r in records.collect()}
    assert got == want
    assert all(list(got[k]) == list(want[k]) for k in want)
    doc = json.loads(feed_text(f"{scratch}/feed"))
    assert doc["Metadata"] == {"run_date": "30-Jun-2025", "run_date_time": "06/30/2025 08:05:09"}
    feed = doc["Projects"]
    assert [r["project_code"] for r in feed] == sorted(want)
    assert {r["project_code"]: r for r in feed} == want


@pytest.mark.parametrize("scale", SCALES)
def test_study_feed_round_trip(spark, data_root, scale, scratch):
    tables = f"{data_root}/{scale}"
    records = st.study_feed(spark, tables, target=f"{scratch}/studies", run_at=dt.datetime(2025, 6, 30))
    cohort = {r.study_number for r in st.study_cohort(spark, tables).collect()}
    docs = {r.study_number: json.loads(r.record) for r in records.collect()}
    assert set(docs) == cohort
    issues = rows(tables, "study_issues")
    for number, doc in docs.items():
        mine = [i for i in issues if i["study_number"] == number and i["category"] is not None]
        assert sum(v["count"] for v in doc.get("Issues", {}).values()) == len(mine)
        for v in doc.get("Issues", {}).values():
            assert all(x is not None and not (isinstance(x, float) and math.isnan(x))
                       for i in v["issues"] for x in i.values())
    assert len(json.loads(feed_text(f"{scratch}/studies"))["Study"]) == len(cohort)


@pytest.mark.parametrize("scale", SCALES)
def test_category_extracts_round_trip(spark, data_root, scale, scratch):
    tables = f"{data_root}/{scale}"
    listed = {r.project_code: r.extract for r in pr.write_delimited_extracts(spark, tables, f"{scratch}/x").collect()}
    projects = rows(tables, "projects")
    assert len(listed) == len(projects)
    table = spark.read.parquet(f"{tables}/projects.parquet")
    back = (spark.read.schema(table.schema).option("header", True).option("multiLine", True).option("escape", '"')
            .option("enforceSchema", False).schema(", ".join(f"{c} {t}" for c, t in table.dtypes if c != "business_category") + ", business_category string")
            .csv(f"{scratch}/x"))
    assert back.select(*table.columns).exceptAll(table).isEmpty() and table.exceptAll(back.select(*table.columns)).isEmpty()
    for p in projects:
        cat = p["business_category"]
        assert listed[p["project_code"]] == f"business_category={cat if cat is not None else '__HIVE_DEFAULT_PARTITION__'}"
    assert len(glob.glob(f"{scratch}/x/business_category=*")) == len({p["business_category"] for p in projects})


@pytest.mark.parametrize("scale", SCALES)
def test_new_achievements_against_lists(spark, data_root, scale):
    from milepost.plans import milestones as ms
    from milepost.plans import portfolio as pf

    tables = f"{data_root}/{scale}"
    projects = spark.read.parquet(f"{tables}/projects.parquet")
    miles = spark.read.parquet(f"{tables}/milestones.parquet")
    now = {(r.project_code, r.label) for r in pf.achievement_rows(miles, projects, pf.AS_OF).collect()}
    stored = {(r.project_code, r.label) for r in pf.achievement_rows(miles, projects, pf.PREVIOUS_RUN).collect()}
    got = [(r.project_code, r.label) for r in pf.new_achievements(spark, tables).collect()]
    assert len(got) == len(set(got))
    assert set(got) == now - stored
    assert pf.new_achievements(spark, tables, previous_as_of=pf.AS_OF).isEmpty()
    assert all(label.endswith("Achieved") for _, label in got)
    assert ms.ACHIEVEMENT_YEAR == pf.AS_OF.year


def test_stored_runs_report_each_achievement_once(spark, data_root, scratch):
    """A second run reports nothing new, and one that fails leaves no version behind."""
    from pyspark.errors import PySparkException
    from pyspark.sql import functions as F

    from milepost.plans import portfolio as pf

    tables = f"{data_root}/sf0.01"
    first = pf.new_achievements(spark, tables, runs=scratch)
    assert not first.isEmpty()
    assert pf.new_achievements(spark, tables, runs=scratch).isEmpty()
    assert pf.portfolio_master(spark, tables, runs=scratch).where("new_achievements is not null").isEmpty()
    held = pf.AchievementRuns(spark, scratch)
    last = held.stored.last()
    more = spark.createDataFrame([("a", "x Achieved"), ("b", "y, z Achieved")], "project_code string, label string")  # made up
    with pytest.raises(PySparkException):
        held.add(more.withColumn("label", F.when(F.col("project_code") == "b", F.raise_error(F.lit("stop"))).otherwise(F.col("label"))), pf.AS_OF)
    assert held.stored.last() == last
    assert held.add(more, pf.AS_OF).count() == 2
    assert held.add(more, pf.AS_OF).isEmpty()


@pytest.mark.parametrize("scale", SCALES)
def test_portfolio_master_one_row_per_mapped_project(spark, data_root, scale):
    from milepost.plans import portfolio as pf

    tables = f"{data_root}/{scale}"
    out = pf.portfolio_master(spark, tables)
    codes = [r.project_code for r in out.select("project_code").collect()]
    assert len(codes) == len(set(codes))
    projects = rows(tables, "projects")
    want = {p["project_code"] for p in projects
            if p["status"] is not None and p["status"].strip().lower() in pf.STATUS_MAP and p["stage"] in pf.STAGE_MAP}
    assert set(codes) == want


def _blank(v):
    return isinstance(v, str) and v.strip(" ") in {"", "nan", "NaN", "None"}


def _feed_date(v):
    return None if v is None else v.strftime("%Y/%m/%d")


@pytest.mark.parametrize("scale", SCALES)
def test_alliance_feed_against_python(spark, data_root, scale, scratch):
    from collections import defaultdict

    from milepost.plans import portfolio as pf

    tables = f"{data_root}/{scale}"
    projects = rows(tables, "projects")
    codes = {c for p in projects if (p["project_source"] or "").strip().lower() == "external"
             for c in (p["project_code"], p["discovery_code"]) if c is not None}
    under = {}
    for p in projects:
        own, disc = p["project_code"] in codes, p["discovery_code"] in codes
        if own or disc:
            under[p["project_code"]] = ("both" if own and disc else "project" if own else "discovery",
                                        p["discovery_code"])
    copies = {}
    for m in rows(tables, "milestones"):
        if m["milestone"] is not None and m["project_code"] in under:
            copies.setdefault(m["row_id"], m)
    groups = defaultdict(list)
    for m in copies.values():
        groups[(m["project_code"], m["milestone"])].append(m)
    labelled = defaultdict(list)
    for (code, name), ms in groups.items():
        ms.sort(key=lambda m: (m["plan_finish"] is None, m["plan_finish"] or dt.datetime.min.replace(
            tzinfo=dt.timezone.utc), m["row_id"]))
        labelled[code] += [(name if i == 0 else f"{name}{i}", m) for i, m in enumerate(ms)]
    want = {}
    for code, (matched, disc) in under.items():
        rec = {"project_code": code, "matched_by": matched}
        if disc is not None and not _blank(disc):
            rec["discovery_code"] = disc
        for label, m in labelled[code]:
            if label not in {"project_code", "matched_by", "discovery_code", "labels"}:
                rec[label] = {k: v for k, v in (("date", _feed_date(m["plan_finish"])), ("pcnt", m["pct_complete"]))
                              if v is not None}
        dated = sorted(((m["plan_finish"], label) for label, m in labelled[code] if m["plan_finish"] is not None),
                       key=lambda e: (-e[0].timestamp(), e[1]))
        if dated:
            rec["labels"] = [None if _blank(label) else label for _, label in dated]
        want[code] = rec
    assert want
    got = {r.project_code: json.loads(r.record)
           for r in pf.alliance_feed(spark, tables, target=f"{scratch}/alliance").collect()}
    assert got == want


def _sort_key(values):
    return tuple((v is not None, v) for v in values)


def _pruned(record: dict) -> dict:
    return {k: v for k, v in record.items() if v is not None and not _blank(v)}


@pytest.mark.parametrize("scale", SCALES)
def test_project_catalog_feed_against_python(spark, data_root, scale, scratch):
    from collections import defaultdict

    from milepost.plans import portfolio as pf

    tables = f"{data_root}/{scale}"
    copies = {}
    for m in rows(tables, "milestones"):
        if m["milestone"] is not None:
            copies.setdefault(m["row_id"], m)
    miles = defaultdict(list)
    for m in copies.values():
        miles[m["project_code"]].append((m["plan_finish"], m["milestone"], m["descriptor"], m["pct_complete"]))
    team = defaultdict(set)
    for p in rows(tables, "positions"):
        if p["staff_id"] is not None:
            team[p["project_code"]].add((p["staff_id"], p["position_id"], p["manager_status"]))
    want = {}
    for catalog, statuses in (("active", {"ongoing"}), ("dropped", {"terminated", "suspended"})):
        for p in rows(tables, "projects"):
            if (p["status"] or "").strip().lower() not in statuses:
                continue
            rec = _pruned({c: p[c] for c in ("project_code", "status", "stage", "business_category", "modality",
                                              "program")})
            if miles[p["project_code"]]:
                entries = []
                for date, name, desc, pcnt in sorted(miles[p["project_code"]], key=_sort_key):
                    if catalog == "active" and desc is not None:
                        desc = desc.translate(str.maketrans("[{]}\t", "(())" + " "))
                    entries.append(_pruned({"date": _feed_date(date), "name": name, "desc": desc, "pcnt": pcnt}))
                rec["Milestones"] = entries
            if team[p["project_code"]]:
                rec["Asset_Team"] = [_pruned({"staff_id": s, "position": pos, "role": role})
                                     for s, pos, role in sorted(team[p["project_code"]], key=_sort_key)]
            want[(p["project_code"], catalog)] = rec
    assert want
    got = {(r.project_code, r.catalog): json.loads(r.record)
           for r in pf.project_catalog_feed(spark, tables, target=f"{scratch}/catalog").collect()}
    assert got == want


def _first(rows_):
    """The row first by (plan_finish, nulls last) then row_id."""
    utc_min = dt.datetime.min.replace(tzinfo=dt.timezone.utc)
    return min(rows_, key=lambda m: (m["plan_finish"] is None, m["plan_finish"] or utc_min, m["row_id"]), default=None)


@pytest.mark.parametrize("scale", SCALES)
def test_portfolio_feed_against_python(spark, data_root, scale, scratch):
    from collections import defaultdict

    from milepost.plans import milestones as ms
    from milepost.plans import portfolio as pf

    tables = f"{data_root}/{scale}"
    projects = rows(tables, "projects")
    milestones = rows(tables, "milestones")
    as_of = ms.AS_OF
    copies = {}
    for m in milestones:
        if m["milestone"] is not None:
            copies.setdefault(m["row_id"], m)
    groups = defaultdict(list)
    for m in copies.values():
        groups[(m["project_code"], m["milestone"])].append(m)
    by_label = defaultdict(lambda: defaultdict(list))
    dated = defaultdict(list)
    for (code, name), group in groups.items():
        group.sort(key=lambda m: (m["plan_finish"] is None, m["plan_finish"] or as_of, m["row_id"]))
        for i, m in enumerate(group):
            label = name if i == 0 else f"{name}{i}"
            by_label[code][label].append(m)
            if m["plan_finish"] is not None:
                dated[code].append((m["plan_finish"], label))

    def label_of(m):
        d = m["descriptor"]
        return m["milestone"] if d is None or d.strip(" ") == "" else f"{m['milestone']} {d.strip(' ')}"

    by_project = defaultdict(list)
    for m in milestones:
        by_project[m["project_code"]].append(m)
    owned = {t: {r["project_code"] for r in rows(tables, t)} for t in ("studies", "baselines", "positions")}

    def sister(code, name):
        m = _first([m for m in by_project.get(code, []) if m["milestone"] == name])
        return (None, None, None) if m is None else (m["plan_finish"], m["pct_complete"], m["gem"])

    want = {}
    approvals = set(pf.APPROVAL_NAMES)
    for p in projects:
        code = p["project_code"]
        rec = _pruned({c: p[c] for c in ("project_code", "status", "stage", "business_category", "modality",
                                         "program", "research_unit")})
        for flag, table in (("has_studies", "studies"), ("has_baselines", "baselines"),
                            ("has_positions", "positions")):
            rec[flag] = "Y" if code in owned[table] else "N"
        if by_label[code]:
            rec["milestones"] = {label: _pruned({"date": _feed_date(first["plan_finish"]),
                                                 "pcnt": first["pct_complete"]})
                                 for label, ms_ in by_label[code].items() for first in [_first(ms_)]}
        if dated[code]:
            rec["labels"] = [None if _blank(label) else label
                             for _, label in sorted(dated[code], key=lambda e: (-e[0].timestamp(), e[1]))]
        own = by_project[code]
        for field, since, names in (("next_milestone", as_of, None),
                                    ("next_approval", as_of - dt.timedelta(days=30), approvals)):
            future = [m for m in own if m["milestone"] is not None and m["plan_finish"] is not None
                      and m["plan_finish"] > since and (names is None or m["milestone"] in names)]
            first = _first(future)
            if first is not None:
                rec[field] = _pruned({"name": label_of(first), "date": _feed_date(first["plan_finish"])})
        if p["japan_code"] is not None or p["china_code"] is not None:
            for region, link, name in (("japan", p["japan_code"], "JNDA Submission"),
                                       ("china", p["china_code"], "CNDA Submission")):
                date, pcnt, gem = sister(link, name) if link is not None else (None, None, None)
                rec.update(_pruned({f"{region}_date": _feed_date(date), f"{region}_pcnt": pcnt,
                                    f"{region}_gem": _feed_date(gem)}))
        want[code] = rec
    got = {r.project_code: json.loads(r.record)
           for r in pf.portfolio_feed(spark, tables, target=f"{scratch}/portfolio").collect()}
    assert len(got) == len(want)
    for code in want:
        assert got[code] == want[code], code


def test_long_plans_are_published_in_parts(spark, data_root):
    """No record holds more milestones than it may, and a project's parts add up to its document."""
    from milepost.plans import portfolio as pf
    from milepost.sources import feeds

    tables = [spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("projects", "milestones", "studies", "baselines", "positions")]
    records = lambda size: feeds.json_records(pf.portfolio_documents(*tables, size=size), "project_code", part="part").orderBy("project_code", "part").collect()
    whole = {r.project_code: json.loads(r.record) for r in records(10 ** 9)}
    joined = {}
    for r in records(20):
        part = json.loads(r.record)
        assert len(part.get("labels", [])) <= 20 and len(part.get("milestones", {})) <= 20 and part.pop("part", 0) == r.part
        own = joined.setdefault(r.project_code, {})
        own.setdefault("milestones", {}).update(part.pop("milestones", {}))
        own.setdefault("labels", []).extend(part.pop("labels", []))
        own.update(part)
    assert {k: {f: v for f, v in d.items() if v} for k, d in joined.items()} == {k: {f: v for f, v in d.items() if v} for k, d in whole.items()}
    assert max(len(d["labels"]) for d in joined.values()) > 100


def test_only_plans_of_several_parts_are_put_in_order(spark, monkeypatch):
    """Plans that fit one record are listed without sorting the whole table."""
    from milepost.operators import windows
    from milepost.plans import portfolio as pf

    ordered, in_pieces = set(), windows.in_pieces

    def watched(df, keys, order):
        ordered.update(r.project_code for r in df.select("project_code").distinct().collect())
        return in_pieces(df, keys, order)

    monkeypatch.setattr(windows, "in_pieces", watched)
    day = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    plans = [(p, m, day + dt.timedelta(days=i), 0.0, 100 * len(p) + i) for p, n in (("A", 3), ("BB", 8)) for i, m in enumerate(["CS", "FIH"] * n)]
    rows = spark.createDataFrame(plans, "project_code string, milestone string, plan_finish timestamp, pct_complete double, row_id long")
    parts = {(r.project_code, r.part): r.labels for r in pf.milestone_parts(rows, 10).collect()}
    assert ordered == {"BB"}
    assert parts == {("A", 0): ["FIH2", "CS2", "FIH1", "CS1", "FIH", "CS"],
                     ("BB", 0): [f"{m}{i}" for i in (7, 6, 5, 4, 3) for m in ("FIH", "CS")],
                     ("BB", 1): ["FIH2", "CS2", "FIH1", "CS1", "FIH", "CS"]}


def _plans(spark, scratch):
    """A milestones folder, and per project its labels with the rows they name, from plain Python.

    BB has the only plan of more than 10 rows. There are plans without a project, rows without a name or date,
    repeated rows, and a real name that equals a numbered label.
    """
    day = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    plans = [("A", "CS", 5), ("A", "CS", 2), ("A", "CS1", 9), ("A", "CS", None), ("A", None, 1), (None, "FIH", 4), (None, "FIH", 3), (None, "FIH", None), ("C", None, 1)]
    plans += [("BB", m, i % 7) for i in range(9) for m in ("CS", "FIH")]
    rows = [(i, p, m, None if d is None else day + dt.timedelta(days=d), float(i)) for i, (p, m, d) in enumerate(plans)]
    spark.createDataFrame(rows + rows[:12], "row_id long, project_code string, milestone string, plan_finish timestamp, pct_complete double") \
        .write.parquet(f"{scratch}/milestones.parquet")
    seen, want = {}, {}
    for i, p, m, d, pct in sorted(rows, key=lambda r: (r[3] is None, r[3] or day, r[0])):
        if m is not None:
            k = seen[p, m] = seen.get((p, m), -1) + 1
            want.setdefault(p, []).append((i, f"{m}{k or ''}", d and d.replace(tzinfo=None), pct))
    return scratch, want


def _ordered_projects(monkeypatch):
    """The projects whose rows are put in order by many tasks from now on."""
    from milepost.operators import windows

    ordered, in_pieces = set(), windows.in_pieces

    def watched(df, keys, order):
        ordered.update(r.project_code for r in df.select("project_code").distinct().collect())
        return in_pieces(df, keys, order)

    monkeypatch.setattr(windows, "in_pieces", watched)
    return ordered


def test_only_long_plans_are_put_in_order_for_their_map(spark, scratch, monkeypatch):
    from milepost.plans import milestones as ms

    monkeypatch.setattr(ms, "ROWS_PER_TASK", 10, raising=False)
    ordered, (tables, plans) = _ordered_projects(monkeypatch), _plans(spark, scratch)
    got = ms.milestone_map(spark, tables).selectExpr("project_code", "transform_values(milestones, (k, v) -> struct(cast(v.date as timestamp_ntz) as date, v.pcnt)) as m").collect()
    want = {p: {label: (d, pct) for _, label, d, pct in reversed(rows)} for p, rows in plans.items()}  # the earlier row stays
    assert len(got) == len(want) and {r.project_code: {k: tuple(v) for k, v in r.m.items()} for r in got} == want
    assert ordered == {"BB"}


def test_only_long_plans_are_put_in_order_to_be_numbered(spark, scratch, monkeypatch):
    from milepost.plans import milestones as ms

    monkeypatch.setattr(ms, "ROWS_PER_TASK", 10)
    ordered, (tables, plans) = _ordered_projects(monkeypatch), _plans(spark, scratch)
    got = sorted((r.row_id, r.project_code, r.label) for r in ms.number_repeated_milestones(spark, tables).collect())
    assert got == sorted((i, p, label) for p, rows in plans.items() for i, label, _, _ in rows)
    assert ordered == {"BB"}


@pytest.mark.parametrize("scale", SCALES)
def test_study_catalog_feed_against_python(spark, data_root, scale, scratch):
    from collections import defaultdict

    tables = f"{data_root}/{scale}"
    ends = defaultdict(dict)
    for pt in rows(tables, "enrollment_points"):
        if pt["event_date"] is None:
            continue
        for end, pick in (("first", min), ("last", max)):
            col = f"{pt['event'].lower().replace(' ', '_')}_{pt['curve_type'].lower()}_{end}"
            seen = ends[pt["protocol_id"]].get(col)
            ends[pt["protocol_id"]][col] = pt["event_date"] if seen is None else pick(seen, pt["event_date"])

    def encoded(label, date, pcnt=None, baseline=None):
        if date is None:
            return None
        day = date.astimezone(dt.timezone.utc).date()
        return _pruned({"milestone": label, "date": _feed_date(date), "pcnt": pcnt, "baseline": _feed_date(baseline),
                        "date_string": day.strftime("%d-%b-%Y"),
                        "date_num": (day - dt.date(1970, 1, 1)).days * 86400,
                        "date_excel": (day - dt.date(1899, 12, 30)).days})

    want = {}
    for s in rows(tables, "studies"):
        e = ends.get(s["study_number"], {})
        r, p = s["randomized"], s["planned_subjects"]
        pct = None if r is None or p is None else -1 if p == 0 else round(100.0 * r / p)
        pcnt = float(pct) if pct is not None and pct >= 0 else None
        entries = [encoded("Protocol Approved", s["protocol_date"])]
        entries += [encoded(name, s[col], pcnt) for name, col in st.PLAN_BY_MILESTONE.items()]
        entries.append(encoded("Projected Next", s["projected"]))
        for event in st.CURVE_EVENTS:
            key = event.lower().replace(" ", "_")
            for curve in ("planned", "projected"):
                for end in ("first", "last"):
                    entries.append(encoded(f"{event} {curve.title()} {end.title()}", e.get(f"{key}_{curve}_{end}"),
                                           baseline=e.get(f"{key}_planned_{end}") if curve == "projected" else None))
            entries.append(encoded(f"{event} Actual First", e.get(f"{key}_actual_first"),
                                   baseline=e.get(f"{key}_planned_first")))
        rec = _pruned({c: s[c] for c in ("study_number", "project_code", "status", "priority", "planned_subjects")})
        rec["Milestones"] = [x for x in entries if x is not None]
        want[s["study_number"]] = rec
    assert len(st.catalog_spec()) == 26
    contacts = {r.study_number: r.contacts for r in st.format_contact_names(spark, tables).collect()}
    got = {r.study_number: json.loads(r.record)
           for r in st.study_catalog_feed(spark, tables, target=f"{scratch}/catalog").collect()}
    assert len(got) == len(want)
    for number, rec in got.items():
        shown = contacts[number]
        assert rec.pop("contacts", None) == (None if shown is None or _blank(shown) else shown), number
        assert rec == want[number], number


def test_publish_snapshot_routes_and_monthly_copies(spark, data_root, scratch):
    from collections import Counter

    tables = f"{data_root}/odd"
    codes = sorted(r["project_code"] for r in rows(tables, "projects"))
    routes = {"portal": " YES ", "archive": "yes", "sandbox": "no", "mirror": None}
    first = pr.publish_snapshot(spark, tables, root=f"{scratch}/first", as_of=dt.date(2025, 7, 1), routes=routes)
    copies = Counter(r.copy for r in first.select("copy").collect())
    assert copies == {c: len(codes) for c in ("portal/projects", "portal/projects_20250701", "archive/projects",
                                              "archive/projects_20250701")}
    for copy in copies:
        assert sorted(r.project_code for r in first.where(first.copy == copy).collect()) == codes
    later = pr.publish_snapshot(spark, tables, root=f"{scratch}/later", as_of=dt.date(2025, 7, 2), routes=routes)
    assert set(r.copy for r in later.select("copy").collect()) == {"portal/projects", "archive/projects"}


def test_empty_typed_table_has_the_report_schema(spark, data_root, scratch):
    from milepost.plans import baselines as b

    tables = f"{data_root}/odd"
    target = f"{scratch}/empty"
    made = b.write_empty_typed_table(spark, tables, target=target)
    assert made.count() == 0
    assert [(f.name, f.dataType) for f in made.schema] == \
        [(f.name, f.dataType) for f in b.baseline_variance(spark, tables).schema]
    again = b.write_empty_typed_table(spark, tables, target=target)
    assert again.count() == 0 and again.schema == made.schema


@pytest.mark.parametrize("scale", SCALES)
def test_hot_group_numbering_matches_window_numbering(spark, data_root, scale):
    """Numbering in buckets gives the milestone rows, the hot project's among
    them, the numbers that one window over each group gives."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from milepost.operators.ordering import sort_exprs
    from milepost.operators import windows
    from milepost.plans import milestones as ms

    tables = f"{data_root}/{scale}"
    named = ms.named_rows(spark.read.parquet(f"{tables}/milestones.parquet").select(
        "row_id", "project_code", "milestone", "plan_finish"))
    keys, order = ["project_code", "milestone"], ms.LABEL_ORDER_BY
    plain = {r.row_id: r.rn for r in named.withColumn("rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_exprs(order)))).collect()}
    split = {r.row_id: r.rn for r in windows.number_rows(named, keys, order).collect()}
    assert split == plain
    assert max(plain.values()) > 20
