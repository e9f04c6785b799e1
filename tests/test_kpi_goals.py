"""The goals tree against a plain-Python build over the same rows."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from milepost.plans import kpi_goals

SENTINELS = {"", "nan", "null", "00:00.0"}


def _status(v):
    if v is None or v.strip().lower() in {"", "nan", "none", "null"}:
        return None
    return " ".join(w.capitalize() for w in v.strip().lower().split(" "))


def _le(v):
    return None if v is None or v.strip().lower() in SENTINELS else v.strip()


def _key(values):
    return tuple((v is not None, v) for v in values)


def expected(rows):
    latest = {}
    for r in rows:
        if r["snapshot_date"] is not None:
            latest[r["project_code"]] = max(latest.get(r["project_code"], r["snapshot_date"]), r["snapshot_date"])
    goals = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["snapshot_date"] is None or r["snapshot_date"] != latest[r["project_code"]]:
            continue
        g = (r["goal_kpi_number"].strip(), r["goal_description"], _status(r["goal_status"]))
        goals[r["project_code"]][g].append((r["kpi_description"], _status(r["kpi_status"]), _le(r["kpi_le"]),
                                            r["kpi_source"]))
    return {p: [(g, sorted(k, key=_key)) for g, k in sorted(gs.items(), key=lambda e: _key(e[0]))]
            for p, gs in goals.items()}, latest


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_goal_tree_matches_brute_force(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows = pq.read_table(f"{tables}/kpi_snapshots.parquet").to_pylist()
    want, latest = expected(rows)
    got = kpi_goals.kpi_goal_tree(spark, tables).collect()
    assert len(got) == len(want)
    for r in got:
        assert r.snapshot_date == latest[r.project_code].replace(tzinfo=None)
        tree = [((g.goal_kpi_number, g.goal_description, g.goal_status), [tuple(k) for k in g.kpis]) for g in r.goals]
        assert tree == want[r.project_code], r.project_code


def test_goal_feed_round_trip(spark, data_root, scratch):
    import datetime as dt
    import json

    from compare import feed_text

    tables = f"{data_root}/odd"
    tree = {r.project_code: r for r in kpi_goals.kpi_goal_tree(spark, tables).collect()}
    records = kpi_goals.kpi_goal_feed(spark, tables, target=f"{scratch}/goals", run_at=dt.datetime(2025, 7, 1))
    feed = {d["project_code"]: d for d in json.loads(feed_text(f"{scratch}/goals"))["KPIGoals"]}
    assert set(feed) == set(tree) == {r.project_code for r in records.collect()}
    for code, row in tree.items():
        doc = feed[code]
        assert doc["snapshot_date"] == row.snapshot_date.strftime("%Y/%m/%d")
        assert [g["goal_kpi_number"] for g in doc["goals"]] == [g.goal_kpi_number for g in row.goals]
        for g, r in zip(doc["goals"], row.goals):
            assert len(g["kpis"]) == len(r.kpis)
            assert g.get("goal_status") == r.goal_status
            assert [k.get("kpi_le") for k in g["kpis"]] == [k.kpi_le for k in r.kpis]
