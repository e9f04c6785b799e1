"""A plain-Python model of the manifest load, written from the rules the
library documents, used to check the Spark jobs."""

import json

SEEDS = {"initiative": 1000, "portfolio": 100000, "project": 100000, "option": 100000, "simulation": 1000}


def parsed(files):
    out = []
    for f in sorted(files, key=lambda r: (r["modified"], r["path"])):
        try:
            doc = json.loads(f["content"])
        except ValueError:
            continue
        if isinstance(doc, dict):
            out.append((f, doc))
    return out


def appearances(files):
    for f, doc in parsed(files):
        kids = doc.get("ChildSimulations") or []
        top_sim = doc.get("SimulationId")
        occ = []
        if kids:
            occ += [("initiative", doc.get("ParentId"), doc.get("ParentName"), top_sim),
                    ("portfolio", doc.get("ModelId"), doc.get("ModelName"), top_sim)]
        else:
            occ += [("option", doc.get("ModelId"), doc.get("ModelName"), top_sim),
                    ("project", doc.get("ParentId"), doc.get("ParentName"), top_sim),
                    ("portfolio", doc.get("ParentId"), doc.get("ParentName"), top_sim)]
        occ.append(("simulation", top_sim, doc.get("Label"), top_sim))
        for dim, guid, name, sim in occ:
            if guid is not None:
                yield (f["modified"], f["path"], -1), dim, guid, name, sim
        for i, c in enumerate(kids):
            for dim, guid, name, sim in [("option", c.get("ModelId"), c.get("ModelName"), c.get("SimulationId")),
                                         ("project", c.get("ParentId"), c.get("ParentName"), top_sim),
                                         ("simulation", c.get("SimulationId"), doc.get("Label"),
                                          c.get("SimulationId"))]:
                if guid is not None:
                    yield (f["modified"], f["path"], i), dim, guid, name, sim


def dimensions(files):
    firsts, lasts = {}, {}
    for order, dim, guid, name, sim in appearances(files):
        k = (dim, guid)
        if k not in firsts or order < firsts[k][0]:
            firsts[k] = (order, name)
        if k not in lasts or order >= lasts[k][0]:
            lasts[k] = (order, sim)
    out = {}
    for dim in SEEDS:
        keys = sorted([k for k in firsts if k[0] == dim], key=lambda k: firsts[k][0])
        for i, k in enumerate(keys):
            out[k] = (SEEDS[dim] + i, firsts[k][1], lasts[k][1])
    return out


def bridge(files):
    dims = dimensions(files)
    combos = set()
    for f, doc in parsed(files):
        kids = doc.get("ChildSimulations") or []
        if kids:
            for c in kids:
                combos.add((doc.get("ParentId"), doc.get("ModelId"), c.get("ParentId"), c.get("ModelId"),
                            c.get("SimulationId")))
        else:
            combos.add((None, doc.get("ParentId"), doc.get("ParentId"), doc.get("ModelId"), doc.get("SimulationId")))
    dims_order = ["initiative", "portfolio", "project", "option", "simulation"]
    return {c: tuple(dims.get((d, g), (0,))[0] if g is not None else 0 for d, g in zip(dims_order, c))
            for c in combos}
