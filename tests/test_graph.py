"""Components and hop counts against a plain breadth-first search."""

import random

from tablewise.operators.graph import (
    exposure_component_summary, exposure_components, exposure_hops,
)
from tablewise.schemas import ATTENDEES


def _random_event(n_people=300, n_tables=90, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n_people):
        status = rnd.choice(["sick", "not-sick", "not-sick", "not-sick", " Sick", None])
        rows.append((i, f"p{i}", rnd.randrange(n_tables) if rnd.random() > 0.03 else None, status))
        if rnd.random() < 0.08:
            rows.append((i, f"p{i}", rnd.randrange(n_tables), "not-sick"))
    rows.append((7, "p7", 0, "not-sick"))
    return rows


def _search(rows):
    by_id, by_table, sick = {}, {}, set()
    for i, _, t, s in rows:
        by_id.setdefault(i, set())
        if t is not None:
            by_id[i].add(t)
            by_table.setdefault(t, set()).add(i)
        if s is not None and s.strip().lower() == "sick":
            sick.add(i)
    def neighbours(i):
        return {j for t in by_id[i] for j in by_table[t]}
    comps = {}
    for i in by_id:
        if i in comps:
            continue
        seen, todo = {i}, [i]
        while todo:
            for j in neighbours(todo.pop()):
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        for j in seen:
            comps[j] = (min(seen), len(seen), bool(seen & sick))
    hops, frontier, h = {i: 0 for i in sick}, list(sick), 0
    while frontier:
        h += 1
        nxt = []
        for i in frontier:
            for j in neighbours(i):
                if j not in hops:
                    hops[j] = h
                    nxt.append(j)
        frontier = nxt
    return comps, hops


def test_components_and_hops(spark):
    data = _random_event()
    df = spark.createDataFrame(data, ATTENDEES)
    comps, hops = _search(data)
    got = {r.id: (r.component_id, r.people, r.infected) for r in exposure_components(df).collect()}
    assert got == comps
    assert {r.id: r.hops for r in exposure_hops(df).collect()} == hops


def test_long_chain(spark):
    data = [(i, "x", i // 2 if i % 2 == 0 else (i + 1) // 2, "sick" if i == 0 else "not-sick")
            for i in range(40)]
    df = spark.createDataFrame(data, ATTENDEES)
    comps, hops = _search(data)
    assert {r.id: r.hops for r in exposure_hops(df).collect()} == hops
    assert {r.id: r.component_id for r in exposure_components(df).collect()} == \
        {k: v[0] for k, v in comps.items()}


def test_component_summary(spark):
    data = _random_event(seed=5)
    df = spark.createDataFrame(data, ATTENDEES)
    comps, _ = _search(data)
    members = {}
    for i, (c, _, _) in comps.items():
        members.setdefault(c, set()).add(i)
    expected = {}
    for c, ids in members.items():
        tables = {t for i, _, t, _ in data if i in ids and t is not None}
        sick = sum(1 for i, _, _, s in data if i in ids and s is not None
                   and s.strip().lower() == "sick")
        expected[c] = (len(ids), len(tables), sick, sick > 0)
    got = {r.component_id: (r.people, r.tables, r.sick_rows, r.infected)
           for r in exposure_component_summary(df).collect()}
    assert got == expected


def test_long_chain_converges_in_few_rounds(spark, monkeypatch):
    from tablewise.operators import graph
    cuts, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: cuts.append(1) or cut(df))
    # A made-up chain: person i sits at tables i and i + 1, so the path is 300 steps long.
    data = [(i, "x", i + k, "not-sick") for i in range(300) for k in (0, 1)]
    labels = graph.connected_labels(spark.createDataFrame(data, ATTENDEES))
    assert len(cuts) <= 2 + 12  # two before the first round, one in each
    assert {r.label for r in labels.collect()} == {0}
