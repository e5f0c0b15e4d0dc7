"""Connected components against a plain search."""

from __future__ import annotations

import random

from nightowl.operators import graph


def _components(spark, edges):
    rows = graph.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    found = {r["node"]: r["component"] for r in rows}
    assert len(found) == len(rows)
    return found


def _expected(edges):
    label = {x: x for a, b in edges if None not in (a, b) and a != b for x in (a, b)}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a in label and b in label and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_components_of_chains_hubs_and_random_edges(spark, monkeypatch):
    monkeypatch.setattr(graph, "LEAST_HUB_ROWS", 5)
    rng = random.Random(3)
    edges = [(k + 1, k) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(k, 300) for k in range(200, 230)]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    edges += [(7, 7), (5000, 5000), (None, 3), (3, None), (1, 0), (0, 1)]
    assert _components(spark, edges) == _expected(edges)
    assert _components(spark, []) == {}


def test_edges_to_the_least_node_take_no_round(spark, monkeypatch):
    written = []
    stored = graph.stored
    monkeypatch.setattr(graph, "stored", lambda df: written.append(df) or stored(df))
    edges = [(k, k % 3) for k in range(3, 30)]
    assert _components(spark, edges) == _expected(edges)
    assert len(written) == 2
