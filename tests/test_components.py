"""Connected components on small built graphs."""

from __future__ import annotations

import random

from wagerlens.operators.components import connected_components


def expected(pairs):
    label = {n: n for p in pairs for n in p}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_random_graphs_chains_and_stars(spark):
    rng = random.Random(5)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 560)]
    pairs += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    pairs = [p for p in pairs if p[0] != p[1]]
    df = spark.createDataFrame(pairs + pairs[:5] + [(7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expected(pairs)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
