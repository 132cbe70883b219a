"""Distributed connected components against a plain union-find."""

import random

import pytest

from voxelframe.functions.graph import component_roots


def union_find(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        lo, hi = sorted((find(a), find(b)))
        root[hi] = lo
    return {x: find(x) for x in list(root)}


def test_path_with_alternating_ids_has_one_root(spark):
    links = [(1, 7), (7, 5), (5, 8), (8, 2)]
    rows = component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r["id"], r["root"]) for r in rows} == {(i, 1) for i in (1, 2, 5, 7, 8)}
    assert len(rows) == 5


def test_random_graphs_match_union_find(spark):
    rng = random.Random(3)
    links, want = [], {}
    for g in range(400):
        n = rng.randint(2, 14)
        own = [(rng.randint(-n, n), rng.randint(-n, n)) for _ in range(rng.randint(1, n + 2))]
        links += [(g, a, b) for a, b in own]
        want |= {(g, i): r for i, r in union_find([(a, b) for a, b in own if a != b]).items()}
    rows = component_roots(spark.createDataFrame(links, "g long, a long, b long"), by=("g",)).collect()
    assert len(rows) == len(want)
    assert {(r["g"], r["id"]): r["root"] for r in rows} == want


@pytest.mark.parametrize("links", [[], [(None, 1), (2, None), (4, 4)]])
def test_no_links_give_no_rows(spark, links):
    assert component_roots(spark.createDataFrame(links, "a long, b long")).count() == 0
