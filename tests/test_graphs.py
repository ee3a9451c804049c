"""Connected components, PageRank and near-duplicate pairs against direct
computations on small inputs built here (texts are made up)."""

from itertools import combinations

import numpy as np

from advertlake.plans.graphs import connected_components, weighted_pagerank
from advertlake.plans import similarity
from advertlake.plans.similarity import near_duplicates


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    star = [("s0", f"s{i}") for i in range(1, 6)]
    edges = spark.createDataFrame(chain + star + [("x", "x")], "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert {got[f"c{i:03d}"] for i in range(41)} == {"c000"}
    assert {got[f"s{i}"] for i in range(6)} == {"s0"}
    assert "x" not in got


def component_sizes(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return sorted((r["component"], r["count"]) for r in connected_components(df).groupBy("component").count().collect())


def test_long_paths_are_one_component(spark):
    ends_first = [0, *range(2, 240), 1]
    assert component_sizes(spark, list(zip(ends_first, ends_first[1:]))) == [(0, 240)]
    shuffled = [int(i) for i in np.random.default_rng(5).permutation(1000)]
    assert component_sizes(spark, list(zip(shuffled, shuffled[1:]))) == [(0, 1000)]


def test_random_graph_against_union_find(spark):
    rng = np.random.default_rng(11)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 400, (260, 2))] + [(3, None), (7, 7)]
    parent = list(range(400))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        if b is not None:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    linked = {x for a, b in edges if b is not None and a != b for x in (a, b)}
    df = spark.createDataFrame(edges, "src long, dst long")
    assert {r["node"]: r["component"] for r in connected_components(df).collect()} == {x: find(x) for x in linked}


def test_no_edges_no_components(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_weighted_pagerank_fixed_point(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("a", "c", 2), ("c", "d", 5)]
    df = spark.createDataFrame(edges, "u string, v string, w long")
    got = {r["node"]: r["score"] for r in weighted_pagerank(df, "u", "v", "w").collect()}
    nodes = sorted(got)
    ix = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((4, 4))
    for u, v, x in edges:
        w[ix[u], ix[v]] += x
        w[ix[v], ix[u]] += x
    p = np.full(4, 0.25)
    for _ in range(1000):
        p = 0.15 / 4 + 0.85 * (w / w.sum(axis=1, keepdims=True)).T @ p
    assert max(abs(got[n] - p[ix[n]]) for n in nodes) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_near_duplicates(spark):
    base = " ".join(f"word{i}" for i in range(60))
    texts = [("a", base), ("b", base + " extra"), ("c", base.upper()), ("d", "short text"), ("e", "short text"),
             ("f", " ".join(f"other{i}" for i in range(60))), ("g", "")]
    df = spark.createDataFrame(texts, "id string, text string")
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in near_duplicates(df).collect()}

    def shingles(t):
        w = t.lower().split()
        return {" ".join(w)} if len(w) < 5 else {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}
    want = {}
    for i, (x, tx) in enumerate(texts):
        for y, ty in texts[i + 1:]:
            if tx and ty:
                a, b = shingles(tx), shingles(ty)
                j = len(a & b) / len(a | b)
                if j >= 0.7:
                    want[(min(x, y), max(x, y))] = j
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_pairs_of_many_copies_come_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 3)
    base = " ".join(f"word{i}" for i in range(60))
    texts = [(f"a{i:02}", base) for i in range(11)] + [(f"b{i:02}", base + " extra") for i in range(7)] + [("c", "alone")]
    got = [(r["id_a"], r["id_b"]) for r in near_duplicates(spark.createDataFrame(texts, "id string, text string")).collect()]
    assert sorted(got) == list(combinations([i for i, _ in texts if i != "c"], 2))
