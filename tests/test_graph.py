"""Graph operators against brute-force walks over small hand-made graphs."""

import random

from revledger.operators.graph import ancestor_pairs, connected_components, resolve_chains


def walk(parents: dict, start):
    """Brute force: follow parents from ``start``; (root, depth) or None if broken."""
    seen, node, depth = {start}, start, 0
    while True:
        p = parents[node]
        if p is None:
            return node, depth
        if p not in parents or p in seen:
            return None
        seen.add(p)
        node, depth = p, depth + 1


def ancestors(parents: dict, start) -> set:
    out, node = set(), start
    while True:
        p = parents.get(node)
        if p is None or p not in parents or p in out or p == start:
            return out
        out.add(p)
        node = p


# Odd shapes: a chain, a root with many children, a two-shop loop, a self
# loop, a dangling parent, a chain leading into a loop.
PARENTS = {
    1: None, 2: 1, 3: 2, 4: 3, 5: 4,
    6: 1, 7: 1, 8: 1,
    10: 11, 11: 10,
    12: 12,
    13: 99,
    14: 15, 15: 16, 16: 17, 17: 16,
    18: 14,
}


def _nodes(spark, parents):
    return spark.createDataFrame(list(parents.items()), "id long, parent long")


def test_resolve_chains_matches_walk(spark):
    got = {r["id"]: r for r in resolve_chains(_nodes(spark, PARENTS)).collect()}
    for node in PARENTS:
        expected = walk(PARENTS, node)
        r = got[node]
        if expected is None:
            assert r["broken"] and r["root"] is None and r["depth"] is None, node
        else:
            assert (r["root"], r["depth"], r["broken"]) == (expected[0], expected[1], False), node


def test_resolve_chains_random_forest(spark):
    rng = random.Random(7)
    parents = {0: None}
    for i in range(1, 300):
        parents[i] = rng.choice([None, rng.randrange(i), rng.randrange(i), 10_000 + i])
    got = {r["id"]: r for r in resolve_chains(_nodes(spark, parents)).collect()}
    for node in parents:
        expected = walk(parents, node)
        r = got[node]
        assert (r["root"], r["depth"]) == ((None, None) if expected is None else expected)


def test_ancestor_pairs_match_walk(spark):
    got = {}
    for r in ancestor_pairs(_nodes(spark, PARENTS)).collect():
        got.setdefault(r["id"], set()).add(r["ancestor"])
    for node in PARENTS:
        assert got.get(node, set()) == ancestors(PARENTS, node), node


def test_connected_components(spark):
    edges = [(1, 100), (2, 100), (2, 101), (3, 101), (4, 102), (5, 103), (5, 104), (6, 104), (7, 105)]
    df = spark.createDataFrame(edges, "left long, right long")
    got = {r["left"]: r["component"] for r in connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7}


def test_connected_components_random_graphs(spark):
    rng = random.Random(13)
    edges = set()
    # A long chain of contracts linked through subscribers, plus random links.
    for i in range(60):
        edges.add((i, 1000 + i))
        edges.add((i + 1, 1000 + i))
    for _ in range(150):
        edges.add((rng.randrange(100, 400), 2000 + rng.randrange(120)))
    df = spark.createDataFrame(sorted(edges), "left long, right long")
    got = {r["left"]: r["component"] for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for left, right in edges:
        parent[find(("l", left))] = find(("r", right))
    groups = {}
    for left, _ in edges:
        groups.setdefault(find(("l", left)), set()).add(left)
    expected = {c: min(g) for g in groups.values() for c in g}
    assert got == expected


def test_round_bounds_raise_instead_of_truncating(spark):
    import pytest

    chain = {i: i - 1 for i in range(1, 9)}
    chain[0] = None
    nodes = _nodes(spark, chain)
    assert ancestor_pairs(nodes).count() == 8 * 9 // 2
    with pytest.raises(RuntimeError):
        ancestor_pairs(nodes, max_rounds=3).count()
    with pytest.raises(RuntimeError):
        resolve_chains(nodes, max_rounds=1).collect()
    got = {r["id"]: (r["root"], r["depth"]) for r in resolve_chains(nodes).collect()}
    assert got == {i: (0, i) for i in range(9)}
