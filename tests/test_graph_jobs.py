"""Shop hierarchy and contract-group jobs against brute force on the test tables."""

from collections import defaultdict
from decimal import Decimal as D

from revledger.plans import graphs, sale
from revledger.sources.tables import Warehouse

from test_graph import ancestors, walk


def _parents(wh, load):
    return {r[0]: r[1] for r in wh.load("shop", load).select("shop_id", "parent_shop_id").collect()}


def test_shop_ancestry_matches_walk(spark, odd):
    wh = Warehouse(spark, odd)
    parents = _parents(wh, "20240314")
    got = {r[0]: (r[1], r[2], r[3]) for r in graphs.shop_ancestry(wh, "20240314").collect()}
    assert got.keys() == parents.keys()
    for shop, (root, depth, broken) in got.items():
        expected = walk(parents, shop)
        assert (root, depth, broken) == ((None, None, True) if expected is None else (*expected, False))


def test_shop_tree_revenue_matches_closure(spark, odd):
    wh = Warehouse(spark, odd)
    parents = _parents(wh, "20240314")
    own = defaultdict(D)
    lines = sale.with_net_amount(wh.load("rp_daily_revenue", "20240314").where("sale_trans_status = '3'"))
    for r in lines.select("shop_id", "net_amount").collect():
        own[r[0]] += r[1]
    subtree = {s: own[s] for s in parents}
    for s in parents:
        for a in ancestors(parents, s):
            subtree[a] += own[s]
    got = {r[0]: (r[1], r[2]) for r in graphs.shop_tree_sale_revenue(wh, "20240314").collect()}
    assert got == {s: (own[s], subtree[s]) for s in parents}


def test_contract_groups_match_union_find(spark, sf001):
    wh = Warehouse(spark, sf001)
    links = set()
    for t in graphs.LINK_TABLES:
        for r in wh.table(t).select("contract_id", "sub_id").dropna().distinct().collect():
            links.add((r[0], r[1]))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, s in links:
        parent[find(("c", c))] = find(("s", s))
    members = defaultdict(lambda: (set(), set()))
    for c, s in links:
        members[find(("c", c))][0].add(c)
        members[find(("c", c))][1].add(s)
    expected = {}
    for contracts, subs in members.values():
        for c in contracts:
            expected[c] = (min(contracts), len(contracts), len(subs))
    got = {r[0]: (r[1], r[2], r[3]) for r in graphs.contract_subscriber_groups(wh).collect()}
    assert got == expected
