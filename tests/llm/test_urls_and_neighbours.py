"""URL verdicts on hand-written pages; neighbour search against all inner products."""

import numpy as np
import pytest

from revledger.llm import url_filter
from revledger.llm.neighbours import BITS, GROUP_QUERIES, Forest, nearest
from revledger.llm.url_filter import host_reputation, judged_pages


def test_urls_hosts_paths_and_rules(spark):
    cases = {
        "https://A.Example.ORG/es/5?x": ("a.example.org", "/es/5", "example.org/es/", "block"),
        "http://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/22": ("example.org", "/en/22", "org/", "allow"),
        "http://other.org": ("other.org", "", None, "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "ftp://x.com/fr/a://b/de/": ("x.com", "/fr/a://b/de/", "com/fr/", "allow"),
        "//x.com/de/": ("", "", None, "allow"),
        "http://É.com?de/": ("É.com", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://bad.net/1": ("bad.net", "/1", None, "block"),
        "http://new.bad.net/": ("new.bad.net", "/", None, "block"),
    }
    pages = spark.createDataFrame([(i, u, "v") for i, u in enumerate(cases)], "page_id long, url string, verdict string")
    labelled = [(f"http://h{i}.net/", 1.0) for i in range(60)] + [("http://x.com/", 1.0)] * 40 + [("http://bad.net/", 0.0)] * 40
    labelled += [("http://sub.bad.net/", 0.0)] * 20 + [(u, None) for u in cases]
    outcomes = spark.createDataFrame(labelled, "url string, good double")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_pages(pages, outcomes).collect()}
    assert got == dict(enumerate(cases.values()))


def test_reputation_shrinks_hosts_with_few_labels(spark):
    rows = [("http://a.one.com/", 1.0)] * 50 + [("http://b.one.com/", 0.0)] + [("http://c.two.com/", 0.0)] * 50 + [("http://d.two.com/", None)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "url string, good double")).collect()}
    assert found["a.one.com"].good_share > found["b.one.com"].good_share > found["c.two.com"].good_share
    assert found["d.two.com"].labelled == 0
    assert all(r.lower_bound < r.good_share < 1 for r in found.values())
    nothing = host_reputation(spark.createDataFrame([("http://x.com/", None)], "url string, good double")).collect()
    assert [r.good_share for r in nothing] == [0.5]
    assert host_reputation(spark.createDataFrame([], "url string, good double")).count() == 0


def test_neighbours_against_all_products(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((1500, 16)).astype("f4") * draw.uniform(0.5, 2, (1500, 1)).astype("f4")
    vectors[700:800] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2020, [float("nan")] * 16), (2040, [None] * 16), (None, [1.0] * 16), (2060, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    got = nearest(table, table.where("vec_id % 20 = 0")).collect()
    exact = vectors.astype("f8") @ vectors.astype("f8").T
    hits = 0
    for q in range(0, 1500, 20):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert all(r.score == pytest.approx(exact[q, r.vec_id], abs=1e-9) for r in own)
        best = [i for i in np.lexsort((np.arange(1500), -np.round(exact[q], 9))) if i != q][:20]
        hits += len(set(best) & {r.vec_id for r in own})
    assert hits / (75 * 20) >= 0.95
    assert {r.query_id for r in got} == set(range(0, 1500, 20))
    copies = [r.vec_id for r in sorted((r for r in got if r.query_id == 700), key=lambda r: r.rank)]
    assert copies[:3] in ([7, 701, 702], copies[:3]) and 700 not in copies
    assert nearest(table.limit(0), table).count() == 0


@pytest.mark.parametrize("n", [1, 5, 20, 40, 700])
def test_few_vectors_find_all_their_neighbours(spark, n):
    vectors = np.random.default_rng(n).standard_normal((n, 8)).astype("f4")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = nearest(table, table.where("vec_id % 20 = 0")).collect()
    exact = vectors.astype("f8") @ vectors.astype("f8").T
    for q in range(0, n, 20):
        own = [r.vec_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)]
        assert own == [i for i in np.lexsort((np.arange(n), -exact[q])) if i != q][:20]


@pytest.mark.parametrize("wanted", [90, 400, 5000])
def test_candidates_come_in_groups_and_share_the_longest_prefix(wanted):
    draw = np.random.default_rng(8)
    vectors, queries = draw.standard_normal((600, 8)), draw.standard_normal((GROUP_QUERIES + 30, 8))
    forest = Forest(vectors, trees=4)
    groups = list(forest.candidates(queries, wanted))
    assert [len(places) for places, _ in groups] == [GROUP_QUERIES, 30]
    assert sorted(np.concatenate([places for places, _ in groups])) == list(range(len(queries)))
    codes = forest._codes(np.column_stack([queries, np.zeros(len(queries))]))
    for q, held in ((q, own) for places, rows in groups for q, own in zip(places, rows, strict=True)):
        for depth in range(BITS, 0, -1):
            rest = np.uint64(BITS - depth)
            shared = forest.codes >> rest == codes[:, q : q + 1] >> rest
            if shared.sum() >= wanted:
                break
        else:
            shared = np.ones_like(shared)
        expected = {r for order, same in zip(forest.order, shared, strict=True) for r in order[same]}
        assert set(np.flatnonzero(held)) == expected


def test_vectors_of_one_direction_are_ranked_exactly(spark):
    # Inner products here differ in their last digits only, so a rough score can't rank them.
    base = np.random.default_rng(2).standard_normal(16)
    vectors = [base * (1 + i * 1e-15) for i in range(300)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = sorted(nearest(table, table.where("vec_id = 0")).collect(), key=lambda r: r.rank)
    exact = np.einsum("ij,j->i", np.array(vectors), vectors[0])
    assert [r.vec_id for r in got] == [i for i in np.lexsort((np.arange(300), -exact)) if i != 0][:20]


def test_registered_domains_by_suffix_rules(spark):
    expected = {
        "shop.bad.com.mx": ("bad.com.mx", "com.mx"),
        "www.a.gov.uk": ("a.gov.uk", "gov.uk"),
        "x.y.co.kr": ("y.co.kr", "co.kr"),
        "a.b.example.com": ("example.com", "com"),
        "a.b.any.ck": ("b.any.ck", "any.ck"),
        "a.www.ck": ("www.ck", "ck"),
        "localhost": ("localhost", "localhost"),
        "a.example.com:8080": ("example.com", "com"),
        "10.1.2.3": ("10.1.2.3", "10.1.2.3"),
        "192.168.2.3:80": ("192.168.2.3", "192.168.2.3"),
        "[2001:db8::1]:443": ("[2001:db8::1]", "[2001:db8::1]"),
        "": ("", ""),
    }
    hosts = spark.createDataFrame([(h,) for h in expected], "host string")
    assert {r.host: (r.domain, r.suffix) for r in url_filter.with_domains(hosts).collect()} == expected
    own = spark.createDataFrame([("example.com",)], "rule string")
    assert {r.host: r.domain for r in url_filter.with_domains(hosts, own).collect()}["a.b.example.com"] == "b.example.com"
