"""Exact and near copies against brute force over invented texts."""

import hashlib
import random
import re
from itertools import combinations

import pytest

from revledger.llm.exact_copies import copy_groups, drop_copies
from revledger.llm.near_copies import _components, drop_near_copies, near_copy_groups

SCHEMA = "doc_id long, text string, hash string, n long, row string"


def frame(spark, rows):
    """Documents with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "h", 7, "r") for i, t in rows], SCHEMA).repartition(3)


def corpus(seed: int) -> list[tuple[int, str | None]]:
    """Texts with copies, edited copies, a shared passage, and odd rows."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = draw.choices(words, k=40)
    texts: list[list[str]] = []
    for _ in range(60):
        texts.append(draw.choices(words, k=draw.choice([1, 2, 3, 8, 30, 60])))
    for _ in range(90):
        copy = list(draw.choice(texts))
        for _ in range(draw.randrange(5)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        texts.append(copy)
    for _ in range(40):
        texts.append(passage + draw.choices(words, k=draw.choice([3, 5, 8, 12])))
    rows = [(i, draw.choice([" ", "\n", "  "]).join(t)) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    return [*rows, (900, None), (901, ""), (902, " \n"), (903, "É É é"), (904, "é é É")]


def shingle_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return set()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))}


def brute_components(rows, words, percent):
    sets = {i: shingle_set(t, words) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {(i, len(sets[i]), find(i), find(i) == i) for i in sets}


@pytest.mark.parametrize(("seed", "words"), [(1, 2), (2, 2), (3, 5)])
def test_near_copies_equal_brute_force(spark, seed, words):
    rows = corpus(seed)
    got = near_copy_groups(frame(spark, rows), words, 80).drop("text_hash").collect()
    assert {tuple(r) for r in got} == brute_components(rows, words, 80)
    assert len(got) == len(rows)


def test_near_copies_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(5, text), (5, text), (None, text), (None, "alone here"), (7, "same id"), (7, "another text"), (None, None)]
    got = {(r.doc_id, r.component_id, r.kept) for r in near_copy_groups(frame(spark, rows)).collect()}
    assert got == {(5, 5, True), (None, 5, False), (None, None, True), (7, 7, True)}
    kept = drop_near_copies(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "hash", "n", "row"]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(5, text), (5, text), (0, "alone here"), (7, "same id"), (7, "another text"), (0, "")]
    )
    assert near_copy_groups(frame(spark, [])).count() == 0


def test_exact_copies_equal_brute_force(spark):
    rows = [*corpus(4), (1000, "a b"), (1001, "ab"), (1002, " a\x0b\x0cb\r"), (1003, "a b"), (1002, " a\x0b\x0cb\r"), (None, "ab  ")]
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    expected = []
    for i, t in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", t or "")
        keep = min(groups[bare], key=lambda g: (g[0], g[1], g[2] or 0))[2]
        expected.append((i, keep, len(groups[bare]), i == keep, hashlib.sha256(bare.encode()).hexdigest()))
    got = [tuple(r) for r in copy_groups(frame(spark, rows)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

    kept = drop_copies(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "hash", "n", "row"]
    assert sorted(re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in kept.collect()) == sorted(groups)
    assert copy_groups(frame(spark, [])).count() == drop_copies(frame(spark, [])).count() == 0


def test_links_lead_to_the_smallest_node(spark):
    """A shuffled chain, a loop, a star around its largest node, repeated links and a link to itself."""
    chain = list(range(100, 160))
    random.Random(4).shuffle(chain)
    links = [*zip(chain, chain[1:]), (1, 2), (2, 3), (3, 1), *((99, n) for n in range(60, 99)), (2, 1), (2, 1), (7, 7)]
    found = _components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    expected = {n: 100 for n in range(101, 160)} | {2: 1, 3: 1} | {n: 60 for n in range(61, 100)}
    assert sorted(map(tuple, found)) == sorted(expected.items())
    assert _components(spark.createDataFrame([], "a long, b long")).isEmpty()
