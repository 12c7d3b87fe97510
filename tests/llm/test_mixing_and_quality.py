"""Source mixing keeps to its targets; quality votes find invented junk."""

import random

import pytest
from pyspark.sql import functions as F

from revledger.llm.mixing import capped_targets, training_order, training_positions
from revledger.llm.quality import fit_quality, keep_good, quality_scores


def test_targets_reshare_what_exceeds_a_source():
    assert capped_targets([100, 100, 100], [1, 1, 1], 450, 2) == [150, 150, 150]
    assert capped_targets([10, 100, 100], [8, 1, 1], 300, 2) == [20, 140, 140]
    assert capped_targets([0, 50], [3, 1], 75, 2) == [0, 75]
    assert capped_targets([], [], 0, 2) == []


def test_mix_keeps_to_targets_and_order(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randrange(1, 60), draw.choice(["a", "b", "b", "b", None]), 1) for i in range(3000)]
    rows += [(3000, None, "a", 1), (3001, " \n", "c", 1), (5, rows[5][1], rows[5][2], 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, mix long").repartition(4)
    got = training_positions(documents).select("doc_id", "source", "mix.*").collect()
    assert len(got) == len(rows)
    total = 0
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        taken = sum(r.size * len(r.positions) for r in own)
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(taken - own[0].target) <= 30
        assert own[0].target <= 2 * own[0].source_size
        assert all(0 <= p <= 1 + 1e-9 for r in own for p in r.positions)
        total += own[0].target
    assert total == pytest.approx(1.5 * sum(r.size for r in got))
    again = training_positions(documents.repartition(7)).select("doc_id", "source", "mix.*").collect()
    assert sorted(got, key=repr) == sorted(again, key=repr)

    mix = training_order(documents)
    assert mix.columns == documents.columns
    in_order = [r.doc_id for r in mix.collect()]
    copies = [i for _, i in sorted((p, r.doc_id) for r in got for p in r.positions if r.size)]
    assert [i for i in in_order if i not in (3000, 3001)] == copies
    assert training_positions(documents.limit(0)).count() == 0


def invented(draw: random.Random, good: bool) -> str:
    words = ["".join(draw.choices("aeiourstln", k=draw.randrange(2, 9))) for _ in range(draw.randrange(20, 200))]
    if good:
        return " ".join(words).capitalize() + "."
    return draw.choice([" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 50)])


def test_quality_of_texts_not_learned_from(spark):
    draw = random.Random(2)
    rows = [(i, invented(draw, i % 5 > 0), int(i % 5 > 0)) for i in range(1500)]
    documents = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (9999, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (3, None), (4, 1)], "doc_id long, quality int")
    model = fit_quality(documents, labels.where("doc_id < 1000"))
    scores = {r.doc_id: r.score for r in quality_scores(documents, model).collect()}
    unseen = [(scores[i] >= 0.3) == bool(q) for i, _, q in rows if i >= 1000]
    assert sum(unseen) / len(unseen) > 0.98
    assert scores[9999] == scores[None] == pytest.approx(0.8, abs=0.01)
    kept = keep_good(documents, model)
    assert kept.columns == documents.columns
    assert kept.count() == sum(s >= 0.3 for s in scores.values())


@pytest.mark.parametrize("script", ["latin", "chinese", "cyrillic"])
def test_quality_by_vocabulary_alone(spark, script):
    """Good and bad texts, made up for the test, differ only in which words they use."""
    draw = random.Random(5)
    letters, joint = {"latin": ("aeiourstln", " "), "cyrillic": ("аеиорстлнк", " "), "chinese": ("".join(map(chr, range(0x4E00, 0x4F00))), "")}[script]
    words = ["".join(draw.choices(letters, k=2 if script == "chinese" else 6)) for _ in range(240)]
    rows = [(i, joint.join(draw.choices(words[:160] if i % 2 else words[80:], k=80)), i % 2) for i in range(900)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 600], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_scores(documents, fit_quality(documents, labels)).collect()}
    assert sum((scores[i] >= 0.5) == bool(q) for i, _, q in rows if i >= 600) > 0.95 * 300


def test_quality_without_labels_or_rows(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = fit_quality(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_scores(documents, model).select(F.first("score")).first()[0] == 0.5
    assert quality_scores(documents.limit(0), model).count() == 0
