"""The filter audit against running every order of the filters row by row."""

import random
import re
from itertools import permutations

import pytest

from revledger.llm.filter_audit import interactions
from revledger.llm.jobs import audited_filters


def corpus():
    draw = random.Random(5)
    texts = []
    for _ in range(60):
        words = draw.choices([f"w{i}" for i in range(draw.choice([40, 3000]))], k=draw.choice([0, 5, 99, 100, 130]))
        if draw.random() < 0.3:
            words = [w.upper() * 2 for w in words]
        if draw.random() < 0.3:
            words.append(draw.choice("#$%&*|"))
        texts.append(draw.choice([" ", "\n\t", "\r\n"]).join(words))
    texts += draw.choices(texts, k=40) + [None, "", " ", "É " * 120, " ".join("ab" * 200)]
    rows = [(i, t, draw.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 110, 2)] + [(None, 1, 1)]
    return rows, labels


def fails(rows):
    """The filters that each row fails."""
    found = {}
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found[doc_id] = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any((t or "") == text and i < doc_id for i, t, _ in rows),
        }
    return found


def by_hand(rows, labels):
    failing, out = fails(rows), {}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    for part in {lang or "" for _, _, lang in rows}:
        ids = [i for i, _, lang in rows if (lang or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                hit = {i for i in ids if failing[i][name]}
                gone = hit & left
                redundant = len(hit - left)
                left -= gone
                shapley[name] += len(gone)
                alone = sum(failing[i][name] and sum(failing[i].values()) == 1 for i in ids)
                out[part, "".join(order), step] = [len(left), len(gone), redundant, alone, len(gone & good), len(gone & toxic)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {(*k, *v) for k, v in out.items()}


def test_job_matches_filtering_in_every_order(spark, tmp_path):
    rows, labels = corpus()
    documents = spark.createDataFrame([(*r, 1, "m") for r in rows], "doc_id long, text string, lang string, good int, mask string")
    documents.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = [tuple(r) for r in audited_filters(spark, str(tmp_path)).collect()]
    assert len(found) == 3 * 600
    assert set(found) == by_hand(rows, labels)


def test_empty_table_and_too_many_filters(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert audited_filters(spark, str(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="orders"):
        interactions(spark.range(1), "ABCDEFGH")


def test_repeated_rows_are_copies_and_null_ids_come_last(spark, tmp_path):
    rows = [(None, "same", "en"), (4, "same", "en"), (4, "same", "en"), (2, "other", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(4, 1, 0), (4, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    row = audited_filters(spark, str(tmp_path)).where("filter_order = 'EABCD' and step = 1").first()
    assert (row["kept"], row["removed"], row["good_lost"]) == (2, 2, 1)
