"""The jobs over whole tables and the chained pipeline, on a small corpus invented here, against plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from revledger.llm import jobs
from revledger.llm.tables import in_written_order


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Prose and junk, with copies, a near copy, passwords made up for the test, and odd rows."""
    draw = random.Random(12)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(draw.choices(letters, k=draw.randrange(2, 9))) for _ in range(900)]
    texts, labels = {}, []
    for i in range(260):
        if i % 4 == 3:
            text = " ".join("".join(draw.choices("$#%&*|ABCXYZ019", k=draw.randrange(2, 12))) for _ in range(60))
        else:
            text = " ".join(draw.choices(words, k=draw.choice([30, 80, 900]))).capitalize() + "."
        if i % 10 == 0:
            text += f'\npassword = "{"".join(draw.choices("abcdef0123456789", k=24))}"'
        texts[i] = text
        labels.append((i, int(i % 4 != 3), 0))
    texts |= {300: texts[4] + " \n", 301: texts[4], 302: texts[8] + " extra", 303: None, 304: ""}
    rows = [(i, t, "en", f"s{i % 4}" if i % 5 else None, len(t or ""), "mine", 7) for i, t in texts.items()]
    root = str(tmp_path_factory.mktemp("corpus"))
    columns = "doc_id long, text string, lang string, source string, n_chars long, _file string, mix int"
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, texts, {i: q for i, q, _ in labels}, {r[0]: r[3] for r in rows}


def test_quality(spark, corpus):
    root, texts, labels, _ = corpus
    found = {r.doc_id: r for r in jobs.quality_votes(spark, root).collect()}
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    held_out = [i for i in labels if found[i].held_out]
    assert sum(found[i].predicted == labels[i] for i in held_out) >= 0.95 * len(held_out) > 30


def test_packing(spark, corpus):
    root, texts, _, _ = corpus
    library = tokenizer("word_bpe_49k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, root).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 2], 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 4096


def test_token_counts(spark, corpus):
    root, texts, _, _ = corpus
    library = tokenizer("byte_bpe_50k.json")
    for r in jobs.token_counts_of_documents(spark, root).collect():
        text = texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512)


def test_secrets(spark, corpus):
    root, texts, _, _ = corpus
    patterns = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    for r in jobs.secret_spans(spark, root).collect():
        spans = []
        for order, (kind, (pattern, group, least)) in enumerate(patterns.items()):
            hits = [m for m in re.finditer(pattern, texts[r.doc_id] or "") if len(m[group]) >= least]
            assert r[f"n_{kind}"] == len(hits)
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in hits]
        base = [s for *_, s in sorted(spans)]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r.spans.split(",")) | {""}


def test_source_mix(spark, corpus):
    root, texts, _, sources = corpus
    found = jobs.source_mix(spark, root).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    by_source = Counter()
    for i, n in sizes.items():
        by_source[sources[i]] += n
    # Shares of 150% of all words by weight; a source over twice its size gives the excess to the others.
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left = {}, 1.5 * sum(by_source.values())
    while True:
        part = {s: left * weight[s] / sum(weight[o] for o in order if o not in target) for s in order if s not in target}
        over = [s for s in part if part[s] > 2 * by_source[s]]
        if not over:
            break
        target |= {s: 2 * by_source[s] for s in over}
        left -= sum(2 * by_source[s] for s in over)
    target |= part
    taken = Counter()
    for r in found:
        assert (r.size, r.source_size) == (sizes[r.doc_id], by_source[sources[r.doc_id]])
        assert r.target == pytest.approx(target[sources[r.doc_id]]) and r.taken in (0, r.size, 2 * r.size)
        taken[sources[r.doc_id]] += r.taken
    assert len(found) == len(texts)
    assert all(abs(taken[s] - target[s]) <= max(sizes.values()) for s in order)


def test_pipeline(spark, corpus):
    root, texts, labels, _ = corpus
    docs, kept = corpus_pipeline.table(spark, root, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        before = docs.columns
        docs = corpus_pipeline.written(stage(spark, docs, root), "stage")
        assert docs.columns == before
        kept[name] = {r.doc_id for r in docs.select("doc_id", "_file", "mix").collect() if (r["_file"], r["mix"]) == ("mine", 7)}
    good = kept["quality classifier"]
    assert sum(labels[i] for i in good if i in labels) >= 0.97 * sum(labels.values())
    assert sum(1 - labels[i] for i in good if i in labels) <= 3
    assert len(kept["exact dedup"] & {4, 300, 301}) == 1
    assert len(kept["near-duplicate removal"] & {8, 302}) == 1
    assert len(kept["near-duplicate removal"]) >= len(good) - 5
    assert kept["source mixing"] <= kept["near-duplicate removal"]
    pieces = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == kept["source mixing"]


def test_written_order_keeps_all_columns(spark, tmp_path):
    rows = spark.range(5000).selectExpr("id", "id * 2 as _file", "'x' as _part").repartitionByRange(7, "id").sortWithinPartitions("id")
    rows.write.parquet(str(tmp_path / "rows"))
    back = in_written_order(spark.read.parquet(str(tmp_path / "rows")))
    assert back.columns == ["id", "_file", "_part"]
    assert [tuple(r) for r in back.collect()] == [(i, 2 * i, "x") for i in range(5000)]
