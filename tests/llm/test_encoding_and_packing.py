"""Token ids equal the tokenizer library's, and packed pieces rebuild every document."""

import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from revledger.llm.encoding import as_bytes, encoder
from revledger.llm.packing import pack, piece_lengths

# Invented texts with the cases that split tokenizers differently.
ODD_TEXTS = [
    "", " ", "\n", "a", "Hello, world.", "it's we'll DON'T", "a,b.c..d,,e , f .", "x  y   z \n\n w\t\tq\r\n", "12 345,6.7%",
    "naïve Straße ÉCOLE ñ", "日本語 text", "éte", "½ ² ª º µ", "<|endoftext|> a<|endoftext|>b", "emoji 😀!", "_a_b__", " lead and trail ",
    "a b", "x" * 3000, "\x1c\x85 odd", "tab\tsep, end.\nnext line, here", "$$$ ### !!", "'s 't 're", "A.B.C, d. E\n\n\nF ",
]


def random_texts(count: int) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choices("aAbeéßtThs'., \n-01_|é", k=draw.randrange(60))) for _ in range(count)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        fast = encoder(file.read())
    texts = ODD_TEXTS + random_texts(3000)
    for text, ids in zip(texts, fast.encode(texts), strict=True):
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_piece_lengths_are_whole_fractions():
    for tokens in [*range(0, 5000), 10**6]:
        lengths = piece_lengths(tokens, 4096)
        assert sum(lengths) == tokens
        assert all(4096 // (4096 // n) == n for n in lengths)
        assert len(lengths) <= tokens // 4096 + 6


def test_packed_pieces_rebuild_the_documents(spark):
    texts = [*ODD_TEXTS, None, "word and, another. " * 2000] + [t * 40 for t in random_texts(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "y"), (None, "no id", "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(documents, path, end_id=2).collect()
    library = Tokenizer.from_file(path)

    sequences, found = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        found[p.doc_id].append(p)
        assert len(p.ids) == 4 * p.length > 0
    for held in sequences.values():
        end = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 4096
    total = sum(p.length for p in pieces)
    assert len(sequences) <= total / 4096 * 1.02 + 2 * 3
    for doc_id, text in [(i, t) for i, t in enumerate(texts) if i != 3] + [(None, "no id")]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        held = sorted(found[doc_id], key=lambda p: p.start)
        assert [p.start for p in held] == [sum(q.length for q in held[:i]) for i in range(len(held))]
        assert b"".join(bytes(p.ids) for p in held) == as_bytes(ids)
        assert {p.doc_tokens for p in held} == {len(ids)}
    assert len(found[3]) == 2


def test_packing_an_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack(spark.createDataFrame([], "doc_id long, text string"), path, end_id=2).count() == 0


def test_sequences_follow_a_mix_of_unequal_files(spark, tmp_path):
    path = str(tmp_path / "mix")
    rows = [(i, "word " * (5000 if i < 40 else 20000)) for i in range(80)]
    slices = spark.sparkContext.parallelize([rows[:5], rows[5:40], rows[40:]], 3).flatMap(lambda part: part)
    spark.createDataFrame(slices, "doc_id long, text string").write.parquet(path)
    pieces = corpus_pipeline.packed(spark, spark.read.parquet(path), "").where("length = 4096").collect()
    in_order = [r.doc_id for r in sorted(pieces, key=lambda r: r.sequence_id)]
    assert len(set(in_order)) == 80
    assert in_order == sorted(in_order)
