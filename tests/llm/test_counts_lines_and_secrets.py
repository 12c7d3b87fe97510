"""Token counts, repeated lines and secrets against brute force. All texts are invented for the tests."""

import os
import random
import re
import time

import pytest
from tokenizers import Tokenizer

from revledger.llm.repeated_lines import drop_repeated_lines, repeated_lines
from revledger.llm.secrets import find_secrets, fit_tagger, piece_features, suspects
from revledger.llm.token_counts import token_counts


def test_counts_come_from_the_cache_once_stored(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ["one two", "one two", None, "", "naïve 日本 <|endoftext|> x", "long " * 30000, " " * 300_000 + "x\n" * 9 + "\n \t" * 99_999 + "y"]
    documents = spark.createDataFrame(list(enumerate(texts)) + [(0, "one two"), (None, "no id")], "doc_id long, text string")
    cache = str(tmp_path / "cache")
    expected = sorted(
        (
            (i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
            for i, t in [*enumerate(texts), (0, "one two"), (None, "no id")]
        ),
        key=repr,
    )
    for _ in range(2):
        assert sorted(map(tuple, token_counts(documents, path, cache).collect()), key=repr) == expected
        assert spark.read.parquet(cache).count() == 6
    more = documents.unionByName(spark.createDataFrame([(9, "another")], "doc_id long, text string"))
    assert token_counts(more, path, cache).count() == 10
    assert spark.read.parquet(cache).count() == 7
    assert token_counts(documents.limit(0), path, cache).count() == 0


def within_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[start + (len(a) == len(b)) :] == b[start + 1 :] or a == b


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_lines_equal_brute_force(spark, seed):
    draw = random.Random(seed)
    pool = ["".join(draw.choices("abé ", k=draw.choice([1, 2, 3, 5, 9, 19, 20, 21, 30, 81]))) for _ in range(70)]

    def edited(line: str) -> str:
        i = draw.randrange(len(line) + 1)
        return draw.choice([line, line[:i] + "x" + line[i:], line[:i] + line[i + 1 :], line[:i] + "y" + line[i + 1 :]])

    rows = [(i, "\n".join(edited(draw.choice(pool)) for _ in range(draw.randrange(1, 6)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "\n \n"), (103, "z" * 3000), (104, "z" * 2999 + "q")]
    documents = spark.createDataFrame([(i, t, "h") for i, t in rows], "doc_id long, text string, h string").repartition(3)
    earlier, expected, texts = [], {}, {}
    for i, text in rows:
        lines, dropped = (text or "").split("\n"), []
        for at, line in enumerate(lines):
            if line.strip(" "):
                if any(line == e or (min(len(line), len(e)) >= 20 and within_one_edit(line, e)) for e in earlier):
                    dropped.append(at)
                earlier.append(line)
        if dropped:
            expected[i] = dropped
        texts[i] = "\n".join(x for at, x in enumerate(lines) if at not in dropped) if dropped else text
    assert {r.doc_id: r.dropped for r in repeated_lines(documents).collect()} == expected
    kept = drop_repeated_lines(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id: r.text for r in kept.collect()} == texts
    assert repeated_lines(documents.limit(0)).count() == 0


def test_short_lines_repeat_only_their_equals(spark):
    lines = ["1984", "1985", "a", "b", "是", "不", "$12.99", "$13.99", "1984", "The office is closed on day 1.", "The office is closed on day 2."]
    documents = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert repeated_lines(documents).first().dropped == [8, 10]


def test_blank_lines_with_windows_ends_stay(spark):
    text = "One line.\r\n\r\n\t\r\nAnother line.\r\n\r\nOne line.\r\n"
    documents = spark.createDataFrame([(1, text, "x", 5)], "doc_id long, text string, _id string, lost int")
    kept = drop_repeated_lines(documents)
    assert kept.columns == documents.columns
    assert tuple(kept.first()) == (1, text.replace("\nOne line.\r", ""), "x", 5)


def test_length_from_which_edits_count_is_an_argument(spark):
    documents = spark.createDataFrame([(1, "abcdefgh\nabcdefgx")], "doc_id long, text string")
    assert repeated_lines(documents).count() == 0
    assert repeated_lines(documents, edited_from=8).first().dropped == [1]


def test_secrets_by_pattern_and_by_tagger(spark):
    draw = random.Random(3)

    def key(n: int) -> str:
        return "".join(draw.choices("0123456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ", k=n))

    rows = []
    for i in range(400):
        words = [draw.choice(["the", "of", "call", "room", "a1", "+1-555-0100", "2024-05-06T10:00", "mail4you@example.com"]) for _ in range(20)]
        if i % 4 == 0:
            words.insert(7, f'{draw.choice(["password", "API_KEY", "Token"])} = "{key(32)}"')
        rows.append((i, " ".join(words)))
    bare = [(1000 + i, f"the room of {key(32)} call") for i in range(40)]
    odd = [(2000, None), (2001, ""), (2002, "pässword: é secret=short token:" + "x" * 20000), (2003, "AKIA" + "Q" * 12 + " " + "ab" * 16)]
    documents = spark.createDataFrame(rows + bare + odd, "doc_id long, text string").repartition(3)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(documents, fit_tagger(documents)).collect()}

    pattern = re.compile(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, text in rows:
        assert found[i] == [("assign", m.start(), m.end()) for m in pattern.finditer(text)]
    hits = [found[i] == [("tagged", 12, 44)] for i, _ in bare]
    assert sum(hits) >= 36
    assert found[2000] == found[2001] == []
    assert found[2002] == [("assign", 25, 31 + 20000)]
    assert found[2003] == [("access", 0, 16), ("hex", 17, 49)]
    plain = documents.where("doc_id = 2000")
    assert fit_tagger(plain) is None
    assert find_secrets(plain, None).first().spans == []


def test_words_of_any_length_take_linear_time_and_count_whole():
    text = "key" * 100_000 + " " + "pwd" * 50_000 + "= " + "x" * 100 + " abcdefgh"
    started = time.monotonic()
    found = list(suspects(text))
    assert time.monotonic() - started < 5
    assert [(before.split()[-1][-4:], len(word)) for _, before, word in found][-2:] == [("pwd=", 100), ("x" * 4, 8)]
    pieces = ["a" * 300 + "9", "b"]
    assert (piece_features("", pieces, "") != piece_features("", ["a" * 301, "b"], "")).any()
    assert (piece_features("pass" + "w" * 99 + " =", ["abc"], "") != piece_features("w" * 99 + " =", ["abc"], "")).any()


def test_secrets_of_any_characters_under_names_without_a_pattern(spark):
    """All passwords and keys here are made up for the test."""
    draw = random.Random(4)
    prose = ["the", "of", "call", "international", "note:", "understanding", "20240506", "+1-555-0100", "iPhone15Pro", "remember", "time=12:30:45"]

    def text(i: int) -> str:
        words = draw.choices(prose, k=20)
        if i % 4 == 0:
            words.insert(7, f'token = "{"".join(draw.choices("0123456789abcdef", k=40))}"')
        return " ".join(words)

    rows = [(i, text(i)) for i in range(400)]
    planted = [
        ("passphrase: ", "correcthorsebattery"),
        ("db_pwd: ", "QwErTyUiOpAs"),
        ("db_pwd=", "QwErTyUiOpAs"),
        ("user_pwd = ", "8302956417"),
        ("pwd: ", "xK9!vR2#mQ7$"),
        ("password: ", "xK9!vR2#mQ7$"),
    ]
    hidden = [(1000 + i, f"the call of {name}{value} remember the call") for i, (name, value) in enumerate(planted)]
    documents = spark.createDataFrame(rows + hidden, "doc_id long, text string").repartition(3)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(documents, fit_tagger(documents)).collect()}
    for (i, _), (name, value) in zip(hidden, planted, strict=True):
        start = len("the call of " + name)
        assert found[i] == [("tagged", start, start + len(value))], (name, value)
    assert not [i for i, _ in rows if any(kind == "tagged" for kind, *_ in found[i])]
