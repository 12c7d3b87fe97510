"""Licence templates against regular expressions, and short statements against a plain search."""

import random
import re

import pytest

from revledger.llm.jobs import license_labels
from revledger.llm.license_texts import PHRASES, TEMPLATES
from revledger.llm.licenses import Automaton, license_spans, words_of

VAR = re.compile(r'<<var;.*?original="(.*?)".*?>>', re.DOTALL)


def as_written(markup, keep_optional=True):
    """A licence's text: the original words of its regions, with or without the optional parts."""
    text = VAR.sub(lambda m: m[1], markup)
    while not keep_optional and "<<beginOptional>>" in text:
        text = re.sub(r"<<beginOptional>>((?!<<beginOptional>>).)*?<<endOptional>>", " ", text, flags=re.DOTALL)
    return re.sub("<<.*?>>", " ", text)


@pytest.mark.parametrize("place", range(len(TEMPLATES)))
def test_every_template_accepts_its_text_and_no_other_wording(place):
    label, markup = TEMPLATES[place]
    automaton = Automaton(TEMPLATES, {})
    for optional in (True, False):
        text = as_written(markup, optional)
        assert {f[0] for f in automaton.find(words_of(f"Some words. {text.upper()} More.".encode()))} == {label}
    words = words_of(as_written(markup, False).encode())
    middle = len(words) // 2
    alone = Automaton([TEMPLATES[place]], {})
    if not VAR.search(markup):
        assert not alone.find(words[:middle] + [b"not"] + words[middle:])
    assert not alone.find(words[:-1])


def pattern(items):
    """The regular expression of nested items, over words that each end with a space."""
    out = ""
    for item in items:
        out += f"(?:{pattern(item)})?" if isinstance(item, list) else "(?:[a-z]+ )+" if item == "+" else "(?:[a-z]+ )*" if item == "*" else item + " "
    return out


def markup(items):
    tags = {"+": '<<var;name="x";original="y";match=".+">>', "*": '<<var;name="x";original="y";match=".*">>'}
    return " ".join(f"<<beginOptional>>{markup(i)}<<endOptional>>" if isinstance(i, list) else tags.get(i, i) for i in items)


def test_random_templates_match_regular_expressions():
    draw = random.Random(1)

    def items(depth):
        return [
            items(depth + 1) if depth < 2 and draw.random() < 0.25 else draw.choice("+*") if draw.random() < 0.15 else draw.choice("abc")
            for _ in range(draw.randrange(1, 5))
        ]

    matched = 0
    for _ in range(400):
        template = [draw.choice("abc"), *items(0), draw.choice("abc")]
        automaton, expression = Automaton([("x", markup(template))], {}), re.compile(pattern(template))
        for _ in range(10):
            words = draw.choices("abcd", k=draw.randrange(1, 9))
            ends = {e for s in range(len(words)) for e in range(s + 1, len(words) + 1) if expression.fullmatch(" ".join(words[s:e]) + " ")}
            found = automaton.find([w.encode() for w in words])
            assert bool(found) == bool(ends)
            if found:
                matched += 1
                assert max(f[3] for f in found) == max(ends)
                assert all(expression.fullmatch(" ".join(words[s:e]) + " ") for _, _, s, e in found)
    assert matched > 200


def test_patterns_of_regions_hold_for_each_word():
    find = Automaton([("x", 'attribution <<var;name="v";match="[0-9.]+">> licence')], {}).find
    assert find(words_of(b"Attribution 4.0 licence")) and not find(words_of(b"attribution sharealike 4.0 licence"))


@pytest.mark.parametrize("wrong", ["a <<beginOptional>> b", "a <<endOptional>>", "<<beginOptional>>a<<endOptional>>", "a <<other>>"])
def test_wrong_markup_is_an_error(wrong):
    with pytest.raises(ValueError, match="Optional|tag|mandatory"):
        Automaton([("x", wrong)], {})


def test_job_finds_all_short_statements(spark, tmp_path):
    draw = random.Random(2)
    pieces = ["under the MIT license", "UNDER THE\nMIT-License", "Apache License, Version 2.0", "apache license version", "CC BY-NC", "cc by nc", "cc", "été", "İK", "x9"]
    texts = [" ".join(draw.choices(pieces, k=draw.randrange(12))) for _ in range(80)]
    texts += [None, "", "--", as_written(TEMPLATES[0][1]), "cc by nc " * 30_000]
    rows = [(i, t, 1, "s") for i, t in enumerate(texts)] + [(None, "cc by nc", 1, "s"), (3, texts[3], 1, "s")]
    spark.createDataFrame(rows, "doc_id long, text string, n_words int, spans string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))

    def expected(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        phrases = [([*re.findall("[a-z0-9]+", p.lower())], label) for p, label in PHRASES.items()]
        hits = [(i, label) for p, label in phrases for i in range(len(words)) if words[i : i + len(p)] == p]
        starts = [i for i, _ in hits]
        return len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in hits}))

    found = license_labels(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = "cc by nc" if row["doc_id"] is None else texts[row["doc_id"]]
        assert tuple(row)[1:6] == expected(text)
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
    mit = next(r for r in found if r["doc_id"] == 83)
    assert (mit["base_labels"], mit["labels"]) == ("", "mit") and mit["score"] > 0.9


def test_empty_table(spark):
    assert license_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
