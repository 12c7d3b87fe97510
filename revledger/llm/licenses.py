"""Licence wording in texts, by templates with optional and replaceable regions.

All templates together become one automaton over words. Its places are the
words and replaceable regions of the templates; each place knows which may come
next, so an optional region is a way past it and a replaceable one a loop. A text
is read once, word by word, while the places reached so far move on. A template is
found where its last place is reached: then all mandatory words stood there,
in order, with nothing between them but what the template lets in.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from revledger.llm.license_texts import PHRASES, TEMPLATES
from revledger.llm.tables import send_short_batches

WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
"""Letters in lower case, digits and non-ASCII bytes as they are, anything else a space."""
TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
SPANS = "array<struct<label:string,phrase:boolean,start:long,end:long>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@dataclass
class Region:
    """Words that may be replaced; ``pattern`` is what each of them must match."""

    pattern: re.Pattern[str]
    may_be_empty: bool


def _parsed(markup: str) -> list:
    """Words, regions, and lists for optional parts, in order."""
    stack: list[list] = [[]]
    for i, part in enumerate(TAG.split(markup)):
        if i % 2 == 0:
            stack[-1].extend(words_of(part.encode()))
        elif part == "beginOptional":
            stack.append([])
        elif part == "endOptional":
            if len(stack) < 2:
                raise ValueError("endOptional without beginOptional")
            optional = stack.pop()
            stack[-1].append(optional)
        elif part.startswith("var;"):
            match = re.search(r'match="(.*?)"(?:;|$)', part, re.DOTALL)
            pattern = match[1] if match else ".+"
            # Words are matched one by one, so a pattern of several words lets any pass.
            stack[-1].append(Region(re.compile(".+" if " " in pattern else pattern), bool(re.fullmatch(pattern, ""))))
        else:
            raise ValueError(f"unknown tag {part!r}")
    if len(stack) > 1:
        raise ValueError("beginOptional without endOptional")
    return stack[0]


def _holds_region(item: bytes | Region | list) -> bool:
    return isinstance(item, Region) or isinstance(item, list) and any(map(_holds_region, item))


def _trimmed(items: list) -> list:
    """The template without replaceable regions, and what lies beyond them, before its first and after its last fixed word."""
    fixed = [i for i, item in enumerate(items) if isinstance(item, bytes)]
    if not fixed:
        raise ValueError("a template needs a mandatory word")
    before = [i for i in range(fixed[0]) if _holds_region(items[i])]
    after = [i for i in range(fixed[-1], len(items)) if _holds_region(items[i])]
    return items[before[-1] + 1 if before else 0 : after[0] if after else len(items)]


class Automaton:
    """Finds templates, given as (label, markup), and plain phrases, given with their label."""

    def __init__(self, templates: Iterable[tuple[str, str]], phrases: Mapping[str, str]):
        self.names = [(label, False) for label, _ in templates] + [(label, True) for label in phrases.values()]
        self.words: list[dict[bytes, list[int]]] = [{}]
        """For each place, the next places by their word; place 0 is the beginning."""
        self.regions: list[list[tuple[re.Pattern[str], int]]] = [[]]
        """For each place, the next ones that are replaceable regions."""
        self.ends: dict[int, list[int]] = {}
        """Templates that may end at a place."""
        parsed = [_trimmed(_parsed(markup)) for _, markup in templates] + [words_of(p.encode()) for p in phrases]
        for number, items in enumerate(parsed):
            for place in self._added(items, {0}) - {0}:
                self.ends.setdefault(place, []).append(number)

    def _place(self, item: bytes | Region, before: Iterable[int]) -> int:
        place = len(self.words)
        self.words.append({})
        self.regions.append([])
        for b in before:
            if isinstance(item, bytes):
                self.words[b].setdefault(item, []).append(place)
            else:
                self.regions[b].append((item.pattern, place))
        if isinstance(item, Region):
            self.regions[place].append((item.pattern, place))
        return place

    def _added(self, items: list, before: set[int]) -> set[int]:
        """Places at which ``items`` may end when they follow ``before``."""
        for item in items:
            if isinstance(item, list):
                before = before | self._added(item, before)
            else:
                place = self._place(item, before)
                before = before | {place} if isinstance(item, Region) and item.may_be_empty else {place}
        return before

    def find(self, words: list[bytes]) -> list[tuple[str, bool, int, int]]:
        """``label, phrase, start, end`` of every find, in order; words count from 0 and ``end`` is excluded.

        Of finds of one template that begin at the same word, the longest counts.
        """
        first, found, reached = self.words[0], {}, {}
        for i, word in enumerate(words):
            begun = first.get(word)
            if begun is None and not reached:
                continue
            after: dict[int, int] = {}
            for place, start in reached.items():
                for following in self.words[place].get(word, ()):
                    after[following] = min(start, after.get(following, start))
                for pattern, following in self.regions[place]:
                    if pattern.fullmatch(word.decode()):
                        after[following] = min(start, after.get(following, start))
            for place in begun or ():
                after.setdefault(place, i)
            for place, start in after.items():
                for number in self.ends.get(place, ()):
                    found[number, start] = i + 1
            reached = after
        spans = [(*self.names[number], start, end) for (number, start), end in found.items()]
        return sorted(spans, key=lambda s: (s[2], s[3], s[0], s[1]))


def license_spans(
    documents: DataFrame, templates: Iterable[tuple[str, str]] = tuple(TEMPLATES), phrases: Mapping[str, str] = PHRASES
) -> DataFrame:
    """``doc_id, n_words, spans, score`` of every row.

    ``spans`` lists the finds as in :meth:`Automaton.find`. ``score`` is the
    share of the words that belong to any of them. Null and empty texts have no
    words and score 0.
    """
    send_short_batches(documents.sparkSession)
    automaton = Automaton(list(templates), phrases)

    def scanned(text: bytes | None) -> tuple[int, list[dict], float]:
        words = words_of(text or b"")
        spans = automaton.find(words)
        covered = reach = 0
        for _, _, start, end in spans:
            covered += max(0, end - max(start, reach))
            reach = max(reach, end)
        named = [dict(zip(("label", "phrase", "start", "end"), s, strict=True)) for s in spans]
        return len(words), named, covered / max(len(words), 1)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            counts, spans, scores = zip(*(scanned(t.as_py()) for t in batch.column("text")), strict=True) if batch.num_rows else ((), (), ())
            columns = [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "spans", "score"])

    schema = StructType([StructField("doc_id", documents.schema["doc_id"].dataType)])
    schema = schema.add("n_words", "long").add("spans", StructType.fromDDL(f"s {SPANS}")["s"].dataType).add("score", "double")
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(found, schema)
