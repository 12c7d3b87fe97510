"""Token ids of texts, as the ``tokenizers`` library gives them, at several times its speed.

Two common layouts of byte-pair tokenizers can be stated as byte ranks, which
``tiktoken`` encodes much faster: byte-level pairs split by the usual pattern,
and lower-cased words with an end-of-word suffix. Texts of plain Latin
characters take that way; a text with any other character, with a special
token's string or with very much white space in one piece, and every text of
another layout, goes to the library itself.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

UNUSUAL = re.compile("[^\t\n\r -~¡-©«-±´¶-¸»¿-ÿ]")
"""Characters whose class or normal form the two libraries might see differently."""
LONG_SPACE = 10_000
"""White space in one piece that the faster library's pattern, which is recursive, is spared."""
BYTE_LEVEL_PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
WORD_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN_WORDS = re.compile(r"[^a-zß-öø-ÿ ,.\n]|[.,][.,]")
"""Finds what keeps a lower-cased text from being letters with single commas and full stops."""


def _byte_of_symbol() -> dict[str, int]:
    """The printable symbol that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _has_long_space(text: str) -> bool:
    return len(text) >= LONG_SPACE and any(len(run) >= LONG_SPACE for run in re.findall(r"\s+", text))


def _spaced_words(text: str) -> str:
    """A lower-cased text's words and marks, each followed by a space."""
    if PLAIN_WORDS.search(text) and "\n" in text:
        return "".join(_spaced_words(line) for line in text.split("\n"))
    if PLAIN_WORDS.search(text):
        return " ".join([*WORD_PIECES.findall(text), ""])
    return text.replace("\n", " ").replace(",", " , ").replace(".", " . ") + " "


class Encoder:
    """Encodes texts with the tokenizer whose JSON description is given."""

    def __init__(self, description: str):
        self.library = Tokenizer.from_str(description)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(description)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.words = False
        self.ranks = None
        model, split, normal = spec["model"], spec["pre_tokenizer"] or {}, spec["normalizer"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
            return
        suffix = model.get("end_of_word_suffix") or ""
        if normal is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not suffix:
            pieces = BYTE_LEVEL_PIECES
        elif (
            suffix
            and [n["type"] for n in (normal or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
            and split.get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex") == WORD_SPLIT
        ):
            # A space after each word stands for the suffix.
            pieces, self.words = "[^ ]+ ", True
        else:
            return
        byte_of = _byte_of_symbol()
        ranks = {}
        for token, rank in model["vocab"].items():
            if token not in self.special:
                ended = bool(suffix) and token.endswith(suffix)
                symbols = token[: -len(suffix)] if ended else token
                ranks[bytes(byte_of[s] for s in symbols) + b" " * ended] = rank
        self.ranks = tiktoken.Encoding("ranks", pat_str=pieces, mergeable_ranks=ranks, special_tokens={})

    def _ranked(self, text: str) -> list[int]:
        return self.ranks.encode_ordinary(_spaced_words(text.lower()) if self.words else text)

    def _is_plain(self, text: str) -> bool:
        unusual = UNUSUAL.search(text) or any(s in text for s in self.special)
        return self.ranks is not None and not unusual and (self.words or not _has_long_space(text))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, without any that the tokenizer would add around it."""
        out: list[list[int] | None] = [self._ranked(t) if self._is_plain(t) else None for t in texts]
        rest = [i for i, ids in enumerate(out) if ids is None]
        # One text at a time: the library's own threads would take other tasks' cores.
        for i in rest:
            out[i] = self.library.encode(texts[i], add_special_tokens=False).ids
        return out


@lru_cache(maxsize=2)
def encoder(description: str) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(description)


def as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()
