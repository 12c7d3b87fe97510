"""Secret scanning: fixed patterns, extended by a linear-chain conditional random field.

Three patterns find assigned passwords and keys, access key ids and long
hexadecimal strings. The tagger then looks for secrets that no pattern names.
It labels the pieces of a word as outside, begin or inside of a secret, from
their shape, their neighbours and a few features of the whole text, and takes
the best labelling as a whole (Viterbi).

White space is always outside and a secret has eight or more characters without
a gap, so words can be decoded one by one with the same result as the whole text
at once. Any piece may begin a secret. Decoded are the words that hold a digit,
an assignment or a capital after a small letter, and whatever follows an
assignment or a name such as ``pwd`` or ``passphrase``. Other words look like
prose and nothing near them says otherwise.

The tagger learns from the patterns' own finds in the corpus. Words that look
just like these but that no pattern names may be secrets too, so a first tagger,
which sees shapes alone, tags the words without a find. The final one learns from
both, seeing half of its examples without their context, so that shape can tell
a secret where the context says nothing. Drawn values of letters, digits or marks
are added, as secrets after an assigned name and as none elsewhere, so that the
context can tell a secret where the shape says nothing.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from revledger.llm.tables import send_short_batches

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

ASSIGNED_VALUE = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([^\s"'<>,;]{8,})""", re.IGNORECASE | re.ASCII
)
"""Whole values, marks included, behind the names of ``ASSIGN``; the tagger learns from them."""

NAMES = ("pass", "pwd", "secret", "token", "key", "cred", "auth")
NAME = re.compile("|".join(NAMES), re.IGNORECASE)
NAMED_RUN = re.compile(r"[^\s:=]++(\s*+[:=])?")
ASSIGNMENT = re.compile(r"""[:=]["'(\[{]*\s++(?=\S{8})""")
ODD_WORD = re.compile(r"(?<!\S)(?=\S{8})(?:[^\s0-9:=a-z]++|[a-z]++(?![A-Z]))*+\S+")
WORD = re.compile(r"\S+")
NEXT_WORD = re.compile(r"\S*+\s++(?=\S)")
PIECE = re.compile(r"[A-Za-z_][A-Za-z0-9_.-]*+=(?=[^=\s])|[A-Za-z0-9+/_.=-]+|[^\x00-\x7F]+|[!#$%&*@^~?|]+|[^A-Za-z0-9+/_.=-]")
BEGINS = re.compile(r"(?=[^A-Za-z]*[A-Za-z])(?=[^0-9]*[0-9]).{8}", re.DOTALL)
OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES = 4096
PER_PIECE = 13
NEVER = -1e9

SPANS = "array<struct<kind:string,start:int,end:int>>"
EXAMPLE = "before string, word string, around string, tags string, secret boolean"


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """``start, kind, end, value start`` of the patterns' finds, in order."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(spans)


def _after_assigned_name(text: str) -> int | None:
    """Where the first assignment to a secret's name ends."""
    return next((m.end() for m in NAMED_RUN.finditer(text) if m[1] and NAME.search(m[0])), None)


def suspects(text: str) -> Iterator[tuple[int, str, str]]:
    """``start, words before, word`` of every word to decode."""
    starts = {m.start() for m in ODD_WORD.finditer(text)}
    starts.update(m.end() for m in ASSIGNMENT.finditer(text))
    lower = text.lower()
    if any(name in lower for name in NAMES):
        word_end = 0
        for name in NAME.finditer(text):
            # Names in one word lead to the same two words behind it.
            if name.end() <= word_end:
                continue
            word_end = WORD.match(text, name.end() - 1).end()
            at = word_end
            for _ in range(2):
                following = NEXT_WORD.match(text, at)
                if not following:
                    break
                at = following.end()
                starts.add(at)
    if not starts:
        return
    before = ("", "")
    for match in WORD.finditer(text):
        word = match[0]
        if match.start() in starts and len(word) >= 8:
            yield match.start(), " ".join(filter(None, before)).lower(), word
        before = (before[1], word)


def text_features(text: str) -> str:
    """What the tagger knows of the whole text: its length and number of lines, roughly."""
    return f"{len(text).bit_length()} {text.count(chr(10)).bit_length()}"


def _shape(piece: str) -> str:
    return re.sub(r"(.)\1+", r"\1", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", piece))))


@lru_cache(maxsize=100_000)
def _place(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % FEATURES


def _naming(before: str) -> str:
    """What the words before a word say of it: whether it is assigned, and to a secret's name."""
    open_ = before.rstrip("\"'([{")
    if not open_.endswith((":", "=")):
        return "named" if NAME.search(before) else ""
    return "assigned name" if _after_assigned_name(before) else "assigned"


def piece_features(before: str, pieces: list[str], around: str, hidden: bool = False) -> np.ndarray:
    """Hashed features of each piece: ``PER_PIECE`` places in the weight table."""
    words = before.split()
    naming = "" if hidden else _naming(before)
    own_name = None if hidden else _after_assigned_name("".join(pieces))
    at = 0
    rows = []
    for i, piece in enumerate(pieces):
        shape = _shape(piece)
        digits = sum(c.isdigit() for c in piece)
        near = ("", "", "", "", "") if hidden else (
            str(min(i, 3)),
            pieces[i - 1].lower() if i else "",
            pieces[i + 1].lower() if i + 1 < len(pieces) else "",
            words[-1] if words else "",
            words[-2] if len(words) > 1 else "",
        )
        at += len(piece)
        names = (
            f"length {len(piece).bit_length()}",
            f"kinds {''.join(sorted(set(shape)))[:6]}",
            f"turns {min(len(shape) // 4, 4)}",
            f"digits {4 * digits // len(piece)}",
            f"hex {not piece.strip('0123456789abcdef')} {len(piece) >= 8}",
            *(f"near {k} {n}" for k, n in enumerate(near)),
            f"around {'' if hidden else around}",
            f"naming {'assigned name' if own_name and at > own_name else naming}",
            "piece",
        )
        rows.append([_place(n) for n in names])
    return np.array(rows)


def allowed(pieces: list[str], hidden: bool = False) -> np.ndarray:
    """0 where a piece may carry a tag, else ``NEVER``; inside never comes first.

    Shape alone (``hidden``) can only tell a secret that begins with eight
    characters or more, letters and digits among them.
    """
    out = np.zeros((len(pieces), 3))
    if hidden:
        out[[not BEGINS.match(p) for p in pieces], BEGIN] = NEVER
    out[0, INSIDE] = NEVER
    return out


STEPS = np.zeros((3, 3))
STEPS[OUTSIDE, INSIDE] = NEVER


@dataclass
class Tagger:
    """Weights of the features for each tag, and of each step from tag to tag."""

    weights: np.ndarray
    steps: np.ndarray

    def tags(self, before: str, pieces: list[str], around: str, hidden: bool = False) -> list[int]:
        """The best sequence of tags; ``hidden`` leaves out all but the shapes."""
        score = self.weights[piece_features(before, pieces, around, hidden)].sum(1) + allowed(pieces, hidden)
        best, back = score[0] + self.steps[OUTSIDE], []
        for row in score[1:]:
            ways = best[:, None] + self.steps
            back.append(ways.argmax(0))
            best = ways.max(0) + row
        tags = [int(best.argmax())]
        for came in reversed(back):
            tags.append(int(came[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """``start, end`` of every secret in a text."""
        around = text_features(text)
        for at, before, word in suspects(text):
            pieces = PIECE.findall(word)
            begin = None
            for piece, tag in zip([*pieces, ""], [*self.tags(before, pieces, around), OUTSIDE], strict=True):
                if begin is not None and tag != INSIDE:
                    if at - begin >= 8:
                        yield begin, at
                    begin = None
                if tag == BEGIN:
                    begin = at
                at += len(piece)


def _train(x: np.ndarray, mask: np.ndarray, length: np.ndarray, y: np.ndarray, rounds: int = 80) -> Tagger:
    """Maximise the likelihood of the tags ``y`` by gradient steps over all examples at once."""
    n, width = y.shape
    theta = [np.zeros((FEATURES, 3)), np.zeros((3, 3))]
    moments = [[np.zeros_like(t), np.zeros_like(t)] for t in theta]
    inside = np.arange(width) < length[:, None]
    one_hot = np.eye(3)[y] * inside[..., None]
    before = np.eye(3)[np.column_stack([np.zeros(n, int), y[:, :-1]])]
    seen_steps = np.einsum("nti,ntj->ij", before, one_hot)

    def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
        top = values.max(axis, keepdims=True)
        return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis))

    for step in range(1, rounds + 1):
        steps = theta[1] + STEPS
        score = theta[0][x].sum(2) + mask
        forward = np.zeros((n, width, 3))
        forward[:, 0] = score[:, 0] + steps[OUTSIDE]
        for t in range(1, width):
            forward[:, t] = log_sum(forward[:, t - 1, :, None] + steps, 1) + score[:, t]
        backward = np.zeros((n, width, 3))
        for t in range(width - 2, -1, -1):
            onward = log_sum(steps + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(inside[:, t + 1, None], onward, 0)
        total = log_sum(forward[:, 0] + backward[:, 0], 1)[:, None, None]
        share = np.exp(np.minimum(forward + backward - total, 0)) * inside[..., None]
        pair = forward[:, :-1, :, None] + steps + (score + backward)[:, 1:, None, :] - total[..., None]
        steps_share = (np.exp(np.minimum(pair, 0)) * inside[:, 1:, None, None]).sum((0, 1))
        steps_share[OUTSIDE] += share[:, 0].sum(0)
        miss = (one_hot - share)[:, :, None, :].repeat(PER_PIECE, 2).reshape(-1, 3)
        gradients = [
            np.column_stack([np.bincount(x.reshape(-1), miss[:, k], FEATURES) for k in range(3)]) / n - 1e-4 * theta[0],
            (seen_steps - steps_share) / n,
        ]
        for t, g, (first, second) in zip(theta, gradients, moments, strict=True):
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            t += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Tagger(theta[0], theta[1] + STEPS)


def _taught_spans(text: str) -> list[tuple[int, int]]:
    """``start, end`` of the secrets to learn from: assigned values as a whole, then the patterns' other finds."""
    whole = [m.span(1) for m in ASSIGNED_VALUE.finditer(text)]
    return whole + [(a, b) for _, _, b, a in pattern_spans(text) if not any(s < b and a < e for s, e in whole)]


def fit_tagger(documents: DataFrame, max_examples: int = 3000, most_pieces: int = 16) -> Tagger | None:
    """Learn from the patterns' finds in all documents; ``None`` if they find nothing.

    Examples are single words. Of those with and of those without a find,
    ``max_examples`` each are used, chosen by a hash. Words of more than
    ``most_pieces`` pieces teach nothing, but are tagged like all others.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found, around = None, ""
                for start, before, word in suspects(text or ""):
                    if found is None:
                        found, around = _taught_spans(text), text_features(text)
                    tags, at, last = "", start, None
                    for piece in PIECE.findall(word):
                        own = next((s for s in found if s[0] < at + len(piece) and at < s[1]), None)
                        tags += str(OUTSIDE if own is None else INSIDE if own == last else BEGIN)
                        at, last = at + len(piece), own
                    rows.append((before, word, around, tags, "1" in tags))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("before", "word", "around", "tags", "secret"), r, strict=True)) for r in rows if len(r[3]) <= most_pieces],
                pa.schema([("before", pa.string()), ("word", pa.string()), ("around", pa.string()), ("tags", pa.string()), ("secret", pa.bool_())]),
            )

    send_short_batches(documents.sparkSession)
    found = documents.select("text").mapInArrow(examples, EXAMPLE).withColumn("order", F.xxhash64("before", "word", "tags"))
    # The order picks the same examples in every run; both lists are bounded.
    ranked = found.groupBy("order", "secret").agg(*(F.max(c).alias(c) for c in ("before", "word", "around", "tags")))
    rows = [
        r for secret in (True, False) for r in ranked.where(F.col("secret") == secret).orderBy("order").limit(max_examples).collect()
    ]
    if not any(r.secret for r in rows):
        return None
    shapes = _fit(rows, lambda _: True)
    # What stands after an assigned name without a find may well be a secret, so it teaches nothing.
    taught = [r for r in rows if r.secret or not (_naming(r.before) == "assigned name" or _after_assigned_name(r.word))]
    taught = [r if r.secret or shapes is None else _retagged(r, shapes) for r in taught]
    return _fit(taught + _drawn(rows, most_pieces), lambda r: r.order % 2 == 0 and _told_by_shape(r))


def _told_by_shape(row: Row) -> bool:
    return "1" not in row.tags or bool(BEGINS.match(PIECE.findall(row.word)[row.tags.index("1")]))


def _drawn(rows: list[Row], most_pieces: int, values: int = 400) -> list[Row]:
    """Drawn values that are secrets after an assigned name, and none after other words."""
    draw = random.Random(1)
    alphabets = (string.ascii_lowercase, string.ascii_letters, string.digits, string.ascii_letters + string.digits + "!#$%&*@^~?")
    out = []
    for i in range(values):
        value = "".join(draw.choices(alphabets[i % 4], k=draw.randrange(8, 21)))
        quote = draw.choice(["", "", '"'])
        inner = PIECE.findall(value)
        if len(inner) + 3 > most_pieces:
            continue
        word, edge = quote + value + quote, "0" * len(quote)
        other = "".join(draw.choices(string.ascii_lowercase, k=5))
        name, mark, around = draw.choice(NAMES), draw.choice([":", " =", " :", "="]), draw.choice(rows).around
        secret = edge + "1" + "2" * (len(inner) - 1) + edge
        none = "0" * len(secret)
        for before, own, tags in (
            (f"{name}{mark}", "", secret),
            (other, f"{name}=", "0" + secret),
            (f"{other}{mark}", "", none),
            (other, f"{other}=", "0" + none),
            (f"{other} {name}", "", none),
            (other, "", none),
        ):
            out.append(Row(before=before, word=own + word, around=around, tags=tags, secret="1" in tags, order=1))
    return out


def _retagged(row: Row, shapes: Tagger) -> Row:
    """A word without a find, with the tags that its shape suggests."""
    pieces = PIECE.findall(row.word)
    solid, start = _bare(pieces)
    tags = [OUTSIDE] * len(pieces)
    tags[start : start + len(solid)] = shapes.tags("", solid, "", hidden=True)
    return Row(**row.asDict() | {"tags": "".join(map(str, tags))})


def _bare(pieces: list[str]) -> tuple[list[str], int]:
    """A word's pieces without the marks around it, and how many came before."""
    solid = [i for i, p in enumerate(pieces) if p[0].isalnum()] or [0, len(pieces) - 1]
    return pieces[solid[0] : solid[-1] + 1], solid[0]


def _fit(rows: list[Row], hidden: Callable[[Row], bool]) -> Tagger | None:
    """A tagger for the examples whose tags are possible; ``None`` if there are none."""
    kept = []
    for r in rows:
        pieces, tags = PIECE.findall(r.word), [int(t) for t in r.tags]
        if hidden(r):
            pieces, start = _bare(pieces)
            tags = tags[start : start + len(pieces)]
        may = allowed(pieces, hidden(r))
        if all(may[i, t] == 0 for i, t in enumerate(tags)):
            kept.append((piece_features(r.before, pieces, r.around, hidden(r)), may, tags))
    if not kept:
        return None
    n, width = len(kept), max(len(tags) for *_, tags in kept)
    x, mask, y = np.zeros((n, width, PER_PIECE), int), np.zeros((n, width, 3)), np.zeros((n, width), int)
    for i, (features, may, tags) in enumerate(kept):
        x[i, : len(tags)], mask[i, : len(tags)], y[i, : len(tags)] = features, may, tags
    return _train(x, mask, np.array([len(tags) for *_, tags in kept]), y)


def find_secrets(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``doc_id, spans`` of every row; ``spans`` lists ``kind, start, end`` by start.

    Positions count code points, the end lies behind the last one. Spans of the
    patterns always stay; the tagger's are added where they overlap none. Null
    and empty texts have no spans.
    """
    send_short_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def all_spans(text: str) -> list[dict]:
        found = [(start, k, end) for start, k, end, _ in pattern_spans(text)]
        if shared.value:
            added = [(a, 3, b) for a, b in shared.value.spans(text) if not any(s < b and a < e for s, _, e in found)]
            found = sorted(found + added)
        return [{"kind": KINDS[k], "start": start, "end": end} for start, k, end in found]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [all_spans(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(scanned, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")
