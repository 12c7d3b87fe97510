"""Text quality by nearest-neighbour voting in a latent-semantic space.

A text is a bag of terms of three groups. Its form is given by three-character
patterns over character classes (lower case, upper case, digit, single
punctuation marks) and one term for how well it compresses, which tells
repetitive text. Its vocabulary is given by its words, and by its pairs and
triples of characters, which also serve scripts that do not part words. Weighted
by inverse document frequency, with a fixed weight for each group, and reduced by
a truncated singular value decomposition, labelled texts become short unit vectors. These are sent to every task; each document
is compared with all of them, block by block, and its nearest neighbours vote
with the fourth power of their cosine similarity as weight.

The labelled sample is bounded (``max_labelled``), so the model's size does not
grow with the corpus. Every document is scored over its whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from revledger.llm.tables import send_short_batches

PATTERN_TERMS = 2048
RATIO_TERMS = 32
WORD_TERMS = 2048
GRAM_TERMS = 2048
FORM_TERMS = PATTERN_TERMS + RATIO_TERMS
TERMS = FORM_TERMS + WORD_TERMS + GRAM_TERMS
GROUPS = ((0, FORM_TERMS, 1.0), (FORM_TERMS, FORM_TERMS + WORD_TERMS, 0.7), (FORM_TERMS + WORD_TERMS, TERMS, 0.7))
"""Where each group of terms begins and ends, and its weight."""
BLOCK_ROWS = 128
PUNCTUATION = b" \n.,!?*$%&#|-_/:;\"'()<>=+@"


def _character_classes() -> np.ndarray:
    """Class of each byte: non-ASCII 0, lower 1, upper 2, digit 3, other 4, then one per mark."""
    classes = np.zeros(256, np.int64)
    for byte in range(128):
        char = chr(byte)
        classes[byte] = 1 if char.islower() else 2 if char.isupper() else 3 if char.isdigit() else 4
    for i, byte in enumerate(PUNCTUATION):
        classes[byte] = 5 + i
    return classes


CLASSES = _character_classes()
CLASS_COUNT = int(CLASSES.max()) + 1


WORD_CHARACTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
POWERS = np.cumprod(np.full(64, 0x9E3779B1, np.uint32), dtype=np.uint32)


def _places(hashes: np.ndarray, terms: int) -> np.ndarray:
    """Counts of 32-bit hashes by place, after mixing their bits."""
    hashes = (hashes ^ (hashes >> 15)) * np.uint32(0x85EBCA6B)
    return np.bincount((hashes ^ (hashes >> 13)) % terms, minlength=terms)


def _vocabulary_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the hashed words, and of the hashed pairs and triples of characters, in lower case."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    inside = WORD_CHARACTER[np.minimum(c, 255)]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    letters = c[inside]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    hashes = np.add.reduceat((letters + np.uint32(1)) * POWERS[place % len(POWERS)], first) if len(first) else letters
    pairs = c[:-1] * POWERS[0] + c[1:] * POWERS[1]
    triples = pairs[:-1] + c[2:] * POWERS[2]
    return _places(hashes, WORD_TERMS), _places(np.concatenate([pairs, triples]), GRAM_TERMS)


def term_counts(text: str | None) -> np.ndarray:
    """Counts of a text's terms; all zero for an empty or missing text."""
    counts = np.zeros(TERMS, np.float32)
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return counts
    c = CLASSES[np.frombuffer(data, np.uint8)]
    if len(c) > 2:
        pattern = (c[:-2] * CLASS_COUNT + c[1:-1]) * CLASS_COUNT + c[2:]
        counts[:PATTERN_TERMS] = np.bincount(pattern % (PATTERN_TERMS - 1), minlength=PATTERN_TERMS)
    ratio = len(zlib.compress(data, 1)) / (len(data) + 16)
    # As heavy as the text's patterns together, so that it counts in texts of any length.
    counts[PATTERN_TERMS + min(int(ratio * RATIO_TERMS), RATIO_TERMS - 1)] = len(data)
    counts[FORM_TERMS : FORM_TERMS + WORD_TERMS], counts[FORM_TERMS + WORD_TERMS :] = _vocabulary_counts(text)
    return counts


def _balance(terms: np.ndarray) -> None:
    """Scale each group of terms, in place, to its weight in every row."""
    for start, end, weight in GROUPS:
        group = terms[:, start:end]
        group *= (weight / np.maximum(np.sqrt(np.einsum("ij,ij->i", group, group)), 1e-9))[:, None]


def _main_directions(terms: np.ndarray, dimensions: int, rounds: int = 6) -> np.ndarray:
    """The leading right singular vectors, by subspace iteration; zero where the rank is lower."""
    basis = np.random.default_rng(1).standard_normal((terms.shape[1], dimensions + 16), np.float32)
    for _ in range(rounds):
        basis, _ = np.linalg.qr(terms.T @ (terms @ basis))
    reduced = terms @ basis
    strength, turn = np.linalg.eigh(reduced.T @ reduced)
    turn[:, strength < 1e-5 * strength[-1]] = 0
    return np.ascontiguousarray(basis @ turn[:, -dimensions:])


@dataclass
class QualityModel:
    """Labelled vectors and the projection that leads to their space."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    prior: float

    def embed(self, counts: np.ndarray) -> np.ndarray:
        terms = np.log1p(counts) * self.weights
        _balance(terms)
        out = terms @ self.projection
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of label 1 among the nearest neighbours; ``prior`` where a text is like none."""
        scores = np.full(len(texts), self.prior)
        if not len(self.labels):
            return scores
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(texts), BLOCK_ROWS):
            block = self.embed(np.array([term_counts(t) for t in texts[start : start + BLOCK_ROWS]]))
            near = block @ self.vectors.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, best, 1), 0).astype(np.float64) ** 4
            total = weight.sum(1)
            voted = total > 0
            share = (weight * self.labels[best]).sum(1)[voted] / total[voted]
            scores[start : start + BLOCK_ROWS][voted] = np.clip(share, 0, 1)
        return scores


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 6000,
    dimensions: int = 96,
    neighbours: int = 7,
) -> QualityModel:
    """Fit on at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Rows with a null in
    either take no part; an id labelled more than once counts by its mean,
    rounded. Without any labelled document every text scores 0.5.
    """
    send_short_batches(documents.sparkSession)
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.round(F.avg("quality")).cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.log1p(term_counts(t)).astype(np.float16).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(counts, pa.binary())],
                ["doc_id", "quality", "counts"],
            )

    # The chosen ids are bounded, so they may be sent to every task.
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", "text")
        .mapInArrow(counted, StructType([chosen.schema["doc_id"], chosen.schema["quality"]]).add("counts", "binary"))
        .toArrow()
        .sort_by("doc_id")
    )
    y = np.array(rows.column("quality").to_pylist(), np.float32)
    if not len(y):
        empty = np.zeros((0, dimensions), np.float32)
        return QualityModel(np.ones(TERMS, np.float32), np.zeros((TERMS, dimensions), np.float32), empty, y, neighbours, 0.5)
    # Worked on in place: this matrix is the largest thing the driver holds.
    terms = np.empty((len(y), TERMS), np.float32)
    for i, counts in enumerate(rows.column("counts")):
        terms[i] = np.frombuffer(counts.as_buffer(), np.float16)
    del rows
    weights = (np.log((1 + len(y)) / (1 + np.count_nonzero(terms, axis=0))) + 0.1).astype(np.float32)
    terms *= weights
    _balance(terms)
    projection = _main_directions(terms, dimensions)
    vectors = terms @ projection
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return QualityModel(weights, projection, vectors, y, neighbours, float(y.mean()))


def quality_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every row; null and empty texts score the labelled mean."""
    send_short_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.score(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    schema = StructType([documents.schema["doc_id"], StructField("score", DoubleType())])
    return documents.select("doc_id", "text").mapInArrow(scored, schema)


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows, with all their columns, that score ``threshold`` or more."""
    send_short_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    text = documents.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.score(batch.column(text).to_pylist())
            yield batch.filter(pa.array(score >= threshold))

    return documents.mapInArrow(kept, documents.schema)


def held_out(doc_id: Column) -> Column:
    """Whether an id belongs to the fifth of ids that is never learned from; false for null."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
