"""Packing documents into training sequences of a fixed capacity, by harmonic classes.

A document's tokens are cut into pieces as long as a whole fraction of the
capacity: a full sequence, a half, a third and so on. All pieces of one length
form a class, and a sequence of class ``k`` takes exactly ``k`` pieces, which
fill it but for a few tokens. Workers fill the sequences of their own rows and
share nothing, so packing needs no shuffle. At its end a worker combines the
pieces of its unfinished sequences, the longest first, which leaves about one
part-filled sequence for each partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from revledger.llm.encoding import as_bytes, encoder
from revledger.llm.tables import send_short_batches

CAPACITY = 4096
YIELD_BYTES = 8_000_000


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Cut a length into fractions of the capacity, the longest first.

    Each cut takes the largest ``capacity // k`` that fits, so what is left
    shrinks quadratically and a document ends after a few pieces.
    """
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        share = capacity // rest
        piece = capacity // share if capacity // share <= rest else capacity // (share + 1)
        lengths.append(piece)
        rest -= piece
    return lengths


class Sequences:
    """The open sequences of one worker."""

    def __init__(self, first_id: int, capacity: int):
        self.next_id = first_id
        self.capacity = capacity
        self.waiting: dict[int, list[tuple]] = defaultdict(list)

    def _filled(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.next_id, offset)
            offset += piece[2]
        self.next_id += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Take a piece (its third field is its length); give back those of a sequence that is now full."""
        same = self.waiting[piece[2]]
        same.append(piece)
        if len(same) == self.capacity // piece[2]:
            yield from self._filled(self.waiting.pop(piece[2]))

    def finish(self) -> Iterator[tuple]:
        """Combine the pieces still waiting, first fit from the longest."""
        bins: list[tuple[int, list[tuple]]] = []
        for length in sorted(self.waiting, reverse=True):
            pieces = self.waiting[length]
            for i, (free, held) in enumerate(bins):
                taken = min(free // length, len(pieces))
                held += pieces[:taken]
                pieces = pieces[taken:]
                bins[i] = (free - taken * length, held)
            fit = self.capacity // length
            for start in range(0, len(pieces), fit):
                held = pieces[start : start + fit]
                bins.append((self.capacity - len(held) * length, held))
        for _, held in bins:
            yield from self._filled(held)


def pack(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences, one row for each piece of a document.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file, read once here.
    Each document is its tokens followed by ``end_id``; a null or empty text is
    that id alone. Returns ``doc_id``, ``start`` (tokens of the document before
    the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Rows
    that repeat, or share an id, are packed as documents of their own.
    """
    send_short_batches(documents.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    schema = StructType([documents.schema["doc_id"]])
    for name in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset"):
        schema = schema.add(StructField(name, BinaryType() if name == "ids" else LongType()))
    id_type = {"long": pa.int64(), "integer": pa.int32(), "string": pa.string()}[documents.schema["doc_id"].dataType.typeName()]
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        sequences = Sequences(TaskContext.get().partitionId() << 33, capacity)
        out, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encode([text or ""])[0]
                ids.append(end_id)
                data, start = as_bytes(ids), 0
                for length in piece_lengths(len(ids), capacity):
                    piece = data[4 * start : 4 * (start + length)]
                    out += sequences.add((doc_id, start, length, piece, len(ids)))
                    start += length
                held += len(data)
                if held >= YIELD_BYTES and out:
                    yield batch_of(out)
                    out, held = [], 0
        out += sequences.finish()
        if out:
            yield batch_of(out)

    return documents.select("doc_id", "text").mapInArrow(packed, schema)
