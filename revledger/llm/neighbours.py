"""Approximate nearest neighbours by a forest of sorted hash prefixes.

Vectors are dealt at random into shards. For each shard a task hashes every
vector to a long bit string per tree (the sides of random hyperplanes on which
it lies) and sorts each tree's strings. A query gathers the rows that share its
first bits in any tree, as many bits in all trees as leave enough rows; their
exact inner products with the query decide. Queries come in blocks, so a task
holds one shard and one block whatever the size of the table.

For inner products of vectors of any length, each vector gets one more
component that brings all to the same length; queries get a zero there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
SHARD_ROWS = 20_000
BLOCK_QUERIES = 5_000
GROUP_QUERIES = 128
"""Queries whose candidates are compared in one matrix product."""


class Forest:
    """Sorted hash strings of one shard's distinct vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 11):
        lengths = np.square(vectors).sum(1)
        rest = np.sqrt(np.maximum(lengths.max() - lengths, 0))
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1] + 1, BITS))
        codes = self._codes(np.column_stack([vectors, rest]))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, 1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        bits = np.uint64(1) << np.arange(BITS, dtype=np.uint64)[::-1]
        return np.array([((vectors @ p > 0) * bits).sum(1, dtype=np.uint64) for p in self.planes])

    def _sharing(self, codes: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the rows that share each query's first ``depth`` bits begin and end in every tree's order."""
        below = (np.uint64(1) << (BITS - depth).astype(np.uint64)) - np.uint64(1)
        first = codes & ~below
        starts = np.array([np.searchsorted(t, f, "left") for t, f in zip(self.codes, first, strict=True)])
        ends = np.array([np.searchsorted(t, f, "right") for t, f in zip(self.codes, first | below, strict=True)])
        return starts, ends

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The rows under each query's longest common depth that has ``wanted`` of them, counted in every tree.

        Comes in groups of queries that hash alike: their places in ``queries``,
        and for each of them whether it gathers a row.
        """
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]))
        # A longer prefix never has more rows, so the depth is found by halving; depth 0 has all rows.
        depth, most = np.zeros(len(queries), np.int64), np.full(len(queries), BITS)
        while (depth < most).any():
            middle = (depth + most + 1) // 2
            starts, ends = self._sharing(codes, middle)
            enough = (ends - starts).sum(0) >= wanted
            depth, most = np.where(enough, middle, depth), np.where(enough, most, np.maximum(middle - 1, depth))
        starts, ends = self._sharing(codes, depth)
        for group in _groups(np.argsort(codes[0], kind="stable")):
            held = np.zeros((len(group), self.codes.shape[1]), bool)
            for row, q in zip(held, group, strict=True):
                row[np.concatenate([o[a:b] for o, a, b in zip(self.order, starts[:, q], ends[:, q], strict=True)])] = True
            yield group, held


def _groups(places: np.ndarray) -> list[np.ndarray]:
    return [places[i : i + GROUP_QUERIES] for i in range(0, len(places), GROUP_QUERIES)]


def _likely(vectors: np.ndarray, queries: np.ndarray, held: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """For each query, the rows it holds that can be among its ``count`` nearest.

    One matrix product serves all queries. It rounds otherwise than the final
    scores, so rows within twice the largest rounding error of the last place stay.
    """
    rows = np.flatnonzero(held.any(0))
    near = vectors[rows]
    score = np.where(held[:, rows], queries @ near.T, -np.inf)
    last = max(len(rows) - count, 0)
    edge = np.partition(score, last, axis=1)[:, last]
    largest = np.abs(queries).max(1) * np.abs(near).max()
    error = 2 * near.shape[1] ** 2 * np.finfo(float).eps * largest + np.finfo(float).tiny
    for own, mine, least in zip(held[:, rows], score, edge - 2 * error, strict=True):
        yield rows[own & ~(mine < least)]


def _usable(vector: Column) -> Column:
    """Not null or empty, every component finite, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    flat = table.column(column).combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, -1)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 48, wanted: float = 1.0
) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest rows found for each query.

    Both frames have ``vec_id`` and ``embedding``. Nearness is the inner product
    in double precision; ties go to the smaller id. A query never finds rows of
    its own id. Rows with a null id, and vectors that are null, zero or not
    finite, take no part; vectors are only compared with those of their own
    number of components. ``wanted`` is how many rows the trees of a shard
    gather for a query, counting a row once for each tree, as a multiple of the
    shard.
    """

    def clean(df: DataFrame) -> DataFrame:
        rows = df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        rows = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
        return rows.withColumn("width", F.size("embedding"))

    rows, asked = clean(vectors), clean(queries).dropDuplicates(["vec_id", "width"])
    shards = -(-rows.count() // SHARD_ROWS) or 1
    blocks = -(-asked.count() // BLOCK_QUERIES) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))

    def found(shard: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if shard.num_rows and block.num_rows:
            shard = shard.sort_by("vec_id")
            ids = shard.column("vec_id").to_numpy()
            distinct, which = np.unique(_matrix(shard, "embedding"), axis=0, return_inverse=True)
            # Of equal vectors only the k + 1 smallest ids can be among a query's nearest.
            by_vector = np.argsort(which.reshape(-1), kind="stable")
            starts = np.searchsorted(which.reshape(-1)[by_vector], np.arange(len(distinct) + 1))
            asked_ids, asked_vectors = block.column("vec_id").to_numpy(), _matrix(block, "embedding")
            gathered = int(wanted * len(distinct)) + k + 1
            # Every tree may gather the same rows, the query's own first. Where they could be too few, all are compared.
            if gathered < trees * (k + 1):
                held = ((g, np.ones((len(g), len(distinct)), bool)) for g in _groups(np.arange(len(asked_ids))))
            else:
                held = Forest(distinct, trees).candidates(asked_vectors, gathered)
            likely = ((q, rows_) for g, own in held for q, rows_ in zip(g, _likely(distinct, asked_vectors[g], own, k + 1), strict=True))
            for q, rows_ in likely:
                query = asked_ids[q]
                score = np.einsum("ij,j->i", distinct[rows_], asked_vectors[q])
                best = np.lexsort((ids[by_vector[starts[rows_]]], -score))[: k + 1]
                own = [ids[by_vector[starts[r] : min(starts[r] + k + 1, starts[r + 1])]] for r in rows_[best]]
                near_ids, near = np.concatenate(own), np.repeat(score[best], [len(o) for o in own])
                near_ids, near = near_ids[near_ids != query], near[near_ids != query]
                top = np.lexsort((near_ids, -near))[:k]
                out.append((np.full(len(top), query), near_ids[top], near[top]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0)] * 3
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c.astype("f8" if t == types[2] else "i8"), t) for c, t in zip(columns, types, strict=True)], ["query_id", "vec_id", "score"])

    keys = ["width", "shard", "block"]
    best = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(found, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
