"""How corpus filters interact: what each removes, by the order in which they run.

A row's failing filters form a mask. A filter order has a matrix row of the
steps at which each filter runs (the inverse permutation). The min-plus product
of masks and orders, in which a passed filter weighs more than any step, is the
step at which each mask is removed. There are few masks, so the corpus is first
counted by mask, and every order is then worked out from these counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.llm.tables import written

MOST_FILTERS = 7
"""There are as many orders as permutations, so more filters would give too many rows."""
COUNTS = ("n", "good", "toxic")
WORD_BREAKS = "[ \t-\r]+"


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step (from 0) at which each order removes each mask.

    A mask has bit ``f`` set where filter ``f`` fails. Masks without a bit are
    never removed and get the number of filters or more.
    """
    orders = np.array(list(permutations(range(filters))))
    positions = np.argsort(orders, axis=1)
    fails = np.arange(2**filters)[:, None] >> np.arange(filters) & 1
    weights = np.where(fails, 0, filters)
    return orders, (weights[:, None, :] + positions).min(axis=2)


def _audited(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Measures by order and step of one part, whose ``counts`` are by mask and kind of row."""
    filters = len(counts).bit_length() - 1
    orders, removal = removal_steps(filters)
    masks, steps = np.arange(len(counts)), np.arange(filters)
    removed = np.zeros((len(orders), 2 * filters, counts.shape[1]), np.int64)
    np.add.at(removed, (np.arange(len(orders)), removal), counts[:, None])
    removed = removed[:, :filters]
    fails = (masks[:, None, None] >> orders & 1).astype(bool)
    redundant = np.tensordot(counts[:, 0], fails & (removal[:, :, None] < steps), 1)
    by_filter = np.zeros(filters, np.int64)
    np.add.at(by_filter, orders, removed[:, :, 0])
    return {
        "kept": counts[:, 0].sum() - removed[:, :, 0].cumsum(axis=1),
        "removed": removed[:, :, 0],
        "redundant": redundant,
        "unique_fails": counts[1 << orders, 0],
        "good_lost": removed[:, :, 1],
        "toxic_lost": removed[:, :, 2],
        "shapley": by_filter[orders],
    }


def interactions(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row for each part, order of the filters and step, with zeros where nothing happens.

    ``counts`` has ``part, mask, n, good, toxic``: how many rows fail exactly
    the filters of ``mask`` (bit 0 is the first of ``filters``), and how many of
    these are good or toxic. ``redundant`` rows fail the step's filter but were
    removed before; ``unique_fails`` fail no other filter; ``shapley`` is what
    the filter removes in all orders together.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"{len(filters)} filters have too many orders; {MOST_FILTERS} at most")
    orders = ["".join(filters[f] for f in order) for order in removal_steps(len(filters))[0]]
    measures = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in zip(batch.column("part"), batch.column("rows").to_pylist(), strict=True):
                table = np.zeros((2 ** len(filters), len(COUNTS)), np.int64)
                for row in rows:
                    table[row["mask"]] += [row[c] for c in COUNTS]
                found = _audited(table)
                size = len(orders) * len(filters)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part.as_py()] * size, pa.string()),
                        pa.array(np.repeat(orders, len(filters))),
                        pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))),
                        *(pa.array(found[m].reshape(-1)) for m in measures),
                    ],
                    ["part", "filter_order", "step", *measures],
                )

    # A part has one row for each mask, so its list is short.
    listed = (
        counts.groupBy("part", "mask")
        .agg(*(F.sum(c).alias(c) for c in COUNTS))
        .groupBy("part")
        .agg(F.collect_list(F.struct("mask", *COUNTS)).alias("rows"))
    )
    columns = ", ".join(f"{m} long" for m in measures)
    return listed.mapInArrow(audited, f"part string, filter_order string, step int, {columns}")


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too short, repetitive, shouting, or holding markup signs."""
    words = F.array_remove(F.split(text, WORD_BREAKS), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def fail_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each language by the filters they fail, for :func:`interactions`.

    The filters are those of :func:`text_filters` and, as the last bit, being
    identical to the text of an earlier document, one with a smaller
    ``doc_id``. Null texts count as empty. A null ``doc_id`` comes after all
    others, and of rows that repeat an id with the same text only one is no
    copy. A document is good or toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, 1 << f).otherwise(0) for f, fails in enumerate(text_filters(text).values())]
    marked = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = (
        documents.select(
            "doc_id",
            F.coalesce("lang", F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("content"),
            sum(bits[1:], bits[0]).alias("mask"),
        )
        .join(marked, "doc_id", "left")
        .na.fill(0, ["good", "toxic"])
    )
    rows = written(rows, "failed-filters")
    kind = ["part", "mask", "good", "toxic"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *kind)).alias("first")
    firsts = rows.groupBy("content").agg(first).select("first.*").groupBy(*kind).agg(F.count(F.lit(1)).alias("n"))
    # Every document but the first of its text is a copy.
    copy = F.lit(1 << len(bits))
    copies = rows.groupBy(*kind).agg(F.count(F.lit(1)).alias("n")).withColumn("mask", F.col("mask") + copy)
    no_copies = firsts.withColumn("n", -F.col("n")).withColumn("mask", F.col("mask") + copy)
    return (
        copies.unionByName(no_copies)
        .unionByName(firsts)
        .select("part", "mask", "n", (F.col("n") * F.col("good")).alias("good"), (F.col("n") * F.col("toxic")).alias("toxic"))
    )
