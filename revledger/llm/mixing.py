"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight that moves linearly from the start of training to its
end. The mean of that schedule sets the source's share of the mix. A source's
documents, in an order fixed by a hash, fill its share one after another, in
several passes if the share exceeds the source. A document's place in that
cumulative demand is turned into the training time at which the schedule has
asked for so many words; sorting all documents by it gives the training order.

The cumulative sums run over hash slices of a source and then over the slice
totals, so no task holds a whole source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.llm.tables import unused_name

SLICES = 4096
"""Hash slices of a source; each is ordered by one task."""


@dataclass(frozen=True)
class Schedule:
    """A source's weight at the start and at the end of training."""

    start: float
    end: float

    @property
    def weight(self) -> float:
        """The weight integrated over the whole training."""
        return (self.start + self.end) / 2


DEFAULT_SCHEDULES = (Schedule(3.5, 2.5), Schedule(1.0, 1.0), Schedule(1.5, 2.5))
"""Taken in turn by the sources in code point order; they weigh 3, 1 and 2."""


def capped_targets(sizes: list[int], weights: list[float], total: float, max_passes: float) -> list[float]:
    """Share ``total`` by weight; what exceeds ``max_passes`` times a size goes to the others."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    left = total
    while open_:
        weight = sum(weights[i] for i in open_)
        over = [i for i in open_ if left * weights[i] / weight > max_passes * sizes[i]]
        if not over:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in over:
            targets[i] = float(max_passes * sizes[i])
        left -= sum(targets[i] for i in over)
        open_ = [i for i in open_ if i not in set(over)]
    return targets


def training_positions(
    documents: DataFrame,
    schedules: tuple[Schedule, ...] = DEFAULT_SCHEDULES,
    share: float = 1.5,
    max_passes: int = 2,
    column: str = "mix",
) -> DataFrame:
    """Every row with how often and when the mix takes it.

    Adds ``column``, a struct of ``size`` (words), ``source_size``, ``target``
    (both of the row's source) and ``positions``: the training times, between
    0 and 1, of its copies; empty if the mix leaves it out. The mix holds
    ``share`` times the words of all documents. Null is a source of its own,
    after all others; null texts have size 0, and rows of size 0 are never
    repeated. The per-source totals (one row a source) pass through the
    driver; documents never do. A column that has the name of ``column`` is replaced.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    totals = documents.select("source", size.alias("size")).groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    used = [schedules[i % len(schedules)] for i in range(len(totals))]
    sizes = [r["size"] for r in totals]
    targets = capped_targets(sizes, [s.weight for s in used], share * sum(sizes), max_passes)
    plan = spark.createDataFrame(
        [(r["source"], r["size"], t, s.start, s.end) for r, t, s in zip(totals, targets, used, strict=True)],
        "source string, source_size long, target double, start_weight double, end_weight double",
    )

    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != column))
    order = F.xxhash64("doc_id", "text")
    rows = documents.select(
        row.alias("row"), F.col("source").alias("of"), size.alias("size"), order.alias("order"), F.pmod(order, F.lit(SLICES)).alias("slice")
    )
    slices = (
        rows.groupBy("of", "slice")
        .agg(F.sum("size").alias("slice_size"))
        .withColumn(
            "before_slice",
            F.sum("slice_size").over(Window.partitionBy("of").orderBy("slice")) - F.col("slice_size"),
        )
        .join(plan, F.col("of").eqNullSafe(F.col("source")))
        .select(F.col("of").alias("of_"), F.col("slice").alias("slice_"), "before_slice", "source_size", "target", "start_weight", "end_weight")
    )
    within = Window.partitionBy("of", "slice").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("up_to", F.sum("size").over(within))
        .join(slices, F.col("of").eqNullSafe(F.col("of_")) & (F.col("slice") == F.col("slice_")))
        .withColumn("middle", F.col("before_slice") + F.col("up_to") - F.col("size") / 2)
    )
    # A copy is taken if its middle lies within the target: the total is off by half a document at most.
    passes = F.when(
        F.col("size") > 0,
        F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda p: p * F.col("source_size") + F.col("middle")),
            lambda demand: demand < F.col("target"),
        ),
    ).otherwise(F.array(F.lit(0.0)))

    def time_of(demand):
        """Inverse of the cumulative demand of a linear schedule."""
        asked = demand / F.greatest("target", F.lit(1e-300)) * (F.col("start_weight") + F.col("end_weight"))
        return asked / (
            F.col("start_weight")
            + F.sqrt(F.col("start_weight") ** 2 + (F.col("end_weight") - F.col("start_weight")) * asked)
        )

    return placed.select(
        "row.*",
        F.struct("size", "source_size", "target", F.transform(passes, time_of).alias("positions")).alias(column),
    )


def training_order(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: one row for each copy taken, sorted by training position.

    Has the columns of ``documents``; a document taken twice appears twice, at
    its two positions.
    """
    mix = unused_name(documents, "mix")
    return (
        training_positions(documents, column=mix, **options)
        .withColumn(mix, F.explode(f"{mix}.positions"))
        .orderBy(mix)
        .select(*(F.col(f"`{c}`") for c in documents.columns))
    )
