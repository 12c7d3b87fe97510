"""Exact removal of repeated usage rows as the usage table streams in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.sources.tables import Warehouse, file_of_load, spread_by_load
from revledger.streaming.sources import is_dir

MANY_ROWS = 10_000
"""Rows of one subscriber that a task can well sort, all of them copies at worst."""
MOST_FREQUENT = 1_000
"""Subscribers looked up by name, at most; any other has less than a thousandth of a batch."""


class DedupSink:
    """Append the rows of a micro-batch not already in the clean table.

    Repeats occur only within one load, so a batch is compared with the
    clean table's partitions of the loads it holds (partition pruning keeps
    that read to those loads). Rows match when every column is equal, NULL
    equal to NULL. A replayed batch finds its rows already written and appends
    nothing, so the table never holds a row twice and never loses one.
    """

    def __init__(self, target: str):
        self.target = target

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, with_few_copies(batch)
        if is_dir(spark, self.target):
            loads = [r[0] for r in batch.select("input_time").distinct().collect()]
            written = spark.read.schema(batch.schema).parquet(self.target).where(
                F.col("input_time").isin(loads)
            )
            same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(written[c]) for c in batch.columns])
            rows = rows.join(written, same, "left_anti")
        first_copies(spread_by_load(rows)).write.mode("append").partitionBy("input_time").parquet(self.target)


def with_few_copies(rows: DataFrame) -> DataFrame:
    """``rows``, of which those of the subscribers with most rows come once.

    The copies of a row meet in the task that writes it. A record sent over and
    over would fill that task, so its copies are dropped where they are read.
    """
    subscriber = F.xxhash64("sub_id")
    counts = rows.groupBy(subscriber.alias("subscriber")).count().where(F.col("count") > MANY_ROWS)
    frequent = [r[0] for r in counts.orderBy(F.desc("count")).limit(MOST_FREQUENT).collect()]
    if not frequent:
        return rows
    return rows.where(~subscriber.isin(frequent)).union(rows.where(subscriber.isin(frequent)).distinct())


def first_copies(spread: DataFrame) -> DataFrame:
    """The distinct rows of what :func:`spread_by_load` returns, found without another shuffle.

    Rows are sorted by load for this, as the writer needs them.
    """
    others = [c for c in spread.columns if c != "input_time"]
    copies = Window.partitionBy("input_time", file_of_load(spread.columns), *others).orderBy("input_time")
    return spread.withColumn("earlier", F.lag(F.lit(1)).over(copies)).where(F.col("earlier").isNull()).drop("earlier")


def usage_stream_dedup(wh: Warehouse, target: str, checkpoint: str) -> DataFrame:
    """Stream usage rows into a clean table without repeats; report per load.

    Returns ``input_time, rows_in, rows_out, dropped`` comparing the source
    with the clean table.
    """
    spark = wh.spark
    source = wh.table("sub_usage_charge")
    stream = wh.stream("sub_usage_charge")
    query = (
        stream.writeStream.foreachBatch(DedupSink(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows_in = source.groupBy("input_time").agg(F.count(F.lit(1)).alias("rows_in"))
    clean = spark.read.schema(source.schema).parquet(target)
    rows_out = clean.groupBy("input_time").agg(F.count(F.lit(1)).alias("rows_out"))
    return rows_in.join(rows_out, "input_time", "left").select(
        "input_time",
        "rows_in",
        F.coalesce("rows_out", F.lit(0)).alias("rows_out"),
        (F.col("rows_in") - F.coalesce("rows_out", F.lit(0))).alias("dropped"),
    )
