"""Warnings about subscribers whose open charges pass a limit while the cycle still runs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from revledger.functions.money import REPORT_MONEY, charge_total, report_money
from revledger.sources.tables import Warehouse
from revledger.sources.versioned import PartitionedTable
from revledger.streaming.reports import run_stream
from revledger.streaming.sources import ContributionSink

SPENT_KEYS = ("bill_cycle", "sub_id", "input_time")
SPENT_SCHEMA = StructType(
    [
        StructField("bill_cycle", StringType()),
        StructField("sub_id", LongType()),
        StructField("input_time", StringType()),
        StructField("amount", REPORT_MONEY),
    ]
)
ALERT_SCHEMA = StructType(
    [
        StructField("bill_cycle", StringType()),
        StructField("sub_id", LongType()),
        StructField("alert_load", StringType()),
        StructField("total", REPORT_MONEY),
    ]
)


def limit_passed(spent: DataFrame, limit: Decimal) -> DataFrame:
    """The first load after which a subscriber's charges of a cycle are above ``limit``, and their total then."""
    loads = Window.partitionBy("bill_cycle", "sub_id").orderBy("input_time").rowsBetween(Window.unboundedPreceding, 0)
    first = F.min(F.struct(F.col("input_time").alias("alert_load"), report_money(F.col("running")).alias("total")))
    return (
        spent.withColumn("running", F.sum("amount").over(loads))
        .where(F.col("running") > F.lit(limit))
        .groupBy("bill_cycle", "sub_id")
        .agg(first.alias("first"))
        .select("bill_cycle", "sub_id", "first.*")
    )


def spend_limit_alerts(
    wh: Warehouse, target: str, checkpoint: str, limit: Decimal = Decimal(5_000_000), newest_complete: bool = False
) -> DataFrame:
    """One alert for each subscriber and billing cycle whose open charges pass ``limit``.

    A load's alerts are written once, when it is complete: when a later load
    has begun or, with ``newest_complete``, at the end of what has arrived. The
    alert table has a folder for each load, so a restart goes on with the first
    load not yet judged and repeats none. An alert stays when the total falls
    again.
    """

    def spent(batch: DataFrame) -> DataFrame:
        amount = report_money(F.sum(charge_total("dom_charge", "ser_charge", "int_charge")))
        return batch.groupBy(*SPENT_KEYS).agg(amount.alias("amount"))

    sink = ContributionSink(PartitionedTable(wh.spark, f"{target}_batches", "batch"), spent)
    run_stream(wh.stream("sub_usage_charge").writeStream.foreachBatch(sink), checkpoint)
    totals = sink.totals(SPENT_SCHEMA, SPENT_KEYS)
    loads = sorted(r[0] for r in totals.select("input_time").distinct().collect())
    table = PartitionedTable(wh.spark, target, "alert_load")
    judged = table.written()
    due = [load for load in (loads if newest_complete else loads[:-1]) if load not in judged]
    if due:
        table.write_periods(due, limit_passed(totals, limit).where(F.col("alert_load").isin(due)))
    return table.read(ALERT_SCHEMA)
