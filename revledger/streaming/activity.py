"""Unbroken periods of use, followed as usage charges stream in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from revledger.functions.money import REPORT_MONEY, charge_total, report_money
from revledger.sources.tables import Warehouse
from revledger.sources.versioned import PartitionedTable
from revledger.streaming.reports import run_stream
from revledger.streaming.sources import ContributionSink

PERIOD_SCHEMA = StructType(
    [
        StructField("sub_id", LongType()),
        StructField("first_charge", TimestampType()),
        StructField("last_charge", TimestampType()),
        StructField("charges", LongType()),
        StructField("amount", REPORT_MONEY),
    ]
)


def joined_periods(periods: DataFrame, pause: dt.timedelta) -> DataFrame:
    """Periods of one subscriber that lie no more than ``pause`` apart, as one.

    The columns are those of ``PERIOD_SCHEMA``. Periods found in parts of the
    charges join to the same ones that all charges together give: between its
    first and last charge a period has no gap longer than the pause, so a
    charge that falls in between is close to one of its own.
    """
    order = Window.partitionBy("sub_id").orderBy("first_charge")
    before = F.max("last_charge").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        periods.withColumn("new", F.coalesce(F.col("first_charge") > before + F.lit(pause), F.lit(True)).cast("int"))
        .withColumn("period", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("sub_id", "period")
        .agg(
            F.min("first_charge").alias("first_charge"),
            F.max("last_charge").alias("last_charge"),
            F.sum("charges").alias("charges"),
            report_money(F.sum("amount")).alias("amount"),
        )
        .drop("period")
    )


def subscriber_activity_periods(
    wh: Warehouse, target: str, checkpoint: str, pause: dt.timedelta = dt.timedelta(days=14)
) -> DataFrame:
    """Each subscriber's periods of use without a pause longer than ``pause``.

    Every micro-batch stores the periods that its own charges form; reading
    joins those of all batches, so a charge counts however late it arrives. A
    period has ``ended`` when the newest charge of any subscriber is more than a
    pause after its last one.
    """

    def contribute(batch: DataFrame) -> DataFrame:
        charges = batch.groupBy("sub_id", F.col("sta_datetime").alias("first_charge")).agg(
            F.count(F.lit(1)).alias("charges"),
            report_money(F.sum(charge_total("dom_charge", "ser_charge", "int_charge"))).alias("amount"),
        )
        return joined_periods(charges.withColumn("last_charge", F.col("first_charge")), pause).select(*PERIOD_SCHEMA.names)

    sink = ContributionSink(PartitionedTable(wh.spark, target, "batch"), contribute)
    run_stream(wh.stream("sub_usage_charge").writeStream.foreachBatch(sink), checkpoint)
    stored = sink.table.read(StructType([*PERIOD_SCHEMA.fields, StructField("batch", StringType())])).drop("batch")
    newest = stored.agg(F.max("last_charge").alias("newest")).first()["newest"]
    ended = F.lit(newest).cast("timestamp") > F.col("last_charge") + F.lit(pause)
    return joined_periods(stored, pause).withColumn("ended", ended)
