"""Distinct active subscribers over any span of loads, from one stored sketch a load and service."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StringType, StructField, StructType

from revledger.functions.periods import date_from_key, key_of
from revledger.plans.backfill import run_period_batches
from revledger.sources.tables import Warehouse
from revledger.sources.versioned import PartitionedTable

SKETCH_BITS = 14
"""2^14 registers keep the standard error of an estimate below one percent."""

SUMMARY_SCHEMA = StructType(
    [StructField("date", DateType()), StructField("telecom_service_id", StringType()), StructField("subscribers", BinaryType())]
)


def store_summaries(wh: Warehouse, target: str, rerun: Iterable[dt.date] = ()) -> DataFrame:
    """One sketch of the charged subscribers for each load and service.

    Loads whose summaries are stored are not read again. Name a corrected load
    in ``rerun`` to replace its summaries, and only these.
    """
    table = PartitionedTable(wh.spark, target, "date")
    usage = wh.table("sub_usage_charge")
    loads = usage.select(date_from_key("input_time").alias("date")).distinct().where("date is not null").collect()

    def summaries(batch: list[str]) -> DataFrame:
        rows = wh.load("sub_usage_charge", [key_of(dt.date.fromisoformat(day)) for day in batch])
        return rows.groupBy(date_from_key("input_time").alias("date"), "telecom_service_id").agg(
            F.hll_sketch_agg("sub_id", SKETCH_BITS).alias("subscribers")
        )

    run_period_batches(table, [r["date"].isoformat() for r in loads], summaries, rerun=[d.isoformat() for d in rerun])
    return table.read(SUMMARY_SCHEMA)


def rolling_active_subscribers(summaries: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Estimated distinct subscribers of the last ``short`` and ``long`` days up to each load day, by service.

    Every summary is handed to the load days whose span includes it, and those
    of a day are merged, so no charge is read.
    """
    days = summaries.select("date").distinct()
    age = F.explode(F.sequence(F.lit(0), F.lit(long - 1))).alias("age")
    spread = summaries.select("telecom_service_id", "subscribers", F.col("date").alias("load"), age)
    spread = spread.withColumn("date", F.date_add("load", F.col("age"))).join(days, "date", "left_semi")

    def estimate(days: int) -> Column:
        merged = F.hll_union_agg(F.when(F.col("age") < days, F.col("subscribers")))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("double").alias(f"subscribers_{days}d")

    return spread.groupBy("date", "telecom_service_id").agg(estimate(short), estimate(long))
