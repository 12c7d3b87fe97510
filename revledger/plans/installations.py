"""Closed usage by the installation that was in force when it began."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.money import charge_total, gross_up, report_money
from revledger.rules import DEFAULT_RULES, Rules
from revledger.sources.tables import Warehouse


def installations(infra: DataFrame) -> DataFrame:
    """Each installation on record in any load, with the values of its latest load."""
    latest = F.max_by(F.struct("sub_id", "create_date", "technology", "channel_speed"), "input_time")
    return infra.groupBy("sub_infrastructure_id").agg(latest.alias("latest")).select("sub_infrastructure_id", "latest.*")


def leased_line_usage_by_installation(wh: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Closed leased-line usage of each cycle by technology and channel speed.

    A charge belongs to its subscriber's newest installation created up to the
    charge's start. Charges and installations are laid out on one time line for
    each subscriber, on which every charge takes the last installation before
    it, so no charge is joined with installations that don't concern it.
    """
    charges = (
        wh.table("sub_usage_charge_freeze")
        .where(F.col("telecom_service_id").isin(*rules.leased_line_services) & (F.col("bill_cycle") == F.col("input_time")))
        .groupBy("sub_id", F.col("sta_datetime").alias("at"), "bill_cycle")
        .agg(
            F.count(F.lit(1)).alias("charges"),
            F.sum(gross_up(charge_total("dom_charge", "ser_charge"), rules.gross_up)).alias("usage"),
        )
    )
    installed = (
        installations(wh.table("sub_infrastructure"))
        .where(F.col("create_date").isNotNull())
        .select(
            "sub_id",
            F.col("create_date").cast("timestamp").alias("at"),
            "sub_infrastructure_id",
            F.struct("technology", "channel_speed").alias("installation"),
        )
    )
    # At equal times installations come first, the largest id last of them.
    order = [F.col("at"), F.col("sub_infrastructure_id").asc_nulls_last()]
    line = Window.partitionBy("sub_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        charges.unionByName(installed, allowMissingColumns=True)
        .withColumn("in_force", F.last("installation", ignorenulls=True).over(line))
        .where(F.col("charges").isNotNull())
        .groupBy(
            "bill_cycle",
            F.col("in_force").isNotNull().alias("installed"),
            F.col("in_force.technology").alias("technology"),
            F.col("in_force.channel_speed").alias("channel_speed"),
        )
        .agg(
            F.sum("charges").alias("charges"),
            F.countDistinct("sub_id").alias("subscribers"),
            report_money(F.sum("usage")).alias("usage"),
        )
    )
