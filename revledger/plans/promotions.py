"""Promotion programs that subscribers hold at the same time, or ever held together."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.sources.tables import Warehouse

FOREVER = 2**63 - 1
"""End, in microseconds, of a promotion that never ends."""


def _program_runs(promotions: DataFrame) -> DataFrame:
    """``sub_id, program, begins, ends``: unbroken runs of each program, in microseconds.

    Overlapping and touching grants of one program are one run, so a program
    counts once at any moment.
    """
    grants = (
        promotions.select(
            "sub_id",
            F.col("prom_program_code").alias("program"),
            F.unix_micros("sta_datetime").alias("begins"),
            F.coalesce(F.unix_micros("end_datetime"), F.lit(FOREVER)).alias("ends"),
        )
        .where("program is not null and begins < ends")
        # Everything that follows works within a subscriber, so rows move only once.
        .repartition("sub_id")
    )
    earlier = Window.partitionBy("sub_id", "program").orderBy("begins")
    before = F.max("ends").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return (
        grants.withColumn("new", F.coalesce(F.col("begins") > before, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("sub_id", "program", "run")
        .agg(F.min("begins").alias("begins"), F.max("ends").alias("ends"))
    )


def promotion_stacking(wh: Warehouse) -> DataFrame:
    """Periods in which a subscriber held two or more programs at once.

    A sweep over the moments at which programs begin or end keeps count of
    those running. A period begins when the count reaches two and lasts until
    it falls below. Its programs are those that begin within it and the one
    that ran before: at most one did, the last to end of all that began earlier.
    """
    run = F.struct("ends", "program")
    events = F.explode(
        F.array(
            F.struct(F.col("begins").alias("at"), F.lit(1).alias("change"), run.alias("begun")),
            F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change"), F.lit(None).cast("struct<ends:bigint,program:string>").alias("begun")),
        )
    )
    moments = (
        _program_runs(wh.table("sub_promotion_detail"))
        .select("sub_id", events.alias("event"))
        .groupBy("sub_id", F.col("event.at").alias("at"))
        .agg(
            F.sum("event.change").alias("change"),
            F.collect_list("event.begun").alias("begun"),
            F.max("event.begun").alias("last_to_end"),
        )
    )
    order = Window.partitionBy("sub_id").orderBy("at")
    up_to_here = order.rowsBetween(Window.unboundedPreceding, 0)
    running_before = F.max("last_to_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    counted = (
        moments.withColumn("stack", F.sum("change").over(up_to_here))
        .withColumn("until", F.lead("at").over(order))
        .withColumn("before", running_before)
        .withColumn("opens", ((F.col("stack") >= 2) & (F.coalesce(F.lag("stack").over(order), F.lit(0)) < 2)).cast("int"))
        .withColumn("period", F.sum("opens").over(up_to_here))
        .where("stack >= 2")
    )
    held_on = F.when((F.col("opens") == 1) & (F.col("before.ends") > F.col("at")), F.array("before.program")).otherwise(F.array())
    programs = F.concat(F.transform("begun", lambda b: b["program"]), held_on)
    ends = F.max("until")
    return (
        counted.withColumn("programs", programs)
        .groupBy("sub_id", "period")
        .agg(
            F.timestamp_micros(F.min("at")).alias("valid_from"),
            F.timestamp_micros(F.when(ends < FOREVER, ends)).alias("valid_to"),
            F.max("stack").alias("peak"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("programs")))).alias("programs"),
        )
        .drop("period")
    )


def promotion_bundles(wh: Warehouse, min_share: Decimal = Decimal("0.01"), min_subscribers: int = 10) -> DataFrame:
    """Sets of two or more programs that many subscribers held, at any time, and how far above chance.

    A set is listed when at least ``min_subscribers`` subscribers, and a share of
    ``min_share`` of all that ever held a program, held all of it. ``lift`` is
    the set's share over the one expected if subscribers chose programs
    independently.
    """
    from pyspark.ml.fpm import FPGrowth

    held = (
        wh.table("sub_promotion_detail")
        .where(F.col("prom_program_code").isNotNull())
        .groupBy("sub_id")
        .agg(F.collect_set("prom_program_code").alias("items"))
    )
    holders = held.count()
    least = max(math.ceil(min_share * holders), min_subscribers)
    # Half a subscriber below the bound, so that rounding can't lose a set.
    support = min((least - 0.5) / max(holders, 1), 1.0)
    sets = FPGrowth(minSupport=support).fit(held).freqItemsets.where(F.col("freq") >= least)

    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("program"), (F.col("freq") / holders).alias("own_share"))
    return (
        sets.where(F.size("items") > 1)
        .select(F.array_sort("items").alias("programs"), F.col("freq").alias("subscribers"), F.explode("items").alias("program"))
        .join(single, "program")
        .groupBy("programs", "subscribers")
        .agg(F.product("own_share").alias("by_chance"))
        .select("programs", "subscribers", (F.col("subscribers") / holders).alias("share"), (F.col("subscribers") / holders / F.col("by_chance")).alias("lift"))
    )
