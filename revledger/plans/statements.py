"""What the bills of closed cycles show: who collects them, how they moved, and what was never billed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.functions.money import charge_total, money_or_zero, report_money
from revledger.operators.attribution import classify_product
from revledger.plans.monthly import contract_monthly_bill, subscriber_monthly_bill
from revledger.rules import DEFAULT_RULES, Rules
from revledger.sources.tables import Warehouse


def following(cycle: Column, cycles: Sequence[str]) -> Column:
    """The cycle after ``cycle`` in ``cycles``; null for the last."""
    pairs = [F.lit(c) for pair in zip(cycles, cycles[1:]) for c in pair]
    return F.create_map(*pairs)[cycle]


def collection_staff_receivables(wh: Warehouse, cycle: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bills of a cycle by the staff who collect them.

    A contract counts in full for each of its staff; ``shared_amount`` is the
    part that several have to collect. The row without staff holds the bills
    that nobody collects.
    """
    active = (F.col("status") == rules.active_status) & (F.col("applied_cycle") == cycle)
    staff = (
        wh.load("collection_management", cycle)
        .where(active & F.col("collection_staff_id").isNotNull())
        .groupBy("contract_id")
        .agg(F.collect_set("collection_staff_id").alias("staff"))
    )
    bills = contract_monthly_bill(wh, cycle, rules).select("contract_id", "bill")
    shared = F.when(F.size("staff") > 1, F.col("bill")).otherwise(F.lit(0))
    return (
        bills.join(staff, "contract_id", "left")
        .select("contract_id", "bill", shared.alias("shared"), F.explode_outer("staff").alias("collection_staff_id"))
        .groupBy("collection_staff_id")
        .agg(
            F.count("contract_id").alias("contracts"),
            report_money(F.sum("bill")).alias("amount_due"),
            report_money(F.sum("shared")).alias("shared_amount"),
        )
    )


def subscriber_bill_movements(wh: Warehouse, cycles: Sequence[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How the bills of successive cycles differ, by subscribers who started, stopped, or pay more, less or the same.

    Every bill is laid beside the subscriber's bill of the cycle before, so all
    changes of a cycle add up to the change of its total. Amounts without a
    subscriber are the movement ``unknown``.
    """
    bills = reduce(
        DataFrame.unionByName,
        [subscriber_monthly_bill(wh, c, rules).select(F.lit(c).alias("cycle"), "sub_id", "bill") for c in cycles],
    )
    earlier = bills.select(following(F.col("cycle"), cycles).alias("cycle"), "sub_id", F.col("bill").alias("before"))
    beside = (
        bills.withColumnRenamed("bill", "after")
        .unionByName(earlier, allowMissingColumns=True)
        .where(F.col("cycle").isin(*cycles[1:]))
        .groupBy("cycle", "sub_id")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )
    movement = (
        F.when(F.col("sub_id").isNull(), "unknown")
        .when(F.col("before").isNull(), "started")
        .when(F.col("after").isNull(), "stopped")
        .when(F.col("after") > F.col("before"), "up")
        .when(F.col("after") < F.col("before"), "down")
        .otherwise("same")
    )
    none = F.lit(0).cast("decimal(31,7)")
    summed = beside.groupBy("cycle", movement.alias("movement")).agg(
        F.count("sub_id").alias("subscribers"),
        report_money(F.sum(F.coalesce("before", none))).alias("bill_before"),
        report_money(F.sum(F.coalesce("after", none))).alias("bill_after"),
    )
    return summed.withColumn("change", report_money(F.col("bill_after") - F.col("bill_before")))


def unclosed_usage_charges(wh: Warehouse, cycles: Sequence[str]) -> DataFrame:
    """Open usage of closed cycles whose subscribers have no closed charge in the cycle: recorded, never billed."""
    of_cycles = F.col("bill_cycle").isin(*cycles)
    usage = (
        wh.table("sub_usage_charge")
        .where(of_cycles)
        .groupBy("bill_cycle", "sub_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("input_time").alias("first_load"),
            F.max("input_time").alias("last_load"),
            report_money(F.sum(charge_total("dom_charge", "ser_charge", "int_charge"))).alias("amount"),
        )
    )
    closed = wh.table("sub_usage_charge_freeze").where(of_cycles).select("bill_cycle", "sub_id").distinct()
    return usage.join(closed, ["bill_cycle", "sub_id"], "left_anti")


def deferred_revenue_movements(wh: Warehouse, cycles: Sequence[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Prepaid money still owed as service at the end of each cycle, and what moved it since the cycle before.

    ``recognised`` became revenue within the cycle; ``other_movements`` (new
    prepayments, refunds, corrections) is what else explains the difference. The
    first cycle has no opening balance. Repeated rows of a load count once.
    """

    def amounts(table: str, recognised: str) -> DataFrame:
        rows = wh.load(table, cycles).distinct()
        return rows.select(
            F.col("input_time").alias("cycle"),
            F.col("province").alias("province_code"),
            classify_product("telecom_service_id", rules).alias("product_code"),
            money_or_zero(recognised).alias("recognised"),
            money_or_zero("end_of_cycle_not_vat").alias("closing"),
        )

    keys = ("province_code", "product_code")
    stacked = amounts("rp_allocate_prepaid", "allocate_value_not_vat").unionByName(amounts("rp_allocate_reserve", "reserve_usage_not_vat"))
    balances = stacked.groupBy("cycle", *keys).agg(*(report_money(F.sum(m)).alias(m) for m in ("recognised", "closing")))
    carried = balances.select(following(F.col("cycle"), cycles).alias("cycle"), *keys, F.col("closing").alias("opening"))
    none = F.lit(0).cast("decimal(31,7)")
    beside = (
        balances.unionByName(carried.where(F.col("cycle").isNotNull()), allowMissingColumns=True)
        .groupBy("cycle", *keys)
        .agg(*(F.coalesce(F.max(m), none).alias(m) for m in ("opening", "recognised", "closing")))
    )
    opening = F.when(F.col("cycle") != cycles[0], F.col("opening"))
    other = report_money(F.col("closing") - opening + F.col("recognised"))
    return beside.select("cycle", *keys, opening.alias("opening"), "recognised", other.alias("other_movements"), "closing")
