"""Checks and profiles of the billing loads the reports read.

Each audit is one or two aggregations over whole tables. Aggregations with a
distinct count let Spark first reduce per (group, value), so a hot contract,
program or copy group is combined map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.functions.money import charge_total, is_numeral, money, money_or_zero, report_money
from revledger.functions.periods import date_from_key
from revledger.plans.daily import contract_load_of_load
from revledger.rules import DEFAULT_RULES, Rules
from revledger.sources.tables import DAILY_TABLES, MONTHLY_TABLES, Warehouse

DAILY_SPAN = (dt.date(2024, 1, 29), dt.date(2024, 4, 2))
MONTHLY_LOADS = ("20240101", "20240201", "20240301")
AUDITED_TABLES = (
    "sub_usage_charge",
    "sub_usage_charge_freeze",
    "sub_promotion_detail",
    "adjustment_detail",
    "collection_management",
    "sub_infrastructure",
    "rp_allocate_prepaid",
    "rp_allocate_reserve",
    "rp_daily_revenue",
    "shop",
)


def _count() -> F.Column:
    return F.count(F.lit(1))


def missing_loads(
    wh: Warehouse,
    daily_span: tuple[dt.date, dt.date] = DAILY_SPAN,
    monthly_loads: tuple[str, ...] = MONTHLY_LOADS,
) -> DataFrame:
    """Expected loads that have no row: a missing load silently reads as empty.

    The loads present in all tables are collected in one aggregation over the
    stacked ``(table_name, input_time)`` pairs, then compared with the
    expected calendar.
    """
    spark = wh.spark
    start, end = daily_span
    one = spark.range(1)
    daily = one.select(
        F.explode(F.array(*[F.lit(t) for t in DAILY_TABLES])).alias("table_name")
    ).select(
        "table_name",
        F.lit("daily").alias("cadence"),
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("d"),
    ).select("table_name", F.date_format("d", "yyyyMMdd").alias("input_time"), "cadence")
    monthly = one.select(
        F.explode(F.array(*[F.lit(t) for t in MONTHLY_TABLES])).alias("table_name")
    ).select(
        "table_name",
        F.explode(F.array(*[F.lit(k) for k in monthly_loads])).alias("input_time"),
        F.lit("monthly").alias("cadence"),
    )
    present = reduce(
        DataFrame.unionByName,
        [
            wh.table(t).select(F.lit(t).alias("table_name"), "input_time")
            for t in DAILY_TABLES + MONTHLY_TABLES
        ],
    ).distinct()
    return daily.unionByName(monthly).join(present, ["table_name", "input_time"], "left_anti")


def load_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows and repeated rows per load of one table.

    Rows are repeats when they agree in every column, NULLs being equal. They
    are told apart by 128 bits of hash, so no whole row is shuffled.
    """
    values = [*df.columns, *(F.col(c).isNull() for c in df.columns)]
    hashes = [F.xxhash64(F.lit(seed), *values).alias(f"_hash_{seed}") for seed in (1, 2)]
    per_row = df.select("input_time", *hashes).groupBy("input_time", "_hash_1", "_hash_2").agg(_count().alias("_n"))
    return per_row.groupBy("input_time").agg(
        F.lit(table_name).alias("table_name"),
        F.sum("_n").alias("rows"),
        _count().alias("distinct_rows"),
    ).select(
        "table_name",
        "input_time",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def snapshot_load_audit(wh: Warehouse, tables: tuple[str, ...] = AUDITED_TABLES) -> DataFrame:
    return reduce(DataFrame.unionByName, [load_profile(wh.table(t), t) for t in tables])


def _usage_amount() -> F.Column:
    return charge_total("dom_charge", "ser_charge", "int_charge")


def late_usage_charges(wh: Warehouse) -> DataFrame:
    """Open charges filed under another cycle than their load's month."""
    usage = wh.table("sub_usage_charge")
    load_month = F.date_format(F.trunc(date_from_key("input_time"), "month"), "yyyyMMdd")
    off = usage.where(F.col("bill_cycle") != load_month)
    return off.groupBy(
        "input_time",
        "bill_cycle",
        F.when(F.col("bill_cycle") < load_month, "late").otherwise("early").alias("direction"),
    ).agg(_count().alias("rows"), report_money(F.sum(_usage_amount())).alias("amount"))


def usage_by_service_cycle(wh: Warehouse) -> DataFrame:
    usage = wh.table("sub_usage_charge")
    bad = reduce(
        lambda a, b: a | b,
        [F.col(c).isNotNull() & ~F.coalesce(is_numeral(c), F.lit(False)) for c in ("dom_charge", "ser_charge", "int_charge")],
    )
    return usage.groupBy("input_time", "telecom_service_id", "bill_cycle").agg(
        _count().alias("rows"),
        F.countDistinct("sub_id").alias("subscribers"),
        F.countDistinct("contract_id").alias("contracts"),
        report_money(F.sum(money_or_zero("dom_charge"))).alias("dom"),
        report_money(F.sum(money_or_zero("ser_charge"))).alias("ser"),
        report_money(F.sum(money_or_zero("int_charge"))).alias("int"),
        F.count(F.when(bad, 1)).alias("bad_money"),
    )


def unknown_service_charges(wh: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Closed charges of services outside the reported products."""
    freeze = wh.table("sub_usage_charge_freeze")
    unknown = ~F.coalesce(F.col("telecom_service_id").isin(*rules.reported_services), F.lit(False))
    return (
        freeze.where(unknown)
        .groupBy("input_time", "bill_cycle", "telecom_service_id")
        .agg(
            _count().alias("rows"),
            F.countDistinct("sub_id").alias("subscribers"),
            report_money(F.sum(charge_total("dom_charge", "ser_charge"))).alias("amount"),
        )
    )


def charges_without_infrastructure(wh: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Leased-line charges whose subscriber has no record in the same daily load."""
    usage = wh.table("sub_usage_charge").where(
        F.col("telecom_service_id").isin(*rules.leased_line_services)
    )
    infra = wh.table("sub_infrastructure").select("input_time", "sub_id")
    per_sub = usage.groupBy("input_time", "sub_id").agg(
        _count().alias("rows"), F.sum(_usage_amount()).alias("amount")
    )
    return per_sub.join(infra, ["input_time", "sub_id"], "left_anti").select(
        "input_time", "sub_id", "rows", report_money(F.col("amount")).alias("amount")
    )


def charges_without_active_contract(wh: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel charges whose contract has no active row in the daily report's contract load.

    A load ``d`` is read by the run of ``d + 1``, which takes the contract load
    of the first day of the month before its own month.
    """
    usage = wh.table("sub_usage_charge").where(
        F.col("telecom_service_id").isin(*rules.channel_services)
    )
    per_contract = usage.groupBy("input_time", "contract_id").agg(
        _count().alias("rows"), F.sum(_usage_amount()).alias("amount")
    ).withColumn("contract_load", contract_load_of_load(F.col("input_time")))
    active = wh.table("collection_management").where(
        F.col("status") == rules.active_status
    ).select(F.col("input_time").alias("contract_load"), "contract_id")
    return per_contract.join(active, ["contract_load", "contract_id"], "left_anti").select(
        "input_time", "contract_id", "rows", report_money(F.col("amount")).alias("amount")
    )


def duplicate_active_contracts(wh: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    active = wh.table("collection_management").where(F.col("status") == rules.active_status)
    return (
        active.groupBy("input_time", "contract_id")
        .agg(
            _count().alias("active_rows"),
            F.countDistinct("pay_area_code").alias("pay_areas"),
            F.countDistinct("applied_cycle").alias("cycles"),
        )
        .where(F.col("active_rows") >= 2)
    )


def adjustment_reason_summary(wh: Warehouse) -> DataFrame:
    """Corrections per load, cycle and reason; copies of an adjustment count once.

    Rows equal in (input_time, adjustment_id) are copies of one adjustment, so
    grouping on those keys yields the distinct rows.
    """
    adj = wh.table("adjustment_detail")
    distinct = adj.groupBy("input_time", "adjustment_id", "bill_cycle", "reason_id", "amount").agg(
        _count().alias("_n")
    )
    amt = money("amount")
    return distinct.groupBy("input_time", "bill_cycle", "reason_id").agg(
        F.countDistinct("adjustment_id").alias("adjustments"),
        F.sum("_n").alias("rows"),
        report_money(F.coalesce(F.sum(F.when(amt < 0, amt)), F.lit(0))).alias("credits"),
        report_money(F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0))).alias("debits"),
        report_money(F.coalesce(F.sum(amt), F.lit(0))).alias("net"),
    )


def promotion_program_summary(wh: Warehouse) -> DataFrame:
    promo = wh.table("sub_promotion_detail")
    return promo.groupBy("input_time", "bill_cycle", "prom_program_code").agg(
        _count().alias("rows"),
        F.countDistinct("sub_id").alias("subscribers"),
        report_money(F.coalesce(F.sum(money("amount")), F.lit(0))).alias("amount"),
        F.count(F.when(money("amount").isNull(), 1)).alias("bad_amounts"),
    )


def prepaid_allocation_by_program(wh: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    prepaid = wh.table("rp_allocate_prepaid")
    return prepaid.groupBy("input_time", "bill_cycle", "prepaid_code").agg(
        _count().alias("rows"),
        F.countDistinct("sub_id").alias("subscribers"),
        report_money(F.sum(money_or_zero("allocate_value_not_vat"))).alias("allocated"),
        F.count(F.when(F.col("status") == rules.active_status, 1)).alias("active_rows"),
    )


def subscriber_allocation_mismatch(wh: Warehouse) -> DataFrame:
    """Subscribers whose prepaid and reserve rows disagree or are one-sided.

    Both sides are stacked and grouped once per (load, subscriber); no join.
    """
    cols = ("input_time", "sub_id", "province", "telecom_service_id")
    stacked = (
        wh.table("rp_allocate_prepaid").select(*cols, F.lit(1).alias("p"), F.lit(0).alias("r"))
    ).unionByName(
        wh.table("rp_allocate_reserve").select(*cols, F.lit(0).alias("p"), F.lit(1).alias("r"))
    )
    return stacked.groupBy("input_time", "sub_id").agg(
        F.sum("p").cast("long").alias("prepaid_rows"),
        F.sum("r").cast("long").alias("reserve_rows"),
        (F.countDistinct("province") >= 2).alias("province_conflict"),
        (F.countDistinct("telecom_service_id") >= 2).alias("service_conflict"),
    )


def top_contracts_by_charges(wh: Warehouse, cycle: str, top: int = 20) -> DataFrame:
    """The ``top`` contracts by closed usage of a cycle.

    ``orderBy(...).limit(top)`` is planned as a per-partition top-k followed by
    a merge of ``top`` rows per partition, never a global sort.
    """
    from pyspark.sql import Window

    freeze = wh.load("sub_usage_charge_freeze", cycle).where(
        (F.col("bill_cycle") == cycle) & F.col("contract_id").isNotNull()
    )
    per_contract = freeze.groupBy("contract_id").agg(
        F.sum(charge_total("dom_charge", "ser_charge")).alias("amount"), _count().alias("rows")
    )
    best = per_contract.orderBy(F.desc("amount"), F.asc("contract_id")).limit(top)
    w = Window.orderBy(F.desc("amount"), F.asc("contract_id"))
    return best.select(
        F.row_number().over(w).alias("rank"),
        "contract_id",
        report_money(F.col("amount")).alias("amount"),
        "rows",
    )


def approx_distinct_subscribers(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct subscribers per load and service."""
    usage = wh.table("sub_usage_charge")
    return usage.groupBy("input_time", "telecom_service_id").agg(
        F.approx_count_distinct("sub_id", rsd).cast("double").alias("subscribers")
    )


def approx_charge_quantiles(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of per-row usage charges per service.

    ``percentile_approx`` keeps a mergeable summary per group whose rank error
    is at most ``n / accuracy``; each result is one of the group's values.
    """
    usage = wh.table("sub_usage_charge").select("telecom_service_id", _usage_amount().alias("amount"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return usage.groupBy("telecom_service_id").agg(_count().alias("rows"), q.alias("_q")).select(
        "telecom_service_id",
        "rows",
        *[report_money(F.col("_q")[i]).alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )
