"""Subscriber, contract and shop dimensions across loads.

Histories are gaps-and-islands over each key's loads: a window per key
(bounded by the number of loads) flags where the value changes, a running sum
of the flags numbers the runs, and one aggregation per run gives its bounds.
Current-state dimensions are maintained by merging loads oldest first into a
versioned table (:class:`~revledger.sources.versioned.VersionedTable`).
"""

from __future__ import annotations

import calendar
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.money import charge_total, gross_up, report_money
from revledger.functions.periods import date_from_key
from revledger.operators.attribution import active_contracts
from revledger.operators.latest import latest_per_key
from revledger.plans import sale
from revledger.rules import DEFAULT_RULES, Rules
from revledger.sources.tables import Warehouse
from revledger.sources.versioned import VersionedTable


def resolved_per_load(infra: DataFrame) -> DataFrame:
    """``(input_time, sub_id, sub_infrastructure_id, province)``: each load's latest row."""
    return latest_per_key(infra, ["input_time", "sub_id"], "sub_infrastructure_id", ["province"])


def value_runs(df: DataFrame, key: str, load: str, value: str) -> DataFrame:
    """Runs of equal ``value`` (NULL equal to NULL) over each key's loads.

    Returns ``key, value, valid_from, valid_to, last_seen`` with dates; loads
    missing for a key do not break its run.
    """
    by_load = Window.partitionBy(key).orderBy(load)
    flagged = df.select(key, load, value).withColumn(
        "_new",
        F.when(F.lag(value).over(by_load).eqNullSafe(F.col(value)) & F.lag(load).over(by_load).isNotNull(), 0).otherwise(1),
    )
    numbered = flagged.withColumn(
        "_run", F.sum("_new").over(by_load.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = numbered.groupBy(key, "_run").agg(
        F.first(value).alias(value), F.min(load).alias("_from"), F.max(load).alias("_last")
    )
    nxt = Window.partitionBy(key).orderBy("_run")
    return runs.select(
        key,
        value,
        date_from_key("_from").alias("valid_from"),
        date_from_key(F.lead("_from").over(nxt)).alias("valid_to"),
        date_from_key("_last").alias("last_seen"),
    )


def infrastructure_province_history(wh: Warehouse) -> DataFrame:
    resolved = resolved_per_load(wh.table("sub_infrastructure"))
    return value_runs(resolved, "sub_id", "input_time", "province").select(
        "sub_id", "province", "valid_from", "valid_to"
    )


def shop_dimension_history(wh: Warehouse) -> DataFrame:
    return value_runs(wh.table("shop"), "shop_id", "input_time", "province")


def shop_province_moves(wh: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Province runs of every shop whose province changed, with the sale revenue of each run.

    A run is a span of a shop's loads with one province, as in the shop
    history; a shop with more than one run has moved. The shop's sale revenue
    of each load (the completed, allow-listed, catalog-matched lines the sale
    report counts, every catalog match included) is booked to the run holding
    that load, which shows how much revenue the shop carried under each
    province. Lines are reduced per (load, shop) before any join, so a shop
    holding a large share of the lines stays one row per load.

    Columns: ``shop_id, province, valid_from, valid_to, sale_loads, revenue``.
    """
    shops = wh.table("shop").select("input_time", "shop_id", "province")
    runs = value_runs(shops, "shop_id", "input_time", "province")
    moved_shops = runs.groupBy("shop_id").agg(F.count(F.lit(1)).alias("_runs")).where(F.col("_runs") > 1)
    moved = runs.join(moved_shops.select("shop_id"), "shop_id")
    per_load = (
        sale.reportable(wh.table("rp_daily_revenue"), rules)
        .select("input_time", "shop_id", "accounting_code", sale.line_net(rules).alias("net_amount"))
        .join(sale.catalog_codes(wh.table("product_catalog"), rules), "accounting_code")
        .groupBy("input_time", "shop_id")
        .agg(F.sum("net_amount").alias("revenue"))
    )
    booked = per_load.join(shops, ["input_time", "shop_id"]).select(
        "shop_id", date_from_key("input_time").alias("load_date"), "revenue"
    )
    r, b = moved.alias("r"), booked.alias("b")
    in_run = (
        (F.col("r.shop_id") == F.col("b.shop_id"))
        & (F.col("b.load_date") >= F.col("r.valid_from"))
        & (F.col("r.valid_to").isNull() | (F.col("b.load_date") < F.col("r.valid_to")))
    )
    return (
        r.join(b, in_run, "left")
        .groupBy(F.col("r.shop_id"), F.col("r.province"), F.col("r.valid_from"), F.col("r.valid_to"))
        .agg(
            F.countDistinct("b.load_date").alias("sale_loads"),
            report_money(F.coalesce(F.sum("b.revenue"), F.lit(0))).alias("revenue"),
        )
        .select("shop_id", "province", "valid_from", "valid_to", "sale_loads", "revenue")
    )


def infrastructure_moves(wh: Warehouse, before: str, after: str) -> DataFrame:
    """Subscribers present in both loads whose resolved province differs."""
    infra = wh.table("sub_infrastructure")
    b = latest_per_key(
        infra.where(F.col("input_time") == before), ["sub_id"], "sub_infrastructure_id", ["province"]
    ).select("sub_id", F.col("sub_infrastructure_id").alias("id_before"), F.col("province").alias("province_before"))
    a = latest_per_key(
        infra.where(F.col("input_time") == after), ["sub_id"], "sub_infrastructure_id", ["province"]
    ).select("sub_id", F.col("sub_infrastructure_id").alias("id_after"), F.col("province").alias("province_after"))
    return (
        b.join(a, "sub_id")
        .where(~F.col("province_before").eqNullSafe(F.col("province_after")))
        .select("sub_id", "province_before", "province_after", "id_before", "id_after")
    )


def subscriber_province_moves_revenue(
    wh: Warehouse, cycles: Iterable[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Subscribers whose province changed between two closes, with the leased-line usage of both.

    A close takes a subscriber's province from the infrastructure load of the
    month's last day; closes whose load lacks the subscriber are skipped. Usage
    is what the close books before rounding: grossed up, and counted once for
    each active contract row of the cycle. Charges are cut down to subscribers
    that moved and summed per contract before the contract join.
    """
    cycles = list(cycles)
    month_ends = [f"{c[:6]}{calendar.monthrange(int(c[:4]), int(c[4:6]))[1]}" for c in cycles]
    infra = wh.table("sub_infrastructure").where(F.col("input_time").isin(*month_ends) & F.col("sub_id").isNotNull())
    provinces = resolved_per_load(infra).withColumn("cycle", F.concat(F.substring("input_time", 1, 6), F.lit("01")))
    by_close = Window.partitionBy("sub_id").orderBy("cycle")
    moves = provinces.select(
        "sub_id",
        F.lag("cycle").over(by_close).alias("cycle_before"),
        F.col("cycle").alias("cycle_after"),
        F.lag("province").over(by_close).alias("province_before"),
        F.col("province").alias("province_after"),
    ).where(F.col("cycle_before").isNotNull() & ~F.col("province_before").eqNullSafe(F.col("province_after")))

    of_close = F.col("input_time").isin(*cycles)
    copies = (
        active_contracts(wh.table("collection_management"), rules)
        .where(of_close & (F.col("applied_cycle") == F.col("input_time")))
        .groupBy("input_time", "contract_id")
        .agg(F.count(F.lit(1)).cast("decimal(10,0)").alias("copies"))
    )
    usage = (
        wh.table("sub_usage_charge_freeze")
        .where(of_close & (F.col("bill_cycle") == F.col("input_time")) & F.col("telecom_service_id").isin(*rules.leased_line_services))
        .join(moves.select("sub_id"), "sub_id", "left_semi")
        .groupBy("sub_id", "input_time", "contract_id")
        .agg(F.sum(gross_up(charge_total("dom_charge", "ser_charge"), rules.gross_up)).cast("decimal(27,7)").alias("amount"))
        .join(copies, ["input_time", "contract_id"], "left")
        .groupBy("sub_id", "input_time")
        .agg(F.sum(F.col("amount") * F.coalesce("copies", F.lit(1).cast("decimal(10,0)"))).alias("amount"))
    )
    out = moves
    for side in ("before", "after"):
        booked = usage.select("sub_id", F.col("input_time").alias(f"cycle_{side}"), F.col("amount").alias(f"_{side}"))
        out = out.join(booked, ["sub_id", f"cycle_{side}"], "left")
    return out.select(
        "sub_id",
        "cycle_before",
        "cycle_after",
        "province_before",
        "province_after",
        *[report_money(F.coalesce(f"_{side}", F.lit(0))).alias(f"usage_{side}") for side in ("before", "after")],
    )


def infrastructure_id_order_conflicts(wh: Warehouse, load: str) -> DataFrame:
    """Subscribers whose largest version id is not their latest created version."""
    infra = wh.load("sub_infrastructure", load)
    picked = infra.groupBy("sub_id").agg(
        F.max(F.struct("sub_infrastructure_id", "province")).alias("by_id"),
        F.max(F.struct("create_date", "sub_infrastructure_id", "province")).alias("by_time"),
    )
    return picked.where(
        F.col("by_id.sub_infrastructure_id") != F.col("by_time.sub_infrastructure_id")
    ).select(
        "sub_id",
        F.col("by_id.sub_infrastructure_id").alias("id_by_id"),
        F.col("by_time.sub_infrastructure_id").alias("id_by_time"),
        F.col("by_id.province").alias("province_by_id"),
        F.col("by_time.province").alias("province_by_time"),
        (~F.col("by_id.province").eqNullSafe(F.col("by_time.province"))).alias("province_differs"),
    )


def _loads(df: DataFrame) -> list[str]:
    """Distinct load keys of a table: one small row per load."""
    return sorted(r[0] for r in df.select("input_time").distinct().collect() if r[0] is not None)


def merge_loads(
    table: VersionedTable,
    source: DataFrame,
    key: str,
    per_load: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert each load of ``source`` into ``table`` by ``key``, oldest first.

    ``per_load(rows_of_one_load)`` gives the load's record per key, with the
    load in ``last_load``. A stored record is replaced only by a record of the
    same or a later load, so the table always equals applying every merged
    load in date order, even when an older load arrives after newer ones. A
    load whose merge was recorded is skipped: rerunning changes nothing.
    """
    applied = table.applied()
    for load in _loads(source):
        if load in applied:
            continue
        records = per_load(source.where(F.col("input_time") == load))
        current = table.read(records.schema)
        if current is None:
            merged = records
        else:
            c, r = current.alias("c"), records.alias("r")
            newer = F.col("r.last_load").isNotNull() & (
                F.col("c.last_load").isNull() | (F.col("r.last_load") >= F.col("c.last_load"))
            )
            # Null-safe, so a NULL key keeps one record like any other key.
            merged = c.join(r, F.col(f"c.{key}").eqNullSafe(F.col(f"r.{key}")), "full_outer").select(
                F.coalesce(F.col(f"r.{key}"), F.col(f"c.{key}")).alias(key),
                *[
                    F.when(newer, F.col(f"r.{name}")).otherwise(F.col(f"c.{name}")).alias(name)
                    for name in records.columns
                    if name != key
                ],
            )
        table.write(merged, applied_key=load)
    return table.read()


def infrastructure_dimension_upsert(wh: Warehouse, target: str) -> DataFrame:
    def records(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, ["sub_id"], "sub_infrastructure_id", ["province", "input_time"]).select(
            "sub_id", "sub_infrastructure_id", "province", F.col("input_time").alias("last_load")
        )

    table = VersionedTable(wh.spark, target)
    return merge_loads(table, wh.table("sub_infrastructure"), "sub_id", records)


def contract_dimension_upsert(wh: Warehouse, target: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    def records(rows: DataFrame) -> DataFrame:
        active = F.col("status") == rules.active_status
        return rows.groupBy("contract_id").agg(
            F.first("input_time").alias("last_load"),
            F.coalesce(F.max(active), F.lit(False)).alias("active"),
            F.array_sort(F.collect_set(F.when(active, F.col("pay_area_code")))).alias("pay_areas"),
        )

    table = VersionedTable(wh.spark, target)
    return merge_loads(table, wh.table("collection_management"), "contract_id", records)
