"""Net shop sale revenue.

A sale line counts when it is completed (status ``3``), its accounting code is
on the allow-list (by prefix), its shop has a row in the shop load of the same
day, and a catalog row lists the code. Each (line, shop row, catalog row)
match counts, so a code listed by two products counts twice. The line's net
amount is ``amount - discount - vat_amount``, where the discount is the
recorded taxed discount or else the untaxed discount grossed up by the VAT
percentage and rounded to a multiple of 2.

Lines are matched to the catalog first, through its exploded code lists, an
equality join instead of a nested loop over every (line, product). Spark
broadcasts the lists while their size allows it. Lines are then reduced per
(load, shop, transaction date, product) before the shop join, so the flagship
shop reaches the shuffle as one row per map task and group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.functions.codes import has_prefix
from revledger.functions.money import (
    effective_discount,
    money,
    money_or_zero,
    net_sale_amount,
    report_money,
)
from revledger.functions.periods import Periods, date_from_key
from revledger.operators.catalog import code_map
from revledger.rules import DEFAULT_RULES, Rules
from revledger.sources.tables import Warehouse

KEYS = ("date", "province_code", "product_code")


def line_discount(rules: Rules = DEFAULT_RULES) -> Column:
    return effective_discount(
        "discount_amount_tax", "discount_amount", "price_vat", rules.discount_step
    )


def line_net(rules: Rules = DEFAULT_RULES) -> Column:
    return net_sale_amount("amount", line_discount(rules), "vat_amount")


def with_net_amount(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``discount`` and ``net_amount`` to sale lines."""
    return lines.withColumn("discount", line_discount(rules)).withColumn(
        "net_amount", net_sale_amount("amount", F.col("discount"), "vat_amount")
    )


def reportable(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed lines with an allowed accounting code."""
    return lines.where(
        (F.col("sale_trans_status") == rules.completed_sale_status)
        & has_prefix("accounting_code", rules.sale_code_prefixes)
    )


def catalog_codes(catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``(accounting_code, product_code)`` per listing."""
    return code_map(catalog, rules.code_separator).select("accounting_code", "product_code")


def matched_lines(
    lines: DataFrame, shops: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Every counted (line, shop row, catalog row) match, one row each.

    Columns: ``input_time, sale_trans_detail_id, shop_id, staff_id,
    sale_trans_id, date, province_code, product_code, net_amount``. Lines
    match shop rows of their own ``input_time``.
    """
    l = reportable(lines, rules).select(
        "input_time",
        "sale_trans_detail_id",
        "sale_trans_id",
        "shop_id",
        "staff_id",
        "accounting_code",
        date_from_key("sale_trans_date").alias("date"),
        line_net(rules).alias("net_amount"),
    )
    s = shops.select("input_time", "shop_id", F.col("province").alias("province_code"))
    return (
        l.join(catalog_codes(catalog, rules), "accounting_code")
        .join(s, ["input_time", "shop_id"])
        .drop("accounting_code")
    )


def sale_revenue_by_load(
    lines: DataFrame,
    shops: DataFrame,
    catalog: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sale revenue per (input_time, date, province_code, product_code)."""
    per_shop = (
        reportable(lines, rules)
        .select(
            "input_time",
            "shop_id",
            "accounting_code",
            date_from_key("sale_trans_date").alias("date"),
            line_net(rules).alias("net_amount"),
        )
        .join(catalog_codes(catalog, rules), "accounting_code")
        .groupBy("input_time", "shop_id", "date", "product_code")
        .agg(F.sum("net_amount").alias("revenue"))
    )
    s = shops.select("input_time", "shop_id", F.col("province").alias("province_code"))
    return (
        per_shop.join(s, ["input_time", "shop_id"])
        .groupBy("input_time", *KEYS)
        .agg(F.sum("revenue").alias("revenue"))
    )


def _report(df: DataFrame, *extra: str) -> DataFrame:
    return df.select(*extra, *KEYS, report_money(F.col("revenue")).alias("revenue"))


def sale_revenue(wh: Warehouse, as_of: dt.date | str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The sale revenue report of one run date (yesterday's sale and shop loads)."""
    d = Periods.of(as_of).prev_day
    rows = sale_revenue_by_load(
        wh.load("rp_daily_revenue", d), wh.load("shop", d), wh.table("product_catalog"), rules
    )
    return _report(rows)


def sale_revenue_of_loads(
    lines: DataFrame, shops: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sale revenue per ``load_date`` and group for every load in ``lines``."""
    rows = sale_revenue_by_load(lines, shops, catalog, rules)
    return rows.select(
        date_from_key("input_time").alias("load_date"),
        *KEYS,
        report_money(F.col("revenue")).alias("revenue"),
    )


def sale_revenue_all_loads(wh: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sale revenue per load and group over every load, in one pass."""
    return sale_revenue_of_loads(
        wh.table("rp_daily_revenue"), wh.table("shop"), wh.table("product_catalog"), rules
    )


def sale_revenue_merged(wh: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sale revenue by transaction date over all loads (late lines included)."""
    return _report(
        sale_revenue_all_loads(wh, rules).groupBy(*KEYS).agg(F.sum("revenue").alias("revenue"))
    )


def reportable_sale_lines(wh: Warehouse, load: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The (line, shop row, catalog row) matches the report sums for one load."""
    m = matched_lines(
        wh.load("rp_daily_revenue", load), wh.load("shop", load), wh.table("product_catalog"), rules
    )
    return m.select(
        "sale_trans_detail_id",
        "shop_id",
        "date",
        "province_code",
        "product_code",
        report_money(F.col("net_amount")).alias("net_amount"),
    )


def sale_line_net_amount(wh: Warehouse, load: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Discount and net amount of every line of one load, one row per line id.

    Repeated exports of a line are identical, so the maximum picks their
    common value.
    """
    lines = wh.load("rp_daily_revenue", load)
    return lines.groupBy("sale_trans_detail_id").agg(
        report_money(F.max(line_discount(rules))).alias("discount"),
        report_money(F.max(line_net(rules))).alias("net_amount"),
    )


def sale_revenue_month_to_date(merged: DataFrame) -> DataFrame:
    """Running month-to-date revenue per province and product, by date.

    A range frame over the day number sums the rows of the same month up to
    the row's date; partitions are (province, product, month), which are small
    (at most 31 rows).
    """
    from pyspark.sql import Window

    rows = merged.where(F.col("date").isNotNull()).withColumn("_month", F.trunc("date", "month"))
    w = (
        Window.partitionBy("province_code", "product_code", "_month")
        .orderBy(F.unix_date("date"))
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return rows.select(
        *KEYS,
        "revenue",
        report_money(F.sum("revenue").over(w)).alias("month_to_date"),
    )


def shop_sale_revenue(wh: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sale revenue per (date, shop, product) over all loads.

    Matches are counted before the shop join: lines are reduced per (load,
    shop, date, product) and multiplied by the number of rows their shop has
    in that load, which equals counting every (line, shop row) match.
    """
    per_shop = (
        reportable(wh.table("rp_daily_revenue"), rules)
        .select(
            "input_time",
            "shop_id",
            "accounting_code",
            date_from_key("sale_trans_date").alias("date"),
            line_net(rules).alias("net_amount"),
        )
        .join(catalog_codes(wh.table("product_catalog"), rules), "accounting_code")
        .groupBy("input_time", "shop_id", "date", "product_code")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("revenue"))
    )
    shop_rows = wh.table("shop").groupBy("input_time", "shop_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_shop.join(shop_rows, ["input_time", "shop_id"])
        .groupBy("date", "shop_id", "product_code")
        .agg(
            F.sum(F.col("lines") * F.col("_rows")).alias("lines"),
            report_money(F.sum(F.col("revenue") * F.col("_rows").cast("decimal(10,0)"))).alias("revenue"),
        )
    )


def staff_sale_revenue(wh: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed sales per (date, staff) over all loads, each line once.

    No catalog or allow-list filter applies; lines need a known shop. Lines
    are first reduced per (load, shop, date, staff, transaction), so a
    flagship shop meets the shop check as one row per transaction.
    """
    lines = wh.table("rp_daily_revenue").where(
        F.col("sale_trans_status") == rules.completed_sale_status
    )
    shops = wh.table("shop").select("input_time", "shop_id")
    per_transaction = lines.groupBy(
        "input_time",
        "shop_id",
        date_from_key("sale_trans_date").alias("date"),
        "staff_id",
        "sale_trans_id",
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum(line_net(rules)).alias("revenue"))
    known = per_transaction.join(shops, ["input_time", "shop_id"], "left_semi")
    return known.groupBy("date", "staff_id").agg(
        F.sum("lines").alias("lines"),
        F.countDistinct("sale_trans_id").alias("transactions"),
        report_money(F.sum("revenue")).alias("revenue"),
    )


def sales_unknown_shop(wh: Warehouse) -> DataFrame:
    """Lines whose shop has no row in the shop load of the same day.

    Lines are reduced per (load, shop) before the check, so each shop is one
    row whatever its number of lines.
    """
    shops = wh.table("shop").select("input_time", "shop_id")
    per_shop = (
        wh.table("rp_daily_revenue")
        .groupBy("input_time", "shop_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(money_or_zero("amount")).alias("amount"))
    )
    return per_shop.join(shops, ["input_time", "shop_id"], "left_anti").select(
        "input_time", "shop_id", "lines", report_money(F.col("amount")).alias("amount")
    )


def sales_unmatched_code(wh: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Allowed codes on completed lines that no catalog row lists."""
    codes = code_map(wh.table("product_catalog"), rules.code_separator).select("accounting_code")
    return (
        reportable(wh.table("rp_daily_revenue"), rules)
        .select("accounting_code", money_or_zero("amount").alias("amount"))
        .join(codes, "accounting_code", "left_anti")
        .groupBy("accounting_code")
        .agg(F.count(F.lit(1)).alias("lines"), report_money(F.sum("amount")).alias("amount"))
    )


def discount_fallback_audit(wh: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How each load's discounts were determined: recorded, fallback, masked."""
    lines = wh.table("rp_daily_revenue")
    recorded = money("discount_amount_tax")
    untaxed = money("discount_amount")
    is_rec = recorded.isNotNull()
    masked = is_rec & (recorded == 0) & untaxed.isNotNull() & (untaxed != 0)
    return lines.groupBy("input_time").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_rec, 1)).alias("recorded_lines"),
        F.count(F.when(~is_rec, 1)).alias("fallback_lines"),
        F.count(F.when(masked, 1)).alias("masked_lines"),
        report_money(F.coalesce(F.sum(recorded), F.lit(0))).alias("recorded_discount"),
        report_money(F.coalesce(F.sum(F.when(~is_rec, line_discount(rules))), F.lit(0))).alias(
            "fallback_discount"
        ),
    )


def late_sale_arrivals(wh: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines per load by days between transaction date and load date."""
    lines = wh.table("rp_daily_revenue")
    lag = F.datediff(date_from_key("input_time"), date_from_key("sale_trans_date"))
    return lines.groupBy("input_time", lag.cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("sale_trans_status") == rules.completed_sale_status, 1)).alias(
            "completed_lines"
        ),
    )


def late_sale_revenue(wh: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per transaction date, the sale revenue that arrived after its first load.

    ``first_load`` is the earliest load with counted revenue for the date;
    ``late_revenue`` sums the revenue of later loads and ``late_loads``
    counts them. Lines without a valid transaction date form one NULL row.
    """
    from pyspark.sql import Window

    per_load = (
        sale_revenue_all_loads(wh, rules)
        .groupBy("date", "load_date")
        .agg(F.sum("revenue").alias("revenue"))
    )
    first = F.min("load_date").over(Window.partitionBy("date"))
    marked = per_load.withColumn("_first", first)
    late = F.col("load_date") > F.col("_first")
    return marked.groupBy("date").agg(
        F.min("_first").alias("first_load"),
        report_money(F.sum("revenue")).alias("revenue"),
        report_money(F.coalesce(F.sum(F.when(late, F.col("revenue"))), F.lit(0))).alias("late_revenue"),
        F.count(F.when(late, 1)).alias("late_loads"),
    )
