"""Estimate of a month's close while the month is still running.

The last close says how much each product earns. The open usage in the daily
loads says where it is earned and whether the running month is ahead of the
last one. Few charges make up a province's close, so its last value alone is
noisy; the estimate is the mean of

* the key's revenue in the last close, and
* the product's revenue in the last close, times its open usage a load of this
  month over that of last month, times the key's share of the product's open
  usage in both months.

Products without open usage in both months keep their last close.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.periods import Periods, as_date, is_date_key, key_of, parse_key
from revledger.plans.daily import daily_service_revenue_by_load
from revledger.plans.monthly import CYCLE_FACTS, KEYS, monthly_close
from revledger.rules import DEFAULT_RULES, Rules
from revledger.sources.tables import Warehouse

MONTHLY_FACTS = (*CYCLE_FACTS, "rp_allocate_prepaid", "rp_allocate_reserve")


def _loads(wh: Warehouse, tables: tuple[str, ...], start: str, end: str) -> list[str]:
    """Keys of the tables' loads from ``start`` up to, but not including, ``end``: one a day or month."""
    keys = reduce(DataFrame.unionByName, [wh.table(t).select("input_time") for t in tables])
    wanted = keys.where((F.col("input_time") >= start) & (F.col("input_time") < end) & is_date_key("input_time"))
    return sorted(r[0] for r in wanted.distinct().collect())


def monthly_close_estimate(wh: Warehouse, as_of: dt.date | str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``province_code, product_code, estimate`` of the close of the month that ``as_of`` lies in.

    One row for each key of any earlier close. Only daily loads before ``as_of``
    and monthly loads of earlier months are read. Where no month was closed
    before, the result is empty.
    """
    month = Periods.of(as_of).month_start
    closed = _loads(wh, MONTHLY_FACTS, "", month)
    # A close runs in the month after the one it covers.
    runs = [parse_key(load).replace(day=1) + dt.timedelta(days=31) for load in closed] or [as_date(as_of)]
    closes = reduce(DataFrame.unionByName, [monthly_close(wh, run, rules) for run in runs])
    last = F.col("date") == Periods.of(runs[-1]).prev_month_start_date
    revenue = F.col("revenue").cast("double")
    keys = closes.groupBy(*KEYS).agg(F.coalesce(F.sum(F.when(last, revenue)), F.lit(0.0)).alias("closed"))

    loads = _loads(wh, ("sub_usage_charge",), Periods.of(as_of).prev_month_start, key_of(as_date(as_of)))
    now = sum(load >= month for load in loads)
    before = len(loads) - now
    usage = daily_service_revenue_by_load(
        wh.load("sub_usage_charge", loads),
        wh.load("sub_infrastructure", loads),
        wh.load("collection_management", closed),
        rules,
    )
    this_month = F.col("date") >= parse_key(month)
    usage = usage.groupBy(*(F.col(k).alias(f"usage_{k}") for k in KEYS)).agg(
        F.sum(F.when(this_month, revenue).otherwise(0.0)).alias("now"),
        F.sum(F.when(~this_month, revenue).otherwise(0.0)).alias("before"),
    )
    same_key = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"usage_{k}")) for k in KEYS))

    def of_product(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("product_code"))

    pace = (of_product("now") * before) / (of_product("before") * now) if now and before else F.lit(None)
    share = (F.col("now") + F.col("before")) / (of_product("now") + of_product("before"))
    known = (of_product("now") > 0) & (of_product("before") > 0)
    by_usage = F.when(known, of_product("closed") * pace * share)
    return (
        keys.join(usage, same_key, "left")
        .fillna(0.0, ["now", "before"])
        .select(*KEYS, ((F.col("closed") + F.coalesce(by_usage, "closed")) / 2).alias("estimate"))
    )
