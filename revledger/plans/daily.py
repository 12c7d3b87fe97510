"""Provisional daily service revenue.

For the run date ``as_of`` the report reads yesterday's usage load ``d``:

* leased line (service 5): charges of the open cycle (first day of
  ``as_of``'s month), attributed to the province of the subscriber's latest
  infrastructure record in load ``d``, product ``01``;
* private channel (services 11, 12, 29): charges of any cycle, copied once per
  active row of the paying contract in the contract load of the previous
  month, attributed to the first four characters of its pay area, product
  ``02``; a charge without an active contract keeps one copy with no province.

Usage rows are reduced to one amount per subscriber (leased line) or per
contract (channel) before they meet the dimension, so a contract or
subscriber that owns a large share of the charges arrives at the join as a
single row per map task; decimal sums make this exact. The load is scanned
once for both branches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.functions.money import charge_total, report_money
from revledger.functions.periods import Periods, date_from_key
from revledger.functions.codes import area_prefix
from revledger.operators.attribution import active_contracts
from revledger.operators.latest import latest_per_key
from revledger.rules import DEFAULT_RULES, Rules
from revledger.sources.tables import Warehouse

REPORT_COLUMNS = ("date", "province_code", "product_code", "revenue")

USAGE_COLUMNS = (
    "input_time",
    "sub_id",
    "contract_id",
    "telecom_service_id",
    "bill_cycle",
    "dom_charge",
    "ser_charge",
    "int_charge",
)


def usage_amount() -> Column:
    """Daily usage amount: domestic + service + international charges."""
    return charge_total("dom_charge", "ser_charge", "int_charge")


def _run_date(load: Column) -> Column:
    return F.date_add(date_from_key(load), 1)


def open_cycle_of_load(load: Column) -> Column:
    """Open billing cycle of the run that reads ``load``: its run month's first day."""
    return F.date_format(F.trunc(_run_date(load), "month"), "yyyyMMdd")


def contract_load_of_load(load: Column) -> Column:
    """Contract load of the run that reads ``load``: first day of the month before."""
    return F.date_format(F.add_months(F.trunc(_run_date(load), "month"), -1), "yyyyMMdd")


def latest_infrastructure(infra: DataFrame, keys: tuple[str, ...] = ("sub_id",)) -> DataFrame:
    """Each subscriber's record with the largest ``sub_infrastructure_id``."""
    return latest_per_key(infra, list(keys), "sub_infrastructure_id", ["province"])


def _charges_by_key(usage: DataFrame, rules: Rules, cycle: str | None, contract_load: str | None) -> DataFrame:
    """Daily amounts reduced per (load, product, key) in one scan and one shuffle.

    The key is the subscriber for leased-line rows (of the open cycle) and the
    paying contract for channel rows (any cycle); other services are dropped.
    Both branches read this one aggregate, so Spark reuses its exchange.
    """
    cyc = F.lit(cycle) if cycle is not None else open_cycle_of_load(F.col("input_time"))
    load = F.lit(contract_load) if contract_load is not None else contract_load_of_load(
        F.col("input_time")
    )
    service = F.col("telecom_service_id")
    leased = service.isin(*rules.leased_line_services) & (F.col("bill_cycle") == cyc)
    channel = service.isin(*rules.channel_services)
    return (
        usage.where(leased | channel)
        .select(
            "input_time",
            F.when(leased, F.lit(rules.leased_line_product))
            .otherwise(F.lit(rules.channel_product))
            .alias("product_code"),
            F.when(leased, F.col("sub_id")).otherwise(F.col("contract_id")).alias("key"),
            usage_amount().alias("amount"),
        )
        .groupBy("input_time", "product_code", "key")
        .agg(
            F.sum("amount").alias("revenue"),
            # The branch flag is an aggregate output, not a grouping column, so a
            # filter on it stays above the aggregate and both branches share one
            # scan and one exchange.
            F.max(F.col("product_code") == rules.leased_line_product).alias("_leased"),
        )
        .withColumn("contract_load", load)
    )


def _leased_line(keyed: DataFrame, infra: DataFrame, rules: Rules) -> DataFrame:
    latest = latest_infrastructure(infra, ("input_time", "sub_id")).select(
        "input_time", F.col("sub_id").alias("key"), F.col("province").alias("province_code")
    )
    return (
        keyed.where(F.col("_leased"))
        .join(latest, ["input_time", "key"], "left")
        .groupBy("input_time", "product_code", "province_code")
        .agg(F.sum("revenue").alias("revenue"))
    )


def _channel(keyed: DataFrame, contracts: DataFrame, rules: Rules) -> DataFrame:
    """Each active contract row of the contract load yields one copy of the amount."""
    active = active_contracts(contracts, rules).select(
        F.col("input_time").alias("contract_load"),
        F.col("contract_id").alias("key"),
        area_prefix("pay_area_code", rules.area_prefix_len).alias("province_code"),
    )
    return (
        keyed.where(~F.col("_leased"))
        .join(active, ["contract_load", "key"], "left")
        .groupBy("input_time", "product_code", "province_code")
        .agg(F.sum("revenue").alias("revenue"))
    )


def leased_line_by_load(
    usage: DataFrame,
    infra: DataFrame,
    rules: Rules = DEFAULT_RULES,
    cycle: str | None = None,
) -> DataFrame:
    """Leased-line revenue per (input_time, product_code, province_code), for any loads.

    Each usage load is attributed with the infrastructure load of the same
    ``input_time``. ``cycle`` fixes the billing cycle; by default each load
    takes the open cycle of the run that reads it.
    """
    usage = usage.where(F.col("telecom_service_id").isin(*rules.leased_line_services))
    return _leased_line(_charges_by_key(usage, rules, cycle, None), infra, rules)


def channel_by_load(
    usage: DataFrame,
    contracts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    contract_load: str | None = None,
) -> DataFrame:
    """Private-channel revenue per (input_time, product_code, province_code), for any loads.

    ``contract_load`` fixes the contract load; by default each usage load uses
    the contract load of the run that reads it.
    """
    usage = usage.where(F.col("telecom_service_id").isin(*rules.channel_services))
    return _channel(_charges_by_key(usage, rules, None, contract_load), contracts, rules)


def daily_service_revenue_by_load(
    usage: DataFrame,
    infra: DataFrame,
    contracts: DataFrame,
    rules: Rules = DEFAULT_RULES,
    cycle: str | None = None,
    contract_load: str | None = None,
) -> DataFrame:
    """Daily service revenue for every usage load present in ``usage``.

    ``date`` is the load's day. The result has one row per
    (date, province_code, product_code).
    """
    keyed = _charges_by_key(usage.select(*USAGE_COLUMNS), rules, cycle, contract_load)
    return _as_report(_leased_line(keyed, infra, rules).unionByName(_channel(keyed, contracts, rules)))


def _as_report(df: DataFrame) -> DataFrame:
    return df.select(
        date_from_key("input_time").alias("date"),
        "province_code",
        "product_code",
        report_money(F.col("revenue")).alias("revenue"),
    )


def daily_inputs(wh: Warehouse, as_of: dt.date | str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Usage and infrastructure loads of yesterday, contract load of last month."""
    p = Periods.of(as_of)
    return (
        wh.load("sub_usage_charge", p.prev_day),
        wh.load("sub_infrastructure", p.prev_day),
        wh.load("collection_management", p.prev_month_start),
    )


def daily_service_revenue(
    wh: Warehouse, as_of: dt.date | str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The daily service revenue report of one run date."""
    usage, infra, contracts = daily_inputs(wh, as_of)
    return daily_service_revenue_by_load(usage, infra, contracts, rules)


def daily_leased_line_revenue(
    wh: Warehouse, as_of: dt.date | str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Leased-line branch of the daily report."""
    usage, infra, _ = daily_inputs(wh, as_of)
    return _as_report(leased_line_by_load(usage.select(*USAGE_COLUMNS), infra, rules))


def daily_channel_revenue(
    wh: Warehouse, as_of: dt.date | str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Private-channel branch of the daily report."""
    usage, _, contracts = daily_inputs(wh, as_of)
    return _as_report(channel_by_load(usage.select(*USAGE_COLUMNS), contracts, rules))
