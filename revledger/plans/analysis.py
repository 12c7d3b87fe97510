"""Reports built on the daily and monthly reports across dates.

The daily report of every load is computed in one set-based pass
(:func:`daily_service_revenue_span`): each usage load is attributed with the
infrastructure load of the same day, the open cycle and the contract load of
the run that reads it. This equals running the report once per date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.money import report_money
from revledger.functions.periods import Periods, key_of
from revledger.plans import daily, monthly
from revledger.rules import DEFAULT_RULES, Rules
from revledger.sources.tables import Warehouse

SPAN = (dt.date(2024, 1, 30), dt.date(2024, 4, 3))
"""Run dates of the daily backfill; they read loads 20240129 to 20240402."""

KEYS = ("province_code", "product_code")


def daily_service_revenue_span(
    wh: Warehouse, span: tuple[dt.date, dt.date] = SPAN, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Daily service revenue of every run date in ``span``, set-based."""
    first = key_of(span[0] - dt.timedelta(days=1))
    last = key_of(span[1] - dt.timedelta(days=1))
    in_span = (F.col("input_time") >= first) & (F.col("input_time") <= last)
    usage = wh.table("sub_usage_charge").where(in_span)
    infra = wh.table("sub_infrastructure").where(in_span)
    contract_loads = {
        Periods.of(span[0] + dt.timedelta(days=i)).prev_month_start for i in range((span[1] - span[0]).days + 1)
    }
    contracts = wh.load("collection_management", sorted(contract_loads))
    return daily.daily_service_revenue_by_load(usage, infra, contracts, rules)


def _stack_sum(left: DataFrame, right: DataFrame, measures: list[str]) -> DataFrame:
    """Align two frames keyed by (province, product), NULL keys matching, 0 when absent."""
    stacked = left.unionByName(right, allowMissingColumns=True)
    return stacked.groupBy(*KEYS).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])


def daily_revenue_day_over_day(
    wh: Warehouse, as_of: dt.date | str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Yesterday's daily revenue against the same rules on the load before."""
    p = Periods.of(as_of)
    contracts = wh.load("collection_management", p.prev_month_start)
    prev = daily.daily_service_revenue_by_load(
        wh.load("sub_usage_charge", p.prev_day),
        wh.load("sub_infrastructure", p.prev_day),
        contracts,
        rules,
    )
    before = daily.daily_service_revenue_by_load(
        wh.load("sub_usage_charge", p.two_days_ago),
        wh.load("sub_infrastructure", p.two_days_ago),
        contracts,
        rules,
        cycle=p.month_start,
        contract_load=p.prev_month_start,
    )
    both = _stack_sum(
        prev.select(*KEYS, F.col("revenue").alias("revenue_prev_day")),
        before.select(*KEYS, F.col("revenue").alias("revenue_two_days_ago")),
        ["revenue_prev_day", "revenue_two_days_ago"],
    )
    return both.select(
        *KEYS,
        report_money(F.col("revenue_prev_day")).alias("revenue_prev_day"),
        report_money(F.col("revenue_two_days_ago")).alias("revenue_two_days_ago"),
        report_money(F.col("revenue_prev_day") - F.col("revenue_two_days_ago")).alias("change"),
    )


def daily_service_revenue_rolling_7d(daily_rows: DataFrame) -> DataFrame:
    """Seven-day rolling revenue per province and product.

    The frame is a range over the day number, so days without a row add
    nothing; each (province, product) series is one window partition whose
    size is bounded by the number of days.
    """
    w = (
        Window.partitionBy(*KEYS)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-6, 0)
    )
    return daily_rows.select(
        "date",
        *KEYS,
        "revenue",
        report_money(F.sum("revenue").over(w)).alias("revenue_7d"),
        F.count(F.lit(1)).over(w).alias("days"),
    )


def daily_revenue_trend_forecast(
    daily_rows: DataFrame,
    origin: dt.date = dt.date(2024, 1, 29),
    target: dt.date = dt.date(2024, 4, 3),
) -> DataFrame:
    """Least-squares line of daily revenue over time per province and product.

    ``x`` is days since ``origin``; the forecast is the line's value at
    ``target``. Series with fewer than two dates are left out.
    """
    x = F.datediff(F.col("date"), F.lit(origin)).cast("double")
    y = F.col("revenue").cast("double")
    fitted = daily_rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("points"),
        F.countDistinct("date").alias("_dates"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    )
    tx = float((target - origin).days)
    return fitted.where(F.col("_dates") >= 2).select(
        *KEYS,
        "points",
        "slope",
        "intercept",
        (F.col("intercept") + F.col("slope") * F.lit(tx)).alias("forecast"),
    )


def province_revenue_share(close: DataFrame) -> DataFrame:
    """Each product's share of its province's closed revenue.

    The window is partitioned by province, so a partition holds that
    province's products only.
    """
    w = Window.partitionBy("province_code")
    total = F.sum("revenue").over(w)
    return close.select(
        *KEYS,
        "revenue",
        report_money(total).alias("province_revenue"),
        F.when(total != 0, F.try_divide(F.col("revenue").cast("double"), total.cast("double"))).alias("share"),
    )


def daily_monthly_reconciliation(
    wh: Warehouse, month: dt.date = dt.date(2024, 2, 1), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """A month's provisional daily revenue against its closed usage."""
    nxt = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    # A load is read by the run of the day after it.
    days = daily_service_revenue_span(wh, (month + dt.timedelta(days=1), nxt), rules)
    close = monthly.monthly_close(wh, nxt.replace(day=15), rules)
    both = _stack_sum(
        days.select(*KEYS, F.col("revenue").alias("daily_revenue")),
        close.select(
            *KEYS,
            F.col("money_arise").alias("closed_usage"),
            F.col("revenue").alias("closed_revenue"),
        ),
        ["daily_revenue", "closed_usage", "closed_revenue"],
    )
    return both.select(
        *KEYS,
        report_money(F.col("daily_revenue")).alias("daily_revenue"),
        report_money(F.col("closed_usage")).alias("closed_usage"),
        report_money(F.col("closed_revenue")).alias("closed_revenue"),
        report_money(F.col("daily_revenue") - F.col("closed_usage")).alias("gap"),
    )


def by_province(df: DataFrame, descending: bool = False) -> DataFrame:
    """Sort a report by province for presentation.

    Ascending puts unknown (NULL) provinces first, descending puts them last;
    products follow in ascending order with NULL first.
    """
    province = F.desc_nulls_last("province_code") if descending else F.asc_nulls_first("province_code")
    return df.orderBy(province, F.asc_nulls_first("product_code"))


def ordered_positions(df: DataFrame, order: list, group_col: str) -> DataFrame:
    """Add a 1-based ``position`` in ``order`` and return the rows sorted by it.

    ``order`` starts with ``group_col``. Rows are numbered within each group
    (one window partition per group), and each group's offset is the running
    total of the group sizes before it, computed over one row per group.
    """
    sizes = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(order[0]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(group_col).alias("_group"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy(group_col).orderBy(*order[1:])
    numbered = df.withColumn("_n", F.row_number().over(within))
    joined = numbered.join(offsets, F.col(group_col).eqNullSafe(F.col("_group")), "inner")
    return joined.select(
        (F.col("_offset") + F.col("_n")).cast("int").alias("position"), *df.columns
    ).orderBy("position")
