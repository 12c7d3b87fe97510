"""Runnable jobs: each takes a Spark session and the warehouse root folder.

Every job reads the warehouse tables under ``root`` (``<root>/<table>.parquet``)
with the default parameters of its report and returns a DataFrame; nothing is
collected. Jobs that maintain tables (backfills, dimension merges, exports,
streams) write under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.functions.periods import with_periods, date_from_key
from revledger.operators.attribution import active_contracts as _active
from revledger.operators.catalog import code_conflicts, code_map
from revledger.plans import (
    active_subscribers,
    analysis,
    audits,
    backfill,
    behaviour,
    changes,
    churn,
    close_estimate,
    daily,
    dimensions,
    export,
    graphs,
    ingest,
    installations,
    levels,
    monthly,
    promotions,
    sale,
    statements,
    totals,
)
from revledger.streaming import activity, alerts, dedup
from revledger.streaming import reports as stream_reports
from revledger.sources.tables import Warehouse

AS_OF = dt.date(2024, 3, 15)
"""Default run date of the reports."""
ESTIMATE_DATE = dt.date(2024, 3, 25)
"""Day on which the running month's close is estimated."""
DAILY_LOAD = "20240314"
MONTHLY_LOAD = "20240201"


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def _recorded(spark: SparkSession, root: str, report: str, rows: DataFrame) -> DataFrame:
    """Add a run's rows to the report's table and return them as written.

    The table has one folder for each run date, so a rerun replaces its rows
    instead of adding them again.
    """
    folder = f"{backfill.job_folder(spark, report, root)}/run_date={AS_OF.isoformat()}"
    rows.write.mode("overwrite").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


# Reports -------------------------------------------------------------------


def sale_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Net shop sales of yesterday's load by transaction date, shop province and catalog product."""
    return _recorded(spark, root, "sale_revenue", sale.sale_revenue(_wh(spark, root), AS_OF))


def daily_service_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Provisional usage revenue of yesterday's load for the leased-line and private-channel products, by province."""
    return _recorded(spark, root, "daily_service_revenue", daily.daily_service_revenue(_wh(spark, root), AS_OF))


def monthly_close(spark: SparkSession, root: str) -> DataFrame:
    """Close of last month: usage - promotion + adjustment + allocation, by province and product."""
    return _recorded(spark, root, "monthly_close", monthly.monthly_close(_wh(spark, root), AS_OF))


# Report stages ---------------------------------------------------------------


def daily_leased_line_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Leased-line branch of the daily report: open-cycle charges by the subscriber's latest infrastructure province."""
    return daily.daily_leased_line_revenue(_wh(spark, root), AS_OF)


def daily_channel_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Private-channel branch of the daily report: charges of any cycle by the paying contract's area province."""
    return daily.daily_channel_revenue(_wh(spark, root), AS_OF)


def monthly_usage(spark: SparkSession, root: str) -> DataFrame:
    """Usage component of the close: closed charges grossed up by 1.1, rounded per group."""
    return monthly.monthly_usage(_wh(spark, root), AS_OF)


def monthly_promotion(spark: SparkSession, root: str) -> DataFrame:
    """Promotion component of the close: promotions grossed up by 1.1, never rounded."""
    return monthly.monthly_promotion(_wh(spark, root), AS_OF)


def monthly_adjustment(spark: SparkSession, root: str) -> DataFrame:
    """Adjustment component of the close: billing corrections, rounded per group."""
    return monthly.monthly_adjustment(_wh(spark, root), AS_OF)


def monthly_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Allocation component of the close: prepaid value recognised plus reserve used, by the rows' own province."""
    return monthly.monthly_allocation(_wh(spark, root), AS_OF)


def latest_infrastructure(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's record with the largest version id in one infrastructure load."""
    infra = _wh(spark, root).load("sub_infrastructure", DAILY_LOAD)
    return daily.latest_infrastructure(infra).select("sub_id", "sub_infrastructure_id", "province")


def active_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Active rows of one monthly contract load, duplicates kept because they copy charges."""
    return _active(_wh(spark, root).load("collection_management", MONTHLY_LOAD))


def active_contracts_in_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Active contract rows of one load that apply to the cycle being closed."""
    contracts = _wh(spark, root).load("collection_management", MONTHLY_LOAD)
    return _active(contracts, cycle=MONTHLY_LOAD)


def catalog_code_map(spark: SparkSession, root: str) -> DataFrame:
    """The catalog's delimited accounting-code lists as one row per product row and code."""
    return code_map(_wh(spark, root).table("product_catalog"))


def catalog_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Accounting codes listed by more than one catalog row, whose sales count twice."""
    return code_conflicts(_wh(spark, root).table("product_catalog"))


def reportable_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    """The (line, shop row, catalog row) matches the sale report sums for one load."""
    return sale.reportable_sale_lines(_wh(spark, root), DAILY_LOAD)


def sale_line_net_amount(spark: SparkSession, root: str) -> DataFrame:
    """Effective discount and net amount of every sale line of one load."""
    return sale.sale_line_net_amount(_wh(spark, root), DAILY_LOAD)


def reporting_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Period keys of every run date whose previous-day usage load exists."""
    loads = _wh(spark, root).table("sub_usage_charge").select("input_time").distinct()
    runs = loads.select(F.date_add(date_from_key("input_time"), 1).alias("as_of")).where(
        F.col("as_of").isNotNull()
    )
    return with_periods(runs, "as_of")


# Sales over all loads ------------------------------------------------------------


def sale_revenue_merged(spark: SparkSession, root: str) -> DataFrame:
    """Sale revenue by transaction date over all loads, kept as a table keyed by load so reprocessing replaces."""
    target = backfill.job_folder(spark, "sale_revenue_merged", root)
    return backfill.sale_revenue_merged_table(_wh(spark, root), target)


def sale_revenue_month_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Running month-to-date sale revenue per province and product."""
    return sale.sale_revenue_month_to_date(sale.sale_revenue_merged(_wh(spark, root)))


def shop_sale_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sale revenue per shop, transaction date and product over all loads."""
    return sale.shop_sale_revenue(_wh(spark, root))


def staff_sale_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales per staff member and transaction date, each line once."""
    return sale.staff_sale_revenue(_wh(spark, root))


def sales_unknown_shop(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines whose shop is missing from the same day's shop load, which the report drops."""
    return sale.sales_unknown_shop(_wh(spark, root))


def sales_unmatched_code(spark: SparkSession, root: str) -> DataFrame:
    """Allowed codes on completed sales that no catalog row lists, whose revenue is lost."""
    return sale.sales_unmatched_code(_wh(spark, root))


def discount_fallback_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per load, how sale discounts were determined: recorded, computed, or a recorded zero masking one."""
    return sale.discount_fallback_audit(_wh(spark, root))


def late_sale_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines per load by days between transaction and load date."""
    return sale.late_sale_arrivals(_wh(spark, root))


# Audits and profiles ----------------------------------------------------------


def missing_loads(spark: SparkSession, root: str) -> DataFrame:
    """Expected daily and monthly loads that are absent and would silently read as empty."""
    return audits.missing_loads(_wh(spark, root))


def snapshot_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of every load of every billing table."""
    return _recorded(spark, root, "snapshot_load_audit", audits.snapshot_load_audit(_wh(spark, root)))


def late_usage_charges(spark: SparkSession, root: str) -> DataFrame:
    """Open usage charges filed under another cycle than their load's month."""
    return audits.late_usage_charges(_wh(spark, root))


def usage_by_service_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Open usage per load, service and cycle: rows, subscribers, contracts, charges and bad money text."""
    return audits.usage_by_service_cycle(_wh(spark, root))


def unknown_service_charges(spark: SparkSession, root: str) -> DataFrame:
    """Closed charges of services outside the reported products, booked under no product by the close."""
    return audits.unknown_service_charges(_wh(spark, root))


def charges_without_infrastructure(spark: SparkSession, root: str) -> DataFrame:
    """Leased-line charges whose subscriber has no record in the same daily load."""
    return audits.charges_without_infrastructure(_wh(spark, root))


def charges_without_active_contract(spark: SparkSession, root: str) -> DataFrame:
    """Channel charges whose contract has no active row in the daily report's contract load."""
    return audits.charges_without_active_contract(_wh(spark, root))


def duplicate_active_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contracts with several active rows in one load, which multiply their charges."""
    return audits.duplicate_active_contracts(_wh(spark, root))


def adjustment_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Billing corrections per load, cycle and reason: count, credits, debits and net."""
    return audits.adjustment_reason_summary(_wh(spark, root))


def promotion_program_summary(spark: SparkSession, root: str) -> DataFrame:
    """Promotions per load, cycle and program: rows, subscribers, amount and bad amounts."""
    return audits.promotion_program_summary(_wh(spark, root))


def prepaid_allocation_by_program(spark: SparkSession, root: str) -> DataFrame:
    """Prepaid amounts recognised per load, cycle and prepaid package."""
    return audits.prepaid_allocation_by_program(_wh(spark, root))


def subscriber_allocation_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers whose prepaid and reserve rows disagree or exist on one side only."""
    return audits.subscriber_allocation_mismatch(_wh(spark, root))


def top_contracts_by_charges(spark: SparkSession, root: str) -> DataFrame:
    """The twenty contracts with the largest closed usage of a cycle."""
    return audits.top_contracts_by_charges(_wh(spark, root), MONTHLY_LOAD)


def approx_distinct_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct charged subscribers per load and service."""
    return audits.approx_distinct_subscribers(_wh(spark, root))


def approx_charge_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of per-row usage charges per service."""
    return audits.approx_charge_quantiles(_wh(spark, root))


# Statements and analyses ---------------------------------------------------------


def subscriber_monthly_bill(spark: SparkSession, root: str) -> DataFrame:
    """Per-subscriber statement of a closed cycle: usage, promotion, adjustment and amount due."""
    return monthly.subscriber_monthly_bill(_wh(spark, root), MONTHLY_LOAD)


def contract_monthly_bill(spark: SparkSession, root: str) -> DataFrame:
    """Per-contract statement of a closed cycle with its distinct subscribers."""
    return monthly.contract_monthly_bill(_wh(spark, root), MONTHLY_LOAD)


def daily_revenue_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday's daily service revenue against the same rules on the load before."""
    return analysis.daily_revenue_day_over_day(_wh(spark, root), AS_OF)


def daily_service_revenue_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day rolling daily service revenue per province and product."""
    return analysis.daily_service_revenue_rolling_7d(
        analysis.daily_service_revenue_span(_wh(spark, root))
    )


def daily_revenue_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of each province and product's daily revenue and its next-day forecast."""
    return analysis.daily_revenue_trend_forecast(
        analysis.daily_service_revenue_span(_wh(spark, root))
    )


def province_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each product's share of its province's closed revenue."""
    return analysis.province_revenue_share(monthly.monthly_close(_wh(spark, root), AS_OF))


def daily_monthly_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """A month's provisional daily revenue against its closed usage, to expose the gap."""
    return analysis.daily_monthly_reconciliation(_wh(spark, root))


def monthly_close_ordered(spark: SparkSession, root: str) -> DataFrame:
    """The monthly close by province ascending (unknown first), then product."""
    close = monthly.monthly_close(_wh(spark, root), AS_OF)
    order = [F.asc_nulls_first("province_code"), F.asc_nulls_first("product_code")]
    return analysis.ordered_positions(close, order, "province_code").select(
        "position", "date", "province_code", "product_code", "revenue"
    )


def monthly_allocation_ordered(spark: SparkSession, root: str) -> DataFrame:
    """The allocation component by province descending (unknown last), then product."""
    alloc = monthly.monthly_allocation(_wh(spark, root), AS_OF)
    order = [F.desc_nulls_last("province_code"), F.asc_nulls_first("product_code")]
    return analysis.ordered_positions(alloc, order, "province_code").select(
        "position", "date", "province_code", "product_code", "money_allocate"
    )


# Dimensions ------------------------------------------------------------------------


def infrastructure_province_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated runs of each subscriber's resolved province across infrastructure loads."""
    return dimensions.infrastructure_province_history(_wh(spark, root))


def shop_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated runs of each shop's province across shop loads."""
    return dimensions.shop_dimension_history(_wh(spark, root))


def shop_province_moves(spark: SparkSession, root: str) -> DataFrame:
    """Province runs of shops that changed province, with the sale revenue booked in each run."""
    return dimensions.shop_province_moves(_wh(spark, root))


def infrastructure_moves(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers whose resolved province differs between two month-end loads."""
    return dimensions.infrastructure_moves(_wh(spark, root), "20240229", "20240331")


def subscriber_province_moves_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers that changed province between two closes, with the leased-line usage booked in each."""
    return dimensions.subscriber_province_moves_revenue(_wh(spark, root), audits.MONTHLY_LOADS)


def infrastructure_id_order_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers whose largest version id is not their latest created record."""
    return dimensions.infrastructure_id_order_conflicts(_wh(spark, root), DAILY_LOAD)


def infrastructure_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current subscriber-to-province dimension, merged one infrastructure load at a time."""
    target = backfill.job_folder(spark, "infrastructure_dimension", root)
    return dimensions.infrastructure_dimension_upsert(_wh(spark, root), target)


def contract_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current contract dimension with active pay areas, merged one contract load at a time."""
    target = backfill.job_folder(spark, "contract_dimension", root)
    return dimensions.contract_dimension_upsert(_wh(spark, root), target)


# Backfills and maintained report tables ------------------------------------------------


def daily_service_revenue_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Daily service revenue of every run date in the span, restartable, one folder per date."""
    target = backfill.job_folder(spark, "daily_service_revenue", root)
    return backfill.daily_service_revenue_backfill(_wh(spark, root), target)


def sale_revenue_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Sale revenue of every run date in the span, restartable, keyed by the load read."""
    target = backfill.job_folder(spark, "sale_revenue", root)
    return backfill.sale_revenue_backfill(_wh(spark, root), target)


def monthly_close_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Close of every month with monthly loads, restartable, one folder per month."""
    target = backfill.job_folder(spark, "monthly_close", root)
    return backfill.monthly_close_backfill(_wh(spark, root), target)


# Graphs --------------------------------------------------------------------------------


def shop_ancestry(spark: SparkSession, root: str) -> DataFrame:
    """Each shop's root and depth in the shop hierarchy, or a flag for broken and looping chains."""
    return graphs.shop_ancestry(_wh(spark, root), DAILY_LOAD)


def shop_tree_sale_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed sale revenue per shop and per shop subtree."""
    return graphs.shop_tree_sale_revenue(_wh(spark, root), DAILY_LOAD)


def contract_subscriber_groups(spark: SparkSession, root: str) -> DataFrame:
    """Contracts connected through shared subscribers, as customer groups billed together."""
    return graphs.contract_subscriber_groups(_wh(spark, root))


# Ingestion, export and streams -----------------------------------------------------------


def usage_charge_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed usage charges from the raw extract, failing rows quarantined with their column."""
    out = backfill.job_folder(spark, "usage_charge_ingest", root)
    return ingest.usage_charge_ingest(
        spark, f"{root}/sub_usage_charge.parquet", f"{out}/accepted", f"{out}/quarantine"
    )


def sale_line_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed sale lines from the raw extract, failing lines quarantined with their column."""
    out = backfill.job_folder(spark, "sale_line_ingest", root)
    return ingest.sale_line_ingest(
        spark, f"{root}/rp_daily_revenue.parquet", f"{out}/accepted", f"{out}/quarantine"
    )


def report_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The three reports as headed UTF-8 CSV files, one folder per report and period."""
    out = backfill.job_folder(spark, "report_csv_export", root)
    return export.export_reports(_wh(spark, root), AS_OF, out)


def sale_revenue_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Sale revenue by transaction date kept current as sale line files arrive."""
    out = backfill.job_folder(spark, "sale_revenue_streaming", root)
    return stream_reports.sale_revenue_streaming(_wh(spark, root), f"{out}/report", f"{out}/checkpoint")


def usage_revenue_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Daily service revenue per load kept current as usage files arrive."""
    out = backfill.job_folder(spark, "usage_revenue_streaming", root)
    # A warehouse at rest holds whole loads, the newest included.
    return stream_reports.usage_revenue_streaming(_wh(spark, root), f"{out}/report", f"{out}/checkpoint", newest_complete=True)


def usage_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Usage rows streamed into a clean table without exact repeats; counts per load."""
    out = backfill.job_folder(spark, "usage_stream_dedup", root)
    return dedup.usage_stream_dedup(_wh(spark, root), f"{out}/clean", f"{out}/checkpoint")


# Behaviour -----------------------------------------------------------------------------


def charge_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers whose daily charges depart from both their own history and their service peers."""
    return behaviour.charge_anomaly_scores(_wh(spark, root))


def subscriber_usage_segments(spark: SparkSession, root: str) -> DataFrame:
    """K-means segments of subscribers by usage, promotion and prepaid behaviour."""
    return behaviour.subscriber_usage_segments(_wh(spark, root))


# Added reports -------------------------------------------------------------------------


def allocation_merge_summary(spark: SparkSession, root: str) -> DataFrame:
    """Merged prepaid and reserve allocation per subscriber, province and service, with pair counts."""
    return monthly.allocation_merge_summary(_wh(spark, root), MONTHLY_LOAD)


def late_sale_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction date, the first load carrying its revenue and what arrived later."""
    return sale.late_sale_revenue(_wh(spark, root))


def total_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Closed service revenue and shop sales by month, with totals by province and for the company."""
    return totals.total_monthly_revenue(monthly_close_backfill(spark, root), sale.sale_revenue_merged(_wh(spark, root)))


def revenue_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of steady daily revenue of each province and product, and the shifts between them."""
    return levels.revenue_level_shifts(analysis.daily_service_revenue_span(_wh(spark, root)))


# Promotions, activity and churn ------------------------------------------------------------


def promotion_stacking(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a subscriber held several promotion programs at once."""
    return promotions.promotion_stacking(_wh(spark, root))


def promotion_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Promotion programs that subscribers often hold together."""
    return promotions.promotion_bundles(_wh(spark, root))


def leased_line_usage_by_installation(spark: SparkSession, root: str) -> DataFrame:
    """Closed leased-line usage by technology and speed of the installation in force when it began."""
    return installations.leased_line_usage_by_installation(_wh(spark, root))


def rolling_active_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct charged subscribers of the last 7 and 30 days, estimated from one sketch a load and service."""
    target = backfill.job_folder(spark, "active_subscribers", root)
    return active_subscribers.rolling_active_subscribers(active_subscribers.store_summaries(_wh(spark, root), target))


def subscriber_activity_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's unbroken periods of use, kept current as usage files arrive."""
    out = backfill.job_folder(spark, "subscriber_activity_periods", root)
    return activity.subscriber_activity_periods(_wh(spark, root), f"{out}/periods", f"{out}/checkpoint")


def subscriber_churn_scores(spark: SparkSession, root: str) -> DataFrame:
    """Risk that a subscriber charged in a cycle is not charged in the next, learned from earlier cycles."""
    return churn.subscriber_churn_scores(_wh(spark, root), MONTHLY_LOAD)


# Bills, balances and changes ---------------------------------------------------------------


def monthly_close_restated(spark: SparkSession, root: str) -> DataFrame:
    """The closes with late charges, promotions and adjustments of their cycles, beside what was published."""
    runs = (dt.date(2024, 2, 15), dt.date(2024, 3, 15), dt.date(2024, 4, 15))
    return monthly.monthly_close_restated(_wh(spark, root), monthly_close_backfill(spark, root), runs)


def monthly_close_estimate(spark: SparkSession, root: str) -> DataFrame:
    """The running month's closed revenue by province and product, estimated before the month has ended."""
    return close_estimate.monthly_close_estimate(_wh(spark, root), ESTIMATE_DATE)


def collection_staff_receivables(spark: SparkSession, root: str) -> DataFrame:
    """What each collection staff member has to collect for a cycle, and what nobody or several collect."""
    return statements.collection_staff_receivables(_wh(spark, root), MONTHLY_LOAD)


def subscriber_bill_movements(spark: SparkSession, root: str) -> DataFrame:
    """Change of billed revenue from cycle to cycle by subscribers who started, stopped, or pay more or less."""
    return statements.subscriber_bill_movements(_wh(spark, root), audits.MONTHLY_LOADS)


def unclosed_usage_charges(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers whose open usage of a closed cycle never reached the closed charges."""
    return statements.unclosed_usage_charges(_wh(spark, root), audits.MONTHLY_LOADS)


def deferred_revenue_movements(spark: SparkSession, root: str) -> DataFrame:
    """Prepaid money still owed as service at each cycle's end, and how it moved."""
    return statements.deferred_revenue_movements(_wh(spark, root), audits.MONTHLY_LOADS)


def snapshot_change_log(spark: SparkSession, root: str) -> DataFrame:
    """What changed from load to load in installations and shops, kept as a log that can rebuild every load."""
    wh, out = _wh(spark, root), backfill.job_folder(spark, "snapshot_change_log", root)
    logs = []
    for name, id_column in (("sub_infrastructure", "sub_infrastructure_id"), ("shop", "shop_id")):
        log = changes.change_log(wh.table(name), name, id_column)
        log.write.mode("overwrite").parquet(f"{out}/{name}")
        logs.append(spark.read.schema(log.schema).parquet(f"{out}/{name}").select(*changes.LOG_COLUMNS))
    return logs[0].unionByName(logs[1])


def spend_limit_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers whose open charges of a cycle passed the spending limit, with the load that did it."""
    out = backfill.job_folder(spark, "spend_limit_alerts", root)
    # A warehouse at rest holds whole loads, the newest included.
    return alerts.spend_limit_alerts(_wh(spark, root), f"{out}/alerts", f"{out}/checkpoint", newest_complete=True)
