"""Restartable runs of a report over many periods.

Each period (a run date, a load, a closed month) is written to its own folder
of the report table; a period already written is skipped, so a stopped
backfill resumes at the first period not yet written, and rerunning a period
replaces its rows. The daily and sale backfills compute a batch of periods in
one Spark job over just those loads (each usage load joined with the contract
load its run reads), so a contract load shared by a month of runs is scanned
once per batch rather than once per day. Monthly closes run one job each.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from revledger.functions.periods import Periods
from revledger.plans import daily, monthly, sale
from revledger.rules import DEFAULT_RULES, Rules
from revledger.sources.storage import shared_dir
from revledger.sources.tables import Warehouse
from revledger.sources.versioned import PartitionedTable, VersionedTable


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Folder of a job's output in the shared folder, one per source warehouse."""
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/revledger/{job}/{tag}"


def run_periods(
    table: PartitionedTable,
    periods: Iterable[str],
    compute: Callable[[str], DataFrame],
    rerun: Iterable[str] = (),
    concurrency: int = 4,
) -> list[str]:
    """Write every period not yet written (and those in ``rerun``), oldest first.

    Returns the periods written by this call.
    """
    rerun = set(rerun)
    done = table.written()
    todo = [p for p in sorted(periods) if p not in done or p in rerun]

    def one(period: str) -> str:
        table.write_period(period, compute(period))
        return period

    if concurrency <= 1:
        return [one(p) for p in todo]
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        return list(pool.map(one, todo))


def run_period_batches(
    table: PartitionedTable,
    periods: Iterable[str],
    compute: Callable[[list[str]], DataFrame],
    rerun: Iterable[str] = (),
    periods_per_job: int = 16,
) -> list[str]:
    """Write every period not yet written (and those in ``rerun``), oldest first.

    ``compute`` returns the rows of a batch of periods, keyed by the table's
    period column; each batch is one Spark job. Returns the periods written.
    """
    rerun = set(rerun)
    done = table.written()
    todo = [p for p in sorted(periods) if p not in done or p in rerun]
    for i in range(0, len(todo), periods_per_job):
        batch = todo[i : i + periods_per_job]
        table.write_periods(batch, compute(batch))
    return todo


def _load_keys(periods: Iterable[str]) -> list[str]:
    return [p.replace("-", "") for p in periods]


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _with_period(df: DataFrame, column: str, day: dt.date) -> DataFrame:
    return df.withColumn(column, F.lit(day))


def daily_service_revenue_backfill(
    wh: Warehouse,
    target: str,
    start: dt.date = dt.date(2024, 1, 30),
    end: dt.date = dt.date(2024, 4, 3),
    rules: Rules = DEFAULT_RULES,
    rerun: Iterable[dt.date] = (),
) -> DataFrame:
    """Daily service revenue of every run date from ``start`` to ``end``.

    A run reads the load of the day before, so each period is that load's day.
    """
    schema = daily.daily_service_revenue(wh, start, rules).schema
    table = PartitionedTable(wh.spark, target, "date")
    loads = [(d - dt.timedelta(days=1)).isoformat() for d in _days(start, end)]

    def compute(batch: list[str]) -> DataFrame:
        keys = _load_keys(batch)
        usage = wh.load("sub_usage_charge", keys)
        contract_loads = sorted(
            {Periods.of(dt.date.fromisoformat(p) + dt.timedelta(days=1)).prev_month_start for p in batch}
        )
        return daily.daily_service_revenue_by_load(
            usage, wh.load("sub_infrastructure", keys), wh.load("collection_management", contract_loads), rules
        )

    run_period_batches(
        table, loads, compute, rerun=[(d - dt.timedelta(days=1)).isoformat() for d in rerun]
    )
    return table.read(schema).select(*daily.REPORT_COLUMNS)


def sale_revenue_backfill(
    wh: Warehouse,
    target: str,
    start: dt.date = dt.date(2024, 1, 30),
    end: dt.date = dt.date(2024, 4, 3),
    rules: Rules = DEFAULT_RULES,
    rerun: Iterable[dt.date] = (),
) -> DataFrame:
    """Sale revenue of every run date, keyed by the load it read."""
    report = sale.sale_revenue(wh, start, rules)
    schema = StructType([StructField("load_date", DateType())] + report.schema.fields)
    table = PartitionedTable(wh.spark, target, "load_date")
    loads = [(d - dt.timedelta(days=1)).isoformat() for d in _days(start, end)]

    def compute(batch: list[str]) -> DataFrame:
        keys = _load_keys(batch)
        return sale.sale_revenue_of_loads(
            wh.load("rp_daily_revenue", keys), wh.load("shop", keys), wh.table("product_catalog"), rules
        )

    run_period_batches(
        table, loads, compute, rerun=[(d - dt.timedelta(days=1)).isoformat() for d in rerun]
    )
    return table.read(schema).select("load_date", *sale.KEYS, "revenue")


def monthly_close_backfill(
    wh: Warehouse,
    target: str,
    runs: Iterable[dt.date] = (dt.date(2024, 2, 15), dt.date(2024, 3, 15), dt.date(2024, 4, 15)),
    rules: Rules = DEFAULT_RULES,
    rerun: Iterable[dt.date] = (),
) -> DataFrame:
    """Close every month whose run date is in ``runs``, one period per month."""
    by_month = {monthly.MonthlyInputs(wh, d, rules).date.isoformat(): d for d in runs}
    first = next(iter(by_month.values()))
    schema = monthly.monthly_close(wh, first, rules).schema
    table = PartitionedTable(wh.spark, target, "date")
    run_periods(
        table,
        by_month,
        lambda key: monthly.monthly_close(wh, by_month[key], rules),
        rerun=[monthly.MonthlyInputs(wh, d, rules).date.isoformat() for d in rerun],
    )
    return table.read(schema).select(*schema.fieldNames())


SALE_INPUTS = {
    "rp_daily_revenue": (
        "sale_trans_status",
        "accounting_code",
        "shop_id",
        "sale_trans_date",
        "amount",
        "discount_amount",
        "discount_amount_tax",
        "vat_amount",
        "price_vat",
    ),
    "shop": ("shop_id", "province"),
    "product_catalog": ("product_code", "accounting_code"),
}
"""Tables and columns that sale revenue depends on."""


def _sale_input_marks(wh: Warehouse, rules: Rules) -> dict[str, str]:
    """For each sale load, a mark that changes with any value its revenue depends on."""

    def marked(name: str) -> DataFrame:
        columns = SALE_INPUTS[name]
        row = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)).cast("decimal(38,0)")
        rows = wh.table(name)
        by_load = rows.groupBy("input_time") if "input_time" in rows.columns else rows.groupBy()
        return by_load.agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(row)).alias(name))

    every_load = f"{marked('product_catalog').first()[0]}|{rules}"
    marks = marked("rp_daily_revenue").join(marked("shop"), "input_time", "left")
    return {r["input_time"]: f"{r['rp_daily_revenue']}|{r['shop']}|{every_load}" for r in marks.collect()}


def sale_revenue_merged_table(wh: Warehouse, target: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sale revenue by transaction date, kept as a table keyed by load and group.

    Only loads that are new, corrected or gone since the last run are computed,
    and each replaces its own part of the table, so a corrected load counts once
    and one that is gone not at all. The result sums the stored parts by group.
    """
    spark = wh.spark
    table, kept = PartitionedTable(spark, target, "input_time"), VersionedTable(spark, f"{target}_marks")
    catalog = wh.table("product_catalog")

    def compute(loads: list[str]) -> DataFrame:
        return sale.sale_revenue_by_load(wh.load("rp_daily_revenue", loads), wh.load("shop", loads), catalog, rules)

    before = kept.read()
    stored = {} if before is None else {r["input_time"]: r["mark"] for r in before.collect()}
    marks = _sale_input_marks(wh, rules)
    changed = sorted(load for load in marks.keys() | stored.keys() if marks.get(load) != stored.get(load))
    if changed:
        table.write_periods(changed, compute(changed))
        kept.write(spark.createDataFrame(sorted(marks.items()), "input_time string, mark string"))
    parts = table.read(compute([]).schema)
    return sale._report(parts.groupBy(*sale.KEYS).agg(F.sum("revenue").alias("revenue")))
