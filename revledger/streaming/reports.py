"""Reports kept current while sale lines and usage charges stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from revledger.functions.money import REPORT_MONEY, report_money
from revledger.plans import daily, sale
from revledger.rules import DEFAULT_RULES, Rules
from revledger.sources.tables import Warehouse
from revledger.sources.versioned import PartitionedTable
from revledger.streaming.sources import ContributionSink

NO_DATE = "__HIVE_DEFAULT_PARTITION__"
"""Folder name that Spark gives to rows without a date."""
REPORT_KEYS = ("date", "province_code", "product_code")
REPORT_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("province_code", StringType()),
        StructField("product_code", StringType()),
        StructField("revenue", REPORT_MONEY),
    ]
)


def run_stream(query_builder, checkpoint: str) -> None:
    """Work through everything that has arrived since the last run with this checkpoint."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def upserted(table: PartitionedTable, rows: DataFrame) -> DataFrame:
    """Bring a report table, kept by date, up to date with ``rows`` and return it.

    Only dates with a new or changed row are written, each as a whole, so the
    table has one row for each key however often this is repeated.
    """
    changed = [r["date"] for r in rows.subtract(table.read(rows.schema)).select("date").distinct().collect()]
    if changed:
        within = F.col("date").isin([d for d in changed if d]) | (F.col("date").isNull() & F.lit(None in changed))
        table.write_periods([d.isoformat() if d else NO_DATE for d in changed], rows.where(within))
    return table.read(rows.schema)


def sale_revenue_streaming(
    wh: Warehouse, target: str, checkpoint: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sale revenue by transaction date, updated as sale line files arrive.

    Each micro-batch is judged with the batch report's rules: lines meet the
    shop rows of their own load and the catalog, are reduced per (load, shop,
    date, product) before the shop join, so the flagship shop arrives at the
    join as one row per task, and add their net amounts to the (date,
    province, product) rows of the report. Late lines simply add to their
    transaction date's row. Progress lives in ``checkpoint``; a batch applied
    once is never applied again. Each batch's amounts are stored beside the
    report table ``target``, whose changed dates are then written anew.
    """
    spark = wh.spark
    lines = wh.stream("rp_daily_revenue")
    shops = wh.table("shop")
    catalog = wh.table("product_catalog")

    def contribute(batch: DataFrame) -> DataFrame:
        loads = batch.select("input_time").distinct()
        rows = sale.sale_revenue_by_load(batch, shops.join(loads, "input_time", "left_semi"), catalog, rules)
        return rows.select(*REPORT_KEYS, report_money(F.col("revenue")).alias("revenue"))

    sink = ContributionSink(PartitionedTable(spark, f"{target}_batches", "batch"), contribute)
    run_stream(lines.writeStream.foreachBatch(sink), checkpoint)
    return upserted(PartitionedTable(spark, target, "date"), sink.totals(REPORT_SCHEMA, REPORT_KEYS))


def usage_revenue_streaming(
    wh: Warehouse, target: str, checkpoint: str, rules: Rules = DEFAULT_RULES, newest_complete: bool = False
) -> DataFrame:
    """Daily service revenue per load, kept current as usage files arrive.

    Each micro-batch is judged with the batch report's rules: its rows of
    load ``d`` meet the infrastructure load ``d`` and the contract load of the
    run that reads ``d``, are reduced per subscriber or contract before those
    joins, and add their amounts to the (date, province, product) rows of the
    report. Loads arrive in order, so a load is complete once a later one has
    begun, and its rows are then written to the report table ``target``. Whether
    the newest is complete only the caller can know: without
    ``newest_complete`` its rows are held back until the next load begins.
    """
    spark = wh.spark
    usage = wh.stream("sub_usage_charge")
    infra = wh.table("sub_infrastructure")
    contracts = wh.table("collection_management")

    def contribute(batch: DataFrame) -> DataFrame:
        loads = batch.select("input_time").distinct()
        return daily.daily_service_revenue_by_load(
            batch,
            infra.join(loads, "input_time", "left_semi"),
            contracts,
            rules,
        )

    sink = ContributionSink(PartitionedTable(spark, f"{target}_batches", "batch"), contribute)
    run_stream(usage.writeStream.foreachBatch(sink), checkpoint)
    rows = sink.totals(REPORT_SCHEMA, REPORT_KEYS)
    if not newest_complete:
        newest = rows.agg(F.max("date")).first()[0]
        rows = rows.where(F.col("date") < F.lit(newest))
    return upserted(PartitionedTable(spark, target, "date"), rows)
