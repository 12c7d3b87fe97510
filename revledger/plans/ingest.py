"""Typed ingestion of raw extracts with a quarantine for rows that fail checks.

An extract is read with a declared schema (nothing is inferred). Each row is
checked column by column; the first failing column is recorded. Accepted rows
are typed (dates, decimals) and written partitioned by load date; rejected
rows are written unchanged to a quarantine with the failing column, so
accepted plus rejected rows always equal the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from revledger.functions.money import is_numeral
from revledger.functions.periods import date_from_key, is_date_key
from revledger.sources.tables import spread_by_load

INGESTED_MONEY = DecimalType(20, 6)
"""Type of money in ingested tables."""


def _schema(spec: str) -> StructType:
    types = {"string": StringType(), "long": LongType(), "int": IntegerType(), "timestamp": TimestampType()}
    fields = []
    for item in spec.split():
        name, kind = item.split(":")
        fields.append(StructField(name, types[kind]))
    return StructType(fields)


USAGE_CHARGE_SCHEMA = _schema(
    "contract_id:long sub_id:long isdn:string item_id:long bill_cycle:string "
    "sta_datetime:timestamp end_datetime:timestamp num_calls:int telecom_service_id:string "
    "tax_rate:string dom_charge:string ser_charge:string int_charge:string "
    "discount_dom_charge:string prom_program_code:string product_code:string input_time:string"
)
"""Declared schema of a raw usage charge extract."""

SALE_LINE_SCHEMA = _schema(
    "sale_trans_date:string sale_trans_type:string sale_trans_status:string shop_id:long "
    "shop_code:string staff_id:long pay_method:string vat:string price:string price_vat:string "
    "quantity:string amount:string promotion_amount:string discount_amount:string "
    "vat_amount:string telecom_service_id:string sale_trans_id:long sale_trans_detail_id:long "
    "accounting_code:string program_detail:string cust_name:string invoice_no:string "
    "create_datetime:timestamp last_updatetime:timestamp discount_amount_tax:string input_time:string"
)
"""Declared schema of a raw sale line extract."""


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first column whose check fails (the check is true), else NULL."""
    out = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def bad_date(c: str) -> Column:
    return ~F.coalesce(is_date_key(c), F.lit(False))


def bad_money(c: str) -> Column:
    """Not a plain numeral, or one that the money type cannot hold exactly."""
    fits = is_numeral(c) & F.col(c).try_cast(INGESTED_MONEY).isNotNull() & ~F.col(c).rlike(r"\.[0-9]{6}[0-9]*[1-9]")
    return F.col(c).isNotNull() & ~F.coalesce(fits, F.lit(False))


def split_valid(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with ``failed_column``)."""
    tagged = df.withColumn("failed_column", first_failure(checks))
    return (
        tagged.where(F.col("failed_column").isNull()).drop("failed_column"),
        tagged.where(F.col("failed_column").isNotNull()),
    )


def ingest(
    spark: SparkSession,
    extract: str,
    schema: StructType,
    checks: Sequence[tuple[str, Column]],
    typed: Sequence[Column],
    load_column: str,
    accepted_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Validate, type and write one extract; return the accepted rows as written."""
    raw = spark.read.schema(schema).parquet(extract)
    accepted, rejected = split_valid(raw, checks)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    out = accepted.select(*typed)
    spread_by_load(out, load_column).write.mode("overwrite").partitionBy(load_column).parquet(accepted_path)
    return spark.read.schema(out.schema).parquet(accepted_path).select(*out.columns)


USAGE_MONEY = ("dom_charge", "ser_charge", "int_charge", "discount_dom_charge")
SALE_MONEY = ("amount", "discount_amount", "discount_amount_tax", "vat_amount", "price_vat")


def usage_charge_ingest(spark: SparkSession, extract: str, accepted_path: str, quarantine_path: str) -> DataFrame:
    checks = [("input_time", bad_date("input_time")), ("bill_cycle", bad_date("bill_cycle"))]
    checks += [(c, bad_money(c)) for c in USAGE_MONEY]
    typed = [
        "contract_id",
        "sub_id",
        "item_id",
        "telecom_service_id",
        "sta_datetime",
        date_from_key("bill_cycle").alias("bill_cycle"),
        date_from_key("input_time").alias("input_time"),
        *[F.col(c).try_cast(INGESTED_MONEY).alias(c) for c in USAGE_MONEY],
    ]
    return ingest(spark, extract, USAGE_CHARGE_SCHEMA, checks, typed, "input_time", accepted_path, quarantine_path)


def sale_line_ingest(spark: SparkSession, extract: str, accepted_path: str, quarantine_path: str) -> DataFrame:
    checks = [("sale_trans_date", bad_date("sale_trans_date")), ("input_time", bad_date("input_time"))]
    checks += [(c, bad_money(c)) for c in SALE_MONEY]
    typed = [
        "sale_trans_detail_id",
        "sale_trans_id",
        "shop_id",
        "sale_trans_status",
        "accounting_code",
        date_from_key("sale_trans_date").alias("sale_date"),
        *[F.col(c).try_cast(INGESTED_MONEY).alias(c) for c in SALE_MONEY],
        date_from_key("input_time").alias("load_date"),
    ]
    out = ingest(spark, extract, SALE_LINE_SCHEMA, checks, typed, "load_date", accepted_path, quarantine_path)
    return out.select(
        "sale_trans_detail_id",
        "sale_trans_id",
        "shop_id",
        "sale_trans_status",
        "accounting_code",
        "sale_date",
        "load_date",
        "amount",
        "discount_amount",
        "discount_amount_tax",
        "vat_amount",
        "price_vat",
    )
