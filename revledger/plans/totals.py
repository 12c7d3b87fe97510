"""Company revenue: closed services and shop sales together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.functions.money import report_money

LEVELS = {0: "product", 1: "province", 3: "company"}
"""Level of a row by the bits of the keys it is summed over, product first."""

TOTAL_MONTHLY_REVENUE_SQL = """
WITH both_sides AS (
    SELECT date AS month, province_code, product_code, revenue AS service, 0 AS sale FROM closes
    UNION ALL
    SELECT CAST(date_trunc('month', date) AS DATE), province_code, product_code, 0, revenue FROM sales
),
levels AS (
    SELECT 'product' AS level, month, province_code, product_code, SUM(service) AS service, SUM(sale) AS sale
    FROM both_sides GROUP BY ALL
    UNION ALL
    SELECT 'province', month, province_code, NULL, SUM(service), SUM(sale) FROM both_sides GROUP BY ALL
    UNION ALL
    SELECT 'company', month, NULL, NULL, SUM(service), SUM(sale) FROM both_sides GROUP BY ALL
)
SELECT level, month, province_code, product_code, service, sale, service + sale FROM levels
"""
"""What :func:`total_monthly_revenue` returns, over the views ``closes`` and ``sales``."""


def total_monthly_revenue(closes: DataFrame, sales: DataFrame) -> DataFrame:
    """Service and sale revenue by month, with totals of each province and of the company.

    ``closes`` are the monthly closes and ``sales`` the revenue by transaction
    date. ``level`` tells a total from a row whose province or product is
    unknown. Each side keeps its own treatment of VAT.
    """
    none = F.lit(0).cast("decimal(31,7)")
    rows = closes.select(
        F.col("date").alias("month"), "province_code", "product_code", F.col("revenue").alias("service"), none.alias("sale")
    ).unionByName(
        sales.select(
            F.trunc("date", "month").alias("month"), "province_code", "product_code", none.alias("service"), F.col("revenue").alias("sale")
        )
    )
    keys = [F.col(c) for c in ("month", "province_code", "product_code")]
    summed = rows.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.grouping_id().alias("summed_over"), F.sum("service").alias("service"), F.sum("sale").alias("sale")
    )
    level = F.create_map(*(F.lit(x) for pair in LEVELS.items() for x in pair))[F.col("summed_over").cast("int")]
    return summed.select(
        level.alias("level"),
        *keys,
        report_money(F.col("service")).alias("service_revenue"),
        report_money(F.col("sale")).alias("sale_revenue"),
        report_money(F.col("service") + F.col("sale")).alias("total_revenue"),
    )
