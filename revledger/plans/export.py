"""Export of the three reports as CSV files, one folder per report and period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from revledger.functions.periods import Periods
from revledger.plans import daily, monthly, sale
from revledger.rules import DEFAULT_RULES, Rules
from revledger.sources.files import export_csv
from revledger.sources.tables import Warehouse


def export_reports(
    wh: Warehouse, as_of: dt.date | str, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write ``<folder>/<report>/<period>/`` as one headed UTF-8 CSV each.

    A rerun overwrites the period's folder. Returns ``report, period, rows``
    where ``rows`` counts the data rows read back from each file.
    """
    spark: SparkSession = wh.spark
    p = Periods.of(as_of)
    reports = [
        ("sale_revenue", p.prev_day, sale.sale_revenue(wh, as_of, rules)),
        ("daily_service_revenue", p.prev_day, daily.daily_service_revenue(wh, as_of, rules)),
        ("monthly_close", p.prev_month_start, monthly.monthly_close(wh, as_of, rules)),
    ]
    counts = []
    for name, period, df in reports:
        path = f"{folder}/{name}/{period}"
        export_csv(df, path)
        rows = spark.read.option("header", True).schema(
            ", ".join(f"`{c}` string" for c in df.columns)
        ).csv(path).count()
        counts.append((name, period, rows))
    return spark.createDataFrame(counts, "report string, period string, rows long")
