"""CSV input and output: the product catalog and report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

CATALOG_SCHEMA = StructType(
    [
        StructField("product_code", StringType()),
        StructField("product_name", StringType()),
        StructField("accounting_code", StringType()),
    ]
)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed, quoted UTF-8 catalog CSV with every column as text.

    Leading zeros of product codes survive because nothing is inferred.
    """
    return (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .schema(CATALOG_SCHEMA)
        .csv(path)
    )


def export_csv(df: DataFrame, folder: str) -> None:
    """Write a report as one headed UTF-8 CSV file, replacing ``folder``.

    Dates are written as ``yyyy-MM-dd`` and NULL as an empty field. Reports
    are aggregates (one row per date, province and product), so a single
    writer task is bounded by the report size, not by the input size. A
    one-partition shuffle (rather than ``coalesce(1)``) keeps the stages that
    compute the report parallel.
    """
    out = df.select(
        [
            F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name)
            if isinstance(f.dataType, DateType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    (
        out.repartition(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(folder)
    )
