"""The product catalog's accounting-code lists as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.functions.codes import code_list


def code_map(catalog: DataFrame, sep: str = ";") -> DataFrame:
    """One row per catalog row and distinct element of its code list.

    Elements are split untrimmed and kept as written (empty ones as ``''``).
    A code listed on two catalog rows appears twice, so an equi-join with it
    counts a sale once per listing row, which is the membership semantics of
    the sale report. Turning the list membership into an equi-join lets Spark
    hash-join instead of running a nested loop over every (line, product).
    """
    return catalog.select(
        "product_code",
        "product_name",
        F.explode(F.array_distinct(code_list("accounting_code", sep))).alias("accounting_code"),
    )


def code_conflicts(catalog: DataFrame, sep: str = ";") -> DataFrame:
    """Non-empty codes listed on two or more catalog rows."""
    return (
        code_map(catalog, sep)
        .where(F.col("accounting_code") != "")
        .groupBy("accounting_code")
        .agg(
            F.count(F.lit(1)).alias("catalog_rows"),
            F.array_sort(F.collect_set("product_code")).alias("product_codes"),
        )
        .where(F.col("catalog_rows") >= 2)
    )
