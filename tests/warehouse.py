"""Build small warehouses of hand-made billing tables for tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Column types of the billing tables; every other column the tests need is text.
LONG_COLUMNS = {
    "contract_id",
    "sub_id",
    "sub_infrastructure_id",
    "shop_id",
    "parent_shop_id",
    "staff_id",
    "sale_trans_id",
    "sale_trans_detail_id",
    "adjustment_id",
    "rp_allocate_prepaid_id",
    "cust_id",
    "item_id",
}


def make_warehouse(spark: SparkSession, tables: dict[str, tuple[str, list[tuple]]]) -> str:
    """Write ``{name: ("col1 col2 ...", rows)}`` as Parquet tables; return the root."""
    root = tempfile.mkdtemp(prefix="warehouse-")
    for name, (columns, rows) in tables.items():
        cols = columns.split()
        ddl = ", ".join(f"{c} {'long' if c in LONG_COLUMNS else 'string'}" for c in cols)
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
