"""Latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep, per key, the row with the largest ``order_col``.

    Returns ``keys + [order_col] + value_cols``. The choice is a hash
    aggregate of ``max(struct(order_col, *value_cols))``: it combines map-side,
    so a key holding a large share of the rows never has to be sorted or
    collected in one task (a ``row_number`` window would). Ties on
    ``order_col`` are broken by the value columns, deterministically. Rows
    whose ``order_col`` is NULL lose to any non-NULL row.
    """
    picked = F.max(F.struct(F.col(order_col), *[F.col(c) for c in value_cols])).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in (order_col, *value_cols)]
    )
