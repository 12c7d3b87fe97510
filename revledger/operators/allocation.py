"""Prepaid and reserve allocations merged by subscriber, without pairs.

The monthly close pairs every prepaid row of a subscriber with every reserve
row of the same subscriber (a full outer join); unpaired rows stand alone. In
each pair the prepaid province and service win, the reserve ones fill in when
the prepaid value is NULL, and the amount is the prepaid value plus the
reserve usage.

Emitting the pairs costs prepaid rows x reserve rows per subscriber, which is
quadratic for a subscriber with many rows. The same totals follow from a
factorised form: each side is first reduced per (subscriber, province,
service) to a row count and an amount sum, and only these groups are joined.
For a prepaid group (n_p rows, sum S_p) meeting a reserve group (n_r, S_r) the
pairs contribute ``n_r * S_p + n_p * S_r``, all under the same merged
province and service. The number of joined groups per subscriber is bounded by
the distinct (province, service) values on each side, not by its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.functions.money import charge_total


def allocation_groups(prepaid: DataFrame, reserve: DataFrame) -> DataFrame:
    """Merged allocation contributions per subscriber and attribute group.

    Returns ``sub_id, province, telecom_service_id, pairs, money_allocate``:
    ``pairs`` is the number of (prepaid, reserve) pairs or lone rows the group
    stands for and ``money_allocate`` their summed, unrounded amount. Summing
    ``money_allocate`` by province and service gives exactly what summing the
    row pairs would.
    """
    p = (
        prepaid.select(
            "sub_id",
            F.col("province").alias("p_province"),
            F.col("telecom_service_id").alias("p_service"),
            charge_total("allocate_value_not_vat").alias("p_amount"),
        )
        .groupBy("sub_id", "p_province", "p_service")
        .agg(F.count(F.lit(1)).alias("p_rows"), F.sum("p_amount").alias("p_sum"))
    )
    r = (
        reserve.select(
            F.col("sub_id").alias("r_sub_id"),
            F.col("province").alias("r_province"),
            F.col("telecom_service_id").alias("r_service"),
            charge_total("reserve_usage_not_vat", "prom_reserve_usage_not_vat").alias("r_amount"),
        )
        .groupBy("r_sub_id", "r_province", "r_service")
        .agg(F.count(F.lit(1)).alias("r_rows"), F.sum("r_amount").alias("r_sum"))
    )
    joined = p.join(r, p["sub_id"] == r["r_sub_id"], "full_outer")
    p_rows = F.coalesce(F.col("p_rows"), F.lit(1))
    r_rows = F.coalesce(F.col("r_rows"), F.lit(1))
    zero = F.lit(0)
    return joined.select(
        F.coalesce("sub_id", "r_sub_id").alias("sub_id"),
        F.coalesce("p_province", "r_province").alias("province"),
        F.coalesce("p_service", "r_service").alias("telecom_service_id"),
        (p_rows * r_rows).alias("pairs"),
        (
            r_rows * F.coalesce(F.col("p_sum"), zero) + p_rows * F.coalesce(F.col("r_sum"), zero)
        ).alias("money_allocate"),
    )
