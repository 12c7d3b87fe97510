"""Subscriber behaviour: anomaly scores of daily charges and usage segments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revledger.functions.money import charge_total
from revledger.operators.graph import materialize
from revledger.sources.tables import Warehouse

MAD_TO_SIGMA = 1.4826
"""Scale turning a median absolute deviation into a normal standard deviation."""

NO_SPREAD = 1e-12
"""Share of the squared mean up to which a variance is the rounding error of equal amounts."""


def daily_charge_totals(wh: Warehouse) -> DataFrame:
    """Usage charge total per (load, subscriber, service)."""
    usage = wh.table("sub_usage_charge")
    return usage.groupBy("input_time", "sub_id", "telecom_service_id").agg(
        F.sum(charge_total("dom_charge", "ser_charge", "int_charge")).cast("double").alias("amount")
    )


def charge_anomaly_scores(
    wh: Warehouse, threshold: float = 3.5, min_history: int = 3, accuracy: int = 10_000
) -> DataFrame:
    """Score each subscriber's daily charges against its history and its peers.

    * ``z_history``: distance of the day's total from the subscriber's mean
      total on its other loads of the same service, in standard deviations
      (leave-one-out; NULL with fewer than ``min_history`` other loads or no
      spread).
    * ``z_peers``: robust distance from the median of all subscribers of the
      same service on the same load, in MAD-derived standard deviations.
    * ``closed_ratio``: the day's total over the subscriber's mean closed
      monthly usage (from the frozen charges), a check against billed history.

    ``score`` is the smaller absolute z when both exist (the charge departs
    from its own history *and* from its peers), else the one that exists;
    ``flagged`` marks scores above ``threshold``. The history window is partitioned by (subscriber, service)
    and holds at most one row per load; peer statistics are approximate
    percentiles computed per (load, service) without collecting any group.
    """
    totals = daily_charge_totals(wh)
    own = Window.partitionBy("sub_id", "telecom_service_id")
    n = F.count(F.lit(1)).over(own) - 1
    s = F.sum("amount").over(own) - F.col("amount")
    ss = F.sum(F.col("amount") * F.col("amount")).over(own) - F.col("amount") * F.col("amount")
    scored = totals.withColumn("_n", n).withColumn("_mean", F.try_divide(s, F.col("_n"))).withColumn(
        "_var", F.try_divide(ss - F.col("_n") * F.col("_mean") * F.col("_mean"), F.col("_n") - 1)
    )
    z_history = F.when(
        (F.col("_n") >= min_history) & (F.col("_var") > NO_SPREAD * F.col("_mean") * F.col("_mean")),
        F.try_divide(F.col("amount") - F.col("_mean"), F.sqrt("_var")),
    )

    peers = totals.groupBy("input_time", "telecom_service_id").agg(
        F.percentile_approx("amount", 0.5, accuracy).alias("_median")
    )
    spread = (
        totals.join(peers, ["input_time", "telecom_service_id"])
        .groupBy("input_time", "telecom_service_id")
        .agg(
            F.first("_median").alias("_median"),
            F.percentile_approx(F.abs(F.col("amount") - F.col("_median")), 0.5, accuracy).alias("_mad"),
        )
    )
    z_peers = F.when(
        F.col("_mad") > 0,
        F.try_divide(F.col("amount") - F.col("_median"), F.lit(MAD_TO_SIGMA) * F.col("_mad")),
    )

    closed = (
        wh.table("sub_usage_charge_freeze")
        .groupBy("sub_id", "input_time")
        .agg(F.sum(charge_total("dom_charge", "ser_charge")).cast("double").alias("_month"))
        .groupBy("sub_id")
        .agg(F.avg("_month").alias("_closed_mean"))
    )
    out = (
        scored.withColumn("z_history", z_history)
        .join(spread, ["input_time", "telecom_service_id"], "left")
        .withColumn("z_peers", z_peers)
        .join(closed, "sub_id", "left")
    )
    score = F.coalesce(F.least(F.abs("z_history"), F.abs("z_peers")), F.abs("z_history"), F.abs("z_peers"))
    return out.select(
        "input_time",
        "sub_id",
        "telecom_service_id",
        "amount",
        "z_history",
        "z_peers",
        F.try_divide(F.col("amount"), F.col("_closed_mean")).alias("closed_ratio"),
        score.alias("score"),
        F.coalesce(score > threshold, F.lit(False)).alias("flagged"),
    )


SEGMENT_FEATURES = ("usage", "promotion", "prepaid", "reserve")


def subscriber_features(wh: Warehouse) -> DataFrame:
    """Per subscriber, mean monthly usage, promotion, prepaid and reserve amounts.

    Each table is summed per (subscriber, monthly load) and averaged over the
    loads it appears in; missing behaviour counts 0.
    """
    def monthly(table: str, amount, name: str) -> DataFrame:
        return (
            wh.table(table)
            .groupBy("sub_id", "input_time")
            .agg(F.sum(amount).cast("double").alias("_m"))
            .groupBy("sub_id")
            .agg(F.avg("_m").alias(name))
        )

    parts = [
        monthly("sub_usage_charge_freeze", charge_total("dom_charge", "ser_charge"), "usage"),
        monthly("sub_promotion_detail", charge_total("amount"), "promotion"),
        monthly("rp_allocate_prepaid", charge_total("allocate_value_not_vat"), "prepaid"),
        monthly(
            "rp_allocate_reserve",
            charge_total("reserve_usage_not_vat", "prom_reserve_usage_not_vat"),
            "reserve",
        ),
    ]
    subs = reduce(DataFrame.unionByName, [p.select("sub_id") for p in parts]).distinct()
    joined = reduce(lambda acc, p: acc.join(p, "sub_id", "left"), parts, subs)
    return joined.select("sub_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in SEGMENT_FEATURES])


def subscriber_usage_segments(wh: Warehouse, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster subscribers by behaviour with distributed k-means.

    Amounts are sign-preserving log scaled (``sign(x) * log1p(|x|)``) and
    standardised, so no single large account dominates the distances. Returns
    the features with ``segment`` (0 to k-1) and ``distance`` to its centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # The scaler, every round of the clustering and the result read the features.
    feats = materialize(subscriber_features(wh))
    scaled_cols = [F.signum(c) * F.log1p(F.abs(c)) for c in SEGMENT_FEATURES]
    logged = feats.select("sub_id", *SEGMENT_FEATURES, *[c.alias(f"_{n}") for c, n in zip(scaled_cols, SEGMENT_FEATURES)])
    vec = VectorAssembler(inputCols=[f"_{n}" for n in SEGMENT_FEATURES], outputCol="_raw").transform(logged)
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec)
    data = scaler.transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(data)
    centres = model.clusterCenters()
    assigned = model.transform(data)
    centre_arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    feat = vector_to_array("features")
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(feat, F.element_at(centre_arr, F.col("segment") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return assigned.select("sub_id", *SEGMENT_FEATURES, F.col("segment").cast("int"), dist.alias("distance"))
