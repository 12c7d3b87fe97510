"""Risk that a subscriber has no closed charges in the next billing cycle.

The measures of a cycle come from the loads of its own month, so they can be
taken for earlier cycles in the same way. For those it is known who was charged
again a cycle later; a logistic regression learns from them and scores the
subscribers of the cycle in question.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.functions.money import charge_total
from revledger.functions.periods import key_of, parse_key
from revledger.rules import DEFAULT_RULES, Rules
from revledger.sources.tables import Warehouse

RECENT_DAYS = 3
"""Daily loads, at the end of the month, that show whether a subscriber is still in use."""

MONTHLY_COUNTS = {
    "promotions": "sub_promotion_detail",
    "adjustments": "adjustment_detail",
    "prepaid": "rp_allocate_prepaid",
    "reserve": "rp_allocate_reserve",
}
MEASURES = ("charges", "calls", "usage", "leased", "recent", *MONTHLY_COUNTS)


def next_cycle(cycle: str) -> str:
    return key_of((parse_key(cycle).replace(day=1) + dt.timedelta(days=31)).replace(day=1))


def charged(wh: Warehouse, cycle: str) -> DataFrame:
    """Closed charges of a cycle that came in its own load; their subscribers are active in it."""
    return wh.load("sub_usage_charge_freeze", cycle).where(F.col("bill_cycle") == cycle)


def measures(wh: Warehouse, cycle: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What is known of each active subscriber by the end of the cycle's month.

    All tables are stacked and summed by subscriber, which takes one shuffle.
    Counts and amounts are on a logarithmic scale.
    """
    month_end = parse_key(next_cycle(cycle)) - dt.timedelta(days=1)
    last_days = [key_of(month_end - dt.timedelta(days=i)) for i in range(RECENT_DAYS)]
    one = F.lit(1.0)

    def counted(rows: DataFrame, **values: Column) -> DataFrame:
        return rows.groupBy("sub_id").agg(*(F.sum(v.cast("double")).alias(name) for name, v in values.items()))

    parts = [
        counted(
            charged(wh, cycle),
            charges=one,
            calls=F.coalesce("num_calls", F.lit(0)),
            usage=charge_total("dom_charge", "ser_charge"),
            leased=F.coalesce(F.col("telecom_service_id").isin(*rules.leased_line_services), F.lit(False)).cast("int"),
        ),
        counted(wh.load("sub_usage_charge", last_days), recent=one),
        *(counted(wh.load(table, cycle), **{name: one}) for name, table in MONTHLY_COUNTS.items()),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    summed = stacked.groupBy("sub_id").agg(*(F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MEASURES))
    logged = [(F.signum(m) * F.log1p(F.abs(m))).alias(m) for m in MEASURES]
    return summed.where(F.col("charges") > 0).select("sub_id", *logged)


def known_outcomes(wh: Warehouse, cycle: str, rules: Rules = DEFAULT_RULES) -> DataFrame | None:
    """Measures and outcome (``churned``) of all cycles before ``cycle``; none if no load is that old."""
    loads = wh.table("sub_usage_charge_freeze").where(F.col("input_time") <= cycle).select("input_time").distinct().collect()
    present = {r["input_time"] for r in loads}
    examples = []
    for earlier in sorted(c for c in present if next_cycle(c) in present):
        stayed = charged(wh, next_cycle(earlier)).select("sub_id", F.lit(0.0).alias("stayed")).distinct()
        rows = measures(wh, earlier, rules).join(stayed, "sub_id", "left")
        examples.append(rows.select(*MEASURES, F.coalesce("stayed", F.lit(1.0)).alias("churned")))
    return reduce(DataFrame.unionByName, examples) if examples else None


def subscriber_churn_scores(wh: Warehouse, cycle: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``churn_probability`` of every subscriber active in ``cycle``.

    Loads after the cycle's month are never read. Without an earlier cycle to
    learn from, every subscriber gets 0.5.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    examples = known_outcomes(wh, cycle, rules)
    scored = measures(wh, cycle, rules)
    if examples is None or examples.isEmpty():
        return scored.select("sub_id", F.lit(0.5).alias("churn_probability"))
    # The regression standardises the measures itself.
    steps = [VectorAssembler(inputCols=list(MEASURES), outputCol="measures"), LogisticRegression(featuresCol="measures", labelCol="churned", regParam=0.001)]
    model = Pipeline(stages=steps).fit(examples)
    return model.transform(scored).select("sub_id", vector_to_array("probability")[1].alias("churn_probability"))
