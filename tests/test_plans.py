"""Plan shape and invariance of the three reports."""

import datetime as dt

import pytest

from revledger.plans import daily, monthly, sale
from revledger.sources.tables import Warehouse

from helpers import assert_same_rows

AS_OF = dt.date(2024, 3, 15)
REPORTS = {
    "sale_revenue": sale.sale_revenue,
    "daily_service_revenue": daily.daily_service_revenue,
    "monthly_close": monthly.monthly_close,
}


def _executed(df) -> str:
    """The final adaptive plan after running ``df`` (the initial plan is dropped)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_and_no_nested_loops(spark, sf001, name):
    plan = _executed(REPORTS[name](Warehouse(spark, sf001), AS_OF))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_daily_scans_usage_once_with_pushed_load_filter(spark, sf001):
    df = daily.daily_service_revenue(Warehouse(spark, sf001), AS_OF)
    plan = _executed(df)
    assert "ReusedExchange" in plan
    assert plan.count("sub_usage_charge.parquet") == 1
    assert "EqualTo(input_time,20240314)" in plan


def test_monthly_scans_each_fact_table_once(spark, sf001):
    plan = _executed(monthly.monthly_close(Warehouse(spark, sf001), AS_OF))
    for table in ("sub_usage_charge_freeze", "sub_promotion_detail", "adjustment_detail"):
        assert plan.count(f"{table}.parquet") == 1, table
    assert "EqualTo(input_time,20240201)" in plan


def test_sale_matches_codes_with_a_hash_join(spark, sf001):
    plan = _executed(sale.sale_revenue(Warehouse(spark, sf001), AS_OF))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_results_do_not_depend_on_partitioning_or_ansi(spark, odd, name):
    wh = Warehouse(spark, odd)
    base = [tuple(r) for r in REPORTS[name](wh, AS_OF).collect()]
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.ansi.enabled", "spark.sql.adaptive.enabled")}
    try:
        for partitions, ansi, adaptive in (("1", "false", "false"), ("13", "true", "false"), ("3", "false", "true")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            assert_same_rows([tuple(r) for r in REPORTS[name](Warehouse(spark, odd), AS_OF).collect()], base)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
