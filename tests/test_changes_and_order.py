"""The log of changes rebuilds its table, and ordered reports come out in order."""

import os
import re

import pytest

from revledger import jobs
from revledger.plans import analysis
from revledger.plans.changes import change_log, load_from_log
from revledger.sources.tables import Warehouse

from helpers import assert_same_rows
from warehouse import make_warehouse


def test_change_log_by_hand(spark):
    rows = [
        (1, "Q001", "a", "20240301"), (1, "Q001", "a", "20240302"), (1, "Q002", None, "20240303"),
        # Away for one load, and back with the same values.
        (2, None, "b", "20240301"), (2, None, "b", "20240303"),
        # A copy within a load.
        (3, "Q003", "c", "20240302"), (3, "Q003", "c", "20240302"),
    ]
    wh = Warehouse(spark, make_warehouse(spark, {"shop": ("shop_id province name input_time", rows)}))
    log = change_log(wh.table("shop"), "shop", "shop_id")
    got = [(r.record_id, r.input_time[-1], r.change, r.changed_columns, r.record and r.record.province) for r in log.collect()]
    assert sorted(got, key=repr) == [
        (1, "1", "added", [], "Q001"),
        (1, "3", "changed", ["name", "province"], "Q002"),
        (2, "1", "added", [], None),
        (2, "2", "removed", [], None),
        (2, "3", "added", [], None),
        (3, "2", "added", [], "Q003"),
        (3, "3", "removed", [], None),
    ]


@pytest.mark.parametrize("table, id_column", [("shop", "shop_id"), ("sub_infrastructure", "sub_infrastructure_id")])
def test_any_load_can_be_rebuilt_from_the_log(spark, sf001, tmp_path, table, id_column):
    rows = Warehouse(spark, sf001).table(table)
    change_log(rows, table, id_column).write.parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    assert log.count() < rows.count() / 5
    for load in ("20240129", "20240229", "20240402"):
        rebuilt, kept = load_from_log(log, load), rows.where(rows["input_time"] == load).distinct()
        assert rebuilt.count() == kept.count() > 0
        assert rebuilt.select(*rows.columns).exceptAll(kept).isEmpty()


def test_change_log_with_differing_copies_and_null_ids(spark):
    rows = [
        # One load holds two versions of a record; either may count, but only one.
        (1, "Q001", "a", "20240301"), (1, "Q001", "a", "20240302"), (1, "Q002", "b", "20240302"), (1, "Q002", "b", "20240303"),
        (None, "Q003", None, "20240301"), (None, "Q003", None, "20240302"), (None, None, None, "20240303"),
    ]
    wh = Warehouse(spark, make_warehouse(spark, {"shop": ("shop_id province name input_time", rows)}))
    table = wh.table("shop")
    log = change_log(table, "shop", "shop_id").cache()
    got = [(r.record_id, r.input_time[-1], r.change, r.changed_columns) for r in log.collect()]
    assert [r for r in got if r[0] is None] == [(None, "1", "added", []), (None, "3", "changed", ["province"])]
    assert [r[2] for r in sorted(r for r in got if r[0] == 1)] == ["added", "changed"]
    for load in ("20240301", "20240302", "20240303"):
        rebuilt = [tuple(r) for r in load_from_log(log, load).select(*table.columns).collect()]
        assert len(rebuilt) == 2 and set(rebuilt) <= set(rows)


def test_change_log_moves_records_once_for_each_version(spark, sf001):
    log = change_log(Warehouse(spark, sf001).table("shop"), "shop", "shop_id")
    plan = log._jdf.queryExecution().executedPlan().toString()
    # Equal values are brought together, then the versions of a record. No row of a single load is sent on.
    assert len(re.findall("Exchange hashpartitioning", plan)) == 2, plan


def test_change_log_sends_the_list_of_loads_not_the_table(spark):
    rows = [(1, "Q001", "a", "20240301"), (1, "Q002", "a", "20240302")]
    wh = Warehouse(spark, make_warehouse(spark, {"shop": ("shop_id province name input_time", rows)}))
    log = change_log(wh.table("shop"), "shop", "shop_id")
    joins = re.findall(r"\w+Join .*", log._jdf.queryExecution().executedPlan().toString())
    assert joins and all(j.startswith("BroadcastHashJoin") and "BuildRight" in j for j in joins), joins


def test_reports_come_in_province_order(spark):
    rows = [("Q002", "01"), (None, "02"), ("Q001", None), ("Q002", None), (None, None), ("Q001", "02")]
    report = spark.createDataFrame(rows, "province_code string, product_code string").repartition(4)
    up = [(None, None), (None, "02"), ("Q001", None), ("Q001", "02"), ("Q002", None), ("Q002", "01")]
    down = [("Q002", None), ("Q002", "01"), ("Q001", None), ("Q001", "02"), (None, None), (None, "02")]
    assert [tuple(r) for r in analysis.by_province(report).collect()] == up
    assert [tuple(r) for r in analysis.by_province(report, descending=True).collect()] == down


@pytest.mark.parametrize("name", ["monthly_close_ordered", "monthly_allocation_ordered"])
def test_ordered_jobs_return_rows_by_position(spark, name):
    rows = getattr(jobs, name)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    provinces = [r["province_code"] for r in rows]
    known = [p for p in provinces if p is not None]
    assert known == sorted(known, reverse=name == "monthly_allocation_ordered")
    unknown = len(provinces) - len(known)
    assert (provinces[len(known) :] if name == "monthly_allocation_ordered" else provinces[:unknown]) == [None] * unknown
