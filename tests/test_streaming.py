"""Streams over loads arriving as files: restarts neither lose nor double count."""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revledger.plans import analysis, sale
from revledger.sources.tables import Warehouse, spread_by_load
from revledger.streaming import dedup
from revledger.streaming.alerts import spend_limit_alerts
from revledger.streaming.dedup import usage_stream_dedup
from revledger.streaming.reports import sale_revenue_streaming, usage_revenue_streaming

from helpers import assert_same_rows


def _staged(spark, source_root, table, others):
    """A warehouse whose ``table`` is a folder receiving files, the rest copied."""
    root = tempfile.mkdtemp(prefix="arriving-")
    for name in others:
        src = os.path.join(source_root, f"{name}.parquet")
        dst = os.path.join(root, f"{name}.parquet")
        if os.path.isdir(src):
            shutil.copytree(src, dst)
        else:
            shutil.copy(src, dst)
    os.makedirs(os.path.join(root, f"{table}.parquet"))
    return root


def _arrive(spark, df, root, table, tag):
    """Write ``df`` as one new file of ``table``'s folder."""
    tmp = tempfile.mkdtemp(prefix="file-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    shutil.move(os.path.join(tmp, part), os.path.join(root, f"{table}.parquet", f"{tag}.parquet"))


def test_sale_stream_matches_batch_after_restart(spark, odd):
    lines = spark.read.parquet(os.path.join(odd, "rp_daily_revenue.parquet"))
    root = _staged(spark, odd, "rp_daily_revenue", ["shop", "product_catalog"])
    out = tempfile.mkdtemp(prefix="sale-stream-")
    _arrive(spark, lines.where(F.col("input_time") < "20240301"), root, "rp_daily_revenue", "a")
    sale_revenue_streaming(Warehouse(spark, root), f"{out}/report", f"{out}/ck")
    _arrive(spark, lines.where(F.col("input_time") >= "20240301"), root, "rp_daily_revenue", "b")
    got = sale_revenue_streaming(Warehouse(spark, root), f"{out}/report", f"{out}/ck").collect()
    sale_revenue_streaming(Warehouse(spark, root), f"{out}/report", f"{out}/ck")
    again = spark.read.parquet(f"{out}/report").select("date", "province_code", "product_code", "revenue").collect()
    expected = sale.sale_revenue_merged(Warehouse(spark, odd)).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in expected])
    assert_same_rows([tuple(r) for r in again], [tuple(r) for r in expected])


def test_usage_stream_matches_backfill_after_restart(spark, odd):
    usage = spark.read.parquet(os.path.join(odd, "sub_usage_charge.parquet"))
    root = _staged(spark, odd, "sub_usage_charge", ["sub_infrastructure", "collection_management"])
    out = tempfile.mkdtemp(prefix="usage-stream-")
    # A load split across two files still adds up.
    _arrive(spark, usage.where(F.col("input_time") < "20240215"), root, "sub_usage_charge", "a")
    _arrive(spark, usage.where((F.col("input_time") == "20240215") & (F.col("sub_id") % 2 == 0)), root, "sub_usage_charge", "b")
    half = usage_revenue_streaming(Warehouse(spark, root), f"{out}/report", f"{out}/ck").collect()
    expected = [tuple(r) for r in analysis.daily_service_revenue_span(Warehouse(spark, odd)).collect()]
    # Half of a load has arrived, so the report table has no row of it yet.
    before = [r for r in expected if r[0] < dt.date(2024, 2, 15)]
    assert_same_rows([tuple(r) for r in half], before)
    _arrive(spark, usage.where((F.col("input_time") == "20240215") & (F.col("sub_id") % 2 == 1)), root, "sub_usage_charge", "c")
    _arrive(spark, usage.where(F.col("input_time") > "20240215"), root, "sub_usage_charge", "d")
    usage_revenue_streaming(Warehouse(spark, root), f"{out}/report", f"{out}/ck", newest_complete=True)
    table = spark.read.parquet(f"{out}/report").select("date", "province_code", "product_code", "revenue")
    assert_same_rows([tuple(r) for r in table.collect()], expected)


def test_dedup_stream_writes_each_distinct_row_once(spark, odd):
    usage = spark.read.parquet(os.path.join(odd, "sub_usage_charge.parquet"))
    root = _staged(spark, odd, "sub_usage_charge", [])
    out = tempfile.mkdtemp(prefix="dedup-")
    # Repeats of one load arrive in two different files.
    _arrive(spark, usage, root, "sub_usage_charge", "a")
    usage_stream_dedup(Warehouse(spark, root), f"{out}/clean", f"{out}/ck").collect()
    _arrive(spark, usage.where(F.col("input_time") == "20240215"), root, "sub_usage_charge", "b")
    report = {r[0]: tuple(r[1:]) for r in usage_stream_dedup(Warehouse(spark, root), f"{out}/clean", f"{out}/ck").collect()}
    clean = spark.read.schema(usage.schema).parquet(f"{out}/clean")
    assert clean.count() == usage.distinct().count()
    assert clean.count() == clean.distinct().count()
    distinct = {r[0]: r[1] for r in usage.distinct().groupBy("input_time").count().collect()}
    assert {k: v[1] for k, v in report.items()} == distinct


def test_copies_are_dropped_in_the_shuffle_that_spreads_the_files(spark, odd):
    usage = spark.read.parquet(os.path.join(odd, "sub_usage_charge.parquet"))
    found = dedup.first_copies(spread_by_load(usage))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert found.exceptAll(usage.distinct()).isEmpty() and found.count() == usage.distinct().count()


@pytest.mark.parametrize("many", [2, 10_000])
def test_records_sent_over_and_over_come_once(spark, monkeypatch, many):
    monkeypatch.setattr(dedup, "MANY_ROWS", many)
    time = dt.datetime(2024, 3, 1, 10)
    rows = [(1, time, None, "20240301")] * 5 + [(1, time, "a", "20240301")] * 2 + [(1, time, "a", "20240302"), (None, None, None, "20240302"), (None, None, None, "20240302")]
    usage = spark.createDataFrame(rows, "sub_id long, sta_datetime timestamp, isdn string, input_time string").repartition(3)
    few = dedup.with_few_copies(usage)
    assert few.count() == (5 if many == 2 else 10)
    assert sorted(map(tuple, dedup.first_copies(spread_by_load(few)).collect()), key=repr) == sorted(set(rows), key=repr)
    target = os.path.join(tempfile.mkdtemp(prefix="dedup-"), "clean")
    for batch in (0, 1):
        dedup.DedupSink(target)(usage, batch)
        assert spark.read.schema(usage.schema).parquet(target).count() == 4


def test_alerts_are_written_once_when_their_load_is_complete(spark):
    root, out = tempfile.mkdtemp(prefix="arriving-"), tempfile.mkdtemp(prefix="alerts-")
    os.makedirs(os.path.join(root, "sub_usage_charge.parquet"))

    def arrive(tag, *rows):
        charges = "bill_cycle string, sub_id long, input_time string, dom_charge string, ser_charge string, int_charge string"
        _arrive(spark, spark.createDataFrame([("20240301", *r) for r in rows], charges), root, "sub_usage_charge", tag)

    def alerts(**options):
        found = spend_limit_alerts(Warehouse(spark, root), f"{out}/alerts", f"{out}/ck", limit=Decimal(100), **options)
        return sorted((r.sub_id, r.alert_load, int(r.total)) for r in found.collect())

    arrive("a", (1, "20240302", "60", "30", None), (2, "20240302", "101", "n/a", "0"), (3, "20240302", "100", None, None))
    assert alerts() == []
    # The first load is complete now. The second, of which a part is here, is not.
    arrive("b", (1, "20240303", "20", None, None))
    assert alerts() == [(2, "20240302", 101)]
    # The rest of it takes the first subscriber's total to 105, and the second one's back below the limit.
    arrive("c", (1, "20240303", "-5", None, None), (2, "20240303", "-50", None, None), (2, "20240304", "80", None, None))
    expected = [(1, "20240303", 105), (2, "20240302", 101)]
    assert alerts() == expected
    assert alerts(newest_complete=True) == expected
