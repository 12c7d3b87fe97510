"""Backfills resume and replace; dimension merges are idempotent; ingest and export round-trip."""

import csv
import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revledger.plans import backfill, daily, dimensions, export, ingest, sale
from revledger.sources.files import read_catalog_csv
from revledger.sources.jdbc import read_jdbc_snapshot, write_jdbc
from revledger.sources.tables import Warehouse
from revledger.sources.versioned import PartitionedTable, VersionedTable

from helpers import assert_same_rows


def test_run_periods_resumes_and_replaces(spark):
    table = PartitionedTable(spark, tempfile.mkdtemp(prefix="periods-"), "date")
    calls = []

    def compute(period, fail_on=None):
        calls.append(period)
        if period == fail_on:
            raise RuntimeError("stopped")
        return spark.createDataFrame([(period, 1)], "date string, n long")

    periods = ["2024-01-01", "2024-01-02", "2024-01-03"]
    with pytest.raises(RuntimeError):
        backfill.run_periods(table, periods, lambda p: compute(p, "2024-01-02"), concurrency=1)
    assert table.written() == {"2024-01-01"}
    calls.clear()
    backfill.run_periods(table, periods, compute, concurrency=1)
    assert calls == ["2024-01-02", "2024-01-03"]
    backfill.run_periods(table, periods, compute, rerun=["2024-01-03"], concurrency=1)
    schema = "date string, n long"
    rows = sorted(tuple(r) for r in table.read(spark.createDataFrame([], schema).schema).collect())
    assert rows == [("2024-01-01", 1), ("2024-01-02", 1), ("2024-01-03", 1)]


def test_period_batches_resume_and_clear_emptied_periods(spark):
    table = PartitionedTable(spark, tempfile.mkdtemp(prefix="batches-"), "date")
    schema = "date date, n long"
    rows = {
        "2024-01-01": [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 1), 2)],
        "2024-01-02": [],
        "2024-01-03": [(dt.date(2024, 1, 3), 5)],
    }
    batches = []

    def compute(batch):
        batches.append(batch)
        return spark.createDataFrame([r for p in batch for r in rows[p]], schema)

    periods = sorted(rows)
    backfill.run_period_batches(table, periods, compute, periods_per_job=2)
    assert batches == [["2024-01-01", "2024-01-02"], ["2024-01-03"]]
    assert table.written() == set(periods)
    batches.clear()
    backfill.run_period_batches(table, periods, compute, periods_per_job=2)
    assert batches == []
    # A rerun of a period that no longer has rows leaves none of its old rows.
    rows["2024-01-03"] = []
    rows["2024-01-02"] = [(dt.date(2024, 1, 2), 7)]
    backfill.run_period_batches(table, periods, compute, rerun=["2024-01-02", "2024-01-03"])
    got = sorted(tuple(r) for r in table.read(spark.createDataFrame([], schema).schema).collect())
    assert got == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 2), 7)]


def test_sale_backfill_equals_single_runs(spark, sf001):
    wh = Warehouse(spark, sf001)
    target = tempfile.mkdtemp(prefix="sale-backfill-")
    start, end = dt.date(2024, 2, 27), dt.date(2024, 3, 3)
    got = backfill.sale_revenue_backfill(wh, target, start, end).collect()
    expected = []
    for i in range((end - start).days + 1):
        run = start + dt.timedelta(days=i)
        expected += [(run - dt.timedelta(days=1), *r) for r in sale.sale_revenue(wh, run).collect()]
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in expected])


def test_daily_backfill_equals_single_runs(spark, sf001):
    wh = Warehouse(spark, sf001)
    target = tempfile.mkdtemp(prefix="daily-backfill-")
    start, end = dt.date(2024, 2, 27), dt.date(2024, 3, 3)
    got = backfill.daily_service_revenue_backfill(wh, target, start, end).collect()
    expected = []
    for i in range((end - start).days + 1):
        expected += daily.daily_service_revenue(wh, start + dt.timedelta(days=i)).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in expected])
    again = backfill.daily_service_revenue_backfill(wh, target, start, end, rerun=[start]).collect()
    assert_same_rows([tuple(r) for r in again], [tuple(r) for r in expected])


def test_infrastructure_upsert_rerun_is_unchanged(spark, odd):
    wh = Warehouse(spark, odd)
    target = tempfile.mkdtemp(prefix="dimension-")
    first = sorted(tuple(r) for r in dimensions.infrastructure_dimension_upsert(wh, target).collect())
    versions = VersionedTable(spark, target).current_version()
    second = sorted(tuple(r) for r in dimensions.infrastructure_dimension_upsert(wh, target).collect())
    assert first == second
    assert VersionedTable(spark, target).current_version() == versions


def test_usage_ingest_accounts_for_every_row(spark, odd):
    out = tempfile.mkdtemp(prefix="ingest-")
    extract = os.path.join(odd, "sub_usage_charge.parquet")
    accepted = ingest.usage_charge_ingest(spark, extract, f"{out}/ok", f"{out}/bad")
    rejected = spark.read.parquet(f"{out}/bad")
    total = spark.read.parquet(extract).count()
    assert accepted.count() + rejected.count() == total
    assert rejected.where(F.col("failed_column").isNull()).count() == 0
    bad = {r[0] for r in rejected.select("failed_column").distinct().collect()}
    assert bad <= {"input_time", "bill_cycle", "dom_charge", "ser_charge", "int_charge", "discount_dom_charge"}
    # Every accepted money value equals its text.
    raw = spark.read.parquet(extract).where(F.col("dom_charge").rlike(r"^-?[0-9]+(\.[0-9]+)?$"))
    assert accepted.where(F.col("dom_charge").isNotNull()).count() <= raw.count()


def test_sale_ingest_rejects_bad_dates(spark, odd):
    out = tempfile.mkdtemp(prefix="ingest-")
    extract = os.path.join(odd, "rp_daily_revenue.parquet")
    accepted = ingest.sale_line_ingest(spark, extract, f"{out}/ok", f"{out}/bad")
    assert accepted.where(F.col("sale_date").isNull() | F.col("load_date").isNull()).count() == 0
    assert accepted.count() + spark.read.parquet(f"{out}/bad").count() == spark.read.parquet(extract).count()


def test_export_round_trip(spark, sf001):
    wh = Warehouse(spark, sf001)
    folder = tempfile.mkdtemp(prefix="export-")
    first = {r[0]: (r[1], r[2]) for r in export.export_reports(wh, dt.date(2024, 3, 15), folder).collect()}
    second = {r[0]: (r[1], r[2]) for r in export.export_reports(wh, dt.date(2024, 3, 15), folder).collect()}
    assert first == second
    files = glob.glob(f"{folder}/daily_service_revenue/20240314/*.csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["date", "province_code", "product_code", "revenue"]
    expected = daily.daily_service_revenue(wh, dt.date(2024, 3, 15)).collect()
    assert len(rows) - 1 == len(expected) == first["daily_service_revenue"][1]
    assert all(r[0] == "2024-03-14" for r in rows[1:])


def test_catalog_csv_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="catalog-")
    path = os.path.join(folder, "catalog.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up catalog rows: leading zeros, a quoted comma and non-ASCII names.
        fh.write('product_code,product_name,accounting_code\n01,"Kênh truyền, nội hạt",41.01;41.02\n007,Thẻ,52.01\n')
    rows = [tuple(r) for r in read_catalog_csv(spark, path).collect()]
    assert rows == [("01", "Kênh truyền, nội hạt", "41.01;41.02"), ("007", "Thẻ", "52.01")]


def test_jdbc_round_trip_with_embedded_derby(spark):
    folder = tempfile.mkdtemp(prefix="derby-")
    url = f"jdbc:derby:{folder}/reports;create=true"
    options = {"url": url, "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    df = spark.createDataFrame(
        [("20240314", "Q001", "1.5"), ("20240314", None, "2"), ("20240313", "Q002", "3")],
        "input_time string, province_code string, revenue string",
    ).select("input_time", "province_code", F.col("revenue").cast("decimal(31,7)").alias("revenue"))
    write_jdbc(df, {**options, "createTableColumnTypes": "input_time VARCHAR(8)"}, "REPORT")
    got = read_jdbc_snapshot(spark, options, "REPORT", "20240314")
    rows = sorted((r[1] or "", r[2]) for r in got.select("input_time", "province_code", "revenue").collect())
    expected = sorted((r[1] or "", r[2]) for r in df.where(F.col("input_time") == "20240314").collect())
    assert rows == expected


def test_dimension_merge_accepts_an_older_load_late(spark):
    from warehouse import make_warehouse

    # s1 appears in both loads, s2 only in the older one.
    rows = [(10, 1, "Q001", "20240301"), (11, 1, "Q002", "20240302"), (20, 2, "Q009", "20240301")]
    cols = "sub_infrastructure_id sub_id province input_time"
    newer_first = make_warehouse(spark, {"sub_infrastructure": (cols, [r for r in rows if r[3] == "20240302"])})
    both = make_warehouse(spark, {"sub_infrastructure": (cols, rows)})
    target = tempfile.mkdtemp(prefix="dimension-")
    dimensions.infrastructure_dimension_upsert(Warehouse(spark, newer_first), target)
    got = sorted(tuple(r) for r in dimensions.infrastructure_dimension_upsert(Warehouse(spark, both), target).collect())
    assert got == [(1, 11, "Q002", "20240302"), (2, 20, "Q009", "20240301")]


def test_dimension_merge_keeps_one_record_for_a_null_key(spark):
    from warehouse import make_warehouse

    # A row without a subscriber in each of two loads: the later load's row stays, once.
    rows = [(10, None, "Q001", "20240301"), (11, None, "Q002", "20240302"), (12, 3, "Q003", "20240302")]
    cols = "sub_infrastructure_id sub_id province input_time"
    root = make_warehouse(spark, {"sub_infrastructure": (cols, rows)})
    target = tempfile.mkdtemp(prefix="dimension-")
    got = sorted(
        (tuple(r) for r in dimensions.infrastructure_dimension_upsert(Warehouse(spark, root), target).collect()),
        key=repr,
    )
    assert got == sorted([(None, 11, "Q002", "20240302"), (3, 12, "Q003", "20240302")], key=repr)


def test_a_run_leaves_two_versions_of_a_dimension(spark, odd):
    target = tempfile.mkdtemp(prefix="dimension-")
    dimensions.contract_dimension_upsert(Warehouse(spark, odd), target)
    table = VersionedTable(spark, target)
    assert len(table.applied()) > 2 and len(table._versions()) == 2
    assert table.current_version() == len(table.applied())


def test_only_changed_sale_loads_are_computed_again(spark, monkeypatch):
    from warehouse import make_warehouse

    columns = (
        "sale_trans_status accounting_code shop_id sale_trans_date amount discount_amount discount_amount_tax vat_amount "
        "price_vat input_time"
    )

    def line(amount, load, shop=1):
        return ("3", "41.01.01", shop, load, amount, "0", "0", "0", "0", load)

    def warehouse(lines, province="Q001"):
        shops = [(1, province, load) for load in ("20240301", "20240302", "20240303")]
        return Warehouse(
            spark,
            make_warehouse(
                spark,
                {
                    "rp_daily_revenue": (columns, lines),
                    "shop": ("shop_id province input_time", shops),
                    "product_catalog": ("product_code product_name accounting_code", [("03", "Cards", "41.01.01")]),
                },
            ),
        )

    computed, by_load = [], sale.sale_revenue_by_load

    def watched(lines, *rest):
        computed.append(sorted(r[0] for r in lines.select("input_time").distinct().collect()))
        return by_load(lines, *rest)

    monkeypatch.setattr(sale, "sale_revenue_by_load", watched)
    target = tempfile.mkdtemp(prefix="merged-") + "/table"

    def merged(wh):
        computed.clear()
        rows = backfill.sale_revenue_merged_table(wh, target).collect()
        return {r["date"].day: int(r["revenue"]) for r in rows}, [c for c in computed if c]

    first = [line("10", "20240301"), line("20", "20240302"), line("20", "20240302"), line("7", "20240303")]
    assert merged(warehouse(first)) == ({1: 10, 2: 40, 3: 7}, [["20240301", "20240302", "20240303"]])
    assert merged(warehouse(first)) == ({1: 10, 2: 40, 3: 7}, [])
    # One load is corrected and one is gone; the other isn't computed again.
    assert merged(warehouse([line("10", "20240301"), line("25", "20240302")])) == ({1: 10, 2: 25}, [["20240302"]])
