"""Operators against brute-force versions on random inputs with odd rows."""

import itertools
import os
import random
from collections import defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from revledger.operators import allocation_groups, latest_per_key
from revledger.operators.catalog import code_map


def test_allocation_groups_equal_row_pairs(spark):
    rng = random.Random(11)
    provinces = ["Q001", "Q002", None]
    services = ["5", "11", "99", None]
    money = ["10", "2.5", "n/a", None, "-4", "1,0"]
    prepaid = [
        (rng.choice([1, 2, 3, 4, None]), rng.choice(provinces), rng.choice(services), rng.choice(money))
        for _ in range(60)
    ]
    reserve = [
        (rng.choice([1, 2, 5, None]), rng.choice(provinces), rng.choice(services), rng.choice(money), rng.choice(money))
        for _ in range(40)
    ]
    p = spark.createDataFrame(prepaid, "sub_id long, province string, telecom_service_id string, allocate_value_not_vat string")
    r = spark.createDataFrame(
        reserve,
        "sub_id long, province string, telecom_service_id string, reserve_usage_not_vat string, prom_reserve_usage_not_vat string",
    )
    got = {
        (row[0], row[1]): row[2]
        for row in allocation_groups(p, r)
        .groupBy("province", "telecom_service_id")
        .agg(F.sum("money_allocate"))
        .collect()
    }

    def m(x):
        try:
            return D(x) if x is not None and x.replace("-", "", 1).replace(".", "", 1).isdigit() else D(0)
        except Exception:
            return D(0)

    expected = defaultdict(D)
    paired_p, paired_r = set(), set()
    for (i, a), (j, b) in itertools.product(enumerate(prepaid), enumerate(reserve)):
        if a[0] is not None and a[0] == b[0]:
            paired_p.add(i)
            paired_r.add(j)
            key = (a[1] if a[1] is not None else b[1], a[2] if a[2] is not None else b[2])
            expected[key] += m(a[3]) + m(b[3]) + m(b[4])
    for i, a in enumerate(prepaid):
        if i not in paired_p:
            expected[(a[1], a[2])] += m(a[3])
    for j, b in enumerate(reserve):
        if j not in paired_r:
            expected[(b[1], b[2])] += m(b[3]) + m(b[4])
    assert got == dict(expected)


def test_latest_per_key(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(20), rng.randrange(1000), rng.choice(["Q1", "Q2", None])) for _ in range(400)]
    rows = list({r[:2]: r for r in rows}.values())
    df = spark.createDataFrame(rows, "sub_id long, sub_infrastructure_id long, province string")
    got = {r[0]: (r[1], r[2]) for r in latest_per_key(df, ["sub_id"], "sub_infrastructure_id", ["province"]).collect()}
    best = {}
    for s, i, p in rows:
        if s not in best or i > best[s][0]:
            best[s] = (i, p)
    assert got == best


def test_code_map_keeps_elements_as_written(spark):
    # Made-up catalog rows with a repeated element, a trailing separator and a leading space.
    catalog = spark.createDataFrame(
        [("01", "A", "41.01;41.01;41.02"), ("02", "B", "41.02;"), ("03", "C", " 41.03")],
        "product_code string, product_name string, accounting_code string",
    )
    got = sorted((r[0], r[2]) for r in code_map(catalog).collect())
    assert got == [("01", "41.01"), ("01", "41.02"), ("02", ""), ("02", "41.02"), ("03", " 41.03")]


def test_snapshot_views_expose_one_load(spark):
    from warehouse import make_warehouse

    from revledger.sources.tables import Warehouse

    root = make_warehouse(
        spark,
        {"shop": ("shop_id province input_time", [(1, "Q001", "20240313"), (1, "Q002", "20240314"), (2, None, "20240314")])},
    )
    frames = Warehouse(spark, root).snapshot_views(["shop"], "20240314")
    assert frames["shop"].count() == 2
    assert spark.sql("SELECT count(*) FROM shop WHERE province = 'Q002'").first()[0] == 1


def test_by_province_orders_unknown_first_or_last(spark):
    from revledger.plans.analysis import by_province

    df = spark.createDataFrame(
        [("Q002", "01"), (None, "02"), ("Q001", None), ("Q001", "01"), (None, None)],
        "province_code string, product_code string",
    )
    assert [tuple(r) for r in by_province(df).collect()] == [
        (None, None), (None, "02"), ("Q001", None), ("Q001", "01"), ("Q002", "01")
    ]
    assert [r[0] for r in by_province(df, descending=True).collect()] == ["Q002", "Q001", "Q001", None, None]


def test_catalog_warehouse_reads_metastore_tables(spark):
    from revledger.plans import daily
    from revledger.sources.tables import CatalogWarehouse, Warehouse

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS billing_test")
    for name in ("sub_usage_charge", "sub_infrastructure", "collection_management"):
        spark.read.parquet(f"{root}/{name}.parquet").write.mode("overwrite").saveAsTable(f"billing_test.{name}")
    from_files = daily.daily_service_revenue(Warehouse(spark, root), "2024-03-15").collect()
    from_catalog = daily.daily_service_revenue(CatalogWarehouse(spark, "billing_test"), "2024-03-15").collect()
    assert sorted(map(tuple, from_files), key=repr) == sorted(map(tuple, from_catalog), key=repr)


def test_load_partitioned_copy_prunes_and_agrees(spark):
    import tempfile

    from revledger.plans import monthly
    from revledger.sources.tables import TABLES, Warehouse, write_by_load

    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    dst = tempfile.mkdtemp(prefix="by-load-")
    for name in TABLES:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        target = os.path.join(dst, f"{name}.parquet")
        if "input_time" in df.columns:
            write_by_load(df, target)
        else:
            df.write.parquet(target)
    flat = monthly.monthly_close(Warehouse(spark, src), "2024-03-15").collect()
    parted_wh = Warehouse(spark, dst)
    parted = monthly.monthly_close(parted_wh, "2024-03-15")
    assert sorted(map(tuple, flat), key=repr) == sorted(map(tuple, parted.collect()), key=repr)
    assert parted_wh.table("sub_usage_charge_freeze").schema["input_time"].dataType.simpleString() == "string"
    plan = parted_wh.load("sub_usage_charge_freeze", "20240201")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(input_time" in plan
