"""The three reports against their reference SQL on randomly generated loads.

Every table is made up for the test: a hot contract holding a third of the
charges, NULL keys, duplicate contract rows, repeated rows and junk money text.
"""

import datetime as dt
import random

import pytest

from revledger.plans import daily, dimensions, monthly, reference_sql, sale
from revledger.sources.tables import Warehouse

from helpers import assert_same_rows, duck
from warehouse import make_warehouse

MONEY = ["100", "20.5", "-3.25", "0", "n/a", "", "1,250.00", "NaN", None, "7", "12.5.0", "33"]
SERVICES = ["5", "11", "12", "29", "99", None]
PROVINCES = ["Q001", "Q002", "q003", None]
AREAS = ["Q001-0001", "Q002-0002", "q003-9", "Q4", None]


def _usage_rows(rng, n, loads, cycles):
    rows = []
    for _ in range(n):
        contract = 7 if rng.random() < 0.33 else rng.choice([1, 2, 3, 4, 5, None])
        row = (
            rng.randrange(1, 15),
            contract,
            rng.choice(SERVICES),
            rng.choice(cycles),
            rng.choice(MONEY),
            rng.choice(MONEY),
            rng.choice(MONEY),
            rng.choice(loads),
        )
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)
    return rows


def _contracts(rng, load, cycles):
    rows = []
    for c in [1, 2, 3, 5, 7, 7, 9]:
        rows.append((c, rng.choice(AREAS), rng.choice(cycles), rng.choice(["1", "1", "0", None]), load))
    return rows


def _infra(rng, loads):
    return [
        (rng.randrange(1, 50), s, rng.choice(PROVINCES), load)
        for load in loads
        for s in range(1, 15)
        for _ in range(rng.randrange(0, 3))
    ]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_daily_and_monthly_on_random_loads(spark, seed):
    rng = random.Random(seed)
    usage_cols = "sub_id contract_id telecom_service_id bill_cycle dom_charge ser_charge int_charge input_time"
    facts = _usage_rows(rng, 120, ["20240201"], ["20240201", "20240101"])
    promo = [(r[0], r[1], r[2], r[3], r[4], r[7]) for r in _usage_rows(rng, 40, ["20240201"], ["20240201"])]
    adj = [(r[0], r[1], r[2], r[3], r[5], r[7]) for r in _usage_rows(rng, 30, ["20240201"], ["20240201", "20240301"])]
    prepaid = [
        (rng.randrange(1, 8), rng.choice(PROVINCES), rng.choice(SERVICES), rng.choice(MONEY), "20240201")
        for _ in range(25)
    ]
    reserve = [
        (rng.randrange(1, 8), rng.choice(PROVINCES), rng.choice(SERVICES), rng.choice(MONEY), rng.choice(MONEY), "20240201")
        for _ in range(20)
    ]
    root = make_warehouse(
        spark,
        {
            "sub_usage_charge": (usage_cols, _usage_rows(rng, 150, ["20240314", "20240313"], ["20240301", "20240201"])),
            "sub_usage_charge_freeze": (usage_cols, facts),
            "sub_promotion_detail": ("sub_id contract_id telecom_service_id bill_cycle amount input_time", promo),
            "adjustment_detail": ("sub_id contract_id telecom_service_id bill_cycle amount input_time", adj),
            "collection_management": (
                "contract_id pay_area_code applied_cycle status input_time",
                _contracts(rng, "20240201", ["20240201", "20240101"]),
            ),
            "sub_infrastructure": ("sub_infrastructure_id sub_id province input_time", _infra(rng, ["20240314", "20240229"])),
            "rp_allocate_prepaid": ("sub_id province telecom_service_id allocate_value_not_vat input_time", prepaid),
            "rp_allocate_reserve": (
                "sub_id province telecom_service_id reserve_usage_not_vat prom_reserve_usage_not_vat input_time",
                reserve,
            ),
        },
    )
    con = duck(root)
    wh = Warehouse(spark, root)
    as_of = dt.date(2024, 3, 15)
    for name, job in (("daily_service_revenue", daily.daily_service_revenue), ("monthly_close", monthly.monthly_close)):
        expected = con.execute(reference_sql(name)).fetchall()
        assert_same_rows([tuple(r) for r in job(wh, as_of).collect()], expected)


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_sale_revenue_on_random_loads(spark, seed):
    rng = random.Random(seed)
    codes = ["41.01", "41.02", "43.1", "58.99", "63.01", " 41.01", "41.010"]
    lines = []
    for i in range(150):
        shop = 1 if rng.random() < 0.33 else rng.choice([2, 3, 4, 99])
        row = (
            rng.choice(["20240314", "20240313", "2024031", "20240230", None]),
            rng.choice(["3", "3", "2", None]),
            shop,
            rng.choice(codes),
            rng.choice(MONEY),
            rng.choice(MONEY + [None, None]),
            rng.choice(MONEY),
            rng.choice(["10", "8", None, "x"]),
            rng.choice(MONEY),
            i,
            rng.choice(["20240314", "20240313", "20240312"]),
        )
        lines.append(row)
        if rng.random() < 0.1:
            lines.append(row)
    # One row per shop and load; shops change province (NULL included) and skip loads.
    shops = [
        (s, rng.choice(PROVINCES), load)
        for load in ("20240312", "20240313", "20240314")
        for s in (1, 2, 3, 4)
        if rng.random() < 0.85
    ]
    root = make_warehouse(
        spark,
        {
            "rp_daily_revenue": (
                "sale_trans_date sale_trans_status shop_id accounting_code amount discount_amount_tax "
                "discount_amount price_vat vat_amount sale_trans_detail_id input_time",
                lines,
            ),
            "shop": ("shop_id province input_time", shops),
            "product_catalog": (
                "product_code product_name accounting_code",
                [("01", "A", "41.01;41.02"), ("02", "B", "41.010;43.1;"), ("02", "B2", "58.99"), ("03", "C", "41.02")],
            ),
        },
    )
    expected = duck(root).execute(reference_sql("sale_revenue")).fetchall()
    got = [tuple(r) for r in sale.sale_revenue(Warehouse(spark, root), dt.date(2024, 3, 15)).collect()]
    assert_same_rows(got, expected)
    moves = duck(root).execute(reference_sql("shop_province_moves")).fetchall()
    got = [tuple(r) for r in dimensions.shop_province_moves(Warehouse(spark, root)).collect()]
    assert_same_rows(got, moves)
