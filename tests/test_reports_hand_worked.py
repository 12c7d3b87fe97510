"""The three reports on small hand-made loads with answers worked out by hand.

All rows are made up for the tests. Subscribers s1, s2, s3, s7 are ids 1, 2,
3, 7; contracts c1, c2 are 101, 102; run date 2024-03-15.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from revledger.plans import daily, monthly, sale
from revledger.sources.tables import Warehouse

from helpers import assert_same_rows
from warehouse import make_warehouse

AS_OF = dt.date(2024, 3, 15)
INFRA_COLS = "sub_infrastructure_id sub_id province input_time"
CONTRACT_COLS = "contract_id pay_area_code applied_cycle status input_time"
USAGE_COLS = "sub_id contract_id telecom_service_id bill_cycle dom_charge ser_charge int_charge input_time"


def infra_rows(load):
    # s1 has versions 9 and 10: the larger id wins when compared as numbers.
    return [(9, 1, "P009", load), (10, 1, "P010", load), (3, 2, "P008", load)]


CONTRACTS = [
    (101, "P002-A", "20240201", "1", "20240201"),
    (101, "P003-B", "20240101", "1", "20240201"),
    (102, "P004-A", "20240201", "0", "20240201"),
]


@pytest.fixture(scope="module")
def daily_wh(spark):
    usage = [
        (1, 101, "5", "20240301", "100", "20", "3", "20240314"),
        (1, 101, "5", "20240201", "999", "0", "0", "20240314"),  # old cycle
        (7, 101, "5", "20240301", "n/a", "5", None, "20240314"),  # no infrastructure
        (2, 101, "11", "20240201", "40", None, "2", "20240314"),  # two contract rows
        (2, 102, "29", "20240301", "7", "0", "0", "20240314"),  # inactive contract
        (2, None, "12", "20240301", "1,250.00", "4", "1", "20240314"),  # no contract
        (2, 101, "99", "20240301", "500", "0", "0", "20240314"),  # unknown service
        (1, 101, "5", "20240301", "100", "20", "3", "20240313"),  # another load
    ]
    return make_warehouse(
        spark,
        {
            "sub_usage_charge": (USAGE_COLS, usage),
            "sub_infrastructure": (INFRA_COLS, infra_rows("20240314")),
            "collection_management": (CONTRACT_COLS, CONTRACTS),
        },
    )


def test_daily_service_revenue(spark, daily_wh):
    got = daily.daily_service_revenue(Warehouse(spark, daily_wh), AS_OF).collect()
    d = dt.date(2024, 3, 14)
    assert_same_rows(
        [tuple(r) for r in got],
        [
            (d, "P010", "01", D("123")),
            (d, None, "01", D("5")),
            (d, "P002", "02", D("42")),
            (d, "P003", "02", D("42")),
            (d, None, "02", D("12")),
        ],
    )


def test_daily_branches_add_up(spark, daily_wh):
    wh = Warehouse(spark, daily_wh)
    both = daily.daily_leased_line_revenue(wh, AS_OF).unionByName(daily.daily_channel_revenue(wh, AS_OF))
    assert_same_rows(
        [tuple(r) for r in both.collect()],
        [tuple(r) for r in daily.daily_service_revenue(wh, AS_OF).collect()],
    )


@pytest.fixture(scope="module")
def monthly_wh(spark):
    load = "20240201"
    freeze = [
        (1, 101, "5", load, "100", "15", load),
        (2, 101, "12", load, "200", None, load),
        (2, 101, "99", load, "10", "0", load),
        (2, 101, "5", "20240101", "777", "0", load),  # other cycle
    ]
    promo = [
        (1, 101, "5", load, "10.5", load),
        (2, 101, "12", load, None, load),
        (2, 101, "99", load, "1", load),
    ]
    adj = [(2, 101, "11", load, "-2.5", load)]
    prepaid = [
        (1, "P009", "5", "30", load),
        (1, "P009", "5", "10", load),
    ]
    reserve = [
        (1, "P777", "5", "4", "1", load),
        (3, "P005", "99", "2.5", None, load),
    ]
    return make_warehouse(
        spark,
        {
            "sub_usage_charge_freeze": ("sub_id contract_id telecom_service_id bill_cycle dom_charge ser_charge input_time", freeze),
            "sub_promotion_detail": ("sub_id contract_id telecom_service_id bill_cycle amount input_time", promo),
            "adjustment_detail": ("sub_id contract_id telecom_service_id bill_cycle amount input_time", adj),
            "rp_allocate_prepaid": ("sub_id province telecom_service_id allocate_value_not_vat input_time", prepaid),
            "rp_allocate_reserve": (
                "sub_id province telecom_service_id reserve_usage_not_vat prom_reserve_usage_not_vat input_time",
                reserve,
            ),
            "collection_management": (CONTRACT_COLS, CONTRACTS),
            "sub_infrastructure": (INFRA_COLS, infra_rows("20240229")),
        },
    )


def test_monthly_close(spark, monthly_wh):
    got = monthly.monthly_close(Warehouse(spark, monthly_wh), AS_OF).collect()
    d = dt.date(2024, 2, 1)
    z = D(0)
    assert_same_rows(
        [tuple(r) for r in got],
        [
            # 1.1 * 115 = 126.5 rounds away from zero; promotion stays fractional.
            (d, "P010", "01", D("127"), D("11.55"), z, z, D("115.45")),
            # Two prepaid rows pair with one reserve row: (30 + 5) + (10 + 5).
            (d, "P009", "01", z, z, z, D("50"), D("50")),
            # A NULL promotion becomes 0; -2.5 rounds to -3.
            (d, "P002", "02", D("220"), z, D("-3"), z, D("217")),
            (d, "P005", None, z, z, z, D("3"), D("3")),
            (d, None, None, D("11"), D("1.1"), z, z, D("9.9")),
        ],
    )


def test_monthly_components(spark, monthly_wh):
    wh = Warehouse(spark, monthly_wh)
    d = dt.date(2024, 2, 1)
    promo = [tuple(r) for r in monthly.monthly_promotion(wh, AS_OF).collect()]
    assert_same_rows(promo, [(d, "P010", "01", D("11.55")), (d, "P002", "02", None), (d, None, None, D("1.1"))])
    adj = [tuple(r) for r in monthly.monthly_adjustment(wh, AS_OF).collect()]
    assert_same_rows(adj, [(d, "P002", "02", D("-3"))])


@pytest.fixture(scope="module")
def sale_wh(spark):
    load = "20240314"
    cols = (
        "shop_id accounting_code sale_trans_status amount discount_amount_tax discount_amount "
        "price_vat vat_amount sale_trans_date sale_trans_detail_id sale_trans_id staff_id input_time"
    )
    lines = [
        (1, "41.01", "3", "1000", "55", "999", "10", "90", load, 1, 1, 5, load),
        (1, "41.02", "3", "500", None, "30", "10", "45", load, 2, 1, 5, load),  # 33 rounds to 34
        (1, "41.010", "3", "200", None, None, None, None, load, 3, 2, 5, load),
        (1, "41.010", "3", "100", "0", "30", "10", "0", load, 4, 2, 5, load),  # recorded 0 wins
        (1, "63.01", "3", "700", "0", "0", "0", "0", load, 5, 3, 5, load),  # not allowed
        (9, "41.01", "3", "700", "0", "0", "0", "0", load, 6, 3, 5, load),  # unknown shop
        (1, "41.01", "2", "700", "0", "0", "0", "0", load, 7, 3, 5, load),  # not completed
        (1, "41.02", "3", "10", "0", "0", "0", "0", "2024031", 8, 4, 5, load),  # bad date
    ]
    catalog = [
        ("A", "Product A", "41.01;41.02"),
        ("B", "Product B", "41.010"),
        ("C", "Product C", "63.01"),
        ("E", "Product E", " 41.010;"),  # a leading space never matches
    ]
    shops = [(1, "P001", None, load), (2, "P002", 1, load)]
    return make_warehouse(
        spark,
        {
            "rp_daily_revenue": (cols, lines),
            "product_catalog": ("product_code product_name accounting_code", catalog),
            "shop": ("shop_id province parent_shop_id input_time", shops),
        },
    )


def test_sale_revenue(spark, sale_wh):
    got = sale.sale_revenue(Warehouse(spark, sale_wh), AS_OF).collect()
    d = dt.date(2024, 3, 14)
    assert_same_rows(
        [tuple(r) for r in got],
        [(d, "P001", "A", D("1276")), (d, "P001", "B", D("300")), (None, "P001", "A", D("10"))],
    )


def test_sale_line_net_amount(spark, sale_wh):
    got = {r[0]: (r[1], r[2]) for r in sale.sale_line_net_amount(Warehouse(spark, sale_wh), "20240314").collect()}
    assert got[1] == (D("55"), D("855"))
    assert got[2] == (D("34"), D("421"))
    assert got[3] == (D("0"), D("200"))
    assert got[4] == (D("0"), D("100"))


def test_shop_province_moves(spark):
    from revledger.plans import dimensions

    cols = (
        "shop_id accounting_code sale_trans_status amount discount_amount_tax discount_amount "
        "price_vat vat_amount sale_trans_date sale_trans_detail_id sale_trans_id staff_id input_time"
    )

    def line(shop, amount, load, i):
        return (shop, "41.01", "3", amount, "0", "0", "0", "0", load, i, i, 1, load)

    # Shop 1 moves P1 -> P2 -> P1, with no sales in 20240303; shop 2 gets a NULL
    # province and back; shop 3 never moves.
    shops = [
        (1, "P1", "20240301"), (1, "P2", "20240302"), (1, "P2", "20240303"), (1, "P1", "20240304"),
        (2, "P5", "20240301"), (2, None, "20240302"), (2, "P5", "20240303"),
        (3, "P9", "20240301"), (3, "P9", "20240302"),
    ]
    lines = [
        line(1, "10", "20240301", 1), line(1, "20", "20240302", 2), line(1, "1", "20240302", 3),
        line(1, "40", "20240304", 4), line(2, "5", "20240302", 5), line(3, "7", "20240301", 6),
        (1, "63.01", "3", "900", "0", "0", "0", "0", "20240302", 7, 7, 1, "20240302"),  # not allowed
    ]
    root = make_warehouse(
        spark,
        {
            "rp_daily_revenue": (cols, lines),
            "product_catalog": ("product_code product_name accounting_code", [("A", "A", "41.01")]),
            "shop": ("shop_id province input_time", shops),
        },
    )
    got = dimensions.shop_province_moves(Warehouse(spark, root)).collect()

    def day(d):
        return dt.date(2024, 3, d)

    assert_same_rows(
        [tuple(r) for r in got],
        [
            (1, "P1", day(1), day(2), 1, D("10")),
            (1, "P2", day(2), day(4), 1, D("21")),
            (1, "P1", day(4), None, 1, D("40")),
            (2, "P5", day(1), day(2), 0, D("0")),
            (2, None, day(2), day(3), 1, D("5")),
            (2, "P5", day(3), None, 0, D("0")),
        ],
    )


def test_subscriber_province_moves_revenue(spark):
    from revledger.plans import dimensions

    # Subscriber 1 moves from P1 to P2 after January; 2 is missing in February and
    # moves to an unknown province by March; 3 stays.
    infra = [
        (1, 1, "P9", "20240131"), (2, 1, "P1", "20240131"), (3, 1, "P2", "20240229"), (3, 1, "P2", "20240331"),
        (4, 2, "P1", "20240131"), (5, 2, None, "20240331"),
        (6, 3, "P1", "20240131"), (6, 3, "P1", "20240229"),
    ]
    january, february = "20240101", "20240201"
    usage = [
        (1, 101, "5", january, "100", "10", january),
        (1, 101, "5", february, "n/a", "20", february),  # two active contract rows
        (1, 101, "11", february, "900", "0", february),  # another service
        (1, 101, "5", january, "900", "0", february),  # another cycle
        (2, None, "5", january, "1", None, january),
    ]
    contracts = [(101, "P1-A", february, "1", february), (101, "P2-A", february, "1", february), (101, "P1-A", january, "0", january)]
    root = make_warehouse(
        spark,
        {
            "sub_infrastructure": (INFRA_COLS, infra),
            "sub_usage_charge_freeze": ("sub_id contract_id telecom_service_id bill_cycle dom_charge ser_charge input_time", usage),
            "collection_management": (CONTRACT_COLS, contracts),
        },
    )
    got = dimensions.subscriber_province_moves_revenue(Warehouse(spark, root), [january, february, "20240301"])
    assert_same_rows(
        [tuple(r) for r in got.collect()],
        [
            (1, january, february, "P1", "P2", D("121"), D("44")),
            (2, january, "20240301", "P1", None, D("1.1"), D("0")),
        ],
    )
