"""The running month's estimate, on a warehouse worked out by hand and against a later close."""

import os

import pytest

from revledger.plans.close_estimate import monthly_close_estimate
from revledger.plans.monthly import monthly_close
from revledger.sources.tables import Warehouse

from warehouse import make_warehouse

USAGE = "input_time bill_cycle telecom_service_id contract_id sub_id dom_charge ser_charge int_charge"
ALLOCATIONS = "input_time sub_id province telecom_service_id"


def tables(later: str) -> dict:
    """Two closed months and open usage up to 3 March; what came later has charges of ``later``."""
    return {
        "sub_usage_charge_freeze": (
            USAGE,
            [
                ("20240101", "20240101", "11", 3, 3, "500", "0", "0"),
                ("20240201", "20240201", "11", 1, 1, "600", "0", "0"),
                ("20240201", "20240201", "11", 2, 2, "400", "0", "0"),
                ("20240201", "20240201", "99", 2, 2, "100", "0", "0"),
                ("20240301", "20240301", "11", 1, 1, later, "0", "0"),
            ],
        ),
        "sub_usage_charge": (
            USAGE,
            [
                ("20240210", "20240201", "11", 1, 1, "10", "0", "0"),
                ("20240211", "20240201", "11", 2, 2, "30", "0", "0"),
                ("20240302", "20240301", "11", 1, 1, "10", "0", "0"),
                ("20240303", "20240301", "11", 1, 1, later, "0", "0"),
            ],
        ),
        "collection_management": (
            "input_time applied_cycle contract_id pay_area_code status",
            [(m, m, c, area, "1") for m in ("20240101", "20240201", "20240301") for c, area in ((1, "AAAA1"), (2, "BBBB1"), (3, "CCCC1"))],
        ),
        "sub_infrastructure": ("input_time sub_id sub_infrastructure_id province", [("20240210", 1, 1, "X")]),
        "sub_promotion_detail": ("input_time bill_cycle telecom_service_id contract_id sub_id amount", []),
        "adjustment_detail": ("input_time bill_cycle telecom_service_id contract_id sub_id amount", []),
        "rp_allocate_prepaid": (f"{ALLOCATIONS} allocate_value_not_vat", []),
        "rp_allocate_reserve": (f"{ALLOCATIONS} reserve_usage_not_vat prom_reserve_usage_not_vat", []),
    }


@pytest.mark.parametrize("later", ["7", "90000"])
def test_estimate_by_hand(spark, later):
    wh = Warehouse(spark, make_warehouse(spark, tables(later)))
    got = {(r.province_code, r.product_code): r.estimate for r in monthly_close_estimate(wh, "2024-03-03").collect()}
    # Channels closed at 660 + 440. A load of March holds 10, one of February 20: half the pace.
    # AAAA has 20 of 50 in open usage, BBBB 30. CCCC was closed in January only.
    assert got == pytest.approx(
        {
            ("AAAA", "02"): (660 + 1100 * 0.5 * 20 / 50) / 2,
            ("BBBB", "02"): (440 + 1100 * 0.5 * 30 / 50) / 2,
            ("CCCC", "02"): 0,
            (None, None): 110,
        }
    )


def test_estimate_without_open_usage_or_closes(spark):
    wh = Warehouse(spark, make_warehouse(spark, tables("7")))
    got = {r.province_code: r.estimate for r in monthly_close_estimate(wh, "2024-03-01").collect()}
    assert got == pytest.approx({"AAAA": 660, "BBBB": 440, "CCCC": 0, None: 110})
    assert monthly_close_estimate(wh, "2024-01-20").isEmpty()


def test_estimate_comes_near_the_later_close(spark):
    wh = Warehouse(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    guess = {r[:2]: r.estimate for r in monthly_close_estimate(wh, "2024-03-25").collect()}
    closed = {(r.province_code, r.product_code): float(r.revenue) for r in monthly_close(wh, "2024-04-15").collect()}
    total = sum(closed.values())
    missed = sum(abs(guess.get(k, 0) - closed.get(k, 0)) for k in guess.keys() | closed.keys())
    assert missed < 0.35 * sum(map(abs, closed.values()))
    assert abs(sum(guess.values()) - total) < 0.1 * total
