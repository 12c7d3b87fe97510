"""Approximate and fitted results against exact and brute-force computations."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from revledger.functions.money import charge_total
from revledger.plans import analysis, audits, behaviour
from revledger.sources.tables import Warehouse


def test_approx_distinct_within_five_percent(spark, sf001):
    wh = Warehouse(spark, sf001)
    est = {(r[0], r[1]): r[2] for r in audits.approx_distinct_subscribers(wh).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in wh.table("sub_usage_charge")
        .groupBy("input_time", "telecom_service_id")
        .agg(F.countDistinct("sub_id"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_approx_quantiles_rank_error(spark, sf001):
    wh = Warehouse(spark, sf001)
    got = {r[0]: r for r in audits.approx_charge_quantiles(wh).collect()}
    amounts = {}
    for r in wh.table("sub_usage_charge").select(
        "telecom_service_id", charge_total("dom_charge", "ser_charge", "int_charge")
    ).collect():
        amounts.setdefault(r[0], []).append(r[1])
    for svc, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[svc]
        assert row["rows"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (svc, name)
            assert min(abs(p - q * n) for p in positions) <= max(0.01 * n, 1), (svc, name)


def test_trend_forecast_matches_least_squares(spark, sf001):
    wh = Warehouse(spark, sf001)
    rows = analysis.daily_service_revenue_span(wh)
    got = {(r[0], r[1]): r for r in analysis.daily_revenue_trend_forecast(rows).collect()}
    series = {}
    for r in rows.collect():
        series.setdefault((r["province_code"], r["product_code"]), []).append(
            ((r["date"] - dt.date(2024, 1, 29)).days, float(r["revenue"]))
        )
    fitted = {k: v for k, v in series.items() if len({x for x, _ in v}) >= 2}
    assert got.keys() == fitted.keys()
    for k, pts in fitted.items():
        x = np.array([p[0] for p in pts], dtype=float)
        y = np.array([p[1] for p in pts])
        slope, intercept = np.polyfit(x, y, 1)
        r = got[k]
        assert r["points"] == len(pts)
        assert np.isclose(r["slope"], slope, rtol=1e-6, atol=1e-6)
        assert np.isclose(r["forecast"], intercept + slope * 65, rtol=1e-6, atol=1e-3)


def test_anomaly_scores_flag_an_injected_spike(spark):
    from warehouse import make_warehouse

    rng = random.Random(5)
    usage = []
    for day in range(1, 21):
        load = f"202402{day:02d}"
        for sub in range(1, 31):
            amount = 100 + rng.randint(-5, 5)
            if sub == 7 and day == 15:
                amount = 5000  # a made-up billing error
            usage.append((sub, "5", str(amount), "0", "0", load))
    root = make_warehouse(
        spark,
        {
            "sub_usage_charge": ("sub_id telecom_service_id dom_charge ser_charge int_charge input_time", usage),
            "sub_usage_charge_freeze": ("sub_id dom_charge ser_charge input_time", [(7, "3000", "0", "20240201")]),
        },
    )
    scores = behaviour.charge_anomaly_scores(Warehouse(spark, root))
    flagged = {(r["sub_id"], r["input_time"]) for r in scores.where("flagged").collect()}
    assert flagged == {(7, "20240215")}
    # z_history is the leave-one-out z-score of the subscriber's own days.
    mine = [float(a[2]) for a in usage if a[0] == 3]
    r = scores.where((F.col("sub_id") == 3) & (F.col("input_time") == "20240210")).first()
    rest = np.array(mine[:9] + mine[10:])
    assert np.isclose(r["z_history"], (mine[9] - rest.mean()) / rest.std(ddof=1))


def test_segments_recover_separated_groups(spark):
    from warehouse import make_warehouse

    # Made-up subscribers in three behaviour groups with very different amounts.
    freeze, promo, prepaid = [], [], []
    groups = {}
    rng = random.Random(2)
    for sub in range(1, 91):
        g = sub % 3
        groups[sub] = g
        usage = [50, 5_000, 500_000][g] * (1 + rng.random() * 0.1)
        freeze.append((sub, f"{usage:.2f}", "0", "20240201"))
        if g == 2:
            promo.append((sub, f"{usage / 10:.2f}", "20240201"))
        if g == 1:
            prepaid.append((sub, "300", "20240201"))
    root = make_warehouse(
        spark,
        {
            "sub_usage_charge_freeze": ("sub_id dom_charge ser_charge input_time", freeze),
            "sub_promotion_detail": ("sub_id amount input_time", promo),
            "rp_allocate_prepaid": ("sub_id allocate_value_not_vat input_time", prepaid),
            "rp_allocate_reserve": ("sub_id reserve_usage_not_vat prom_reserve_usage_not_vat input_time", [(1, "1", None, "20240201")]),
        },
    )
    seg = {r["sub_id"]: r["segment"] for r in behaviour.subscriber_usage_segments(Warehouse(spark, root), k=3).collect()}
    for g in range(3):
        labels = {seg[s] for s, gg in groups.items() if gg == g and s != 1}
        assert len(labels) == 1
    assert len({seg[s] for s in groups if s != 1}) == 3
