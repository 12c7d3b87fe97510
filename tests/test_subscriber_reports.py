"""Promotions held together, activity, churn, levels of revenue and totals, on rows worked out by hand or by brute force."""

import datetime as dt
import math
import os
import random
from collections import Counter
from decimal import Decimal as D
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from revledger import jobs
from revledger.plans import active_subscribers, churn, levels, promotions, totals
from revledger.plans import reference_sql
from revledger.sources.tables import Warehouse
from revledger.streaming.activity import PERIOD_SCHEMA, joined_periods

from helpers import assert_same_rows, duck
from warehouse import make_warehouse


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def save(spark, tmp_path, name, rows, ddl):
    spark.createDataFrame(rows, ddl).write.parquet(str(tmp_path / f"{name}.parquet"))
    return Warehouse(spark, str(tmp_path))


PROMOTIONS = "sub_id long, prom_program_code string, sta_datetime timestamp, end_datetime timestamp"


def test_promotion_stacking_by_hand(spark, tmp_path):
    rows = [
        # A runs on while B and C follow each other without a break, then D alone beside A.
        (1, "A", day(0), day(100)), (1, "B", day(10), day(20)), (1, "C", day(20), day(30)), (1, "D", day(50), None),
        # Two grants of one program are no stack; repeated rows neither.
        (2, "A", day(0), day(10)), (2, "A", day(5), day(20)), (2, "A", day(5), day(20)),
        # The first ends as two others begin.
        (3, "A", day(0), day(5)), (3, "B", day(5), day(9)), (3, "C", day(5), None), (3, "E", day(9), None),
        # Left out: no program, no start, an end not after the start.
        (4, "A", day(0), None), (4, None, day(1), None), (4, "B", None, None), (4, "C", day(3), day(3)), (4, "D", day(4), day(2)),
    ]
    got = promotions.promotion_stacking(save(spark, tmp_path, "sub_promotion_detail", rows, PROMOTIONS)).collect()
    assert_same_rows(
        [tuple(r) for r in got],
        [
            (1, day(10), day(30), 2, ["A", "B", "C"]),
            (1, day(50), day(100), 2, ["A", "D"]),
            (3, day(5), None, 2, ["B", "C", "E"]),
        ],
    )


def test_promotion_stacking_on_random_grants(spark, tmp_path):
    draw = random.Random(4)
    rows = []
    for _ in range(600):
        start = draw.randrange(40)
        rows.append((draw.randrange(60), draw.choice("ABCDE"), day(start), draw.choice([None, day(start + draw.randrange(12))])))
    wh = save(spark, tmp_path, "sub_promotion_detail", rows, PROMOTIONS)
    got = [tuple(r) for r in promotions.promotion_stacking(wh).collect()]
    con = duck(str(tmp_path / "none"))
    con.execute(f"CREATE VIEW sub_promotion_detail AS SELECT * FROM read_parquet('{tmp_path}/sub_promotion_detail.parquet/*.parquet')")
    assert len(got) > 60
    assert_same_rows(got, con.execute(reference_sql("promotion_stacking")).fetchall())


def test_promotion_bundles_list_every_frequent_set(spark, tmp_path):
    draw = random.Random(8)
    held = {s: {p for p, chance in zip("ABCDEF", (0.9, 0.6, 0.5, 0.3, 0.1, 0.02), strict=True) if draw.random() < chance} for s in range(300)}
    rows = [(s, p, day(0), None) for s, ps in held.items() for p in ps for _ in range(draw.randrange(1, 3))] + [(999, None, day(0), None)]
    wh = save(spark, tmp_path, "sub_promotion_detail", rows, PROMOTIONS)
    holders = [ps for ps in held.values() if ps]
    counts = Counter(c for ps in holders for n in range(1, 7) for c in combinations(sorted(ps), n))
    for share, least in ((D("0.05"), 10), (D("0.01"), 20), (D(1), 1)):
        expected = {}
        for programs, n in counts.items():
            if len(programs) > 1 and n >= share * len(holders) and n >= least:
                chance = math.prod(counts[(p,)] / len(holders) for p in programs)
                expected[programs] = (n, round(n / len(holders), 9), round(n / len(holders) / chance, 9))
        got = promotions.promotion_bundles(wh, share, least).collect()
        assert {tuple(r[0]): (r[1], round(r[2], 9), round(r[3], 9)) for r in got} == expected
    assert promotions.promotion_bundles(wh, D(0), 400).count() == 0


def test_installation_in_force(spark, tmp_path):
    infra = [
        (10, 1, day(0), "ADSL", "20M", "20240101"),
        (10, 1, day(0), "ADSL", "50M", "20240102"),  # the latest load's values count
        (11, 1, day(10), "GPON", "1G", "20240101"),  # gone from later loads, still in force
        (12, 1, day(10), "FTTH", None, "20240101"),  # same time, larger id
        (13, 1, None, "MPLS", "1G", "20240102"),
    ]
    save(spark, tmp_path, "sub_infrastructure", infra, "sub_infrastructure_id long, sub_id long, create_date timestamp, technology string, channel_speed string, input_time string")
    load = "20240201"
    charges = [
        (1, "5", day(-1), load, "10", "1", load), (1, "5", day(0), load, "10", None, load), (1, "5", day(9), load, "x", "5", load),
        (1, "5", day(10), load, "1", "1", load), (1, "5", day(10), load, "1", "1", load), (2, "5", day(10), load, "7", "0", load),
        (1, "11", day(10), load, "1", "1", load), (1, "5", day(10), "20240101", "1", "1", load),
    ]
    wh = save(spark, tmp_path, "sub_usage_charge_freeze", charges, "sub_id long, telecom_service_id string, sta_datetime timestamp, bill_cycle string, dom_charge string, ser_charge string, input_time string")
    got = jobs.leased_line_usage_by_installation(spark, wh.root).collect()
    assert_same_rows(
        [tuple(r) for r in got],
        [
            (load, False, None, None, 2, 2, D("19.8")),
            (load, True, "ADSL", "50M", 2, 1, D("16.5")),
            (load, True, "FTTH", None, 2, 1, D("4.4")),
        ],
    )


def test_rolling_subscribers_from_stored_summaries(spark, tmp_path):
    draw = random.Random(3)
    loads = ["20240201", "20240202", "20240205", "20240301", "20240320"]
    rows = [(draw.randrange(4000), draw.choice(["5", "11", None]), load) for load in loads[:4] for _ in range(3000)] + [(1, "7", loads[4])]
    columns = "sub_id long, telecom_service_id string, input_time string"
    wh = save(spark, tmp_path / "a", "sub_usage_charge", rows, columns)
    summaries = active_subscribers.store_summaries(wh, str(tmp_path / "out"))

    def check(rows, summaries):
        dates = {load: dt.datetime.strptime(load, "%Y%m%d").date() for load in loads}
        got = {(r[0], r[1]): (r[2], r[3]) for r in active_subscribers.rolling_active_subscribers(summaries).collect()}
        expected = {}
        for date in dates.values():
            for service in ("5", "11", None, "7"):
                spans = [{s for s, v, load in rows if v == service and 0 <= (date - dates[load]).days < n} for n in (7, 30)]
                if spans[1]:
                    expected[date, service] = [len(s) for s in spans]
        assert got.keys() == expected.keys()
        for key, exact in expected.items():
            assert all(abs(e - n) <= 0.05 * n for e, n in zip(got[key], exact, strict=True)), (key, got[key], exact)

    check(rows, summaries)
    # A corrected load replaces only its own summaries.
    corrected = [r for r in rows if r[2] != loads[1] or r[0] < 1000]
    again = save(spark, tmp_path / "b", "sub_usage_charge", corrected, columns)
    check(rows, active_subscribers.store_summaries(again, str(tmp_path / "out")))
    check(corrected, active_subscribers.store_summaries(again, str(tmp_path / "out"), rerun=[dt.date(2024, 2, 2)]))


def cost_of(values, starts):
    n = len(values)
    fixed = 3 * math.log(n) * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / max(n - 1, 1) / 2
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
    return sum(sum((v - sum(p) / len(p)) ** 2 for v in p) + fixed for p in parts)


def test_stretches_are_the_cheapest_cut():
    draw = random.Random(6)
    for _ in range(150):
        n = draw.randrange(1, 10)
        values = [draw.choice([0, 100]) + draw.choice([0, 1, 5]) * draw.random() for _ in range(n)]
        if draw.random() < 0.5:
            values.sort()
        starts = levels.stretches(np.array(values, float))
        cuts = [[0, *c] for k in range(n) for c in combinations(range(1, n), k)]
        best = min(cost_of(values, c) for c in cuts)
        assert cost_of(values, starts) == pytest.approx(best, rel=1e-9, abs=1e-9)
        assert len(starts) == min(len(c) for c in cuts if cost_of(values, c) <= best * (1 + 1e-9) + 1e-9)
        assert levels.stretches(np.array(values) * 1e7) == starts


def test_level_shifts_by_hand(spark):
    dates = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = [(d, "A", "01", D(100 + i % 2 if i < 25 else 300 + i % 2)) for i, d in enumerate(dates)]
    rows += [(d, None, "01", D(7)) for d in dates] + [(dates[3], "B", None, D(5))]
    got = levels.revenue_level_shifts(spark.createDataFrame(rows, "date date, province_code string, product_code string, revenue decimal(31,7)"))
    by_key = {(r["province_code"], r["valid_from"]): r for r in got.collect()}
    first, second = by_key["A", dates[0]], by_key["A", dates[25]]
    assert (first["valid_to"], first["days"], first["change"]) == (dates[24], 25, None)
    assert (second["valid_to"], second["days"]) == (dates[39], 15) and second["change"] == pytest.approx(200, abs=0.1)
    steady = by_key[None, dates[0]]
    assert (steady["valid_to"], steady["daily_revenue"], steady["change"]) == (dates[39], 7.0, None)
    assert sum(r["days"] for k, r in by_key.items() if k[0] == "B") == 40


def test_periods_join_alike_in_any_parts(spark):
    draw = random.Random(9)
    pause = dt.timedelta(days=2)
    charges = [(draw.randrange(30), day(draw.randrange(120)) + dt.timedelta(hours=draw.randrange(24)), draw.randrange(4)) for _ in range(500)]
    frame = spark.createDataFrame([(s, at, at, 1, D(1), part) for s, at, part in charges], f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in PERIOD_SCHEMA)}, part int")
    whole = joined_periods(frame.drop("part"), pause)
    pieces = [joined_periods(frame.where(F.col("part") == p).drop("part"), pause) for p in range(4)]
    again = joined_periods(pieces[0].union(pieces[1]).union(pieces[2]).union(pieces[3]), pause)
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in whole.collect()])


def test_churn_scores_rank_those_who_leave(spark, tmp_path):
    """In the invented warehouse, subscribers with few charges leave more often."""
    draw = random.Random(2)
    cycles = ["20240101", "20240201", "20240301"]
    closed, active = [], set(range(1500))
    for cycle in cycles:
        left = set()
        for s in active:
            rows = draw.choice([1, 2, 6, 9])
            closed += [(s, 1, "5", cycle, cycle, "10", "1")] * rows
            if draw.random() < (0.7 if rows < 3 else 0.1):
                left.add(s)
        active -= left
    columns = "sub_id long, num_calls int, telecom_service_id string, bill_cycle string, input_time string, dom_charge string, ser_charge string"
    save(spark, tmp_path, "sub_usage_charge_freeze", closed, columns)
    for name in ("sub_usage_charge", *churn.MONTHLY_COUNTS.values()):
        wh = save(spark, tmp_path, name, [(s, cycles[0]) for s in range(9)], "sub_id long, input_time string")
    scores = {r[0]: r[1] for r in churn.subscriber_churn_scores(wh, cycles[1]).collect()}
    assert scores.keys() == {r[0] for r in closed if r[3] == cycles[1]}
    stayed = {r[0] for r in closed if r[3] == cycles[2]}
    assert ranked_right(scores, stayed) > 0.7

    # Nothing that comes after the cycle's month changes a score, and the first cycle has nothing to learn from.
    earlier = make_copy(spark, tmp_path, cycles[1])
    assert {r[0]: r[1] for r in churn.subscriber_churn_scores(earlier, cycles[1]).collect()} == pytest.approx(scores)
    assert {r[1] for r in churn.subscriber_churn_scores(wh, cycles[0]).collect()} == {0.5}


def make_copy(spark, tmp_path, last_load):
    """The warehouse as it was when ``last_load`` was its newest load."""
    for table in tmp_path.glob("*.parquet"):
        spark.read.parquet(str(table)).where(F.col("input_time") <= last_load).write.parquet(str(tmp_path / "earlier" / table.name))
    return Warehouse(spark, str(tmp_path / "earlier"))


def ranked_right(scores, stayed):
    """Share of pairs of a leaver and a stayer in which the leaver scores higher."""
    leavers, stayers = [v for s, v in scores.items() if s not in stayed], np.array([v for s, v in scores.items() if s in stayed])
    return np.mean([(v > stayers).mean() + (v == stayers).mean() / 2 for v in leavers])


def test_churn_scores_on_the_warehouse(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = {r[0]: r[1] for r in jobs.subscriber_churn_scores(spark, root).collect()}
    stayed = {r[0] for r in churn.charged(Warehouse(spark, root), "20240301").select("sub_id").distinct().collect()}
    assert len(scores) > 1000 and ranked_right(scores, stayed) > 0.72


def test_totals_keep_unknown_keys_apart(spark):
    ddl = "date date, province_code string, product_code string, revenue decimal(31,7)"
    closes = spark.createDataFrame([(dt.date(2024, 1, 1), None, None, D(5)), (dt.date(2024, 1, 1), "A", "01", D(7))], ddl)
    sales = spark.createDataFrame([(dt.date(2024, 1, 9), "A", None, D(2)), (None, "A", "01", D(3))], ddl)
    got = {tuple(r[:4]): r["total_revenue"] for r in totals.total_monthly_revenue(closes, sales).collect()}
    january = dt.date(2024, 1, 1)
    assert got == {
        ("product", january, None, None): 5, ("product", january, "A", "01"): 7, ("product", january, "A", None): 2, ("product", None, "A", "01"): 3,
        ("province", january, None, None): 5, ("province", january, "A", None): 9, ("province", None, "A", None): 3,
        ("company", january, None, None): 14, ("company", None, None, None): 3,
    }


@pytest.mark.parametrize("job, descending, measure", [("monthly_close_ordered", False, "revenue"), ("monthly_allocation_ordered", True, "money_allocate")])
def test_ordered_reports_return_rows_in_order(spark, odd, job, descending, measure):
    """Rows come out by province, unknown first when ascending and last when descending, then by product, unknown first."""
    rows = getattr(jobs, job)(spark, odd).collect()
    expected = sorted(rows, key=lambda r: (r["product_code"] is not None, r["product_code"] or ""))
    expected.sort(key=lambda r: (r["province_code"] is not None, r["province_code"] or ""), reverse=descending)
    assert len({r["province_code"] for r in rows}) > 3 and None in {r["province_code"] for r in rows}
    assert [tuple(r) for r in rows] == [tuple(r) for r in expected]
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1)) and measure in rows[0]
