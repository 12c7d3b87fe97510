"""Column functions: money text, rounding, date keys and reporting periods."""

import datetime as dt
from decimal import Decimal as D, localcontext

import pytest
from pyspark.sql import functions as F

from revledger.functions import Periods, date_from_key, money, round_to_step, with_periods
from revledger.functions.money import effective_discount


def _eval(spark, values, expr, ddl="x string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_money_accepts_only_plain_numerals(spark):
    values = ["125000", "-98181.82", "0", "007", "n/a", "", "1,250.00", "NaN", "12.5.0", "--", "+5", " 5", "5.", ".5", None]
    got = _eval(spark, values, money)
    assert got == [D("125000"), D("-98181.82"), D(0), D(7)] + [None] * 11


@pytest.mark.parametrize(
    "value, step, expected",
    [("33", 2, "34"), ("31", 2, "32"), ("35", 2, "36"), ("-33", 2, "-34"), ("32.9", 2, "32"), ("2.5", 1, "3"), ("-2.5", 1, "-3")],
)
def test_round_to_step_halves_away_from_zero(spark, value, step, expected):
    got = _eval(spark, [value], lambda c: round_to_step(money(c), step))
    assert got[0] == D(expected)


def test_effective_discount(spark):
    rows = [("55", "999", "10"), (None, "30", "10"), ("0", "30", "10"), ("bad", None, None), (None, "30", None)]
    df = spark.createDataFrame(rows, "t string, u string, p string")
    got = [r[0] for r in df.select(effective_discount("t", "u", "p")).collect()]
    assert got == [D("55"), D("34"), D("0"), D("0"), D("30")]


@pytest.fixture(params=["true", "false"], ids=["ansi", "no ansi"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_large_amounts_count_or_stop_the_job(spark, ansi):
    assert _eval(spark, ["12345678901234567.25", "-99999999999999999"], money) == [D("12345678901234567.25"), D(-99999999999999999)]
    with pytest.raises(Exception, match="17 whole digits"):
        _eval(spark, ["123456789012345678"], money)


def test_discount_with_a_large_vat_percentage(spark, ansi):
    rows = [("30", "2200000"), ("-30", "2200000"), ("12345678901.5", "99999999999"), ("12345678901234567", "10"), ("0.01", "1999899"), ("0.01", "1999901")]
    df = spark.createDataFrame(rows, "u string, p string")
    got = [r[0] for r in df.select(effective_discount(F.lit(None).cast("string"), "u", "p")).collect()]

    def expected(untaxed, vat):
        exact = D(untaxed) * (100 + D(vat)) / 200
        return int(abs(exact) + D("0.5")) * 2 * (1 if exact > 0 else -1)

    with localcontext(prec=60):
        assert got == [expected(*r) for r in rows]
    with pytest.raises(Exception, match="too large"):
        spark.createDataFrame([("12345678901234567", "99999999999")], "u string, p string").select(
            effective_discount(F.lit(None).cast("string"), "u", "p")
        ).collect()


def test_date_from_key_is_strict(spark):
    values = ["20240314", "20240229", "2024031", "20240230", "2024-03-14", "20240314 10:00", " ", None]
    got = _eval(spark, values, date_from_key)
    assert got == [dt.date(2024, 3, 14), dt.date(2024, 2, 29)] + [None] * 6


@pytest.mark.parametrize(
    "as_of, keys",
    [
        (dt.date(2024, 3, 15), ("20240314", "20240313", "20240301", "20240201", "20240229")),
        (dt.date(2024, 3, 1), ("20240229", "20240228", "20240301", "20240201", "20240229")),
        (dt.date(2024, 3, 31), ("20240330", "20240329", "20240301", "20240201", "20240229")),
        (dt.date(2024, 1, 1), ("20231231", "20231230", "20240101", "20231201", "20231231")),
    ],
)
def test_periods(as_of, keys):
    p = Periods.of(as_of)
    assert (p.prev_day, p.two_days_ago, p.month_start, p.prev_month_start, p.prev_month_end) == keys


def test_with_periods_agrees_with_periods(spark):
    days = [dt.date(2023, 12, 25) + dt.timedelta(days=i) for i in range(120)]
    df = with_periods(spark.createDataFrame([(d,) for d in days], "as_of date"), "as_of")
    for r in df.collect():
        p = Periods.of(r["as_of"])
        assert (r["prev_day"], r["two_days_ago"], r["month_start"], r["prev_month_start"], r["prev_month_end"]) == (
            p.prev_day,
            p.two_days_ago,
            p.month_start,
            p.prev_month_start,
            p.prev_month_end,
        )
