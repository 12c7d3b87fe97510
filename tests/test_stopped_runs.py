"""Jobs that stop between their commits, and money at the edges of its type."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revledger.functions.money import effective_discount, money
from revledger.plans.ingest import bad_money
from revledger.sources.versioned import PartitionedTable
from revledger.streaming.sources import ContributionSink


def rows_of(table, schema):
    return sorted(tuple(r) for r in table.read(schema).collect())


def test_a_stopped_batch_of_periods_loses_nothing(spark, tmp_path, monkeypatch):
    first = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "n int, day date")
    table = PartitionedTable(spark, str(tmp_path / "report"), "day")
    days = ["2024-01-01", "2024-01-02"]
    table.write_periods(days, first)
    failing = first.withColumn("n", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        table.write_periods(days, failing)
    assert rows_of(table, first.schema) == [(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))]

    def stopped(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(table._fs, "touch", stopped)
        with pytest.raises(KeyboardInterrupt):
            table.write_periods(days, first.where("n = 1").withColumn("n", F.lit(5)))
    assert "2024-01-01" not in table.written()
    table.write_periods(days, first.where("n = 1").withColumn("n", F.lit(5)))
    assert rows_of(table, first.schema) == [(5, dt.date(2024, 1, 1))]
    assert table.written() == set(days)


def test_a_replayed_batch_counts_once(spark, tmp_path):
    sink = ContributionSink(PartitionedTable(spark, str(tmp_path / "sums"), "batch"), lambda df: df)
    one = spark.createDataFrame([("a", 1), ("b", 2)], "key string, n long")
    for batch_id in (0, 0, 1):
        sink(one, batch_id)
    assert sorted(tuple(r) for r in sink.totals(one.schema, ["key"]).collect()) == [("a", 2), ("b", 4)]


def test_money_at_the_edges(spark):
    texts = spark.createDataFrame([("1234567890123456.5",), ("12.5\n",), ("-3.1234567",), ("1.1000000",), ("9" * 14,), ("1" * 15,)], "m string")
    bad = [r[0] for r in texts.select(bad_money("m")).collect()]
    # Ingested money has 14 whole digits, less than the reports can sum.
    assert bad == [True, True, True, False, False, True]
    assert [str(r[0]) for r in texts.limit(2).select(money("m")).collect()] == ["1234567890123456.500000", "None"]


def test_discount_just_below_a_tie_rounds_down(spark):
    lines = spark.createDataFrame([("32.999999", "0"), ("33", "0"), ("30", "10"), ("29.999999", "10")], "d string, vat string")
    got = lines.select(effective_discount(F.lit(None).cast("string"), "d", "vat")).collect()
    assert [int(r[0]) for r in got] == [32, 34, 34, 32]
