"""JDBC snapshot reads and report appends.

The billing warehouse and the report database are reached over JDBC. A load is
selected with a ``where`` on ``input_time``, which Spark pushes to the database;
large tables can be read in parallel by passing ``partitionColumn``,
``lowerBound``, ``upperBound`` and ``numPartitions`` through ``options``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from revledger.sources.tables import snapshot

DEFAULT_FETCH_SIZE = 10_000


def read_jdbc_snapshot(
    spark: SparkSession, options: Mapping[str, str], table: str, key: str
) -> DataFrame:
    """One load of a table read over JDBC, filtered in the database."""
    reader = spark.read.format("jdbc").option("fetchsize", DEFAULT_FETCH_SIZE)
    for k, v in options.items():
        reader = reader.option(k, v)
    return snapshot(reader.option("dbtable", table).load(), key)


def write_jdbc(df: DataFrame, options: Mapping[str, str], table: str) -> None:
    """Append a report to a database table.

    Appending is not idempotent: rerunning a period appends its rows again.
    Use the backfill runner or the CSV export where reruns must replace.
    """
    writer = df.write.format("jdbc").mode("append")
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.option("dbtable", table).save()
