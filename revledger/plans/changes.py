"""A log of changes in place of full daily copies of slowly changing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revledger.sources.tables import LOAD_COLUMN

LOG_COLUMNS = ("table_name", "record_id", "input_time", "change", "changed_columns")


def change_log(rows: DataFrame, table_name: str, id_column: str) -> DataFrame:
    """What each load changed against the load before it.

    Has :data:`LOG_COLUMNS` and ``record``, the record's values from then on
    (null once it is removed). The copies of a record within a load count as
    one. Most records stay as they are from load to load, so the table is first
    reduced to one row for each record's values, with the loads that hold them.
    Only their unbroken spans of loads are then followed in a window.
    """
    loads = sorted(r[0] for r in rows.select(LOAD_COLUMN).distinct().collect())
    # Without the hint, Spark takes this list for large and broadcasts the table, whose files are far smaller than its rows.
    numbers = F.broadcast(rows.sparkSession.createDataFrame(list(enumerate(loads)), f"number int, {LOAD_COLUMN} string"))
    values = [c for c in rows.columns if c != LOAD_COLUMN]
    held = rows.join(numbers, LOAD_COLUMN).groupBy(*values).agg(F.collect_set("number").alias("held"))
    first = F.array_sort(F.array_except("held", F.transform("held", lambda n: n + 1)))
    last = F.array_sort(F.array_except("held", F.transform("held", lambda n: n - 1)))
    spans = held.select(
        F.col(id_column).alias("record_id"),
        F.struct(*values).alias("record"),
        F.inline(F.arrays_zip(first.alias("first"), last.alias("last"))),
    )
    over = Window.partitionBy("record_id").orderBy("first", "last")
    # Should copies within a load differ, the values that came first stay until their span ends.
    taken = F.max("last").over(over.rowsBetween(Window.unboundedPreceding, -1))
    followed = (
        spans.withColumn("begin", F.greatest("first", taken + 1))
        .where(F.col("begin") <= F.col("last"))
        .withColumn("before", F.when(F.lag("last").over(over) == F.col("begin") - 1, F.lag("record").over(over)))
        .withColumn("stays", F.coalesce(F.lead("begin").over(over) == F.col("last") + 1, F.col("last") == len(loads) - 1))
    )
    differing = F.array_compact(
        F.array(*(F.when(~F.col(f"record.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(values)))
    )
    none = F.array().cast("array<string>")

    def entry(number: Column, change: Column, changed_columns: Column, record: Column) -> Column:
        return F.struct(
            number.alias("number"), change.alias("change"), changed_columns.alias("changed_columns"), record.alias("record")
        )

    added = F.col("before").isNull()
    here = entry(
        F.col("begin"),
        F.when(added, "added").otherwise("changed"),
        F.when(added, none).otherwise(differing),
        F.col("record"),
    )
    gone = entry(F.col("last") + 1, F.lit("removed"), none, F.lit(None).cast(followed.schema["record"].dataType))
    return (
        followed.select("record_id", F.inline(F.when(F.col("stays"), F.array(here)).otherwise(F.array(here, gone))))
        .join(numbers, "number")
        .select(F.lit(table_name).alias("table_name"), "record_id", LOAD_COLUMN, "change", "changed_columns", "record")
    )


def load_from_log(log: DataFrame, load: str) -> DataFrame:
    """The distinct rows of any load, rebuilt from a table's log of changes."""
    latest = log.where(F.col(LOAD_COLUMN) <= load).groupBy("record_id").agg(F.max_by(F.struct("record"), LOAD_COLUMN).alias("latest"))
    return latest.where(F.col("latest.record").isNotNull()).select("latest.record.*", F.lit(load).alias(LOAD_COLUMN))
