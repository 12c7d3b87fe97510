"""Streaming reads of warehouse tables and idempotent table sinks."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revledger.sources.versioned import PartitionedTable


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a table.

    ``path`` is the table's folder (files arriving in it are new data) or a
    single Parquet file, which is then watched through its folder with a file
    name filter. The schema is declared, never inferred.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder of the session's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


class ContributionSink:
    """``foreachBatch`` sink that keeps each batch's contribution to report rows.

    ``contribute`` turns a micro-batch into additive measures per key, stored
    as the batch's own period of ``table``. A replayed batch replaces its
    contribution, so it counts once wherever the first attempt stopped.
    """

    def __init__(self, table: PartitionedTable, contribute: Callable[[DataFrame], DataFrame]):
        self.table = table
        self.contribute = contribute

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write_period(f"{batch_id:012d}", self.contribute(batch))

    def totals(self, schema: StructType, keys: Sequence[str]) -> DataFrame:
        """The contributions of all batches, summed per key."""
        rows = self.table.read(StructType([*schema.fields, StructField(self.table.column, StringType())]))
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in keys]
        return rows.groupBy(*keys).agg(*sums).select(*schema.fieldNames())
