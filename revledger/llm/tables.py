"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.sources.storage import shared_dir

ARROW_ROWS = 500
"""Whole texts sent to a Python worker at once, at most."""
ARROW_BYTES = 2_000_000
"""Size from which a batch is sent with fewer texts."""


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not used before, in the folder that the whole cluster shares."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def send_short_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in batches that a small executor can hold.

    Executor and worker keep several copies of a batch, and whole texts are
    long. The settings stay on the session, since Spark reads them only when a
    result is computed.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BYTES)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back from the shared folder.

    Later jobs read the files, so neither a long lineage nor a lost executor
    makes Spark compute ``df`` again.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_written_order(df: DataFrame) -> DataFrame:
    """The rows of a table read from Parquet files, in the order in which Spark wrote them.

    Spark deals files to tasks by size, so reading alone loses the order. Files
    are named by the number of the partition they hold.
    """
    source = df.metadataColumn("_metadata")
    part = F.regexp_extract(source["file_name"], r"^part-(\d+)", 1).try_cast("long")
    return df.orderBy(part, source["file_name"], source["row_index"])
