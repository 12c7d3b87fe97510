"""Access to the billing warehouse: tables, loads and snapshots.

Every fact table is a pile of loads told apart by ``input_time`` (``yyyyMMdd``
text). A job reads exactly the loads it needs by comparing ``input_time`` with
constants, which Spark turns into partition pruning on a partitioned table or
into pushed-down row-group filters on a plain Parquet file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

DAILY_TABLES = ("sub_usage_charge", "sub_infrastructure", "rp_daily_revenue", "shop")
MONTHLY_TABLES = (
    "sub_usage_charge_freeze",
    "sub_promotion_detail",
    "adjustment_detail",
    "collection_management",
    "rp_allocate_prepaid",
    "rp_allocate_reserve",
)
TABLES = DAILY_TABLES + MONTHLY_TABLES + ("product_catalog",)

LOAD_COLUMN = "input_time"


def snapshot(df: DataFrame, key: str | Iterable[str]) -> DataFrame:
    """Rows of one load (or of several), selected on ``input_time``.

    A missing load reads as empty, as the reports expect.
    """
    if isinstance(key, str):
        return df.where(F.col(LOAD_COLUMN) == key)
    return df.where(F.col(LOAD_COLUMN).isin(list(key)))


def _load_key_as_text(schema: StructType) -> StructType:
    """Keep ``input_time`` text: a partition folder name would otherwise be read as a number."""
    return StructType(
        [StructField(f.name, StringType(), f.nullable) if f.name == LOAD_COLUMN else f for f in schema.fields]
    )


def file_of_load(columns: Iterable[str], files_per_load: int = 16) -> Column:
    """Which of its load's files a row goes to; equal rows go to the same one."""
    return F.pmod(F.xxhash64(*columns), F.lit(files_per_load))


def spread_by_load(df: DataFrame, load_column: str = LOAD_COLUMN, files_per_load: int = 16) -> DataFrame:
    """Deal rows to writer tasks so that each load ends up in ``files_per_load`` files at most."""
    return df.repartition(F.col(load_column), file_of_load(df.columns, files_per_load))


def write_by_load(df: DataFrame, path: str, files_per_load: int = 16, mode: str = "overwrite") -> None:
    """Store a table partitioned by ``input_time``, one folder per load.

    Selecting a load then reads only that load's folder (partition pruning),
    whatever the file layout of the source. Each load is spread over
    ``files_per_load`` writer tasks by a hash of its rows, so choose it from
    the size of one load (about one file per few hundred megabytes); reruns
    replace only the loads present in ``df``.
    """
    (
        spread_by_load(df, files_per_load=files_per_load)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_COLUMN)
        .parquet(path)
    )


class Warehouse:
    """Tables stored as Parquet under one root folder.

    ``root/<name>.parquet`` may be a single file or a folder, partitioned by
    ``input_time`` or not; Spark handles both the same way.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """The whole table. Its schema is read once per warehouse object."""
        schema = self._schemas.get(name)
        if schema is None:
            schema = _load_key_as_text(self.spark.read.parquet(self.path(name)).schema)
            self._schemas[name] = schema
        return self.spark.read.schema(schema).parquet(self.path(name))

    def load(self, name: str, key: str | Iterable[str]) -> DataFrame:
        return snapshot(self.table(name), key)

    def stream(self, name: str) -> DataFrame:
        """The table as a stream of arriving files, with the table's own schema."""
        from revledger.streaming.sources import stream_table

        return stream_table(self.spark, self.path(name), self.table(name).schema)

    def snapshot_views(self, names: Iterable[str], key: str) -> dict[str, DataFrame]:
        """One load of several tables, also registered as temporary views.

        The views carry the tables' own names, so SQL written against the
        warehouse (``SELECT ... FROM sub_usage_charge``) reads exactly that
        load; the returned frames are the same data for DataFrame code.
        """
        frames = {}
        for name in names:
            df = self.load(name, key)
            df.createOrReplaceTempView(name)
            frames[name] = df
        return frames


class CatalogWarehouse(Warehouse):
    """Tables of a metastore database (for instance Hive tables) instead of files.

    Loads are selected the same way; on a table partitioned by
    ``input_time`` the comparison prunes partitions in the metastore.
    """

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database)
        self.database = database

    def path(self, name: str) -> str:
        return f"{self.database}.{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.path(name))

    def stream(self, name: str) -> DataFrame:
        return self.spark.readStream.table(self.path(name))
