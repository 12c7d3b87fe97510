"""A Parquet table replaced as a whole on each change, with a log of applied inputs.

Report and dimension tables maintained by the jobs are small aggregates
(keyed by date, province and product, or one row per subscriber). Each change
writes a complete new version under ``<root>/v=<n>``; readers take the newest
version that finished (``_SUCCESS``). A marker under ``<root>/_applied/<key>``
records which input (a load or a period) a version came from, so a job can
skip inputs it already applied and resume after a stop. Writing a fresh
folder per version never overwrites the files a reader may be using. Of the
versions that one run writes, only the last two stay.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class _Fs:
    """Hadoop file-system access through the session, for any shared store."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.root = self._Path(root)
        self.fs = self.root.getFileSystem(conf)

    def path(self, *parts: str):
        p = self.root
        for part in parts:
            p = self._Path(p, part)
        return p

    def exists(self, *parts: str) -> bool:
        return self.fs.exists(self.path(*parts))

    def children(self, *parts: str) -> list[str]:
        p = self.path(*parts)
        if not self.fs.exists(p):
            return []
        names = (s.getPath().getName() for s in self.fs.listStatus(p))
        return [n for n in names if not n.startswith((".", "_")) or n in ("_applied",)]

    def delete(self, *parts: str) -> None:
        self.fs.delete(self.path(*parts), True)

    def touch(self, *parts: str, text: str = "") -> None:
        out = self.fs.create(self.path(*parts), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, *parts: str) -> str:
        stream = self.fs.open(self.path(*parts))
        try:
            size = self.fs.getFileStatus(self.path(*parts)).getLen()
            buf = bytearray(size)
            stream.readFully(0, buf)
            return bytes(buf).decode("utf-8")
        finally:
            stream.close()


KEPT_VERSIONS = 2
"""The newest version and the one before it, which a reader may still be using."""


class VersionedTable:
    """A table whose every change is a new complete version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)
        self._own: list[int] = []

    def _versions(self) -> list[int]:
        found = []
        for name in self._fs.children():
            if name.startswith("v=") and self._fs.exists(name, "_SUCCESS"):
                found.append(int(name[2:]))
        return sorted(found)

    def current_version(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        """The newest version; with ``schema`` no file footer has to be read."""
        v = self.current_version()
        if v is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/v={v:08d}")

    def applied(self) -> set[str]:
        return set(self._fs.children("_applied"))

    def write(self, df: DataFrame, applied_key: str | None = None) -> int:
        """Write ``df`` as the next version and record ``applied_key``.

        Older versions written through this object are removed.
        """
        v = (self.current_version() or 0) + 1
        df.write.mode("overwrite").parquet(f"{self.root}/v={v:08d}")
        if applied_key is not None:
            self._fs.touch("_applied", applied_key, text=str(v))
        self._own.append(v)
        while len(self._own) > KEPT_VERSIONS:
            self._fs.delete(f"v={self._own.pop(0):08d}")
        return v


class PartitionedTable:
    """A report table with one folder per period, each replaced as a whole.

    ``write_period`` overwrites exactly one period's folder, so rerunning a
    period replaces its rows and never duplicates them; a period whose folder
    finished (``_SUCCESS``) counts as written, which lets a backfill resume.
    """

    def __init__(self, spark: SparkSession, root: str, column: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.column = column
        self._fs = _Fs(spark, self.root)

    def _folder(self, period: str) -> str:
        return f"{self.column}={period}"

    def written(self) -> set[str]:
        prefix = f"{self.column}="
        return {
            name[len(prefix):]
            for name in self._fs.children()
            if name.startswith(prefix) and self._fs.exists(name, "_SUCCESS")
        }

    def write_period(self, period: str, df: DataFrame) -> None:
        df.drop(self.column).write.mode("overwrite").parquet(f"{self.root}/{self._folder(period)}")

    def write_periods(self, periods: Iterable[str], df: DataFrame) -> None:
        """Replace the folders of ``periods`` with ``df``'s rows in one Spark job.

        ``df`` carries the period column. The job replaces the folders of the
        periods that have rows when it commits, their markers included; until
        then the old rows stay. Then every period is marked as written. An
        old folder that still has its marker was not replaced: its period has
        no rows any more, so it becomes an empty one.
        """
        periods = list(periods)
        empty = df.limit(0).drop(self.column)
        before = self.written()
        # Report rows per period are few: one task and one file per period.
        (
            df.repartition(self.column)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.column)
            .parquet(self.root)
        )
        for p in periods:
            if p in before and self._fs.exists(self._folder(p), "_SUCCESS"):
                empty.write.mode("overwrite").parquet(f"{self.root}/{self._folder(p)}")
            else:
                self._fs.touch(self._folder(p), "_SUCCESS")

    def read(self, schema: StructType) -> DataFrame:
        """All written periods; ``schema`` includes the period column."""
        paths = [f"{self.root}/{self._folder(p)}" for p in sorted(self.written())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.option("basePath", self.root).schema(schema).parquet(*paths)
        return df.select(*schema.fieldNames())
