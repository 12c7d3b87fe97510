"""Where jobs keep the tables they write and the checkpoints they take."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    return current.get() if current.isDefined() else None


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. A local session without
    the setting gets a fresh folder of its own, which becomes the checkpoint
    directory too; a cluster session without it is an error, since a
    machine-local folder is not visible to the executors.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="revledger-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return _checkpoint_dir(spark).rstrip("/")
