"""Session settings the jobs are designed around.

The jobs leave partition counts and join strategies to adaptive query
execution; these settings keep it on and sized for large loads. They are a
starting point for a cluster's own configuration, applied when the session is
built.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_CONF = {
    # Re-plan at stage boundaries from real sizes.
    "spark.sql.adaptive.enabled": "true",
    # Start with many shuffle partitions and merge small ones after the map side.
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    # Split a join partition holding a hot key (an enterprise contract, a flagship shop).
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scan splits of about one HDFS/object-store block.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Dates and times are compared in one zone everywhere.
    "spark.sql.session.timeZone": "UTC",
}


def builder_with_scale_conf(builder: SparkSession.Builder, **overrides: str) -> SparkSession.Builder:
    """Apply :data:`SCALE_CONF` (and ``overrides``) to a session builder."""
    for key, value in {**SCALE_CONF, **overrides}.items():
        builder = builder.config(key, value)
    return builder
