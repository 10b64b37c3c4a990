"""Session settings and the shared work folder.

Every job calls :func:`configure` first.  The settings make results
independent of where the driver runs:

* the session time zone is UTC, so timestamps print and compare as instants;
* Parquet timestamps are written as INT64 microseconds, which keeps row-group
  statistics usable for ``start_time`` pushdown (INT96 has none);
* adaptive execution is on, so shuffles are coalesced and skewed partitions
  are split at run time;
* rows go to Python in batches of a few megabytes, so that long texts take little memory;
* file listing of a large lake is spread over a few tasks per core.

Jobs that write (the lake, ledgers, checkpoints) work under the folder the
cluster names in ``spark.checkpoint.dir``; it must be a shared file system
path so that a lost executor's work can be redone anywhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    # Listing a lake of many hour folders runs as a Spark job; size it to the
    # cluster (a few folders per task) instead of one task per folder.
    listing = str(max(32, 4 * spark.sparkContext.defaultParallelism))
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", listing)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is unset, a folder below ``spark.sql.warehouse.dir`` is used, which
    executors share as well.  The same folder also backs ``DataFrame.checkpoint()``.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        found = sc.getCheckpointDir()
        root = found if found else None
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tripflow/{name}-{uuid.uuid4().hex[:12]}"


def new_table_name(prefix: str) -> str:
    """A unique catalog name, so concurrent jobs never share a table."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
