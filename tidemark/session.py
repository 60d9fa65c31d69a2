"""Session helpers: a SparkSession with the settings the jobs rely on."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_ZONE = "America/Chicago"


def build_session(app_name: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with UTC timestamps and adaptive execution on.

    On a cluster the master and partition counts come from spark-submit; the
    arguments are for local runs and tests.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is spark.checkpoint.dir. A session on this machine alone may leave it unset and
    gets a new temporary folder; on a cluster, where executors share no local folder, an
    unset value is an error.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="tidemark-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    suffix = os.urandom(6).hex()
    return f"{root.rstrip('/')}/{name}-{suffix}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written once to the cluster's shared folder and read from there.

    This ends its lineage: a lost executor costs no earlier step, and what the rows hold
    is fixed even where a shuffle's order is not.
    """
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
