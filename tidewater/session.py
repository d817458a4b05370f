"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Rows of a kept table that one task reads at least.
ROWS_PER_TASK = 100_000


def get_session(master: str | None = None, app_name: str = "tidewater",
                conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the library relies on.

    Times are interpreted in UTC; adaptive execution re-plans joins and skewed
    partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, materialised tables and lineage cuts live below it,
    so that they survive the loss of an executor. Only a session that names no
    folder, such as a local test, gets a new temporary one.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="tidewater-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path for a table of this run, below the folder that all executors share."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, in few partitions if it is small."""
    checkpoint_root(df.sparkSession)
    kept = df.checkpoint()
    return kept.coalesce(1 + kept.count() // ROWS_PER_TASK)
