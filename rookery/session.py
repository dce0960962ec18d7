"""Session construction and the shared working folder.

Jobs that write intermediate tables, reports or streaming checkpoints put
them under the folder the cluster names in ``spark.checkpoint.dir``.  Only
a local session (tests, a laptop) without that setting gets a folder made
here; on a cluster the setting must point at shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "rookery.output.dir"


def build_session(app_name: str = "rookery", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    UTC session time zone keeps timestamp rendering stable; AQE coalesces
    small shuffle partitions and splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; made here only for a local session."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage for this cluster")
        path = tempfile.mkdtemp(prefix="rookery-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession) -> str:
    """Root folder for layers and reports: ``rookery.output.dir`` or a
    subfolder of the checkpoint folder."""
    path = spark.conf.get(OUTPUT_CONF, None)
    if path:
        return path
    return os.path.join(checkpoint_dir(spark), "rookery")


def output_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(output_dir(spark), *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path that no earlier run used, for streaming checkpoints and scratch
    tables that must start empty."""
    return os.path.join(output_dir(spark), *parts, uuid.uuid4().hex)
