"""Spark session settings and the shared folder jobs write to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Session key naming the shared folder for report targets, ledgers and logs.
ROOT_CONF = "wardstat.root"


def session_settings(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are written for: UTC session clock, adaptive execution."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "wardstat") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in session_settings(shuffle_partitions).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder that the driver loaded it from.

    Enough where the machines share that folder; on other clusters, install the package
    or pass it with ``--py-files``.
    """
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if here not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, here]))


def _checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage where jobs keep targets, ledgers and logs.

    Taken from ``wardstat.root`` if set, else from the session's checkpoint
    folder. Only a local session without either gets a fresh folder of its own.
    """
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = _checkpoint_dir(spark)
    if ckpt is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set spark.checkpoint.dir or {ROOT_CONF} to a folder on shared storage")
        ckpt = tempfile.mkdtemp(prefix="wardstat-")
        spark.sparkContext.setCheckpointDir(ckpt)
        ckpt = _checkpoint_dir(spark) or ckpt
    root = ckpt.rstrip("/") + "/wardstat"
    spark.conf.set(ROOT_CONF, root)
    return root
