"""Session settings and the shared working folder jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: naive times never shift with a zone, adaptive
# execution re-plans joins and coalesces small shuffles at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

OUTPUT_ROOT_KEY = "feedsmith.output.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_DEFAULTS` to a running session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  Only
    a local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="feedsmith-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder for tables written by jobs run through :mod:`feedsmith.jobs`.

    ``feedsmith.output.dir`` when set, else a ``feedsmith-tables`` folder next
    to this session's checkpoints (both are shared storage on a cluster).
    """
    configured = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/feedsmith-tables"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`output_root` for one run's scratch data."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, name: str) -> str:
    """Location of the named output table under :func:`output_root`."""
    return f"{output_root(spark)}/{name}"


def data_path(data_dir: str, table: str) -> str:
    """Parquet file or folder of an input table inside ``data_dir``."""
    return os.path.join(data_dir, f"{table}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{table}.parquet"
