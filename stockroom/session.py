"""Session helpers: a local session for scripts and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "stockroom") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for intermediate tables, stream sinks and checkpoints.

    It lives under the cluster's shared ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a private temporary root
    (which is then registered as the checkpoint folder); a cluster session
    without it is an error, because executors cannot share a machine-local
    folder.
    """
    root = _checkpoint_root(spark)
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="stockroom-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex}")
    return path


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write a result into the shared work folder and read it back.

    Later stages then restart from these files when an executor is lost, and
    every reader sees the same rows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so Python workers need not import the package.

    Used by the modules whose functions run inside tasks (``mapInArrow``,
    ``applyInPandasWithState``); on a cluster where the package is installed
    on every executor this is harmless.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
