"""Session-level helpers: where jobs keep their own files and tables.

Jobs that write (tables, output folders, checkpoints, saved models) put
their files under the shared folder the cluster names in
``spark.checkpoint.dir``. When a local session has none (a laptop or a test
run), one is created once per session under the system temp folder; on a
cluster, where machines do not see each other's folders, it must be set.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The session's shared work folder, taken from ``spark.checkpoint.dir``.

    Only when the setting is absent is a local folder created and set, so a
    cluster's shared folder is always used when it exists.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get(_CHECKPOINT_KEY, None)
        if not root:
            if spark.sparkContext.master.split("[")[0] != "local":
                raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines share")
            root = tempfile.mkdtemp(prefix="meterline-")
            spark.conf.set(_CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work folder for one run of one job."""
    return f"{work_root(spark)}/{_safe(label)}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create a new database with an explicit location and return its name.

    Each run of a table-changing job gets its own database so that reruns
    never see each other's tables.
    """
    name = f"{_safe(label)}_{uuid.uuid4().hex[:12]}"
    location = scratch_path(spark, f"db-{label}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def database_for(spark: SparkSession, database: str | None, label: str) -> str:
    """The given database (created when missing) or a new one for this run."""
    if database is None:
        return fresh_database(spark, label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return database


def _safe(label: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", label)


def local_session(
    app_name: str = "meterline",
    cores: str = "*",
    shuffle_partitions: int = 8,
    warehouse_dir: str | None = None,
) -> SparkSession:
    """A local session for command-line runs and tests (no web UI).

    ``warehouse_dir`` places the default database; Spark's default is a
    ``spark-warehouse`` folder in the working directory.
    """
    builder = SparkSession.builder
    if warehouse_dir is not None:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
