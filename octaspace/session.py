"""Session helpers: a tuned local session for tests and the shared storage folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

STORAGE_CONF = "spark.octaspace.storage.dir"


def local_session(
    cores: int = 8, shuffle_partitions: int | None = None, app: str = "octaspace", checkpoint: str | None = None
) -> SparkSession:
    """Session for local runs: AQE on, UTC clock, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set (to a folder every executor can reach). In a
    local session without one, a fresh folder is made under the system temp
    directory and registered, so tests and local runs work unconfigured.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="octaspace-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def storage_dir(spark: SparkSession) -> str:
    """Folder for tables this library writes (stored points, indexes, stream sinks).

    ``spark.octaspace.storage.dir`` when set, else ``<checkpoint dir>/tables``.
    """
    path = spark.conf.get(STORAGE_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/tables"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named input table inside a folder of parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
