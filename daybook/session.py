"""Session helpers: shared scratch locations and settings for wide rows."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Survey rows carry several hundred columns.  Spark disables the vectorised
# Parquet reader and whole-stage code generation above
# ``spark.sql.codegen.maxFields`` columns, and the JIT refuses generated
# methods above 8000 bytes of bytecode; these settings keep wide scans
# vectorised and fall back to smaller generated methods where needed.  Batches
# of 1024 rows instead of 4096 keep several hundred columns in the CPU's cache.
WIDE_ROW_SETTINGS = {
    "spark.sql.codegen.maxFields": "1000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def tune_for_wide_rows(spark: SparkSession) -> None:
    """Apply :data:`WIDE_ROW_SETTINGS` to the session's SQL configuration."""
    for key, value in WIDE_ROW_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh folder is created
    and registered; on a cluster an unset folder is an error, since a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="daybook-checkpoint-")
    sc.setCheckpointDir(path)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def local_session(
    app_name: str = "daybook", cores: int | str = "*", driver_memory: str = "8g"
) -> SparkSession:
    """A local session with the settings the jobs are tuned for (tests, CLI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    tune_for_wide_rows(spark)
    return spark


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(p) and files.getFileStatus(p).isDirectory()
