"""Session construction and shared storage locations.

Every job in the library runs on an ordinary ``SparkSession``. This module
gives a session with the settings the jobs rely on (UTC time zone, adaptive
execution, Arrow transfer) and resolves the shared folder used for
checkpoints and intermediate tables.

Storage rule: lineage is cut with ``DataFrame.checkpoint()`` or written
tables under ``spark.checkpoint.dir``. On a cluster that setting must name a
shared folder (HDFS, S3, ...). Only a session running in local mode without
the setting gets a fresh temporary folder, so that tests and laptops work.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "tomeflow",
    shuffle_partitions: int | None = None,
    driver_memory: str = "8g",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the library's jobs.

    ``shuffle_partitions`` is the initial shuffle width; without it the
    setting of the installation holds. Adaptive execution coalesces small
    partitions and splits skewed ones at run time, so on a cluster this should
    be sized for the largest stage (for example ``input bytes / 128 MiB``).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Target about 128 MiB per shuffle partition and per scan split, so
        # partitions fit executor memory whatever the input size.
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "128m")
        # Let Spark remove checkpoint files of frames that are no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.ansi.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Make a caller's session ready for the jobs: UTC time zone and a checkpoint folder.

    Every job computes calendar days and months in UTC, so the session time
    zone is pinned to UTC. The checkpoint folder is only registered when the
    session has none (see ``ensure_checkpoint_dir``). Cheap and idempotent;
    table readers call it.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from ``spark.checkpoint.dir``. When it is unset and the
    session runs in local mode, a new temporary folder is created and set; on
    a cluster an unset value is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster"
            )
        path = tempfile.mkdtemp(prefix="tomeflow-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    Jobs that must write intermediate or output tables (staged results,
    stream checkpoints, sinks) put them here unless the caller names a
    location.
    """
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "tomeflow", f"{name}-{uuid.uuid4().hex[:12]}")
