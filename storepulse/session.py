"""Spark session helpers.

``build_session`` returns a session configured the way the jobs expect:
adaptive execution on, UTC session clock, no web UI.  ``work_dir`` returns
the shared folder where jobs write tables and checkpoints: it is read from
``spark.checkpoint.dir`` and only filled in locally when a local session runs
without one (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "storepulse.warehouse.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "storepulse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Checkpoints cut lineage only for the job that made them: drop their files once unreferenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own; a
    cluster session without it is an error, because executors cannot share a
    machine-local folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="storepulse-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a writing job, under the shared work root.

    The root is ``storepulse.warehouse.dir`` when set, else a ``storepulse``
    folder under the checkpoint folder.  Every call returns a path that did not
    exist before, so reruns never clobber each other's output.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None) or f"{checkpoint_dir(spark)}/storepulse"
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
