"""Spark session helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "hoardline") -> SparkSession:
    """A local session for tests and single-machine runs.

    Time is UTC, the web UI is off and adaptive execution is on.  Driver and executors are
    one process here, so a temporary checkpoint folder serves when none is configured.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("HOARDLINE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix=f"{app}-checkpoints-"))
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor has to reach.

    A cluster names it in ``spark.checkpoint.dir``; a session without one is refused,
    since a folder made up here would lie on one machine's disk.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        raise RuntimeError("this job cuts long plans with checkpoints: set spark.checkpoint.dir to a folder "
                           "that the driver and all executors share")
    return folder


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the checkpoint folder, for a job's state or output.

    Nothing is created here: the file system that holds the path makes it on first write.
    """
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def arrow_batch_rows(spark: SparkSession, rows: int):
    """Run a block with at most ``rows`` rows per Arrow batch sent to Python workers.

    Rows that carry images are large, so the scoring step sends small batches; the
    previous setting is restored afterwards.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
