"""Runners that drive the streaming jobs over a table folder to the end of its files.

Each run takes fresh state and sink folders under the session's checkpoint folder, runs
the stream with ``availableNow`` and returns the result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoardline.defaults import REPORT_NOW
from hoardline.operators import queue
from hoardline.session import work_dir
from hoardline.sources.tables import table_path
from hoardline.streaming import density, lockouts, pipeline


def current_density_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    return density.run_density_stream(spark, table_path(root, "traffic_snapshots"), work_dir(spark, "density-state"),
                                      work_dir(spark, "density-out"), files_per_batch)


def login_lockouts_stream(spark: SparkSession, root: str, files_per_batch: int | None = None,
                          lateness: str = lockouts.DEFAULT_LATENESS) -> DataFrame:
    return lockouts.run_lockout_stream(spark, table_path(root, "auth_attempts"), work_dir(spark, "lockout-state"),
                                       work_dir(spark, "lockout-out"), files_per_batch, lateness)


def capture_ingest_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    return pipeline.run_capture_intake(spark, table_path(root, "captures"), work_dir(spark, "intake-state"),
                                       work_dir(spark, "intake-out"), files_per_batch)


def queue_drain_stream(spark: SparkSession, root: str, scorer: queue.Scorer = queue.sample_scorer,
                       now: int = REPORT_NOW, files_per_batch: int | None = None) -> DataFrame:
    return pipeline.run_drain(spark, table_path(root, "pending_snapshots"), work_dir(spark, "drain-state"),
                              work_dir(spark, "drain-out"), scorer, now, files_per_batch=files_per_batch)
