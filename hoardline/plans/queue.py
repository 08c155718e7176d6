"""Runners for the capture queue, the scoring drain and the insight refresh.

Model calls are checkpointed into the session's checkpoint folder right after they run,
so the returned frames can be read any number of times without calling a model again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoardline.defaults import REPORT_NOW
from hoardline.operators import insights, queue
from hoardline.session import arrow_batch_rows, ensure_checkpoint_dir
from hoardline.sources import load


def capture_ingest(spark: SparkSession, root: str) -> DataFrame:
    return queue.capture_ingest(load(spark, root, "captures"))


def expire_pending(spark: SparkSession, root: str, now: int = REPORT_NOW) -> DataFrame:
    return queue.expire_pending(load(spark, root, "pending_snapshots"), now)


def score_payloads(spark: SparkSession, root: str) -> DataFrame:
    return queue.score_payloads(load(spark, root, "pending_snapshots"))


def scored_queue(spark: SparkSession, root: str, scorer: queue.Scorer = queue.sample_scorer,
                 now: int = REPORT_NOW) -> tuple[DataFrame, DataFrame]:
    """The queue and the checkpointed scorer results of its live rows."""
    ensure_checkpoint_dir(spark)
    pending = load(spark, root, "pending_snapshots")
    with arrow_batch_rows(spark, queue.SCORING_BATCH_ROWS):
        scores = queue.score_queue(queue.live_queue(pending, now), scorer).checkpoint()
    return pending, scores


def queue_drain(spark: SparkSession, root: str, scorer: queue.Scorer = queue.sample_scorer,
                now: int = REPORT_NOW) -> DataFrame:
    """Outcomes of draining the queue with ``scorer`` (a deterministic stand-in by default)."""
    pending, scores = scored_queue(spark, root, scorer, now)
    return queue.queue_drain(pending, scores, now)


def drain_summary(spark: SparkSession, root: str, scorer: queue.Scorer = queue.sample_scorer,
                  now: int = REPORT_NOW) -> DataFrame:
    pending, scores = scored_queue(spark, root, scorer, now)
    return queue.drain_summary(queue.queue_drain(pending, scores, now), pending)


def insight_refresh(spark: SparkSession, root: str, writer: insights.Writer = insights.sample_writer,
                    now: int = REPORT_NOW) -> DataFrame:
    """Insights after refreshing every due board with ``writer`` (a stand-in by default)."""
    ensure_checkpoint_dir(spark)
    listings = load(spark, root, "billboards")
    written = insights.write_insights(listings, load(spark, root, "traffic_snapshots"), writer, now).checkpoint()
    return insights.insight_refresh(listings, written, now)
