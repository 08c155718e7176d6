"""Runners for the congestion reports and the sampling plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoardline.defaults import DAY_MS, LOCAL_OFFSET_MINUTES, REPORT_NOW
from hoardline.operators import queue, traffic
from hoardline.sources import load


def current_density(spark: SparkSession, root: str) -> DataFrame:
    return traffic.current_density(load(spark, root, "traffic_snapshots"))


def congestion_range(spark: SparkSession, root: str) -> DataFrame:
    return traffic.congestion_range(load(spark, root, "billboards"), load(spark, root, "traffic_snapshots"))


def traffic_history(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_history(load(spark, root, "billboards"), load(spark, root, "traffic_snapshots"))


def insight_digest(spark: SparkSession, root: str) -> DataFrame:
    return traffic.insight_digest(load(spark, root, "billboards"), load(spark, root, "traffic_snapshots"))


def insights_due(spark: SparkSession, root: str, now: int = REPORT_NOW) -> DataFrame:
    return traffic.insights_due(load(spark, root, "billboards"), load(spark, root, "traffic_snapshots"), now)


def label_density(spark: SparkSession, root: str) -> DataFrame:
    return traffic.label_density(load(spark, root, "traffic_snapshots"))


def reading_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return traffic.reading_duplicates(load(spark, root, "traffic_snapshots"))


def sampling_plan(spark: SparkSession, root: str, start: int = REPORT_NOW - DAY_MS, end: int = REPORT_NOW,
                  offset_minutes: int = LOCAL_OFFSET_MINUTES) -> DataFrame:
    """Captures due over [start, end); by default the day before ``REPORT_NOW``."""
    return traffic.sampling_plan(load(spark, root, "billboards"), start, end, offset_minutes)


def duplicate_reading_members(spark: SparkSession, root: str) -> DataFrame:
    return traffic.duplicate_reading_members(load(spark, root, "traffic_snapshots"))


def congestion_by_hour(spark: SparkSession, root: str, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> DataFrame:
    return traffic.congestion_by_hour(load(spark, root, "traffic_snapshots"), offset_minutes)


def sampling_coverage(spark: SparkSession, root: str, start: int | None = None, end: int | None = None,
                      offset_minutes: int = LOCAL_OFFSET_MINUTES) -> DataFrame:
    """Coverage over [start, end); by default from the first to the last tick of the captures."""
    captures = load(spark, root, "captures")
    if start is None or end is None:
        first, last = captures.agg(F.min("tick_at"), F.max("tick_at")).first()
        start = (first or 0) if start is None else start
        end = (start if last is None else last + 1) if end is None else end
    return traffic.sampling_coverage(load(spark, root, "billboards"), queue.classify_captures(captures), start, end, offset_minutes)
