"""The scoring drain and the insight refresh against plain-Python versions of their rules."""

import base64
import os
import re

import pandas as pd
import pytest

from hoardline.defaults import QUEUE_RETENTION_MS, REPORT_NOW
from hoardline.operators import insights, queue
from hoardline.plans import queue as queue_plans
from hoardline.plans import traffic as traffic_plans

_PREFIX = re.compile(r"^data:image/\w+;base64,")
_B64 = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\Z")


def _decode(image):
    payload = _PREFIX.sub("", image, count=1) if _PREFIX.match(image) else image
    clean = payload.replace("\r", "").replace("\n", "")
    if clean == "" or not _B64.match(clean):
        return None
    return base64.b64decode(clean)


FOREVER = 10**13


def _expected_drain(root, now=REPORT_NOW, retention=QUEUE_RETENTION_MS):
    pending = pd.read_parquet(os.path.join(root, "pending_snapshots.parquet"))
    out = {}
    for row in pending.itertuples(index=False):
        if row.created_at < now - retention:
            out[row.id] = ("expired", None)
            continue
        data = _decode(row.image_data)
        result = queue.sample_scorer(data) if data else None
        out[row.id] = ("scored", result) if result else ("failed", None)
    return pending, out


def _drain(spark, root, retention):
    pending = spark.read.parquet(os.path.join(root, "pending_snapshots.parquet"))
    scores = queue.score_queue(queue.live_queue(pending, REPORT_NOW, retention), queue.sample_scorer).checkpoint()
    return pending, scores, queue.queue_drain(pending, scores, REPORT_NOW, retention)


@pytest.mark.parametrize("retention", [QUEUE_RETENTION_MS, FOREVER])
def test_queue_drain_matches_plain_python(spark, sf001, retention):
    now = REPORT_NOW
    pending, expected = _expected_drain(sf001, now, retention)
    rows = (queue_plans.queue_drain(spark, sf001) if retention == QUEUE_RETENTION_MS
            else _drain(spark, sf001, retention)[2]).collect()
    assert len(rows) == len(pending)
    seen = {r.pending_id: r for r in rows}
    outcomes = set()
    for pid, (outcome, result) in expected.items():
        r = seen[pid]
        outcomes.add(outcome)
        assert r.outcome == outcome, pid
        if outcome == "scored":
            assert (r.congestion_score, r.density_label, r.note) == result
            assert r.created_at == now and r.snapshot_id.startswith("TS-")
        else:
            assert r.snapshot_id is None and r.congestion_score is None
    assert "scored" in outcomes
    assert ("expired" in outcomes) if retention == QUEUE_RETENTION_MS else ("failed" in outcomes)


def test_drain_summary_adds_up(spark, sf001):
    pending, expected = _expected_drain(sf001)
    row = queue_plans.drain_summary(spark, sf001).collect()[0]
    live = [pid for pid, (o, _) in expected.items() if o != "expired"]
    assert row.total == len(live)
    assert row.processed == sum(1 for o, _ in expected.values() if o == "scored")
    assert row.processed + row.failed == row.total
    boards = sorted(set(pending[pending.id.isin(live)].billboard_id))
    assert list(row.boards) == boards


def test_replayed_drain_adds_no_readings(spark, sf001):
    pending, scores = queue_plans.scored_queue(spark, sf001)
    readings = queue.drain_readings(queue.queue_drain(pending, scores))
    snapshots = spark.read.parquet(os.path.join(sf001, "traffic_snapshots.parquet"))
    once = queue.append_readings(snapshots, readings)
    twice = queue.append_readings(once, readings)
    assert once.count() == twice.count() == snapshots.count() + readings.count()


def test_failed_rows_stay_queued(spark, sf001):
    pending, scores, outcomes = _drain(spark, sf001, FOREVER)
    left = {r.id for r in queue.queue_after_drain(pending, outcomes).collect()}
    failed = {r.pending_id for r in outcomes.where("outcome = 'failed'").collect()}
    assert left == failed and left


def test_insight_refresh_only_touches_due_boards(spark, sf001):
    out = {r.billboard_id: r for r in queue_plans.insight_refresh(spark, sf001).collect()}
    boards = pd.read_parquet(os.path.join(sf001, "billboards.parquet"))
    due = {r.billboard_id for r in traffic_plans.insights_due(spark, sf001).collect()}
    assert len(out) == len(boards) and due
    for b in boards.itertuples(index=False):
        r = out[b.id]
        if b.id in due:
            assert r.refreshed and r.ai_insights_updated_at == REPORT_NOW and len(r.ai_insights) <= 2000
        else:
            assert not r.refreshed and r.ai_insights == b.ai_insights


def test_writer_failure_leaves_row_alone(spark, sf001):
    def flaky(title, area, kind, price, traffic, lines):
        if len(lines) % 2:
            raise RuntimeError("writer unavailable")
        return "  text  "

    listings = spark.read.parquet(os.path.join(sf001, "billboards.parquet"))
    snaps = spark.read.parquet(os.path.join(sf001, "traffic_snapshots.parquet"))
    written = insights.write_insights(listings, snaps, flaky).checkpoint()
    rows = insights.insight_refresh(listings, written).where("refreshed").collect()
    assert all(r.ai_insights == "text" for r in rows)
