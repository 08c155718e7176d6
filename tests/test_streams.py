"""Streams fed in several files and restarted midway end where the batch jobs end."""

import os

import pyarrow.parquet as pq
import pytest

from hoardline.defaults import REPORT_NOW
from hoardline.operators import queue
from hoardline.plans import traffic
from hoardline.plans import queue as queue_plans
from hoardline.session import work_dir
from hoardline.sources.tables import SCHEMAS
from hoardline.streaming import density, pipeline
from tests.compare import spark_rows


def _split(root: str, table: str, folder: str, parts: int, sort_by: str | None = None) -> list[str]:
    """Write the table as ``parts`` files, keeping its row order unless ``sort_by`` is given."""
    t = pq.read_table(os.path.join(root, f"{table}.parquet"))
    if sort_by:
        t = t.sort_by([(sort_by, "ascending")])
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


def _feed(src: str, staged: list[str], upto: int) -> None:
    for path in staged[:upto]:
        target = os.path.join(src, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


@pytest.fixture
def folders(tmp_path):
    made = {}
    for name in ("staged", "source"):
        made[name] = str(tmp_path / name)
        os.makedirs(made[name])
    return made


def test_density_stream_across_batches_and_restart(spark, sf001, folders):
    staged = _split(sf001, "traffic_snapshots", folders["staged"], 6)
    ckpt, sink = work_dir(spark, "t-density-state"), work_dir(spark, "t-density-out")
    _feed(folders["source"], staged, 3)
    density.run_density_stream(spark, folders["source"], ckpt, sink, files_per_batch=1).collect()
    _feed(folders["source"], staged, 6)
    got = density.run_density_stream(spark, folders["source"], ckpt, sink, files_per_batch=1)
    assert spark_rows(got)[1] == spark_rows(traffic.current_density(spark, sf001))[1]


def test_capture_intake_stream_never_queues_twice(spark, sf001, folders):
    staged = _split(sf001, "captures", folders["staged"], 4)
    ckpt, sink = work_dir(spark, "t-intake-state"), work_dir(spark, "t-intake-out")
    _feed(folders["source"], staged, 2)
    pipeline.run_capture_intake(spark, folders["source"], ckpt, sink, 1).count()
    _feed(folders["source"], staged, 4)
    got = pipeline.run_capture_intake(spark, folders["source"], ckpt, sink, 1)
    cols, rows = spark_rows(got.select("capture_id", "billboard_id"))
    assert len(rows) == len(set(rows))
    assert spark_rows(got)[1] == spark_rows(queue_plans.capture_ingest(spark, sf001))[1]


def test_drain_stream_matches_batch(spark, sf001, folders):
    staged = _split(sf001, "pending_snapshots", folders["staged"], 3)
    ckpt, sink = work_dir(spark, "t-drain-state"), work_dir(spark, "t-drain-out")
    _feed(folders["source"], staged, 3)
    got = pipeline.run_drain(spark, folders["source"], ckpt, sink, queue.sample_scorer, REPORT_NOW, files_per_batch=1)
    assert spark_rows(got)[1] == spark_rows(queue_plans.queue_drain(spark, sf001))[1]


def test_an_earlier_attempt_that_arrives_later_replaces_the_queued_one(spark, folders):
    schema = SCHEMAS["captures"]
    ckpt, sink = work_dir(spark, "t-replace-state"), work_dir(spark, "t-replace-out")
    made = [  # (capture_id, board, tick, attempt), one list for each run
        [(12, "B1", 60, 2), (21, "B2", 60, 1), (31, None, 60, 3)],
        [(11, "B1", 60, 1), (22, "B2", 60, 2), (30, None, 60, 3)],
        [(13, "B1", 60, 3), (41, "B1", 120, 2)],
    ]
    want = [[12, 21, 31], [11, 21, 30], [11, 21, 30, 41]]
    for i, captures in enumerate(made):
        rows = [{"capture_id": c, "billboard_id": b, "tick_at": t, "attempt": a, "captured_at": t, "content": bytearray(b"image")}
                for c, b, t, a in captures]
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(folders["source"])
        got = pipeline.run_capture_intake(spark, folders["source"], ckpt, sink)
        assert sorted(r["capture_id"] for r in got.collect()) == want[i]


def test_drain_without_new_files_scores_failed_rows_again(spark, sf001, folders):
    staged = _split(sf001, "pending_snapshots", folders["staged"], 2)
    ckpt, sink = work_dir(spark, "t-again-state"), work_dir(spark, "t-again-out")
    _feed(folders["source"], staged, 1)

    def outcomes(scorer):
        found = pipeline.run_drain(spark, folders["source"], ckpt, sink, scorer, REPORT_NOW)
        return {r["pending_id"]: r["outcome"] for r in found.collect()}

    down = outcomes(lambda data: None)
    up = outcomes(queue.sample_scorer)
    assert "failed" in down.values() and "scored" not in down.values()
    assert up.keys() == down.keys() and "scored" in up.values()
    assert outcomes(queue.sample_scorer) == up
    _feed(folders["source"], staged, 2)
    outcomes(queue.sample_scorer)
    readings = [r["id"] for r in spark.read.parquet(f"{sink}/readings").select("id").collect()]
    assert len(readings) == len(set(readings))
    whole = {r["pending_id"]: r["outcome"] for r in queue_plans.queue_drain(spark, sf001).collect()}
    assert outcomes(queue.sample_scorer) == whole
