"""Capture intake and the scoring drain as streams over folders of new files.

Both run their work in ``foreachBatch`` with the batch operators of
``hoardline.operators.queue``: every output of a micro-batch goes to a folder named by
the batch id, so a batch replayed after a failure replaces its own output, and a
restarted stream resumes from its checkpoint without queueing or scoring a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoardline.defaults import QUEUE_RETENTION_MS
from hoardline.operators import queue
from hoardline.session import arrow_batch_rows
from hoardline.sources.tables import SCHEMAS
from hoardline.streaming.common import file_stream, is_directory, run_available


def _first_attempts(keys: DataFrame) -> DataFrame:
    """Per board and tick the queued attempt that counts, and the batch that queued it."""
    return keys.groupBy("billboard_id", "tick_at").agg(F.min(F.struct("attempt", "capture_id", "batch_id")).alias("first"))


def _same_tick(a: str, b: str):
    return F.col(f"{a}.billboard_id").eqNullSafe(F.col(f"{b}.billboard_id")) & F.col(f"{a}.tick_at").eqNullSafe(
        F.col(f"{b}.tick_at"))


def capture_intake_batch(spark: SparkSession, sink: str):
    """The per-batch step of capture intake: queue captures that are the first usable attempt
    of their board and tick so far, quarantine block pages, and remember the queued keys."""
    def run(batch: DataFrame, batch_id: int) -> None:
        classified = queue.classify_captures(batch).persist()
        chosen = (classified.where(F.col("usable"))
                  .withColumn("_r", F.row_number().over(
                      Window.partitionBy("billboard_id", "tick_at").orderBy("attempt", "capture_id")))
                  .where(F.col("_r") == 1).drop("_r"))
        if is_directory(spark, f"{sink}/keys"):
            seen = _first_attempts(spark.read.parquet(f"{sink}/keys").where(F.col("batch_id") < batch_id))
            as_good = F.struct("seen.first.attempt", "seen.first.capture_id") <= F.struct("new.attempt", "new.capture_id")
            chosen = chosen.alias("new").join(seen.alias("seen"), _same_tick("new", "seen") & as_good, "left_anti")
        chosen = chosen.persist()
        chosen.select("billboard_id", "tick_at", "attempt", "capture_id").write.mode("overwrite").parquet(
            f"{sink}/keys/batch_id={batch_id}")
        chosen.select("capture_id", queue.pending_id(F.col("capture_id")).alias("pending_id"), "billboard_id",
                      "captured_at", queue.image_data_url(F.col("content")).alias("image_data"),
                      F.col("captured_at").alias("created_at"), "tick_at").write.mode("overwrite").parquet(
            f"{sink}/pending/batch_id={batch_id}")
        queue.quarantined_captures(classified).write.mode("overwrite").parquet(f"{sink}/quarantine/batch_id={batch_id}")
        chosen.unpersist()
        classified.unpersist()
    return run


def queued_captures(spark: SparkSession, sink: str) -> DataFrame:
    """The queue as it stands: an earlier attempt that arrived later has replaced the one queued before."""
    first = _first_attempts(spark.read.parquet(f"{sink}/keys")).select("billboard_id", "tick_at", "first.capture_id", "first.batch_id")
    rows = spark.read.parquet(f"{sink}/pending").alias("row")
    same = (F.col("row.capture_id") == F.col("first.capture_id")) & (F.col("row.batch_id") == F.col("first.batch_id"))
    return rows.join(first.alias("first"), same & _same_tick("row", "first"), "left_semi").drop("batch_id", "tick_at")


def run_capture_intake(spark: SparkSession, source: str, checkpoint: str, sink: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Consume the captures available under ``source``; return the queue as it stands then."""
    stream = file_stream(spark, source, SCHEMAS["captures"], files_per_batch)
    run_available(stream.writeStream.foreachBatch(capture_intake_batch(spark, sink)), checkpoint)
    return queued_captures(spark, sink)


def _last_step(spark: SparkSession, sink: str, before: int | None = None) -> tuple[int, int] | None:
    """Batch id and retry number of the last finished step, of those of earlier batches than ``before``."""
    if not is_directory(spark, f"{sink}/audit"):
        return None
    steps = spark.read.parquet(f"{sink}/audit").select("batch_id", "retry")
    last = (steps if before is None else steps.where(F.col("batch_id") < before)).agg(F.max(F.struct("batch_id", "retry"))).first()[0]
    return tuple(last) if last else None


def _waiting(spark: SparkSession, sink: str, step: tuple[int, int]) -> DataFrame:
    """Queue rows that had failed when ``step`` ended."""
    schema = SCHEMAS["pending_snapshots"]
    return spark.read.schema(schema).parquet(f"{sink}/waiting/batch_id={step[0]}/retry={step[1]}")


def drain_step(spark: SparkSession, sink: str, rows: DataFrame, step: tuple[int, int], scorer: queue.Scorer, now: int,
               retention_ms: int) -> None:
    """Score live rows once; write outcomes, readings, the rows that wait and, last, the audit row."""
    def write(df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(f"{sink}/{table}/batch_id={step[0]}/retry={step[1]}")

    rows = rows.persist()
    with arrow_batch_rows(spark, queue.SCORING_BATCH_ROWS):
        scores = queue.score_queue(queue.live_queue(rows, now, retention_ms), scorer).checkpoint()
    outcomes = queue.queue_drain(rows, scores, now, retention_ms).persist()
    write(outcomes, "outcomes")
    write(queue.drain_readings(outcomes), "readings")
    write(queue.queue_after_drain(rows, outcomes), "waiting")
    write(queue.drain_audit_event(queue.drain_summary(outcomes, rows), now), "audit")
    outcomes.unpersist()
    rows.unpersist()


def drain_batch(spark: SparkSession, sink: str, scorer: queue.Scorer, now: int, retention_ms: int):
    """The per-batch step of the drain.  Rows that failed in the step before are scored again."""
    def run(batch: DataFrame, batch_id: int) -> None:
        last = _last_step(spark, sink, batch_id)
        if last:
            batch = batch.unionByName(_waiting(spark, sink, last).select(batch.columns))
        drain_step(spark, sink, batch, (batch_id, 0), scorer, now, retention_ms)
    return run


def run_drain(spark: SparkSession, source: str, checkpoint: str, sink: str, scorer: queue.Scorer, now: int,
              retention_ms: int = QUEUE_RETENTION_MS, files_per_batch: int | None = None) -> DataFrame:
    """Drain the queue rows available under ``source`` in bounded batches; return each row's latest outcome.

    A run that finds no new file scores the rows that failed before once more.
    """
    before = _last_step(spark, sink)
    stream = file_stream(spark, source, SCHEMAS["pending_snapshots"], files_per_batch)
    run_available(stream.writeStream.foreachBatch(drain_batch(spark, sink, scorer, now, retention_ms)), checkpoint)
    if before and _last_step(spark, sink) == before:
        waiting = _waiting(spark, sink, before)
        if not waiting.isEmpty():
            drain_step(spark, sink, waiting, (before[0], before[1] + 1), scorer, now, retention_ms)
    outcomes = spark.read.parquet(f"{sink}/outcomes")
    columns = [c for c in outcomes.columns if c not in ("batch_id", "retry")]
    latest = outcomes.groupBy("pending_id").agg(F.max_by(F.struct(*columns), F.struct("batch_id", "retry")).alias("o"))
    return latest.select(*[F.col("o")[c].alias(c) for c in columns])
