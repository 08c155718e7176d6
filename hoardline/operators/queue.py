"""The capture-to-reading pipeline: queueing captures, decoding payloads, scoring, expiry.

Scoring and insight writing call functions the caller supplies (a vision model, a text
model).  They run inside ``mapInPandas`` on executors, one Arrow batch at a time, and
their results are checkpointed before anything else reads them, so a later action never
calls the model again for the same row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoardline.defaults import QUEUE_RETENTION_MS, REPORT_NOW
from hoardline.functions.frames import single_row
from hoardline.operators.access import BASE64_PATTERN
from hoardline.operators.traffic import HEAVY_FROM, SEVERE_FROM

# Signs of a block or consent page instead of a map: a URL path, a host prefix and two
# phrases in the page text, matched without regard to case.
BLOCK_URL_PART = "/sorry/"
CONSENT_HOST_PREFIX = "consent."
BLOCK_PHRASES = ["detected unusual traffic", "before you continue"]

_PREFIX = r"^data:image/(\w+);base64,"
# Rows per Arrow batch sent to a scorer: each row carries a decoded image.
SCORING_BATCH_ROWS = 256
JPEG_PREFIX = "data:image/jpeg;base64,"

Scorer = Callable[[bytes], "tuple[int, str, str] | None"]


def block_rule(final_url: Column, page_text: Column) -> Column:
    """Name of the first block rule a capture matches, ignoring case, else NULL; NULL matches nothing."""
    url = F.lower(final_url)
    host = F.regexp_extract(url, r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1)
    text = F.lower(page_text)
    rule = F.when(F.coalesce(F.instr(url, BLOCK_URL_PART) > 0, F.lit(False)), F.lit("sorry_url"))
    rule = rule.when(F.coalesce(host.startswith(CONSENT_HOST_PREFIX), F.lit(False)), F.lit("consent_host"))
    for phrase in BLOCK_PHRASES:
        rule = rule.when(F.coalesce(F.instr(text, phrase) > 0, F.lit(False)), F.lit("block_text"))
    return rule


def pending_id(capture_id: Column) -> Column:
    """Stable queue id of a capture: 'PS-' and the capture id in base 36, ten characters."""
    return F.concat(F.lit("PS-"), F.lpad(F.upper(F.conv(capture_id.cast("string"), 10, 36)), 10, "0"))


def image_data_url(content: Column) -> Column:
    """A JPEG data URL with standard base64 and no line breaks."""
    return F.concat(F.lit(JPEG_PREFIX), F.regexp_replace(F.base64(content), r"[\r\n]", ""))


def classify_captures(captures: DataFrame) -> DataFrame:
    """Captures with the block rule they match (NULL when clean) and whether they are usable."""
    rule = block_rule(F.col("final_url"), F.col("page_text"))
    return captures.withColumn("block_rule", rule).withColumn(
        "usable", F.col("block_rule").isNull() & F.col("content").isNotNull())


def queue_captures(classified: DataFrame) -> DataFrame:
    """One queue row per (board, tick): its usable attempt with the smallest attempt, then id.

    Retries of one tick share a board and a tick, so the window groups hold at most the
    few attempts of a tick.
    """
    w = Window.partitionBy("billboard_id", "tick_at").orderBy("attempt", "capture_id")
    first = classified.where(F.col("usable")).withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return first.select("capture_id", pending_id(F.col("capture_id")).alias("pending_id"), "billboard_id",
                        "captured_at", image_data_url(F.col("content")).alias("image_data"),
                        F.col("captured_at").alias("created_at"))


def quarantined_captures(classified: DataFrame) -> DataFrame:
    """Block and consent pages, kept apart from the queue with the rule they matched."""
    return classified.where(F.col("block_rule").isNotNull()).select(
        "capture_id", "billboard_id", "tick_at", "attempt", "captured_at", "final_url", "block_rule")


def capture_ingest(captures: DataFrame) -> DataFrame:
    """Queue rows from raw captures, block pages left out."""
    return queue_captures(classify_captures(captures))


def expire_pending(pending: DataFrame, now: int = REPORT_NOW, retention_ms: int = QUEUE_RETENTION_MS) -> DataFrame:
    """Every queue row flagged expired when it waited strictly longer than the retention."""
    return pending.select("id", "billboard_id", "captured_at", "created_at",
                          (F.col("created_at") < F.lit(now - retention_ms)).alias("expired"))


def live_queue(pending: DataFrame, now: int = REPORT_NOW, retention_ms: int = QUEUE_RETENTION_MS) -> DataFrame:
    """The queue without its expired rows."""
    return pending.where(F.col("created_at") >= F.lit(now - retention_ms))


def decode_payload(image: Column) -> dict[str, Column]:
    """Prefix check, payload, decoded bytes, status and image subtype of a queued data URL.

    The payload follows 'data:image/<word>;base64,' when that prefix is present, else it is
    the whole text.  Line breaks are removed before decoding; bytes are NULL unless the
    payload is non-empty, valid standard base64.
    """
    prefix_ok = F.coalesce(image.rlike(_PREFIX), F.lit(False))
    payload = F.when(prefix_ok, F.regexp_replace(image, _PREFIX, "")).otherwise(image)
    clean = F.regexp_replace(payload, r"[\r\n]", "")
    valid = (clean != "") & clean.rlike(BASE64_PATTERN)
    data = F.when(valid, F.try_to_binary(clean, F.lit("base64")))
    status = (F.when(data.isNotNull(), F.lit("ok")).when(payload == "", F.lit("empty")).otherwise(F.lit("bad")))
    mime = F.when(prefix_ok, F.regexp_extract(image, _PREFIX, 1))
    return {"prefix_ok": prefix_ok, "payload": payload, "bytes": data, "status": status, "mime": mime}


def score_payloads(pending: DataFrame) -> DataFrame:
    """Each queued image decoded to the bytes a scorer receives, unscoreable rows flagged."""
    d = decode_payload(F.col("image_data"))
    return pending.select("id", "billboard_id", d["prefix_ok"].alias("prefix_ok"), d["mime"].alias("mime"),
                          d["status"].alias("status"), d["bytes"].alias("bytes"))


def scale_label(score: int) -> str:
    """Label of a score on the fixed scale."""
    return "free" if score < HEAVY_FROM else "heavy" if score < SEVERE_FROM else "severe"


def sample_scorer(data: bytes) -> tuple[int, str, str] | None:
    """A deterministic stand-in scorer for dry runs: the share of bright bytes, scaled to 0-100.

    It gives up on payloads too short to be an image, so the failure path is exercised.
    """
    if len(data) < 16:
        return None
    score = round(100 * sum(1 for b in data if b >= 128) / len(data))
    return score, scale_label(score), ""


def _reading(result: object) -> tuple[int, str, str] | None:
    """A scorer's answer as score, label and note; None unless it has that shape and the score fits an int."""
    if not isinstance(result, (tuple, list)) or len(result) != 3 or any(x is None for x in result):
        return None
    score = int(result[0])
    return (score, str(result[1]), str(result[2])) if abs(score) < 1 << 31 else None


def _call_scorer(scorer: Scorer) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = []
            for data in pdf["bytes"]:
                try:
                    found.append(_reading(scorer(bytes(data))) or (None, None, None))
                except Exception:  # whatever a scorer does to one image, the others go on
                    found.append((None, None, None))
            scores, labels, notes = zip(*found) if found else ((), (), ())
            yield pd.DataFrame({"id": pdf["id"], "congestion_score": pd.array(scores, dtype="Int32"),
                                "density_label": labels, "note": notes})
    return run


def snapshot_id(pending: Column) -> Column:
    """Reading id derived from the queue id, so replaying a drain adds nothing new."""
    return F.concat(F.lit("TS-"), F.upper(F.substring(F.sha2(F.concat(F.lit("drain:"), pending), 256), 1, 16)))


def score_queue(pending: DataFrame, scorer: Scorer) -> DataFrame:
    """Scorer results per queued row id; NULLs where decoding or scoring failed.

    Only decodable rows reach the scorer, each exactly once per evaluation; the caller
    should checkpoint the result so that it is evaluated once.
    """
    decoded = pending.select("id", decode_payload(F.col("image_data"))["bytes"].alias("bytes"))
    scored = decoded.where(F.col("bytes").isNotNull()).mapInPandas(
        _call_scorer(scorer), "id string, congestion_score int, density_label string, note string")
    return scored


def queue_drain(pending: DataFrame, scores: DataFrame, now: int = REPORT_NOW,
                retention_ms: int = QUEUE_RETENTION_MS) -> DataFrame:
    """One outcome per queue row: expired, scored (with its reading) or failed.

    ``scores`` is the output of ``score_queue`` over the live rows.  A reading keeps the
    capture time and is stamped with ``now`` as its creation time.
    """
    expired = F.col("created_at") < F.lit(now - retention_ms)
    j = pending.select("id", "billboard_id", "captured_at", "created_at").join(scores, "id", "left")
    scored = ~expired & F.col("congestion_score").isNotNull()
    outcome = F.when(expired, F.lit("expired")).when(scored, F.lit("scored")).otherwise(F.lit("failed"))
    return j.select(
        F.col("id").alias("pending_id"), outcome.alias("outcome"),
        F.when(scored, snapshot_id(F.col("id"))).alias("snapshot_id"),
        F.when(scored, F.col("billboard_id")).alias("billboard_id"),
        F.when(scored, F.col("captured_at")).alias("captured_at"),
        F.when(scored, F.col("congestion_score")).alias("congestion_score"),
        F.when(scored, F.col("density_label")).alias("density_label"),
        F.when(scored, F.col("note")).alias("note"),
        F.when(scored, F.lit(now)).alias("created_at"))


def drain_readings(outcomes: DataFrame) -> DataFrame:
    """New traffic_snapshots rows from a drain."""
    return outcomes.where(F.col("outcome") == "scored").select(
        F.col("snapshot_id").alias("id"), "billboard_id", "captured_at", "congestion_score", "density_label", "note",
        "created_at")


def append_readings(snapshots: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings appended to the table, skipping ids it already holds, so a replay adds nothing."""
    return snapshots.unionByName(readings.join(snapshots.select("id"), "id", "left_anti"))


def queue_after_drain(pending: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The queue left for the next run: failed rows stay, scored and expired rows leave."""
    failed = outcomes.where(F.col("outcome") == "failed").select(F.col("pending_id").alias("id"))
    return pending.join(failed, "id", "left_semi")


def drain_summary(outcomes: DataFrame, pending: DataFrame) -> DataFrame:
    """Totals of one drain: rows seen, scored and failed, and the boards involved, sorted."""
    counts = outcomes.agg(
        F.count_if(F.col("outcome") != "expired").alias("total"),
        F.count_if(F.col("outcome") == "scored").alias("processed"),
        F.count_if(F.col("outcome") == "failed").alias("failed"))
    boards = (pending.join(outcomes.where(F.col("outcome") != "expired").select(F.col("pending_id").alias("id")),
                           "id", "left_semi")
              .select("billboard_id").distinct()
              .agg(F.sort_array(F.collect_list("billboard_id")).alias("boards")))
    return single_row(counts, boards)


def drain_audit_event(summary: DataFrame, now: int = REPORT_NOW, actor: str | None = None) -> DataFrame:
    """The audit row of a drain run, with its processed and failed counts."""
    return summary.select(
        F.lit(None).cast("bigint").alias("id"), F.lit(actor).cast("string").alias("user_id"),
        F.lit("ai_engine_run").alias("action"),
        F.concat(F.lit("processed="), F.col("processed").cast("string"), F.lit(" failed="),
                 F.col("failed").cast("string")).alias("detail"),
        F.lit(now).cast("bigint").alias("created_at"))


EXPIRE_PENDING_SQL = f"""
SELECT id, billboard_id, captured_at, created_at, created_at < {REPORT_NOW - QUEUE_RETENTION_MS} AS expired
FROM pending_snapshots
"""

SCORE_PAYLOADS_SQL = """
WITH p AS (
  SELECT id, billboard_id, image_data,
         coalesce(regexp_matches(image_data, '^data:image/[A-Za-z0-9_]+;base64,'), false) AS prefix_ok
  FROM pending_snapshots
), q AS (
  SELECT *, CASE WHEN prefix_ok THEN regexp_replace(image_data, '^data:image/[A-Za-z0-9_]+;base64,', '')
                 ELSE image_data END AS payload
  FROM p
), r AS (
  SELECT *, regexp_replace(payload, '[\\r\\n]', '', 'g') AS clean FROM q
), s AS (
  SELECT *, clean <> '' AND regexp_matches(clean, '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$') AS valid
  FROM r
)
SELECT id, billboard_id, prefix_ok,
       CASE WHEN prefix_ok THEN regexp_extract(image_data, '^data:image/([A-Za-z0-9_]+);base64,', 1) END AS mime,
       CASE WHEN valid THEN 'ok' WHEN payload = '' THEN 'empty' ELSE 'bad' END AS status,
       CASE WHEN valid THEN from_base64(clean) END AS bytes
FROM s
"""

CAPTURE_INGEST_SQL = """
WITH c AS (
  SELECT *,
         (contains(lower(final_url), '/sorry/')
          OR starts_with(regexp_extract(lower(final_url), '^[a-z][a-z0-9+.-]*://([^/?#]*)', 1), 'consent.')
          OR contains(lower(page_text), 'detected unusual traffic')
          OR contains(lower(page_text), 'before you continue')) AS blocked
  FROM captures
), u AS (
  SELECT *, row_number() OVER (PARTITION BY billboard_id, tick_at ORDER BY attempt, capture_id) AS r
  FROM c WHERE NOT coalesce(blocked, false) AND content IS NOT NULL
)
SELECT capture_id, 'PS-' || lpad(upper(to_base(capture_id, 36)), 10, '0') AS pending_id, billboard_id, captured_at,
       'data:image/jpeg;base64,' || to_base64(content) AS image_data, captured_at AS created_at
FROM u WHERE r = 1
"""
