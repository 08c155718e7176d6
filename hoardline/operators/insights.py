"""Refreshing the written traffic insight of boards whose insight is stale.

The digest of each due board (at most 200 lines) is handed to a caller-supplied text
writer inside ``mapInPandas``; the writer's answers are checkpointed by the runner before
they are joined back, so each due board meets the writer once per run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoardline.defaults import INSIGHT_MAX_CHARS, REPORT_NOW
from hoardline.functions.text import form_trim
from hoardline.operators.traffic import insight_digest, insights_due

Writer = Callable[[str, str, str, int, int, list], "str | None"]


def sample_writer(title: str, area: str, kind: str, price: int, traffic: int, lines: list) -> str | None:
    """A deterministic stand-in writer for dry runs: a one-line summary of the digest."""
    if not lines:
        return None
    return f"{title} ({kind}, {area}): {len(lines)} recent readings; latest {lines[0]}."


def _call_writer(writer: Writer) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = []
            for row in pdf.itertuples(index=False):
                try:
                    text = writer(row.title, row.area, row.type, row.price, row.traffic, list(row.lines))
                except Exception:
                    text = None
                texts.append(text if isinstance(text, str) else None)
            yield pd.DataFrame({"billboard_id": pdf["billboard_id"], "text": texts})
    return run


def write_insights(listings: DataFrame, snapshots: DataFrame, writer: Writer, now: int = REPORT_NOW) -> DataFrame:
    """Writer output per due board: (billboard_id, text), text NULL when the writer failed."""
    due = insights_due(listings, snapshots, now).select("billboard_id")
    digests = insight_digest(listings, snapshots).join(due, "billboard_id", "left_semi")
    return digests.mapInPandas(_call_writer(writer), "billboard_id string, text string")


def insight_refresh(listings: DataFrame, written: DataFrame, now: int = REPORT_NOW,
                    max_chars: int = INSIGHT_MAX_CHARS) -> DataFrame:
    """Every board's insight after the refresh: new text for due boards the writer answered.

    The text is trimmed and cut to ``max_chars``; other boards keep their stored insight.
    """
    j = listings.select(F.col("id").alias("billboard_id"), "ai_insights", "ai_insights_updated_at").join(
        written.where(F.col("text").isNotNull()), "billboard_id", "left")
    refreshed = F.col("text").isNotNull()
    return j.select("billboard_id",
                    F.when(refreshed, F.substring(form_trim(F.col("text")), 1, max_chars))
                    .otherwise(F.col("ai_insights")).alias("ai_insights"),
                    F.when(refreshed, F.lit(now)).otherwise(F.col("ai_insights_updated_at")).alias("ai_insights_updated_at"),
                    refreshed.alias("refreshed"))


def apply_insights(listings: DataFrame, refreshed: DataFrame) -> DataFrame:
    """The listings table with refreshed insight columns."""
    new = refreshed.select(F.col("billboard_id").alias("id"), F.col("ai_insights").alias("_text"),
                           F.col("ai_insights_updated_at").alias("_at"))
    j = listings.join(new, "id", "left")
    return j.select(*[F.col("_text").alias(c) if c == "ai_insights" else
                      F.col("_at").alias(c) if c == "ai_insights_updated_at" else F.col(c) for c in listings.columns])
