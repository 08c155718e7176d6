"""Current congestion labels kept up to date as readings stream in, late and out of order.

State per board is its latest capture time and the label counts of the readings at that
time.  A reading older than the board's latest changes nothing; one at the same time adds
to the counts; a newer one replaces them.  Each micro-batch emits the new state of the
boards it touched; the label counts are the sum over each board's most recent state.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hoardline.sources.tables import SCHEMAS
from hoardline.streaming.common import batch_writer, file_stream, read_batches, run_available

STATE_SCHEMA = "latest long, counts string"
OUT_SCHEMA = "billboard_id string, latest long, counts string"


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    latest, counts = (state.get[0], json.loads(state.get[1])) if state.exists else (None, {})
    for pdf in batches:
        if pdf.empty:
            continue
        top = int(pdf["captured_at"].max())
        at_top = pdf[pdf["captured_at"] == top]
        fresh = at_top["density_label"].dropna().value_counts().to_dict()
        if latest is None or top > latest:
            latest, counts = top, {k: int(v) for k, v in fresh.items()}
        elif top == latest:
            for k, v in fresh.items():
                counts[k] = counts.get(k, 0) + int(v)
    state.update((latest, json.dumps(counts, sort_keys=True)))
    yield pd.DataFrame({"billboard_id": [key[0]], "latest": [latest], "counts": [json.dumps(counts, sort_keys=True)]})


def density_stream(readings: DataFrame) -> DataFrame:
    """The stateful step: per board, its latest time and label counts after each batch."""
    return (readings.select("billboard_id", "captured_at", "density_label").groupBy("billboard_id")
            .applyInPandasWithState(_update, OUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout))


def labels_from_states(states: DataFrame) -> DataFrame:
    """Label counts from the emitted board states: each board's most recent state counts."""
    last = states.groupBy("billboard_id").agg(F.max_by("counts", "batch_id").alias("counts"))
    exploded = last.select(F.explode(F.from_json("counts", "map<string,bigint>")).alias("density_label", "n"))
    return exploded.groupBy("density_label").agg(F.sum("n").cast("bigint").alias("boards")).where(F.col("boards") > 0)


def run_density_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Consume every reading available under ``source`` and return the current label counts."""
    stream = density_stream(file_stream(spark, source, SCHEMAS["traffic_snapshots"], files_per_batch))
    run_available(stream.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint)
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("billboard_id", StringType()), StructField("latest", LongType()),
                         StructField("counts", StringType())])
    return labels_from_states(read_batches(spark, sink, schema))
