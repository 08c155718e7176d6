"""Positions over a global order without funnelling rows through one task.

A window with an ORDER BY and no PARTITION BY moves every row into a single task.  Here
rows are range-partitioned on the order key instead, numbered inside each partition, and
shifted by the row count of all earlier partitions.  Only one count per partition, a
table bounded by the partition count, is ever gathered and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ``monotonically_increasing_id`` keeps the row number inside a partition in its low bits.
_ROW_BITS = 33


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based consecutive position in ``order``; the order must be total (end on a key).

    The ranged and numbered rows are checkpointed once.  Partition boundaries are sampled
    anew and merged differently each time a range partitioning runs, so rows and counts
    have to come from the same run.
    """
    numbered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_at", F.monotonically_increasing_id())
                .withColumns({"_part": F.shiftright("_at", _ROW_BITS),
                              "_local": F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1) + 1})
                .drop("_at").checkpoint())
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def ranked_top(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank; the order must be total."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
