"""Combining one-row aggregates without a join."""

from __future__ import annotations

from pyspark.sql import DataFrame


def single_row(first: DataFrame, *others: DataFrame) -> DataFrame:
    """The columns of several one-row aggregates side by side.

    The first frame is the carrier; every column of the others is attached as a scalar
    subquery, which Spark evaluates once and broadcasts, so no join is planned.
    """
    cols = []
    for df in others:
        for name in df.columns:
            cols.append(df.select(name).scalar().alias(name))
    return first.select("*", *cols)
