"""Sinks: JSON records for reports and Parquet for tables a job rewrites.

Jobs never write over their input.  Each write goes to a folder the caller names, and
``mode="errorifexists"`` is the default so a second run cannot silently replace a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a report as JSON lines, keeping NULL fields and nested values."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table version as Parquet."""
    df.write.mode(mode).parquet(path)


def write_tables(frames: dict[str, DataFrame], root: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write each named frame to ``root/<name>.parquet`` and return the paths."""
    paths = {}
    for name, df in frames.items():
        path = f"{root.rstrip('/')}/{name}.parquet"
        write_table(df, path, mode)
        paths[name] = path
    return paths
