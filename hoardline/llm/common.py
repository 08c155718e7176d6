"""What several training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(key: Column | str, folds: int = 4, fold: int = 2) -> Column:
    """Whether a row is kept away from training: a fixed share picked by a checksum of its key.

    A null key is never held out.
    """
    text = (F.col(key) if isinstance(key, str) else key).cast("string")
    return F.coalesce(F.crc32(text) % folds == fold, F.lit(False))
