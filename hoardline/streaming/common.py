"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` with a fixed schema.

    ``path`` may be a folder of files (new files become new micro-batches) or a single
    file, which is streamed from its folder through a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or ".")


def batch_writer(sink: str):
    """A ``foreachBatch`` function writing each micro-batch to its own folder under ``sink``.

    A replayed batch id overwrites its folder, so output stays exactly-once on restart.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")
    return write


def run_available(query_builder, checkpoint: str):
    """Run a streaming query over everything available now, then stop."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_batches(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """Every micro-batch written under ``sink``, with its ``batch_id``."""
    from pyspark.sql.types import LongType, StructField

    full = StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])
    if not is_directory(spark, sink):  # no micro-batch has run yet
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(sink)
