"""From raw documents to token files: the stages of a training corpus in order.

Each stage takes ``(spark, docs, root)``, works on all documents that the one before kept,
and returns a DataFrame that is written as Parquet and read again for the next.  All but
the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoardline.llm import decontamination, mixing, near_duplicates, queries, tokens, toxicity
from hoardline.llm.common import read_table
from hoardline.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score stays under the bar, learned from the labelled ones."""
    model = toxicity.fit_toxicity(queries.labelled_documents(spark, docs, root))
    return toxicity.score_toxicity(docs, model, name="_toxicity").where(
        F.col("_toxicity") < queries.TOXIC_FROM).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    return decontamination.drop_leaks(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in the proportions wanted of their sources; one taken twice is there twice."""
    return mixing.repeat_documents(docs, queries.mixed_documents(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the corpus; returns where each document's ids lie and their checksum."""
    path = work_dir(spark, "corpus-tokens")
    tokens.write_token_files(docs, path, queries.tokenizer_path(), queries.END_ID)
    return tokens.with_checksum(tokens.read_token_files(spark, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; returns what the last one reports."""
    folder, docs = work_dir(spark, "corpus"), read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
