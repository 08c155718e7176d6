"""Small document tables made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Columns whose names the operators use for their own results.
CLASHING = ("score", "size", "class_id", "unit", "band", "part", "copies", "shard", "start", "spans")


def words(rng: random.Random, n: int, stem: str = "w") -> str:
    return " ".join(f"{stem}{rng.randrange(5000)}" for _ in range(n))


def documents(spark: SparkSession, texts: list[str | None], **columns: list) -> DataFrame:
    rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["a"] * len(texts))[i],
             None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and very long texts, repeated rows, and extra columns with clashing names."""
    rng = random.Random(5)
    long = words(rng, 60_000)
    rows = [(1, "", "en", "a", 0), (2, None, "en", "a", None), (3, words(rng, 80), None, None, 9), (4, long, "en", "b", 9),
            (5, "one two", "fr", "b", 7), (5, "one two", "fr", "b", 7), (6, "\n\t ", "fr", "c", 3), (7, "one two", None, "c", 7),
            (8, "😀 ½ \x01  ", "en", "a", 4)]
    rows += [(10 + i, words(rng, 50), "en", "abc"[i % 3], 50) for i in range(30)]
    table = spark.createDataFrame(rows, SCHEMA)
    return table.selectExpr("*", *[f"'x' as {name}" for name in CLASHING])
