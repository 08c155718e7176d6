"""Every operator and pipeline stage on odd rows and on an empty table."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hoardline.llm import (decontamination, languages, mixing, near_duplicates, pages, queries, secrets, sharding, tokens,
                           toxicity)
from hoardline.session import work_dir
from tests.llm.data import odd_documents


def encoded(docs):
    path = work_dir(docs.sparkSession, "test-tokens")
    tokens.write_token_files(docs, path, queries.tokenizer_path(), queries.END_ID)
    return tokens.with_checksum(tokens.read_token_files(docs.sparkSession, path))


def labelled(docs):
    return docs.select("doc_id", "text", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))


OPERATORS = {
    "tokens": encoded,
    "pages": lambda d: pages.extract_main_text(d, "text", "size"),
    "sharding": lambda d: sharding.shard_rows(d, "doc_id", ["source", "lang", "n_chars", "doc_id"], 4),
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(labelled(d))),
    "secrets": secrets.scan_secrets,
    "languages": lambda d: languages.identify_languages(d, languages.fit_languages(d)),
    "mixing": queries.mixed_documents,
    "near_duplicates": near_duplicates.near_duplicate_classes,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_every_row(spark, name):
    docs = odd_documents(spark)
    found = [r[0] for r in OPERATORS[name](docs).select("doc_id").collect()]
    assert sorted(found) == sorted(r[0] for r in docs.select("doc_id").collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_stays_empty(spark, name):
    assert OPERATORS[name](odd_documents(spark).limit(0)).count() == 0


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    labelled(odd_documents(spark)).drop("text").write.parquet(os.path.join(root, "labels.parquet"))
    spark.createDataFrame([(1, "alpha beta gamma delta epsilon zeta eta theta"), (2, None), (3, "")],
                          "item_id bigint, text string").write.parquet(os.path.join(root, "benchmark.parquet"))
    return root


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_pipeline_stages(spark, tables, name, stage):
    docs = odd_documents(spark)
    kept = stage(spark, docs, tables)
    if name != "token_files":
        assert kept.columns == docs.columns
    assert 0 < kept.count() <= 2 * docs.count()
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_leaks_of_odd_tables(spark, tables):
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    docs = odd_documents(spark)
    assert decontamination.find_leaks(docs, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.where("text is null")).count() == 0
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0
