"""The training-data operators applied to the tables of a folder.

Every function takes ``(spark, root)``, reads whole tables and returns one row per
document, page or result as its docstring says.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoardline.llm import decontamination, languages, mixing, near_duplicates, pages, periodic_runs, secrets, sharding
from hoardline.llm import repeated_passages, source_divergence, tokens, topk, toxicity
from hoardline.llm.common import held_out, read_table
from hoardline.session import work_dir

SHARDS = 40
#: The tokenizer's file in the folder that TOKENIZER_DIR names, and the id that closes a document.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: A document this likely to be toxic counts as toxic.
TOXIC_FROM = 0.3
#: Weights of the sources in turn, words wanted for each word there is, and copies of a document at most.
SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES = (3.0, 1.0, 2.0), 1.5, 2
NEIGHBOURS, QUERY_STEP = 5, 50


def curve_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in shards of equal row counts, cut from a Hilbert curve over their metadata."""
    body = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(body) + 16).cast("bigint").alias("size"), F.crc32(body).alias("text_crc32"),
        "source", "lang", "n_chars")
    placed = sharding.shard_rows(docs, "doc_id", ["source", "lang", "n_chars", "doc_id"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per kind, a digest of the base spans and all spans as text."""
    found = secrets.scan_secrets(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2(secrets.written("base"), 256).alias("base_sha256"),
                        secrets.written("spans").alias("spans"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into ORC files and return, from the files, where its ids lie and their checksum."""
    path = work_dir(spark, "tokens")
    tokens.write_token_files(read_table(spark, root, "documents"), path, tokenizer_path(), END_ID)
    return tokens.with_checksum(tokens.read_token_files(spark, path))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    found = pages.extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def labelled_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their toxicity label, without those held out; of several labels the highest counts.

    About as many labels as the model learns from are picked first, so that they can be
    broadcast and no text is shuffled.
    """
    labels = (read_table(spark, root, "labels").where(~held_out("doc_id") & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    return docs.select("doc_id", "text").join(F.broadcast(toxicity.pick_labels(labels, "doc_id")), "doc_id")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled documents that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(labelled_documents(spark, docs, root))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = languages.fit_languages(docs.where(~held_out("doc_id")))
    return languages.identify_languages(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "ambiguous")


def word_count(text: str) -> F.Column:
    """Stretches of a text between ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """How often the weighted mix takes each document."""
    return mixing.mix_sources(docs, "doc_id", word_count("text"), F.array("source"), SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document, repeats counted."""
    mixed = mixed_documents(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", F.get("source_sizes", F.lit(0)).alias("source_size"),
                        F.get("targets", F.lit(0)).alias("target"), (F.col("copies") * F.col("size")).alias("taken"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others, on scaled integer components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, root, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS)


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and the first document with the same text."""
    return near_duplicates.near_duplicate_classes(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its words found in order."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its most repeated run, and digests of all runs and of the collapsed text."""
    repeats = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    order = lambda a, b: F.when(repeats(a, b) != 0, F.signum(repeats(a, b))).when(
        a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"])).cast("int")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text")).withColumn("top", F.get(F.array_sort("runs", order), F.lit(0)))
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
                        F.floor(F.expr("1000 * top.length div top.period")).alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def source_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language by their words, and the words that set each source apart."""
    return source_divergence.source_divergence(read_table(spark, root, "documents"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document an earlier one already has, and a digest of what is left."""
    found = repeated_passages.drop_repeated_passages(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
