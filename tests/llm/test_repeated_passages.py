import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoardline.llm import queries, repeated_passages
from hoardline.llm.repeated_passages import drop_repeated_passages
from tests.llm.data import SCHEMA, documents, odd_documents, words


def brute_force(texts: dict) -> dict:
    """Removed bytes of every document, from the first document of every string of 50 bytes."""
    first, removed = {}, {}
    for key in sorted(texts):
        raw = (texts[key] or "").encode()
        strings = [raw[i:i + 50] for i in range(len(raw) - 49)]
        removed[key] = {j for i, s in enumerate(strings) if s in first for j in range(i, i + 50)}
        for s in strings:
            first.setdefault(s, key)
    return removed


def shared_texts(rng: random.Random, n: int) -> list[str]:
    """Texts that share passages of all lengths at random places, some inside characters of several bytes."""
    pool = ["".join(rng.choice("ab é好") for _ in range(400)) for _ in range(4)] + ["x" * 300, "ab" * 90, words(rng, 40)]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randrange(6)):
            source = rng.choice(pool)
            at = rng.randrange(len(source))
            parts += [source[at:at + rng.randrange(150)], words(rng, rng.randrange(8))]
        texts.append("".join(parts))
    return texts + texts[:5]


@pytest.mark.parametrize("block", [200, 3 << 20])
def test_removed_bytes_match_all_strings(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block)
    texts = shared_texts(random.Random(block), 150)
    random.Random(1).shuffle(texts)
    documents(spark, texts).repartition(5).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    want = brute_force(dict(enumerate(texts)))
    for row in queries.repeated_passages_removed(spark, str(tmp_path)).collect():
        raw, gone = texts[row["doc_id"]].encode(), want[row["doc_id"]]
        kept = bytes(b for i, b in enumerate(raw) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(raw), len(gone), spans)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_passages_that_part_late_are_told_apart():
    rng = np.random.default_rng(3)
    pieces = [b"s" * 24 + bytes(rng.choice([65, 66], 26).astype(np.uint8)) for _ in range(60)]
    pieces = [pieces[i] for i in rng.integers(0, 60, 400)] + [b"s" * 49 + b"A", b"s" * 49 + b"B", b"s" * 49 + b"A"]
    units = rng.integers(0, 50, len(pieces))
    found = repeated_passages.repeats(repeated_passages._words(b"".join(pieces)), np.arange(len(pieces)) * 50, units)
    assert found.tolist() == [any(p == q and v < u for q, v in zip(pieces, units)) for p, u in zip(pieces, units)]


def test_common_phrases_alone_make_no_candidates(spark):
    rng = random.Random(5)
    texts = [" ".join(words(rng, 12, "w") + " a common phrase " for _ in range(4)) for _ in range(40)]
    texts = spark.createDataFrame(list(enumerate(texts)), "unit bigint, text string")
    assert repeated_passages._shared_anchors(texts.repartition(3), 4).count() == 0
    again = texts.union(texts.where("unit = 3").selectExpr("unit + 100", "text")).repartition(3)
    assert sorted(r["unit"] for r in repeated_passages._shared_anchors(again, 4).collect()) == [3, 103]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    text = docs.where("doc_id = 4").first()["text"]
    more = spark.createDataFrame([(None, text[:500], None, None, None), (4, text[:100] + text[:700], "en", "a", 1)], SCHEMA)
    found = drop_repeated_passages(docs.select(*more.columns).union(more).withColumns({"unit": F.lit("x"), "marks": F.lit(1)}))
    rows = sorted((r["doc_id"] or -1, len(r["text"]), [tuple(s) for s in r["spans"]]) for r in found.collect())
    assert len(rows) == docs.count() + 2
    assert [r for r in rows if r[2]] == [(4, 800, [(0, 600)]), (4, len(text), [(0, 500)])]
    assert drop_repeated_passages(docs.limit(0)).count() == 0
