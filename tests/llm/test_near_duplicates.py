import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from hoardline.llm import near_duplicates
from hoardline.llm.components import connected_components
from hoardline.llm.near_duplicates import dart_signature, near_duplicate_classes
from hoardline.llm.shingles import distinct_shingles, word_hashes
from tests.llm.data import documents, words


def test_agreement_of_signatures_is_the_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = distinct_shingles(next(word_hashes([" ".join(map(str, range(800)))])))
    a, b = rng.integers(1, 9, len(elements)) / 2, rng.integers(1, 9, len(elements)).astype(float)
    same = (dart_signature(elements, a, 8000) == dart_signature(elements, b, 8000)).mean()
    assert abs(same - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.025
    assert (dart_signature(elements[:1]) == dart_signature(elements[:1])).all()


def brute_force(texts: list[str]) -> list[int]:
    """Smallest index of each text's class, from all pairs of Python sets."""
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))})
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def edited(rng: random.Random, text: str, edits: int) -> str:
    w = text.split()
    for _ in range(edits):
        w[rng.randrange(len(w))] = f"e{rng.randrange(10 ** 6)}"
    return " ".join(w)


def test_classes_match_all_pairs(spark):
    rng = random.Random(3)
    base = [words(rng, rng.choice([3, 8, 40, 150])) for _ in range(25)]
    texts = base + base[:5] + [edited(rng, base[i % 5] if i < 60 else base[i % 25], rng.choice([1, 2, 4, 8])) for i in range(140)]
    rng.shuffle(texts)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_a_large_group_of_copies_is_one_class(spark):
    rng = random.Random(4)
    text = words(rng, 120)
    texts = [text] * 50 + [edited(rng, text, 1) for _ in range(300)] + [words(rng, 120)]
    found = near_duplicate_classes(documents(spark, texts)).collect()
    assert {r["class_id"] for r in found} == {0, 350}
    assert {r["copy_of"] for r in found if r["doc_id"] < 50} == {0}
    assert near_duplicates.drop_near_duplicates(documents(spark, texts)).count() == 2


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def near_copies(rng: random.Random, count: int) -> list[tuple[int, int, str]]:
    """Edits of one text, up to seven words each; those similar to it are one class, the others alone."""
    text = words(rng, 150)
    texts = [text] + [edited(rng, text, rng.randrange(8)) for _ in range(count)]
    hashed = list(word_hashes(texts))
    return [(i, 0 if near_duplicates.similarity(hashed[0], h) >= 0.8 else i, t) for i, (h, t) in enumerate(zip(hashed, texts))]


def test_rare_shingles_join_all_similar_texts(spark):
    rng = random.Random(5)
    base = [words(rng, n) for n in (4, 5, 6, 12, 60, 61, 200)]
    texts = [edited(rng, rng.choice(base), rng.choice([0, 1, 2, 3])) + rng.choice(["", " one two", " " + words(rng, 9)])
             for _ in range(150)]
    rows = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "unit bigint, class bigint, _text string")
    met = {(min(r), max(r)) for r in near_duplicates._rare_pairs(rows).collect()}
    hashed = list(word_hashes(texts))
    similar = {(i, j) for j in range(len(texts)) for i in range(j) if near_duplicates.similarity(hashed[i], hashed[j]) >= 0.8}
    assert len(similar) > 100 and similar <= met


def test_pairs_grow_with_a_group_of_near_copies_not_with_its_square(spark):
    counts = []
    for count in (300, 600, 1200):
        rows = spark.createDataFrame(near_copies(random.Random(6), count), "unit bigint, class bigint, _text string")
        counts.append(near_duplicates._rare_pairs(rows).count())
    assert counts[2] < 1200 and counts[2] <= 3 * max(counts[1], 100)


def test_steps_over_a_small_graph_stay_in_one_partition(spark):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    settings = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    links = spark.createDataFrame([(i, i + 1) for i in range(9)], "a bigint, b bigint")
    files = len(list(folder.rglob("part-*")))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert {r["component"] for r in connected_components(links).collect()} == {0}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(list(folder.rglob("part-*"))) - files < 40
