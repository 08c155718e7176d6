"""Near duplicates by dart MinHash over word shingles.

Every shingle owns a region as high as its weight.  Hashed darts fall on the regions as a
Poisson process in time; each dart belongs to one coordinate of the signature, and the
earliest dart of a coordinate is its value.  Two texts agree in a coordinate with a
probability equal to their weighted Jaccard similarity.  The work is one pass over the
shingles plus about ``k log k`` darts, however many coordinates there are.

Signatures are cut into bands; texts that agree in a band are candidates.  No bucket is
expanded into pairs: its texts are first compared with a pivot, the one that meets most
others, and the links found merge them into classes.  Texts whose buckets still hold
several classes are then joined on their rarest shingles.  Similar texts differ in few
shingles, so they share one among the rarest; two edits of one text, each too far from the
other, mostly have only their own edits there and never meet.  A link always rests on the
exact similarity of the two texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoardline.llm.components import connected_components
from hoardline.llm.shingles import distinct_shingles, mix, word_hashes
from hoardline.session import arrow_batch_rows

WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, 36 bands of 7 coordinates miss one pair in 5,000.
BANDS, BAND_ROWS = 36, 7
COORDINATES = BANDS * BAND_ROWS
#: Similar texts share at least this part of the sum of their numbers of shingles.
SHARED = SIMILARITY / (1 + SIMILARITY)
#: Texts are joined by classes of size, each reaching this many times as far as the one before.
SIZE_STEP = 1.05
#: Times that texts are compared with pivots before the rest is paired, and pivots tried each time.
PIVOT_PASSES, PIVOTS_TRIED = 3, 4
#: Pairs of texts sent to Python at once.
PAIR_BATCH = 256


def dart_signature(elements: np.ndarray, weights: np.ndarray | None = None, k: int = COORDINATES) -> np.ndarray:
    """Signature of a weighted set: for each coordinate the id of its earliest dart.

    ``elements`` are distinct 64-bit hashes; without ``weights`` each weighs 1.  A region
    is cut into cells that double in height, so a heavy element costs the logarithm of its
    weight.
    """
    if weights is None:
        weights = np.ones(len(elements))
    cells = [(elements, np.zeros(len(elements)), np.ones(len(elements)), weights)]
    low = 1.0
    while (high := weights > low).any():
        n = int(high.sum())
        cells.append((mix(elements[high] + np.uint64(low)), np.full(n, low), np.full(n, low), weights[high]))
        low *= 2
    seeds, floors, heights, tops = (np.concatenate(c) for c in zip(*cells))
    until = k * (math.log(k) + 3) / weights.sum()
    while True:
        times, darts = _throw(seeds, floors, heights, tops, until)
        spread = mix(darts ^ np.uint64(0xD6E8FEB86659FD93))
        at = (spread % np.uint64(k)).astype(np.int64)
        earliest = np.full(k, np.inf)
        np.minimum.at(earliest, at, times)
        if np.isfinite(earliest).all():
            first = times == earliest[at]
            signature = np.zeros(k, np.uint32)
            signature[at[first]] = (spread[first] >> np.uint64(32)).astype(np.uint32)
            return signature
        until *= 2


def _throw(seeds: np.ndarray, floors: np.ndarray, heights: np.ndarray, tops: np.ndarray,
           until: float) -> tuple[np.ndarray, np.ndarray]:
    """Times and ids of all darts that hit the cells below ``tops`` up to the time ``until``."""
    times, darts, thrown, clock = [], [], 0, np.zeros(len(seeds))
    partial = (floors + heights > tops).any()
    while len(seeds):
        expected = until * heights.mean()
        count = min(4096, int(expected + 1.5 * math.sqrt(expected)) + 1)
        ids = mix(seeds[:, None] + np.arange(thrown + 1, thrown + count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        waits = -np.log(((ids >> np.uint64(12)).astype(float) + 0.5) * 2.0 ** -52) / heights[:, None]
        at = clock[:, None] + np.cumsum(waits, axis=1)
        hit = at <= until
        if partial:
            level = (mix(ids) >> np.uint64(12)).astype(float) * 2.0 ** -52
            hit &= floors[:, None] + level * heights[:, None] < tops[:, None]
        times.append(at[hit])
        darts.append(ids[hit])
        going = at[:, -1] <= until
        seeds, floors, heights, tops, clock = seeds[going], floors[going], heights[going], tops[going], at[going, -1]
        thrown += count
    return np.concatenate(times), np.concatenate(darts)


def _bands(signature: np.ndarray) -> np.ndarray:
    rows = signature.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return key.astype(np.int64)


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [dart_signature(distinct_shingles(words, WORDS)) for words in word_hashes(batch["_text"])]
        yield pd.DataFrame({"unit": batch["unit"], "copy": batch["copy"], "bands": [_bands(s) for s in found]})


def _shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [distinct_shingles(words, WORDS).view(np.int64) for words in word_hashes(batch["_text"])]
        yield pd.DataFrame({"unit": batch["unit"], "class": batch["class"], "size": [len(s) for s in found], "shingles": found})


def similarity(a: np.ndarray, b: np.ndarray, n: int = WORDS) -> float:
    """Jaccard similarity of the sets of word shingles of two texts, given as word hashes."""
    x, y = distinct_shingles(a, n), distinct_shingles(b, n)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / (len(x) + len(y) - both)


def _least_shared(a: Column, b: Column) -> Column:
    """Shingles that two texts with ``a`` and ``b`` shingles share at least if they are similar."""
    return F.ceil((a + b) * SHARED - 1e-6)


def _rare_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of ``texts`` (``unit``, ``class``, ``_text``) of different classes that can be similar.

    All shingles have one order, from rare to frequent.  Two texts that share ``s`` shingles
    share one among the first ``size - s + 1`` of each, and ``s`` follows from their sizes.
    """
    shingles = (texts.mapInPandas(_shingled, "unit bigint, class bigint, size int, shingles array<bigint>")
                .select("unit", "class", "size", F.explode("shingles").alias("shingle")).checkpoint())
    frequent = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    unit = Window.partitionBy("unit")
    # Shingles of one text only come first in the order; they are counted, not kept.
    placed = (shingles.join(frequent, "shingle")
              .withColumn("place", F.col("size") - F.count(F.lit(1)).over(unit) + F.row_number().over(unit.orderBy("texts", "shingle")))
              .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * SIMILARITY - 1e-6) + 1).drop("texts").checkpoint())

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(SIZE_STEP)).cast("int")

    size, floor = F.col("size"), F.pow(F.lit(SIZE_STEP), F.col("other")) - 1e-6
    own = size_class(size)
    shorter = placed.select("*", own.alias("own"), F.explode(F.sequence(own, size_class(size / SIMILARITY + 1e-6))).alias("other")).where(
        F.col("place") <= size - _least_shared(size, F.greatest(size, floor)) + 1)
    longer = placed.select("*", own.alias("own"), F.explode(F.sequence(size_class(size * SIMILARITY - 1e-6), own)).alias("other")).where(
        F.col("place") <= size - _least_shared(size, floor) + 1)
    shared = _least_shared(F.col("p.size"), F.col("q.size"))
    met = shorter.alias("p").join(longer.alias("q"), (
        (F.col("p.shingle") == F.col("q.shingle")) & (F.col("p.own") == F.col("q.other")) & (F.col("p.other") == F.col("q.own"))
        & (F.col("p.class") != F.col("q.class")) & (F.struct("p.size", "p.unit") < F.struct("q.size", "q.unit"))
        & (F.col("p.place") <= F.col("p.size") - shared + 1) & (F.col("q.place") <= F.col("q.size") - shared + 1)))
    return met.select(F.col("p.unit").alias("a"), F.col("q.unit").alias("b")).distinct()


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar enough, checkpointed."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [similarity(x, y) >= SIMILARITY for x, y in zip(word_hashes(batch["x"]), word_hashes(batch["y"]))]
            yield batch.loc[keep, ["a", "b"]]

    both = (pairs.join(texts.select(F.col("unit").alias("a"), F.col("_text").alias("x")), "a")
            .join(texts.select(F.col("unit").alias("b"), F.col("_text").alias("y")), "b"))
    with arrow_batch_rows(pairs.sparkSession, PAIR_BATCH):
        return both.select("a", "b", "x", "y").mapInPandas(check, "a bigint, b bigint").checkpoint()


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``class_id`` (smallest key of its class) and ``copy_of`` (smallest key with the same text).

    Classes are the connected groups of texts that share at least 80 % of their five-word
    shingles.  One row per row of ``docs``, whose other columns are not read.  Texts under
    five words count as one shingle, so they match only when equal but for case and white
    space; empty texts are copies of each other.  A row with a null text is a class of its own.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("unit"), F.md5(F.col(text)).alias("copy"), F.col(text).alias("_text"))
    signed = (rows.where(F.col("_text").isNotNull() & F.col("unit").isNotNull())
              .mapInPandas(_signed, "unit bigint, copy string, bands array<bigint>").checkpoint())
    copies = signed.groupBy("copy").agg(F.min("unit").alias("copy_of"))
    units = signed.join(copies, "copy").where("unit = copy_of").select("unit", "bands").dropDuplicates(["unit"])
    banded = units.select("unit", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # How often a text meets others tells how near it is to the middle of its group.
    buckets = banded.join(shared, "band").select("band", "unit", F.sum("n").over(Window.partitionBy("unit")).alias("met")).checkpoint()
    texts = (rows.select("unit", "_text").join(buckets.select("unit").distinct(), "unit", "left_semi")
             .dropDuplicates(["unit"]).checkpoint())
    links = docs.sparkSession.createDataFrame([], "a bigint, b bigint")
    placed = buckets.withColumn("class", F.col("unit"))
    for turn in range(PIVOT_PASSES):
        links = links.union(_linked(_pivot_pairs(placed, turn), texts))
        placed = _open_buckets(_with_class(buckets, links))
    still_open = texts.join(placed.select("unit", "class").distinct(), "unit")
    classes = connected_components(links.union(_linked(_rare_pairs(still_open), texts)))
    placed = copies.join(classes, F.col("copy_of") == F.col("node"), "left").select(
        "copy", "copy_of", F.coalesce("component", "copy_of").alias("class_id"))
    return (docs.select(key, F.md5(F.col(text)).alias("copy")).join(placed, "copy", "left")
            .select(key, F.coalesce("class_id", F.col(key).cast("bigint")).alias("class_id"),
                    F.coalesce("copy_of", F.col(key).cast("bigint")).alias("copy_of")))


def _with_class(buckets: DataFrame, links: DataFrame) -> DataFrame:
    classes = connected_components(links)
    return buckets.join(classes, F.col("unit") == F.col("node"), "left").select(
        "band", "unit", "met", F.coalesce("component", "unit").alias("class")).checkpoint()


def _open_buckets(placed: DataFrame) -> DataFrame:
    """Rows of the buckets that hold more than one class."""
    mixed = placed.groupBy("band").agg(F.min("class").alias("l"), F.max("class").alias("h")).where("l <> h")
    return placed.join(mixed.select("band"), "band")


def _pivot_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """For each text the pivots of another class that it shares most buckets with.

    A bucket's pivot is first the text that meets most others, then a text of its first and
    one of its last class, others in each turn.
    """
    drawn = F.struct("class", F.xxhash64("unit", F.lit(turn)).alias("draw"), "unit")
    if turn == 0:
        drawn = F.struct((-F.col("met")).alias("draw"), "class", "unit")
    ends = placed.groupBy("band").agg(F.min(drawn).alias("l"), F.max(drawn).alias("h"))
    met = placed.join(ends, "band").select("unit", F.when(F.col("class") == F.col("l.class"), F.col("h")).otherwise(
        F.col("l")).alias("pivot"), "class").where(F.col("pivot.class") != F.col("class"))
    best = Window.partitionBy("unit").orderBy(F.col("n").desc(), "pivot")
    return (met.groupBy("unit", F.col("pivot.unit").alias("pivot")).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= PIVOTS_TRIED)
            .select(F.least("unit", "pivot").alias("a"), F.greatest("unit", "pivot").alias("b")).distinct())


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest key.  Repeated keys count as one document."""
    spare = near_duplicate_classes(docs, key, text).where(F.col(key) != F.col("class_id")).select(key).distinct()
    return docs.join(spare, key, "left_anti").select(docs.columns).dropDuplicates([key])
