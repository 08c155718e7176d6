"""How far the sources of a language differ in the words they use.

Every source gives each kept term a smoothed share in billionths.  The distance of two
sources sums a price over all terms, and the price depends only on how often the term
occurs in the one and in the other.  So the terms of a block become indicator columns, one
for each source and count that occurs, and the product of this matrix with its transpose
tells for each pair of columns how many terms have both counts.  These joint tables are
priced and added up.  All numbers are whole, so the result doesn't depend on the blocks.
"""

from __future__ import annotations

import operator
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of a language that a term must occur in.
LEAST_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Different terms that a task counts before it passes the counts on.
TERMS_HELD = 500_000
#: Terms of a language that a task compares all its sources on.
TASK_TERMS = 10_000
#: Terms and sources in one matrix product; each source has at most one column for each term.
BLOCK_TERMS, BLOCK_SOURCES = 64, 32
#: Letters of ASCII in lower case, spaces for its other characters; bytes of all other characters stay.
_TERMS = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source."""
    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in seen.items():
            columns = (([lang] * len(n), pa.string()), ([source] * len(n), pa.string()), (n, pa.binary()),
                       (n.values(), pa.int64()), (map(docs.__getitem__, n), pa.int64()))
            yield pa.record_batch([pa.array(*c) for c in columns], names=["lang", "source", "term", "n", "docs"])
        seen.clear()

    seen: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            terms = text.encode().translate(_TERMS).split()
            n, docs = seen[lang, source]
            held -= len(n)
            n.update(terms)
            docs.update(set(terms))
            held += len(n)
            if held > TERMS_HELD:
                yield from rows()
                held = 0
    yield from rows() if held else ()


def kept_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``term`` and its ``counts`` by source, for terms in enough documents of the language, checkpointed."""
    return (docs.mapInArrow(_counted, "lang string, source string, term binary, n bigint, docs bigint")
            .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("docs") >= LEAST_DOCUMENTS).select("lang", F.decode("term", "UTF-8").alias("term"), "counts").checkpoint())


def share(count, total, div: Callable = operator.floordiv):
    """``1 + floor(10**9 * (count + 2) / total)`` for columns or arrays, without large products."""
    rest = count + 2
    whole = div(rest, total)
    for _ in range(3):
        rest = rest % total * 1000
        whole = whole * 1000 + div(rest, total)
    return whole + 1


def price(p, q, div: Callable = operator.floordiv):
    """What a term with the shares ``p`` and ``q`` adds to the distance."""
    return div((p - q) * (p - q), p + q)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _columns(counts: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indicator matrix of (source, count), each column's share, and where each source's columns begin."""
    sources = np.broadcast_to(np.arange(counts.shape[1]), counts.shape)
    levels, column = np.unique(np.stack([sources.ravel(), counts.ravel()]), axis=1, return_inverse=True)
    hot = np.zeros((len(counts), levels.shape[1]), np.float32)
    hot[np.arange(len(counts)).repeat(counts.shape[1]), column.ravel()] = 1
    return hot, share(levels[1], totals[levels[0]]), np.searchsorted(levels[0], np.arange(counts.shape[1]))


def distances(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Summed prices of all pairs of sources, from a table of counts by term and source."""
    n = counts.shape[1]
    found = np.zeros((n, n), np.int64)
    counts = counts[np.argsort(counts.sum(axis=1))]
    for row in range(0, len(counts), BLOCK_TERMS):
        cuts = [slice(i, i + BLOCK_SOURCES) for i in range(0, n, BLOCK_SOURCES)]
        blocks = [_columns(counts[row:row + BLOCK_TERMS, cut], totals[cut]) for cut in cuts]
        for a, (x, p, at) in zip(cuts, blocks):
            for b, (y, q, to) in zip(cuts, blocks):
                joint = (x.T @ y).astype(np.int64) * price(p[:, None], q[None, :])
                found[a, b] += np.add.reduceat(np.add.reduceat(joint, at, axis=0), to, axis=1)
    return found


def _distances(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Distances between the sources of one language over one block of terms."""
    groups = groups.sort_values("source")
    names = groups["source"].to_numpy()
    number = {name: i for i, name in enumerate(names)}
    counts = np.zeros((len(terms), len(names)), np.int64)
    for row, found in enumerate(terms["counts"]):
        for x in found:
            counts[row, number[x["source"]]] = x["n"]
    values = distances(counts, groups["total"].to_numpy())
    return pd.DataFrame({"lang": groups["lang"].iloc[0], "source": names.repeat(len(names)),
                         "item": np.tile(names, len(names)), "value": values.ravel()})


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Rows of part ``pair`` give for every source its distance ``value`` to each other source
    (``item``) of the language; rows of part ``term`` the ten terms that add most to its
    distance from the whole language among those it uses more.  ``rank`` counts from 1 by
    falling value, then by item.  Terms are runs of letters in any script, ASCII letters in
    lower case.  Nulls count as empty strings; a source alone in its language has no pairs,
    and one without terms still has distances.  Other columns are not read.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))])
    terms = kept_terms(docs)
    used = terms.select("lang", "term", F.inline("counts"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    words = used.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = (docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(sizes, "lang", "left")
              .select("lang", "source", (F.coalesce("words", F.lit(0)) + 2 * F.coalesce("terms", F.lit(0))).alias("total"), "terms")
              .checkpoint())

    blocked = terms.join(sizes, "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / TASK_TERMS))).drop("terms")
    spread = groups.join(blocked.select("lang", F.col("block").alias("at")).distinct(), "lang")
    parts = (blocked.groupBy("lang", "block").cogroup(spread.groupBy("lang", "at")).applyInPandas(
        _distances, "lang string, source string, item string, value bigint"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source <> item")
             .join(parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    whole = groups.groupBy("lang").agg((F.sum("total") - 2 * F.sum("terms") + 2 * F.max("terms")).alias("all"))
    of_all = F.aggregate("counts", F.lit(0).cast("bigint"), lambda n, x: n + x["n"])
    marked = (terms.select("lang", "term", of_all.alias("n_all"), F.inline("counts"))
              .join(groups, ["lang", "source"]).join(whole, "lang")
              .withColumns({"p": share(F.col("n"), F.col("total"), _div), "q": share(F.col("n_all"), F.col("all"), _div)})
              .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                     price(F.col("p"), F.col("q"), _div).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .union(marked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)))

