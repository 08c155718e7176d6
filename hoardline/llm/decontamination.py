"""Benchmark items that leaked into a text collection, reworded ones included.

Passages of the collection and benchmark items are compared in a latent semantic space:
a randomised singular value decomposition of the TF-IDF weights of passages.  Passages
close to an item are candidates, if their text holds enough words of its answer; a candidate
counts when the item's words appear in order in the text around it (longest common
subsequence) together with its answer.

Document frequencies and the space itself come from all passages of the collection and all
items; every text is then searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoardline.llm.shingles import word_hashes

#: Words are hashed to this many terms, and passages projected to this many dimensions.
TERMS, DIMENSIONS, OVERSAMPLING = 1 << 14, 64, 8
#: A passage is two steps of this many words; neighbouring passages share one.
STEP = 16
#: Tasks add up their parts of the fit in groups of this many terms.
FIT_TERMS = 16
#: Passages are checked whose cosine with an item is at least this part of what a whole copy among other words gives.
CLOSENESS = 0.15
#: Share of an item's words found in order, and of the words of its answer found at all.
LEAST_COMMON, LEAST_ANSWER = 0.6, 0.6
#: The answer of an item without one: this share of its words, the rarest of the collection.
ANSWER_SHARE = 0.25
#: Items are sent to all tasks, so a larger benchmark has to be searched in parts.
MOST_ITEMS = 50_000
#: Passages projected at once, and multiplied at once for the fit, where few stay in a core's cache.
_CHUNK, _FIT_CHUNK = 1024, 64
#: Words of answers are looked up in a table of this many places.
_ANSWER_PLACES = 1 << 22


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(TERMS)).astype(np.int32)


@dataclass
class LatentSpace:
    """Per term its coordinates times its weight; a last row of zeros pads short passages."""

    terms: np.ndarray

    def project(self, passages: np.ndarray) -> np.ndarray:
        """Coordinates of passages given as rows of terms."""
        return self.terms[passages].sum(axis=1)

    def unit(self, vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _document_frequency(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total, rows = np.zeros(TERMS, np.int64), 0
    for batch in batches:
        for words in word_hashes(batch["_text"], bare=True):
            seen = np.zeros(TERMS, bool)
            seen[_terms(words)] = True
            total += seen
            rows += 1
    used = np.flatnonzero(total)
    yield pd.DataFrame({"term": np.append(used, -1), "n": np.append(total[used], rows)})


def term_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every term over all rows of ``texts``."""
    found = texts.mapInPandas(_document_frequency, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(TERMS + 1)
    counts[found["term"]] = found["n"]
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 0.1


def _passages(texts: list[np.ndarray]) -> np.ndarray:
    """The terms of neighbouring passages of all texts, one passage a row, padded with ``TERMS``."""
    sizes = np.array([-(-len(t) // (2 * STEP)) * 2 * STEP for t in texts], np.int64)
    rows = np.full(sizes.sum(), TERMS, np.int32)
    for start, terms in zip(np.cumsum(sizes) - sizes, texts):
        rows[start:start + len(terms)] = terms
    return rows.reshape(-1, 2 * STEP)


def fit_space(texts: DataFrame, items: list[np.ndarray], idf: np.ndarray, seed: int = 3) -> LatentSpace:
    """Randomised SVD of the weighted passages of ``texts`` and ``items`` (word hashes).

    Each task multiplies its passages with the same random matrix and back with themselves;
    the size of that product does not depend on the number of passages.
    """
    width = DIMENSIONS + OVERSAMPLING
    weights = np.append(idf, 0).astype(np.float32)

    def random_matrix() -> np.ndarray:
        return np.vstack([np.random.default_rng(seed).standard_normal((TERMS, width), np.float32), np.zeros((1, width), np.float32)])

    def add_products(passages: np.ndarray, test: np.ndarray, back: np.ndarray) -> None:
        for i in range(0, len(passages), _FIT_CHUNK):
            terms = passages[i:i + _FIT_CHUNK]
            weight = weights[terms]
            times = (terms[:, :, None] == terms[:, None, :]).view(np.int8).sum(axis=2, dtype=np.int8)
            weight /= np.sqrt((weight ** 2 * times).sum(axis=1, keepdims=True))
            y = (weight[:, None] @ test[terms])[:, 0]
            order = np.argsort(terms, axis=None, kind="stable")
            own = terms.ravel()[order]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            back[own[first]] += np.add.reduceat(y[order // terms.shape[1]] * weight.ravel()[order, None], first)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        test, back = random_matrix(), np.zeros((TERMS + 1, width))
        for batch in batches:
            add_products(_passages([_terms(words) for words in word_hashes(batch["_text"], bare=True)]), test, back)
        parts = back[:TERMS].astype(np.float32).reshape(-1, FIT_TERMS * width)
        yield pd.DataFrame({"part": np.arange(len(parts)), "task": TaskContext.get().partitionId(), "back": [p.tobytes() for p in parts]})

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        # In the order of the tasks, so that reruns give the same sums.
        total = sum(np.frombuffer(b, np.float32).astype(float) for b in group.sort_values("task")["back"])
        return pd.DataFrame({"part": group["part"][:1], "back": [total.astype(np.float32).tobytes()]})

    test, back = random_matrix(), np.zeros((TERMS + 1, width))
    add_products(_passages([_terms(i) for i in items]), test, back)
    for row in (texts.mapInPandas(project, "part int, task int, back binary")
                .groupBy("part").applyInPandas(add_up, "part int, back binary").collect()):
        back[row["part"] * FIT_TERMS:(row["part"] + 1) * FIT_TERMS] += np.frombuffer(row["back"], np.float32).reshape(FIT_TERMS, width)
    back = back[:TERMS]
    gram = test[:TERMS].T.astype(float) @ back
    values, vectors = np.linalg.eigh(gram)
    kept = values > values.max(initial=0) * 1e-9
    if not kept.any():
        return LatentSpace(np.zeros((TERMS + 1, 1), np.float32))
    small = (vectors[:, kept] / np.sqrt(values[kept])).T @ back.T
    _, scale, right = np.linalg.svd(small, full_matrices=False)
    n = min(DIMENSIONS, int((scale > scale[0] * 1e-6).sum()))
    coordinates = (right[:n] / scale[:n, None]).T * idf[:, None]
    return LatentSpace(np.vstack([coordinates, np.zeros((1, n))]).astype(np.float32))


def common_in_order(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence of two sequences of word hashes."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        match = places.get(word)
        if match:
            step = row & match
            row = (row + step | row - step) & full
    return len(item) - row.bit_count()


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               question: str = "text", answer: str | None = None) -> DataFrame:
    """``key``, ``item``, ``common`` and ``at`` for every benchmark item found in a document.

    ``common`` is the share of the item's words found in order, ``at`` the word where the
    closest passage starts.  Without an ``answer`` column an item's rarest words stand for
    its answer.  Null or empty texts and items match nothing; repeated rows each report.
    """
    known = benchmark.select(F.col(item).cast("string"), question, *([answer] if answer else [])).limit(MOST_ITEMS + 1).collect()
    if len(known) > MOST_ITEMS:
        raise ValueError(f"search a benchmark of more than {MOST_ITEMS} items in parts")
    known = list(zip([r[0] for r in known], word_hashes((r[1] or "" for r in known), bare=True),
                     word_hashes((r[2] or "" if answer else "" for r in known), bare=True)))
    known = [k for k in known if len(k[1])]
    texts = docs.select(key, F.col(text).alias("_text")).where(F.col("_text").isNotNull())
    kind, item_kind = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    if not known:
        return docs.sparkSession.createDataFrame([], f"`{key}` {kind}, `{item}` {item_kind}, common double, at bigint")
    idf = term_weights(texts.select("_text"))
    space = fit_space(texts.select("_text"), [k[1] for k in known], idf)
    names = [k[0] for k in known]
    words = [k[1] for k in known]
    answers = [np.unique(a) if len(a) else
               np.unique(w[np.argsort(-idf[_terms(w)], kind="stable")][:max(1, round(ANSWER_SHARE * len(w)))]) for _, w, a in known]
    # One vector for each passage of an item, so that long items are met by passages within them.
    # A copy of a few words is a small part of a passage, so short items have a lower bound.
    owner, vectors, bounds = [], [], []
    for i, w in enumerate(words):
        for c in range(0, max(1, len(w) - STEP), STEP):
            part = _terms(w[c:c + 2 * STEP])
            owner.append(i)
            vectors.append(space.project(part[None])[0])
            bounds.append(CLOSENESS * np.sqrt(len(part) / (2 * STEP)))
    owner, vectors, bounds = np.array(owner), space.unit(np.array(vectors)), np.array(bounds)

    # Items by the words of their answers: a text without enough of them cannot pass the answer check.
    least = np.array([np.ceil(LEAST_ANSWER * len(a) - 1e-9) for a in answers])
    in_answer = np.zeros(_ANSWER_PLACES, bool)
    in_answer[np.concatenate(answers) % np.uint64(_ANSWER_PLACES)] = True
    answer_words, of = np.unique(np.concatenate(answers), return_inverse=True)
    asking = np.repeat(np.arange(len(answers)), [len(a) for a in answers])[np.argsort(of, kind="stable")]
    ends = np.cumsum(np.bincount(of))

    def answered(own: np.ndarray) -> np.ndarray:
        """Numbers of the items whose answers a text may hold."""
        some = np.unique(own[in_answer[own % np.uint64(_ANSWER_PLACES)]])
        at = np.minimum(np.searchsorted(answer_words, some), len(answer_words) - 1)
        at = at[answer_words[at] == some]
        if not len(at):
            return at
        found = np.concatenate([asking[ends[k - 1] if k else 0:ends[k]] for k in at.tolist()])
        items, n = np.unique(found, return_counts=True)
        return items[n >= least[items]]

    def candidates(own: np.ndarray) -> Iterator[tuple[int, int]]:
        """First word of a passage and number of an item close to it, the closest first."""
        items = answered(own)
        if not len(items):
            return
        chosen = np.flatnonzero(np.isin(owner, items))
        starts = np.arange(max(1, -(-len(own) // STEP) - 1)) * STEP
        close = []
        for i in range(0, len(starts), _CHUNK):
            some = starts[i:i + _CHUNK]
            passages = np.full((len(some), 2 * STEP), TERMS, np.int32)
            at = some[:, None] + np.arange(2 * STEP)
            inside = at < len(own)
            passages[inside] = _terms(own[at[inside]])
            cosine = space.unit(space.project(passages)) @ vectors[chosen].T
            row, column = np.nonzero(cosine >= bounds[chosen])
            close += zip((-cosine[row, column]).tolist(), some[row].tolist(), owner[chosen[column]].tolist())
        yield from dict.fromkeys((at, i) for _, at, i in sorted(close))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, own in zip(batch[key], word_hashes(batch["_text"], bare=True)):
                best: dict[int, tuple[float, int]] = {}
                for at, i in candidates(own):
                    size = len(words[i])
                    around = own[max(0, at - size):at + 2 * STEP + size]
                    if best.get(i, (0.0, 0))[0] == 1.0 or np.isin(answers[i], around).sum() < least[i]:
                        continue
                    common = common_in_order(words[i], around) / size
                    if common >= LEAST_COMMON and common > best.get(i, (0.0, 0))[0]:
                        best[i] = common, at
                out += [(name, names[i], c, a) for i, (c, a) in sorted(best.items())]
            yield pd.DataFrame(out, columns=[key, item, "common", "at"])

    return texts.mapInPandas(search, f"`{key}` {kind}, `{item}` string, common double, at bigint").withColumn(
        item, F.col(item).cast(item_kind))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = find_leaks(docs, benchmark, key, text).select(key).distinct()
    return docs.join(found, key, "left_anti").select(docs.columns)
