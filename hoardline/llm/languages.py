"""Language identification with error-correcting output codes.

Every language gets a codeword; one binary classifier per bit says from letter trigrams
whether a text belongs to the languages with a 1 there.  A text gets the language whose
codeword loses least against all answers, so a few wrong bits are corrected, and a text
whose two nearest codewords are close is flagged as ambiguous.

The bit classifiers are naive Bayes over trigram counts, so training is one distributed
count over all labelled texts; only ``languages x BUCKETS`` totals reach the driver.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trigrams are hashed to this many features.
BUCKETS = 1 << 14
#: Texts are read in stretches of this many characters, so memory does not follow their length.
STRETCH = 1 << 20
#: More trigrams than this add no further certainty.
ENOUGH_GRAMS = 40
#: A text is ambiguous when its two best languages are closer than this in score.
AMBIGUOUS_GAP = 0.2
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # buckets x bits, log-odds of a 1
    trust: np.ndarray  # bits, mean 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point of the first plane its lower-case letter or mark, else a space."""
    table = np.full(0x10000, 32, dtype=np.uint32)
    for cp in range(0x10000):
        if unicodedata.category(chr(cp))[0] in "LM":
            table[cp] = ord(chr(cp).lower()[0])
    return table


def _grams(text: str) -> Iterator[np.ndarray]:
    """Hashed letter trigrams of a text, stretch by stretch; a word's edges count as spaces."""
    table = _letters()
    for at in range(0, len(text), STRETCH):
        raw = np.frombuffer(f" {text[max(0, at - 2):at + STRETCH]} ".encode("utf-32-le", "replace"), dtype=np.uint32)
        codes = np.where(raw < 0x10000, table[np.minimum(raw, 0xFFFF)], raw)
        keep = codes[1:-1] != 32
        mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
        mixed ^= mixed >> np.uint32(15)
        yield ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(18))[keep]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch["language"], batch["body"]):
            into = totals.setdefault(language, np.zeros(BUCKETS, dtype=np.int64))
            for grams in _grams(text):
                into += np.bincount(grams, minlength=BUCKETS)
    for language, into in totals.items():
        used = np.flatnonzero(into)
        yield pd.DataFrame({"language": language, "gram": used, "n": into[used]})


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """A code matrix: every split of up to five classes, else random codes that lie far apart."""
    if classes <= 1:
        return np.ones((classes, 1), dtype=np.int8)
    if classes <= 5:
        splits = range(1, 1 << (classes - 1))
        return np.array([[1 if (s << 1 | 0) >> c & 1 else -1 for s in splits] for c in range(classes)], dtype=np.int8)
    rng, best, gap = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], dtype=np.int8), (classes, math.ceil(10 * math.log2(classes))))
        apart = (code.shape[1] - code.astype(int) @ code.T) / 2 + np.eye(classes) * code.shape[1]
        both = (np.abs(code.sum(axis=0)) < classes).all()
        if both and apart.min() > gap:
            best, gap = code, apart.min()
    return best


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from every row with a text and a language; rows with a null in either are left out."""
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(language).alias("language"), F.col(text).alias("body"))
    counts = (rows.mapInPandas(_count, "language string, gram int, n bigint")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["language"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[counts["language"].map({x: i for i, x in enumerate(languages)}).to_numpy(int),
          counts["gram"].to_numpy(int)] += counts["n"].to_numpy(float)
    share = table / table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((BUCKETS, codes.shape[1]), np.float32), np.ones(codes.shape[1]))
    ones = np.stack([share[codes[:, b] > 0].mean(axis=0) for b in range(codes.shape[1])], axis=1)
    zeros = np.stack([share[codes[:, b] < 0].mean(axis=0) for b in range(codes.shape[1])], axis=1)
    weights = np.log(ones) - np.log(zeros)
    trust = ((ones - zeros) * weights).sum(axis=0)
    return LanguageModel(languages, codes, weights.astype(np.float32), trust / trust.mean())


def decode(model: LanguageModel, evidence: np.ndarray) -> np.ndarray:
    """Share of each language for bit evidence (texts x bits): the less its codeword loses, the more."""
    loss = np.logaddexp(0, -evidence[:, None, :] * model.codes[None]) @ model.trust
    share = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return share / share.sum(axis=1, keepdims=True)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every row.

    A null text or one without a letter gets ``und`` with score 0, as does every text when
    the model knows no language.
    """
    kind = docs.schema[key].dataType.simpleString()

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            evidence = np.zeros((len(batch), model.codes.shape[1] if model.languages else 1))
            seen = np.zeros(len(batch))
            for i, body in enumerate(batch["_body"]):
                for grams in _grams(body or ""):
                    seen[i] += len(grams)
                    if model.languages:
                        evidence[i] += model.weights[grams].sum(axis=0, dtype=np.float64)
            known = np.array([n > 0 and bool(model.languages) and any(map(str.isalpha, body))
                              for n, body in zip(seen, batch["_body"])], dtype=bool)
            best, score, unsure = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch)), ~known
            if known.any():
                n = seen[known, None]
                shares = decode(model, evidence[known] / n * np.minimum(n, ENOUGH_GRAMS))
                ranked = np.sort(shares, axis=1)
                best[known] = np.array(model.languages, dtype=object)[shares.argmax(axis=1)]
                score[known] = ranked[:, -1]
                if shares.shape[1] > 1:
                    unsure[known] = ranked[:, -1] - ranked[:, -2] < AMBIGUOUS_GAP
            yield pd.DataFrame({key: batch[key], "lang_pred": best, "score": score, "ambiguous": unsure})

    return docs.select(key, F.col(text).alias("_body")).mapInPandas(
        predict, f"`{key}` {kind}, lang_pred string, score double, ambiguous boolean")
