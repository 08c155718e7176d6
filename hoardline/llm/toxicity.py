"""Toxicity from a weighted word list found in one pass over each text.

Texts are folded first: look-alike letters of other scripts, digits and signs standing in
for letters, and invisible characters no longer hide a word.  An Aho-Corasick automaton
then finds all listed words and all exception phrases at once; a word inside an exception
does not count.  The weights found, set against the length of the text, give the score.

The word list and the scale of the score are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that the model is fitted on at most, picked by a checksum of their key.
MOST_LABELLED = 40_000
#: A listed word occurs in this many toxic texts at least, and is this much likelier there.
LEAST_TEXTS = 3
LEAST_LOG_ODDS = 2.5
MOST_WORDS = 20_000
#: Log-odds of a text without any listed word at most, however common toxic texts are among the labelled.
NOTHING_FOUND = -1.2
#: Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "stupid question", "idiot proof", "sore loser", "class clown")

# Cyrillic and Greek letters that look like Latin ones.
_ALIKE = dict(zip("асеорхуіјѕԁһкмнтвгαβεικνορτυχ", "aceopxyijsdhkmhtbrabeiknoptux"))
# Digits and signs that stand in for letters.
_STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "!": " "}
# Soft hyphen, zero-width characters, word joiner and byte order mark.
_INVISIBLE = "­​‌‍⁠﻿"
#: "l" and "i" fold together, since "1" stands for both.
_FOLD = str.maketrans({**_ALIKE, **_STAND_INS, "l": "i", **{c: None for c in _INVISIBLE}})
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    """The text as the word list sees it; words of the list are folded alike."""
    text = text.lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    if "$" in text:
        text = re.sub(r"\$(?=[a-z])", "s", text)
    return text.translate(_FOLD)


@dataclass
class ToxicityModel:
    words: dict[str, float]
    exceptions: tuple[str, ...]
    #: Intercept, weight of any hit, weight of the hits for the length.
    scale: tuple[float, float, float]


def _matcher(words: dict[str, float], exceptions: tuple[str, ...]):
    """A function from a folded text to the summed weight of its listed words."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word, weight in words.items():
        automaton.add_word(word, (len(word), weight))
    for phrase in map(fold, exceptions):
        automaton.add_word(phrase, (len(phrase), None))
    if not len(automaton):
        return lambda text: 0.0
    automaton.make_automaton()

    def weigh(text: str) -> float:
        found, spared = [], []
        for end, (length, weight) in automaton.iter(text):
            start = end - length + 1
            if (start == 0 or not text[start - 1].isalpha()) and (end + 1 == len(text) or not text[end + 1].isalpha()):
                (spared if weight is None else found).append((start, end, weight))
        if spared:
            found = [f for f in found if not any(a <= f[0] and f[1] <= b for a, b, _ in spared)]
        return math.fsum(f[2] for f in found)

    return weigh


def _features(text: str, weigh) -> tuple[float, float]:
    """Whether anything was found, and how much for the length of the text."""
    total = weigh(fold(text))
    return float(total > 0), total / math.log2(4 + len(text) / 6) if total else 0.0


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen = (Counter(), Counter())
        for text, toxic in zip(batch["body"], batch["toxic"]):
            seen[int(toxic)].update(set(_WORD.findall(fold(text))))
        words = list(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"word": words, "clean": [seen[0][w] for w in words], "toxic": [seen[1][w] for w in words]})


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 0.5) -> np.ndarray:
    """Newton's method for a lightly damped logistic regression."""
    w, damp = np.zeros(x.shape[1]), np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + damp, x.T @ (y - p) - damp @ w)
    return w


def _draw(key: str) -> Column:
    """A fixed random number for each key."""
    return F.crc32(F.concat(F.lit("t"), F.col(key).cast("string")))


def pick_labels(rows: DataFrame, key: str, most: int = MOST_LABELLED) -> DataFrame:
    """About ``most`` of the rows at most, taken by a checksum of their key."""
    n = rows.count()
    return rows.where(_draw(key) < int((1 << 32) * most / n)) if n > most else rows


def fit_toxicity(labelled: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                 exceptions: tuple[str, ...] = EXCEPTIONS, most: int = MOST_LABELLED) -> ToxicityModel:
    """Learn the word list from two thirds of the labelled texts and the scale from the rest.

    Rows with a null label or text are left out.  At most ``most`` rows are used, taken by a
    checksum of their key.  Without toxic examples the list is empty and every score is low.
    """
    rows = pick_labels(labelled.where(F.col(toxic).isNotNull() & F.col(text).isNotNull()), key, most)
    rows = rows.select(F.col(text).alias("body"), (F.col(toxic) > 0).cast("int").alias("toxic"), (_draw(key) % 3).alias("part")).checkpoint()
    by_label = {r["toxic"]: r["n"] for r in rows.where("part < 2").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    odds = F.log((F.col("toxic") + 0.3) / (by_label.get(1, 0) + 1)) - F.log((F.col("clean") + 0.3) / (by_label.get(0, 0) + 1))
    listed = (rows.where("part < 2").mapInPandas(_count_words, "word string, clean bigint, toxic bigint")
              .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where(F.col("toxic") >= LEAST_TEXTS).select("word", odds.alias("weight"))
              .where(F.col("weight") >= LEAST_LOG_ODDS).orderBy(F.col("weight").desc(), "word").limit(MOST_WORDS).collect())
    words = {r["word"]: float(r["weight"]) for r in listed}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weigh = _matcher(words, exceptions)
        for batch in batches:
            found = [_features(t, weigh) for t in batch["body"]]
            yield pd.DataFrame({"hit": [f[0] for f in found], "rate": [f[1] for f in found], "toxic": batch["toxic"]})

    seen = rows.where("part = 2").mapInPandas(measure, "hit double, rate double, toxic int").toPandas()
    x = np.column_stack([np.ones(len(seen)), seen["hit"], seen["rate"]])
    scale = _logistic(x, seen["toxic"].to_numpy(float)) if seen["toxic"].nunique() > 1 else np.array([-3.0, 2.0, 1.0])
    scale[0] = min(scale[0], NOTHING_FOUND)
    return ToxicityModel(words, exceptions, tuple(float(v) for v in scale))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; higher means likelier toxic.

    Null and empty texts get the score of a text without any listed word.
    """
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weigh = _matcher(model.words, model.exceptions)
        base, hit, rate = model.scale
        for batch in texts:
            found = np.array([_features(t or "", weigh) for t in batch], dtype=float).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-np.clip(base + found @ [hit, rate], -30, 30))))

    return docs.withColumn(name, score(F.col(text)))
