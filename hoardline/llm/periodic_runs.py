"""Stretches in which a text repeats the same words again and again, found while it is read.

Whenever a power-of-two block of words is complete, a catcher waits for it to come again.
Each appended word completes one suffix of every block size, which is compared with the one
block that began between one and two block lengths before it: two equal ones are part of a
square of that period.  A square is extended both ways to a run, and other squares inside it
merge into the run.  A text of ``n`` words takes ``log n`` comparisons a word; they are made
for all words of a text at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words and repeats its period so many times.
LEAST_WORDS, LEAST_TIMES = 24, 3
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _agree(x: np.ndarray, y: np.ndarray) -> int:
    """How many leading entries two arrays have in common."""
    n = min(len(x), len(y))
    x, y, at, step = x[:n], y[:n], 0, 64
    while at < n:
        differ = x[at:at + step] != y[at:at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return n


def _stretch(ids: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which entries ``period`` apart are equal."""
    right = _agree(ids[at:], ids[at + period:])
    left = _agree(ids[:at][::-1], ids[period:at + period][::-1])
    return at - left, at + right + period


def find_runs(ids: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in an array of word numbers, by start and period.

    A run is as long as it can be, has at least ``least`` words (2 or more) and at least
    three times its smallest period.
    """
    n, runs = len(ids), {}
    # Blocks this small lie whole within the first third of the shortest run, so they catch all smaller periods too.
    smallest, size, suffix = 1 << ((least + 1) // 3).bit_length() - 1, 1, ids.view(np.uint64)
    while n >= max(least, LEAST_TIMES * size):
        for apart in (0, size) if size == smallest else (size,) if size > smallest else ():
            blocks = np.repeat(suffix[::size], size)[:max(0, len(suffix) - apart)]
            caught = np.flatnonzero(suffix[apart:] == blocks)
            block = caught // size * size
            period = caught + apart - block
            new = period > 0
            for (start, stop), known in runs.items():
                new &= (block < start) | (block + period + size > stop) | (period % known > 0)
            block, period = block[new], period[new]
            while len(block):
                p = int(period[0])
                start, stop = _stretch(ids, int(block[0]), p)
                if stop - start >= max(least, LEAST_TIMES * p):
                    runs[start, stop] = min(p, runs.get((start, stop), p))
                new = (block < start) | (block + period + size > stop) | (period % p > 0)
                new[0] = False
                block, period = block[new], period[new]
        suffix = (suffix[:-size] ^ suffix[:-size] >> np.uint64(29)) * _ODD + suffix[size:]
        size *= 2
    return sorted((start, stop - start, p) for (start, stop), p in runs.items())


def collapse(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and its words joined by spaces without the repeats of the runs."""
    words = (text or "").encode().split()
    runs = find_runs(np.fromiter(map(hash, words), np.int64, len(words)))
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return runs, b" ".join(words).decode()


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    ``runs`` lists ``start`` (number of the first word, from 0), ``length`` and ``period`` in
    words, by start and period.  ``collapsed`` joins the words by single spaces and keeps only
    the first period of each run.  Words are stretches between ASCII white space.  A null or
    empty text has no runs and collapses to an empty text.  Columns of these names are replaced.
    """
    @F.pandas_udf("starts array<bigint>, lengths array<bigint>, periods array<bigint>, collapsed string")
    def collapsed(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [collapse(t) for t in batch]
            columns = {name: [[run[i] for run in runs] for runs, _ in found]
                       for i, name in enumerate(("starts", "lengths", "periods"))}
            yield pd.DataFrame(columns | {"collapsed": [kept for _, kept in found]})

    found = docs.withColumn("_found", collapsed(F.col(text)))
    runs = F.arrays_zip(F.col("_found.starts").alias("start"), F.col("_found.lengths").alias("length"),
                        F.col("_found.periods").alias("period"))
    return found.withColumns({"runs": runs.cast("array<struct<start:bigint,length:bigint,period:bigint>>"),
                              "collapsed": F.col("_found.collapsed")}).drop("_found")
