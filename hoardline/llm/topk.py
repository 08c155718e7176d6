"""Exact top-k search by inner product with a uniform threshold.

A score is the sum of partial scores over a few lists, one for each stretch of vector
components.  Phase one takes each list's best entries and adds them up in full: the k-th
best sum so far is a floor for the answer.  An entry that reaches the floor must reach its
even share of it in at least one list, so phase two sends that cutoff to all blocks and
gathers the entries above it, and phase three adds up their remaining partial scores.
What the cutoff drops cannot be in the answer, so the result is exact.

Vectors are dealt into blocks of bounded size; a stated set of queries meets all rows
block by block as small matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 2048
LISTS = 2
#: Sums below this are exact in double precision, which matrix products are fast in.
_EXACT = 1 << 53
#: Below every score, with room to negate and halve it.
_LOWEST = -(1 << 62)


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors packed into about ``rows / BLOCK_ROWS`` blocks; of repeated ids the smallest vector stays."""
    def pack(batch: pd.DataFrame) -> pd.DataFrame:
        order = sorted(zip(batch["_id"], map(tuple, batch["_v"])))
        kept = {i: v for i, v in reversed(order)}
        width = max(map(len, kept.values()))
        matrix = np.array([v + (0,) * (width - len(v)) for v in kept.values()], dtype=np.int64)
        return pd.DataFrame({name: batch["_b"].iloc[:1], f"{name}_ids": [np.array(list(kept), np.int64).tobytes()],
                             f"{name}_matrix": [matrix.tobytes()]})

    count = max(1, math.ceil(rows / BLOCK_ROWS))
    return (vectors.withColumn("_b", F.pmod(F.xxhash64("_id"), F.lit(count)).cast("int")).groupBy("_b")
            .applyInPandas(pack, f"{name} int, {name}_ids binary, {name}_matrix binary"))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if top < _EXACT else a @ b.T


def _opened(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    q, r = np.frombuffer(row.q_ids, np.int64), np.frombuffer(row.r_ids, np.int64)
    a, b = (np.frombuffer(m, np.int64).reshape(len(ids), -1) for m, ids in ((row.q_matrix, q), (row.r_matrix, r)))
    width = min(a.shape[1], b.shape[1])
    return q, r, a[:, :width], b[:, :width]


def _stretches(width: int) -> list[slice]:
    edges = np.linspace(0, width, LISTS + 1).astype(int)
    return [slice(x, y) for x, y in zip(edges, edges[1:])]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``: query_id, rank, ``key``, score.

    ``vector`` is an array of integers.  Rows with a null key, a null or empty vector or a
    null component take no part; a row never answers its own key; shorter vectors count as
    padded with zeros; ties go to the smaller key.  With fewer than ``k`` rows all are returned.
    """
    def ready(df: DataFrame) -> DataFrame:
        return df.where(F.col(key).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull())).select(
            F.col(key).cast("bigint").alias("_id"), F.col(vector).cast("array<bigint>").alias("_v"))

    data, asked = ready(vectors), ready(queries)
    n, m = data.count(), asked.count()
    rows = _blocks(data, n, "r")
    ask = _blocks(asked, m, "q").checkpoint()
    every = F.explode(F.sequence(F.lit(0), F.lit(max(1, math.ceil(n / BLOCK_ROWS)) - 1))).alias("r")

    def opening(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                q, r, a, b = _opened(row)
                picked = []
                for part in _stretches(a.shape[1]):
                    partial = np.where(q[:, None] == r[None], _LOWEST, _product(a[:, part], b[:, part]))
                    picked.append(np.argpartition(-partial, min(k, len(r)) - 1, axis=1)[:, :k])
                for i, best in enumerate(np.unique(x) for x in np.concatenate(picked, axis=1)):
                    best = best[r[best] != q[i]]
                    scores = np.sort(_product(a[i:i + 1], b[best])[0])[::-1][:k]
                    yield pd.DataFrame({"query_id": q[i], "score": scores})

    first = ask.select("*", every).join(rows, "r").mapInPandas(opening, "query_id bigint, score bigint")
    by_score = Window.partitionBy("query_id").orderBy(F.col("score").desc())
    floors = (first.withColumn("_n", F.row_number().over(by_score)).where(F.col("_n") == k)
              .select("query_id", F.col("score").alias("floor"), F.pmod(F.xxhash64("query_id"), F.lit(
                  max(1, math.ceil(m / BLOCK_ROWS)))).cast("int").alias("q"))
              .groupBy("q").agg(F.map_from_entries(F.collect_list(F.struct("query_id", "floor"))).alias("floors")))

    def closing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                q, r, a, b = _opened(row)
                known = dict(row.floors) if row.floors is not None else {}
                floor = np.array([known.get(i, _LOWEST) for i in q.tolist()])
                cutoff = -(-floor // LISTS)
                partial = [_product(a[:, part], b[:, part]) for part in _stretches(a.shape[1])]
                enough = np.logical_or.reduce([p >= cutoff[:, None] for p in partial])
                i, j = np.nonzero(enough & (q[:, None] != r[None]))
                score = sum(p[i, j] for p in partial)
                keep = score >= floor[i]
                yield pd.DataFrame({"query_id": q[i[keep]], key: r[j[keep]], "score": score[keep]})

    found = ask.join(floors, "q", "left").select("*", every).join(rows, "r").mapInPandas(
        closing, f"query_id bigint, `{key}` bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col(key))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))
