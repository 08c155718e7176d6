"""Mixing sources to target weights when documents can belong to several sources.

Documents are aggregated by the set of sources they belong to.  A minimum-cost flow sends
each set's words to the sources' quotas; every further copy of a set costs more than the
last, so repeats spread instead of piling up.  A set's share of the flow then becomes
whole copies for all its documents and one more copy for documents picked in seeded order.

Only totals per set of sources reach the driver.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: More sets of sources than this are refused: the flow is solved on the Spark driver.
MOST_PATTERNS = 50_000
#: Documents of a set are dealt into groups of about this many; one group is filled document by document.
GROUP = 256
MOST_GROUPS = 1 << 16


def quotas(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Target per source: ``share`` of all words by weight, none above ``most`` times its size.

    What a capped source cannot take goes to the others by weight.
    """
    total, open_, target = share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if total * weights[i] / weight > most * sizes[i]]
        if not full:
            for i in open_:
                target[i] = total * weights[i] / weight
            break
        for i in full:
            target[i] = float(most * sizes[i])
            total -= target[i]
            open_.discard(i)
    return target


def route(patterns: list[tuple[tuple[int, ...], int]], targets: list[float], copies: int) -> list[int]:
    """Words taken from each pattern by a minimum-cost flow into the targets.

    ``patterns`` are (sources, words); copy number c of a pattern costs c a word.
    """
    graph: list[list[int]] = [[] for _ in range(len(patterns) + len(targets) + 2)]
    ends, room, cost = [], [], []
    start, stop = len(graph) - 2, len(graph) - 1

    def arc(a: int, b: int, capacity: int, price: int) -> None:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            graph[x].append(len(ends))
            ends.append(y)
            room.append(c)
            cost.append(p)

    for p, (members, words) in enumerate(patterns):
        for c in range(copies):
            arc(start, p, words, c + 1)
        for s in members:
            arc(p, len(patterns) + s, words * copies, 0)
    for s, target in enumerate(targets):
        arc(len(patterns) + s, stop, round(target), 0)
    while True:
        far, came, queue, waits = {start: 0}, {}, deque([start]), {start}
        while queue:
            a = queue.popleft()
            waits.discard(a)
            for e in graph[a]:
                if room[e] > 0 and far[a] + cost[e] < far.get(ends[e], 1 << 60):
                    far[ends[e]], came[ends[e]] = far[a] + cost[e], e
                    if ends[e] not in waits:
                        waits.add(ends[e])
                        queue.append(ends[e])
        if stop not in far:
            break
        path, at = [], stop
        while at != start:
            path.append(came[at])
            at = ends[came[at] ^ 1]
        push = min(room[e] for e in path)
        for e in path:
            room[e] -= push
            room[e ^ 1] += push
    return [sum(room[e] for e in graph[p] if ends[e] == start) for p in range(len(patterns))]


def _first_fit(batch: pd.DataFrame) -> pd.DataFrame:
    """Take documents in seeded order, passing over those too large for what is left."""
    batch = batch.sort_values(["_u", "_row"])
    left, extra = int(batch["_left"].iloc[0]), []
    for size in batch["size"]:
        extra.append(int(size <= left))
        left -= size * extra[-1]
    return pd.DataFrame({"_row": batch["_row"], "_extra": extra})


def mix_sources(docs: DataFrame, key: str, size: Column, sources: Column, weights: tuple[float, ...] = (1.0,),
                share: float = 1.0, copies: int = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``sources`` is an array of names; null is a source of its own, a null array stands for
    it.  Sources in code point order, null last, weigh ``weights`` in turn.  Returns
    ``key``, ``sources``, ``size``, ``copies``, ``source_sizes`` and ``targets`` (arrays
    along ``sources``) for every row, repeated keys included.  A null size counts as 0;
    documents of size 0 and all rows of an empty table are never taken.
    """
    rows = (docs.select(F.col(key), F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
                        F.array_distinct(F.coalesce(sources, F.array(F.lit(None).cast("string")))).alias("sources"))
            .withColumn("sources", F.sort_array("sources"))
            .withColumn("_row", F.monotonically_increasing_id())
            .withColumn("_u", F.pmod(F.xxhash64(F.lit(seed), F.col(key).cast("string"), "size"), F.lit(1 << 40)) / (1 << 40))
            .checkpoint())
    totals = rows.groupBy("sources").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs"))
    found = totals.limit(MOST_PATTERNS + 1).collect()
    if len(found) > MOST_PATTERNS:
        raise ValueError(f"documents have more than {MOST_PATTERNS} different sets of sources")
    names = sorted({s for r in found for s in r["sources"]}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(names)}
    sizes = [0] * len(names)
    for r in found:
        for s in r["sources"]:
            sizes[place[s]] += r["words"]
    targets = quotas(sizes, [weights[i % len(weights)] for i in range(len(names))], share, copies)
    taken = route([(tuple(place[s] for s in r["sources"]), r["words"]) for r in found], targets, copies)
    plan = docs.sparkSession.createDataFrame(
        [(r["sources"], t // max(r["words"], 1), t % max(r["words"], 1), min(MOST_GROUPS, max(1, r["docs"] // GROUP)),
          [sizes[place[s]] for s in r["sources"]], [targets[place[s]] for s in r["sources"]])
         for r, t in zip(found, taken)],
        "sources array<string>, _all bigint, _rest bigint, _groups bigint, source_sizes array<bigint>, targets array<double>")
    name = F.to_json(F.struct("sources"), {"ignoreNullFields": "false"})
    dealt = (rows.withColumn("_p", name).join(F.broadcast(plan.withColumn("_p", name).drop("sources")), "_p")
             .withColumn("_group", F.floor(F.col("_u") * F.col("_groups"))))
    so_far = Window.partitionBy("_p").orderBy("_group")
    edge = (dealt.groupBy("_p", "_group").agg(F.sum("size").alias("_sum"), F.first("_rest").alias("_rest"))
            .withColumn("_before", F.sum("_sum").over(so_far) - F.col("_sum"))
            .where((F.col("_before") <= F.col("_rest")) & (F.col("_before") + F.col("_sum") > F.col("_rest")))
            .select("_p", F.col("_group").alias("_edge"), (F.col("_rest") - F.col("_before")).alias("_left")))
    placed = dealt.join(F.broadcast(edge), "_p", "left")
    fitted = (placed.where(F.col("_group") == F.col("_edge")).select("_p", "_row", "_u", "size", "_left")
              .groupBy("_p").applyInPandas(_first_fit, "_row bigint, _extra int"))
    extra = F.when(F.col("_group") < F.coalesce("_edge", F.lit(MOST_GROUPS)), F.when(F.col("_rest") > 0, 1).otherwise(0)
                   ).otherwise(F.coalesce("_extra", F.lit(0)))
    return placed.join(fitted, "_row", "left").select(
        key, "sources", "size", F.when(F.col("size") > 0, F.col("_all") + extra).otherwise(0).cast("bigint").alias("copies"),
        "source_sizes", "targets")


def repeat_documents(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as ``mixed`` says, some not at all.

    Rows that share a key are taken equally often.
    """
    times = mixed.groupBy(F.col(key).alias("_key")).agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0")
    return (docs.join(times, F.col(key) == F.col("_key"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns))
