"""First-come claims on unique keys, decided in request order without a serial loop.

Several jobs accept a request only when no earlier accepted request already took one of
its unique keys (an email, a company name).  Acceptance of one request depends on the
acceptance of earlier ones, so the rule is settled in rounds: in each round a candidate
is accepted when it is the earliest live claimant of every key it holds, rejected when an
earlier accepted candidate holds one of its keys (the first such key, in the order given,
is the reason), and otherwise waits.  The earliest undecided candidate is always settled,
so the rounds end; in practice two or three suffice.  Each round is a handful of
aggregates and joins, and its result is checkpointed to keep the plan short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settle_claims(candidates: DataFrame, order: str, keys: list[str]) -> DataFrame:
    """``candidates`` with ``accepted`` (bool) and ``lost_on`` (the key lost, else NULL).

    ``order`` must be unique; NULL keys claim nothing.
    """
    base = candidates.select(order, *keys)
    if len(keys) == 1:
        # With one key nothing chains: the earliest claimant of each key wins it.
        k = keys[0]
        first = base.where(F.col(k).isNotNull()).groupBy(k).agg(F.min(order).alias("_first"))
        verdicts = base.join(first, k, "left").select(
            order, (F.col(k).isNull() | (F.col("_first") == F.col(order))).alias("accepted"),
            F.when(F.col(k).isNotNull() & (F.col("_first") != F.col(order)), F.lit(k)).alias("lost_on"))
        return candidates.join(verdicts, order, "left")
    # Candidates that share no key with any other candidate win outright; only the
    # contested ones, usually a handful, go through the rounds.
    contested = None
    for k in keys:
        shared = (base.where(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias("_c"))
                  .where(F.col("_c") > 1).select(k, F.lit(True).alias(f"_shared_{k}")))
        flagged = base.join(shared, k, "left")
        contested = flagged if contested is None else contested.join(
            flagged.select(order, f"_shared_{k}"), order)
    is_contested = F.lit(False)
    for k in keys:
        is_contested = is_contested | F.coalesce(F.col(f"_shared_{k}"), F.lit(False))
    marked = contested.withColumn("_contested", is_contested).select(order, *keys, "_contested").checkpoint()
    undecided = marked.where(F.col("_contested")).select(order, *keys)
    free = (marked.where(~F.col("_contested")).select(order, *keys)
            .withColumn("accepted", F.lit(True)).withColumn("lost_on", F.lit(None).cast("string")))
    decided = free.limit(0)
    while not undecided.isEmpty():
        live = undecided.select(order, *keys).unionByName(
            decided.where(F.col("accepted")).select(order, *keys))
        acc = decided.where(F.col("accepted")).select(order, *keys)
        probe = undecided
        for k in keys:
            live_min = live.where(F.col(k).isNotNull()).groupBy(k).agg(F.min(order).alias(f"_live_{k}"))
            acc_min = acc.where(F.col(k).isNotNull()).groupBy(k).agg(F.min(order).alias(f"_acc_{k}"))
            probe = probe.join(live_min, k, "left").join(acc_min, k, "left")
        status = None
        for k in keys:
            lost = F.col(k).isNotNull() & F.coalesce(F.col(f"_acc_{k}") < F.col(order), F.lit(False))
            wait = F.col(k).isNotNull() & F.coalesce(F.col(f"_live_{k}") < F.col(order), F.lit(False))
            if status is None:
                status = F.when(lost, F.lit(f"lost:{k}")).when(wait, F.lit("wait"))
            else:
                status = status.when(lost, F.lit(f"lost:{k}")).when(wait, F.lit("wait"))
        status = status.otherwise(F.lit("won"))
        probe = probe.withColumn("_status", status).select(order, *keys, "_status").checkpoint()
        settled = (probe.where(F.col("_status") != "wait")
                   .select(order, *keys, (F.col("_status") == "won").alias("accepted"),
                           F.when(F.col("_status").startswith("lost:"), F.substring("_status", 6, 1000)).alias("lost_on")))
        decided = decided.unionByName(settled).checkpoint()
        undecided = probe.where(F.col("_status") == "wait").select(order, *keys)
    verdicts = free.unionByName(decided).select(order, "accepted", "lost_on")
    return candidates.join(verdicts, order, "left")
