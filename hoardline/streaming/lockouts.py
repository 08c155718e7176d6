"""The lockout replay over sign-in attempts arriving as a stream.

Attempts can arrive long after attempts made later, yet an account's outcomes depend on
the order of its attempts.  The state therefore holds each account's failure count, its
lock and the attempts not yet settled; an attempt is settled, in time order, once the
event-time watermark has passed it, and its outcome is emitted exactly once.  A failure
count or lock is never dropped for inactivity.  Accounts share their state in groups, since
every call for a piece of state costs far more than the few attempts of one account.  At the end of a finite log a closing row, which belongs
to no account, moves the watermark past every attempt, so the same state settles those
still waiting and the outcomes equal the batch replay.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from hoardline.operators.activity import LOCKOUT_SCHEMA, LockoutState, password_attempts
from hoardline.sources.tables import SCHEMAS
from hoardline.streaming.common import batch_writer, file_stream, read_batches, run_available

STATE_SCHEMA = "accounts string, waiting string"
#: Accounts are dealt by a hash into this many groups.  Stored state depends on it.
ACCOUNT_GROUPS = 4096
OUTCOME_FIELDS = StructType([
    StructField("attempt_id", LongType()), StructField("user_id", StringType()), StructField("at", LongType()),
    StructField("outcome", StringType()), StructField("failures", IntegerType()),
    StructField("locked_until", LongType()),
])
# Default allowance for late attempts: a year, longer than any lateness in the log.
DEFAULT_LATENESS = "366 days"
#: Time of the closing row: the start of the year 2200 (Arrow to pandas ends in 2262).
END_OF_TIME = 7_258_118_400_000
CLOSING_SCHEMA = "user_id string, at long, attempt_id long, ok boolean"


def _settle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Settle the attempts of a group of accounts that the watermark has passed."""
    accounts, waiting = map(json.loads, state.get) if state.exists else ({}, [])
    for pdf in batches:
        named = pdf[pdf["user_id"].notna()]  # the closing row names no account
        waiting += map(list, zip(named["at"].tolist(), named["attempt_id"].tolist(), named["user_id"], named["ok"].eq(True).tolist()))
    if not accounts and not waiting:
        return
    waiting.sort(key=lambda w: (w[0], w[1]))
    settled = bisect_left(waiting, state.getCurrentWatermarkMs(), key=lambda w: w[0])
    rows = []
    for at, attempt_id, user, ok in waiting[:settled]:
        s = LockoutState(*accounts.pop(user, (0, None)))
        outcome = s.step(at, ok)
        rows.append((attempt_id, user, at, outcome, s.failures, s.lock))
        if s.failures or s.lock is not None:
            accounts[user] = s.failures, s.lock
    rest = waiting[settled:]
    state.update((json.dumps(accounts), json.dumps(rest)))
    if rest:
        state.setTimeoutTimestamp(rest[0][0] + 1)
    if rows:
        out = pd.DataFrame(rows, columns=["attempt_id", "user_id", "at", "outcome", "failures", "locked_until"])
        yield out.astype({"attempt_id": "int64", "at": "int64", "failures": "int32", "locked_until": "Int64"})


def lockout_stream(attempts: DataFrame, closing: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """The stateful step over a stream of sign-in attempts and one of closing rows."""
    columns = ["user_id", "at", "attempt_id", "ok"]
    rows = password_attempts(attempts).select(columns).union(closing.select(columns))
    group = F.pmod(F.xxhash64("user_id"), F.lit(ACCOUNT_GROUPS))
    return (rows.withColumn("at_ts", F.timestamp_millis("at")).withWatermark("at_ts", lateness)
            .withColumn("accounts", group).groupBy("accounts")
            .applyInPandasWithState(_settle, LOCKOUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout))


def run_lockout_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                       files_per_batch: int | None = None, lateness: str = DEFAULT_LATENESS,
                       settle: bool = True) -> DataFrame:
    """Consume the attempts available under ``source`` and return all outcomes so far.

    With ``settle`` the log ends here: attempts still waiting are settled too, and none may follow.
    """
    ends = f"{sink.rstrip('/')}-closing"
    spark.createDataFrame([], CLOSING_SCHEMA).write.mode("ignore").parquet(ends)

    def run() -> None:
        stream = lockout_stream(file_stream(spark, source, SCHEMAS["auth_attempts"], files_per_batch),
                                spark.readStream.schema(CLOSING_SCHEMA).parquet(ends), lateness)
        run_available(stream.writeStream.outputMode("append").foreachBatch(batch_writer(sink)), checkpoint)

    run()
    if settle:
        spark.createDataFrame([(None, END_OF_TIME, None, None)], CLOSING_SCHEMA).write.mode("append").parquet(ends)
        run()
    return read_batches(spark, sink, OUTCOME_FIELDS).drop("batch_id")


__all__ = ["run_lockout_stream", "lockout_stream"]
