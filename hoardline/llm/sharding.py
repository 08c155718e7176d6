"""Curve-ordered sharding: neighbours in several metadata dimensions share files.

Each dimension is quantised at its own quantiles, the cell coordinates become a position
on a Hilbert curve, and rows sorted by that position are cut into runs.  A run then spans
a compact box of every dimension, so min/max statistics rule out most files for a filter
on any of them, not only on the first sort column.

Everything is built-in Spark functions; the only values that reach the driver are the
quantile boundaries and a row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from hoardline.functions.ordering import global_position

#: Coordinates per dimension are powers of two; five bits make 32 cells a dimension.
CELL_BITS = 5
#: A text dimension is ordered by its first bytes, as many as fit a positive long.
_TEXT_BYTES = 7


def _as_number(df: DataFrame, name: str) -> Column:
    """A dimension as a number in its own sort order; text goes by its first seven bytes."""
    kind = df.schema[name].dataType
    if isinstance(kind, NumericType):
        return F.col(name).cast("double")
    if isinstance(kind, StringType):
        head = F.rpad(F.substring(F.hex(F.encode(F.col(name), "UTF-8")), 1, 2 * _TEXT_BYTES), 2 * _TEXT_BYTES, "0")
        return F.conv(head, 16, 10).cast("double")
    return F.unix_timestamp(F.col(name).cast("timestamp")).cast("double")


def hilbert_index(coordinates: list[Column], bits: int = CELL_BITS) -> Column:
    """Position on the Hilbert curve of a cell given by ``bits``-bit coordinates.

    The coordinates are folded into the curve's transposed form one bit plane at a time
    and their bits interleaved.  The folds run over small arrays inside one expression,
    because spelled out as nested expressions they would double with every step.
    """
    n = len(coordinates)
    flips = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis"))
                      for b in range(bits - 1, 0, -1) for i in range(n)])

    def flip(x: Column, step: Column) -> Column:
        low, own = step["bit"] - 1, F.get(x, step["axis"])
        swap = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        is_set = own.bitwiseAND(step["bit"]) != 0
        return F.transform(x, lambda v, j: F.when(is_set, F.when(j == 0, v.bitwiseXOR(low)).otherwise(v))
                           .otherwise(F.when((j == 0) | (j == step["axis"]), v.bitwiseXOR(
                               F.when(step["axis"] == 0, F.lit(0)).otherwise(swap))).otherwise(v))
                           ).cast("array<bigint>")

    folded = F.aggregate(flips, F.array(*coordinates).cast("array<bigint>"), flip)
    grey = F.transform(folded, lambda _, j: F.aggregate(
        F.slice(folded, F.lit(1), j + 1), F.lit(0).cast("bigint"), lambda a, v: a.bitwiseXOR(v)))
    planes = F.array(*[F.lit(1 << b) for b in range(bits - 1, -1, -1)])

    def interleave(x: Column) -> Column:
        last = F.get(x, F.lit(n - 1))
        turn = F.aggregate(planes, F.lit(0).cast("bigint"), lambda t, q: F.when(
            (q > 1) & (last.bitwiseAND(q) != 0), t.bitwiseXOR(q - 1)).otherwise(t).cast("bigint"))
        return F.aggregate(planes, F.lit(0).cast("bigint"), lambda out, q: F.aggregate(
            x, out, lambda o, v: (o * 2 + F.when(v.bitwiseXOR(turn).bitwiseAND(q) != 0, 1).otherwise(0))
            .cast("bigint")))

    return F.get(F.transform(F.array(grey), interleave), F.lit(0))


def with_curve(df: DataFrame, dimensions: list[str], name: str = "curve", bits: int = CELL_BITS) -> DataFrame:
    """``df`` with the Hilbert position of each row's cell over ``dimensions``.

    A dimension is cut where each cell holds about the same number of rows, so a skewed
    one still spreads.  Nulls take the lowest cell; an empty table stays empty.
    """
    numbers = [_as_number(df, d) for d in dimensions]
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(x, steps, 1000).alias(f"d{i}") for i, x in enumerate(numbers)]).first()

    def cell(x: Column, bounds: list[float] | None) -> Column:
        if not bounds:
            return F.lit(0)
        return F.coalesce(F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds]), lambda b: b < x)), F.lit(0))

    return df.withColumn(name, hilbert_index([cell(x, c) for x, c in zip(numbers, cuts)], bits))


def shard_rows(df: DataFrame, key: str, dimensions: list[str], shards: int) -> DataFrame:
    """Put every row into one of ``shards`` runs of the curve, with its ``slot`` in the run.

    Run sizes differ by at most one row.  Rows of one cell follow ``key``, so rows that are
    alike in every dimension, however many, are still cut evenly.  Returns the columns of
    ``df`` with ``shard`` and ``slot`` (from 0); nulls in any column are kept as they are.
    """
    placed = global_position(with_curve(df, dimensions, "_curve"), [F.col("_curve").asc(), F.col(key).asc()], "_at")
    rows = placed.agg(F.max("_at")).first()[0] or 0
    at = F.col("_at") - 1
    shard = F.floor(at * shards / F.lit(max(rows, 1))) if rows * shards < 1 << 53 else F.expr(
        f"cast((_at - 1) as decimal(38,0)) * {shards} div {rows}")
    placed = placed.withColumn("shard", shard.cast("int"))
    first = F.expr(f"(cast(shard as bigint) * {rows} + {shards - 1}) div {shards}")
    return placed.withColumn("slot", (at - first).cast("bigint")).drop("_at", "_curve")


def write_runs(df: DataFrame, path: str, key: str, dimensions: list[str], files: int) -> None:
    """Write ``df`` as about ``files`` Parquet files, each one run of the curve."""
    (with_curve(df, dimensions, "_curve").repartitionByRange(files, "_curve", key)
     .sortWithinPartitions("_curve", key).drop("_curve").write.parquet(path))
