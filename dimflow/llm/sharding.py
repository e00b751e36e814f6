"""Deal rows to shards in a reproducible random order, with a computable place for every row.

Rows are numbered 0 to n - 1 in a fixed order. A Feistel network permutes the numbers, and row
number r goes to shard ``p(r) mod shards``, slot ``p(r) div shards``. Shard sizes differ by at
most one whatever the data, and anyone who knows n and the seed can compute a row's place, or
the row at a place, without a lookup table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.session import new_work_dir

ROUNDS = 6
#: Cycle-walking steps. The domain exceeds n by less than a side, about the square root of n, so
#: a walk of more than a few steps practically never happens; if one did, the job would fail.
WALKS = 32


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of ``number`` in a pseudo-random permutation of 0 to n - 1.

    The network works on pairs (number div b, number mod b) of an a by b grid that just covers n;
    results outside 0 to n - 1 are permuted again until they fall inside (cycle walking).
    """
    a = max(1, math.isqrt(max(n - 1, 0)) + 1)
    b = max(1, -(-n // a))

    def network(x: Column) -> Column:
        def turn(pair: Column, i: Column) -> Column:
            left, right = pair["l"], pair["r"]
            moved = F.when(i % 2 == 0, F.pmod(left + F.pmod(F.xxhash64(right, i, F.lit(seed)), F.lit(a)), F.lit(a))).otherwise(left)
            other = F.when(i % 2 == 1, F.pmod(right + F.pmod(F.xxhash64(left, i, F.lit(seed)), F.lit(b)), F.lit(b))).otherwise(right)
            return F.struct(moved.cast("long").alias("l"), other.cast("long").alias("r"))

        start = F.struct(F.floor(x / b).cast("long").alias("l"), F.pmod(x, F.lit(b)).cast("long").alias("r"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda p: p["l"] * b + p["r"])

    inside = lambda x: x < n
    walked = F.aggregate(F.sequence(F.lit(0), F.lit(WALKS)), number.cast("long"), lambda x, i: F.when((i > 0) & inside(x), x).otherwise(network(x)))
    return F.when(inside(walked), walked).otherwise(F.raise_error(F.lit("cycle walking did not end")).cast("long"))


def numbered(rows: DataFrame, order: list[str], name: str = "row_number") -> tuple[DataFrame, int]:
    """``rows`` with global numbers from 0 in the given order, and their count.

    The rows are range-partitioned and sorted, so no task holds more than its range; they are
    stored once under the checkpoint folder so that numbers stay the same if executors are lost.
    Only one count per partition is gathered. Rows equal in all order columns are numbered in
    any order.
    """
    path = new_work_dir(rows.sparkSession, "numbered")
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.withColumn("__local", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    part = F.shiftright("__local", 33)
    counts = stored.groupBy(part.alias("__part")).count()
    shifts = counts.selectExpr("__part", "sum(count) OVER (ORDER BY __part) - count AS __shift")
    joined = stored.withColumn("__part", part).join(F.broadcast(shifts), "__part")
    number = F.col("__shift") + F.col("__local").bitwiseAND((1 << 33) - 1)
    return joined.withColumn(name, number).drop("__part", "__local", "__shift"), stored.count()


def shard_rows(rows: DataFrame, order: list[str], shards: int, seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0, without gaps in a shard) to every row.

    Columns of those names are replaced. NULLs in order columns come first; rows equal in all
    order columns share out their places among themselves. An empty input gives no rows.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    known, n = numbered(rows, order, "__number")
    place = known.withColumn("__place", permuted(F.col("__number"), n, seed))
    return place.withColumns({"shard": F.pmod("__place", F.lit(shards)).cast("int"), "slot": F.floor(F.col("__place") / shards).cast("long")}).drop("__number", "__place")
