"""Ranking rows by composite integer keys with a distributed least-significant-digit radix sort.

Rows have a position, and positions fall into blocks. One pass takes one digit of the key:
it counts the rows of every digit and block, turns the counts into offsets, and moves each
row to its offset plus its place among the block's rows with that digit. That keeps the
order of earlier passes (a stable counting sort), so after the last digit the positions are
the ranks. At most one block's rows with one digit meet in a group, however often a digit
occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

DIGIT_BITS, BLOCK_BITS = 11, 15


def _digits(rows: DataFrame, keys: list[str]) -> list[Column]:
    """The digits of the keys' distances from their minimum, lowest digit of the last key first."""
    bounds = rows.agg(*[f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max)]).first()
    digits = []
    for i, key in reversed(list(enumerate(keys))):
        low, high = bounds[2 * i] or 0, bounds[2 * i + 1] or 0
        fits = high - low < 1 << 63
        value = F.col(key) - F.lit(low) if fits else F.col(key).bitwiseXOR(F.lit(-1 << 63))
        for shift in range(0, (high - low).bit_length() if fits else 64, DIGIT_BITS):
            digits.append(F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)))
    return digits or [F.lit(0)]


def _pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Move every row to its place by ``digit``; rows with the same digit keep their order."""
    rows = rows.withColumns({"digit": digit, "block": F.shiftright("position", BLOCK_BITS)})
    counts = rows.groupBy("digit", "block").agg(F.count("*").alias("n"))
    earlier = (Window.unboundedPreceding, -1)
    per_digit = counts.groupBy("digit").agg(F.sum("n").alias("n"))  # 2 ** DIGIT_BITS rows at most
    starts = per_digit.select("digit", F.coalesce(F.sum("n").over(Window.orderBy("digit").rowsBetween(*earlier)), F.lit(0)).alias("start"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("digit").orderBy("block").rowsBetween(*earlier)), F.lit(0))
    offsets = counts.withColumn("before", before).join(starts, "digit").select("digit", "block", (F.col("start") + F.col("before")).alias("offset"))
    place = F.row_number().over(Window.partitionBy("digit", "block").orderBy("position")) - 1
    return (rows.withColumn("place", place).join(offsets, ["digit", "block"])
            .withColumn("position", F.col("offset") + F.col("place")).drop("digit", "block", "offset", "place").checkpoint())


def radix_ranks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``rank``, from 1, by the ascending long columns ``keys``, which hold no nulls.

    Rows that are equal in all keys get successive ranks in any order. Every pass shuffles
    the rows, so they should be narrow.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    columns = rows.columns
    rows = rows.withColumn("position", F.monotonically_increasing_id()).checkpoint()
    for digit in _digits(rows, keys):
        rows = _pass(rows, digit)
    return rows.select(*columns, (F.col("position") + 1).alias("rank"))
