"""Telling rows that may have a listed key from those that surely have not.

Keys are hashed to the slots of a bitmap, which is broadcast in parts of 4 KB, so its size
has a fixed bound. A false positive costs time only, as rows in a marked slot go on to an
exact comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def part_by_keys(rows: DataFrame, key: Column, keys: DataFrame, bits: int = 1 << 26) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be in the column ``key`` of ``keys``, and the others.

    Both hold whole rows in the column ``row``, so that no names clash; the first have their
    ``key`` beside it. Equal keys need equal types on both sides.
    """
    def slot(value: str) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(bits)) + 1

    marked = keys.select(slot("key").alias("slot"))
    bitmaps = marked.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    place = F.bitmap_bit_position("slot")
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    looked_up = (rows.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")).withColumn("slot", slot("key"))
                 .withColumn("part", F.bitmap_bucket_number("slot")).join(F.broadcast(bitmaps), "part", "left"))
    return looked_up.where(found).select("key", "row"), looked_up.where(~found).select("row")
