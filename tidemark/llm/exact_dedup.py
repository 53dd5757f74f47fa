"""Exact duplicates with two Bloom passes, so that only possibly repeated texts are shuffled.

Every text is reduced to its SHA-256. The first pass marks the filter slots that more than
one text falls into; the second does the same with another hash among the texts the first
pass left over. A text outside the marked slots has no copy and passes straight through.
The others are grouped by their digest, which decides exactly, so a false positive costs
time but can't change the result.

The filters are bitmaps of at most ``max_filter_bits`` bits, which bounds what is
broadcast; with more texts than the bound serves well, more rows take the exact way.

A null text counts as empty. Of equal texts the row with the largest id stays; rows that
repeat an id and text stay or go together, and rows without an id stay only if their whole
group has none. Only the id and text columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import id_and_text
from tidemark.llm.slot_filter import part_by_keys
from tidemark.session import ensure_checkpoint_dir

BITMAP_BITS = 32_768  # bits in each bitmap that Spark's bitmap functions build


def _filter_bits(n_rows: int, max_filter_bits: int) -> int:
    return max(BITMAP_BITS, min(max_filter_bits, 1 << (16 * max(n_rows, 1) - 1).bit_length()))


def _in_shared_slot(rows: DataFrame, slot: Column) -> DataFrame:
    """``rows`` whose filter slot is hit more than once, and the others: column ``shared``."""
    rows = rows.withColumn("slot", slot)
    marked = rows.groupBy("slot").count().where("count > 1").select(F.bitmap_bucket_number("slot").alias("bucket"),
                                                                   F.bitmap_bit_position("slot").alias("bit"))
    bitmaps = marked.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    position = F.bitmap_bit_position("slot")
    byte = F.conv(F.hex(F.substring("bitmap", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("bucket", F.bitmap_bucket_number("slot"))
            .join(F.broadcast(bitmaps), "bucket", "left")
            .withColumn("shared", F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False)))
            .drop("slot", "bucket", "bitmap"))


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          max_filter_bits: int = 1 << 28) -> DataFrame:
    """Per row: the id that stays for its text, the group's size, whether the row stays, and the digest."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = id_and_text(docs, id_col, text_col).select("doc_id", F.sha2("text", 256).alias("text_sha256")).checkpoint()
    bits = F.lit(_filter_bits(rows.count(), max_filter_bits))

    def slot(seed: int) -> Column:
        return F.pmod(F.xxhash64("text_sha256", F.lit(seed)), bits) + 1

    first = _in_shared_slot(rows, slot(1))
    second = _in_shared_slot(first.where("shared").drop("shared"), slot(2))
    alone = first.where("not shared").unionByName(second.where("not shared"))
    repeated = second.where("shared").drop("shared")
    groups = repeated.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return (alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                         F.lit(True).alias("kept"), "text_sha256")
            .unionByName(repeated.join(groups, "text_sha256").select(
                "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                "text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row keeps; all columns stay as they are.

    Only rows that may have to go are shuffled.
    """
    def key(doc_id: Column, digest: Column) -> Column:  # an id may come with several texts, of which only the repeated one goes
        return F.concat_ws(":", digest, doc_id.cast("string"))

    ensure_checkpoint_dir(docs.sparkSession)
    dropped = (find_exact_duplicates(docs, id_col, text_col).where("not kept")
               .select(key(F.col("doc_id"), F.col("text_sha256")).alias("key")).distinct().checkpoint())
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    maybe, others = part_by_keys(docs, key(F.col(id_col), digest), dropped)
    return others.unionByName(maybe.join(dropped, "key", "left_anti").select("row")).select("row.*")
