"""Balanced contiguous shards by prefix sums of document sizes.

Documents are put in one global order, a fixed number of parts each sum up
their bytes, and the prefix sums of these totals give every document the
number of bytes before it.  The order is cut where that number passes equal
shares of the whole, so shards differ by about one document.

Equal texts lie next to each other in the order and share a shard unless they
fill more than one or a cut falls among them.  Parts also depend on the id, so
that copies of one text, however many, spread over several parts.

A null text has no bytes; documents with null or repeated ids are placed like
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import checkpoint_dir

# Parts by text and, within these, by id: 8192 totals whatever the corpus.
TEXT_BITS, ID_BITS = 10, 3
# What a document takes besides its text.
OVERHEAD = 8


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id, size, text_crc32, shard`` and ``slot``, the place in the shard, of each document."""
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    by_text, by_id = F.xxhash64(text), F.xxhash64("doc_id")
    part = F.shiftrightunsigned(by_text, 64 - TEXT_BITS) * (1 << ID_BITS) + F.shiftrightunsigned(
        by_id, 64 - ID_BITS
    )
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        part.alias("part"),
        by_text.alias("by_text"),
    ).checkpoint()

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    all_parts = Window.partitionBy()
    totals = sized.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(all_parts).alias("total"),
    )
    within = Window.partitionBy("part").orderBy("by_text", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(within)) - F.col("size")
    placed = sized.join(F.broadcast(offsets), "part").select(
        "doc_id", "size", "text_crc32",
        F.floor(middle * shards / (2 * F.col("total"))).cast("int").alias("shard"),
        (F.col("rows_before") + F.count("*").over(within) - 1).alias("row"),
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )
