"""Group documents with equal texts by sorting them by content.

Texts are equal when they are the same after lower-casing A to Z.  The corpus
is range-partitioned by content, at splitters that Spark samples, and every
partition is sorted, on disk where memory doesn't hold it.  Equal texts then
stand next to each other; neighbours are compared in full, and one row of each
group stays.  Splitters hold how a text begins, and a hash to part texts that
begin alike, so the sample stays small however long the texts are.

A text whose copies would fill a task is dealt to several, by ``doc_id``.
Each part is sorted and compared like any other text, and the few rows that
stay of the parts are united by the text's SHA-256.

Null is read as the empty text.  A null ``doc_id`` stays only where a group has
no other; of repeated rows one stays.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.texts import ascii_lower
from daybook.session import checkpoint_dir

# Copies of one text that hold more than this share of all bytes are dealt to
# several tasks.  Fewer texts than its inverse can, so their list is small.
LARGE_SHARE = 1e-4
# Smaller groups always stay together.
LEAST_BYTES = 1 << 20
# What a row takes besides its text.
ROW_BYTES = 32
# Letters of a text's beginning by which it is sorted first.
BEGINNING = 32


def copy_groups(docs: DataFrame, keep_largest: bool = False, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every document.

    ``keep_id`` is the smallest ``doc_id`` of the document's group, or the largest
    with ``keep_largest``.
    """
    checkpoint_dir(docs.sparkSession)
    content = ascii_lower(F.coalesce("text", F.lit("")))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    rows = docs.select(
        "doc_id", content.alias("content"), F.xxhash64(content).alias("hash"), size.cast("long").alias("bytes")
    )

    sizes = rows.select("hash", "bytes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    most = max(int(total * LARGE_SHARE), least_bytes)
    large = (
        sizes.groupBy("hash").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > most)
        .select("hash", F.ceil(F.col("bytes") / most).alias("parts")).checkpoint()
    )

    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts") + 1, F.lit(0))
    ordered = (
        rows.drop("bytes").join(F.broadcast(large), "hash", "left")
        .select("doc_id", F.left("content", F.lit(BEGINNING)).alias("begins"), "hash", "content", part.alias("part"))
        .repartitionByRange("begins", "hash", "part")
    )
    by_id = F.desc_nulls_last("doc_id") if keep_largest else F.asc_nulls_last("doc_id")
    equal = Window.partitionBy("begins", "hash", "part", "content").orderBy(by_id)
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = ordered.select(
        "doc_id", "part",
        F.first("doc_id").over(whole).alias("keep_id"),
        F.count("*").over(whole).alias("group_size"),
        (F.row_number().over(equal) == 1).alias("kept"),
        F.sha2("content", 256).alias("text_sha256"),
    ).checkpoint()

    best = F.max("keep_id") if keep_largest else F.min("keep_id")
    united = (
        compared.where("part > 0 and kept").groupBy("text_sha256")
        .agg(best.alias("best"), F.sum("group_size").alias("size"))
    )
    in_parts = F.col("size").isNotNull()
    return compared.join(F.broadcast(united), "text_sha256", "left").select(
        "doc_id",
        F.when(in_parts, F.col("best")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"),
        (F.col("kept") & (~in_parts | F.col("keep_id").eqNullSafe(F.col("best")))).alias("kept"),
        "text_sha256",
    )
