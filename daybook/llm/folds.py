"""Held-out folds and bounded training samples of a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# The sample is small, but what is done with its texts may not be.
SAMPLE_PARTS = 32


def held_out(doc_id: Column) -> Column:
    """Whether a document is held out of training; one in four is.  A null id isn't."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def piece(text: Column, max_chars: int) -> Column:
    """Up to ``max_chars`` characters in a row of a text, from a place drawn by its hash."""
    spare = F.length(text) - max_chars
    return F.when(spare <= 0, text).otherwise(
        F.substring(text, F.pmod(F.xxhash64(text), spare + 1).cast("int") + 1, F.lit(max_chars))
    )


def sample_texts(docs: DataFrame, group: str, rows: int, max_chars: int) -> DataFrame:
    """``group, text``: about ``rows`` distinct texts of each value of a column, or all if it has fewer.

    Of longer texts a piece of ``max_chars`` characters is taken.  Texts are drawn by holding
    their hash to a limit, so nothing is ranked and copies of a text count once.
    """
    drawn = docs.where(F.col(group).isNotNull() & (F.length("text") > 0)).select(
        group, "text", F.xxhash64("text").alias("draw")
    )
    share = F.least(rows / F.approx_count_distinct("draw"), F.lit(1.0))
    limits = drawn.groupBy(group).agg(((share - 0.5) * 2.0**64).alias("limit"))
    low = drawn.join(F.broadcast(limits), group).where(F.col("draw") <= F.col("limit"))
    return (
        low.select(group, piece(F.col("text"), max_chars).alias("text"), "draw")
        .repartition(SAMPLE_PARTS, "draw").dropDuplicates([group, "draw"]).select(group, "text")
    )


def sample_per_class(
    docs: DataFrame, labels: DataFrame, label: str, classes: list, rows: int, max_chars: int
) -> DataFrame:
    """Up to ``rows`` documents of each class with their labels, drawn by a hash of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``.
    The result holds at most ``rows * len(classes)`` texts of up to ``max_chars``
    characters each, so it may be collected; of longer texts a piece is taken.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = None
    for value in classes:
        of_class = (
            labels.where((F.col(label) == value) & F.col("doc_id").isNotNull())
            .select("doc_id", label).distinct().orderBy(*order).limit(rows)
        )
        chosen = of_class if chosen is None else chosen.unionByName(of_class)
    texts = docs.where(F.length("text") > 0).select("doc_id", piece(F.col("text"), max_chars).alias("text"))
    return (
        texts.join(F.broadcast(chosen), "doc_id")
        .orderBy(*order, "text").limit(rows * len(classes))
    )
