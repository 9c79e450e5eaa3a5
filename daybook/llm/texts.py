"""What several operators need to work on columns of texts."""

from __future__ import annotations

import string

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case and all other characters as they are."""
    plain = F.length(text) == F.octet_length(text)  # ASCII only, where lower() does the same, faster
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def tune_for_long_texts(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python workers in small batches, so that these hold few of them at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
