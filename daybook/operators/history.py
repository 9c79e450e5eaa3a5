"""Every version of a respondent's record, with the time it was in force."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.deliveries import merge_versions
from daybook.spec import ID_COLUMN

VERSION_COLUMNS = ["valid_from", "valid_to", "source_file", "source_line"]


def respondent_history(snapshot: DataFrame, records: DataFrame, layout: Sequence[str]) -> DataFrame:
    """The layout's columns of each version, and :data:`VERSION_COLUMNS`.

    A respondent's first version is the row in ``snapshot``, in force since ever
    (``valid_from`` is null).  Each time at which valid records of the respondent arrived
    starts another one, which holds until just before the next.  Of records that arrived
    together the one with the greatest file name and then line number counts.  Records
    without an arrival time were never in force and have no version.
    """
    values = [c for c in layout if c != ID_COLUMN]
    first = merge_versions(snapshot.select(*layout), records.limit(0), values)
    return _with_intervals(first.select(*layout), records, layout)


def extended_history(history: DataFrame, records: DataFrame, layout: Sequence[str]) -> DataFrame:
    """``history`` with further records, which may be late, out of order or there already."""
    delivered = F.col("source_file").isNotNull()
    known = history.where(delivered).select(
        *layout, F.col("source_file").alias("file_name"), F.col("source_line").alias("line_no"),
        F.col("valid_from").alias("received_at"),
    )
    return _with_intervals(history.where(~delivered).select(*layout), known.unionByName(records), layout)


def survey_as_of(history: DataFrame, time: datetime, layout: Sequence[str]) -> DataFrame:
    """The survey table as it was at ``time``: one row per respondent known by then."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(time))
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time)))).select(*layout)


def _with_intervals(first: DataFrame, records: DataFrame, layout: Sequence[str]) -> DataFrame:
    values = [c for c in layout if c != ID_COLUMN]
    chosen = (
        records.where(F.col("received_at").isNotNull())
        .groupBy(ID_COLUMN, F.col("received_at").alias("valid_from"))
        .agg(F.max(F.struct("file_name", "line_no", *values)).alias("_v"))
    )
    following = F.lead("valid_from").over(Window.partitionBy(ID_COLUMN).orderBy("valid_from"))
    later = chosen.withColumn("valid_to", following).select(
        ID_COLUMN, *[F.col(f"_v.{c}") for c in values], "valid_from", "valid_to",
        F.col("_v.file_name").alias("source_file"), F.col("_v.line_no").alias("source_line"),
    )
    # Only the times of the deliveries meet the wide survey rows.
    ends = records.groupBy(ID_COLUMN).agg(F.min("received_at").alias("valid_to"))
    begin = first.join(ends, ID_COLUMN, "left").select(
        *layout, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to",
        F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("bigint").alias("source_line"),
    )
    return begin.unionByName(later).select(*layout, *VERSION_COLUMNS)
