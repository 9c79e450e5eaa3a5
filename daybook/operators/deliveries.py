"""Reports and merges over delivered survey lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.quality import row_fingerprint
from daybook.sources.delivery import header_checks
from daybook.spec import ID_COLUMN


def delivery_header_check(lines: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Each delivered file's header compared with the expected layout."""
    return header_checks(lines, layout).select(
        "file_name",
        "header_ok",
        "catalogue_order",
        "upper_case",
        "crlf",
        "missing",
        "unexpected",
        "repeated",
    )


def _distinct_per(df: DataFrame, key: str | Sequence[str], distinct_col: str, out: str) -> DataFrame:
    """Exact distinct count of ``distinct_col`` per key, in two skew-proof levels."""
    keys = [key] if isinstance(key, str) else list(key)
    return (
        df.where(F.col(distinct_col).isNotNull())
        .groupBy(*keys, distinct_col)
        .agg(F.lit(1).alias("_one"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias(out))
    )


def ingest_report(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per file: arrival time, data lines, valid and quarantined lines, distinct ids.

    ``verdicts`` has file_name, is_valid and tucaseid per data line.  Files
    with a header but no data line report zeros.
    """
    files = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    counts = verdicts.groupBy("file_name").agg(
        F.count("*").alias("data_lines"),
        F.count(F.when(F.col("is_valid"), 1)).alias("valid_lines"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("quarantined_lines"),
        F.countDistinct(F.when(F.col("is_valid"), F.col(ID_COLUMN))).alias("distinct_ids"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        files.join(counts, "file_name", "left")
        .select(
            "file_name",
            "received_at",
            F.coalesce(F.col("data_lines").cast("bigint"), zero).alias("data_lines"),
            F.coalesce(F.col("valid_lines").cast("bigint"), zero).alias("valid_lines"),
            F.coalesce(F.col("quarantined_lines").cast("bigint"), zero).alias("quarantined_lines"),
            F.coalesce("distinct_ids", zero).alias("distinct_ids"),
        )
        .orderBy("file_name")
    )


def interview_months(tucaseid: Column) -> Column:
    """Interview year * 12 + month from digits 1-4 and 5-6 of the id; null if it is shorter."""
    s = tucaseid.cast("string")
    return F.substring(s, 1, 4).try_cast("int") * 12 + F.substring(s, 5, 2).try_cast("int")


def interview_month(tucaseid: Column) -> Column:
    """The id's first six digits as a number: year * 100 + month."""
    return F.substring(tucaseid.cast("string"), 1, 6).cast("int")


def utc_months(ts: Column) -> Column:
    """Year * 12 + month of a timestamp read in UTC, whatever the session zone."""
    wall = F.to_utc_timestamp(ts, F.current_timezone())
    return F.year(wall) * 12 + F.month(wall)


def late_arrivals(verdicts_with_time: DataFrame) -> DataFrame:
    """Valid lines per lateness in months, with distinct ids and files.

    Lines whose id is too short to hold a month count under null.
    """
    valid = verdicts_with_time.where("is_valid").select(
        (utc_months(F.col("received_at")) - interview_months(F.col(ID_COLUMN)))
        .cast("int")
        .alias("months_late"),
        ID_COLUMN,
        "file_name",
    )
    return (
        valid.groupBy("months_late")
        .agg(
            F.count("*").alias("lines"),
            F.countDistinct(ID_COLUMN).alias("distinct_ids"),
            F.countDistinct("file_name").alias("files"),
        )
        .orderBy("months_late")
    )


def quarantine_reasons(verdicts: DataFrame) -> DataFrame:
    """Invalid lines per delivered file and reason."""
    return (
        verdicts.where(~F.col("is_valid")).groupBy("file_name", "reason")
        .agg(F.count("*").alias("lines")).orderBy("file_name", "reason")
    )


def monthly_intake(valid: DataFrame) -> DataFrame:
    """Valid lines and distinct ids per interview month (batch form)."""
    keyed = valid.select(interview_month(F.col(ID_COLUMN)).alias("interview_month"), ID_COLUMN)
    lines = keyed.groupBy("interview_month").agg(F.count(F.lit(1)).cast("bigint").alias("valid_lines"))
    ids = _distinct_per(keyed, "interview_month", ID_COLUMN, "distinct_ids")
    return lines.join(ids, "interview_month", "left").orderBy("interview_month")


def merge_versions(
    snapshot: DataFrame,
    records: DataFrame,
    values: dict[str, Column] | Sequence[str] = (),
) -> DataFrame:
    """One version per respondent id: the latest valid delivery, else the snapshot.

    Snapshot rows and delivered records are unioned and reduced per id with
    ``max`` over a version struct: deliveries beat the snapshot, then the
    latest ``received_at``, the greater ``file_name`` and the greater
    ``line_no``.  Between differing snapshot rows a hash of the whole row
    decides: no value is favoured, and all results drawn from one table choose
    the same row.  ``max`` is partially aggregated, so exact copies and
    hot ids collapse map-side before the shuffle, and only ``values`` (named
    columns, or expressions computed per row before the shuffle) travel with
    the key, never more of the wide row than a caller needs.

    Output: tucaseid, the ``values`` columns, source_file, source_line,
    in_snapshot, replaced, versions (valid delivery lines for the id).
    """
    named = dict(values) if isinstance(values, dict) else {v: F.col(v) for v in values}
    names = list(named)
    carried = [c.alias(f"v{i}") for i, c in enumerate(named.values())]

    def side(df: DataFrame, priority: int, delivered: bool) -> DataFrame:
        return df.select(
            F.col(ID_COLUMN).cast("bigint").alias(ID_COLUMN),
            F.struct(
                F.lit(priority).alias("priority"),
                (F.col("received_at") if delivered else F.lit(None).cast("timestamp")).alias("received_at"),
                (F.col("file_name") if delivered else F.lit(None).cast("string")).alias("file_name"),
                (F.col("line_no").cast("bigint") if delivered else F.lit(None).cast("bigint")).alias("line_no"),
                (F.lit(0).cast("bigint") if delivered or not carried else row_fingerprint(df)["h1"]).alias("row_hash"),
                *carried,
            ).alias("_k"),
            F.lit(priority).alias("_priority"),
        )

    both = side(snapshot, 0, False).unionByName(side(records, 1, True))
    merged = both.groupBy(ID_COLUMN).agg(
        F.max("_k").alias("_k"),
        F.sum("_priority").cast("bigint").alias("versions"),
        F.min("_priority").alias("_min_priority"),
    )
    delivered = F.col("_k.priority") == 1
    return merged.select(
        ID_COLUMN,
        *[F.col(f"_k.v{i}").alias(n) for i, n in enumerate(names)],
        F.when(delivered, F.col("_k.file_name")).alias("source_file"),
        F.when(delivered, F.col("_k.line_no")).alias("source_line"),
        (F.col("_min_priority") == 0).alias("in_snapshot"),
        ((F.col("_min_priority") == 0) & delivered).alias("replaced"),
        "versions",
    )


def upsert_summary(merged: DataFrame) -> DataFrame:
    """tucaseid, source_file, source_line, replaced, versions per merged id."""
    return merged.select(
        F.col(ID_COLUMN).cast("bigint").alias(ID_COLUMN),
        "source_file",
        F.col("source_line").cast("bigint").alias("source_line"),
        "replaced",
        "versions",
    )
