"""Data-quality checks on the survey table and its summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions import age_label, sex_label, working_label
from daybook.spec import DEFAULT_SPEC, LABEL_COLUMNS, MEASURE_COLUMNS, SurveySpec

# A day is implausible when its three category totals add up to at most
# LOW_HOURS or at least HIGH_HOURS.
LOW_HOURS = 0.0
HIGH_HOURS = 24.1


def _total() -> F.Column:
    return F.expr(" + ".join(MEASURE_COLUMNS))


def daily_total_audit(summary: DataFrame) -> DataFrame:
    """Summary rows whose total hours are <= 0 or >= 24.1 (null totals pass).

    The total is tested as the only element of an array: the filter then adds
    up each row's activities once, not once for each bound.
    """
    outside = F.exists(F.array(_total()), lambda t: (t <= LOW_HOURS) | (t >= HIGH_HOURS))
    return summary.where(outside).withColumn("sumTimeUsagePerRow", _total())


def _audit_counts_columns() -> list:
    total = F.col("_total")
    return [
        F.count(F.lit(1)).alias("summary_rows"),
        F.count(F.when(total <= LOW_HOURS, 1)).alias("low_violations"),
        F.count(F.when(total >= HIGH_HOURS, 1)).alias("high_violations"),
        F.count(F.when(total.isNull(), 1)).alias("null_total_rows"),
    ]


def audit_counts(summary: DataFrame) -> DataFrame:
    """One row: summary rows, cohort rows, low/high violations and null totals.

    Everything comes from one pass over the summary: the number of cohort
    rows is the number of distinct label combinations, counted from the
    per-cohort partial aggregates.
    """
    per_cohort = (
        summary.withColumn("_total", _total())
        .groupBy(*LABEL_COLUMNS)
        .agg(*_audit_counts_columns())
    )
    return per_cohort.agg(
        F.coalesce(F.sum("summary_rows"), F.lit(0)).cast("bigint").alias("summary_rows"),
        F.count(F.lit(1)).cast("bigint").alias("cohort_rows"),
        F.coalesce(F.sum("low_violations"), F.lit(0)).cast("bigint").alias("low_violations"),
        F.coalesce(F.sum("high_violations"), F.lit(0)).cast("bigint").alias("high_violations"),
        F.coalesce(F.sum("null_total_rows"), F.lit(0)).cast("bigint").alias("null_total_rows"),
    )


def audit_by_cohort(summary: DataFrame) -> DataFrame:
    """Too-low, too-high and null-total days per cohort, with the violation share."""
    total = F.col("_total")
    return (
        summary.withColumn("_total", _total())
        .groupBy(*LABEL_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("respondents"),
            F.count(F.when(total <= LOW_HOURS, 1)).alias("low"),
            F.count(F.when(total >= HIGH_HOURS, 1)).alias("high"),
            F.count(F.when(total.isNull(), 1)).alias("null_total"),
        )
        .withColumn(
            "violation_share", (F.col("low") + F.col("high")).cast("double") / F.col("respondents")
        )
        .orderBy(*LABEL_COLUMNS)
    )


def row_fingerprint(df: DataFrame, columns: list[str] | None = None) -> F.Column:
    """128-bit fingerprint of a row's values, null-aware.

    Values are hashed as one array per column type plus an array of null
    flags (Spark's hashes skip nulls, so the flags keep their positions);
    two independently seeded 64-bit hashes make collisions negligible.  A
    few array arguments keep the generated code small for wide rows.
    """
    cols = columns if columns is not None else df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    groups: dict[str, list[str]] = {}
    for c in cols:
        groups.setdefault(types[c], []).append(c)
    parts = [F.array(*[F.col(c) for c in names]) for _, names in sorted(groups.items())]
    parts.append(F.array(*[F.col(c).isNull() for c in cols]))
    return F.struct(F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(1), *parts).alias("h2"))


def duplicate_respondents(survey: DataFrame, id_column: str = "tucaseid") -> DataFrame:
    """Ids carried by two or more rows, with copies and distinct versions.

    Versions compare all columns with null equal to null, through a row
    fingerprint, so only (id, fingerprint) pairs are shuffled, never whole
    rows.  Counting goes in two levels, (id, fingerprint) then id, each with
    map-side partial aggregation, so an id holding a large share of all rows
    is split across tasks instead of landing in one.
    """
    pairs = survey.select(F.col(id_column).alias("_id"), row_fingerprint(survey).alias("_fp"))
    versions = pairs.groupBy("_id", "_fp").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("_id")
        .agg(
            F.sum("_copies").cast("bigint").alias("copies"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
        )
        .where(F.col("copies") > 1)
        .select(
            F.col("_id").cast("bigint").alias("tucaseid"),
            "copies",
            "versions",
            (F.col("versions") > 1).alias("conflicting"),
        )
    )


def column_profile(survey: DataFrame) -> DataFrame:
    """Nulls, zeros, negatives, range, total and distinct values of every column.

    Rows are turned into (position, value) pairs inside the scan stage and
    counted per distinct pair with map-side partial aggregation; the shuffle
    is hashed on the pair, so no single column lands in one task.  Every
    statistic then follows from the (position, value, count) triples in a
    second, small aggregation.  Integral values stay integral, so large ids
    are compared exactly.
    """
    cols = survey.columns
    fractional = {
        f.name
        for f in survey.schema.fields
        if isinstance(f.dataType, (T.FloatType, T.DoubleType, T.DecimalType))
    }
    integral = [i for i, c in enumerate(cols) if c not in fractional]
    decimal = [i for i, c in enumerate(cols) if c in fractional]
    # Arrays of primitives explode far cheaper than arrays of structs.
    long = survey.select(
        F.posexplode(F.array(*[F.col(cols[i]).cast("bigint") for i in integral])).alias("k", "lv")
    ).select(
        F.element_at(F.array(*[F.lit(i + 1) for i in integral]), F.col("k") + 1).alias("position"),
        "lv",
        F.lit(None).cast("double").alias("dv"),
    )
    if decimal:
        long = long.unionByName(
            survey.select(
                F.posexplode(F.array(*[F.col(cols[i]).cast("double") for i in decimal])).alias("k", "dv")
            ).select(
                F.element_at(F.array(*[F.lit(i + 1) for i in decimal]), F.col("k") + 1).alias("position"),
                F.lit(None).cast("bigint").alias("lv"),
                "dv",
            )
        )
    pairs = long.groupBy("position", "lv", "dv").agg(F.count(F.lit(1)).alias("n"))
    v = F.coalesce(F.col("dv"), F.col("lv").cast("double"))
    n = F.col("n")
    per = pairs.groupBy("position").agg(
        F.sum(F.when(v.isNull(), n).otherwise(0)).alias("nulls"),
        F.sum(F.when(v == 0, n).otherwise(0)).alias("zeros"),
        F.sum(F.when(v < 0, n).otherwise(0)).alias("negatives"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.sum(v * n).alias("sum_value"),
        F.count(v).alias("distinct_values"),
    )
    spark = survey.sparkSession
    names = spark.createDataFrame(
        [(i + 1, c) for i, c in enumerate(cols)], "position int, column_name string"
    )
    zero = F.lit(0).cast("bigint")
    return (
        names.join(per, "position", "left")
        .select(
            F.col("position").cast("int").alias("position"),
            "column_name",
            F.coalesce(F.col("nulls").cast("bigint"), zero).alias("nulls"),
            F.coalesce(F.col("zeros").cast("bigint"), zero).alias("zeros"),
            F.coalesce(F.col("negatives").cast("bigint"), zero).alias("negatives"),
            "min_value",
            "max_value",
            "sum_value",
            F.coalesce(F.col("distinct_values").cast("bigint"), zero).alias("distinct_values"),
        )
        .orderBy("position")
    )


def label_code_frequencies(survey: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Frequency of each raw age, status and sex code with the label it gets.

    Codes are counted per field with partial aggregation; labels are then
    computed on the few distinct codes.  Status codes outside the kept range
    (or null) are labelled 'excluded'.
    """
    fields = [spec.age_column, spec.status_column, spec.sex_column]
    long = survey.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("field"), F.col(f).cast("int").alias("code"))
                    for f in fields
                ]
            )
        ).alias("p")
    ).select("p.field", "p.code")
    counts = long.groupBy("field", "code").agg(F.count(F.lit(1)).alias("rows"))
    code = F.col("code")
    label = (
        F.when(
            F.col("field") == spec.status_column,
            F.when(code.isNull() | (code > spec.labels.max_status), F.lit("excluded")).otherwise(
                working_label(code, spec.labels)
            ),
        )
        .when(F.col("field") == spec.sex_column, sex_label(code, spec.labels))
        .otherwise(age_label(code, spec.labels))
    )
    return counts.select(
        "field", "code", F.col("rows").cast("bigint").alias("rows"), label.alias("label")
    ).orderBy("field", "code")


def distinct_respondents_approx(survey: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an approximate distinct id count per survey year.

    HyperLogLog++ sketches (``approx_count_distinct``) are built per task and
    merged after the shuffle, so memory per group is fixed whatever its
    size; with ``rsd`` = 1 % the estimate is typically within 2-3 %, and
    small groups are estimated by linear counting, which is near exact.
    """
    return (
        survey.groupBy(F.col("tuyear").cast("int").alias("tuyear"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("tucaseid", rsd).alias("approx_ids"),
        )
        .select("tuyear", F.col("rows").cast("bigint"), F.col("approx_ids").cast("bigint"))
        .orderBy("tuyear")
    )


__all__ = [
    "HIGH_HOURS",
    "LOW_HOURS",
    "audit_by_cohort",
    "audit_counts",
    "column_profile",
    "daily_total_audit",
    "distinct_respondents_approx",
    "duplicate_respondents",
    "label_code_frequencies",
    "row_fingerprint",
]
