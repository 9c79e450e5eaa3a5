"""Respondent summary: labels and category totals per respondent day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions import (
    age_label,
    employable,
    hours,
    null_propagating_sum,
    sex_label,
    working_label,
)
from daybook.operators.classify import CategoryRules, Classification
from daybook.spec import DEFAULT_SPEC, LABEL_COLUMNS, SUMMARY_SCHEMA, SurveySpec, is_activity


def classify_table(df: DataFrame, rules: CategoryRules) -> Classification:
    """Classify the table's own columns (not a fixed name list).

    Raises ``ValueError`` naming any category that matches no column, since a
    total over no columns is meaningless.
    """
    return rules.classify(df.columns).require_columns()


def label_columns(spec: SurveySpec = DEFAULT_SPEC) -> list:
    return [
        working_label(spec.status_column, spec.labels).alias("working"),
        sex_label(spec.sex_column, spec.labels).alias("sex"),
        age_label(spec.age_column, spec.labels).alias("age"),
    ]


def measure_columns(classification: Classification, spec: SurveySpec = DEFAULT_SPEC) -> list:
    """One hours column per category: minutes summed (null if any is null) / 60."""
    return [
        hours(null_propagating_sum(cols), spec.minutes_per_unit).alias(cat)
        for cat, cols in classification.categories.items()
    ]


def respondent_summary(
    df: DataFrame,
    classification: Classification,
    spec: SurveySpec = DEFAULT_SPEC,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Labels and category hours for every employable respondent day.

    The filter is applied first so it reaches the scan; the projection is a
    single ``select`` whose sums only read the activity columns they need.
    ``keep`` carries extra descriptor columns (year, weight, ...) through.
    """
    return df.where(employable(spec.status_column, spec.labels)).select(
        *[F.col(k) for k in keep], *label_columns(spec), *measure_columns(classification, spec)
    )


def summary_typed(summary: DataFrame) -> DataFrame:
    """Bind a summary to :data:`SUMMARY_SCHEMA` by column name.

    Fails with ``ValueError`` naming the column when a record column is
    missing (rather than filling it with nulls) or has a type that cannot be
    widened to the record's type without loss.
    """
    present = {f.name: f.dataType for f in summary.schema.fields}
    for field in SUMMARY_SCHEMA.fields:
        if field.name not in present:
            raise ValueError(f"summary has no column {field.name!r}")
        have = present[field.name]
        if isinstance(field.dataType, T.StringType):
            ok = isinstance(have, T.StringType)
        else:
            ok = isinstance(have, (T.ByteType, T.ShortType, T.IntegerType, T.FloatType, T.DoubleType))
        if not ok:
            raise ValueError(
                f"column {field.name!r} of type {have.simpleString()} cannot be read as "
                f"{field.dataType.simpleString()}"
            )
    return summary.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SUMMARY_SCHEMA.fields]
    )


def respondent_category_minutes(df: DataFrame, classification: Classification) -> DataFrame:
    """Per row: minutes per category, in unmatched activity codes and in total.

    No filter; every input row gives one output row.  Each sum is null when
    any field it adds is null.
    """
    unmatched = [c for c in classification.unmatched if is_activity(c)]
    activities = [c for c in df.columns if is_activity(c)]
    cols = [F.col("tucaseid").cast("bigint").alias("tucaseid")]
    for cat, names in classification.categories.items():
        cols.append(null_propagating_sum(names).alias(f"{cat}_min"))
    cols.append(
        (null_propagating_sum(unmatched) if unmatched else F.lit(0).cast("bigint")).alias(
            "unmatched_min"
        )
    )
    cols.append(null_propagating_sum(activities).alias("total_min"))
    return df.select(*cols)


__all__ = [
    "LABEL_COLUMNS",
    "classify_table",
    "label_columns",
    "measure_columns",
    "respondent_category_minutes",
    "respondent_summary",
    "summary_typed",
]
