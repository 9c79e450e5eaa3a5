"""Drill-down below the three categories: statistics per activity column.

Wide rows are turned into (activity, minutes) pairs with ``explode`` inside
the scan stage, and the pairs feed a partial hash aggregation right away, so
only one partial row per (group, activity) and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.classify import CategoryRules, Classification
from daybook.operators.summary import label_columns
from daybook.functions import employable
from daybook.functions.measures import cells
from daybook.spec import DEFAULT_SPEC, LABEL_COLUMNS, SurveySpec, is_activity


def activity_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if is_activity(c)]


def _long(df: DataFrame, key_cols: list, activities: list[str]) -> DataFrame:
    """(keys..., activity, minutes) for every row and activity column.

    The minutes are exploded as an array of primitives (cheap), and the
    activity name is looked up from the position afterwards.
    """
    exploded = df.select(
        *key_cols,
        F.posexplode(F.array(*[F.col(a).cast("bigint") for a in activities])).alias("_k", "minutes"),
    )
    return exploded.select(*key_cols, "_k", "minutes")


def _name_of(k: str, activities: list[str]):
    return F.element_at(F.array(*[F.lit(a) for a in activities]), F.col(k) + 1)


def _category_lookup(classification: Classification, activities: list[str]):
    """Column mapping an activity name to its category (null if unmatched)."""
    expr = None
    for cat, cols in classification.categories.items():
        members = [c for c in cols if c in activities]
        if not members:
            continue
        cond = F.col("activity").isin(*members)
        expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
    return expr if expr is not None else F.lit(None).cast("string")


LONG_SCHEMA = "tucaseid long, activity string, category string, minutes int, tuyear int"


def long_table(survey: DataFrame, rules: CategoryRules) -> DataFrame:
    """One row per survey row and activity with minutes other than 0; missing minutes stay null.

    Zeros are left out before rows are made of the columns.  Rows are dealt by survey
    year, large years to several tasks, so that a table stored by year has few files.
    """
    names = activity_columns(survey)
    matches = [rules.match(a) for a in names]
    days = survey.withColumn("tuyear", F.col("tuyear").cast("int"))
    reported = cells(days, ["tucaseid", "tuyear"], names, "int").where(F.col("value").isNull() | (F.col("value") != 0))
    return reported.hint("rebalance", "tuyear").select(
        "tucaseid",
        F.get(F.array(*map(F.lit, names)), F.col("k")).alias("activity"),
        F.get(F.array(*(F.lit(m and m.category) for m in matches)), F.col("k")).cast("string").alias("category"),
        F.col("value").alias("minutes"), "tuyear",
    )


def mean_minutes_by_weekday(survey: DataFrame) -> DataFrame:
    """``tudiaryday, activity, mean_minutes``: mean of the reported minutes on each diary day."""
    names = activity_columns(survey)
    means = survey.groupBy(F.col("tudiaryday").cast("int").alias("tudiaryday")).agg(
        F.array(*(F.avg(a) for a in names)).alias("means")
    )
    return means.select("tudiaryday", F.posexplode("means").alias("k", "mean_minutes")).select(
        "tudiaryday", F.get(F.array(*map(F.lit, names)), F.col("k")).alias("activity"), "mean_minutes"
    )


def activity_means_by_cohort(
    survey: DataFrame, classification: Classification, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Mean minutes and participation per cohort and activity column.

    Rows of employable respondents only; ``respondents`` counts the cohort's
    rows, ``mean_minutes`` averages non-null values and ``participation`` is
    the share of non-null values above zero.
    """
    acts = activity_columns(survey)
    rows = survey.where(employable(spec.status_column, spec.labels)).select(
        *label_columns(spec), *acts
    )
    long = _long(rows, list(LABEL_COLUMNS), acts)
    per = long.groupBy(*LABEL_COLUMNS, "_k").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.avg("minutes").alias("mean_minutes"),
        F.count("minutes").alias("_reported"),
        F.count(F.when(F.col("minutes") > 0, 1)).alias("_participants"),
    )
    named = per.withColumn("activity", _name_of("_k", acts))
    return named.select(
        *LABEL_COLUMNS,
        "activity",
        _category_lookup(classification, acts).alias("category"),
        F.col("respondents").cast("bigint").alias("respondents"),
        "mean_minutes",
        F.when(F.col("_reported") > 0, F.col("_participants") / F.col("_reported")).alias(
            "participation"
        ),
    )


def top_activities_by_cohort(activity_means: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` activities with the highest mean minutes per cohort.

    Ties go to the activity name in ascending order; null means are never
    ranked.  The window runs over the per-cohort aggregates only.
    """
    w = Window.partitionBy(*LABEL_COLUMNS).orderBy(F.desc("mean_minutes"), F.asc("activity"))
    return (
        activity_means.where(F.col("mean_minutes").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*LABEL_COLUMNS, F.col("rank").cast("int").alias("rank"), "activity", "mean_minutes")
        .orderBy(*LABEL_COLUMNS, "rank")
    )


def activity_participation(survey: DataFrame) -> DataFrame:
    """For every activity column: reporting rows, participants and mean minutes."""
    acts = activity_columns(survey)
    long = _long(survey.select(*acts), [], acts)
    m = F.col("minutes")
    per = long.groupBy("_k").agg(
        F.count(m).alias("reported"),
        F.count(F.when(m > 0, 1)).alias("participants"),
        F.avg(m).alias("mean_minutes"),
        F.avg(F.when(m > 0, m)).alias("mean_when_done"),
        F.sum(m).alias("total_minutes"),
    )
    return per.withColumn("activity", _name_of("_k", acts)).select(
        "activity",
        F.col("reported").cast("bigint"),
        F.col("participants").cast("bigint"),
        F.when(F.col("reported") > 0, F.col("participants") / F.col("reported")).alias(
            "participation"
        ),
        "mean_minutes",
        "mean_when_done",
        F.col("total_minutes").cast("bigint"),
    ).orderBy("activity")


def _sum_skipping_nulls(cols: list[str]):
    if not cols:
        return F.lit(0).cast("bigint")
    return F.aggregate(
        F.array(*[F.col(c).cast("bigint") for c in cols]),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("bigint")),
    )


def unmatched_minutes(survey: DataFrame, classification: Classification) -> DataFrame:
    """Per survey year, diary minutes in activity codes no rule covers."""
    acts = activity_columns(survey)
    unmatched = [c for c in classification.unmatched if is_activity(c)]
    any_unmatched = (
        F.exists(F.array(*[F.col(c) for c in unmatched]), lambda x: x > 0)
        if unmatched
        else F.lit(False)
    )
    per_row = survey.select(
        F.col("tuyear").cast("int").alias("tuyear"),
        F.coalesce(any_unmatched, F.lit(False)).alias("_any"),
        _sum_skipping_nulls(unmatched).alias("_unmatched"),
        _sum_skipping_nulls(acts).alias("_all"),
    )
    per = per_row.groupBy("tuyear").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_any"), 1)).alias("rows_with_unmatched"),
        F.sum("_unmatched").alias("unmatched_minutes"),
        F.sum("_all").alias("all_minutes"),
    )
    return per.select(
        "tuyear",
        F.col("rows").cast("bigint"),
        F.col("rows_with_unmatched").cast("bigint"),
        F.col("unmatched_minutes").cast("bigint"),
        F.col("all_minutes").cast("bigint"),
        F.when(F.col("all_minutes") != 0, F.col("unmatched_minutes") / F.col("all_minutes")).alias(
            "unmatched_share"
        ),
    ).orderBy("tuyear")
