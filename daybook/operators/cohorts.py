"""Cohort reports over the respondent summary.

All reports aggregate respondent rows with Spark's partial (map-side) hash
aggregation, so at most one row per group and task crosses the shuffle; a
hot cohort costs no more than a cold one.  Means are always computed from
rows, never by averaging other means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions import exact_mean_hours, round_half_up, weighted_mean, whole_minutes
from daybook.operators.summary import summary_typed
from daybook.spec import LABEL_COLUMNS, MEASURE_COLUMNS, SUMMARY_SCHEMA

# SQL form of the cohort report; ``{summary}`` is bound to a DataFrame so
# no view is left in the session.  Hours are whole minutes / 60, so means
# are taken over integer minutes and rounded half up on the exact value.
COHORT_REPORT_SQL = """
SELECT working, sex, age,
       round(try_divide(sum(CAST(round(primaryNeeds * 60) AS BIGINT)), count(primaryNeeds)) / 60, 1)
         AS primaryNeeds,
       round(try_divide(sum(CAST(round(work * 60) AS BIGINT)), count(work)) / 60, 1) AS work,
       round(try_divide(sum(CAST(round(other * 60) AS BIGINT)), count(other)) / 60, 1) AS other
FROM {summary}
GROUP BY working, sex, age
ORDER BY working, sex, age
"""

# The same query against a view the caller names.
COHORT_REPORT_VIEW_SQL = """
SELECT working, sex, age,
       round(try_divide(sum(CAST(round(primaryNeeds * 60) AS BIGINT)), count(primaryNeeds)) / 60, 1)
         AS primaryNeeds,
       round(try_divide(sum(CAST(round(work * 60) AS BIGINT)), count(work)) / 60, 1) AS work,
       round(try_divide(sum(CAST(round(other * 60) AS BIGINT)), count(other)) / 60, 1) AS other
FROM IDENTIFIER(:view_name)
GROUP BY working, sex, age
ORDER BY working, sex, age
"""


def _mean_columns(measures: Sequence[str], rounded: bool, scale: int = 1) -> list[Column]:
    out = []
    for m in measures:
        c = exact_mean_hours(F.col(m))
        out.append((round_half_up(c, scale) if rounded else c).alias(m))
    return out


def cohort_means(
    summary: DataFrame,
    keys: Sequence[str] = LABEL_COLUMNS,
    measures: Sequence[str] = MEASURE_COLUMNS,
    rounded: bool = True,
    respondents: bool = False,
    order: bool = True,
) -> DataFrame:
    """Mean of each measure per group of ``keys`` (nulls skipped).

    With ``rounded`` the mean is rounded half up to one decimal, once, after
    averaging.  With ``respondents`` a bigint row count per group is added
    after the keys.  With ``order`` rows are sorted by the keys.
    """
    aggs = ([F.count(F.lit(1)).alias("respondents")] if respondents else []) + _mean_columns(
        measures, rounded
    )
    out = summary.groupBy(*keys).agg(*aggs) if keys else summary.agg(*aggs)
    return out.orderBy(*keys) if (order and keys) else out


def cohort_report(summary: DataFrame) -> DataFrame:
    """Rounded mean hours per (working, sex, age), sorted by the labels."""
    return cohort_means(summary)


def cohort_report_sql(spark: SparkSession, summary: DataFrame) -> DataFrame:
    """The cohort report through SQL; the summary is bound without a view."""
    return spark.sql(COHORT_REPORT_SQL, summary=summary)


def cohort_report_view(spark: SparkSession, summary: DataFrame, view_name: str) -> DataFrame:
    """Register the summary under ``view_name`` and query that view by name.

    Only the named view is created or replaced; other views are untouched.
    """
    summary.createOrReplaceTempView(view_name)
    return spark.sql(COHORT_REPORT_VIEW_SQL, args={"view_name": view_name})


def cohort_report_typed(summary: DataFrame) -> DataFrame:
    """Cohort report over schema-checked records.

    The summary is bound to the record schema first (failing on a missing or
    mistyped column), grouped by a struct key, and mapped back to the record
    schema with null measures skipped like the untyped report.
    """
    typed = summary_typed(summary)
    grouped = typed.groupBy(F.struct(*LABEL_COLUMNS).alias("key")).agg(
        *_mean_columns(MEASURE_COLUMNS, rounded=True)
    )
    records = grouped.select("key.*", *MEASURE_COLUMNS)
    return summary_typed(records).orderBy(*LABEL_COLUMNS)


def means_by(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unrounded means with a respondent count, grouped by ``keys`` (may be empty)."""
    return cohort_means(summary, keys, rounded=False, respondents=True)


def cohort_means_rollup(summary: DataFrame) -> DataFrame:
    """Means for every grouping set of (working, sex, age), the total included.

    ``level`` is the number of labels grouped; labels outside the grouping
    set are null.  Rows are first reduced to sums and counts per cohort, so
    that ``cube`` multiplies a dozen rows and not the whole table.
    """
    cohorts = summary.groupBy(*LABEL_COLUMNS).agg(
        F.count(F.lit(1)).alias("respondents"),
        *[F.sum(whole_minutes(F.col(m))).alias(f"{m}_sum") for m in MEASURE_COLUMNS],
        *[F.count(m).alias(f"{m}_n") for m in MEASURE_COLUMNS],
    )
    means = {
        m: F.try_divide(F.sum(f"{m}_sum").cast("double"), F.sum(f"{m}_n")) / F.lit(60) for m in MEASURE_COLUMNS
    }
    out = cohorts.cube(*LABEL_COLUMNS).agg(
        F.grouping_id(*LABEL_COLUMNS).alias("_gid"),
        F.sum("respondents").alias("respondents"),
        *[round_half_up(mean).alias(m) for m, mean in means.items()],
    )
    # grouping_id has one bit per label, set when the label is rolled up.
    level = F.lit(3) - (
        F.col("_gid").bitwiseAND(1).cast("int")
        + F.shiftright("_gid", 1).bitwiseAND(1).cast("int")
        + F.shiftright("_gid", 2).bitwiseAND(1).cast("int")
    )
    return out.select(
        level.cast("int").alias("level"), *LABEL_COLUMNS, "respondents", *MEASURE_COLUMNS
    ).orderBy(F.desc("level"), *LABEL_COLUMNS)


def cohort_sizes(summary_with_id: DataFrame) -> DataFrame:
    """Rows per cohort, distinct respondent ids, and non-null count per measure.

    One row per (cohort, id) is made first, which serves the distinct ids and
    all other counts alike; these are then added up per cohort.
    """
    per_id = summary_with_id.groupBy(*LABEL_COLUMNS, "tucaseid").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(m).alias(f"_{m}_n") for m in MEASURE_COLUMNS],
    )
    return (
        per_id.groupBy(*LABEL_COLUMNS)
        .agg(
            F.sum("_rows").cast("bigint").alias("respondents"),
            F.count("tucaseid").cast("bigint").alias("distinct_ids"),
            *[F.sum(f"_{m}_n").cast("bigint").alias(f"{m}_n") for m in MEASURE_COLUMNS],
        )
        .orderBy(*LABEL_COLUMNS)
    )


def cohort_means_by(summary: DataFrame, extra_key: Column | str, name: str) -> DataFrame:
    """Rounded cohort means per value of an extra key (year, day type, ...)."""
    key = (F.col(extra_key) if isinstance(extra_key, str) else extra_key).alias(name)
    keyed = summary.select(key, *LABEL_COLUMNS, *MEASURE_COLUMNS)
    return cohort_means(keyed, [name, *LABEL_COLUMNS], rounded=True, respondents=True)


def day_type(diary_day: Column) -> Column:
    """'weekend' for Sunday (1) and Saturday (7), 'weekday' for 2-6, else 'unknown'."""
    return (
        F.when(diary_day.isin(1, 7), F.lit("weekend"))
        .when(diary_day.between(2, 6), F.lit("weekday"))
        .otherwise(F.lit("unknown"))
    )


def weighted_means(summary_weighted: DataFrame, keys: Sequence[str], weight: str = "tufnwgtp") -> DataFrame:
    """Survey-weighted means per group; only rows with a positive weight count.

    Each measure is sum(w * v) / sum(w) over rows where v is not null;
    ``population`` is the sum of weights of the group's rows.
    """
    w = F.col(weight)
    rows = summary_weighted.where(w > 0)
    aggs = [
        F.count(F.lit(1)).alias("respondents"),
        F.sum(w).alias("population"),
        *[weighted_mean(F.col(m), w).alias(m) for m in MEASURE_COLUMNS],
    ]
    out = rows.groupBy(*keys).agg(*aggs) if keys else rows.agg(*aggs)
    return out.orderBy(*keys) if keys else out


def year_over_year_change(summary_by_year: DataFrame) -> DataFrame:
    """Change of each cohort's unrounded mean from its previous survey year.

    The per-year cohort means are tiny (years x 12 rows), so the window that
    finds the previous year works on aggregated rows only.
    """
    yearly = summary_by_year.where(F.col("tuyear").isNotNull())
    means = cohort_means(yearly, ["tuyear", *LABEL_COLUMNS], rounded=False, order=False)
    w = Window.partitionBy(*LABEL_COLUMNS).orderBy("tuyear")
    prev = {m: F.lag(m).over(w) for m in MEASURE_COLUMNS}
    return means.select(
        F.col("tuyear").cast("int").alias("tuyear"),
        *LABEL_COLUMNS,
        F.lag("tuyear").over(w).cast("int").alias("prev_year"),
        *[(F.col(m) - prev[m]).alias(f"{m}_change") for m in MEASURE_COLUMNS],
    ).orderBy("tuyear", *LABEL_COLUMNS)


def sex_gap_by_cohort(summary: DataFrame) -> DataFrame:
    """Men's minus women's mean hours per (working, age) where both sexes occur."""
    aggs = []
    for s in ("male", "female"):
        is_s = F.col("sex") == s
        aggs.append(F.count(F.when(is_s, F.lit(1))).alias(f"n_{s}"))
        for m in MEASURE_COLUMNS:
            aggs.append(exact_mean_hours(F.when(is_s, F.col(m))).alias(f"{m}_{s}"))
    per = summary.groupBy("working", "age").agg(*aggs)
    return (
        per.where((F.col("n_male") > 0) & (F.col("n_female") > 0))
        .select(
            "working",
            "age",
            *[(F.col(f"{m}_male") - F.col(f"{m}_female")).alias(f"{m}_gap") for m in MEASURE_COLUMNS],
        )
        .orderBy("working", "age")
    )


def cohort_quantiles_approx(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per cohort and measure from mergeable sketches.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    task, merged after the shuffle: its rank error is at most n / accuracy,
    and every value it returns is one of the inputs.
    """
    aggs = []
    for m in MEASURE_COLUMNS:
        aggs.append(F.count(m).alias(f"{m}__n"))
        aggs.append(F.percentile_approx(m, [0.25, 0.5, 0.75], accuracy).alias(f"{m}__q"))
    per = summary.groupBy(*LABEL_COLUMNS).agg(*aggs)
    long = per.select(
        *LABEL_COLUMNS,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.col(f"{m}__n").alias("n"),
                        F.col(f"{m}__q").alias("q"),
                    )
                    for m in MEASURE_COLUMNS
                ]
            )
        ).alias("r"),
    )
    return long.select(
        *LABEL_COLUMNS,
        F.col("r.measure").alias("measure"),
        F.col("r.n").cast("bigint").alias("n"),
        F.col("r.q")[0].alias("q25"),
        F.col("r.q")[1].alias("q50"),
        F.col("r.q")[2].alias("q75"),
    ).orderBy(*LABEL_COLUMNS, "measure")


__all__ = [
    "COHORT_REPORT_SQL",
    "COHORT_REPORT_VIEW_SQL",
    "SUMMARY_SCHEMA",
    "cohort_means",
    "cohort_means_by",
    "cohort_means_rollup",
    "cohort_quantiles_approx",
    "cohort_report",
    "cohort_report_sql",
    "cohort_report_typed",
    "cohort_report_view",
    "cohort_sizes",
    "day_type",
    "means_by",
    "sex_gap_by_cohort",
    "weighted_means",
    "year_over_year_change",
]
