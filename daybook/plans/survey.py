"""Survey-table jobs: summaries and cohort reports from a tables folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import activities, cohorts, estimates
from daybook.operators.classify import CategoryRules, Classification
from daybook.operators.effects import adjusted_effects
from daybook.operators.imputation import completed_survey, distinct_days, fill_missing_minutes
from daybook.operators.summary import classify_table, respondent_summary
from daybook.operators.together import activities_done_together
from daybook.session import scratch_dir, tune_for_wide_rows
from daybook.sources.batches import current_table, replace_table
from daybook.sources.csv import read_survey_csv_declared
from daybook.sources.delivery import layout_from_catalog
from daybook.sources.tables import read_table
from daybook.spec import DEFAULT_SPEC, SurveySpec

SURVEY = "diary_summary"
RULES = "category_rules"
CATALOG = "column_catalog"
LINES = "diary_lines"


def load_survey(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Classification]:
    """The survey table and its column classification by the folder's rules."""
    tune_for_wide_rows(spark)
    survey = read_table(spark, tables_dir, SURVEY)
    rules = CategoryRules.from_table(read_table(spark, tables_dir, RULES))
    return survey, classify_table(survey, rules)


def survey_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey table, with the session tuned for its wide rows."""
    tune_for_wide_rows(spark)
    return read_table(spark, tables_dir, SURVEY)


def summary_of(
    spark: SparkSession,
    tables_dir: str,
    keep: Sequence[str] = (),
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    survey, classification = load_survey(spark, tables_dir)
    return respondent_summary(survey, classification, spec, keep=keep)


def respondent_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels and category hours of every employable respondent day."""
    return summary_of(spark, tables_dir)


def summary_typed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The respondent summary bound to the fixed record schema."""
    from daybook.operators.summary import summary_typed

    return summary_typed(summary_of(spark, tables_dir))


def cohort_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole survey job: classify, summarise, report cohort means in order."""
    return cohorts.cohort_report(summary_of(spark, tables_dir))


def cohort_report_from_csv(
    spark: SparkSession, csv_path: str, tables_dir: str
) -> tuple[DataFrame, list[str]]:
    """Cohort report of a survey CSV file, and the columns that belong to no category.

    The file is read in one pass with the columns that the folder's catalogue
    declares; another header or a malformed record fails the job.
    """
    tune_for_wide_rows(spark)
    names = layout_from_catalog(read_table(spark, tables_dir, CATALOG))
    rules = CategoryRules.from_table(read_table(spark, tables_dir, RULES))
    survey = read_survey_csv_declared(spark, csv_path, names)
    classification = classify_table(survey, rules)
    return cohorts.cohort_report(respondent_summary(survey, classification)), classification.unmatched


def cohort_report_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort report through SQL, leaving no view behind."""
    return cohorts.cohort_report_sql(spark, summary_of(spark, tables_dir))


def cohort_report_view_job(
    spark: SparkSession, tables_dir: str, view_name: str = "respondent_summary"
) -> DataFrame:
    """Cohort report through SQL over a summary view named by the caller."""
    return cohorts.cohort_report_view(spark, summary_of(spark, tables_dir), view_name)


def cohort_report_typed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort report over schema-checked summary records."""
    return cohorts.cohort_report_typed(summary_of(spark, tables_dir))


def means_overall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily hours over all employable respondent days, from rows."""
    return cohorts.means_by(summary_of(spark, tables_dir), [])


def means_by_sex_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours of women and men."""
    return cohorts.means_by(summary_of(spark, tables_dir), ["sex"])


def means_by_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours per age group."""
    return cohorts.means_by(summary_of(spark, tables_dir), ["age"])


def means_by_working_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours of working and not-working respondents."""
    return cohorts.means_by(summary_of(spark, tables_dir), ["working"])


def means_by_age_sex_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours per age group and sex."""
    return cohorts.means_by(summary_of(spark, tables_dir), ["age", "sex"])


def means_by_age_working_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours per age group and working status."""
    return cohorts.means_by(summary_of(spark, tables_dir), ["age", "working"])


def cohort_means_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort means for every subtotal of (working, sex, age)."""
    return cohorts.cohort_means_rollup(summary_of(spark, tables_dir))


def cohort_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids and usable values per cohort."""
    return cohorts.cohort_sizes(summary_of(spark, tables_dir, keep=["tucaseid"]))


def cohort_means_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded cohort means per survey year (null year is its own group)."""
    s = summary_of(spark, tables_dir, keep=["tuyear"])
    return cohorts.cohort_means_by(s, F.col("tuyear").cast("int"), "tuyear")


def means_by_diary_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded cohort means on weekdays and weekend days of the diary."""
    s = summary_of(spark, tables_dir, keep=["tudiaryday"])
    return cohorts.cohort_means_by(s, cohorts.day_type(F.col("tudiaryday")), "day_type")


def weighted_cohort_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey-weighted mean hours and population per cohort."""
    s = summary_of(spark, tables_dir, keep=["tufnwgtp"])
    return cohorts.weighted_means(s, ["working", "sex", "age"])


def weighted_means_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey-weighted mean hours of the employable population per year."""
    s = summary_of(spark, tables_dir, keep=["tuyear", "tufnwgtp"])
    s = s.where(F.col("tuyear").isNotNull()).withColumn("tuyear", F.col("tuyear").cast("int"))
    return cohorts.weighted_means(s, ["tuyear"])


def year_over_year_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of cohort means from the previous year the cohort appears in."""
    return cohorts.year_over_year_change(summary_of(spark, tables_dir, keep=["tuyear"]))


def sex_gap_by_cohort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Men's minus women's mean hours per working status and age group."""
    return cohorts.sex_gap_by_cohort(summary_of(spark, tables_dir))


def cohort_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each measure per cohort."""
    return cohorts.cohort_quantiles_approx(summary_of(spark, tables_dir))


def respondent_category_minutes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per category, unmatched and in total for every survey row."""
    from daybook.operators.summary import respondent_category_minutes

    survey, classification = load_survey(spark, tables_dir)
    return respondent_category_minutes(survey, classification)


def column_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and winning prefix of every column of the survey layout."""
    from daybook.operators.classify import column_categories

    return column_categories(read_table(spark, tables_dir, CATALOG), read_table(spark, tables_dir, RULES))


def category_column_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns per category and unmatched columns of the survey layout."""
    from daybook.operators.classify import category_column_counts

    return category_column_counts(
        read_table(spark, tables_dir, CATALOG), read_table(spark, tables_dir, RULES)
    )


def daily_total_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows with implausible daily totals."""
    from daybook.operators.quality import daily_total_audit

    return daily_total_audit(summary_of(spark, tables_dir))


def audit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the summary, the cohort report and the audit."""
    from daybook.operators.quality import audit_counts

    return audit_counts(summary_of(spark, tables_dir))


def audit_by_cohort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implausible daily totals per cohort."""
    from daybook.operators.quality import audit_by_cohort

    return audit_by_cohort(summary_of(spark, tables_dir))


def duplicate_respondents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated respondent ids with copies and distinct versions."""
    from daybook.operators.quality import duplicate_respondents

    return duplicate_respondents(survey_table(spark, tables_dir))


def column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every column of the survey table."""
    from daybook.operators.quality import column_profile

    return column_profile(survey_table(spark, tables_dir))


def label_code_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of the raw codes behind the labels."""
    from daybook.operators.quality import label_code_frequencies

    return label_code_frequencies(survey_table(spark, tables_dir))


def distinct_respondents_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct respondents per survey year."""
    from daybook.operators.quality import distinct_respondents_approx

    return distinct_respondents_approx(survey_table(spark, tables_dir))


def activity_means_by_cohort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes and participation per cohort and activity column."""
    from daybook.operators.activities import activity_means_by_cohort

    survey, classification = load_survey(spark, tables_dir)
    return activity_means_by_cohort(survey, classification)


def top_activities_by_cohort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five activity columns with the most mean minutes per cohort."""
    from daybook.operators.activities import activity_means_by_cohort, top_activities_by_cohort

    survey, classification = load_survey(spark, tables_dir)
    return top_activities_by_cohort(activity_means_by_cohort(survey, classification))


def activity_participation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participation and mean minutes of every activity column."""
    from daybook.operators.activities import activity_participation

    return activity_participation(survey_table(spark, tables_dir))


def unmatched_minutes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diary minutes in unclassified activity codes per survey year."""
    from daybook.operators.activities import unmatched_minutes

    survey, classification = load_survey(spark, tables_dir)
    return unmatched_minutes(survey, classification)


def working_status_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of working status from the diary day."""
    from daybook.operators.models import working_status_classifier

    survey, classification = load_survey(spark, tables_dir)
    return working_status_classifier(survey, classification)


def time_use_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical time-use profiles: size and mean hours of each k-means cluster."""
    from daybook.operators.models import time_use_clusters

    _, profiles = time_use_clusters(summary_of(spark, tables_dir))
    return profiles


def activity_long_table_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the survey as one row per respondent day and activity, stored by year, and return it.

    A rerun replaces the table.  Without ``out_dir`` it goes to a new folder beside the checkpoints.
    """
    survey = survey_table(spark, tables_dir)
    rules = CategoryRules.from_table(read_table(spark, tables_dir, RULES))
    out_dir = out_dir or scratch_dir(spark, "activities")
    replace_table(activities.long_table(survey, rules), out_dir, "tuyear")
    return current_table(spark, out_dir, activities.LONG_SCHEMA).select(
        "tucaseid", "tuyear", "activity", "category", "minutes"
    )


def activity_hours_by_weekday_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean minutes of every activity on each day of the week."""
    return activities.mean_minutes_by_weekday(survey_table(spark, tables_dir))


def adjusted_hours_effects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift of daily hours by sex, age, working status, children and weekends, each adjusted for the others."""
    return adjusted_effects(summary_of(spark, tables_dir, keep=["tudiaryday", "trchildnum"]))


def cohort_standard_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard errors and 95 % intervals of the cohorts' weighted mean hours."""
    return estimates.cohort_standard_errors(summary_of(spark, tables_dir, keep=["tucaseid", "tufnwgtp"]))


def calibrated_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey weights under which all diary days of a year count alike."""
    return estimates.calibrated_weights(survey_table(spark, tables_dir))


def activities_done_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of activities that are done together on at least 1 % of the days."""
    return activities_done_together(survey_table(spark, tables_dir))


def missing_minutes_filled_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill missing activity minutes from similar respondents, write the completed survey, and list what was filled.

    Under ``out_dir``, by default a new folder beside the checkpoints, ``survey`` holds the completed
    table and ``fills`` the list.  A rerun replaces both.
    """
    out_dir = out_dir or scratch_dir(spark, "imputation")
    days = distinct_days(survey_table(spark, tables_dir))
    replace_table(fill_missing_minutes(days), f"{out_dir}/fills")
    fills = current_table(spark, f"{out_dir}/fills")
    replace_table(completed_survey(days, fills), f"{out_dir}/survey")
    return fills.select("tucaseid", "activity", "working", "sex", "age", "donor_id", "minutes")
