"""Every survey report equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from daybook.plans import survey, survey_sql
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import tables

# (job, reference SQL, rows must come in the same order)
CASES = {
    "cohort_report": (survey.cohort_report_job, survey_sql.COHORT_REPORT_SQL, True),
    "cohort_report_sql": (survey.cohort_report_sql_job, survey_sql.COHORT_REPORT_SQL, True),
    "cohort_report_view": (survey.cohort_report_view_job, survey_sql.COHORT_REPORT_SQL, True),
    "cohort_report_typed": (survey.cohort_report_typed_job, survey_sql.COHORT_REPORT_SQL, True),
    "respondent_summary": (survey.respondent_summary_job, survey_sql.RESPONDENT_SUMMARY_SQL, False),
    "summary_typed": (survey.summary_typed_job, survey_sql.RESPONDENT_SUMMARY_SQL, False),
    "daily_total_audit": (survey.daily_total_audit_job, survey_sql.DAILY_TOTAL_AUDIT_SQL, False),
    "audit_counts": (survey.audit_counts_job, survey_sql.AUDIT_COUNTS_SQL, False),
    "audit_by_cohort": (survey.audit_by_cohort_job, survey_sql.AUDIT_BY_COHORT_SQL, False),
    "column_categories": (survey.column_categories_job, survey_sql.COLUMN_CATEGORIES_SQL, False),
    "category_column_counts": (survey.category_column_counts_job, survey_sql.CATEGORY_COLUMN_COUNTS_SQL, False),
    "means_overall": (survey.means_overall_job, survey_sql.MEANS_OVERALL_SQL, False),
    "means_by_sex": (survey.means_by_sex_job, survey_sql.MEANS_BY_SEX_SQL, False),
    "means_by_age": (survey.means_by_age_job, survey_sql.MEANS_BY_AGE_SQL, False),
    "means_by_working": (survey.means_by_working_job, survey_sql.MEANS_BY_WORKING_SQL, False),
    "means_by_age_sex": (survey.means_by_age_sex_job, survey_sql.MEANS_BY_AGE_SEX_SQL, False),
    "means_by_age_working": (survey.means_by_age_working_job, survey_sql.MEANS_BY_AGE_WORKING_SQL, False),
    "cohort_means_rollup": (survey.cohort_means_rollup_job, survey_sql.COHORT_MEANS_ROLLUP_SQL, False),
    "cohort_sizes": (survey.cohort_sizes_job, survey_sql.COHORT_SIZES_SQL, False),
    "cohort_means_by_year": (survey.cohort_means_by_year_job, survey_sql.COHORT_MEANS_BY_YEAR_SQL, False),
    "means_by_diary_day": (survey.means_by_diary_day_job, survey_sql.MEANS_BY_DIARY_DAY_SQL, False),
    "weighted_cohort_means": (survey.weighted_cohort_means_job, survey_sql.WEIGHTED_COHORT_MEANS_SQL, False),
    "weighted_means_by_year": (survey.weighted_means_by_year_job, survey_sql.WEIGHTED_MEANS_BY_YEAR_SQL, False),
    "year_over_year_change": (survey.year_over_year_change_job, survey_sql.YEAR_OVER_YEAR_CHANGE_SQL, False),
    "sex_gap_by_cohort": (survey.sex_gap_by_cohort_job, survey_sql.SEX_GAP_BY_COHORT_SQL, False),
    "respondent_category_minutes": (
        survey.respondent_category_minutes_job,
        survey_sql.RESPONDENT_CATEGORY_MINUTES_SQL,
        False,
    ),
    "activity_means_by_cohort": (
        survey.activity_means_by_cohort_job,
        survey_sql.ACTIVITY_MEANS_BY_COHORT_SQL,
        False,
    ),
    "top_activities_by_cohort": (
        survey.top_activities_by_cohort_job,
        survey_sql.TOP_ACTIVITIES_BY_COHORT_SQL,
        False,
    ),
    "activity_participation": (survey.activity_participation_job, survey_sql.ACTIVITY_PARTICIPATION_SQL, False),
    "unmatched_minutes": (survey.unmatched_minutes_job, survey_sql.UNMATCHED_MINUTES_SQL, False),
    "column_profile": (survey.column_profile_job, survey_sql.COLUMN_PROFILE_SQL, False),
    "label_code_frequencies": (survey.label_code_frequencies_job, survey_sql.LABEL_CODE_FREQUENCIES_SQL, False),
    "duplicate_respondents": (survey.duplicate_respondents_job, survey_sql.DUPLICATE_RESPONDENTS_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql, ordered = CASES[name]
    d = tables(folder)
    df = job(spark, d)
    rows = df.collect()
    assert_same_rows(rows, duck_rows(d, sql), df.columns, ordered=ordered, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_header_check_matches_reference_sql(spark, folder):
    from daybook.plans import deliveries, deliveries_sql

    d = tables(folder)
    df = deliveries.delivery_header_check_job(spark, d)
    assert_same_rows(df.collect(), duck_rows(d, deliveries_sql.DELIVERY_HEADER_CHECK_SQL), df.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_validation_matches_reference_sql(spark, folder):
    from daybook.plans import deliveries, deliveries_sql

    d = tables(folder)
    df = deliveries.delivery_line_validation_job(spark, d)
    assert_same_rows(df.collect(), duck_rows(d, deliveries_sql.DELIVERY_LINE_VALIDATION_SQL), df.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_arrivals_matches_reference_sql(spark, folder):
    from daybook.plans import deliveries, deliveries_sql

    d = tables(folder)
    df = deliveries.late_arrivals_job(spark, d)
    assert_same_rows(df.collect(), duck_rows(d, deliveries_sql.LATE_ARRIVALS_SQL), df.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_report_matches_reference_sql(spark, folder):
    from daybook.plans import deliveries, deliveries_sql

    d = tables(folder)
    df = deliveries.ingest_deliveries_job(spark, d)
    assert_same_rows(df.collect(), duck_rows(d, deliveries_sql.INGEST_REPORT_SQL), df.columns)
