"""Survey CSV files: inferred and declared reads, round trip and header checks."""

from __future__ import annotations

import os

import pytest

from daybook.plans.survey import cohort_report_from_csv, cohort_report_job
from daybook.session import scratch_dir
from tests.conftest import tables


@pytest.fixture(scope="module")
def survey_csv(spark):
    survey = spark.read.parquet(f"{tables('odd')}/diary_summary.parquet")
    path = os.path.join(scratch_dir(spark, "csv-test"), "survey.csv")
    survey.write.option("header", True).csv(path)
    return survey, path


def test_report_from_csv_equals_report_from_parquet(spark, survey_csv):
    report, unmatched = cohort_report_from_csv(spark, survey_csv[1], tables("odd"))
    assert report.collect() == cohort_report_job(spark, tables("odd")).collect()
    assert "teage" in unmatched and "t010101" not in unmatched
