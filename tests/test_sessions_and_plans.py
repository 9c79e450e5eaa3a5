"""Views, session side effects and physical plans."""

from __future__ import annotations

from daybook.plans import survey
from tests.conftest import tables


def _views(spark):
    return {t.name for t in spark.catalog.listTables() if t.isTemporary}


def test_sql_report_leaves_no_view(spark):
    before = _views(spark)
    survey.cohort_report_sql_job(spark, tables("sf0.001")).collect()
    assert _views(spark) == before


def test_two_view_names_work_and_other_views_stay(spark):
    d = tables("sf0.001")
    sentinel = spark.range(3)
    sentinel.createOrReplaceTempView("someone_elses_view")
    a = [tuple(r) for r in survey.cohort_report_view_job(spark, d, "summary_a").collect()]
    b = [tuple(r) for r in survey.cohort_report_view_job(spark, d, "summary_b").collect()]
    assert a == b == [tuple(r) for r in survey.cohort_report_job(spark, d).collect()]
    assert {"summary_a", "summary_b", "someone_elses_view"} <= _views(spark)
    assert spark.table("someone_elses_view").count() == 3


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_pushed_to_scan_and_no_python(spark):
    plan = _plan(survey.cohort_report_job(spark, tables("sf0.01")))
    assert "PushedFilters: [IsNotNull(telfs), LessThanOrEqual(telfs,4)]" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_partial_aggregation_before_shuffle(spark):
    plan = _plan(survey.cohort_report_job(spark, tables("sf0.01")))
    assert "partial_sum" in plan or "partial_count" in plan
