"""Departure of delivered files from the survey."""

from __future__ import annotations

import pandas as pd
import pytest

from daybook.operators.drift import delivery_drift
from daybook.plans import deliveries
from tests.conftest import tables


def test_drift_equals_plain_statistics(spark):
    survey = pd.read_parquet(f"{tables('odd')}/diary_summary.parquet").astype(float)
    lines = spark.read.parquet(f"{tables('odd')}/diary_lines.parquet")
    records = deliveries.delivery.parse_lines(lines, list(survey.columns)).toPandas()
    columns = list(survey.columns[1:])
    found = deliveries.delivery_drift_job(spark, tables("odd")).toPandas().set_index(["file_name", "column_name"])
    assert len(found) == records.file_name.nunique() * len(columns) > 0
    assert found.index.is_unique
    usual = pd.DataFrame({"mean": survey.mean(), "spread": survey.std(), "nulls": survey.isna().mean()})
    for name, rows in records.groupby("file_name"):
        values, mine = rows[columns].astype(float), found.loc[name].loc[columns]
        assert set(mine.valid_lines) == {len(rows)}
        spread = usual.spread[columns].where(survey[columns].nunique() > 1)
        expected = {
            "null_share": values.isna().mean(), "mean_value": values.mean(), "survey_mean": usual["mean"][columns],
            "survey_null_share": usual.nulls[columns], "shift": (values.mean() - usual["mean"][columns]) / spread,
        }
        for column, numbers in expected.items():
            assert mine[column].astype(float).tolist() == pytest.approx(numbers.tolist(), rel=1e-9, abs=1e-9, nan_ok=True)


def test_empty_survey_and_equal_values(spark):
    survey = spark.createDataFrame([(1, 5, None), (2, 5, None)], "tucaseid long, a int, b int")
    records = spark.createDataFrame([("f", 1, 7, 1), ("f", 1, None, 2)], "file_name string, tucaseid long, a int, b int")
    found = {r["column_name"]: tuple(r)[2:] for r in delivery_drift(survey, records, survey.columns).collect()}
    assert found == {"a": (2, 0.5, 7.0, 0.0, 5.0, None), "b": (2, 0.0, 1.5, 1.0, None, None)}
    without = delivery_drift(survey.limit(0), records, survey.columns).collect()
    assert {(r["survey_null_share"], r["survey_mean"], r["shift"]) for r in without} == {(None, None, None)}
    assert delivery_drift(survey, records.limit(0), survey.columns).isEmpty()


def test_spread_of_unusual_values(spark):
    # Made-up values: one with a small spread, one with gaps, one that is not always a number.
    rows = [(k, 1e4 + k % 7, None if k % 3 else k, float("nan") if k == 5 else 1.0) for k in range(1000)]
    schema = "tucaseid long, a double, b int, c double"
    survey = spark.createDataFrame(rows, schema).repartition(3)
    records = spark.createDataFrame([("f", 1, 1e4, 6, 2.0)], f"file_name string, {schema}")
    found = {r["column_name"]: r for r in delivery_drift(survey, records, survey.columns).collect()}
    plain = pd.DataFrame(rows)
    for name, column, value in (("a", 1, 1e4), ("b", 2, 6)):
        assert found[name]["shift"] == pytest.approx((value - plain[column].mean()) / plain[column].std(), rel=1e-9)
    assert found["b"]["survey_null_share"] == pytest.approx(0.666)
    assert str(found["c"]["survey_mean"]) == str(found["c"]["shift"]) == "nan"
    plan = delivery_drift(survey, records, survey.columns)._jdf.queryExecution().optimizedPlan().toString()
    # Cells are gathered in a step before the one that goes through them, for delivered lines and the survey.
    assert plan.count("Generate posexplode(_cells") == 2
