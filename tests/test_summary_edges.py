"""Labels, filter, null handling and rounding on hand-made edge rows."""

from __future__ import annotations

import pytest

from daybook.operators import cohorts
from daybook.operators.classify import CategoryRules
from daybook.operators.quality import daily_total_audit
from daybook.operators.summary import classify_table, respondent_summary, summary_typed

# Invented respondents for the test: id, age, status, sex, then minutes of
# sleep, t1801.., work, t1805.., leisure, t1811.., and an unmatched t50.. code.
EDGE_ROWS = [
    (1, 15, 1, 1, 600, 0, 480, 30, 300, 30, 0),
    (2, 22, 2, 1, 540, 60, 240, 0, 540, 0, 60),
    (3, 23, 3, 2, 660, 30, 0, 0, 720, 30, 0),
    (4, 55, 4, 2, 480, 0, 60, 0, 900, 0, 0),
    (5, 56, 1, 2, 510, 15, 465, 30, 420, 0, 0),
    (6, 40, 5, 1, 600, 0, 0, 0, 840, 0, 0),
    (7, 40, None, 1, 600, 0, 0, 0, 840, 0, 0),
    (8, 14, 0, None, 600, 0, 0, 0, 840, 0, 0),
    (9, None, 1, 2, None, 0, 480, 0, 360, 0, 0),
]
SCHEMA = (
    "tucaseid bigint, teage int, telfs int, tesex int, t010101 int, t180101 int, "
    "t050101 int, t180501 int, t120101 int, t181101 int, t500101 int"
)


@pytest.fixture(scope="module")
def edge(spark):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    return df, classify_table(df, CategoryRules.default())


def test_summary_rows(edge):
    df, c = edge
    got = sorted(respondent_summary(df, c, keep=["tucaseid"]).collect(), key=lambda r: r.tucaseid)
    expected = {
        1: ("working", "male", "young", 10.0, 8.5, 5.5),
        2: ("working", "male", "young", 10.0, 4.0, 9.0),
        3: ("not working", "female", "active", 11.5, 0.0, 12.5),
        4: ("not working", "female", "active", 8.0, 1.0, 15.0),
        5: ("working", "female", "elder", 8.75, 8.25, 7.0),
        8: ("not working", "female", "elder", 10.0, 0.0, 14.0),
        9: ("working", "female", "elder", None, 8.0, 6.0),
    }
    assert [r.tucaseid for r in got] == sorted(expected)
    for r in got:
        assert tuple(r)[1:] == expected[r.tucaseid]


def test_cohorts_round_half_up_and_skip_nulls(edge):
    df, c = edge
    rows = [tuple(r) for r in cohorts.cohort_report(respondent_summary(df, c)).collect()]
    assert rows == [
        ("not working", "female", "active", 9.8, 0.5, 13.8),
        ("not working", "female", "elder", 10.0, 0.0, 14.0),
        ("working", "female", "elder", 8.8, 8.1, 6.5),
        ("working", "male", "young", 10.0, 6.3, 7.3),
    ]


def test_all_report_forms_agree_in_order(spark, edge):
    df, c = edge
    s = respondent_summary(df, c)
    base = [tuple(r) for r in cohorts.cohort_report(s).collect()]
    assert [tuple(r) for r in cohorts.cohort_report_sql(spark, s).collect()] == base
    assert [tuple(r) for r in cohorts.cohort_report_view(spark, s, "edge_view").collect()] == base
    assert [tuple(r) for r in cohorts.cohort_report_typed(s).collect()] == base


def test_audit_lets_null_totals_pass(spark, edge):
    df, c = edge
    assert daily_total_audit(respondent_summary(df, c)).count() == 0
    # Invented days that do not add up: an empty diary and a doubled one.
    bad = spark.createDataFrame(
        [(10, 30, 1, 1, 0, 0, 0, 0, 0, 0, 0), (11, 30, 1, 1, 1440, 0, 600, 0, 840, 0, 0)], SCHEMA
    )
    audit = daily_total_audit(respondent_summary(bad, c)).collect()
    assert sorted(r.sumTimeUsagePerRow for r in audit) == [0.0, 48.0]


def test_summary_typed_checks_columns(spark, edge):
    df, c = edge
    s = respondent_summary(df, c)
    reordered = s.select("other", "work", "primaryNeeds", "age", "sex", "working")
    assert summary_typed(reordered).columns == ["working", "sex", "age", "primaryNeeds", "work", "other"]
    with pytest.raises(ValueError, match="work"):
        summary_typed(s.drop("work"))
    with pytest.raises(ValueError, match="other"):
        summary_typed(s.withColumn("other", s["other"].cast("string")))
    with pytest.raises(ValueError, match="primaryNeeds"):
        cohorts.cohort_report_typed(s.drop("primaryNeeds"))
