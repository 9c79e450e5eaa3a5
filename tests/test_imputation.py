"""Filling missing activity minutes from similar respondents, against plain Python over small tables."""

from __future__ import annotations

from collections import Counter

import pytest

from daybook.operators import imputation
from daybook.plans import survey
from daybook.sources.batches import current_table
from tests.conftest import tables

COLUMNS = "tucaseid long, teage int, telfs int, tesex int, t010101 int, t050101 int"


def fills_of(spark, rows, partitions=3):
    days = imputation.distinct_days(spark.createDataFrame(rows, COLUMNS).repartition(partitions)).cache()
    fills = imputation.fill_missing_minutes(days)
    completed = imputation.completed_survey(days, fills)
    return fills.drop("row_key").collect(), completed.collect()


@pytest.fixture
def rows():
    """One cohort of 60 reports and 40 gaps, copies and versions among them; another without any report."""
    reported = [(i, 30, 1, 1, 1000 + i, 0) for i in range(60)]
    gaps = [(i, 30, 1, 1, None, 5) for i in range(50, 90)]
    return [*reported, *gaps, gaps[0], gaps[-1], reported[0], (500, 80, 5, 2, None, 7), (501, None, None, None, None, 7)]


def test_every_gap_gets_the_minutes_of_another_respondent_of_its_cohort(spark, rows):
    fills, completed = fills_of(spark, rows)
    assert Counter(f.tucaseid for f in fills) == Counter([*range(50, 90), 500, 501])
    for f in fills:
        assert f.activity == "t010101"
        if f.tucaseid >= 500:
            assert (f.working, f.sex, f.age, f.donor_id, f.minutes) == ("not working", "female", "elder", None, None)
        else:
            assert (f.working, f.sex, f.age) == ("working", "male", "active")
            assert f.donor_id != f.tucaseid and f.minutes == 1000 + f.donor_id

    filled = {f.tucaseid: f.minutes for f in fills}
    expected = Counter(
        (*r[:4], filled[r[0]], r[5], ("t010101",) if filled[r[0]] is not None else ()) if r[4] is None else (*r, ())
        for r in rows
    )
    assert Counter((*r[:6], tuple(r[6])) for r in completed) == expected


def test_neither_order_nor_partitions_change_a_donor(spark, rows):
    assert sorted(fills_of(spark, rows)[0], key=str) == sorted(fills_of(spark, rows[::-1], 7)[0], key=str)


@pytest.mark.parametrize("part_size", [500, 20])
def test_all_donors_are_drawn_alike(spark, monkeypatch, part_size):
    monkeypatch.setattr(imputation, "PART_SIZE", part_size)
    reported = [(i, 30, 1, 1, i, 0) for i in range(100)]
    fills, _ = fills_of(spark, reported + [(1000 + i, 30, 1, 1, None, 0) for i in range(10_000)])
    used = Counter(f.donor_id for f in fills)
    assert sum(used.values()) == 10_000 and set(used) == set(range(100))
    if part_size == 500:  # one part, so that no donor's share depends on its part
        assert sum((n - 100) ** 2 / 100 for n in used.values()) < 160  # chi-squared, 99 degrees: 1 in 10,000


def test_a_small_pool_takes_only_some_donors(spark, monkeypatch):
    monkeypatch.setattr(imputation, "SMALLEST_POOL", 50)
    reported = [(i, 30, 1, 1, i, 0) for i in range(5000)]
    fills, _ = fills_of(spark, reported + [(9000 + i, 30, 1, 1, None, 0) for i in range(100)])
    assert all(f.minutes == f.donor_id for f in fills) and len({f.donor_id for f in fills}) > 60


def test_whole_rows_are_not_grouped(spark, rows):
    """Telling copies from other rows needs their keys only; wide rows would be sorted and shuffled."""
    days = imputation.distinct_days(spark.createDataFrame(rows, COLUMNS))
    assert "Aggregate" not in days._jdf.queryExecution().optimizedPlan().toString()
    keys = {tuple(d)[:-1]: d.row_key for d in days.collect()}
    assert days.count() == len(rows) and len(set(keys.values())) == len(set(rows))


def test_survey_without_rows(spark):
    assert fills_of(spark, []) == ([], [])


def test_job_writes_the_whole_survey(spark, tmp_path):
    source = spark.read.parquet(f"{tables('sf0.001')}/diary_summary.parquet")
    activities = [c for c in source.columns if c.startswith("t") and c[1:].isdigit() and len(c) == 7]
    fills = survey.missing_minutes_filled_job(spark, tables("sf0.001"), str(tmp_path)).collect()
    before = source.toPandas()
    assert len(fills) == before.drop_duplicates()[activities].isna().sum().sum()
    after = current_table(spark, f"{tmp_path}/survey").toPandas()
    assert list(after.columns) == [*before.columns, "filled_activities"] and len(after) == len(before)
    assert after[activities].isna().sum().sum() == sum(f.donor_id is None for f in fills)
    assert after["filled_activities"].map(len).sum() == before[activities].isna().sum().sum()
