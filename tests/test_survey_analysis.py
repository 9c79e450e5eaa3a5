"""Corrections, effects, standard errors, calibration and activity tables against plain versions."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from daybook.operators import activities, estimates
from daybook.operators.classify import CategoryRules
from daybook.operators.corrections import correction_log
from daybook.operators.effects import TRAITS, adjusted_effects
from daybook.operators.together import activities_done_together
from daybook.plans import deliveries, survey
from daybook.spec import MEASURE_COLUMNS
from tests.conftest import tables


@pytest.fixture(scope="module")
def days():
    return pd.read_parquet(f"{tables('odd')}/diary_summary.parquet", dtype_backend="pyarrow")


def test_correction_log(spark, days):
    lines = spark.read.parquet(f"{tables('odd')}/diary_lines.parquet")
    layout = [c for c in days.columns]
    records = deliveries.delivery.parse_lines(lines, layout).toPandas()
    new = records.sort_values(["received_at", "file_name", "line_no"]).groupby("tucaseid").tail(1).set_index("tucaseid")
    expected = set()
    for row in days[days.tucaseid.isin(new.index)].to_dict("records"):
        latest = new.loc[row["tucaseid"]]
        for c in layout[1:]:
            old, now = (None if pd.isna(v) else float(v) for v in (row[c], latest[c]))
            if old != now:
                expected.add((row["tucaseid"], c, old, now))
    found = [tuple(r) for r in deliveries.correction_log_job(spark, tables("odd")).collect()]
    assert expected and len(found) == len(expected) and {*found} == expected


def test_restated_values_are_no_corrections(spark):
    old = spark.createDataFrame([(1, 5, None), (1, 6, None), (2, 7, 1)], "tucaseid long, a int, b int")
    new = old.where("a != 6").selectExpr("*", "timestamp '2025-01-01' received_at", "'f' file_name", "1L line_no")
    assert [tuple(r) for r in correction_log(old, new, old.columns).collect()] == [(1, "a", 6.0, 5.0)]


def test_wide_rows_are_not_broadcast_for_the_correction_log(spark, tmp_path):
    spark.range(100).selectExpr("id tucaseid", "id a").write.parquet(f"{tmp_path}/old")
    old = spark.read.parquet(f"{tmp_path}/old")
    new = old.selectExpr("tucaseid", "a + 1 a", "timestamp '2025-01-01' received_at", "'f' file_name", "1L line_no")
    log = correction_log(old, new, old.columns)
    assert "Broadcast" not in log._jdf.queryExecution().executedPlan().toString()
    assert log.count() == 100


def test_adjusted_effects(spark):
    summary = survey.summary_of(spark, tables("odd"), keep=["tudiaryday", "trchildnum"])
    plain = summary.toPandas()
    found = {(r["measure"], r["term"]): r for r in adjusted_effects(summary).collect()}
    assert len(found) == 21
    traits = [
        plain.sex == "male", plain.working == "working", plain.age == "young", plain.age == "elder",
        plain.tudiaryday.isin([1, 7]), plain.trchildnum > 0,
    ]
    for m in MEASURE_COLUMNS:
        used = plain[m].notna().to_numpy()
        x = np.column_stack([np.ones(len(plain)), *traits]).astype(float)[used]
        y = plain[m].to_numpy(float)[used]
        rows = [found[m, t] for t in ("intercept", *TRAITS)]
        assert {r["respondents"] for r in rows} == {len(y)}
        if not len(y) or np.linalg.matrix_rank(x) < 7:
            assert {r["effect"] for r in rows} == {r["std_error"] for r in rows} == {None}
            continue
        effects = np.linalg.lstsq(x, y, rcond=None)[0]
        residual = ((y - x @ effects) ** 2).sum() / (len(y) - 7)
        errors = np.sqrt(residual * np.diag(np.linalg.inv(x.T @ x)))
        assert np.allclose([r["effect"] for r in rows], effects, rtol=0, atol=1e-9)
        assert np.allclose([r["std_error"] for r in rows], errors, rtol=0, atol=1e-9)
    alike = adjusted_effects(summary.where("sex = 'male'")).collect()
    assert len(alike) == 21 and all(r["effect"] is None and r["std_error"] is None for r in alike)
    assert adjusted_effects(summary.limit(0)).where("respondents = 0 and effect is null").count() == 21


def test_activity_long_table(spark, days, tmp_path):
    rules = CategoryRules.from_table(spark.read.parquet(f"{tables('odd')}/category_rules.parquet"))
    expected = Counter()
    for a in activities.activity_columns(days):
        rule = rules.match(a)
        kept = days[days[a].isna() | (days[a] != 0)]
        for key, year, minutes in zip(kept.tucaseid, kept.tuyear, kept[a]):
            expected[key, None if pd.isna(year) else year, a, rule and rule.category, None if pd.isna(minutes) else minutes] += 1
    for _ in range(2):  # a rerun replaces the rows
        found = survey.activity_long_table_job(spark, tables("odd"), str(tmp_path))
        assert Counter(map(tuple, found.collect())) == expected
    plan = found.where("tuyear = 2010")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(tuyear" in plan
    assert {p.parent.name for p in map(type(tmp_path), found.where("tuyear = 2010").select(F.input_file_name()).distinct().toPandas().iloc[:, 0])} == {"tuyear=2010"}


def test_long_table_compares_minutes_in_compiled_code(spark):
    days = spark.createDataFrame([(1, 2010, 5, 0), (2, None, None, -1)], "tucaseid long, tuyear int, t010101 int, t500101 int")
    table = activities.long_table(days, CategoryRules.default())
    assert sorted(map(tuple, table.collect()), key=str) == [
        (1, "t010101", "primaryNeeds", 5, 2010), (2, "t010101", "primaryNeeds", None, None), (2, "t500101", None, -1, None),
    ]
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert "filter(transform(" not in plan and plan.count("posexplode") == 1


def test_mean_minutes_by_weekday(spark, days):
    names = activities.activity_columns(days)
    plain = days.groupby("tudiaryday", dropna=False)[names].mean()
    found = survey.activity_hours_by_weekday_job(spark, tables("odd")).toPandas()
    assert len(found) == plain.size
    wide = found.pivot(index="tudiaryday", columns="activity", values="mean_minutes").sort_index()[names]
    assert np.allclose(wide.to_numpy(float), plain.sort_index().to_numpy(float), equal_nan=True)


def test_cohort_standard_errors(spark):
    plain = survey.summary_of(spark, tables("odd"), keep=["tucaseid", "tufnwgtp"]).toPandas()
    plain = plain[plain.tufnwgtp > 0]
    found = {tuple(r)[:4]: tuple(r)[4:] for r in survey.cohort_standard_errors_job(spark, tables("odd")).collect()}
    assert len(found) == 3 * len(plain[["working", "sex", "age"]].drop_duplicates())
    for cohort, rows in plain.groupby(["working", "sex", "age"]):
        for m in MEASURE_COLUMNS:
            used = rows[rows[m].notna()]
            got, k = found[(*cohort, m)], used.tucaseid.nunique()
            assert got[0] == k
            if not k:
                assert got[1:] == (None,) * 4
                continue
            mean = (used.tufnwgtp * used[m]).sum() / used.tufnwgtp.sum()
            assert abs(got[1] - mean) < 1e-9
            if k == 1:
                assert got[2:] == (None,) * 3
                continue
            d = (used.tufnwgtp * (used[m] - mean)).groupby(used.tucaseid).sum()
            error = np.sqrt(k / (k - 1) * (d**2).sum()) / used.tufnwgtp.sum()
            assert np.allclose(got[2:], [error, mean - 1.96 * error, mean + 1.96 * error], rtol=0, atol=1e-7)


def test_calibrated_weights_meet_their_margins(spark, days):
    single = days[~days.tucaseid.duplicated(keep=False)].dropna(subset="tesex")
    columns = ["tucaseid", "tufnwgtp", "tuyear", "tudiaryday", "tesex", "teage", "telfs"]
    table = survey.survey_table(spark, tables("odd")).select(columns)
    table = table.join(F.broadcast(spark.createDataFrame([(int(i),) for i in single.tucaseid], "tucaseid long")), "tucaseid")
    table = table.unionByName(table.where("tuyear = 2010"))  # repeated rows each count
    found = estimates.calibrated_weights(table).toPandas()
    assert len(found) == table.count() > len(single)
    _, sex, age = estimates.label_columns()
    traits = table.select("tucaseid", "tuyear", "tudiaryday", sex, age).distinct().toPandas()
    rows = found.merge(traits, on="tucaseid")
    ok = (rows.tufnwgtp > 0) & rows.tuyear.notna() & rows.tudiaryday.between(1, 7)
    assert rows[~ok].calibrated_weight.isna().all() and (rows[ok].calibrated_weight > 0).all()
    used = rows[ok]
    people = used.groupby(["sex", "age"])[["tufnwgtp", "calibrated_weight"]].sum()
    assert np.allclose(people.calibrated_weight / people.tufnwgtp, 1, rtol=0, atol=1e-8)
    by_day = used.groupby(["tuyear", "tudiaryday"]).calibrated_weight.sum().reset_index()
    share = by_day.tuyear.map(used.groupby("tuyear").tufnwgtp.sum() / by_day.groupby("tuyear").size())
    assert np.allclose(by_day.calibrated_weight / share, 1, rtol=0, atol=1e-8)


def test_weights_that_cannot_be_calibrated(spark):
    # All women answered on one day and all men on the other, with other weights: no factors exist.
    rows = [(1, 5.0, 2020, 1, 1, 30), (2, 1.0, 2020, 2, 2, 30)]
    table = spark.createDataFrame(
        [(*r, 1) for r in rows], "tucaseid long, tufnwgtp double, tuyear int, tudiaryday int, tesex int, teage int, telfs int"
    )
    assert estimates.calibrated_weights(table).where("calibrated_weight is null").count() == 2
    assert estimates.calibrated_weights(table.limit(0)).isEmpty()


def test_activities_done_together(spark):
    done = ["ab", "abc", "ac", "abcd", "bc", "", "d"]
    names = {letter: f"t00000{k}" for k, letter in enumerate("abcd")}
    rows = [tuple(5 if letter in day else (None, 0, -1)[k % 3] for letter in names) for k, day in enumerate(done)]
    table = spark.createDataFrame(rows, ", ".join(f"{n} int" for n in names.values()))
    share = {letter: sum(letter in d for d in done) / 7 for letter in names}
    expected = {}
    for size in (2, 3, 4):
        for some in combinations(names, size):
            days = sum({*some} <= {*d} for d in done)
            if 100 * days >= 28 * 7:
                expected[",".join(names[s] for s in some)] = (size, days, days / 7 / np.prod([share[s] for s in some]))
    found = {r["activities"]: tuple(r)[1:] for r in activities_done_together(table, percent=28).collect()}
    assert {*found} == {*expected} and len(expected) == 4
    assert all(np.allclose(found[k], v) for k, v in expected.items())
    assert activities_done_together(table.limit(0)).isEmpty()


def test_activities_done_together_on_many_varied_days(spark):
    """Twelve activities done on nearly all days make 4,083 frequent sets; days fill several blocks."""
    names = [f"t{k:06}" for k in range(12)]
    table = spark.range(0, 25_003, numPartitions=2).select(
        *(F.when(F.col("id") % (50 + k) != 0, 5).alias(a) for k, a in enumerate(names))
    )
    found = {r["activities"]: r["days"] for r in activities_done_together(table, percent=50).collect()}
    done = np.array([np.arange(25_003) % (50 + k) != 0 for k in range(12)])
    assert len(found) == 2**12 - 13
    for some in ((0, 1), (3, 7, 11), range(12)):
        assert found[",".join(names[k] for k in some)] == done[[*some]].all(axis=0).sum()
