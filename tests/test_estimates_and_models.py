"""Approximate reports against exact counts, models against simple baselines."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from daybook.operators import models
from daybook.operators.cohorts import cohort_quantiles_approx
from daybook.plans import survey
from tests.conftest import tables


def test_distinct_respondents_within_bounds(spark):
    d = tables("sf0.1")
    got = {r.tuyear: r for r in survey.distinct_respondents_approx_job(spark, d).collect()}
    raw = spark.read.parquet(f"{d}/diary_summary.parquet")
    exact = raw.groupBy(F.col("tuyear").cast("int").alias("tuyear")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("tucaseid").alias("ids")
    )
    for r in exact.collect():
        g = got[r.tuyear]
        assert g.rows == r.rows
        limit = 0.05 * r.ids if r.ids >= 1000 else 50
        assert abs(g.approx_ids - r.ids) <= limit


def test_quartiles_have_bounded_rank_error(spark):
    summary = survey.summary_of(spark, tables("sf0.01"))
    got = cohort_quantiles_approx(summary).collect()
    values = {}
    for r in summary.collect():
        for m in ("primaryNeeds", "work", "other"):
            if r[m] is not None:
                values.setdefault((r.working, r.sex, r.age, m), []).append(r[m])
    assert len(got) == 3 * len({k[:3] for k in values})
    for r in got:
        v = sorted(values.get((r.working, r.sex, r.age, r.measure), []))
        n = len(v)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in v
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert any(abs(rank - p * n) <= 0.01 * n + 1 for rank in ranks)


def test_classifier_beats_work_rule(spark):
    d = tables("sf0.01")
    survey_df, classification = survey.load_survey(spark, d)
    predicted = models.working_status_classifier(survey_df, classification).collect()
    examples = models.classifier_examples(survey_df, classification)
    held = examples.where(models.is_held_out(F.col("tucaseid")))
    assert len(predicted) == held.count()
    accuracy = sum(r.label == r.predicted for r in predicted) / len(predicted)
    rule = held.select((F.col("label") == models.work_rule_prediction()).cast("int").alias("ok"))
    assert accuracy >= rule.agg(F.avg("ok")).first()[0]


def test_training_examples_are_dealt_out(spark, monkeypatch):
    """One small file can hold so many examples that a task could not keep them in memory."""
    rows = [(i, i % 4 + 1, 1, 60, 480 if i % 4 < 2 else 0) for i in range(300)]
    days = spark.createDataFrame(rows, "tucaseid long, telfs int, tudiaryday int, t010101 int, t050101 int").coalesce(1)
    parts, fit = [], models.DecisionTreeClassifier.fit

    def counted(tree, examples, *params):
        parts.extend(examples.rdd.glom().map(len).collect())
        return fit(tree, examples, *params)

    monkeypatch.setattr(models, "EXAMPLES_PER_TASK", 50)
    monkeypatch.setattr(models.DecisionTreeClassifier, "fit", counted)
    predicted = models.working_status_classifier(days, SimpleNamespace(categories={"work": ["t050101"]})).collect()
    assert len(predicted) == 30 and all(r.label == r.predicted for r in predicted)
    assert sum(parts) == 270 and max(parts) <= 50


def test_clusters_assign_nearest_centroid(spark):
    summary = survey.summary_of(spark, tables("sf0.01"))
    assigned, profiles = models.time_use_clusters(summary)
    rows = assigned.select("cluster", "primaryNeeds", "work", "other").collect()
    pts = np.array([[r.primaryNeeds, r.work, r.other] for r in rows])
    labels = np.array([r.cluster for r in rows])
    centers = np.array([pts[labels == k].mean(axis=0) for k in sorted(set(labels))])
    prof = profiles.collect()
    assert sum(p.respondents for p in prof) == len(rows)
    assert np.allclose(centers, [[p.primaryNeeds, p.work, p.other] for p in prof])
    # Lloyd's fixed point: no point is much closer to another cluster's mean.
    dist = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    nearest = dist.argmin(axis=1)
    assert (nearest == labels).mean() > 0.99


def test_clusters_add_up_the_hours_once(spark):
    """Training and scoring together compute each row of the summary a single time."""
    computed = spark.sparkContext.accumulator(0)

    def hours(number):
        computed.add(1)
        return float(number % 4)

    summary = spark.range(40).select(
        F.udf(hours, "double").asNondeterministic()("id").alias("primaryNeeds"),
        F.lit(1.0).alias("work"), F.lit(2.0).alias("other"),
    )
    _, profiles = models.time_use_clusters(summary)
    assert sum(r.respondents for r in profiles.collect()) == 40
    assert computed.value == 40
