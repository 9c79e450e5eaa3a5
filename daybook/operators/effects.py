"""How much each trait of a respondent shifts daily hours when the others are held equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.measures import whole_minutes
from daybook.spec import MEASURE_COLUMNS

# What a respondent day has or hasn't; where a code is missing, it hasn't.
TRAITS = {
    "male": "sex = 'male'",
    "working": "working = 'working'",
    "young": "age = 'young'",
    "elder": "age = 'elder'",
    "weekend": "tudiaryday in (1, 7)",
    "children": "trchildnum > 0",
}
EFFECTS_SCHEMA = "measure string, term string, respondents long, effect double, std_error double"


def _least_squares(traits: np.ndarray, days: list[int], minutes: list[int], squares: list[int]) -> list[tuple]:
    """Coefficients in hours and their standard errors, from the sums of days that are alike.

    ``traits`` has a row for each kind of day, starting with 1 for the constant.
    Without a unique solution all are null, without spare days only the errors.
    """
    terms = traits.shape[1]
    if not days or np.linalg.matrix_rank(traits) < terms:
        return [(None, None)] * terms
    count = np.array(days, float)
    means = np.array([m / n for m, n in zip(minutes, days)])
    q, r = np.linalg.qr(traits * np.sqrt(count)[:, None])
    effects = np.linalg.solve(r, q.T @ (means * np.sqrt(count)))
    spare = sum(days) - terms
    if spare <= 0:
        return [(float(e) / 60, None) for e in effects]
    # Within a kind of day the sums are whole numbers, so this part is exact.
    within = sum((n * s - m * m) / n for n, m, s in zip(days, minutes, squares))
    residual = within + float(count @ (means - traits @ effects) ** 2)
    errors = np.sqrt(residual / spare * (np.linalg.inv(r) ** 2).sum(axis=1))
    return [(float(e) / 60, float(s) / 60) for e, s in zip(effects, errors)]


def adjusted_effects(summary: DataFrame) -> DataFrame:
    """``measure, term, respondents, effect, std_error`` by ordinary least squares.

    ``summary`` has the labels and hours of respondent days with ``tudiaryday`` and
    ``trchildnum``.  Every trait is true or false, so days fall into at most 64 kinds, whose
    sums are all that the fit needs and all that leaves the executors.
    """
    traits = [F.coalesce(F.expr(test), F.lit(False)).cast("int").alias(name) for name, test in TRAITS.items()]
    sums = []
    for measure in MEASURE_COLUMNS:
        minutes = whole_minutes(F.col(measure))
        sums += [
            F.count(measure).alias(f"{measure}_days"), F.sum(minutes).alias(f"{measure}_minutes"),
            F.sum((minutes * minutes).cast("decimal(38,0)")).alias(f"{measure}_squares"),
        ]
    kinds = summary.select(*traits, *MEASURE_COLUMNS).groupBy(*TRAITS).agg(*sums).collect()
    rows = []
    for measure in MEASURE_COLUMNS:
        used = [k for k in kinds if k[f"{measure}_days"]]
        matrix = np.array([[1, *(k[t] for t in TRAITS)] for k in used], float).reshape(-1, 1 + len(TRAITS))
        parts = [[int(k[f"{measure}_{part}"]) for k in used] for part in ("days", "minutes", "squares")]
        fitted = _least_squares(matrix, *parts)
        rows += [(measure, t, sum(parts[0]), *found) for t, found in zip(["intercept", *TRAITS], fitted)]
    return summary.sparkSession.createDataFrame(rows, EFFECTS_SCHEMA)
