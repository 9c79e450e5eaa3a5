"""Population estimates from weighted respondent days: certainty and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.summary import label_columns
from daybook.spec import DIARY_DAY_COLUMN, ID_COLUMN, LABEL_COLUMNS, MEASURE_COLUMNS, WEIGHT_COLUMN, YEAR_COLUMN

# Half the width of a 95 % interval, in standard errors.
INTERVAL = 1.96


def cohort_standard_errors(summary: DataFrame) -> DataFrame:
    """Weighted mean hours per cohort and measure, with standard error and 95 % interval.

    ``summary`` has the labels and hours of respondent days with id and weight.  All days of
    one respondent are one draw, so repeated rows add no certainty.  Respondents are
    summed up first, and the error follows from sums over them, in one pass.
    """
    weight = F.col(WEIGHT_COLUMN)
    per_person, per_cohort, rows = [], [], []
    for m in MEASURE_COLUMNS:
        used, hours = F.col(f"{m}_w"), F.col(f"{m}_h")
        per_person += [
            F.sum(F.when(F.col(m).isNotNull(), weight)).alias(f"{m}_w"), F.sum(weight * F.col(m)).alias(f"{m}_h"),
        ]
        per_cohort.append(F.struct(
            F.lit(m).alias("measure"), F.count(used).alias("k"), F.sum(used).alias("w"), F.sum(hours).alias("h"),
            F.sum(used * used).alias("ww"), F.sum(used * hours).alias("wh"), F.sum(hours * hours).alias("hh"),
        ))
    people = summary.where(weight > 0).groupBy(*LABEL_COLUMNS, ID_COLUMN).agg(*per_person)
    sums = people.groupBy(*LABEL_COLUMNS).agg(F.array(*per_cohort).alias("sums"))
    means = sums.select(*LABEL_COLUMNS, F.explode("sums").alias("s")).select(*LABEL_COLUMNS, "s.*")
    mean = F.try_divide("h", "w")
    # The sum over respondents of (hours - mean * weight) squared.
    spread = F.greatest(F.col("hh") - 2 * mean * F.col("wh") + mean * mean * F.col("ww"), F.lit(0.0))
    error = F.when(F.col("k") > 1, F.sqrt(F.col("k") / (F.col("k") - 1) * spread) / F.col("w"))
    found = means.select(
        *LABEL_COLUMNS, "measure", F.col("k").alias("respondents"), mean.alias("mean_hours"), error.alias("std_error")
    )
    reach = INTERVAL * F.col("std_error")
    return found.select(
        "*", (F.col("mean_hours") - reach).alias("low"), (F.col("mean_hours") + reach).alias("high")
    ).orderBy(*LABEL_COLUMNS, "measure")


def fit_margins(
    cells: np.ndarray, rows: np.ndarray, columns: np.ndarray, tolerance: float = 1e-11, most_rounds: int = 20_000
) -> tuple[np.ndarray, np.ndarray] | None:
    """Factors for the rows and columns of ``cells`` that give it these totals; None if there are none.

    Iterative proportional fitting: rows and columns are scaled in turn.
    """
    by_row, by_column = np.ones(len(rows)), np.ones(len(columns))
    for _ in range(most_rounds):
        by_row = rows / (cells @ by_column)
        reached = (by_row @ cells) * by_column
        if np.abs(reached / columns - 1).max() <= tolerance:
            return by_row, by_column
        by_column = columns / (by_row @ cells)
        if not (np.isfinite(by_column).all() and by_column.min() > 1e-200 and by_column.max() < 1e200):
            return None
    return None


def _calibration(sums: list) -> tuple[list[tuple], list[tuple]] | None:
    """Factors per year and day, and per sex and age, from the summed weights of their cells."""
    days = sorted({(r["year"], r["day"]) for r in sums})
    people = sorted({(r["sex"], r["age"]) for r in sums})
    cells = np.zeros((len(days), len(people)))
    for r in sums:
        cells[days.index((r["year"], r["day"])), people.index((r["sex"], r["age"]))] = r["weight"]
    years = np.array([year for year, _ in days])
    shares = np.array([cells[years == year].sum() / (years == year).sum() for year in years])
    factors = fit_margins(cells, shares, cells.sum(axis=0)) if sums else None
    if factors is None:
        return None
    return [tuple([*d, float(f)]) for d, f in zip(days, factors[0])], [tuple([*p, float(f)]) for p, f in zip(people, factors[1])]


def calibrated_weights(survey: DataFrame) -> DataFrame:
    """``tucaseid, tufnwgtp, calibrated_weight`` of every row.

    Each year keeps its total weight, shared equally among its diary days, and each sex and age
    group keeps its own; a row's weight changes by one factor for its year and day and one
    for its sex and age.  Without a usable weight, year or day, and everywhere if no such
    factors exist, the result is null.  Only sums per year, day, sex and age leave the executors.
    """
    weight = F.col(WEIGHT_COLUMN)
    usable = (weight > 0) & (weight < float("inf")) & F.col(DIARY_DAY_COLUMN).between(1, 7) & F.col(YEAR_COLUMN).isNotNull()
    _, sex, age = label_columns()
    rows = survey.select(
        ID_COLUMN, WEIGHT_COLUMN, F.when(usable, F.col(YEAR_COLUMN)).alias("year"),
        F.when(usable, F.col(DIARY_DAY_COLUMN)).alias("day"), sex, age,
    )
    sums = (
        rows.where("year is not null").groupBy("year", "day", "sex", "age")
        .agg(F.sum(WEIGHT_COLUMN).alias("weight")).collect()
    )
    found = _calibration(sums)
    copied = [F.col(ID_COLUMN), F.col(WEIGHT_COLUMN)]
    if found is None:
        return rows.select(*copied, F.lit(None).cast("double").alias("calibrated_weight"))
    spark = survey.sparkSession
    by_day = spark.createDataFrame(found[0], "year int, day int, by_day double")
    by_person = spark.createDataFrame(found[1], "sex string, age string, by_person double")
    joined = rows.join(F.broadcast(by_day), ["year", "day"], "left").join(F.broadcast(by_person), ["sex", "age"], "left")
    return joined.select(*copied, (weight * F.col("by_day") * F.col("by_person")).alias("calibrated_weight"))
