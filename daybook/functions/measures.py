"""Arithmetic over activity columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that are added in one expression.
GROUP = 16


def null_propagating_sum(columns: Sequence[str], zero_type: str = "bigint") -> Column:
    """Sum of the named columns across a row; null when any of them is null.

    Columns are added in short groups, and an array of the groups' sums is folded.  Folding
    over all columns takes several times as long, and adding hundreds of columns in one
    expression makes code that is slow to compile.
    """
    if not columns:
        raise ValueError("cannot sum an empty list of columns")
    terms = [F.col(c).cast(zero_type) for c in columns]
    groups = [reduce(add, terms[i : i + GROUP]) for i in range(0, len(terms), GROUP)]
    return F.aggregate(F.array(*groups), F.lit(0).cast(zero_type), lambda acc, x: acc + x)


def cells(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], value_type: str) -> DataFrame:
    """``keys``, ``k`` and ``value``: a row for each of the numbered ``columns`` of each row.

    Spark doesn't compile a step that both reads hundreds of columns and goes through their
    cells, and then takes many times as long for each.  A function over an array's elements
    is a step of its own, so one that gets the whole list of cells keeps the two apart.
    """
    values = F.array(*(F.col(c).cast(value_type) for c in columns))
    gathered = F.get(F.transform(F.array(values), lambda whole: whole), F.lit(0))
    # The outer form has the same rows, as no list is empty, and doesn't gather cells twice to test for that.
    return rows.select(*keys, gathered.alias("_cells")).select(*keys, F.posexplode_outer("_cells").alias("k", "value"))


def hours(minutes: Column, minutes_per_hour: int = 60) -> Column:
    """Minutes to hours as a double, unrounded."""
    return minutes.cast("double") / F.lit(minutes_per_hour)


def whole_minutes(hours_col: Column, minutes_per_hour: int = 60) -> Column:
    """The minutes that an hours column was made from, as an exact integer."""
    return F.round(hours_col * F.lit(minutes_per_hour)).cast("bigint")


def exact_mean_hours(hours_col: Column, minutes_per_hour: int = 60) -> Column:
    """Mean of an hours column whose values are whole minutes / ``minutes_per_hour``.

    The minutes are recovered exactly and summed as integers, so the mean is
    the correctly rounded double of the exact rational mean and rounding
    half up is decided on the true value, not on floating-point noise of a
    long sum.  Nulls are skipped; the mean of no value is null.
    """
    minutes = whole_minutes(hours_col, minutes_per_hour)
    return F.try_divide(F.sum(minutes).cast("double"), F.count(hours_col)) / F.lit(minutes_per_hour)


def round_half_up(c: Column, scale: int = 1) -> Column:
    """Round half up to ``scale`` decimals (Spark's ``round`` is HALF_UP)."""
    return F.round(c, scale)


def weighted_mean(value: Column, weight: Column) -> Column:
    """sum(w * v) / sum(w) over rows where v is not null; null if none."""
    w = F.when(value.isNotNull(), weight)
    return F.sum(value * weight) / F.sum(w)
