"""Column expressions shared by the survey operators.

Everything here returns a built-in Spark ``Column``, so the work stays in the
JVM, inside whole-stage code generation, with no Python per row.
"""

from daybook.functions.labels import age_label, employable, sex_label, working_label
from daybook.functions.measures import (
    exact_mean_hours,
    hours,
    null_propagating_sum,
    round_half_up,
    weighted_mean,
    whole_minutes,
)

__all__ = [
    "age_label",
    "employable",
    "exact_mean_hours",
    "hours",
    "null_propagating_sum",
    "round_half_up",
    "sex_label",
    "weighted_mean",
    "whole_minutes",
    "working_label",
]
