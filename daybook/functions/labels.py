"""Cohort labels computed from raw descriptor codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.spec import DEFAULT_SPEC, LabelRules


def working_label(status: Column | str, rules: LabelRules = DEFAULT_SPEC.labels) -> Column:
    """'working' when lo <= status < hi, else 'not working' (null included)."""
    c = F.col(status) if isinstance(status, str) else status
    lo, hi = rules.working_range
    yes, no = rules.working_labels
    return F.when((c >= lo) & (c < hi), F.lit(yes)).otherwise(F.lit(no))


def sex_label(sex: Column | str, rules: LabelRules = DEFAULT_SPEC.labels) -> Column:
    """'male' for the male code, else 'female' (null and odd codes included)."""
    c = F.col(sex) if isinstance(sex, str) else sex
    male, female = rules.sex_labels
    return F.when(c == rules.male_code, F.lit(male)).otherwise(F.lit(female))


def age_label(age: Column | str, rules: LabelRules = DEFAULT_SPEC.labels) -> Column:
    """First age band containing the age (bounds inclusive), else the catch-all."""
    c = F.col(age) if isinstance(age, str) else age
    expr = None
    for label, lo, hi in rules.age_bands:
        cond = (c >= lo) & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(rules.age_default)
    return expr.otherwise(F.lit(rules.age_default))


def employable(status: Column | str, rules: LabelRules = DEFAULT_SPEC.labels) -> Column:
    """Row filter: status at most ``max_status``; a null status is dropped."""
    c = F.col(status) if isinstance(status, str) else status
    return c <= rules.max_status
