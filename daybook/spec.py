"""Survey layout, labelling rules and record schema.

A diary survey table has one row per respondent day: descriptor columns
(id, age, labour-force status, sex, weights, ...) followed by one column of
minutes per activity code.  Activity columns are grouped into categories by
ordered name-prefix rules; the default preset below is the classic
primary-needs / work / other split of a national time-use survey.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Respondent id and the descriptors the labels and reports read.
ID_COLUMN = "tucaseid"
AGE_COLUMN = "teage"
STATUS_COLUMN = "telfs"
SEX_COLUMN = "tesex"
YEAR_COLUMN = "tuyear"
DIARY_DAY_COLUMN = "tudiaryday"
WEIGHT_COLUMN = "tufnwgtp"

# An activity column is 't' followed by the six-digit activity code.
ACTIVITY_PATTERN = r"^t[0-9]{6}$"
_ACTIVITY_RE = re.compile(ACTIVITY_PATTERN)

LABEL_COLUMNS = ("working", "sex", "age")
MEASURE_COLUMNS = ("primaryNeeds", "work", "other")

# The summary record: three labels and three category totals in hours.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("working", T.StringType(), True),
        T.StructField("sex", T.StringType(), True),
        T.StructField("age", T.StringType(), True),
        T.StructField("primaryNeeds", T.DoubleType(), True),
        T.StructField("work", T.DoubleType(), True),
        T.StructField("other", T.DoubleType(), True),
    ]
)

# Default category rules: (rule order, category, name prefixes).  A column
# belongs to the lowest-order rule having a prefix that starts its name.
DEFAULT_CATEGORY_RULES = (
    (1, "primaryNeeds", ("t01", "t03", "t11", "t1801", "t1803")),
    (2, "work", ("t05", "t1805")),
    (3, "other", ("t02", "t04", "t06", "t07", "t08", "t09", "t10", "t12",
                  "t13", "t14", "t15", "t16", "t18")),
)


def is_activity(name: str) -> bool:
    """True for an activity column name ('t' + six digits)."""
    return bool(_ACTIVITY_RE.match(name))


@dataclass(frozen=True)
class LabelRules:
    """How descriptor codes become the three cohort labels.

    Every label's last value is a catch-all: a null or unknown code takes it.
    Rows are kept when the labour-force status is at most ``max_status``;
    a null status is dropped.
    """

    working_range: tuple[int, int] = (1, 3)  # lo <= telfs < hi
    working_labels: tuple[str, str] = ("working", "not working")
    male_code: int = 1
    sex_labels: tuple[str, str] = ("male", "female")
    age_bands: tuple[tuple[str, int, int], ...] = (("young", 15, 22), ("active", 23, 55))
    age_default: str = "elder"
    max_status: int = 4


@dataclass(frozen=True)
class SurveySpec:
    """Everything the summary needs besides the data and category rules."""

    labels: LabelRules = field(default_factory=LabelRules)
    minutes_per_unit: int = 60  # minutes -> hours
    round_scale: int = 1
    id_column: str = ID_COLUMN
    age_column: str = AGE_COLUMN
    status_column: str = STATUS_COLUMN
    sex_column: str = SEX_COLUMN


DEFAULT_SPEC = SurveySpec()


def survey_field_type(name: str) -> T.DataType:
    """Declared type of a survey column: bigint id, double weight, int otherwise."""
    if name == ID_COLUMN:
        return T.LongType()
    if name == WEIGHT_COLUMN:
        return T.DoubleType()
    return T.IntegerType()


def survey_schema(names: list[str]) -> T.StructType:
    """Typed schema of the survey table for the given column names."""
    return T.StructType([T.StructField(n, survey_field_type(n), True) for n in names])
