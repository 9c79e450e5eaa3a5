"""How far delivered files depart from the survey, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.measures import cells
from daybook.spec import ID_COLUMN


def delivery_drift(survey: DataFrame, records: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Null share and mean of every column in each file's ``records``, beside those of ``survey``.

    ``shift`` is the distance of the means in standard deviations of the survey's values.
    It is null where a mean is missing or the survey's values don't vary.
    """
    columns = [c for c in layout if c != ID_COLUMN]
    null_share = F.avg(F.col("value").isNull().cast("double"))
    files = cells(records, ["file_name"], columns, "double").groupBy("file_name", "k").agg(
        F.count("*").alias("valid_lines"), null_share.alias("null_share"), F.avg("value").alias("mean_value")
    )
    varies = F.min("value") < F.max("value")
    usual = cells(survey, [], columns, "double").groupBy("k").agg(
        null_share.alias("survey_null_share"), F.avg("value").alias("survey_mean"),
        F.when(varies, F.stddev_samp("value")).alias("spread"),
    )
    # One row per column of the layout, whatever the survey's size.
    return files.join(F.broadcast(usual), "k", "left").select(
        "file_name", F.get(F.array(*map(F.lit, columns)), F.col("k")).alias("column_name"),
        "valid_lines", "null_share", "mean_value", "survey_null_share", "survey_mean",
        ((F.col("mean_value") - F.col("survey_mean")) / F.col("spread")).alias("shift"),
    )
