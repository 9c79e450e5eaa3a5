"""Survey values that delivered corrections change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.spec import ID_COLUMN


def latest_records(records: DataFrame) -> DataFrame:
    """Of each respondent's delivered records the one that arrived last.

    Ties go to the greater file name and then the greater line number.
    """
    order = [F.col(c).desc() for c in ("received_at", "file_name", "line_no")]
    newest = F.row_number().over(Window.partitionBy(ID_COLUMN).orderBy(*order))
    return records.withColumn("_place", newest).where("_place = 1").drop("_place")


def correction_log(survey: DataFrame, records: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Every value in ``survey`` that a respondent's latest record changes, with both values.

    One row per respondent, column and distinct old value; null is a value of its own.
    Both rows are compared as arrays, so only cells that differ become rows.
    """
    columns = [c for c in layout if c != ID_COLUMN]

    def values(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(ID_COLUMN, F.array(*(F.col(c).cast("double") for c in columns)).alias(name))

    # Spark takes an array for a few bytes and would broadcast one of the wide tables.
    both = values(survey, "old").join(values(latest_records(records), "new").hint("merge"), ID_COLUMN)
    cells = F.transform(
        F.arrays_zip("old", "new"),
        lambda cell, k: F.struct(k.alias("k"), cell["old"].alias("old_value"), cell["new"].alias("new_value")),
    )
    changed = F.filter(cells, lambda cell: ~cell["old_value"].eqNullSafe(cell["new_value"]))
    return both.select(ID_COLUMN, F.explode(changed).alias("cell")).select(
        ID_COLUMN,
        F.get(F.array(*map(F.lit, columns)), F.col("cell.k")).alias("column_name"),
        "cell.old_value", "cell.new_value",
    ).distinct()
