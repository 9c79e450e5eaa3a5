"""Missing activity minutes, filled with those of a similar respondent.

A donor is drawn for every gap from the days of the same cohort that report the activity.
Cohorts are few and large, so their donors are never gathered: of each cohort and activity
only a pool is drawn by hash that grows with the number of gaps, and a large pool is dealt
into parts, each with its share of the gaps.  All draws are hashes of the row itself, so
neither order nor partitions of the table matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.activities import activity_columns
from daybook.operators.quality import row_fingerprint
from daybook.operators.summary import label_columns
from daybook.session import checkpoint_dir
from daybook.spec import ID_COLUMN, LABEL_COLUMNS

# Donors drawn into a pool: so many for each gap, and at least so many in all.
DONORS_PER_GAP = 4
SMALLEST_POOL = 2000
# Donors in a part of a pool, about.
PART_SIZE = 500

# Identifies a distinct row of the survey together with the respondent's id.
ROW_KEY = "row_key"
FILLED = "filled_activities"


def distinct_days(survey: DataFrame) -> DataFrame:
    """The survey with a key (``row_key``) that tells distinct rows apart; exact copies share theirs."""
    return survey.withColumn(ROW_KEY, row_fingerprint(survey)["h1"])


def _has_gap(names: list[str]) -> Column:
    return F.array_contains(F.array(*(F.col(a).isNull() for a in names)), True)


def _draw(purpose: str, *values: Column | str, below: Column | int) -> Column:
    """A number from 0 to ``below`` - 1 that depends on the values and the purpose alone."""
    return F.pmod(F.xxhash64(F.lit(purpose), *values), below)


def _pools(rows: DataFrame, size: int) -> DataFrame:
    """Per cohort, for each of ``size`` activities: the share of its donors to draw, and the parts to deal them into.

    ``rows`` has the cohort and the numbers of the missing activities (``gaps``) of every distinct row.
    """
    days = rows.groupBy(*LABEL_COLUMNS).agg(F.count(F.lit(1)).alias("days"))
    missing = rows.select(*LABEL_COLUMNS, F.explode("gaps").alias("k")).groupBy(*LABEL_COLUMNS, "k").count()
    missing = missing.groupBy(*LABEL_COLUMNS).agg(
        F.map_from_entries(F.collect_list(F.struct("k", "count"))).alias("missing")
    )

    def pool(k: Column) -> Column:
        gaps = F.coalesce(F.col("missing")[k], F.lit(0))
        known = F.col("days") - gaps
        wanted = F.when(gaps > 0, F.greatest(gaps * DONORS_PER_GAP, F.lit(SMALLEST_POOL))).otherwise(0)
        return F.struct(
            F.coalesce(F.try_divide(wanted, known), F.lit(0.0)).alias("share"),
            F.greatest(F.floor(F.least(wanted, known) / PART_SIZE), F.lit(1)).alias("parts"),
        )

    pools = F.transform(F.array(*map(F.lit, range(size))), pool)
    return days.join(missing, list(LABEL_COLUMNS), "left").select(
        *LABEL_COLUMNS, pools["share"].alias("shares"), pools["parts"].alias("parts")
    )


def fill_missing_minutes(days: DataFrame) -> DataFrame:
    """One row per gap: a distinct survey row and an activity whose minutes are null there.

    ``days`` comes from :func:`distinct_days`.  Returns the row's id, key and cohort, the
    activity, and the ``donor_id`` and ``minutes`` of a day of another respondent in the same
    cohort that reports the activity, each such day being equally likely.  Both are null where
    no one else reports it, or where one respondent has nearly all of several thousand such
    days and none of the others is in the gap's part.  Filled minutes are never passed on.
    """
    names = activity_columns(days)
    numbers = F.array(*map(F.lit, range(len(names))))
    empty = F.array().cast("array<int>")
    missing = F.array_compact(F.array(*(F.when(F.col(a).isNull(), k) for k, a in enumerate(names))))
    rows = days.select(
        ID_COLUMN, ROW_KEY, *label_columns(), F.when(_has_gap(names), missing).otherwise(empty).alias("gaps")
    ).distinct()
    checkpoint_dir(days.sparkSession)
    rows = rows.checkpoint()
    pools = F.broadcast(_pools(rows, len(names)))  # a row per cohort
    part = _draw("part", ROW_KEY, ID_COLUMN, "k", below=F.get("parts", F.col("k"))).alias("part")
    cell = [ID_COLUMN, ROW_KEY, *LABEL_COLUMNS, "k"]

    # A row has one number for all activities, so most rows are left before their keys and cells are needed.
    # It comes from every tenth column: rows alike in these are drawn together, each as likely as any other.
    scale = 1 << 40
    largest = [F.lit(v) for row in pools.select(
        F.concat_ws("/", *LABEL_COLUMNS), F.array_max("shares")).collect() for v in row]  # of each cohort
    largest = F.create_map(*largest)[F.concat_ws("/", *label_columns())] if largest else F.lit(0.0)
    number = _draw("pool", ID_COLUMN, *[c for c in days.columns if c != ROW_KEY][::10], below=F.lit(scale))
    minutes = F.array(*(F.col(a).cast("int") for a in names)).alias("minutes")
    reports = days.where(number < largest * scale).select(
        ID_COLUMN, ROW_KEY, *label_columns(), minutes, number.alias("number")
    ).join(pools, list(LABEL_COLUMNS))

    def drawn(k: Column) -> Column:
        return (F.col("number") < F.get("shares", k) * scale) & F.get("minutes", k).isNotNull()

    chosen = reports.select("*", F.explode(F.filter(numbers, drawn)).alias("k"))
    chosen = chosen.select(*cell, F.get("minutes", F.col("k")).alias("minutes"), part).distinct()

    place = [*LABEL_COLUMNS, "k", "part"]
    donor = F.struct(F.col(ID_COLUMN).alias("id"), ROW_KEY, "minutes")
    donors = chosen.groupBy(*place).agg(F.sort_array(F.collect_list(donor)).alias("donors"))
    gaps = rows.select("*", F.explode("gaps").alias("k")).join(pools, list(LABEL_COLUMNS))
    gaps = gaps.select(*cell, part).join(donors, place, "left")

    def one_of(found: Column, purpose: str) -> Column:
        size = F.nullif(F.size(found), F.lit(0))
        return F.get(found, _draw(purpose, ROW_KEY, ID_COLUMN, "k", below=size).cast("int"))

    first = one_of(F.col("donors"), "donor")
    others = F.filter("donors", lambda d: d["id"] != F.col(ID_COLUMN))
    donor = F.when(first["id"] != F.col(ID_COLUMN), first).otherwise(one_of(others, "other donor"))
    return gaps.withColumn("donor", donor).select(
        ID_COLUMN, ROW_KEY, F.get(F.array(*map(F.lit, names)), F.col("k")).alias("activity"), *LABEL_COLUMNS,
        F.col("donor.id").alias("donor_id"), F.col("donor.minutes").alias("minutes"),
    )


def completed_survey(days: DataFrame, fills: DataFrame) -> DataFrame:
    """All rows and columns of the survey with the gaps filled; ``filled_activities`` names the filled ones."""
    names = activity_columns(days)
    found = fills.where(F.col("donor_id").isNotNull()).groupBy(ID_COLUMN, ROW_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("activity", "minutes"))).alias("fills")
    )
    own = [c for c in days.columns if c != ROW_KEY]
    none = F.array().cast("array<string>")
    whole = days.where(~_has_gap(names)).select(*own, none.alias(FILLED))
    filled = days.where(_has_gap(names)).join(found, [ID_COLUMN, ROW_KEY], "left").select(
        *(F.coalesce(c, F.col("fills")[c]).alias(c) if c in names else c for c in own),
        F.coalesce(F.array_sort(F.map_keys("fills")), none).alias(FILLED),
    )
    return whole.unionByName(filled)
