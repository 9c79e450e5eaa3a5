"""Versions of respondents' records and the survey as of a date."""

from __future__ import annotations

from pyspark.sql import functions as F

from daybook.operators.history import extended_history, respondent_history, survey_as_of
from daybook.plans import deliveries
from daybook.session import scratch_dir
from tests.conftest import tables

LAYOUT = ["tucaseid", "a"]
RECORD = "tucaseid long, a int, file_name string, line_no long, received_at timestamp"


def made_up_records(spark):
    """Two arrivals for respondent 1 (one tied), a repeated line, a new respondent, no arrival time."""
    rows = [
        (1, 11, "f", 2, "2025-01-01"), (1, 12, "f", 3, "2025-01-01"), (1, 13, "e", 9, "2025-02-01"),
        (1, 13, "e", 9, "2025-02-01"), (3, None, "e", 4, "2025-02-01"), (2, 99, "g", 2, None),
    ]
    return spark.createDataFrame(rows, RECORD.replace("timestamp", "string")).withColumn(
        "received_at", F.to_timestamp("received_at")
    )


def plain(df):
    def month(column):
        return F.date_format(column, "MM")

    rows = df.select("tucaseid", "a", month("valid_from"), month("valid_to"), "source_line").collect()
    return sorted(map(tuple, rows), key=str)


def test_versions_follow_arrivals_in_any_order(spark):
    survey = spark.createDataFrame([(1, 10), (1, 10), (2, 20)], "tucaseid long, a int")
    records = made_up_records(spark)
    whole = respondent_history(survey, records, LAYOUT)
    expected = [
        (1, 10, None, "01", None), (1, 12, "01", "02", 3), (1, 13, "02", None, 9),
        (2, 20, None, None, None), (3, None, "02", None, 4),
    ]
    assert plain(whole) == sorted(expected, key=str)
    late_first = respondent_history(survey, records.where("file_name = 'e'"), LAYOUT)
    assert plain(extended_history(late_first, records, LAYOUT)) == plain(whole)
    assert plain(extended_history(whole, records.limit(0), LAYOUT)) == plain(whole)
    assert plain(respondent_history(survey.limit(0), records.limit(0), LAYOUT)) == []


def test_survey_as_of_a_time_equals_the_merge_up_to_then(spark):
    snapshot, _, layout = deliveries._snapshot_and_records(spark, tables("odd"))
    lines = spark.read.parquet(f"{tables('odd')}/diary_lines.parquet")
    path = scratch_dir(spark, "history")
    versions = deliveries.respondent_history_job(spark, tables("odd"), path)
    assert versions.count() == versions.select("tucaseid", "valid_from").distinct().count()
    times = sorted(r[0] for r in lines.select("received_at").distinct().collect() if r[0])
    time = times[len(times) // 2]
    merged = scratch_dir(spark, "merged")
    deliveries.write_merged_survey(snapshot, lines.where(F.col("received_at") <= F.lit(time)), layout, merged)
    then, expected = survey_as_of(spark.read.parquet(path), time, layout), spark.read.parquet(merged)
    assert then.count() == expected.count() > 0
    assert then.exceptAll(expected).isEmpty()
