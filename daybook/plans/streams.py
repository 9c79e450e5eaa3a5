"""Streaming jobs over the delivery lines of a tables folder.

Each job runs the intake query and then the report query until the
available input is consumed (``availableNow``) and returns the final report.
Given an output folder it goes on from where the last run there stopped; by
default it starts in a new folder beside the checkpoints.  For a
continuously running deployment call the functions of
:mod:`daybook.streaming.deliveries` with processing-time triggers and a
fixed output folder; the same checkpoints then carry progress across
restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.classify import CategoryRules
from daybook.plans.survey import CATALOG, LINES, RULES
from daybook.session import is_folder, path_exists, scratch_dir, tune_for_wide_rows
from daybook.sources import delivery
from daybook.sources.tables import read_table, table_path
from daybook.spec import LABEL_COLUMNS
from daybook.streaming import deliveries as stream

COHORT_STREAM_SCHEMA = (
    "working string, sex string, age string, respondents bigint, "
    "primaryNeeds double, work double, other double"
)
INTAKE_STREAM_SCHEMA = "interview_month int, valid_lines bigint, distinct_ids bigint"


def _intake(spark: SparkSession, tables_dir: str, out_dir: str) -> list[str]:
    tune_for_wide_rows(spark)
    layout = delivery.layout_from_catalog(read_table(spark, tables_dir, CATALOG))
    table = table_path(tables_dir, LINES)
    if is_folder(spark, table):
        lines = stream.delivery_line_stream(spark, table)
    else:
        lines = stream.delivery_line_stream(spark, tables_dir, os.path.basename(table))
    stream.start_intake(lines, layout, out_dir).awaitTermination()
    return layout


def _result(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    path = os.path.join(out_dir, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def cohort_report_stream_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cohort report kept current while delivery lines stream in."""
    out_dir = out_dir or scratch_dir(spark, "cohort-report-stream")
    layout = _intake(spark, tables_dir, out_dir)
    rules = CategoryRules.from_table(read_table(spark, tables_dir, RULES))
    classification = rules.classify(layout).require_columns()
    records = stream.record_stream(spark, out_dir, layout)
    report = stream.cohort_report_stream(records, classification)
    stream.start_report(report, out_dir, "cohort_report").awaitTermination()
    return _result(spark, out_dir, "cohort_report", COHORT_STREAM_SCHEMA).orderBy(*LABEL_COLUMNS)


def monthly_intake_stream_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Running count of delivered respondents per interview month."""
    out_dir = out_dir or scratch_dir(spark, "monthly-intake-stream")
    layout = _intake(spark, tables_dir, out_dir)
    records = stream.record_stream(spark, out_dir, layout)
    report = stream.monthly_intake_stream(records)
    stream.start_report(report, out_dir, "monthly_intake").awaitTermination()
    return _result(spark, out_dir, "monthly_intake", INTAKE_STREAM_SCHEMA).orderBy(
        F.col("interview_month")
    )
