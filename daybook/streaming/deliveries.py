"""Streaming intake of delivered survey lines.

Two chained streaming queries, each with its own checkpoint:

1. **Intake** reads delivery lines as a file stream.  A line is validated
   with the batch validation code as soon as its file's header has arrived;
   until then it waits.  Every micro-batch adds its records and its
   quarantined lines in one step each, and a retried batch leaves in place
   what it had added, so a report that has read it counts nothing twice.
2. **Reports** read the typed records as a stream.  A streaming aggregation
   keeps the current version per respondent id (latest ``received_at``, then
   greater ``file_name``, then greater ``line_no``), and each micro-batch sums
   all current versions per cohort.  So a batch takes time for every respondent
   so far; with many respondents, take in more lines at a time.

Checkpoints make both queries resume after a stop without losing or
double-counting lines; late lines are never dropped (no watermark).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from daybook.functions import age_label, employable, null_propagating_sum, sex_label, working_label
from daybook.operators.classify import Classification
from daybook.operators.deliveries import interview_month
from daybook.session import checkpoint_dir
from daybook.sources import delivery
from daybook.sources.batches import commit_batch
from daybook.spec import DEFAULT_SPEC, ID_COLUMN, LABEL_COLUMNS, MEASURE_COLUMNS, SurveySpec, survey_schema

LINES_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"


def delivery_line_stream(
    spark: SparkSession,
    source_dir: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Delivery lines (file_name, line_no, line, received_at) as a file stream.

    Files are found at any depth below ``source_dir``.
    """
    reader = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("pathGlobFilter", file_pattern)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _write_batch(layout: Sequence[str], out_dir: str):
    """Judge each line once its file's header is there, whichever comes first."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, str(batch_id)
        checkpoint_dir(spark)

        def commit(rows: DataFrame, table: str) -> None:
            commit_batch(rows, os.path.join(out_dir, table), name)

        def committed(table: str) -> DataFrame:
            return spark.read.schema(f"{LINES_SCHEMA}, batch bigint").parquet(os.path.join(out_dir, table))

        columns = batch.columns
        commit(batch.where("line_no = 1"), "headers")
        headers = committed("headers").where(F.col("batch") <= batch_id)
        data = batch.where("line_no > 1")
        commit(data.join(headers, "file_name", "left_anti").select(columns), "waiting")
        fresh = headers.where(F.col("batch") == batch_id)
        earlier = committed("waiting").where(F.col("batch") < batch_id)
        due = data.join(headers, "file_name", "left_semi").select(columns).unionByName(
            earlier.join(fresh, "file_name", "left_semi").select(columns)
        )
        needed = headers.join(due.select("file_name"), "file_name", "left_semi")
        needed = needed.select(columns).dropDuplicates(["file_name"])
        validated = delivery.validate_lines(due.unionByName(needed), layout).checkpoint()
        commit(delivery.typed_records(validated, layout), "records")
        commit(delivery.quarantined_lines(validated), "quarantine")

    return write


def start_intake(
    lines_stream: DataFrame,
    layout: Sequence[str],
    out_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate streamed lines per micro-batch; write records and quarantine."""
    writer = lines_stream.writeStream.foreachBatch(_write_batch(list(layout), out_dir)).option(
        "checkpointLocation", os.path.join(out_dir, "_checkpoints", "intake")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def record_stream(spark: SparkSession, out_dir: str, layout: Sequence[str]) -> DataFrame:
    """Typed records written by :func:`start_intake`, read as a stream."""
    schema = survey_schema(list(layout))
    for name, dtype in (
        ("file_name", T.StringType()),
        ("line_no", T.LongType()),
        ("received_at", T.TimestampType()),
        ("batch", T.LongType()),
    ):
        schema = schema.add(name, dtype)
    return spark.readStream.schema(schema).parquet(os.path.join(out_dir, "records"))


@dataclass(frozen=True)
class RunningReport:
    """A streaming aggregate that Spark keeps as state, and the report made of all its rows."""

    kept: DataFrame
    summarise: Callable[[DataFrame], DataFrame]


def cohort_report_stream(
    records: DataFrame, classification: Classification, spec: SurveySpec = DEFAULT_SPEC
) -> RunningReport:
    """Streaming cohort report over the current version of each respondent.

    The state holds the labels and category minutes of that version only.
    Report: working, sex, age, respondents and rounded mean hours.
    """
    version = F.struct(
        "received_at",
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        F.coalesce(employable(spec.status_column, spec.labels), F.lit(False)).alias("kept"),
        working_label(spec.status_column, spec.labels).alias("working"),
        sex_label(spec.sex_column, spec.labels).alias("sex"),
        age_label(spec.age_column, spec.labels).alias("age"),
        *[null_propagating_sum(cols).alias(cat) for cat, cols in classification.categories.items()],
    )
    current = records.select(ID_COLUMN, version.alias("version")).groupBy(ID_COLUMN).agg(
        F.max("version").alias("version")
    )

    def mean_hours(measure: str) -> Column:
        mean = F.try_divide(F.sum(measure).cast("double"), F.count(measure)) / F.lit(spec.minutes_per_unit)
        return F.round(mean, spec.round_scale).alias(measure)

    def summarise(versions: DataFrame) -> DataFrame:
        return versions.select("version.*").where("kept").groupBy(*LABEL_COLUMNS).agg(
            F.count("*").alias("respondents"), *map(mean_hours, MEASURE_COLUMNS)
        )

    return RunningReport(current, summarise)


def monthly_intake_stream(records: DataFrame) -> RunningReport:
    """Running valid lines and distinct ids per interview month."""
    keyed = records.select(interview_month(F.col(ID_COLUMN)).alias("interview_month"), ID_COLUMN)
    per_id = keyed.groupBy("interview_month", ID_COLUMN).agg(F.count("*").alias("lines"))

    def summarise(ids: DataFrame) -> DataFrame:
        return ids.groupBy("interview_month").agg(
            F.sum("lines").alias("valid_lines"), F.count("*").alias("distinct_ids")
        )

    return RunningReport(per_id, summarise)


def start_report(report: RunningReport, out_dir: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Run a report; each batch overwrites ``out_dir/name``.

    State is kept on the executors' disks, so it may outgrow their memory.  A folder whose
    report had kept its state in another form gets a new report over all its records.
    """
    report.kept.sparkSession.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    target = os.path.join(out_dir, name)

    def write(batch: DataFrame, batch_id: int) -> None:
        report.summarise(batch).write.mode("overwrite").parquet(target)

    writer = (
        report.kept.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", f"{name}-rows"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
