"""Delivery jobs: validate, ingest and merge delivered survey CSV lines."""

from __future__ import annotations

import os
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import cohorts, deliveries
from daybook.operators.classify import CategoryRules
from daybook.operators.corrections import correction_log
from daybook.operators.drift import delivery_drift
from daybook.operators.history import VERSION_COLUMNS, extended_history, respondent_history
from daybook.functions import employable
from daybook.operators.summary import classify_table, label_columns, measure_columns
from daybook.spec import LABEL_COLUMNS, MEASURE_COLUMNS
from daybook.plans.survey import CATALOG, LINES, RULES, SURVEY
from daybook.sources import delivery
from daybook.session import checkpoint_dir, path_exists, scratch_dir, tune_for_wide_rows
from daybook.sources.batches import commit_batch
from daybook.sources.tables import read_table


def _lines_and_layout(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    tune_for_wide_rows(spark)
    lines = read_table(spark, tables_dir, LINES)
    layout = delivery.layout_from_catalog(read_table(spark, tables_dir, CATALOG))
    return lines, layout


def delivery_header_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header of every delivered file checked against the survey layout."""
    lines, layout = _lines_and_layout(spark, tables_dir)
    return deliveries.delivery_header_check(lines, layout)


def delivery_line_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and quarantine reason for every delivered data line."""
    lines, layout = _lines_and_layout(spark, tables_dir)
    return delivery.line_verdicts(lines, layout)


def parse_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed survey records parsed from the delivered lines, bound by header name."""
    lines, layout = _lines_and_layout(spark, tables_dir)
    return delivery.parse_lines(lines, layout)


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many months after the interview delivered records arrive."""
    lines, layout = _lines_and_layout(spark, tables_dir)
    v = delivery.validate_lines(lines, layout).select(
        "file_name", "received_at", "is_valid", "tucaseid"
    )
    return deliveries.late_arrivals(v)


def quarantine_reasons_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each delivered file are quarantined, and why."""
    lines, layout = _lines_and_layout(spark, tables_dir)
    return deliveries.quarantine_reasons(delivery.line_verdicts(lines, layout))


def monthly_intake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid delivered lines and distinct ids per interview month (batch)."""
    lines, layout = _lines_and_layout(spark, tables_dir)
    v = delivery.validate_lines(lines, layout).where("is_valid").select("tucaseid")
    return deliveries.monthly_intake(v)


LINE_KEY = ["file_name", "line_no", "received_at"]


def _with_lines_of(lines: DataFrame, listed: DataFrame, how: str, key: list[str] = LINE_KEY) -> DataFrame:
    """Semi or anti join on a line's coordinates, of which any may be null."""
    listed = listed.select(*(F.col(k).alias(f"_{k}") for k in key))
    return lines.join(listed, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]), how)


def _validate_deliveries(lines: DataFrame, headers: DataFrame, layout: list[str]) -> DataFrame:
    """Judge data lines by the latest header of their file that had arrived with them.

    A file can be delivered again under its name, with its columns in another order.
    """
    headers = headers.select("file_name", "received_at", "line").dropDuplicates(["file_name", "received_at"])
    arrivals = headers.groupBy("file_name").agg(F.array_sort(F.collect_set("received_at")).alias("_arrivals"))
    earlier = F.filter("_arrivals", lambda t: t <= F.col("received_at"))
    arrival = F.coalesce(F.try_element_at(earlier, F.lit(-1)), F.try_element_at("_arrivals", F.lit(1)))

    def keyed(rows: DataFrame, at: Column) -> DataFrame:
        name = F.concat(F.coalesce(F.unix_micros(at).cast("string"), F.lit("")), F.lit("/"), "file_name")
        return rows.select(name.alias("file_name"), "line_no", "line", "received_at")

    data = keyed(lines.where("line_no > 1").join(arrivals, "file_name", "left"), arrival)
    heads = keyed(headers.withColumn("line_no", F.lit(1)), F.col("received_at"))
    judged = delivery.validate_lines(data.unionByName(heads), layout)
    return judged.withColumn("file_name", F.regexp_replace("file_name", "^[^/]*/", ""))


def ingest(
    spark: SparkSession,
    lines: DataFrame,
    layout: list[str],
    out_dir: str,
) -> DataFrame:
    """Write typed records and quarantined lines under ``out_dir``; report per file.

    ``out_dir/records`` gets one typed record per valid line (survey columns
    plus file_name, line_no, received_at) and ``out_dir/quarantine`` the
    invalid lines with their reason and raw text.  Lines taken in before are
    passed over, so deliveries add up and a rerun changes nothing; later lines
    of a file and files delivered again are taken in.  Each batch's lines are
    listed in ``out_dir/lines`` first, and a batch that was interrupted is
    completed from its list.  The report is computed from the tables.
    """
    checkpoint_dir(spark)
    taken, records, quarantine = (os.path.join(out_dir, name) for name in ("lines", "records", "quarantine"))

    def complete(batch: str) -> None:
        listed = spark.read.parquet(taken)
        headers = listed.where("line_no = 1").select("file_name", "received_at", F.col("header").alias("line"))
        chosen = _with_lines_of(lines, listed.where(F.col("batch") == batch), "left_semi")
        validated = _validate_deliveries(chosen, headers, layout).checkpoint()
        commit_batch(delivery.typed_records(validated, layout), records, batch)
        commit_batch(delivery.quarantined_lines(validated), quarantine, batch)

    new = lines
    if path_exists(spark, taken):
        for row in spark.read.parquet(taken).select("batch").distinct().collect():
            if not path_exists(spark, os.path.join(quarantine, f"batch={row['batch']}")):
                complete(row["batch"])
        new = _with_lines_of(new, spark.read.parquet(taken), "left_anti")
    files = os.path.join(out_dir, "files")
    if path_exists(spark, files):  # folders begun when whole files were listed
        new = _with_lines_of(new, spark.read.parquet(files), "left_anti", ["file_name", "received_at"])
    new = new.select(*LINE_KEY, F.when(F.col("line_no") == 1, F.col("line")).alias("header")).checkpoint()
    if not new.isEmpty():
        batch = f"lines-{uuid.uuid4().hex}"
        commit_batch(new, taken, batch)
        complete(batch)
    elif not path_exists(spark, records):
        return deliveries.ingest_report(lines, delivery.line_verdicts(lines, layout))
    verdicts = spark.read.parquet(records).select(
        "file_name", F.lit(True).alias("is_valid"), "tucaseid"
    )
    rejected = spark.read.parquet(quarantine).select(
        "file_name", F.lit(False).alias("is_valid"), F.lit(None).cast("bigint").alias("tucaseid")
    )
    return deliveries.ingest_report(lines, verdicts.unionByName(rejected))


def ingest_deliveries_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Whole intake job: write records and quarantine, return the per-file report.

    Without ``out_dir`` the output goes to a new folder under the session's
    shared checkpoint folder.
    """
    lines, layout = _lines_and_layout(spark, tables_dir)
    target = out_dir or scratch_dir(spark, "ingest")
    return ingest(spark, lines, layout, target)


def ingest_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file intake report (lines, valid, quarantined, distinct ids), no writes."""
    lines, layout = _lines_and_layout(spark, tables_dir)
    verdicts = delivery.line_verdicts(lines, layout)
    return deliveries.ingest_report(lines, verdicts)


def _snapshot_and_records(spark: SparkSession, tables_dir: str):
    lines, layout = _lines_and_layout(spark, tables_dir)
    snapshot = read_table(spark, tables_dir, SURVEY).select(*layout)
    records = delivery.parse_lines(lines, layout)
    return snapshot, records, layout


def upsert_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning version per respondent id after merging valid deliveries."""
    snapshot, records, _ = _snapshot_and_records(spark, tables_dir)
    return deliveries.upsert_summary(deliveries.merge_versions(snapshot, records))


def correction_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every survey value that a delivered correction changes, for review before a merge."""
    snapshot, records, layout = _snapshot_and_records(spark, tables_dir)
    return correction_log(snapshot, records, layout)


def delivery_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each column of a delivered file departs from the survey, to catch miscoded or emptied ones."""
    snapshot, records, layout = _snapshot_and_records(spark, tables_dir)
    return delivery_drift(snapshot, records, layout)


def write_merged_survey(
    snapshot: DataFrame, lines: DataFrame, layout: list[str], out_path: str
) -> None:
    """Write the merged survey table: one row per id, the layout's columns.

    Applying the same deliveries to the written table again yields the same
    table, since a delivery wins over a snapshot row carrying its values.
    """
    records = delivery.parse_lines(lines, layout)
    values = [c for c in layout if c != "tucaseid"]
    merged = deliveries.merge_versions(snapshot.select(*layout), records, values)
    merged.select(*layout).write.mode("overwrite").parquet(out_path)


def merged_survey_table_job(
    spark: SparkSession, tables_dir: str, out_path: str | None = None
) -> DataFrame:
    """Write the survey table with deliveries merged in, one row per respondent, and return it.

    Without ``out_path`` it goes to a new folder beside the checkpoints.
    """
    lines, layout = _lines_and_layout(spark, tables_dir)
    out_path = out_path or scratch_dir(spark, "merged-survey")
    write_merged_survey(read_table(spark, tables_dir, SURVEY), lines, layout, out_path)
    return spark.read.parquet(out_path)


def respondent_history_job(
    spark: SparkSession, tables_dir: str, out_path: str | None = None, earlier: str | None = None
) -> DataFrame:
    """Write every version of each respondent's record; return the versions' times and sources.

    The deliveries are added to the history written at ``earlier``, if given, else to the
    survey table.  Without ``out_path`` the result goes to a new folder beside the checkpoints;
    it can't be the folder of the earlier history, which stays as it is.  Read the written
    table with ``survey_as_of`` for the survey at any time.
    """
    snapshot, records, layout = _snapshot_and_records(spark, tables_dir)
    if earlier:
        versions = extended_history(spark.read.parquet(earlier), records, layout)
    else:
        versions = respondent_history(snapshot, records, layout)
    out_path = out_path or scratch_dir(spark, "respondent-history")
    versions.write.parquet(out_path)
    return spark.read.parquet(out_path).select("tucaseid", *VERSION_COLUMNS)


def merged_cohort_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort report over the survey after deliveries are merged in.

    Each row's labels and category hours are computed before the merge, so
    only those few columns travel through the merge shuffle.
    """
    snapshot, records, layout = _snapshot_and_records(spark, tables_dir)
    rules = CategoryRules.from_table(read_table(spark, tables_dir, RULES))
    classification = classify_table(snapshot, rules)
    values = {
        "kept": employable("telfs"),
        **dict(zip(LABEL_COLUMNS, label_columns())),
        **dict(zip(MEASURE_COLUMNS, measure_columns(classification))),
    }
    merged = deliveries.merge_versions(snapshot, records, values)
    summary = merged.where(F.col("kept")).select(*LABEL_COLUMNS, *MEASURE_COLUMNS)
    return cohorts.cohort_means(summary, respondents=True)
