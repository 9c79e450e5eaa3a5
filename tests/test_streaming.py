"""Streaming intake: restart after a stop, equality with the batch reports."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from daybook.operators import cohorts, deliveries as ops
from daybook.operators.classify import CategoryRules
from daybook.operators.summary import label_columns, measure_columns
from daybook.functions import employable
from daybook.plans.deliveries import monthly_intake_job
from daybook.plans.streams import monthly_intake_stream_job
from daybook.session import scratch_dir
from daybook.sources import delivery
from daybook.spec import LABEL_COLUMNS, MEASURE_COLUMNS
from daybook.streaming import deliveries as stream
from tests.conftest import tables


def _split_by_file(spark, lines, target):
    """One Parquet folder per delivered file, in arrival order."""
    files = [r.file_name for r in lines.select("file_name", "received_at").distinct().orderBy("received_at", "file_name").collect()]
    for i, f in enumerate(files):
        lines.where(F.col("file_name") == f).coalesce(1).write.parquet(os.path.join(target, f"part{i:04d}"))
    return len(files)


def test_stream_restart_matches_batch(spark):
    d = tables("sf0.01")
    lines = spark.read.parquet(f"{d}/diary_lines.parquet")
    layout = [r.column_name for r in spark.read.parquet(f"{d}/column_catalog.parquet").orderBy("position").collect()]
    classification = CategoryRules.from_table(spark.read.parquet(f"{d}/category_rules.parquet")).classify(layout)
    base = scratch_dir(spark, "stream-test")
    source = os.path.join(base, "source")
    all_files = os.path.join(base, "all")
    n = _split_by_file(spark, lines, all_files)
    assert n >= 2
    out = os.path.join(base, "out")
    local = source.replace("file:", "")
    os.makedirs(local)
    parts = sorted(os.listdir(all_files.replace("file:", "")))
    half = len(parts) // 2

    def run_once():
        src = stream.delivery_line_stream(spark, source, "*.parquet", max_files_per_trigger=1)
        stream.start_intake(src, layout, out).awaitTermination()
        records = stream.record_stream(spark, out, layout)
        stream.start_report(stream.cohort_report_stream(records, classification), out, "cohort").awaitTermination()
        records = stream.record_stream(spark, out, layout)
        stream.start_report(stream.monthly_intake_stream(records), out, "monthly").awaitTermination()

    for p in parts[:half]:
        os.symlink(os.path.join(all_files.replace("file:", ""), p), os.path.join(local, p))
    run_once()
    # The stream stops here; the rest of the files arrive and it restarts.
    for p in parts[half:]:
        os.symlink(os.path.join(all_files.replace("file:", ""), p), os.path.join(local, p))
    run_once()

    got = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "cohort")).collect())
    records = delivery.parse_lines(lines, layout)
    empty = records.limit(0).select(*layout)
    values = {
        "kept": employable("telfs"),
        **dict(zip(LABEL_COLUMNS, label_columns())),
        **dict(zip(MEASURE_COLUMNS, measure_columns(classification))),
    }
    merged = ops.merge_versions(empty, records, values)
    expected = cohorts.cohort_means(
        merged.where("kept").select(*LABEL_COLUMNS, *MEASURE_COLUMNS), respondents=True
    )
    assert got == sorted(tuple(r) for r in expected.collect())

    monthly = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "monthly")).collect())
    batch = ops.monthly_intake(delivery.validate_lines(lines, layout).where("is_valid").select("tucaseid"))
    assert monthly == sorted(tuple(r) for r in batch.collect())


def test_lines_apart_from_their_header_and_retried_batches(spark):
    d = tables("sf0.001")
    lines = spark.read.parquet(f"{d}/diary_lines.parquet")
    layout = delivery.layout_from_catalog(spark.read.parquet(f"{d}/column_catalog.parquet"))
    out = scratch_dir(spark, "apart-test")
    write = stream._write_batch(layout, out)
    parts = [lines.where("line_no % 3 = 2"), lines.where("line_no % 3 = 1"), lines.where("line_no % 3 = 0")]
    for number, part in enumerate(parts):
        write(part, number)
    expected = delivery.parse_lines(lines, layout).select("file_name", "line_no").collect()
    files = sorted(r[0] for r in spark.read.parquet(f"{out}/records").select(F.input_file_name()).distinct().collect())
    write(parts[1], 1)  # the batch is tried again after its records have been read
    records = spark.read.parquet(f"{out}/records")
    assert sorted(records.select("file_name", "line_no").collect()) == sorted(expected)
    assert sorted(r[0] for r in records.select(F.input_file_name()).distinct().collect()) == files


def test_job_reads_a_folder_table_and_resumes(spark):
    d, base = tables("sf0.001"), scratch_dir(spark, "folder-test")
    lines = spark.read.parquet(f"{d}/diary_lines.parquet")
    lines.repartition(3).write.parquet(f"{base}/diary_lines.parquet")
    for name in ("column_catalog", "category_rules"):
        spark.read.parquet(f"{d}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    first = monthly_intake_stream_job(spark, base, f"{base}/out").collect()
    assert first == monthly_intake_job(spark, d).collect()
    assert monthly_intake_stream_job(spark, base, f"{base}/out").collect() == first


def test_reports_keep_state_without_python(spark):
    layout = ["tucaseid", "telfs", "tesex", "teage", "t010101", "t050101", "t120101"]
    classification = CategoryRules.default().classify(layout)
    out = scratch_dir(spark, "no-records")
    spark.range(0).write.parquet(f"{out}/records")
    records = stream.record_stream(spark, out, layout)
    for report in (stream.cohort_report_stream(records, classification), stream.monthly_intake_stream(records)):
        plan = report.kept._jdf.queryExecution().analyzed().toString()
        assert "Aggregate" in plan and "Pandas" not in plan


def test_later_version_replaces_the_earlier_one(spark):
    # Two made-up respondents, one of them delivered twice.
    rows = [(1, "f", 2, "2025-02-01", 10), (1, "f", 3, "2025-03-01", 60), (2, "f", 4, "2025-02-01", None)]
    records = spark.createDataFrame(rows, "tucaseid long, file_name string, line_no long, received_at string, t010101 int")
    records = records.withColumn("received_at", F.to_timestamp("received_at")).selectExpr(
        "*", "1 telfs", "1 tesex", "30 teage", "0 t050101", "0 t120101"
    )
    classification = CategoryRules.default().classify(["t010101", "t050101", "t120101"])
    report = stream.cohort_report_stream(records, classification)
    assert list(map(tuple, report.summarise(report.kept).collect())) == [("working", "male", "active", 2, 1.0, 0.0, 0.0)]
