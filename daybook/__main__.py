"""Command line: run a survey job on a tables folder.

    python -m daybook [--local] report  TABLES_DIR [--csv FILE] [--out PATH]
    python -m daybook [--local] ingest  TABLES_DIR OUT_DIR
    python -m daybook [--local] merge   TABLES_DIR OUT_PATH

``report`` prints (or writes as Parquet) the cohort report, ``ingest``
writes typed records and quarantined lines of the delivered CSV lines under
OUT_DIR and prints the per-file report, ``merge`` writes the survey table
with valid deliveries merged in, one row per respondent.  Run through
``spark-submit`` to use a cluster, or pass ``--local`` for a local session.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from daybook.plans import deliveries, survey
from daybook.session import local_session, tune_for_wide_rows
from daybook.sources import delivery
from daybook.sources.tables import read_table


def _session(local: bool) -> SparkSession:
    if local:
        return local_session()
    spark = SparkSession.builder.appName("daybook").getOrCreate()
    tune_for_wide_rows(spark)
    return spark


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="daybook")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("report", help="cohort report of a tables folder")
    p.add_argument("tables_dir")
    p.add_argument("--csv", help="survey CSV file to report on instead of the folder's survey table")
    p.add_argument("--out")
    p = sub.add_parser("ingest", help="validate and store delivered lines")
    p.add_argument("tables_dir")
    p.add_argument("out_dir")
    p = sub.add_parser("merge", help="write the survey table with deliveries merged in")
    p.add_argument("tables_dir")
    p.add_argument("out_path")
    parser.add_argument("--local", action="store_true", help="run on a local session")
    args = parser.parse_args(argv)

    spark = _session(args.local)
    if args.command == "report":
        if args.csv:
            df, unmatched = survey.cohort_report_from_csv(spark, args.csv, args.tables_dir)
        else:
            df = survey.cohort_report_job(spark, args.tables_dir)
            unmatched = survey.load_survey(spark, args.tables_dir)[1].unmatched
        print("Columns of no category:", ", ".join(unmatched))
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(truncate=False)
    elif args.command == "ingest":
        deliveries.ingest_deliveries_job(spark, args.tables_dir, args.out_dir).show(truncate=False)
    else:
        snapshot = read_table(spark, args.tables_dir, survey.SURVEY)
        lines = read_table(spark, args.tables_dir, survey.LINES)
        layout = delivery.layout_from_catalog(read_table(spark, args.tables_dir, survey.CATALOG))
        deliveries.write_merged_survey(snapshot, lines, layout, args.out_path)


if __name__ == "__main__":
    main()
