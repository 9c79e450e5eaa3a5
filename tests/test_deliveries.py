"""Delivered CSV lines: validation against a plain-Python judge, intake, merge."""

from __future__ import annotations

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daybook.operators import deliveries as ops
from daybook.operators.classify import CategoryRules
from daybook.operators.cohorts import cohort_means
from daybook.operators.summary import classify_table, respondent_summary
from daybook.plans import deliveries as jobs
from daybook.session import scratch_dir
from daybook.sources import delivery
from tests.conftest import tables

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _fits(text: str, lo: int, hi: int) -> bool:
    return bool(INT.fullmatch(text)) and lo <= int(text) <= hi


def judge(lines: list[dict], layout: list[str]) -> dict:
    """Reference verdicts, one line at a time, in plain Python."""
    headers = {}
    for r in lines:
        if r["line_no"] == 1:
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            headers[r["file_name"]] = [x.strip(" \t\x0b\x0c\r\n").lower() for x in text.split(",")]
    out = {}
    for r in lines:
        if r["line_no"] <= 1:
            continue
        key = (r["file_name"], r["line_no"])
        names = headers.get(r["file_name"])
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        fields = text.split(",")
        if names is None or sorted(names) != sorted(layout):
            out[key] = (None, "bad_header")
            continue
        if text.strip() == "" or re.fullmatch(r"\s*", text):
            out[key] = (None, "blank_line")
            continue
        if len(fields) != len(names):
            out[key] = (None, "field_count")
            continue
        by_name = dict(zip(names, (f.strip(" \t\x0b\x0c\r\n") for f in fields)))
        if by_name["tucaseid"] == "":
            out[key] = (None, "missing_id")
            continue
        bad = False
        for n, v in by_name.items():
            if v == "":
                continue
            if n == "tucaseid":
                bad |= not _fits(v, -(2**63), 2**63 - 1)
            elif n == "tufnwgtp":
                bad |= not DEC.fullmatch(v)
            else:
                bad |= not _fits(v, -(2**31), 2**31 - 1)
        out[key] = (None, "bad_value") if bad else (int(by_name["tucaseid"]), None)
    return out


@pytest.fixture(scope="module")
def layout():
    t = pq.read_table(f"{tables('sf0.01')}/column_catalog.parquet").to_pylist()
    return [r["column_name"] for r in sorted(t, key=lambda r: r["position"])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_plain_judge(spark, layout, folder):
    d = tables(folder)
    lines = pq.read_table(f"{d}/diary_lines.parquet").to_pylist()
    expected = judge(lines, layout)
    got = {
        (r.file_name, r.line_no): (r.tucaseid, r.reason)
        for r in jobs.delivery_line_validation_job(spark, d).collect()
    }
    assert got == expected
    assert any(reason is not None for _, reason in got.values())


def test_odd_lines_and_headers(spark, layout):
    upper = ",".join(n.upper() for n in layout)
    swapped = list(layout)
    i, j = swapped.index("teage"), swapped.index("telfs")
    swapped[i], swapped[j] = swapped[j], swapped[i]
    values = {n: "0" for n in layout}
    values.update(tucaseid="2024010000000001", teage="30", telfs="1", tufnwgtp="12.5")
    good = ",".join(values[n] for n in layout)
    good_swapped = " " + ", ".join(values[n] for n in swapped) + "\r"
    t = datetime(2025, 3, 1, 12, 0, 0)
    # Invented deliveries for the test: odd headers and damaged lines.
    rows = [
        ("a.csv", 1, upper + "\r", t),
        ("a.csv", 2, good + "\r", t),
        ("a.csv", 3, "   ", t),
        ("a.csv", 4, "#" * 2000, t),
        ("a.csv", 5, good.replace("12.5", "12.5.1"), t),
        ("a.csv", 6, "," + good.split(",", 1)[1], t),
        ("a.csv", 7, good.replace(",30,", ",NA,", 1), t),
        ("a.csv", 8, good.replace(",30,", ",99999999999,", 1), t),
        ("b.csv", 1, ",".join(swapped), t),
        ("b.csv", 2, good_swapped, t),
        ("c.csv", 1, ",".join(layout[:-1]), t),
        ("c.csv", 2, good, t),
        ("d.csv", 2, good, t),
        ("e.csv", 1, ",".join(layout[:-1] + ["teage"]), t),
        ("e.csv", 2, good, t),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp")
    got = {(r.file_name, r.line_no): r.reason for r in delivery.line_verdicts(lines, layout).collect()}
    assert got == {
        ("a.csv", 2): None,
        ("a.csv", 3): "blank_line",
        ("a.csv", 4): "field_count",
        ("a.csv", 5): "bad_value",
        ("a.csv", 6): "missing_id",
        ("a.csv", 7): "bad_value",
        ("a.csv", 8): "bad_value",
        ("b.csv", 2): None,
        ("c.csv", 2): "bad_header",
        ("d.csv", 2): "bad_header",
        ("e.csv", 2): "bad_header",
    }
    records = {r.file_name: r for r in delivery.parse_lines(lines, layout).collect()}
    # Fields bind by header name: the swapped file still reads age 30, status 1.
    assert records["b.csv"].teage == 30 and records["b.csv"].telfs == 1
    assert records["a.csv"].tufnwgtp == 12.5
    checks = {r.file_name: r for r in ops.delivery_header_check(lines, layout).collect()}
    assert checks["a.csv"].upper_case and checks["a.csv"].crlf and checks["a.csv"].header_ok
    assert checks["b.csv"].header_ok and not checks["b.csv"].catalogue_order
    assert checks["c.csv"].missing == [layout[-1]] and not checks["c.csv"].header_ok
    assert checks["c.csv"].repeated == [] and checks["c.csv"].unexpected == []
    assert checks["e.csv"].repeated == ["teage"] and checks["e.csv"].missing == [layout[-1]]


def test_numbers_in_every_notation(spark):
    """Made-up values that some parsers take for numbers, under headers in and out of layout order."""
    layout = ["tucaseid", "tufnwgtp", "teage"]
    values = ["", "7", "+7", "-07", " 7\t", "7.", ".5", ".", "-", "+-7", "7-", "1e3", "7d", "0x1p3", "NaN", "Infinity",
              '"7"', "'7'", "#7", "\u0667", "7 7", "2147483647", "2147483648", "9223372036854775807", "9223372036854775808"]
    rows = []
    for name, order in (("a", layout), ("b", layout[::-1])):
        texts = [order, *([v if c == column else "1" for c in order] for column in layout for v in values)]
        rows += [(name, i, ",".join(t), datetime(2020, 1, 1)) for i, t in enumerate(texts, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string, received_at timestamp")
    verdicts = delivery.line_verdicts(lines, layout)
    found = {(r.file_name, r.line_no): (r.tucaseid, r.reason) for r in verdicts.collect()}
    assert found == judge([r.asDict() for r in lines.collect()], layout)
    # All fields of a line are parsed at once: a cast for each made wide files slow.
    assert "try_cast" not in verdicts._jdf.queryExecution().optimizedPlan().toString()


def test_ingest_is_idempotent(spark):
    d = tables("sf0.01")
    out = scratch_dir(spark, "ingest-test")
    first = [tuple(r) for r in jobs.ingest_deliveries_job(spark, d, out).collect()]
    second = [tuple(r) for r in jobs.ingest_deliveries_job(spark, d, out).collect()]
    assert first == second
    records = spark.read.parquet(f"{out}/records")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert records.count() == sum(r[3] for r in first)
    assert quarantine.count() == sum(r[4] for r in first)
    assert records.select("file_name", "line_no").distinct().count() == records.count()
    for r in first:
        assert r[2] == r[3] + r[4]


def test_upsert_and_merged_table(spark):
    d = tables("odd")
    snapshot = spark.read.parquet(f"{d}/diary_summary.parquet")
    lines = spark.read.parquet(f"{d}/diary_lines.parquet")
    layout = snapshot.columns
    out = scratch_dir(spark, "merged-test")
    jobs.write_merged_survey(snapshot, lines, layout, f"{out}/once")
    once = spark.read.parquet(f"{out}/once")
    assert once.count() == once.select("tucaseid").distinct().count()
    jobs.write_merged_survey(once, lines, layout, f"{out}/twice")
    twice = spark.read.parquet(f"{out}/twice")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0

    summary = jobs.upsert_deliveries_job(spark, d)
    ids = snapshot.select("tucaseid").union(
        delivery.line_verdicts(lines, layout).where("is_valid").select("tucaseid")
    ).distinct()
    assert summary.count() == ids.count()
    # The winner of every replaced id is its latest valid delivery line.
    verdicts = delivery.validate_lines(lines, layout).where("is_valid")
    latest = verdicts.groupBy("tucaseid").agg(
        F.max(F.struct("received_at", "file_name", "line_no")).alias("w"), F.count(F.lit(1)).alias("n")
    )
    joined = summary.join(latest, "tucaseid")
    bad = joined.where(
        (F.col("source_file") != F.col("w.file_name"))
        | (F.col("source_line") != F.col("w.line_no"))
        | (F.col("versions") != F.col("n"))
    )
    assert bad.count() == 0


def test_merged_values_and_report(spark, layout):
    d = tables("odd")
    lines = pq.read_table(f"{d}/diary_lines.parquet").to_pylist()
    headers = {r["file_name"]: r["line"].strip().lower().split(",") for r in lines if r["line_no"] == 1}
    verdicts = judge(lines, layout)
    latest: dict[int, tuple] = {}
    for r in lines:
        tid, reason = verdicts.get((r["file_name"], r["line_no"]), (None, "header"))
        if reason is None:
            version = (r["received_at"], r["file_name"], r["line_no"], r["line"])
            latest[tid] = max(latest.get(tid, version), version)
    snapshot: dict[int, list] = {}
    for r in pq.read_table(f"{d}/diary_summary.parquet").to_pylist():
        snapshot.setdefault(r["tucaseid"], []).append([r[c] for c in layout])

    merged = jobs.merged_survey_table_job(spark, d)
    key = layout.index("tucaseid")
    rows = {r[key]: list(r) for r in merged.select(*layout).collect()}
    assert rows.keys() == latest.keys() | snapshot.keys()
    for tid, row in rows.items():
        if tid in latest:
            _, name, _, line = latest[tid]
            fields = {n.strip(): v.strip() for n, v in zip(headers[name], line.split(","))}
            assert row == [
                None if fields[c] == "" else float(fields[c]) if c == "tufnwgtp" else int(fields[c]) for c in layout
            ]
        else:
            assert row in snapshot[tid]

    # The report drawn from the deliveries directly equals that over the written table.
    rules = CategoryRules.from_table(spark.read.parquet(f"{d}/category_rules.parquet"))
    summary = respondent_summary(merged, classify_table(merged, rules))
    assert jobs.merged_cohort_report_job(spark, d).collect() == cohort_means(summary, respondents=True).collect()


def test_choice_between_snapshot_rows_is_shared(spark):
    rows = [(i, telfs, minutes) for i in range(40) for telfs, minutes in ((1, 900), (3, 5), (5, 100))]
    snapshot = spark.createDataFrame(rows, "tucaseid long, telfs int, t010101 int")
    records = spark.createDataFrame(
        [], "tucaseid long, telfs int, t010101 int, received_at timestamp, file_name string, line_no long"
    )
    one = {r.tucaseid: r.telfs for r in ops.merge_versions(snapshot, records, ["telfs"]).collect()}
    both = {r.tucaseid: r.telfs for r in ops.merge_versions(snapshot, records, ["t010101", "telfs"]).collect()}
    assert one == both and set(one.values()) == {1, 3, 5}


def test_late_arrivals_brute_force(spark, layout):
    d = tables("sf0.01")
    lines = pq.read_table(f"{d}/diary_lines.parquet").to_pylist()
    verdicts = judge(lines, layout)
    received = {r["file_name"]: r["received_at"] for r in lines}
    expected: dict[int, list] = {}
    for (f, _), (tid, reason) in verdicts.items():
        if reason is None:
            s = str(tid)
            at = received[f]
            late = at.year * 12 + at.month - (int(s[:4]) * 12 + int(s[4:6]))
            expected.setdefault(late, []).append((tid, f))
    got = {r.months_late: (r.lines, r.distinct_ids, r.files) for r in jobs.late_arrivals_job(spark, d).collect()}
    assert got == {
        k: (len(v), len({t for t, _ in v}), len({f for _, f in v})) for k, v in expected.items()
    }


def test_second_delivery_adds_to_the_first(spark, layout):
    lines = spark.read.parquet(f"{tables('sf0.01')}/diary_lines.parquet")
    out = scratch_dir(spark, "additive-test")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    jobs.ingest(spark, lines.where(F.col("file_name") == names[0]), layout, out)
    report = jobs.ingest(spark, lines, layout, out).collect()
    assert report == jobs.ingest(spark, lines, layout, out).collect()
    assert spark.read.parquet(f"{out}/records").count() == sum(r.valid_lines for r in report)
    reasons = ops.quarantine_reasons(delivery.line_verdicts(lines, layout)).collect()
    assert sum(r.lines for r in reasons) == sum(r.quarantined_lines for r in report)


def test_intake_takes_later_lines_and_completes_interrupted_batches(spark, monkeypatch):
    layout = ["tucaseid", "tufnwgtp", "teage"]
    first, second = datetime(2025, 3, 1), datetime(2025, 4, 1)
    # Made-up deliveries: a file, its later lines, and the file again with its columns in another order.
    begun = [("a.csv", 1, "tucaseid,tufnwgtp,teage", first), ("a.csv", 2, "1,1.5,30", first)]
    later = [("a.csv", 3, "2,1.5,40", first)]
    again = [("a.csv", 1, "teage,tucaseid,tufnwgtp", second), ("a.csv", 2, "31,1,1.5", second)]
    other = [("b.csv", 1, "tucaseid,tufnwgtp,teage", second), ("b.csv", 2, "3,1.5,50", second)]

    def lines(rows):
        return spark.createDataFrame(rows, "file_name string, line_no int, line string, received_at timestamp")

    def ages():
        return sorted((r.tucaseid, r.teage) for r in spark.read.parquet(f"{out}/records").collect())

    out = scratch_dir(spark, "later-lines-test")
    commit = jobs.commit_batch

    def stops_before_quarantine(rows, folder, batch):
        if folder.endswith("quarantine"):
            raise OSError("stopped")
        return commit(rows, folder, batch)

    monkeypatch.setattr(jobs, "commit_batch", stops_before_quarantine)
    with pytest.raises(OSError, match="stopped"):
        jobs.ingest(spark, lines(begun), layout, out)
    monkeypatch.setattr(jobs, "commit_batch", commit)
    jobs.ingest(spark, lines(begun + other), layout, out)
    assert ages() == [(1, 30), (3, 50)]
    for _ in range(2):
        jobs.ingest(spark, lines(begun + other + later + again), layout, out)
        assert ages() == [(1, 30), (1, 31), (2, 40), (3, 50)]


def test_short_ids_have_no_interview_month(spark):
    rows = [(123, True, "a.csv", datetime(2025, 3, 1)), (2024121234567890, True, "a.csv", datetime(2025, 3, 1))]
    frame = spark.createDataFrame(rows, "tucaseid long, is_valid boolean, file_name string, received_at timestamp")
    assert [tuple(r) for r in ops.late_arrivals(frame).collect()] == [(None, 1, 1, 1), (3, 1, 1, 1)]
