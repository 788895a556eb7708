"""Distribution bills, peaks and reconciliation on small, made-up logs."""

import datetime

import pytest

from tallyloom.operators import distributions as D
from tallyloom.sources.files import latest_report_run, write_grouped_files

DAY = datetime.date(2026, 2, 1)


@pytest.fixture()
def log_files(spark):
    rows = [("a1", "name d/1", DAY), ("a2", "name d/1", DAY), ("b", "007", DAY), ("none", None, DAY), ("lost", "007", DAY)]
    return spark.createDataFrame(rows, "file string, distribution string, day date")


def _logs(spark, rows):
    """(file, time of day, size) as log lines of 1 February 2026."""
    received = datetime.datetime(2026, 2, 2)
    lines = [(i, file, i, received, f"h - - [01/Feb/2026:{at} +0000] \"GET / HTTP/1.1\" 200 {size}") for i, (file, at, size) in enumerate(rows)]
    return spark.createDataFrame(lines, "log_id bigint, file string, line_no bigint, received_at timestamp, line string")


def test_second_run_replaces_the_first(spark, log_files, scratch_dir):
    rows = [("a1", "00:00:00", 2**30), ("a2", "10:00:00", 2**30), ("b", "10:00:00", "-"), ("none", "10:00:00", 5), ("new", "10:00:00", 5), ("b", "10:00:00", "x")]
    D.distribution_billing_run(_logs(spark, rows), log_files, scratch_dir)
    got = D.distribution_billing_run(_logs(spark, rows * 2), log_files, scratch_dir).collect()
    assert {(r.distribution, r.line_no): r.line for r in got if r.line_no in (1, 3)} == {
        ("name d/1", 1): "Total GB transferred: 4.00 GB", ("name d/1", 3): "Total requests made: 4",
        ("007", 1): "Total GB transferred: 0.00 GB", ("007", 3): "Total requests made: 2",
    }
    saved = latest_report_run(spark, f"{scratch_dir}/reports")
    assert sorted(r.line for r in saved.collect()) == sorted(r.line for r in got)
    assert {r.line for r in latest_report_run(spark, f"{scratch_dir}/unassigned").collect()} == {"none", "new"}


def test_reports_leave_out_totals_that_cannot_be_read(spark, scratch_dir):
    """Totals files as edited by hand: the last value counts, and a broken line voids its file."""
    rows = [("x", 1, "bytes\t1.0"), ("x", 2, "requests 7"), ("x", 3, "bytes 0"), ("y", 1, "bytes 1 2")]
    totals = spark.createDataFrame(rows, "distribution string, line_no int, line string")
    write_grouped_files(totals, f"{scratch_dir}/totals", ["distribution"], "line", ["line_no"])
    got = D.reports_from_totals(spark, f"{scratch_dir}/totals").where("line_no = 4").collect()
    assert [tuple(r) for r in got] == [("x", 4, "Price for requests: 0.01 EUR")]


def test_empty_intervals_count_as_zero(spark, log_files):
    """February has 8064 intervals: the 95% mark is passed by 403 of them."""
    times = [f"{i // 12:02d}:{i % 12 * 5:02d}:00" for i in range(288)]
    few = D.peak_bandwidth(_logs(spark, [("a1", t, 10) for t in times]), log_files).first()
    assert (few.p95_bytes, few.peak_bytes, few.month) == (0, 10, DAY)
    logs = _logs(spark, [("a1", t, i + 1) for i, t in enumerate(times)])
    later = logs.selectExpr("log_id + 1000 log_id", "'a2' file", "line_no", "received_at", "replace(line, '01/Feb', '02/Feb') line")
    many = D.peak_bandwidth(logs.union(later), log_files).first()
    assert (many.p95_bytes, many.peak_bytes) == (sorted([*range(1, 289)] * 2 + [0] * (8064 - 576))[7661 - 1], 288)


def test_each_side_may_lack_a_day(spark, log_files):
    billed = spark.createDataFrame([("007", DAY, 2**30, 0), ("007", DAY, 0, 10), ("gone", DAY, 0, -5)], "distribution string, day date, bytes bigint, requests bigint")
    got = {r.distribution: r for r in D.reconcile_bills(_logs(spark, [("a1", "00:00:00", 7), ("b", "00:00:00", "x")]), log_files, billed).collect()}
    assert got["007"].cost_gap == pytest.approx(0.09) and got["007"].missing_files == 1
    assert (got["name d/1"].logged_bytes, got["name d/1"].billed_requests, got["name d/1"].missing_files) == (7, 0, 1)
    assert got["gone"].cost_gap == pytest.approx(-0.005)


def test_unbilled_lines_are_recovered_or_quarantined(spark, log_files, make_logs, scratch_dir):
    """Made-up lines: two with a referrer after the size, one billed already, and three beyond help."""
    start = 'h - - [] "GET /a b HTTP/1.1" 200'
    lines = [f'{start} 5 "ref x"', f'{start} - x', f"{start} 7", f"{start} {2**63} x", f"{start} 7kB", None]
    logs = make_logs(lines, "a1").union(make_logs([f"{start} 9"], "a1", 50))  # a good copy comes too late
    got = D.recover_unbilled_usage(logs, log_files, f"{scratch_dir}/unreadable").collect()
    assert [(r.distribution, r.day, r.requests, r.bytes) for r in got] == [("name d/1", DAY, 2, 5)]
    assert {r.line for r in spark.read.parquet(f"{scratch_dir}/unreadable").collect()} == set(lines[3:])
