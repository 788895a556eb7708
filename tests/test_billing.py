"""Usage totals, totals files and bills.

All log lines and totals files here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.numbers import saved_double_text
from tallyloom.operators import billing as B
from tallyloom.sources.files import read_numbered_lines


@pytest.mark.parametrize(
    "value, text",
    [
        (0.0, "0.0"),
        (1000.0, "1000.0"),
        (4159600640.0, "4.15960064E9"),
        (1e7, "1.0E7"),
        (9999999.0, "9999999.0"),
        (-2.5e-4, "-2.5E-4"),
        (0.001, "0.001"),
        (0.1, "0.1"),
        (123456789012.0, "1.23456789012E11"),
        (5463.0, "5463.0"),
    ],
)
def test_saved_double_text(value, text):
    assert saved_double_text(value) == text
    assert float(text) == value


REPORT_CASES = [
    (0, 0, ["0.00", "0.00", "0", "0.00", "0.00"]),
    (0, 5, ["0.00", "0.00", "5", "0.01", "0.01"]),
    (0, 15, ["0.00", "0.00", "15", "0.01", "0.01"]),
    (134217728, 0, ["0.12", "0.01", "0", "0.00", "0.01"]),
    (53687091, 4, ["0.05", "0.00", "4", "0.00", "0.01"]),
    (2199023255552, 2000000, ["2048.00", "163.84", "2000000", "2000.00", "2163.84"]),
]


@pytest.mark.parametrize("bytes_, requests, shown", REPORT_CASES)
def test_report_rounding(spark, bytes_, requests, shown):
    usage = spark.createDataFrame([(bytes_, requests)], "bytes bigint, requests bigint")
    lines = [r["line"] for r in B.bill_lines(B.with_charges(usage)).orderBy("line_no").collect()]
    assert lines == [
        f"Total GB transferred: {shown[0]} GB",
        f"Price for data transferred: {shown[1]} EUR",
        f"Total requests made: {shown[2]}",
        f"Price for requests: {shown[3]} EUR",
        f"Total CDN cost: {shown[4]} EUR",
    ]


def test_cdn_usage_and_bill(spark, make_logs):
    logs = make_logs(['h "GET /" 200 1024', 'h "GET /" 304 -', "h -5", "42", "h 1.5", 'h 200 5 "-" "ua"', "h 2147483648"])
    usage = [tuple(r) for r in B.cdn_usage(logs).collect()]
    assert usage == [("bytes", float(1024 - 5 + 42 + 2147483648)), ("requests", 5.0)]
    bill = B.cdn_bill(logs).first()
    assert bill["bytes"] == 1024 - 5 + 42 + 2147483648 and bill["requests"] == 5
    assert bill["total_cost"] == bill["data_cost"] + bill["request_cost"]
    assert bill["data_cost"] == bill["bytes"] / 1024**3 * 0.08
    malformed = {r["log_id"] for r in B.malformed_lines(logs).collect()}
    assert malformed == {5, 6}


def test_empty_usage_is_zero(spark, make_logs):
    empty = make_logs(["h 1"]).where(F.lit(False))
    assert [tuple(r) for r in B.cdn_usage(empty).collect()] == [("bytes", 0.0), ("requests", 0.0)]
    assert tuple(B.cdn_bill(empty).first()) == (0, 0, 0.0, 0.0, 0.0, 0.0)


def test_grouped_usage_adds_up(spark, make_logs):
    a = make_logs(['x.org - - [01/Nov/2026:23:30:00 -0100] "GET /" 200 10', 'y.org - - [01/Nov/2026:10:00:00 +0000] "GET /" 404 -'])
    b = make_logs(['x.org - - [02/Nov/2026:01:00:00 +0000] "GET /" 200 7', "x.org 5"], file="cdn-logs/2026/11/02/edge-0002/access-2026110201.log", start_id=10)
    logs = a.union(b)
    days = {str(r["day"]): (r["bytes"], r["requests"]) for r in B.usage_by_day(logs).collect()}
    assert days == {"2026-11-02": (17, 2), "2026-11-01": (0, 1)}
    nodes = {r["node"]: (r["bytes"], r["requests"], r["malformed"]) for r in B.usage_by_edge_node(logs).collect()}
    assert nodes == {"edge-0001": (10, 2, 0), "edge-0002": (12, 2, 0)}
    status = {r["status"]: (r["bytes"], r["requests"]) for r in B.usage_by_status(logs).collect()}
    assert status == {200: (17, 2), 404: (0, 1)}
    files = B.usage_by_file(logs).agg(F.sum("bytes"), F.sum("requests")).first()
    total = B.cdn_bill(logs).first()
    assert (files[0], files[1]) == (total["bytes"], total["requests"])


def test_totals_parsing_and_last_value_wins(spark):
    rows = [
        ("usage/d1/2026-11-01/part-r-00000", 1, "bytes\t1.0"),
        ("usage/d1/2026-11-01/part-r-00000", 2, "other 9"),
        ("usage/d1/2026-11-01/part-r-00000", 3, "requests\t1500.0"),
        ("usage/d1/2026-11-01/part-r-00000", 4, "bytes\t3.221225472E9\r"),
        ("usage/d1/2026-11-02/part-r-00000", 1, "requests 10"),
        ("usage/d2/2026-11-01/part-r-00000", 1, "bytes 1 2"),
        ("usage/d2/2026-11-02/part-r-00000", 1, "requests\tn/a"),
        ("usage/d2/2026-11-03/part-r-00000", 1, "   "),
        ("usage/d2/2026-11-04/part-r-00000", 1, "+2."),
        ("usage/d2/2026-11-05/part-r-00000", 1, "bytes +2."),
    ]
    totals = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    bills = {r["file"]: r for r in B.bill_from_totals(totals).collect()}
    first = bills["usage/d1/2026-11-01/part-r-00000"]
    assert first["ok"] and first["bytes"] == 3221225472.0 and first["requests"] == 1500.0
    assert round(first["total_cost"], 2) == 1.74
    assert bills["usage/d1/2026-11-02/part-r-00000"]["bytes"] == 0.0
    assert bills["usage/d2/2026-11-05/part-r-00000"]["bytes"] == 2.0
    bad = {f for f, r in bills.items() if not r["ok"]}
    assert bad == {f"usage/d2/2026-11-0{i}/part-r-00000" for i in (1, 2, 3, 4)}
    assert all(bills[f]["total_cost"] is None for f in bad)
    reasons = {r["file"].split("/")[2]: r["reason"] for r in B.validate_totals_files(totals).collect()}
    assert reasons == {"2026-11-01": "field_count", "2026-11-02": "bad_number", "2026-11-03": "blank", "2026-11-04": "field_count"}
    monthly = [tuple(r)[:5] for r in B.monthly_bill_per_distribution(totals).orderBy("distribution").collect()]
    assert monthly == [("d1", "2026-11", 2, 3221225472.0, 1510.0), ("d2", "2026-11", 1, 2.0, 0.0)]


def test_two_stage_equals_one_pass(spark, make_logs, scratch_dir):
    logs = make_logs(['h "GET /" 200 4159600640', 'h "GET /" 304 -', "h bad x", "h 7"])
    two = B.cdn_bill_two_stage(logs, f"{scratch_dir}/totals").first()
    one = B.cdn_bill(logs).first()
    assert two["bytes"] == float(one["bytes"]) and two["requests"] == float(one["requests"])
    assert two["total_cost"] == one["total_cost"]
    saved = [r["line"] for r in read_numbered_lines(spark, f"{scratch_dir}/totals").orderBy("line_no").collect()]
    assert saved == ["bytes\t4.159600647E9", "requests\t3.0"]
    with pytest.raises(Exception):
        B.cdn_bill_two_stage(logs, f"{scratch_dir}/totals")


def test_redelivery_overcharge_and_status_class(spark, make_logs):
    lines = ['x.org - - [01/Nov/2026:10:00:00 +0000] "GET /" 200 1000', 'x.org - - [01/Nov/2026:10:00:01 +0000] "GET /" 404 -']
    first = make_logs(lines, start_id=1)
    again = make_logs(lines, start_id=10)
    got = [tuple(r) for r in B.redelivery_overcharge_by_day(first.union(again)).collect()]
    assert len(got) == 1 and got[0][1:3] == (1000, 2)
    assert got[0][3] == 1000 / 1024**3 * 0.08 + 2 * 0.001
    assert B.redelivery_overcharge_by_day(first).count() == 0
    classes = {(r["status_class"], r["bytes"], r["requests"]) for r in B.usage_by_domain_and_status_class(first).collect()}
    assert classes == {("2xx", 1000, 1), ("4xx", 0, 1)}


def test_report_from_totals_files(spark):
    rows = [
        ("usage/d1/2026-11-01/part-r-00000", 1, "bytes\t1.0"),
        ("usage/d1/2026-11-01/part-r-00000", 2, "requests\t1500.0"),
        ("usage/d1/2026-11-01/part-r-00000", 3, "bytes\t3.221225472E9"),
        ("usage/d1/2026-11-02/part-r-00000", 1, "bytes 1 2"),
    ]
    totals = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    report = [(r["file"][-22:-12], r["line"]) for r in B.bill_report_from_totals(totals).orderBy("file", "line_no").collect()]
    assert [line for _, line in report] == [
        "Total GB transferred: 3.00 GB",
        "Price for data transferred: 0.24 EUR",
        "Total requests made: 1500",
        "Price for requests: 1.50 EUR",
        "Total CDN cost: 1.74 EUR",
    ]


def test_totals_beyond_64_bits(spark, make_logs, scratch_dir):
    """Two made-up responses whose sizes add up to 2^64 - 2."""
    logs = make_logs([f"a.org - - [] {2**63 - 1}"] * 2)
    assert B.cdn_usage_totals_file(logs).first()["line"] == "bytes\t1.8446744073709552E19"
    assert B.cdn_bill_two_stage(logs, f"{scratch_dir}/totals").first()["total_gb"] == 2.0**34
