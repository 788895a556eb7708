"""Host, domain, size and time rules on small hand-made log lines.

All log lines here are made up for the tests.
"""

import datetime

from tallyloom.functions import logs as L
from tallyloom.operators import access_log as A

HOST_CASES = {
    "a.b.example.com x": "example.com",
    "example.com x": "example.com",
    "localhost x": "localhost",
    "www.example.co.uk x": "co.uk",
    "WWW.Example.COM x": "Example.COM",
    "example.com. x": "com.",
    "a..b x": ".b",
    "fe80::1 x": "fe80::1",
    "www.3com.example x": "3com.example",
    "3com.example x": None,
    "192.0.2.1 x": None,
    "nospace": None,
    " leading x": None,
    "": None,
}

SIZE_CASES = {
    'h "GET / HTTP/1.0" 200 1024': 1024,
    'h "GET / HTTP/1.0" 404 -': 0,
    "h +007": 7,
    "h -5": -5,
    "42": 42,
    "h 2147483648": 2147483648,
    "h 5 ": None,
    "h 5\t": None,
    "h 5\r": None,
    "h 1.5": None,
    "h 5.0": None,
    'h 200 5 "-" "curl/8"': None,
    "h 99999999999999999999": None,
    "h ５": None,
    "": None,
}


def test_domains(spark):
    df = spark.createDataFrame([(k,) for k in HOST_CASES], "line string")
    got = {r["line"]: r["d"] for r in df.select("line", L.domain(L.host("line")).alias("d")).collect()}
    assert got == HOST_CASES


def test_sizes(spark):
    df = spark.createDataFrame([(k,) for k in SIZE_CASES] + [(None,)], "line string")
    got = {r["line"]: r["b"] for r in df.select("line", L.bytes_of("line").alias("b")).collect()}
    assert got == {**SIZE_CASES, None: None}


def test_request_time_has_one_form(spark):
    times = ["01/Nov/2026:00:30:00 +0100", "01/Nov/2026:00:30:00  +0100", "01/Nov/2026:00:30:00\t+0100", "1/Nov/2026:00:30:00 +0100", "01/Nov/2026:0:30:00 +0100"]
    lines = spark.createDataFrame([(i, f'h - - [{t}] "GET /" 200 1') for i, t in enumerate(times)], "i int, line string")
    assert [r.i for r in lines.where(L.request_time("line").isNotNull()).collect()] == [0]


def test_request_time_is_utc(spark):
    lines = [
        "h - - [01/Nov/2026:00:30:00 +0100] \"GET / HTTP/1.1\" 200 1",
        "h - - [31/Oct/2026:22:10:05 -0500] \"GET / HTTP/1.1\" 200 1",
        "h - - [01/Nov/2026:10:00:0",
        "h - - [bad] 200 1",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [
        (r["t"], r["d"], r["h"])
        for r in df.select(
            L.request_time("line").alias("t"),
            L.utc_day(L.request_time("line")).alias("d"),
            L.utc_hour_start(L.request_time("line")).alias("h"),
        ).collect()
    ]
    assert got[0] == (datetime.datetime(2026, 10, 31, 23, 30), datetime.date(2026, 10, 31), datetime.datetime(2026, 10, 31, 23, 0))
    assert got[1] == (datetime.datetime(2026, 11, 1, 3, 10, 5), datetime.date(2026, 11, 1), datetime.datetime(2026, 11, 1, 3, 0))
    assert got[2] == (None, None, None)
    assert got[3] == (None, None, None)


def test_status_and_edge_node(spark):
    df = spark.createDataFrame(
        [('h "GET /" 304 -', "cdn-logs/2026/11/01/edge-0003/access-2026110100.log"), ("h 20 5", "x.log"), ("h 200", "a/b")],
        "line string, file string",
    )
    got = [(r["s"], r["n"]) for r in df.select(L.status("line").alias("s"), L.edge_node("file").alias("n")).collect()]
    assert got == [(304, "edge-0003"), (None, ""), (None, "a")]


def test_top_domains_and_counts(spark, make_logs):
    logs = make_logs(["b.x.org 1", "c.x.org 1", "x.org 1", "y.org -", "1.2.3.4 5", "bad", "Y.org 2"])
    assert [tuple(r) for r in A.top_domains(logs, k=2).collect()] == [("x.org", 3, 1), ("Y.org", 1, 2)]
    counts = {tuple(r) for r in A.domain_request_counts(logs).collect()}
    assert counts == {("x.org", 3), ("y.org", 1), ("Y.org", 1)}
    assert {tuple(r) for r in A.unnamed_client_requests(logs).collect()} == {("1.2.3.4", 1)}
    assert [tuple(r) for r in A.top_hosts(logs, k=1).collect()] == [("1.2.3.4", 1, 1)]


def test_validate_and_summary(spark, make_logs):
    logs = make_logs(["h 1", "h x", "nospace", " lead x", "h 200 5 \"-\" \"ua\""])
    logs = logs.union(make_logs([None], start_id=99))
    reasons = {r["log_id"]: r["reason"] for r in A.validate_log_lines(logs).collect()}
    assert reasons == {2: "bad_size", 3: "no_host_bad_size", 4: "no_host_bad_size", 5: "bad_size", 99: "null_line"}
    summary = {r["reason"]: (r["lines"], r["files"]) for r in A.log_quality_summary(logs).collect()}
    assert summary == {"ok": (1, 1), "bad_size": (2, 1), "no_host_bad_size": (2, 1), "null_line": (1, 1)}
    assert {r["reason"] for r in A.validate_log_lines(make_logs(["42"])).collect()} == {"no_host"}


def test_first_delivery_and_redelivered_files(spark, make_logs):
    t1 = datetime.datetime(2026, 11, 1, 13)
    t2 = datetime.datetime(2026, 11, 2, 9)
    first = make_logs(["a.x 1", "b.x 2"], start_id=1, received=t1)
    again = make_logs(["a.x 1", "b.x 2"], start_id=10, received=t2)
    logs = first.union(again)
    kept = sorted(r["log_id"] for r in A.dedupe_log_deliveries(logs).collect())
    assert kept == [1, 2]
    assert A.dedupe_log_deliveries(A.dedupe_log_deliveries(logs)).count() == 2
    files = [tuple(r) for r in A.redelivered_files(logs).collect()]
    assert files == [("cdn-logs/2026/11/01/edge-0001/access-2026110112.log", 2, 2, t1, t2)]
    assert [tuple(r) for r in A.top_domains_deduped(logs, k=1).collect()] == [("a.x", 1, 1)]


def test_late_lines(spark, make_logs):
    line = 'h - - [01/Nov/2026:10:59:59 +0000] "GET / HTTP/1.1" 200 1'
    on_time = make_logs([line], received=datetime.datetime(2026, 11, 1, 13, 0, 0))
    late = make_logs([line], start_id=2, received=datetime.datetime(2026, 11, 1, 13, 0, 1))
    got = [tuple(r) for r in A.late_log_lines(on_time.union(late)).collect()]
    assert len(got) == 1 and got[0][0] == 2 and got[0][-1] == 7202


def test_split_combined_and_share(spark):
    rows = [(1, "s0", 1, None, "a.x 1"), (2, "s0", 2, None, "a.x 1"), (3, "s0", 3, None, "b.x 1"),
            (4, "s1", 1, None, "b.x 1"), (5, "s1", 2, None, "c.x 3"), (6, "s1", 3, None, "c.x 5")]
    logs = spark.createDataFrame(rows, "log_id bigint, file string, line_no bigint, received_at timestamp, line string")
    assert [tuple(r) for r in A.top_domains_split_combined(logs, k=1).collect()] == [("a.x", 2, 1)]
    share = {r["domain"]: (r["requests"], r["bytes"], r["request_share"], r["byte_share"]) for r in A.domain_traffic_share(logs).collect()}
    assert share["c.x"] == (2, 8, 2 / 6, 8 / 12)
    zero = spark.createDataFrame([(1, "f", 1, None, "a.x 0")], "log_id bigint, file string, line_no bigint, received_at timestamp, line string")
    assert A.domain_traffic_share(zero).first()["byte_share"] is None
