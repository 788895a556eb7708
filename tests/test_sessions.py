"""Client sessions on made-up requests."""

import datetime

from tallyloom.operators.sessions import client_sessions


def test_a_busy_host_over_several_days(spark):
    """Every second for two days with one silence of exactly, and one of more than, half an hour."""
    start = datetime.datetime(2026, 11, 1, tzinfo=datetime.timezone.utc)
    sql = """SELECT id AS log_id, concat('f', id % 7) AS file, id AS line_no, now() AS received_at,
      concat('crawler - - [', date_format(timestamp_seconds(1793491200 + id), 'dd/MMM/yyyy:HH:mm:ss'), ' +0000] "GET / HTTP/1.1" 200 ', if(id % 2 = 0, '3', 'x')) AS line
      FROM range(0, 172800) WHERE NOT (id > 1000 AND id < 2800) AND NOT (id > 90000 AND id < 91801)"""
    assert start.timestamp() == 1793491200
    got = sorted(map(tuple, client_sessions(spark.sql(sql)).selectExpr("host", "unix_seconds(session_start) - 1793491200", "unix_seconds(session_end) - 1793491200", "requests", "bytes").collect()))
    first, second = 90001 - 1799, 172800 - 91801
    assert got == [("crawler", 0, 90000, first, 3 * (first // 2 + 1)), ("crawler", 91801, 172799, second, 3 * (second // 2))]


def test_lines_without_host_or_time(make_logs):
    lines = [None, "", " h [01/Nov/2026:10:00:00 +0000] 1", "h [nonsense] 1", "H [01/Nov/2026:10:00:00 +0000] 1", "h [01/Nov/2026:10:00:00 +0000] -", "h [01/Nov/2026:11:30:00 +0100] 4"]
    got = client_sessions(make_logs(lines)).collect()
    assert sorted((r.host, r.requests, r.bytes) for r in got) == [("H", 1, 1), ("h", 2, 4)]
    assert client_sessions(make_logs([None])).count() == 0
