import datetime

import pytest

from tallyloom.operators import ledger as G

DAY = datetime.date(2026, 2, 1)


def test_late_lines_become_further_entries(spark, scratch_dir, make_logs, monkeypatch):
    log_files = spark.createDataFrame([("a", "d", DAY), ("none", None, DAY)], "file string, distribution string, day date")

    def received(first_id, when, sizes, file="a"):
        return make_logs([f"h {size}" for size in sizes], file, first_id, when)

    on_time = received(1, datetime.datetime(2026, 2, 2, 1, 59), [10, "x"])
    G.book_usage(on_time, log_files, scratch_dir, upto=datetime.date(2026, 2, 2))
    # The same two lines again, the second now readable, and one new line: only that is booked.
    later = on_time.union(received(10, datetime.datetime(2026, 2, 2, 2), [10, 5, 7])).union(received(20, datetime.datetime(2026, 2, 2), [1], "none"))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):  # stops after its entries were written
        patched.setattr(G, "write_report_run", lambda *a: (_ for _ in ()).throw(InterruptedError()))
        G.book_usage(later, log_files, scratch_dir, upto=datetime.date(2026, 2, 3))
    for _ in range(2):
        G.book_usage(later, log_files, scratch_dir, upto=datetime.date(2026, 2, 3))
    entries = sorted((r.booked_on.day, r.bytes, r.requests) for r in G.read_ledger(spark, scratch_dir).collect())
    assert entries == [(2, 10, 1), (3, 7, 1)]
