"""Standalone jobs over text files in a fresh folder.

All texts and log lines here are made up for the tests.
"""

import glob
import os

import pytest

from tallyloom import jobs


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _out(folder):
    parts = glob.glob(f"{folder}/part-*")
    assert len(parts) == 1
    return open(parts[0], encoding="utf-8").read().splitlines()


def test_word_jobs(spark, scratch_dir):
    _write(f"{scratch_dir}/in/a.txt", "the cat the,\nThe end\n")
    _write(f"{scratch_dir}/in/b.txt", "cat cat dog\n")
    jobs.run(spark, "top-words", f"{scratch_dir}/in", f"{scratch_dir}/top", k=2)
    assert _out(f"{scratch_dir}/top") == ["cat\t3", "The\t1"]
    jobs.run(spark, "word-length-counts", f"{scratch_dir}/in", f"{scratch_dir}/len")
    assert _out(f"{scratch_dir}/len") == ["3\t7", "5\t0"]
    with pytest.raises(Exception):
        jobs.run(spark, "top-words", f"{scratch_dir}/in", f"{scratch_dir}/top")


def test_log_jobs(spark, scratch_dir):
    _write(f"{scratch_dir}/logs/a.log", 'a.x.org - - [01/Nov/2026:10:00:00 +0000] "GET /" 200 100\nbroken\nb.x.org - - x 404 -\n')
    s = jobs.run(spark, "top-domains", f"{scratch_dir}/logs", f"{scratch_dir}/dom", malformed=f"{scratch_dir}/bad")
    assert _out(f"{scratch_dir}/dom") == ["x.org\t2"] and s["malformed"] == 1
    s = jobs.run(spark, "cdn-usage", f"{scratch_dir}/logs", f"{scratch_dir}/usage")
    assert _out(f"{scratch_dir}/usage") == ["bytes\t100.0", "requests\t2.0"] and s["malformed"] == 1
    s = jobs.run(spark, "bill-report", f"{scratch_dir}/logs", f"{scratch_dir}/report")
    assert _out(s["output"])[2] == "Total requests made: 2"


def test_daily_totals_files_and_quarantine(spark, scratch_dir, make_logs):
    from tallyloom.operators import access_log as A

    _write(f"{scratch_dir}/logs/a.log", 'h - - [01/Nov/2026:23:30:00 -0100] "GET /" 200 100\nh - - [01/Nov/2026:10:00:00 +0000] "GET /" 200 4\n')
    s = jobs.run(spark, "daily-totals-files", f"{scratch_dir}/logs", f"{scratch_dir}/daily")
    assert _out(f"{s['output']}/day=2026-11-02") == ["bytes\t100.0", "requests\t1.0"]
    assert _out(f"{s['output']}/day=2026-11-01") == ["bytes\t4.0", "requests\t1.0"]
    A.write_quarantine(make_logs(["ok 1", "bad x"]), f"{scratch_dir}/q")
    rows = spark.read.parquet(f"{scratch_dir}/q").collect()
    assert [(r["log_id"], r["reason"], r["line"]) for r in rows] == [(2, "bad_size", "bad x")]


def test_bill_from_totals_job(spark, scratch_dir):
    _write(f"{scratch_dir}/usage/d1/2026-11-01/part-r-00000", "bytes\t1073741824.0\nrequests\t1000.0\n")
    _write(f"{scratch_dir}/usage/d1/2026-11-02/part-r-00000", "bytes 1 2\n")
    s = jobs.run(spark, "bill-from-totals", f"{scratch_dir}/usage", f"{scratch_dir}/bills")
    assert s["malformed_files"] == 1
    bills = {r["file"].split("/")[-2]: r for r in spark.read.parquet(f"{scratch_dir}/bills").collect()}
    assert bills["2026-11-01"]["total_cost"] == 0.08 + 1.0 and bills["2026-11-02"]["ok"] is False


def test_command_line(spark, scratch_dir, capsys):
    import json

    _write(f"{scratch_dir}/in/a.txt", "b a b\n")
    assert jobs.main(["top-words", f"{scratch_dir}/in", f"{scratch_dir}/out", "--k", "1"]) == 0
    assert json.loads(capsys.readouterr().out.strip())["job"] == "top-words"
    assert _out(f"{scratch_dir}/out") == ["b\t2"]
    with pytest.raises(SystemExit):
        jobs.main(["no-such-job", "x", "y"])


def test_bill_report_per_domain_job(spark, scratch_dir):
    _write(f"{scratch_dir}/logs/a.log", "a.x.org - - x 200 1073741824\nb.y.org - - x 200 -\n10.0.0.1 - - x 200 5\n")
    s = jobs.run(spark, "bill-report-per-domain", f"{scratch_dir}/logs", f"{scratch_dir}/reports")
    assert _out(f"{s['output']}/domain=x.org") == [
        "Total GB transferred: 1.00 GB",
        "Price for data transferred: 0.08 EUR",
        "Total requests made: 1",
        "Price for requests: 0.00 EUR",
        "Total CDN cost: 0.08 EUR",
    ]
    assert _out(f"{s['output']}/domain=y.org")[2] == "Total requests made: 1"
    assert not glob.glob(f"{s['output']}/domain=10*")


def test_totals_saved_twice_are_billed_once(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/logs")
    with open(f"{scratch_dir}/logs/a.log", "w") as log:  # made-up request
        log.write('h.example.org - - [01/Nov/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5\n')
    for _ in range(2):
        jobs.run(spark, "daily-totals-files", f"{scratch_dir}/logs", f"{scratch_dir}/totals")
    jobs.run(spark, "bill-from-totals", f"{scratch_dir}/totals", f"{scratch_dir}/bills")
    assert spark.read.parquet(f"{scratch_dir}/bills").count() == 1
    out = jobs.run(spark, "bill-report-from-totals", f"{scratch_dir}/totals", f"{scratch_dir}/report")["output"]
    assert spark.read.text(out).count() == 5


def test_totals_beyond_64_bits(spark, make_logs):
    from tallyloom.operators.billing import cdn_usage

    logs = make_logs(["h x 9000000000000000000"] * 3)
    assert [tuple(r) for r in cdn_usage(logs).collect()] == [("bytes", 2.7e19), ("requests", 3.0)]
