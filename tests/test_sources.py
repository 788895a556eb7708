"""Text sources and sinks round-trip through fresh folders.

All file contents here are made up for the tests.
"""

import glob
import gzip
import os

import pytest

from tallyloom.operators import words as W
from tallyloom.sources.files import (
    latest_report_run,
    read_lines,
    read_numbered_lines,
    write_grouped_files,
    write_pairs,
    write_report_run,
)

from tallyloom.sources.tables import table_exists


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_read_lines_skips_hidden_and_decodes_gzip(spark, scratch_dir):
    _write(f"{scratch_dir}/in/a.txt", b"one two\r\nthree\rfour\n")
    _write(f"{scratch_dir}/in/sub/b.txt.gz", gzip.compress(b"five\n"))
    _write(f"{scratch_dir}/in/_SUCCESS", b"")
    _write(f"{scratch_dir}/in/.hidden", b"secret\n")
    got = sorted(r["line"] for r in read_lines(spark, f"{scratch_dir}/in").collect())
    assert got == ["five", "four", "one two", "three"]


def test_read_numbered_lines(spark, scratch_dir):
    _write(f"{scratch_dir}/t/usage/d1/part-r-00000", b"bytes\t1.0\nrequests\t2.0\n")
    _write(f"{scratch_dir}/t/usage/d2/part-r-00000", b"requests 3\r\n\r\nbytes 4")
    _write(f"{scratch_dir}/t/usage/d3/part-r-00000", b"")
    rows = {(r["file"].split("/")[-2], r["line_no"], r["line"]) for r in read_numbered_lines(spark, f"{scratch_dir}/t").collect()}
    assert rows == {("d1", 1, "bytes\t1.0"), ("d1", 2, "requests\t2.0"), ("d2", 1, "requests 3"), ("d2", 2, ""), ("d2", 3, "bytes 4")}


def test_write_pairs_single_ordered_file(spark, scratch_dir, make_lines):
    top = W.top_words(make_lines(['b "a" b c c c', "a,b"]), k=10)
    out = f"{scratch_dir}/out"
    write_pairs(top, out, "word", "cnt", ["rank"])
    parts = glob.glob(f"{out}/part-*")
    assert len(parts) == 1
    lines = open(parts[0], encoding="utf-8").read().splitlines()
    assert lines == ["c\t3", "b\t2", "a,b\t1"]
    with pytest.raises(Exception):
        write_pairs(top, out, "word", "cnt", ["rank"])


def test_write_grouped_files_one_file_per_group(spark, scratch_dir):
    df = spark.createDataFrame(
        [("x.org", 2, "second"), ("x.org", 1, "first"), ("y.org", 1, "only")], "domain string, line_no int, line string"
    )
    out = f"{scratch_dir}/reports"
    write_grouped_files(df, out, ["domain"], "line", ["line_no"])
    x = glob.glob(f"{out}/domain=x.org/part-*")
    assert len(x) == 1 and open(x[0]).read().splitlines() == ["first", "second"]
    with pytest.raises(Exception):
        write_grouped_files(df, out, ["domain"], "line", ["line_no"])


def test_report_runs_supersede_without_deleting(spark, scratch_dir):
    df = spark.createDataFrame([("x.org", 1, "old")], "domain string, line_no int, line string")
    first = write_report_run(df, f"{scratch_dir}/r", "line", ["line_no"], by=["domain"])
    new = spark.createDataFrame([("y.org", 1, "new")], "domain string, line_no int, line string")
    write_report_run(new, f"{scratch_dir}/r", "line", ["line_no"], by=["domain"])
    assert glob.glob(f"{first}/domain=x.org/part-*")
    assert [tuple(r) for r in latest_report_run(spark, f"{scratch_dir}/r").select("domain", "line").collect()] == [("y.org", "new")]


def test_only_a_missing_table_counts_as_missing(spark, scratch_dir):
    assert not table_exists(spark, f"{scratch_dir}/none")
    os.makedirs(f"{scratch_dir}/empty")
    assert not table_exists(spark, f"{scratch_dir}/empty")
    _write(f"{scratch_dir}/broken/part-0.parquet", b"not a table")
    with pytest.raises(Exception):
        table_exists(spark, f"{scratch_dir}/broken")
