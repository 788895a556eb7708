"""Standalone jobs: ``python -m tallyloom.jobs <job> <input> <output>``.

Each job reads every line of every file under the input path (recursively;
names starting with '_' or '.' are skipped, gzip is decoded) and writes its
result as plain text to a single file in the output folder, which must not
exist yet. Lines a job cannot read are counted, optionally written to a
``--malformed`` table with their file and text, and never fail the job.
Report jobs publish a new run under the output folder instead, which
supersedes earlier runs; ``bill-from-totals`` writes a Parquet table of one
bill per totals file. A one-line JSON summary goes to standard output.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import logs as L
from tallyloom.operators import access_log as A
from tallyloom.operators import billing as B
from tallyloom.operators import words as W
from tallyloom.sources.files import newest_runs, read_lines, read_numbered_lines, write_pairs, write_report_run, write_single_file


def _set_apart(bad: DataFrame, path: str | None) -> int:
    if path:
        bad.select("file", "line").write.mode("errorifexists").parquet(path)
    return bad.count()


def run(spark: SparkSession, job: str, src: str, dst: str, k: int | None = None, malformed: str | None = None) -> dict:
    lines = read_lines(spark, src)
    summary: dict = {"job": job, "output": dst}
    if job == "top-words":
        write_pairs(W.top_words(lines, k or 100), dst, "word", "cnt", ["rank"])
    elif job == "top-words-split-combined":
        write_pairs(W.top_words_split_combined(lines, k or 100), dst, "word", "cnt", ["rank"])
    elif job == "word-length-counts":
        write_pairs(W.word_length_counts(lines), dst, "word_length", "cnt", ["word_length"])
    elif job in ("top-domains", "top-domains-split-combined"):
        top = A.top_domains(lines, k or 5) if job == "top-domains" else A.top_domains_split_combined(lines, k or 5)
        write_pairs(top, dst, "domain", "cnt", ["rank"])
        summary["malformed"] = _set_apart(lines.where(~L.host_present("line")), malformed)
    elif job == "cdn-usage":
        write_single_file(B.cdn_usage_totals_file(lines), dst, "line", ["line_no"])
        summary["malformed"] = _set_apart(lines.where(L.bytes_of("line").isNull()), malformed)
    elif job == "bill-report":
        summary["output"] = write_report_run(B.bill_report_lines(lines), dst, "line", ["line_no"])
        summary["malformed"] = _set_apart(lines.where(L.bytes_of("line").isNull()), malformed)
    elif job == "bill-report-per-domain":
        report = B.bill_report_per_domain(lines)
        summary["output"] = write_report_run(report, dst, "line", ["line_no"], by=["domain"])
    elif job == "daily-totals-files":
        totals = B.daily_totals_files(lines)
        summary["output"] = write_report_run(totals, dst, "line", ["line_no"], by=["day"])
        summary["malformed"] = _set_apart(lines.where(L.bytes_of("line").isNull()), malformed)
    elif job == "bill-from-totals":
        # One bill per totals file, and there can be very many files: a
        # Parquet table written by all tasks, not a single text file.
        bills = B.bill_from_totals(newest_runs(read_numbered_lines(spark, src)))
        bills.write.mode("errorifexists").parquet(dst)
        summary["malformed_files"] = spark.read.parquet(dst).where(~F.col("ok")).count()
    elif job == "bill-report-from-totals":
        report = B.bill_report_from_totals(newest_runs(read_numbered_lines(spark, src)))
        summary["output"] = write_report_run(report, dst, "line", ["line_no"], by=["file"])
    else:
        raise ValueError(f"unknown job {job!r}")
    return summary


JOBS = [
    "top-words", "top-words-split-combined", "word-length-counts", "top-domains", "top-domains-split-combined",
    "cdn-usage", "bill-report", "bill-report-per-domain", "daily-totals-files", "bill-from-totals",
    "bill-report-from-totals",
]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyloom.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("input", help="file, folder or glob of input lines")
    parser.add_argument("output", help="output folder (must not exist, except for reports)")
    parser.add_argument("--k", type=int, default=None, help="how many top entries to keep")
    parser.add_argument("--malformed", default=None, help="folder for the lines that could not be read")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tallyloom {args.job}").getOrCreate()
    print(json.dumps(run(spark, args.job, args.input, args.output, args.k, args.malformed)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
