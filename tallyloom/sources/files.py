"""Text-file sources and sinks.

Sources read every line of every file under a path (recursively; names
starting with '_' or '.' are skipped, gzip is decoded by extension) and keep
the file path, so per-file jobs work on raw files as on tables. Sinks write
plain text lines without quoting: a single ordered part file for job
results, or one file per group under a partitioned folder for reports and
totals files.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: file, line. LF, CR and CRLF end a line; bytes that
    are not valid UTF-8 become U+FFFD, so every later rule sees real text."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    return raw.select(F.col("_metadata.file_path").alias("file"), F.make_valid_utf8("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line with its 1-based number: file, line_no, line.

    Each file is read whole (``wholetext``), which suits many small files
    such as saved totals; a file ending in a line break has no extra empty
    last line, and an empty file has no lines.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return _numbered(raw.select(F.col("_metadata.file_path").alias("file"), "value"), "file")


def read_grouped_files(spark: SparkSession, path: str, by: str) -> DataFrame:
    """Numbered lines of files that :func:`write_grouped_files` saved by one
    text column: that column, line_no, line."""
    raw = spark.read.schema(f"value string, `{by}` string").text(path, wholetext=True)
    return _numbered(raw.select(by, "value"), by)


def _numbered(files: DataFrame, key: str) -> DataFrame:
    """One row per line of whole files given as (key, value)."""
    body = F.regexp_replace(F.col("value"), r"(\r\n|\r|\n)\z", "")
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, r"\r\n|\r|\n"))
    exploded = files.select(key, F.posexplode(lines).alias("pos", "line"))
    return exploded.select(key, (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def write_single_file(df: DataFrame, path: str, line: str, order: Sequence[str], mode: str = "errorifexists") -> None:
    """Write ``line`` values, in ``order``, as one part file under ``path``.

    Meant for small results (top-k lists, totals, reports); the default mode
    fails when ``path`` already exists.
    """
    one = df.repartition(1).sortWithinPartitions(*order).select(F.col(line).alias("value"))
    one.write.mode(mode).text(path)


def write_pairs(df: DataFrame, path: str, key: str, value: str, order: Sequence[str]) -> None:
    """Write key<TAB>value lines, unquoted, to one ordered file; fails if
    ``path`` exists."""
    lines = df.select(*order, F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("_kv"))
    write_single_file(lines, path, "_kv", order)


def write_grouped_files(
    df: DataFrame, path: str, by: Sequence[str], line: str, order: Sequence[str], mode: str = "errorifexists"
) -> None:
    """One text file per group of ``by`` under a folder partitioned by it.

    Rows of a group are hashed to one task and sorted there, so each group's
    folder holds exactly one file with its lines in order.
    """
    by = list(by)
    if not by:
        write_single_file(df, path, line, order, mode)
        return
    grouped = df.repartition(*by).sortWithinPartitions(*by, *order).select(*by, F.col(line).alias("value"))
    grouped.write.mode(mode).partitionBy(*by).text(path)


def write_report_run(df: DataFrame, folder: str, line: str, order: Sequence[str], by: Sequence[str] = ()) -> str:
    """Publish a new run of a report under ``folder`` and return its path.

    Each run goes to a fresh ``run=<UTC time>-<id>`` folder (one file per
    group of ``by``, or one file), so a new run supersedes the earlier ones
    without deleting anything; :func:`latest_report_run` finds the newest.
    """
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    run = f"{folder.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"
    write_grouped_files(df, run, by, line, order)
    return run


def latest_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the newest run under ``folder`` (with any ``by`` columns)."""
    runs = spark.read.text(folder)
    newest = runs.select(F.max("run")).scalar()
    return runs.where(F.col("run") == newest).drop("run").withColumnRenamed("value", "line")


def newest_runs(lines: DataFrame) -> DataFrame:
    """Lines of the newest ``run=`` folder of each report, and all lines outside such folders."""
    report, run = (F.regexp_extract("file", r"^(.*)/run=([^/]+)/", i) for i in (1, 2))
    marked = lines.withColumns({"_report": report, "_run": run})
    newest = marked.groupBy("_report").agg(F.max("_run").alias("_run"))
    return marked.join(newest, ["_report", "_run"], "left_semi").select(*lines.columns)
