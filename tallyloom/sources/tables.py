"""Readers for the raw-line tables the jobs start from.

``log_lines`` (log_id, file, line_no, received_at, line), ``text_lines``
(file, line_no, line) and ``totals_lines`` (file, line_no, line) are stored
as Parquet under a data folder, one dataset per table. Columns are selected
explicitly so each scan reads only what a job needs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LOG_COLUMNS = ["log_id", "file", "line_no", "received_at", "line"]
TEXT_COLUMNS = ["file", "line_no", "line"]
TOTALS_COLUMNS = ["file", "line_no", "line"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet table with at least one file.

    Any error other than a missing path or an empty folder is raised, so a
    failing store is never taken for a new table.
    """
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines").select(*LOG_COLUMNS)


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines").select(*TEXT_COLUMNS)


def totals_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "totals_lines").select(*TOTALS_COLUMNS)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, columns: list[str], max_files_per_trigger: int | None = None
) -> DataFrame:
    """The table's Parquet files as a file stream: new files under it are
    picked up by later triggers, and progress is tracked by the query's
    checkpoint. Works for a table stored as one file or as a folder."""
    base = data_dir.rstrip("/")
    schema = read_table(spark, data_dir, name).select(*columns).schema
    reader = spark.readStream.schema(schema).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # A one-character class makes the path a glob, which the file stream
    # source accepts for a single file as well as for a folder.
    return reader.parquet(f"{base}/{name}.parque[t]").select(*columns)


def log_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, data_dir, "log_lines", LOG_COLUMNS, max_files_per_trigger)


def text_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, data_dir, "text_lines", TEXT_COLUMNS, max_files_per_trigger)
