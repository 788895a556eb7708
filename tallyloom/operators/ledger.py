"""A ledger of daily usage whose booked entries never change.

A run at 02:00 UTC books the days that are over. Log lines that arrive after
their day was booked become further entries of the next run, so a bill that a
customer has seen stays as it was and the difference is on record.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import logs as L
from tallyloom.operators.billing import BYTES_PER_GB, PER_GB_EUR, PER_REQUEST_EUR
from tallyloom.operators.distributions import unassigned_log_files
from tallyloom.sources.files import write_report_run
from tallyloom.sources.tables import table_exists

ENTRY_SCHEMA = "distribution string, day date, booked_on date, bytes bigint, requests bigint, cost double"
#: Hour (UTC) at which the day's run books.
RUN_HOUR = 2


def ledger_entries(logs: DataFrame, log_files: DataFrame) -> DataFrame:
    """All entries that daily runs make of these logs.

    The run that books a line follows from the line alone: it is the first one
    after the line was received and its day was over. Of several deliveries
    only the one received first counts, so a redelivery books nothing.
    """
    lines = logs.select("file", "line_no", F.struct("received_at", "log_id", L.bytes_of("line").alias("bytes")).alias("line"))
    first = lines.groupBy("file", "line_no").agg(F.min("line").alias("line")).where("line.bytes is not null")
    next_run = F.date_add(L.utc_day(F.col("line.received_at") - F.expr(f"interval {RUN_HOUR} hours")), 1)
    files = first.groupBy("file", next_run.alias("next_run")).agg(F.sum("line.bytes").alias("bytes"), F.count("*").alias("requests"))
    named = files.join(log_files.where("distribution is not null").select("file", "distribution", "day"), "file")
    booked_on = F.greatest("next_run", F.date_add("day", 1)).alias("booked_on")
    entries = named.groupBy("distribution", "day", booked_on).agg(F.sum("bytes").alias("bytes"), F.sum("requests").alias("requests"))
    return entries.withColumn("cost", F.col("bytes") / BYTES_PER_GB * PER_GB_EUR + F.col("requests") * PER_REQUEST_EUR)


def _runs(spark: SparkSession, folder: str) -> list:
    path = f"{folder}/runs"
    return spark.read.parquet(path).collect() if table_exists(spark, path) else []


def book_usage(logs: DataFrame, log_files: DataFrame, folder: str, upto: datetime.date) -> None:
    """Append the entries of all runs up to the date ``upto`` that the ledger lacks.

    Entries count once the run is listed in ``runs``, the last step. A run that
    stopped before is booked anew, and what it had written is never read. Log
    files without a distribution are listed under ``unassigned``.
    """
    spark = logs.sparkSession
    booked = max((run["upto"] for run in _runs(spark, folder)), default=None)
    if booked is not None and booked >= upto:
        return
    due = F.col("booked_on") <= F.lit(upto)
    if booked is not None:
        due &= F.col("booked_on") > F.lit(booked)
    path = f"{folder}/entries-{uuid.uuid4().hex[:12]}"
    ledger_entries(logs, log_files).where(due).write.parquet(path)
    write_report_run(unassigned_log_files(logs, log_files), f"{folder}/unassigned", "file", ["file"])
    spark.createDataFrame([(upto, path)], "upto date, path string").coalesce(1).write.mode("append").parquet(f"{folder}/runs")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """All booked entries."""
    paths = [run["path"] for run in _runs(spark, folder)]
    return spark.read.schema(ENTRY_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], ENTRY_SCHEMA)
