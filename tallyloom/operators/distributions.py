"""Traffic and bills of CDN distributions.

A log line does not say which distribution it belongs to; the ``log_files``
table (file, distribution, day) does, once per log file. Lines are therefore
added up per file before that table is joined, so the join sees one row per
file. Files that are not listed, or without a distribution, belong to none
and are listed by :func:`unassigned_log_files`. Redelivered lines count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions import logs as L
from tallyloom.operators.access_log import first_deliveries
from tallyloom.operators.billing import (
    BYTES_PER_GB,
    PER_GB_EUR,
    PER_REQUEST_EUR,
    bill_lines,
    latest_totals,
    parse_totals_lines,
    totals_lines_of,
    with_charges,
)
from tallyloom.sources.files import read_grouped_files, write_report_run

INTERVAL_SECONDS = 300

# The size in `... "GET / HTTP/1.1" 200 5120 "referrer"`, whatever follows it.
SIZE_AFTER_STATUS = r'^[^"]*"[^"]*"[ \t\r\n\f]+[0-9]{3}[ \t\r\n\f]+(-|[+-]?[0-9]+)(?:[ \t\r\n\f]|\z)'


def _file_usage(logs: DataFrame) -> DataFrame:
    """Bytes and well-formed lines of every log file that has any line."""
    sizes = logs.select("log_id", "file", "line_no", L.bytes_of("line").alias("bytes"))
    return first_deliveries(sizes).groupBy("file").agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"), F.count("bytes").alias("requests"))


def _named(log_files: DataFrame) -> DataFrame:
    return log_files.where("distribution is not null").select("file", "distribution", "day")


def distribution_usage(logs: DataFrame, log_files: DataFrame) -> DataFrame:
    """Bytes and requests of each distribution with a well-formed line."""
    usage = _file_usage(logs).where("requests > 0").join(_named(log_files), "file")
    return usage.groupBy("distribution").agg(F.sum("bytes").alias("bytes"), F.sum("requests").alias("requests"))


def daily_usage(logs: DataFrame, log_files: DataFrame) -> DataFrame:
    """Bytes and requests of each distribution and day that has a log file, be it without lines."""
    usage = _named(log_files).join(_file_usage(logs), "file", "left")
    return usage.groupBy("distribution", "day").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("bytes", "requests")))


def hourly_usage(logs: DataFrame, log_files: DataFrame) -> DataFrame:
    """Bytes and requests of each distribution and UTC hour with traffic.

    Lines dated more than a day off their log file's day come from a wrong
    clock and are left out.
    """
    hour = L.utc_hour_start(L.request_time("line"))
    parsed = logs.select("log_id", "file", "line_no", hour.alias("hour_start"), L.bytes_of("line").alias("bytes"))
    counted = first_deliveries(parsed).where("hour_start is not null and bytes is not null")
    hours = counted.groupBy("file", "hour_start").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("requests")).join(_named(log_files), "file")
    near = hours.where(F.abs(F.datediff(L.utc_day("hour_start"), "day")) <= 1)
    return near.groupBy("distribution", "hour_start").agg(F.sum("bytes").alias("bytes"), F.sum("requests").alias("requests"))


def unassigned_log_files(logs: DataFrame, log_files: DataFrame) -> DataFrame:
    """Log files whose traffic no bill holds, as they have no distribution."""
    return logs.select("file").distinct().join(_named(log_files), "file", "left_anti")


def save_distribution_totals(logs: DataFrame, log_files: DataFrame, folder: str) -> str:
    """Save one totals file per distribution as a new run, which replaces earlier runs for readers."""
    totals = totals_lines_of(distribution_usage(logs, log_files), by=["distribution"])
    return write_report_run(totals, folder, "line", ["line_no"], by=["distribution"])


def reports_from_totals(spark: SparkSession, totals_run: str) -> DataFrame:
    """The five-line bill report of each distribution, priced from its saved totals file.

    ``totals_run`` is what :func:`save_distribution_totals` returned. A file
    with a line that cannot be read, say after an edit by hand, gets no report.
    """
    saved = read_grouped_files(spark, totals_run, "distribution").withColumnRenamed("distribution", "file")
    usage = latest_totals(parse_totals_lines(saved)).where("ok").withColumnRenamed("file", "distribution")
    return bill_lines(with_charges(usage), by=["distribution"])


def distribution_billing_run(logs: DataFrame, log_files: DataFrame, folder: str) -> DataFrame:
    """From raw logs to each distribution's bill report: distribution, line_no, line.

    Saves under ``folder`` the totals files (``totals``), the reports priced
    from them (``reports``) and the names of unassigned log files
    (``unassigned``), each as a new run that replaces earlier ones.
    """
    spark = logs.sparkSession
    totals_run = save_distribution_totals(logs, log_files, f"{folder}/totals")
    write_report_run(unassigned_log_files(logs, log_files), f"{folder}/unassigned", "file", ["file"])
    reports = reports_from_totals(spark, totals_run)
    write_report_run(reports, f"{folder}/reports", "line", ["line_no"], by=["distribution"])
    return reports


def peak_bandwidth(logs: DataFrame, log_files: DataFrame, percent: int = 95) -> DataFrame:
    """The bandwidth that each distribution stays within for 95% of a month.

    Bytes are added up over five-minute intervals. Of all intervals of the
    month, ``percent`` must not exceed p95_bytes. Most may be empty; they are
    counted into the ranks as zeros, not made as rows. Returns distribution,
    month (its first day), p95_bytes, peak_bytes and p95_mbps.
    """
    at = F.floor(F.unix_seconds(L.request_time("line")) / INTERVAL_SECONDS)
    parsed = logs.select("log_id", "file", "line_no", at.alias("slot"), L.bytes_of("line").alias("bytes"))
    slots = first_deliveries(parsed).where("slot is not null and bytes is not null").groupBy("file", "slot").agg(F.sum("bytes").alias("bytes"))
    totals = slots.join(_named(log_files), "file").groupBy("distribution", "slot").agg(F.sum("bytes").alias("bytes"))
    day = F.date_from_unix_date(F.floor(F.col("slot") * INTERVAL_SECONDS / 86400).cast("int"))
    totals = totals.withColumn("month", F.trunc(day, "month"))

    month = Window.partitionBy("distribution", "month")
    slots_in_month = F.dayofmonth(F.last_day("month")) * (86400 // INTERVAL_SECONDS)
    empty = F.when(F.col("bytes") > 0, slots_in_month - F.count("*").over(month)).otherwise(0)  # they stand before positive totals
    ranked = totals.withColumn("place", F.row_number().over(month.orderBy("bytes")) + empty)
    wanted = F.ceil(slots_in_month * percent / 100)
    within = F.coalesce(F.max(F.when(F.col("place") == wanted, F.col("bytes"))), F.lit(0))
    peaks = ranked.groupBy("distribution", "month").agg(within.alias("p95_bytes"), F.max("bytes").alias("peak_bytes"))
    return peaks.withColumn("p95_mbps", F.col("p95_bytes") * 8 / INTERVAL_SECONDS / 1e6)


def reconcile_bills(logs: DataFrame, log_files: DataFrame, billed_usage: DataFrame) -> DataFrame:
    """What the logs show against what was billed, per distribution and day.

    ``billed_usage`` holds ledger entries (distribution, day, bytes,
    requests); corrections and equal entries all count. Either side may lack
    a day. cost_gap is what was billed too much, in EUR, and missing_files
    counts announced log files without any line. All three sides are added
    up together, so no join has to match them.
    """
    logged = _named(log_files).join(_file_usage(logs), "file", "left").select(
        "distribution", "day", F.col("bytes").alias("logged_bytes"), F.col("requests").alias("logged_requests"), F.col("bytes").isNull().cast("bigint").alias("missing_files")
    )
    billed = billed_usage.select("distribution", "day", F.col("bytes").alias("billed_bytes"), F.col("requests").alias("billed_requests"))
    amounts = ["logged_bytes", "logged_requests", "billed_bytes", "billed_requests", "missing_files"]
    days = logged.unionByName(billed, allowMissingColumns=True).groupBy("distribution", "day").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in amounts))
    gb, requests = (F.col("billed_bytes") - F.col("logged_bytes")) / BYTES_PER_GB, F.col("billed_requests") - F.col("logged_requests")
    return days.withColumn("cost_gap", gb * PER_GB_EUR + requests * PER_REQUEST_EUR).select("distribution", "day", *amounts[:4], "cost_gap", "missing_files")


def recover_unbilled_usage(logs: DataFrame, log_files: DataFrame, quarantine: str) -> DataFrame:
    """Traffic that no bill holds because text follows the size of its log line.

    Some servers append fields such as the referrer. There the size is read
    from its place after the request and the status. Returns distribution,
    day, requests, bytes and cost in EUR. Unbilled lines that stay unreadable
    are written with their text to the new Parquet table ``quarantine``.
    """
    size = F.regexp_extract("line", SIZE_AFTER_STATUS, 1)
    recovered = F.when(~L.size_ok("line"), F.when(size == "-", F.lit(0).cast("bigint")).otherwise(size.try_cast("bigint")))
    unreadable = ~L.size_ok("line") & recovered.isNull()
    parsed = logs.select("log_id", "file", "line_no", recovered.alias("bytes"), unreadable.alias("unreadable"), F.when(unreadable, F.col("line")).alias("line"))
    first = first_deliveries(parsed)
    first.where("unreadable").select("file", "line_no", "log_id", "line").write.parquet(quarantine)
    files = first.where("bytes is not null").groupBy("file").agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))
    days = files.join(_named(log_files), "file").groupBy("distribution", "day").agg(F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
    return days.withColumn("cost", F.col("bytes") / BYTES_PER_GB * PER_GB_EUR + F.col("requests") * PER_REQUEST_EUR)
