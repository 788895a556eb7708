"""Visits of clients: runs of requests without a long silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions import logs as L
from tallyloom.operators.access_log import first_deliveries

DAY_SECONDS = 86_400


def _joined(runs: DataFrame, by: list[str], silence: int) -> DataFrame:
    """Runs of requests put together unless more than ``silence`` seconds lie between them."""
    ordered = Window.partitionBy(*by).orderBy("first")
    fresh = F.coalesce(F.col("first") - F.lag("last").over(ordered) > silence, F.lit(True)).cast("bigint")
    numbered = runs.withColumn("fresh", fresh).withColumn("session", F.sum("fresh").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    totals = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")]
    return numbered.groupBy(*by, "session").agg(*totals).drop("session")


def client_sessions(logs: DataFrame, silence_seconds: int = 1800) -> DataFrame:
    """Each client's visits: host, session_start, session_end, requests, bytes.

    A visit ends when the host is silent for more than ``silence_seconds``,
    over all log files together. Redelivered lines count once, lines without a
    host or a readable time not at all, and an unreadable size adds no bytes.

    A crawler may send a large part of all requests, so no host is sorted as a
    whole: requests are first added up by second, then joined into runs within
    each day, and only those runs, a few dozen a day at most, meet in one task.
    """
    parsed = logs.select(
        "log_id", "file", "line_no", L.host("line").alias("host"), F.unix_seconds(L.request_time("line")).alias("first"), F.coalesce(L.bytes_of("line"), F.lit(0)).alias("bytes")
    )
    requests = first_deliveries(parsed).where(F.col("host").isNotNull() & F.col("first").isNotNull())
    seconds = requests.groupBy("host", "first").agg(F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))
    seconds = seconds.withColumns({"last": F.col("first"), "day": F.floor(F.col("first") / DAY_SECONDS)})
    sessions = _joined(_joined(seconds, ["host", "day"], silence_seconds), ["host"], silence_seconds)
    return sessions.select("host", F.timestamp_seconds("first").alias("session_start"), F.timestamp_seconds("last").alias("session_end"), "requests", "bytes")
