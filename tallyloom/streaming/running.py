"""Running totals kept current from streams of raw lines.

Each job is a streaming aggregation in update mode whose changed rows go to
a change-log table (see :mod:`tallyloom.streaming.changelog`); Spark keeps
the running state and the source offsets in the query's checkpoint, so a
stopped job restarts where it left off without losing or repeating rows.
Rows a job cannot use (malformed sizes, late lines) go to side tables
through Spark's exactly-once file sink instead of failing the stream.

Layout under a job's state folder: ``<name>/checkpoint`` plus the
change-log table's folders (``changes``, ``compacted``, ``compactions``) per
aggregation, ``<name>/rows`` and ``<name>/checkpoint`` per side table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions import logs as L
from tallyloom.operators.access_log import with_domain
from tallyloom.operators.aggregate import top_k
from tallyloom.operators.billing import usage_as_pairs, with_charges
from tallyloom.operators.words import letter_words
from tallyloom.sources.tables import table_exists
from tallyloom.streaming.changelog import append_changes, current_rows, has_changes


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_changelog(
    agg: DataFrame,
    state_dir: str,
    name: str,
    keys: Sequence[str] = (),
    available_now: bool = True,
    interval: str | None = None,
    then: Callable[[SparkSession], None] = lambda spark: None,
) -> StreamingQuery:
    """Run an aggregation on ``keys`` in update mode into the change-log
    table ``<state_dir>/<name>``, compacting it now and then. ``then`` runs
    after each micro-batch, and again if that is repeated after a stop."""
    append = append_changes(f"{state_dir}/{name}", list(keys))

    def write(batch: DataFrame, batch_id: int) -> None:
        append(batch, batch_id)
        then(batch.sparkSession)

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/{name}/checkpoint").foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def start_side_table(
    rows: DataFrame, state_dir: str, name: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append rows to the Parquet table ``<state_dir>/<name>/rows``."""
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{state_dir}/{name}/rows")
        .option("checkpointLocation", f"{state_dir}/{name}/checkpoint")
    )
    return _trigger(writer, available_now, interval).start()


def wait_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until every query has stopped (all input processed for
    ``availableNow`` triggers); re-raise the first failure."""
    for q in queries:
        q.awaitTermination()


def side_rows(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/{name}/rows")


# Whole-log usage -----------------------------------------------------------


def usage_totals_job(logs: DataFrame, state_dir: str, **trigger) -> list[StreamingQuery]:
    """Running bytes and requests over well-formed lines; malformed lines
    (log_id, line) go to the ``malformed`` side table."""
    sizes = logs.select("log_id", "line", L.bytes_of("line").alias("bytes"))
    totals = sizes.where(F.col("bytes").isNotNull()).agg(
        F.sum(F.col("bytes").cast("decimal(20,0)")).alias("bytes"),  # may pass 64 bits
        F.count(F.lit(1)).alias("requests"),
    )
    bad = sizes.where(F.col("bytes").isNull()).select("log_id", "line")
    return [
        start_changelog(totals, state_dir, "usage", [], **trigger),
        start_side_table(bad, state_dir, "malformed", **trigger),
    ]


def usage_totals_view(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current totals as (metric, value) rows; zeros before any row."""
    path = f"{state_dir}/usage"
    if has_changes(spark, path):
        wide = current_rows(spark, path, [])
    else:
        wide = spark.range(1).select(F.lit(None).cast("bigint").alias("bytes"), F.lit(None).cast("bigint").alias("requests"))
    wide = wide.select(
        F.coalesce("bytes", F.lit(0)).alias("bytes"),
        F.coalesce("requests", F.lit(0)).alias("requests"),
    )
    return usage_as_pairs(wide).orderBy("metric")


# Domains and words ---------------------------------------------------------


def domain_counts_job(logs: DataFrame, state_dir: str, **trigger) -> list[StreamingQuery]:
    """Running request counts of every client domain."""
    counts = with_domain(logs).groupBy("domain").agg(F.count(F.lit(1)).alias("cnt"))
    return [start_changelog(counts, state_dir, "domains", ["domain"], **trigger)]


def top_domains_view(spark: SparkSession, state_dir: str, k: int = 5) -> DataFrame:
    counts = current_rows(spark, f"{state_dir}/domains", ["domain"], schema="domain string, cnt bigint")
    return top_k(counts, "domain", k).select("domain", "cnt", "rank")


def word_counts_job(lines: DataFrame, state_dir: str, **trigger) -> list[StreamingQuery]:
    """Running occurrence counts of every letter word."""
    counts = letter_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return [start_changelog(counts, state_dir, "words", ["word"], **trigger)]


def word_counts_view(spark: SparkSession, state_dir: str) -> DataFrame:
    return current_rows(spark, f"{state_dir}/words", ["word"], schema="word string, cnt bigint").select("word", "cnt")


# Usage by request time -----------------------------------------------------


def counted_lines(logs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Lines with a well-formed size and a readable request time."""
    rows = logs.select(*keep, L.request_time("line").alias("request_time"), L.bytes_of("line").alias("bytes"))
    return rows.where(F.col("request_time").isNotNull() & F.col("bytes").isNotNull())


def hourly_usage_job(logs: DataFrame, state_dir: str, limit_hours: int = 2, **trigger) -> list[StreamingQuery]:
    """Bytes and requests per UTC request hour from on-time lines.

    A line is late when it was received more than ``limit_hours`` after
    its request hour ended; late lines are counted in their hour's
    ``late_lines`` and written to the ``late`` side table. The state is one
    small row per hour, however much data flows through. Once an hour's bytes
    and requests are final, they are appended to ``closed_hours``.
    """
    rows = counted_lines(logs, keep=["log_id", "file", "line_no", "received_at"]).withColumn(
        "hour_start", L.utc_hour_start("request_time")
    )
    deadline = F.col("hour_start") + F.expr(f"INTERVAL {int(limit_hours) + 1} HOURS")
    rows = rows.withColumn("late", F.col("received_at") > deadline)
    hourly = rows.groupBy("hour_start").agg(
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(~F.col("late")).alias("requests"),
        F.count_if(F.col("late")).alias("late_lines"),
        F.max("received_at").alias("last_received"),
    )
    late = rows.where(F.col("late")).select("log_id", "file", "line_no", "hour_start", "request_time", "received_at")
    return [
        start_changelog(hourly, state_dir, "hourly", ["hour_start"], then=lambda spark: emit_closed_hours(spark, state_dir, limit_hours), **trigger),
        start_side_table(late, state_dir, "late", **trigger),
    ]


def hourly_usage_view(spark: SparkSession, state_dir: str, limit_hours: int = 2, closed_only: bool = False) -> DataFrame:
    """Current hourly usage. With ``closed_only``, only hours whose on-time
    window has passed (no later line can change bytes or requests)."""
    schema = "hour_start timestamp, bytes bigint, requests bigint, late_lines bigint, last_received timestamp"
    hourly = current_rows(spark, f"{state_dir}/hourly", ["hour_start"], schema=schema)
    if closed_only:
        seen = hourly.select(F.max("last_received")).scalar()
        deadline = F.col("hour_start") + F.expr(f"INTERVAL {int(limit_hours) + 1} HOURS")
        hourly = hourly.where(deadline < seen)
    return hourly.select("hour_start", "bytes", "requests", "late_lines")


def emit_closed_hours(spark: SparkSession, state_dir: str, limit_hours: int = 2) -> None:
    """Append the hours that have closed and are not there yet to the table ``closed_hours``."""
    path = f"{state_dir}/closed_hours"
    closed = hourly_usage_view(spark, state_dir, limit_hours, closed_only=True).drop("late_lines")
    if table_exists(spark, path):
        closed = closed.join(spark.read.parquet(path), "hour_start", "left_anti")
    if not closed.isEmpty():
        # One file, so a stopped write leaves all or none. Only its rows come together: the tasks before it stay apart.
        closed.repartition(1).write.mode("append").parquet(path)


def daily_bill_job(logs: DataFrame, state_dir: str, **trigger) -> list[StreamingQuery]:
    """Running bytes and requests per UTC request day; late rows update
    their day whenever they arrive."""
    daily = (
        counted_lines(logs)
        .groupBy(L.utc_day("request_time").alias("day"))
        .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests"))
    )
    return [start_changelog(daily, state_dir, "daily", ["day"], **trigger)]


def daily_bill_view(spark: SparkSession, state_dir: str) -> DataFrame:
    usage = current_rows(spark, f"{state_dir}/daily", ["day"], schema="day date, bytes bigint, requests bigint").select("day", "bytes", "requests")
    return with_charges(usage)
