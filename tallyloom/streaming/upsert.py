"""Keyed tables kept current by merging batches, safe to rerun after a stop.

A table lives in a state folder as numbered snapshots plus two small
append-only logs:

* ``snapshots/<version>-<token>/`` - the whole table at one version;
* ``batches/`` - (version, snapshot, batch, up_to) for the batches each
  version merged and the last position merged of each, written before the
  snapshot;
* ``commits/`` - (version, snapshot), appended last: a version exists only
  once its commit row does;
* ``arrivals/`` - the input rows of each :func:`merge_all` call, staged once.

A run finds the newest committed version, takes the input batches not
merged by any committed version (in batch order, optionally at most
``max_batches``), adds their measures per key onto that snapshot, writes
the next snapshot and commits it. A run stopped at any point leaves only
files that no commit names, so the next run redoes exactly the unmerged
batches: none is skipped and none is added twice. Nothing is ever deleted
or rewritten in place.

A batch may still grow after it was merged. If its rows carry a position that
rises as they arrive, such as a log id, the next run merges those beyond the
last one merged. Without positions a batch counts as complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import logs as L
from tallyloom.sources.tables import table_exists
from tallyloom.streaming.running import counted_lines


def head_version(spark: SparkSession, state_dir: str) -> tuple[int, str] | None:
    """(version, snapshot path) of the newest commit, or None."""
    commits = f"{state_dir}/commits"
    if not table_exists(spark, commits):
        return None
    newest = spark.read.parquet(commits).agg(F.max_by(F.struct("version", "snapshot"), "version").alias("c"))
    row = newest.first()["c"]
    return int(row["version"]), row["snapshot"]


def merged_batches(spark: SparkSession, state_dir: str) -> DataFrame:
    """(batch, merged_up_to) of committed versions (orphans of stopped runs
    are left out)."""
    batches = spark.read.parquet(f"{state_dir}/batches")
    commits = spark.read.parquet(f"{state_dir}/commits")
    committed = batches.join(commits, ["version", "snapshot"], "left_semi")
    return committed.groupBy("batch").agg(F.max("up_to").alias("merged_up_to"))


def unmerged_rows(spark: SparkSession, state_dir: str, rows: DataFrame, batch: str, position: str | None = None) -> DataFrame:
    """The rows that no committed version holds: those of new batches and,
    with a ``position``, those that merged batches gained since."""
    if head_version(spark, state_dir) is None:
        return rows
    merged = merged_batches(spark, state_dir).withColumnRenamed("batch", "merged_batch")
    same = F.col(batch) == F.col("merged_batch")
    if position is None:
        return rows.join(merged, same, "left_anti")
    return rows.join(merged, same & (F.col(position) <= F.col("merged_up_to")), "left_anti")


def read_current(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The table at its newest committed version, or None before the first."""
    head = head_version(spark, state_dir)
    return None if head is None else spark.read.parquet(head[1])


def merge_batches(
    spark: SparkSession,
    state_dir: str,
    rows: DataFrame,
    batch: str,
    keys: Sequence[str],
    measures: Sequence[str],
    max_batches: int | None = None,
    position: str | None = None,
) -> int:
    """Add ``measures`` of the rows of every unmerged batch to the table,
    per ``keys``, inserting new keys. Returns the number of batches merged.

    ``rows`` holds (batch, keys..., measures...): each batch's rows, before
    or after a map-side aggregation. ``position`` names a whole-number column
    that rises as a batch grows; aggregated rows carry their highest one and
    must come from :func:`unmerged_rows`.
    """
    keys, measures = list(keys), list(measures)
    head = head_version(spark, state_dir)
    version = 0 if head is None else head[0] + 1
    snapshot = f"{state_dir}/snapshots/{version:09d}-{uuid.uuid4().hex[:12]}"

    at = F.lit(0) if position is None else F.col(position)
    rows = unmerged_rows(spark, state_dir, rows, batch, position)
    pending = rows.groupBy(F.col(batch).alias("batch")).agg(F.max(at).cast("bigint").alias("up_to"))
    if max_batches:
        pending = pending.orderBy("batch").limit(int(max_batches))
    record = pending.select(F.lit(version).alias("version"), F.lit(snapshot).alias("snapshot"), "batch", "up_to")
    # The batch record is written first and read back, so this run merges
    # exactly what it recorded, whatever arrives meanwhile.
    record_path = f"{state_dir}/batches"
    record.write.mode("append").parquet(record_path)
    mine = spark.read.parquet(record_path).where(
        (F.col("version") == version) & (F.col("snapshot") == snapshot)
    ).select(F.col("batch").alias("merging"), "up_to")
    if mine.isEmpty():
        return 0

    recorded = (F.col(batch) == F.col("merging")) & (at <= F.col("up_to"))
    added = rows.join(mine, recorded, "left_semi").groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    merged = added if head is None else spark.read.parquet(head[1]).select(*keys, *measures).unionByName(added)
    table = merged.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    table.write.parquet(snapshot)

    commit = spark.range(1).select(F.lit(version).alias("version"), F.lit(snapshot).alias("snapshot"))
    commit.write.mode("append").parquet(f"{state_dir}/commits")
    return mine.count()


def merge_all(
    spark: SparkSession,
    state_dir: str,
    rows: DataFrame,
    batch: str,
    keys: Sequence[str],
    measures: Sequence[str],
    max_batches: int | None = None,
    position: str | None = None,
) -> int:
    """Merge until no unmerged batch is left; returns how many were merged.

    The arrived rows are first written once as a table in the state folder
    and read back, so every run reads the same rows without recomputing
    them, and rows arriving meanwhile wait for the next call.
    """
    staged = f"{state_dir}/arrivals/{uuid.uuid4().hex[:12]}"
    rows.write.parquet(staged)
    rows = spark.read.parquet(staged)
    total = 0
    while True:
        n = merge_batches(spark, state_dir, rows, batch, keys, measures, max_batches, position)
        total += n
        # The staged rows do not change, so a run that took fewer batches
        # than it could has left none behind.
        if n == 0 or not max_batches or n < max_batches:
            return total


def merge_daily_usage(spark: SparkSession, state_dir: str, logs: DataFrame) -> int:
    """Add the log lines that arrived since the last run to the table of bytes
    and requests per UTC request day.

    Batches are the hours of ``received_at``. Lines that an hour gains after it
    was merged are told by their higher ``log_id`` and merged by the next run.
    """
    lines = counted_lines(logs, keep=["received_at", "log_id"]).select(
        L.utc_hour_start("received_at").alias("batch"), L.utc_day("request_time").alias("day"), "log_id", "bytes"
    )
    new = unmerged_rows(spark, state_dir, lines, "batch", "log_id")
    usage = new.groupBy("batch", "day").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests"), F.max("log_id").alias("last_log_id")
    )
    return merge_all(spark, state_dir, usage, "batch", ["day"], ["bytes", "requests"], position="last_log_id")
