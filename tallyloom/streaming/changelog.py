"""Change-log tables fed by streaming aggregations.

A streaming aggregation in update mode emits, per micro-batch, the current
value of every key that changed. ``append_changes`` appends those rows to
``<table>/changes``, partitioned by micro-batch id; ``current_rows`` reads
the latest row of every key back. Writes are append-only, so a micro-batch
that is replayed after a failure only adds identical copies of rows already
there, which the read ignores: the table stays exactly-once without ever
deleting or rewriting files.

Compaction keeps reads short: ``compact`` writes the current rows as of
some micro-batch to ``<table>/compacted/upto=<id>-<token>`` and then appends
(upto, path) to ``<table>/compactions``. A read takes the newest committed
compaction plus only the change partitions after it, which Spark prunes by
directory. Older files stay where they are; nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.sources.tables import table_exists

BATCH_COLUMN = "micro_batch"

# Micro-batches between automatic compactions.
COMPACT_EVERY = 100


def append_changes(table: str, keys: Sequence[str] | None = None, compact_every: int | None = COMPACT_EVERY):
    """A ``foreachBatch`` function that appends each micro-batch's rows,
    compacting every ``compact_every`` micro-batches when ``keys`` is given."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
        rows.write.mode("append").partitionBy(BATCH_COLUMN).parquet(f"{table}/changes")
        if keys is not None and compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact(batch.sparkSession, table, keys, upto=int(batch_id))

    return write


def has_changes(spark: SparkSession, table: str) -> bool:
    """True once at least one micro-batch has been written to ``table``."""
    return table_exists(spark, f"{table}/changes")


def latest_compaction(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """(upto, path) of the newest committed compaction, or None."""
    log = f"{table}/compactions"
    if not table_exists(spark, log):
        return None
    row = spark.read.parquet(log).agg(F.max_by(F.struct("upto", "path"), "upto").alias("c")).first()["c"]
    return int(row["upto"]), row["path"]


def _all_rows(spark: SparkSession, table: str, upto: int | None) -> DataFrame:
    """Rows of the newest compaction and of the change partitions after it."""
    changes = spark.read.parquet(f"{table}/changes")
    head = latest_compaction(spark, table)
    if upto is not None:
        changes = changes.where(F.col(BATCH_COLUMN) <= upto)
    if head is None or (upto is not None and upto < head[0]):
        return changes
    later = changes.where(F.col(BATCH_COLUMN) > head[0])
    return spark.read.parquet(head[1]).unionByName(later.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("bigint")))


def current_rows(
    spark: SparkSession, table: str, keys: Sequence[str], upto: int | None = None, schema: str | None = None
) -> DataFrame:
    """The latest row of every key (the row of its highest micro-batch),
    counting micro-batches up to ``upto`` when given.

    Keys are hashed across tasks and each keeps its last row, so the read
    scales with the number of keys, never gathering them in one place. A
    table without any change yet reads as no rows of ``schema``.
    """
    if schema and not has_changes(spark, table):
        return spark.createDataFrame([], schema)
    rows = _all_rows(spark, table, upto).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("bigint"))
    value_cols = [c for c in rows.columns if c not in (*keys, BATCH_COLUMN)]
    if not keys:
        # One row per micro-batch: a partial-then-final max_by, no window.
        newest = F.max_by(F.struct(*value_cols), F.col(BATCH_COLUMN)).alias("_row")
        return rows.agg(newest).select("_row.*")
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    latest = rows.withColumn("_newest", F.row_number().over(w)).where(F.col("_newest") == 1)
    return latest.select(*keys, *value_cols)


def compact(spark: SparkSession, table: str, keys: Sequence[str], upto: int | None = None) -> int | None:
    """Write the current rows as of micro-batch ``upto`` (default: the newest
    written) as a compaction and commit it; returns the compacted id."""
    if not has_changes(spark, table):
        return None
    if upto is None:
        upto = spark.read.parquet(f"{table}/changes").agg(F.max(BATCH_COLUMN)).first()[0]
    head = latest_compaction(spark, table)
    if head is not None and upto <= head[0]:
        return head[0]
    path = f"{table}/compacted/upto={int(upto):012d}-{uuid.uuid4().hex[:8]}"
    current = current_rows(spark, table, keys, upto=int(upto))
    current.withColumn(BATCH_COLUMN, F.lit(int(upto)).cast("bigint")).write.parquet(path)
    commit = spark.range(1).select(F.lit(int(upto)).cast("bigint").alias("upto"), F.lit(path).alias("path"))
    commit.write.mode("append").parquet(f"{table}/compactions")
    return int(upto)
