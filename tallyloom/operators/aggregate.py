"""Generic counting and ranking operators.

All ranking uses the same order: count (or another measure) descending, ties
to the key that is smaller in UTF-16 code-unit order. Global top-k plans as
``TakeOrderedAndProject`` (a partial top-k per task, then a merge of k rows
per task); per-group top-k plans as a window with ``WindowGroupLimit``, which
cuts each group to k rows before the shuffle, so a group holding a large
share of the rows never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import utf16_key


def count_by(df: DataFrame, *keys: str, name: str = "cnt") -> DataFrame:
    """Occurrences per key (map-side combined hash aggregation)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def rank_order(measure: str, key: str) -> list[Column]:
    return [F.col(measure).desc(), utf16_key(key).asc()]


def top_k(df: DataFrame, key: str, k: int, measure: str = "cnt", rank: str = "rank") -> DataFrame:
    """The k rows with the largest ``measure``, ranked 1..k, in rank order.

    Ties go to the smaller key in UTF-16 order; ties past row k are cut.
    """
    order = rank_order(measure, key)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int")).orderBy(rank)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], key: str, k: int, measure: str = "cnt", rank: str = "rank"
) -> DataFrame:
    """The k rows with the largest ``measure`` within each group, ranked."""
    w = Window.partitionBy(*group).orderBy(*rank_order(measure, key))
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def truncated_combine(
    counts: DataFrame, split: str, key: str, k: int, measure: str = "cnt"
) -> DataFrame:
    """Sums of per-split counts after each split is cut to its own top k.

    This is what a combiner that keeps only its top k does: a key outside a
    split's top k loses that split's count. ``counts`` holds one row per
    (split, key). Result: one row per surviving key with the summed count.
    """
    kept = top_k_per_group(counts, [split], key, k, measure, rank="_split_rank")
    return kept.groupBy(key).agg(F.sum(measure).alias(measure))


def merge_partials(partials: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Roll stored partial sums up into exact totals, without raw input."""
    aggs = [F.sum(v).alias(v) for v in values]
    if keys:
        return partials.groupBy(*keys).agg(*aggs)
    return partials.agg(*[F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(v) for v in values])


def fill_missing_keys(
    df: DataFrame, key: str, value: str, keys: Sequence, key_type: str = "bigint"
) -> DataFrame:
    """Give every declared key a row, 0 where it never occurred.

    ``keys`` is a short literal list; the aggregate joined to it holds at
    most one row per declared key, so that side is broadcast by size.
    """
    spark = df.sparkSession
    literals = F.array(*[F.lit(k).cast(key_type) for k in keys])
    wanted = spark.range(1).select(F.explode(literals).alias(key))
    present = df.where(F.col(key).isin(list(keys)))
    return (
        wanted.join(F.broadcast(present), key, "left")
        .select(F.col(key), F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))
        .orderBy(key)
    )


def combiner_loss(
    per_split: DataFrame, split: str, key: str, k: int
) -> DataFrame:
    """Exact versus truncated-combiner counts for keys in either top k.

    ``per_split`` holds (split, key, cnt). Both sides come from it, so the
    raw input is read once; the candidate set is at most 2k keys, which is
    the only side ever broadcast.
    """
    exact = per_split.groupBy(key).agg(F.sum("cnt").alias("exact_cnt"))
    combined = truncated_combine(per_split, split, key, k).withColumnRenamed("cnt", "combined_cnt")
    exact_top = top_k(exact, key, k, measure="exact_cnt").select(key, F.lit(True).alias("in_exact_top"))
    combined_top = top_k(combined, key, k, measure="combined_cnt").select(
        key, F.lit(True).alias("in_combined_top")
    )
    candidates = exact_top.join(combined_top, key, "full")
    return (
        exact.join(F.broadcast(candidates), key)  # every candidate has an exact count
        .join(combined.join(F.broadcast(candidates.select(key)), key, "left_semi"), key, "left")
        .select(
            key,
            F.coalesce("exact_cnt", F.lit(0)).cast("bigint").alias("exact_cnt"),
            F.coalesce("combined_cnt", F.lit(0)).cast("bigint").alias("combined_cnt"),
            (F.coalesce("exact_cnt", F.lit(0)) - F.coalesce("combined_cnt", F.lit(0)))
            .cast("bigint")
            .alias("lost"),
            F.coalesce("in_exact_top", F.lit(False)).alias("in_exact_top"),
            F.coalesce("in_combined_top", F.lit(False)).alias("in_combined_top"),
        )
    )
