"""Approximate answers in bounded memory.

* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), which
  tracks a fixed number of items whatever the vocabulary.
* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``).
* Usage from a sample scales a Bernoulli sample up (Horvitz-Thompson) and
  reports the standard error of each estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import logs as L
from tallyloom.operators.access_log import with_domain
from tallyloom.operators.aggregate import top_k
from tallyloom.operators.billing import usage_lines
from tallyloom.operators.words import letter_words

# Items a frequency sketch keeps track of.
TRACKED_ITEMS = 10_000


def approx_top_k(items: DataFrame, col: str, k: int, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Approximate top k items with estimated counts and ranks."""
    top = items.agg(F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(tracked)})").alias("top")).select(F.inline("top"))
    return top_k(top.toDF(col, "cnt"), col, k).select(col, F.col("cnt").cast("bigint").alias("cnt"), "rank")


def approx_top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    return approx_top_k(letter_words(lines), "word", k)


def approx_top_domains(logs: DataFrame, k: int = 5) -> DataFrame:
    return approx_top_k(with_domain(logs), "domain", k)


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct letter words (HyperLogLog++).

    ``rsd`` 0.01 keeps 16,384 registers: a standard error near 0.8%, in
    one fixed-size buffer per task whatever the vocabulary.
    """
    return letter_words(lines).agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"))


def approx_distinct_hosts_per_domain(logs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct hosts behind each domain; the domain set is exact.

    One sketch per domain: ``rsd`` 0.02 keeps 4,096 registers (about 3 KB)
    each, so the state grows with the number of domains, not of hosts.
    """
    rows = logs.select(L.host("line").alias("host")).select("host", L.domain("host").alias("domain"))
    return (
        rows.where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.approx_count_distinct("host", rsd).cast("bigint").alias("hosts"))
    )


def approx_response_size_quantiles(
    logs: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Approximate response-size quantiles (rank error about 1 / accuracy)."""
    qs = [float(q) for q in quantiles]
    summary = usage_lines(logs).agg(F.percentile_approx("bytes", qs, accuracy).alias("sizes"))
    pairs = summary.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("sizes").alias("size"))).alias("p"))
    return pairs.select(F.col("p.q").alias("q"), F.col("p.size").cast("bigint").alias("size")).where(
        F.col("size").isNotNull()
    )


def approx_usage_from_sample(
    logs: DataFrame, fraction: float = 0.05, seed: int = 7, key: Sequence[str] = ("log_id",)
) -> DataFrame:
    """Whole-log bytes and requests estimated from a Bernoulli sample.

    A row is sampled when a hash of its ``key`` columns and ``seed`` falls
    below ``fraction``: each row's inclusion is fixed whatever the row order
    or partitioning, so a task rerun after a lost executor samples the same
    rows. Estimates are sample totals divided by ``fraction``; the standard
    errors are sqrt((1 - f) / f^2 * sum of squares over the sample).
    """
    f = float(fraction)
    resolution = 1_000_000
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in key], F.lit(int(seed))), F.lit(resolution))
    sample = logs.where(bucket < F.lit(int(round(f * resolution)))).select("line")
    sizes = sample.select(L.bytes_of("line").alias("bytes"))
    agg = sizes.agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        F.count("bytes").alias("sampled_requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("double").alias("sb"),
        # Squares summed exactly as decimals, so the result does not depend
        # on the order in which tasks add them up.
        F.coalesce(F.sum(F.col("bytes").cast("decimal(38,0)") * F.col("bytes").cast("decimal(38,0)")), F.lit(0))
        .cast("double")
        .alias("sb2"),
    )
    scale = (1.0 - f) / (f * f)
    return agg.select(
        F.lit(f).alias("fraction"),
        "sampled_lines",
        "sampled_requests",
        (F.col("sb") / f).alias("est_bytes"),
        (F.col("sampled_requests") / f).alias("est_requests"),
        F.sqrt(F.col("sb2") * scale).alias("bytes_stderr"),
        F.sqrt(F.col("sampled_requests") * scale).alias("requests_stderr"),
    )
