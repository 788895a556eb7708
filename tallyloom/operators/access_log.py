"""Client-host and domain statistics over raw access-log lines.

Operators take a DataFrame with a ``line`` column (and the ingest columns
``log_id``, ``file``, ``line_no``, ``received_at`` where a job needs them).
A host is the text before the first space; a domain is the host's last two
dot-separated labels, kept only for hosts that start with a letter. Sizes
are never looked at by the domain counts, so a line with a bad size still
counts as a request from its host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import logs as L
from tallyloom.functions.text import starts_with_letter
from tallyloom.operators.aggregate import combiner_loss, count_by, top_k, top_k_per_group, truncated_combine


def parse_log_lines(logs: DataFrame) -> DataFrame:
    """Per row: log_id, host, domain, bytes and the two independent checks."""
    parsed = logs.select("log_id", L.host("line").alias("host"), L.bytes_of("line").alias("bytes"))
    return parsed.select(
        "log_id",
        "host",
        L.domain("host").alias("domain"),
        "bytes",
        F.col("host").isNotNull().alias("host_ok"),
        F.col("bytes").isNotNull().alias("size_ok"),
    )


def with_domain(logs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines that have a domain, as (keep..., domain)."""
    return logs.select(*keep, L.domain(L.host("line")).alias("domain")).where(F.col("domain").isNotNull())


def domain_request_counts(logs: DataFrame) -> DataFrame:
    """Requests from every client domain."""
    return count_by(with_domain(logs), "domain")


def top_domains(logs: DataFrame, k: int = 5) -> DataFrame:
    """The k client domains with the most requests: domain, cnt, rank."""
    return top_k(domain_request_counts(logs), "domain", k).select("domain", "cnt", "rank")


def domains_per_split(logs: DataFrame, split: str = "file") -> DataFrame:
    return count_by(with_domain(logs, keep=(split,)), split, "domain")


def top_domains_split_combined(logs: DataFrame, k: int = 5, split: str = "file") -> DataFrame:
    """Top k domains when each split's counts are first cut to its own top k."""
    combined = truncated_combine(domains_per_split(logs, split), split, "domain", k)
    return top_k(combined, "domain", k).select("domain", "cnt", "rank")


def combiner_loss_domains(logs: DataFrame, k: int = 5) -> DataFrame:
    """How much each leading domain loses to per-file top-k truncation."""
    return combiner_loss(domains_per_split(logs, "file"), "file", "domain", k)


def host_counts(logs: DataFrame) -> DataFrame:
    hosts = logs.select(L.host("line").alias("host")).where(F.col("host").isNotNull())
    return count_by(hosts, "host")


def top_hosts(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k hosts (names or addresses) with the most requests."""
    return top_k(host_counts(logs), "host", k).select("host", "cnt", "rank")


def unnamed_client_requests(logs: DataFrame) -> DataFrame:
    """Requests per host that does not start with a letter (IPs and the like)."""
    hosts = logs.select(L.host("line").alias("host")).where(
        F.col("host").isNotNull() & ~starts_with_letter("host")
    )
    return count_by(hosts, "host")


def domain_usage_lines(logs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines with both a domain and a well-formed size: keep..., domain, bytes."""
    parsed = logs.select(*keep, L.domain(L.host("line")).alias("domain"), L.bytes_of("line").alias("bytes"))
    return parsed.where(F.col("domain").isNotNull() & F.col("bytes").isNotNull())


def top_domains_by_bytes(logs: DataFrame, k: int = 5) -> DataFrame:
    """The k domains that received the most bytes."""
    usage = domain_usage_lines(logs).groupBy("domain").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests")
    )
    return top_k(usage, "domain", k, measure="bytes").select("domain", "bytes", "requests", "rank")


def top_domains_per_day(logs: DataFrame, k: int = 5) -> DataFrame:
    """The k domains with the most requests on each UTC request day."""
    rows = logs.select(
        L.utc_day(L.request_time("line")).alias("day"), L.domain(L.host("line")).alias("domain")
    ).where(F.col("day").isNotNull() & F.col("domain").isNotNull())
    ranked = top_k_per_group(count_by(rows, "day", "domain"), ["day"], "domain", k)
    return ranked.select("day", "domain", "cnt", "rank")


def domain_traffic_share(logs: DataFrame) -> DataFrame:
    """Each domain's requests and bytes with its share of all of them.

    The grand totals are scalar subqueries over the per-domain rows: Spark
    computes them once and uses them as constants, with no join.
    """
    per_domain = domain_usage_lines(logs).groupBy("domain").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")
    )
    all_requests = per_domain.select(F.sum("requests")).scalar()
    all_bytes = per_domain.select(F.sum("bytes")).scalar()
    return per_domain.select(
        "domain",
        "requests",
        "bytes",
        (F.col("requests") / all_requests).alias("request_share"),
        F.when(all_bytes != 0, F.col("bytes") / all_bytes).alias("byte_share"),
    )


def first_deliveries(logs: DataFrame) -> DataFrame:
    """One row per (file, line_no): the delivery with the smallest log_id.

    Deliveries of one line share (file, line_no), a high-cardinality key, so
    the shuffle spreads evenly. Parse first and pass only the parsed columns
    where the raw line is not needed: whatever is here is shuffled.
    """
    rest = F.struct(*[c for c in logs.columns if c not in ("file", "line_no")])
    first = logs.groupBy("file", "line_no").agg(F.min_by(rest, "log_id").alias("_first"))
    return first.select("file", "line_no", "_first.*").select(*logs.columns)


def dedupe_log_deliveries(logs: DataFrame) -> DataFrame:
    return first_deliveries(logs).select("log_id", "file", "line_no", "received_at", "line")


def top_domains_deduped(logs: DataFrame, k: int = 5) -> DataFrame:
    domains = logs.select("log_id", "file", "line_no", L.domain(L.host("line")).alias("domain"))
    counts = count_by(first_deliveries(domains).where(F.col("domain").isNotNull()), "domain")
    return top_k(counts, "domain", k).select("domain", "cnt", "rank")


def redelivered_files(logs: DataFrame) -> DataFrame:
    """Files with a line_no in more than one row, with the extra rows added."""
    per_line = logs.groupBy("file", "line_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("received_at").alias("first_r"),
        F.max("received_at").alias("last_r"),
    )
    per_file = per_line.groupBy("file").agg(
        F.max("n").alias("copies"),
        (F.sum("n") - F.count(F.lit(1))).alias("extra_rows"),
        F.min("first_r").alias("first_received"),
        F.max("last_r").alias("last_received"),
    )
    return per_file.where(F.col("copies") > 1).select(
        "file",
        F.col("copies").cast("bigint"),
        F.col("extra_rows").cast("bigint"),
        "first_received",
        "last_received",
    )


def late_log_lines(logs: DataFrame, limit_hours: int = 2) -> DataFrame:
    """Rows received more than ``limit_hours`` after the end of their
    request's UTC hour."""
    rows = logs.select("log_id", "file", "line_no", "received_at", L.request_time("line").alias("request_time"))
    deadline = F.unix_seconds(L.utc_hour_start("request_time")) + (limit_hours + 1) * 3600
    late = rows.where(F.col("request_time").isNotNull() & (F.unix_micros("received_at") > deadline * 1_000_000))
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("request_time")) / 1_000_000)
    return late.select(
        "log_id", "file", "line_no", "request_time", "received_at", delay.cast("bigint").alias("delay_seconds")
    )


def line_check_reason(line: str = "line"):
    """'null_line', 'ok', 'no_host', 'bad_size' or 'no_host_bad_size'."""
    host_ok = L.host_present(line)
    size_ok = L.size_ok(line)
    return (
        F.when(F.col(line).isNull(), "null_line")
        .when(host_ok & size_ok, "ok")
        .when(size_ok, "no_host")
        .when(host_ok, "bad_size")
        .otherwise("no_host_bad_size")
    )


def validate_log_lines(logs: DataFrame, keep_line: bool = False) -> DataFrame:
    """Quarantine: every row failing the host or size check, with a reason."""
    cols = ["log_id", "file", "line_no", line_check_reason().alias("reason")]
    if keep_line:
        cols.append("line")
    return logs.select(*cols).where(F.col("reason") != "ok")


def write_quarantine(logs: DataFrame, path: str) -> None:
    """Save the quarantine, raw lines included, as a separate Parquet table."""
    validate_log_lines(logs, keep_line=True).write.mode("errorifexists").parquet(path)


def log_quality_summary(logs: DataFrame) -> DataFrame:
    """Rows and distinct files per check outcome."""
    reasons = logs.select(line_check_reason().alias("reason"), "file")
    per_file = reasons.groupBy("reason", "file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("reason").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("files")
    )
