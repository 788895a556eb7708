"""CDN usage totals and bills.

Usage is bytes served and requests made. Every line whose last field is a
well-formed size is one request, whatever its status or method; a line
with a bad size is set apart as malformed and counted, never billed and
never allowed to fail the job. Bills price usage at flat rates per binary
gigabyte and per request, in doubles, unrounded; only the text report
rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions import logs as L
from tallyloom.functions import totals as T
from tallyloom.functions.numbers import saved_double, two_decimals, whole_number
from tallyloom.operators.access_log import first_deliveries
from tallyloom.sources.files import read_numbered_lines, write_single_file

PER_GB_EUR = 0.08  # price per binary gigabyte transferred
PER_REQUEST_EUR = 0.001  # price per request served
BYTES_PER_GB = 1024**3

BILL_COLUMNS = ["total_gb", "data_cost", "request_cost", "total_cost"]


def usage_lines(logs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Well-formed lines only: keep..., bytes."""
    return logs.select(*keep, L.bytes_of("line").alias("bytes")).where(F.col("bytes").isNotNull())


def malformed_lines(logs: DataFrame, keep: Sequence[str] = ("log_id",)) -> DataFrame:
    """Lines whose size cannot be read, with the columns that identify them."""
    return logs.where(L.bytes_of("line").isNull()).select(*keep, "line")


def sum_usage(usage: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Bytes and requests per group of ``by``; one zero row for no groups
    and empty input."""
    aggs = [F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("requests")]
    if by:
        return usage.groupBy(*by).agg(*aggs)
    total = usage.agg(*aggs)
    return total.select(F.coalesce("bytes", F.lit(0)).alias("bytes"), "requests")


def usage_as_pairs(usage: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., metric, value) rows, bytes then requests, values as doubles."""
    wide = usage.select(
        *by, F.col("bytes").cast("double").alias("bytes"), F.col("requests").cast("double").alias("requests")
    )
    return wide.unpivot(list(by), ["bytes", "requests"], "metric", "value")


def with_charges(
    usage: DataFrame, per_gb: float = PER_GB_EUR, per_request: float = PER_REQUEST_EUR
) -> DataFrame:
    """Append total_gb, data_cost, request_cost and total_cost (EUR)."""
    gb = F.col("bytes").cast("double") / float(BYTES_PER_GB)
    return (
        usage.withColumn("total_gb", gb)
        .withColumn("data_cost", F.col("total_gb") * float(per_gb))
        .withColumn("request_cost", F.col("requests").cast("double") * float(per_request))
        .withColumn("total_cost", F.col("data_cost") + F.col("request_cost"))
    )


def whole_usage(logs: DataFrame) -> DataFrame:
    """Bytes and requests of all well-formed lines; bytes are a decimal, as sums may pass 64 bits."""
    return sum_usage(usage_lines(logs).select(F.col("bytes").cast("decimal(20,0)").alias("bytes")))


def cdn_usage(logs: DataFrame) -> DataFrame:
    """Whole-log totals as two rows: ('bytes', B) and ('requests', R)."""
    return usage_as_pairs(whole_usage(logs)).orderBy("metric")


def cdn_bill(logs: DataFrame, per_gb: float = PER_GB_EUR, per_request: float = PER_REQUEST_EUR) -> DataFrame:
    """One-row bill over all well-formed lines."""
    return with_charges(sum_usage(usage_lines(logs)), per_gb, per_request)


def usage_by(logs: DataFrame, name: str, key: Column) -> DataFrame:
    """Bytes and requests per derived key, for lines where the key exists."""
    rows = logs.select(key.alias(name), L.bytes_of("line").alias("bytes")).where(
        F.col(name).isNotNull() & F.col("bytes").isNotNull()
    )
    return sum_usage(rows, [name])


def usage_by_day(logs: DataFrame) -> DataFrame:
    return usage_by(logs, "day", L.utc_day(L.request_time("line"))).select("day", "bytes", "requests")


def usage_by_hour(logs: DataFrame) -> DataFrame:
    return usage_by(logs, "hour_start", L.utc_hour_start(L.request_time("line"))).select(
        "hour_start", "bytes", "requests"
    )


def usage_by_domain(logs: DataFrame) -> DataFrame:
    return usage_by(logs, "domain", L.domain(L.host("line"))).select("domain", "bytes", "requests")


def usage_by_status(logs: DataFrame) -> DataFrame:
    return usage_by(logs, "status", L.status("line")).select("status", "bytes", "requests")


def usage_by_domain_and_day(logs: DataFrame) -> DataFrame:
    rows = logs.select(
        L.domain(L.host("line")).alias("domain"),
        L.utc_day(L.request_time("line")).alias("day"),
        L.bytes_of("line").alias("bytes"),
    ).where(F.col("domain").isNotNull() & F.col("day").isNotNull() & F.col("bytes").isNotNull())
    return sum_usage(rows, ["domain", "day"]).select("domain", "day", "bytes", "requests")


def usage_with_malformed(logs: DataFrame, name: str, key: Column) -> DataFrame:
    """Per key: bytes and requests of well-formed lines, and the other rows."""
    rows = logs.select(key.alias(name), L.bytes_of("line").alias("b"))
    return rows.groupBy(name).agg(
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count("b").alias("requests"),
        F.count_if(F.col("b").isNull()).alias("malformed"),
    )


def usage_by_file(logs: DataFrame) -> DataFrame:
    return usage_with_malformed(logs, "file", F.col("file"))


def usage_by_edge_node(logs: DataFrame) -> DataFrame:
    return usage_with_malformed(logs, "node", L.edge_node("file"))


def bill_by_domain(logs: DataFrame) -> DataFrame:
    return with_charges(usage_by_domain(logs))


def bill_by_day(logs: DataFrame) -> DataFrame:
    return with_charges(usage_by_day(logs))


def bill_by_file(logs: DataFrame) -> DataFrame:
    return with_charges(usage_by_file(logs).drop("malformed"))


def bill_by_edge_node(logs: DataFrame) -> DataFrame:
    """The bill per CDN edge node (the folder holding each log file)."""
    return with_charges(usage_by_edge_node(logs).drop("malformed"))


def daily_lines(logs: DataFrame) -> DataFrame:
    """What daily bills need of each row, without its line: keys, UTC request day, bytes."""
    day = L.utc_day(L.request_time("line")).alias("day")
    return logs.select("log_id", "file", "line_no", day, L.bytes_of("line").alias("bytes"))


def daily_usage(lines: DataFrame) -> DataFrame:
    """Bytes and requests per day of the rows that have both."""
    return sum_usage(lines.where("day is not null and bytes is not null"), ["day"])


def cdn_bill_deduped(logs: DataFrame) -> DataFrame:
    """The whole-log bill, counting each log line once."""
    sizes = logs.select("log_id", "file", "line_no", L.bytes_of("line").alias("bytes"))
    return with_charges(sum_usage(first_deliveries(sizes).where("bytes is not null")))


def bill_by_day_deduped(logs: DataFrame) -> DataFrame:
    """The bill per UTC request day, counting each log line once."""
    return with_charges(daily_usage(first_deliveries(daily_lines(logs))))


def redelivery_overcharge_by_day(logs: DataFrame) -> DataFrame:
    """Per UTC request day, what billing every row charges beyond billing
    each log line once: the usage and cost of the redelivered copies.

    A copy is any row of a (file, line_no) after the one with the smallest
    log_id; one window over that high-cardinality key marks copies, so no
    second pass or join is needed. Only days with a counted copy appear.
    """
    w = Window.partitionBy("file", "line_no").orderBy("log_id")
    copies = daily_lines(logs).withColumn("copy", F.row_number().over(w) > 1).where("copy")
    charged = with_charges(daily_usage(copies))
    return charged.select(
        "day",
        F.col("bytes").alias("extra_bytes"),
        F.col("requests").alias("extra_requests"),
        F.col("total_cost").alias("extra_cost"),
    )


def usage_by_domain_and_status_class(logs: DataFrame) -> DataFrame:
    """Bytes and requests per client domain and HTTP status class ('2xx',
    '3xx', ...): where a disputed bill starts, errors versus served traffic."""
    rows = logs.select(
        L.domain(L.host("line")).alias("domain"),
        L.status("line").alias("status"),
        L.bytes_of("line").alias("bytes"),
    ).where(F.col("domain").isNotNull() & F.col("status").isNotNull() & F.col("bytes").isNotNull())
    keyed = rows.select("domain", F.concat(F.floor(F.col("status") / 100).cast("string"), F.lit("xx")).alias("status_class"), "bytes")
    return sum_usage(keyed, ["domain", "status_class"]).select("domain", "status_class", "bytes", "requests")


def bill_lines(bill: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The five-line text report per bill row: by..., line_no, line."""
    lines = F.array(
        F.concat(F.lit("Total GB transferred: "), two_decimals("total_gb"), F.lit(" GB")),
        F.concat(F.lit("Price for data transferred: "), two_decimals("data_cost"), F.lit(" EUR")),
        F.concat(F.lit("Total requests made: "), whole_number("requests")),
        F.concat(F.lit("Price for requests: "), two_decimals("request_cost"), F.lit(" EUR")),
        F.concat(F.lit("Total CDN cost: "), two_decimals("total_cost"), F.lit(" EUR")),
    )
    exploded = bill.select(*by, F.posexplode(lines).alias("pos", "line"))
    return exploded.select(
        *by, (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def bill_report_lines(logs: DataFrame) -> DataFrame:
    return bill_lines(cdn_bill(logs)).orderBy("line_no")


def bill_report_per_domain(logs: DataFrame) -> DataFrame:
    return bill_lines(bill_by_domain(logs), by=["domain"])


def totals_lines_of(usage: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Saved totals-file text: (by..., line_no, line) for bytes and requests."""
    pairs = usage_as_pairs(usage, by)
    return pairs.select(
        *by,
        F.when(F.col("metric") == "bytes", 1).otherwise(2).alias("line_no"),
        F.concat(F.col("metric"), F.lit("\t"), saved_double("value")).alias("line"),
    )


def cdn_usage_totals_file(logs: DataFrame) -> DataFrame:
    return totals_lines_of(whole_usage(logs)).orderBy("line_no")


def cdn_bill_two_stage(
    logs: DataFrame, folder: str, per_gb: float = PER_GB_EUR, per_request: float = PER_REQUEST_EUR
) -> DataFrame:
    """Bill in two stages through a saved totals file.

    Stage one writes the usage totals file (``bytes<TAB>B``,
    ``requests<TAB>R``) as one file under ``folder``, which must not exist.
    Stage two reads that folder back as numbered lines, validates every
    line and prices the last value of each metric. A file that does not
    validate fails the bill rather than pricing a guess.
    """
    write_single_file(cdn_usage_totals_file(logs), folder, "line", ["line_no"])
    saved = read_numbered_lines(logs.sparkSession, folder)
    usage = latest_totals(parse_totals_lines(saved), by=())
    checked = usage.select(
        F.when(F.col("ok"), F.col("bytes")).otherwise(F.raise_error(F.lit("malformed totals file"))).alias("bytes"),
        F.when(F.col("ok"), F.col("requests")).otherwise(F.raise_error(F.lit("malformed totals file"))).alias("requests"),
    )
    return with_charges(checked, per_gb, per_request)


def daily_totals_files(logs: DataFrame) -> DataFrame:
    return totals_lines_of(usage_by_day(logs), by=["day"])


def parse_totals_lines(totals: DataFrame) -> DataFrame:
    """Per line of a totals file: ok, metric and numeric value."""
    parts = totals.select("file", "line_no", T.fields("line").alias("f"))
    ok = (F.size("f") == 2) & T.is_number(F.get("f", 1))
    return parts.select(
        "file",
        "line_no",
        ok.alias("ok"),
        F.when(ok, F.get("f", 0)).alias("metric"),
        F.when(ok, F.get("f", 1).try_cast("double")).alias("value"),
    )


def validate_totals_files(totals: DataFrame) -> DataFrame:
    """Every line that makes its totals file unreadable, with a reason."""
    parts = totals.select("file", "line_no", "line", T.fields("line").alias("f"))
    reason = (
        F.when(F.size("f") == 0, "blank")
        .when(F.size("f") != 2, "field_count")
        .when(~T.is_number(F.get("f", 1)), "bad_number")
    )
    return parts.select("file", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def latest_totals(parsed: DataFrame, by: Sequence[str] = ("file",), order: str = "line_no") -> DataFrame:
    """Per group: ok when every line parsed; the last bytes and requests
    values by ``order`` (0.0 if missing), null for a malformed group."""

    def last(metric: str) -> Column:
        picked = F.max_by("value", F.when(F.col("metric") == metric, F.col(order)))
        return F.coalesce(picked, F.lit(0.0))

    agg = parsed.groupBy(*by).agg(
        F.bool_and("ok").alias("ok"), last("bytes").alias("bytes"), last("requests").alias("requests")
    )
    return agg.select(
        *by,
        "ok",
        F.when(F.col("ok"), F.col("bytes")).alias("bytes"),
        F.when(F.col("ok"), F.col("requests")).alias("requests"),
    )


def bill_from_totals(totals: DataFrame) -> DataFrame:
    """Bill of each saved totals file; malformed files have ok false."""
    return with_charges(latest_totals(parse_totals_lines(totals)))


def bill_report_from_totals(totals: DataFrame) -> DataFrame:
    """The five-line report of each well-formed saved totals file: file,
    line_no, line. Malformed files get no report (see
    :func:`malformed_totals_files`)."""
    bills = bill_from_totals(totals).where(F.col("ok"))
    return bill_lines(bills, by=["file"])


def malformed_totals_files(totals: DataFrame) -> DataFrame:
    """Totals files that cannot be read, listed apart from the bill."""
    return latest_totals(parse_totals_lines(totals)).where(~F.col("ok")).select("file")


def monthly_bill_per_distribution(totals: DataFrame) -> DataFrame:
    """Monthly bill per distribution from well-formed daily totals files."""
    files = latest_totals(parse_totals_lines(totals)).where(F.col("ok"))
    parts = F.split(F.col("file"), "/")
    keyed = files.select(
        F.get(parts, 1).alias("distribution"),
        F.substring(F.get(parts, 2), 1, 7).alias("month"),
        "bytes",
        "requests",
    )
    monthly = keyed.groupBy("distribution", "month").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").alias("bytes"),
        F.sum("requests").alias("requests"),
    )
    return with_charges(monthly)


def merge_partial_usage(partials: DataFrame) -> DataFrame:
    """Whole-log bytes and requests from stored per-file partials."""
    return partials.agg(
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("requests"),
    )
