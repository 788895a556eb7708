"""Every query with reference SQL matches DuckDB at sf0.01; approximate
queries meet their accuracy bounds against exact counts."""

import datetime
import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyloom.operators import access_log as A
from tallyloom.operators import words as W
from tallyloom.plans import queries as Q
from tallyloom.plans.oracles import reference_sql
from tallyloom.sources.tables import log_lines, text_lines

SQL = reference_sql()
TABLES = ["log_lines", "text_lines", "totals_lines", "log_files", "billed_usage", "text_files"]


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted(repr(tuple(_norm(x) for x in r)) for r in rows)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, duck, sf_dir, name):
    got = getattr(Q, name)(spark, sf_dir).collect()
    want = duck.execute(SQL[name]).fetchall()
    assert _rows(got) == _rows(want)


def test_approx_top_words_bounds(spark, sf_dir):
    lines = text_lines(spark, sf_dir)
    exact = {r["word"]: r["cnt"] for r in W.letter_word_counts(lines).collect()}
    n = sum(exact.values())
    c = sorted(exact.values(), reverse=True)[99]
    got = {r["word"]: r["cnt"] for r in Q.approx_top_words(spark, sf_dir).collect()}
    assert len(got) == 100
    assert all(abs(got[w] - exact[w]) <= 0.001 * n for w in got)
    assert all(w in got for w, v in exact.items() if v > c + 0.002 * n)
    assert all(exact[w] >= c - 0.002 * n for w in got)


def test_approx_top_domains_bounds(spark, sf_dir):
    exact = {r["domain"]: r["cnt"] for r in A.domain_request_counts(log_lines(spark, sf_dir)).collect()}
    n = sum(exact.values())
    c = sorted(exact.values(), reverse=True)[4]
    got = {r["domain"]: r["cnt"] for r in Q.approx_top_domains(spark, sf_dir).collect()}
    assert all(abs(got[d] - exact[d]) <= 0.001 * n for d in got)
    assert all(d in got for d, v in exact.items() if v > c + 0.002 * n)


def test_approx_distinct_counts(spark, sf_dir):
    exact = W.letter_words(text_lines(spark, sf_dir)).select("word").distinct().count()
    est = Q.approx_distinct_words(spark, sf_dir).first()["distinct_words"]
    assert abs(est - exact) <= 0.02 * exact
    logs = log_lines(spark, sf_dir).select(A.L.host("line").alias("host")).select("host", A.L.domain("host").alias("domain"))
    exact_hosts = {r["domain"]: r["n"] for r in logs.where("domain IS NOT NULL").groupBy("domain").agg(F.count_distinct("host").alias("n")).collect()}
    est_hosts = {r["domain"]: r["hosts"] for r in Q.approx_distinct_hosts_per_domain(spark, sf_dir).collect()}
    assert set(est_hosts) == set(exact_hosts)
    assert all(abs(est_hosts[d] - v) <= max(0.05 * v, 2) for d, v in exact_hosts.items())


def test_approx_quantiles_rank_bounds(spark, sf_dir):
    from tallyloom.operators.billing import usage_lines

    sizes = sorted(r["bytes"] for r in usage_lines(log_lines(spark, sf_dir)).collect())
    n = len(sizes)
    import bisect

    for r in Q.approx_response_size_quantiles(spark, sf_dir).collect():
        below = bisect.bisect_left(sizes, r["size"])
        at_or_below = bisect.bisect_right(sizes, r["size"])
        assert below <= (r["q"] + 0.001) * n and at_or_below >= (r["q"] - 0.001) * n


def test_usage_from_sample_is_near_truth(spark, sf_dir):
    est = Q.approx_usage_from_sample(spark, sf_dir).first()
    truth = Q.cdn_bill(spark, sf_dir).first()
    assert abs(est["est_requests"] - truth["requests"]) <= 5 * est["requests_stderr"] + 1
    assert abs(est["est_bytes"] - truth["bytes"]) <= 5 * est["bytes_stderr"] + 1


def test_sample_does_not_depend_on_partitioning(spark, sf_dir):
    from tallyloom.operators import approx as X

    logs = log_lines(spark, sf_dir)
    assert X.approx_usage_from_sample(logs).first() == X.approx_usage_from_sample(logs.repartition(3)).first()


@pytest.mark.parametrize("name", ["usage_by_day", "top_domains_per_day", "late_log_lines", "daily_usage_upsert", "usage_by_hour"])
def test_results_do_not_depend_on_session_time_zone(spark, sf_dir, name):
    def run():
        df = getattr(Q, name)(spark, sf_dir)
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return _rows(df.select(*cols).collect())

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert shifted == run()
