"""Streams and incremental tables: restarts neither lose nor repeat rows.

All log lines here are made up for the tests.
"""

import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyloom.operators import access_log as A
from tallyloom.operators import billing as B
from tallyloom.operators import words as W
from tallyloom.sources.tables import stream_table, LOG_COLUMNS, TEXT_COLUMNS
from tallyloom.streaming import running as R
from tallyloom.streaming import upsert as U
from tallyloom.streaming.changelog import append_changes, compact, current_rows, latest_compaction

LOG_SCHEMA = "log_id bigint, file string, line_no bigint, received_at timestamp, line string"


def _log_rows(start, n, file, hour, received):
    rows = []
    for i in range(n):
        size = "-" if i % 5 == 0 else str(100 * i)
        host = ["a.x.org", "b.y.org", "10.0.0.1", "c.x.org"][i % 4]
        line = f'{host} - - [01/Nov/2026:{hour:02d}:{i % 60:02d}:00 +0000] "GET /p HTTP/1.1" 200 {size}'
        rows.append((start + i, file, i + 1, received, line))
    rows.append((start + n, file, n + 1, received, None))
    return rows


def _write_part(spark, folder, name, rows, schema=LOG_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/log_lines.parquet/{name}")


def test_stream_restart_matches_batch(spark, scratch_dir):
    data = f"{scratch_dir}/data"
    state = f"{scratch_dir}/state"
    t = datetime.datetime(2026, 11, 1, 12, 30)
    first = _log_rows(1, 40, "cdn-logs/e1/access-2026110110.log", 10, t)
    # Same lines redelivered much later, and a line received long after its hour.
    second = _log_rows(100, 40, "cdn-logs/e1/access-2026110110.log", 10, t + datetime.timedelta(hours=30))
    second += _log_rows(200, 10, "cdn-logs/e2/access-2026110111.log", 11, t + datetime.timedelta(hours=1))
    _write_part(spark, data, "part=1", first)

    def stream():
        return stream_table(spark, data, "log_lines", LOG_COLUMNS, max_files_per_trigger=1)

    def run_jobs():
        R.wait_all(
            R.usage_totals_job(stream(), state)
            + R.domain_counts_job(stream(), state)
            + R.hourly_usage_job(stream(), state)
            + R.daily_bill_job(stream(), state)
        )

    run_jobs()
    _write_part(spark, data, "part=2", second)
    run_jobs()
    run_jobs()  # nothing new: a rerun changes nothing

    batch = spark.createDataFrame(first + second, LOG_SCHEMA)
    assert R.usage_totals_view(spark, state).collect() == B.cdn_usage(batch).collect()
    assert R.top_domains_view(spark, state, k=2).collect() == A.top_domains(batch, k=2).collect()
    daily = {tuple(r) for r in R.daily_bill_view(spark, state).collect()}
    assert daily == {tuple(r) for r in B.bill_by_day(batch).collect()}
    hourly = {r["hour_start"].hour: (r["bytes"], r["requests"], r["late_lines"]) for r in R.hourly_usage_view(spark, state).collect()}
    on_time = B.usage_by_hour(spark.createDataFrame(first + second[40:], LOG_SCHEMA)).collect()
    assert {r["hour_start"].hour: (r["bytes"], r["requests"]) for r in on_time} == {h: v[:2] for h, v in hourly.items()}
    assert hourly[10][2] == 40  # the redelivered copies of hour 10 arrived 30 hours late
    assert R.side_rows(spark, state, "late").count() == 40
    assert R.side_rows(spark, state, "malformed").count() == 3  # the null lines


def test_usage_before_any_row_is_zero(spark, scratch_dir):
    assert [tuple(r) for r in R.usage_totals_view(spark, f"{scratch_dir}/none").collect()] == [("bytes", 0.0), ("requests", 0.0)]


def test_word_count_stream(spark, scratch_dir, make_lines):
    lines = make_lines(["a b a", "Über 1 b", None, "  "])
    lines.coalesce(1).write.parquet(f"{scratch_dir}/data/text_lines.parquet/p=1")
    state = f"{scratch_dir}/state"
    R.wait_all(R.word_counts_job(stream_table(spark, f"{scratch_dir}/data", "text_lines", TEXT_COLUMNS), state))
    got = {tuple(r) for r in R.word_counts_view(spark, state).collect()}
    assert got == {tuple(r) for r in W.letter_word_counts(lines).collect()}


def test_replayed_micro_batch_is_ignored(spark, scratch_dir):
    table = f"{scratch_dir}/changes"
    write = append_changes(table, compact_every=None)
    write(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint"), 0)
    write(spark.createDataFrame([("a", 5)], "k string, v bigint"), 1)
    write(spark.createDataFrame([("a", 5)], "k string, v bigint"), 1)  # replay after a stop
    assert {tuple(r) for r in current_rows(spark, table, ["k"]).collect()} == {("a", 5), ("b", 2)}


def test_compaction_keeps_the_current_rows(spark, scratch_dir):
    table = f"{scratch_dir}/changes"
    write = append_changes(table, ["k"], compact_every=2)
    write(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint"), 0)
    write(spark.createDataFrame([("a", 5)], "k string, v bigint"), 1)
    write(spark.createDataFrame([("c", 7)], "k string, v bigint"), 2)  # compacts up to 2
    assert latest_compaction(spark, table)[0] == 2
    write(spark.createDataFrame([("a", 5)], "k string, v bigint"), 1)  # late replay of a compacted batch
    write(spark.createDataFrame([("b", 9)], "k string, v bigint"), 3)
    assert {tuple(r) for r in current_rows(spark, table, ["k"]).collect()} == {("a", 5), ("b", 9), ("c", 7)}
    assert compact(spark, table, ["k"]) == 3
    assert {tuple(r) for r in current_rows(spark, table, ["k"]).collect()} == {("a", 5), ("b", 9), ("c", 7)}
    plan = current_rows(spark, table, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "micro_batch" in plan and "PartitionFilters" in plan
    totals = f"{scratch_dir}/totals"
    write_totals = append_changes(totals, [], compact_every=1)
    for i in range(3):
        write_totals(spark.createDataFrame([(10 * i, i)], "bytes bigint, requests bigint"), i)
    assert tuple(current_rows(spark, totals, []).first()) == (20, 2)


def test_upsert_in_runs_and_after_a_stop(spark, scratch_dir):
    rows = spark.createDataFrame(
        [(b, f"w{b % 3}", 1) for b in range(10) for _ in range(b + 1)], "batch int, word string, cnt bigint"
    )
    exact = {tuple(r) for r in rows.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt")).collect()}
    state = f"{scratch_dir}/upsert"
    assert U.merge_batches(spark, state, rows, "batch", ["word"], ["cnt"], max_batches=4) == 4
    # A run that stopped after recording its batches but before committing.
    orphan = spark.createDataFrame([(1, f"{state}/snapshots/orphan", b, 0) for b in (4, 5)], "version int, snapshot string, batch int, up_to bigint")
    orphan.write.mode("append").parquet(f"{state}/batches")
    assert U.merge_all(spark, state, rows, "batch", ["word"], ["cnt"], max_batches=4) == 6
    assert {tuple(r) for r in U.read_current(spark, state).collect()} == exact
    assert U.merge_all(spark, state, rows, "batch", ["word"], ["cnt"]) == 0
    assert {tuple(r) for r in U.read_current(spark, state).collect()} == exact


def test_rows_that_a_merged_hour_gains_are_merged_once(spark, scratch_dir):
    t = datetime.datetime(2026, 11, 1, 12, 30)
    line = 'a.x.org - - [01/Nov/2026:10:00:00 +0000] "GET /p HTTP/1.1" 200 5'
    first = [(1, "a.log", 1, t, line)]
    grown = first + [(i, "a.log", i, t, line) for i in range(2, 9)] + [(9, "b.log", 1, t + datetime.timedelta(hours=1), line)]
    state = f"{scratch_dir}/daily"
    for rows, requests in ((first, 1), (grown, 9), (grown, 9)):
        U.merge_daily_usage(spark, state, spark.createDataFrame(rows, LOG_SCHEMA))
        assert [(r["bytes"], r["requests"]) for r in U.read_current(spark, state).collect()] == [(5 * requests, requests)]


def test_closed_hours_are_those_past_their_on_time_window(spark, scratch_dir):
    data = f"{scratch_dir}/data"
    state = f"{scratch_dir}/state"
    t = datetime.datetime(2026, 11, 1, 13, 30)
    rows = _log_rows(1, 5, "cdn-logs/e1/a.log", 10, t) + _log_rows(50, 5, "cdn-logs/e1/b.log", 12, t)
    _write_part(spark, data, "part=1", rows)
    R.wait_all(R.hourly_usage_job(stream_table(spark, data, "log_lines", LOG_COLUMNS), state))
    closed = [r["hour_start"].hour for r in R.hourly_usage_view(spark, state, closed_only=True).collect()]
    assert closed == [10]
    assert sorted(r["hour_start"].hour for r in R.hourly_usage_view(spark, state).collect()) == [10, 12]
    # Hour 10 had late lines only. Later lines close hour 12; more of hour 10 and a repeated step change no closed hour.
    later = t + datetime.timedelta(hours=4)
    _write_part(spark, data, "part=2", _log_rows(90, 5, "cdn-logs/e1/c.log", 10, later) + _log_rows(99, 5, "cdn-logs/e1/d.log", 16, later))
    R.wait_all(R.hourly_usage_job(stream_table(spark, data, "log_lines", LOG_COLUMNS), state))
    R.emit_closed_hours(spark, state)
    emitted = spark.read.parquet(f"{state}/closed_hours").collect()
    assert sorted((r["hour_start"].hour, r["bytes"], r["requests"]) for r in emitted) == [(10, 0, 0), (12, 1000, 5)]


def test_closed_hours_are_written_apart_from_the_sorts_before_them(spark, scratch_dir, monkeypatch, capsys):
    rows = [r for hour in (10, 16) for r in _log_rows(hour * 9, 5, f"cdn-logs/e1/{hour}.log", hour, datetime.datetime(2026, 11, 1, hour, 30))]
    _write_part(spark, f"{scratch_dir}/data", "part=1", rows)
    written, plans = DataFrameWriter.parquet, []

    def explained(self, path, *args, **kwargs):
        if path.endswith("/closed_hours"):
            capsys.readouterr()
            self._df.explain()
            plans.append(capsys.readouterr().out)
        written(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explained)
    R.wait_all(R.hourly_usage_job(stream_table(spark, f"{scratch_dir}/data", "log_lines", LOG_COLUMNS), f"{scratch_dir}/state"))
    assert len(plans) == 1 and "Window" in plans[0] and "Coalesce 1" not in plans[0]
    assert len(spark.read.parquet(f"{scratch_dir}/state/closed_hours").inputFiles()) == 1
