"""Unusual hours and forecasts on made-up usage with known patterns."""

import datetime
import math
import random

from pyspark.sql import functions as F

from tallyloom.operators import patterns as T

START = datetime.datetime(2026, 3, 2)


def test_only_the_planted_spike_and_gap_are_unusual(spark):
    """Eight noisy weeks with a daily rhythm; one hour has five times its traffic, one has none."""
    noise = random.Random(5)
    rows = []
    for name, scale in (("big", 4000), ("small", 300)):
        for hour in range(8 * 168):
            requests = int(scale * (1.5 + math.sin(hour / 24 * 2 * math.pi)) * noise.uniform(0.85, 1.15))
            requests *= 5 if (name, hour) == ("small", 500) else 1
            if (name, hour) != ("big", 700):
                rows.append((name, START + datetime.timedelta(hours=hour), requests * 2_000_000, requests))
    hourly = spark.createDataFrame(rows, "distribution string, hour_start timestamp, bytes bigint, requests bigint")
    found = {(r.distribution, r.hour_start, r.metric): r for r in T.unusual_hours(hourly).collect()}
    spike, gap = START + datetime.timedelta(hours=500), START + datetime.timedelta(hours=700)
    assert set(found) == {("small", spike, "bytes"), ("small", spike, "requests"), ("big", gap, "bytes"), ("big", gap, "requests")}
    assert found["small", spike, "requests"].cost_gap > 0 > found["big", gap, "requests"].cost_gap


def test_hours_that_are_usually_silent(spark):
    """With a single busy hour a day apart, only one that differs from the others stands out."""
    rows = [("d", START + datetime.timedelta(hours=25 * day), 0, 9000 if day == 4 else 300) for day in range(9)]
    hourly = spark.createDataFrame(rows, "distribution string, hour_start timestamp, bytes bigint, requests bigint")
    assert [r.value for r in T.unusual_hours(hourly).collect()] == [9000]


def test_forecast_beats_last_month(spark):
    """Growing usage with quiet weekends, level noise and a newcomer: three months to learn from, one held out."""
    noise = random.Random(7)
    days = [datetime.date(2026, 1, 1) + datetime.timedelta(days=i) for i in range(120)]  # to 30 April
    rows = []
    for i, day in enumerate(days):
        weekend = 0.4 if day.weekday() >= 5 else 1
        rows.append(("growing", day, int((1000 + 20 * i) * weekend * noise.uniform(0.9, 1.1)) * 10**6, 1000 + 20 * i))
        rows.append(("level", day, int(1000 * noise.uniform(0.5, 1.5)) * 10**6, 50))
    rows.append(("new", datetime.date(2026, 3, 31), 10**9, 10))
    daily = spark.createDataFrame(rows, "distribution string, day date, bytes bigint, requests bigint")
    got = {r.distribution: r for r in T.forecast_bill(daily.where("day < '2026-04-01'")).collect()}
    months = {(r.distribution, r.month): r.bytes for r in daily.groupBy("distribution", F.month("day").alias("month")).agg(F.sum("bytes").alias("bytes")).collect()}
    error = {name: abs(got[name].bytes - months[name, 4]) / months[name, 4] for name in ("growing", "level")}
    assert error["growing"] < 0.05 < abs(months["growing", 3] - months["growing", 4]) / months["growing", 4]
    assert error["level"] < 0.1
    assert (got["new"].month, got["new"].requests) == (datetime.date(2026, 4, 1), 300)
