"""Usual traffic of CDN distributions: hours that depart from it, and where it leads.

Both jobs work on one row per distribution and hour or day, which Spark adds up
from the logs first; what follows grows with time, not with traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.billing import BYTES_PER_GB, PER_GB_EUR, PER_REQUEST_EUR, with_charges

#: Standard deviations in one median absolute deviation of normal values.
_PER_MAD = 1.4826
#: Weeks that an hour of the week must be known for to have a usual value.
LEAST_WEEKS = 4


def _by_metric(usage: DataFrame, keys: list[str]) -> DataFrame:
    """Rows (keys, metric, value) for bytes and requests."""
    return usage.select(*keys, F.col("bytes").cast("double"), F.col("requests").cast("double")).unpivot(keys, ["bytes", "requests"], "metric", "value")


def _without_gaps(usage: DataFrame, at: str, step: str) -> DataFrame:
    """``usage`` with zeros for the times between a distribution's first and last that it lacks."""
    span = usage.groupBy("distribution").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    every = F.explode(F.sequence("first", "last", F.expr(f"interval 1 {step}"))).alias(at)
    zeros = span.select("distribution", every, F.lit(0).alias("bytes"), F.lit(0).alias("requests"))
    both = usage.select("distribution", at, "bytes", "requests").unionByName(zeros)
    return both.groupBy("distribution", at).agg(F.sum("bytes").alias("bytes"), F.sum("requests").alias("requests"))


def unusual_hours(hourly: DataFrame, least_deviation: float = 4.0, least_cost: float = 0.05) -> DataFrame:
    """Hours whose bytes or requests are far from the distribution's usual ones.

    ``hourly`` has distribution, hour_start, bytes and requests; missing hours
    in between count as silent. An hour is compared with the median of the same
    hour of the week. Where that is usually silent, or known for fewer than four
    weeks, traffic is compared with the distribution's median busy hour instead.
    Distances are ratios, measured in standard deviations that the median
    deviation suggests, but in steps of at least 25%, so that very steady
    traffic raises no false alarm.

    Returns distribution, hour_start, metric, value, usual, deviation (below
    zero: too little) and cost_gap, the EUR by which the hour departs from the
    usual bill. Hours that change it by less than ``least_cost`` are left out.
    """
    slot = F.pmod(F.floor(F.unix_seconds("hour_start") / 3600), F.lit(168))
    values = _by_metric(_without_gaps(hourly, "hour_start", "hour"), ["distribution", "hour_start"])
    rows = values.withColumns({"slot": slot, "size": F.log1p(F.greatest("value", F.lit(0.0)))})
    metric, same_hour = Window.partitionBy("distribution", "metric"), Window.partitionBy("distribution", "metric", "slot")
    busy = F.when(F.col("value") > 0, F.col("size"))
    rows = rows.withColumns({"busy": F.median(busy).over(metric), "weekly": F.when(F.count("*").over(same_hour) >= LEAST_WEEKS, F.median("size").over(same_hour))})
    rows = rows.withColumn("expected", F.when(F.col("weekly") > 0, F.col("weekly")).otherwise(F.col("busy")))
    off = F.abs(F.col("size") - F.col("expected"))
    rows = rows.withColumns({"busy_off": F.median(F.when(F.col("value") > 0, off)).over(metric), "weekly_off": F.median(off).over(same_hour)})
    spread = F.greatest(_PER_MAD * F.when(F.col("weekly") > 0, F.col("weekly_off")).otherwise(F.col("busy_off")), F.lit(0.25))
    price = F.when(F.col("metric") == "bytes", PER_GB_EUR / BYTES_PER_GB).otherwise(PER_REQUEST_EUR)
    usual = F.expm1("expected")
    judged = rows.where("value > 0 or weekly > 0").select(
        "distribution", "hour_start", "metric", "value", usual.alias("usual"),
        ((F.col("size") - F.col("expected")) / spread).alias("deviation"), ((F.col("value") - usual) * price).alias("cost_gap"),
    )
    return judged.where((F.abs("deviation") >= least_deviation) & (F.abs("cost_gap") >= least_cost))


def forecast_usage(daily: DataFrame, first: Column, last: Column) -> DataFrame:
    """Expected bytes and requests of each distribution from day ``first`` to day ``last``.

    ``daily`` has distribution, day, bytes and requests; missing days in
    between count as zero. The forecast is a straight line through the days
    plus what each weekday usually lies above or below it. The line is level
    unless its slope is more than twice its standard error, as a trend read
    from noise would do more harm than good.
    """
    days = _by_metric(_without_gaps(daily, "day", "day"), ["distribution", "day"])
    days = days.withColumns({"t": F.unix_date("day").cast("double"), "weekday": F.weekday("day")})
    own = Window.partitionBy("distribution", "metric")
    fit, n = F.regr_r2("value", "t").over(own), F.count("*").over(own)
    days = days.withColumns({
        "slope": F.when(fit * (n - 2) > 4 * (1 - fit), F.regr_slope("value", "t").over(own)).otherwise(0.0),
        "mean": F.avg("value").over(own),
        "middle": F.avg("t").over(own),
    })
    above = F.col("value") - F.col("mean") - F.col("slope") * (F.col("t") - F.col("middle"))
    weekdays = days.groupBy("distribution", "metric", "slope", "mean", "middle", "weekday").agg(F.avg(above).alias("above"))
    models = weekdays.groupBy("distribution", "metric", "slope", "mean", "middle").agg(F.map_from_entries(F.collect_list(F.struct("weekday", "above"))).alias("above"))
    coming = models.withColumn("day", F.explode(F.sequence(first, last)))
    usual = F.coalesce(F.try_element_at("above", F.weekday("day")), F.lit(0.0))
    value = F.greatest(F.col("mean") + F.col("slope") * (F.unix_date("day") - F.col("middle")) + usual, F.lit(0.0))
    total = {name: F.sum(F.when(F.col("metric") == name, value)).alias(name) for name in ("bytes", "requests")}
    return coming.groupBy("distribution").agg(*total.values())


def forecast_bill(daily: DataFrame) -> DataFrame:
    """Each distribution's expected bill for the month after the last day in ``daily``."""
    month = F.add_months(F.trunc(daily.select(F.max("day")).scalar(), "month"), 1)
    usage = forecast_usage(daily, month, F.last_day(month)).withColumn("month", month)
    return with_charges(usage.select("distribution", "month", "bytes", "requests"))
