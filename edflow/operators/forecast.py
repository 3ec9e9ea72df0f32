"""Hourly arrivals expected at each site, from its daily and weekly rhythm."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Weight of a site's mean rate in that of each hour, in days, and of an even week in its weekdays, in arrivals.
PRIOR_DAYS = 7
PRIOR_ARRIVALS = 50
# Arrivals an hour from which a site counts as busy in the error report.
BUSY = 1.0


def fit_arrivals(arrivals: DataFrame, start: date, end: date) -> DataFrame:
    """Expected arrivals per site, weekday (Monday is 0) and hour, and the site's mean rate, ``baseline``.

    ``arrivals`` (site, period, n_arrivals) are counts per hour; only those from ``start`` to before ``end`` are used.
    The hour's mean is multiplied by the weekday's share of the week; both lean towards the site's mean, more so where
    few arrivals were seen.  Arrivals without a site are left out.
    """
    n_days = (end - start).days
    days = Counter((start + timedelta(k)).weekday() for k in range(n_days))
    seen = arrivals.where(F.col("site").isNotNull() & (F.to_date("period") >= F.lit(start)) & (F.to_date("period") < F.lit(end)))
    counts = seen.groupBy("site", F.weekday("period").alias("weekday"), F.hour("period").alias("hour")).agg(F.sum("n_arrivals").alias("n"))
    weekdays = F.explode(F.array(*[F.struct(F.lit(k).alias("weekday"), F.lit(days[k]).alias("days")) for k in range(7)]))
    cells = counts.select("site").distinct().select("site", weekdays.alias("w")).select("site", "w.*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    filled = cells.join(counts, ["site", "weekday", "hour"], "left").fillna(0, ["n"])

    total = lambda *keys: F.sum("n").over(Window.partitionBy("site", *keys))
    rated = filled.withColumn("baseline", total() / (24 * n_days))
    by_hour = (total("hour") + PRIOR_DAYS * F.col("baseline")) / (n_days + PRIOR_DAYS)
    by_weekday = (total("weekday") + PRIOR_ARRIVALS) / (24 * F.col("days") * F.col("baseline") + PRIOR_ARRIVALS)
    return rated.select("site", "weekday", "hour", (by_hour * by_weekday).alias("expected"), "baseline")


def forecast_arrivals(model: DataFrame, arrivals: DataFrame, start: date, end: date) -> DataFrame:
    """Expected and actual arrivals per site and hour from ``start`` to before ``end``: every hour of each site."""
    offsets = model.sparkSession.range((end - start).days)
    days = offsets.select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day")).withColumn("weekday", F.weekday("day"))
    period = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    hours = model.join(days, "weekday").select("site", period.alias("period"), "expected", "baseline")
    found = hours.join(arrivals.select("site", "period", "n_arrivals"), ["site", "period"], "left").fillna(0, ["n_arrivals"])
    return found.select("site", "period", "n_arrivals", "expected", "baseline")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean squared errors of the forecast and of the site's mean rate, over all sites and over busy ones."""
    error = lambda guess: F.pow(F.col(guess) - F.col("n_arrivals"), 2)
    sites = F.explode(F.when(F.col("baseline") >= BUSY, F.array(F.lit("all"), F.lit("busy"))).otherwise(F.array(F.lit("all"))))
    return forecast.withColumn("sites", sites).groupBy("sites").agg(
        F.avg(error("expected")).alias("forecast_error"), F.avg(error("baseline")).alias("baseline_error")
    )
