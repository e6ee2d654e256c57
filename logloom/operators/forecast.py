"""Next-day hourly page-view forecast from the hourly history.

The hourly series is small (one row per hour of the span), so the model is a
seasonal one computed with ordinary aggregates over the hours of all earlier days.
The last full UTC day of data is held out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.times import utc_day


def _with_calendar(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("day", utc_day("hour_start")).withColumn(
        "hod", F.floor(F.pmod(F.unix_seconds("hour_start"), F.lit(86400)) / F.lit(3600)).cast("int")
    )


def last_full_day(hourly: DataFrame):
    """Scalar column: the latest UTC day that the data covers to its end.

    That is the day of the last hour if the last hour is 23:00, else the day before.
    """
    last_hour = hourly.select(F.max("hour_start")).scalar()
    return F.date_sub(utc_day(last_hour + F.expr("INTERVAL 1 HOUR")), 1)


def seasonal_forecast(hourly: DataFrame, half_life_days: float = 14.0) -> DataFrame:
    """``hourly(hour_start, pv)`` -> ``(hour_start, predicted_pv)`` for the held-out day.

    For each hour of the day, the average of the median and the mean page views at that
    hour over all days from the first in the data to the one before the held-out day. A day's
    weight halves every ``half_life_days``. Hours without requests count as 0 from the first hour of
    the data on (the median resists bursts and incidents, the mean lowers the noise).  An hour of
    the day that the history lacks is forecast as 0; an empty series gives no rows.  The hourly series (one
    row per hour of the span) is checkpointed once, so the grid and the profile read it rather than the raw records.
    """
    hourly = hourly.checkpoint()
    held = last_full_day(hourly)
    first = hourly.select(F.min("hour_start").alias("first"))
    held_start = F.timestamp_seconds(F.unix_date(held).cast("long") * F.lit(86400))
    hours = F.sequence("first", held_start - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    grid = _with_calendar(first.where(F.col("first") < held_start).select(F.explode(hours).alias("hour_start")))
    # whole numbers, since the weighted median counts each value so many times
    weight = F.greatest(F.lit(1), F.round(F.lit(1e6) * F.pow(F.lit(0.5), F.date_diff(held, F.col("day")) / F.lit(half_life_days)))).cast("long")
    hist = grid.join(hourly, "hour_start", "left").fillna(0, ["pv"]).withColumn("weight", weight)
    mean = F.sum(F.col("pv") * F.col("weight")) / F.sum("weight")
    profile = hist.groupBy("hod").agg(((F.percentile("pv", F.lit(0.5), F.col("weight")) + mean) / F.lit(2.0)).alias("typical"))
    day = hourly.sparkSession.range(24).select(F.col("id").cast("int").alias("hod"), held_start.alias("day_start")).where("day_start is not null")
    return day.join(profile, "hod", "left").select(
        F.timestamp_seconds(F.unix_seconds("day_start") + F.col("hod") * F.lit(3600)).alias("hour_start"),
        F.coalesce(F.col("typical").cast("double"), F.lit(0.0)).alias("predicted_pv"),
    )


def held_out_actuals(hourly: DataFrame) -> DataFrame:
    """Page views of each of the 24 hours of the held-out day (0 for hours without requests)."""
    held = last_full_day(hourly)
    hours = hourly.sparkSession.range(24).select(
        F.timestamp_seconds(F.unix_date(held).cast("long") * F.lit(86400) + F.col("id") * F.lit(3600)).alias("hour_start"))
    return hours.join(hourly, "hour_start", "left").select(
        "hour_start", F.coalesce(F.col("pv"), F.lit(0)).cast("double").alias("actual_pv"))
