"""Jobs without a fixed answer, checked on held-out data built from the given tables."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from logloom.operators import forecast, traffic
from logloom.plans import access_jobs, record_jobs


def test_hourly_forecast_error_within_quarter_of_mean(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    pred = access_jobs.hourly_pv_forecast(spark, data)
    hourly = traffic.hourly_pv_uv(access_jobs.normalized(spark, data)).select("hour_start", "pv")
    actual = forecast.held_out_actuals(hourly)
    joined = pred.join(actual, "hour_start", "right").fillna(0.0, ["predicted_pv"])
    row = joined.agg(F.avg(F.abs(F.col("predicted_pv") - F.col("actual_pv"))).alias("mae"),
                     F.avg("actual_pv").alias("mean"), F.count("*").alias("n")).first()
    assert pred.count() == 24 and row.n == 24
    assert row.mae <= 0.25 * row.mean


def test_forecast_counts_hours_from_the_first_one_on(spark):
    hours = lambda first, end: spark.range(first, end).select(F.timestamp_seconds(F.col("id") * 3600).alias("hour_start"), F.lit(10).cast("long").alias("pv"))
    values = lambda hourly: [tuple(r) for r in forecast.seasonal_forecast(hourly).sort("hour_start").select(F.hour("hour_start"), "predicted_pv").collect()]
    assert values(hours(6, 40 * 24)) == [(h, 10.0) for h in range(24)]
    assert values(hours(30, 48)) == [(h, 0.0) for h in range(24)]  # no day before the held-out one
    assert values(hours(0, 0)) == []


def test_forecast_uses_old_days_but_weighs_them_less(spark):
    days = spark.range(61 * 24).select(F.timestamp_seconds(F.col("id") * 3600).alias("hour_start"), F.when(F.col("id") < 30 * 24, 100).otherwise(10).cast("long").alias("pv"))
    found = {r.predicted_pv for r in forecast.seasonal_forecast(days).collect()}
    assert len(found) == 1 and 10 < found.pop() < 30


def test_behaviour_prediction_beats_chance(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    scored = record_jobs.visitor_behaviour_prediction(spark, data).cache()
    for kind in ("visitor", "client"):
        d = scored.where(F.col("entity_type") == kind).withColumn("label", F.col("returned").cast("double"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_return", labelCol="label").evaluate(d)
        assert auc > 0.6, (kind, auc)
