"""Visitor behaviour prediction: will a visitor come back on the next day?

Each entity (a mini-app visitor by openid, a web client by address) gets features from
its activity before a cutoff day: visits, active days, days since the last visit,
distinct pages, visits in the last three days and the span of its history.  The label
is whether it is active on the cutoff day.  A logistic regression (Spark ML, trained
on executors) learns from the cutoff one day before the last full day and predicts
the last full day, which is held out; the output carries the prediction beside what
happened, so the quality can be read off directly.  Features are ``groupBy``
aggregates per entity, so the work partitions by entity.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["visits", "active_days", "recency_days", "pages", "recent_visits", "span_days"]


def daily_items(events: DataFrame) -> DataFrame:
    """``events(entity, day, item)`` folded to ``(entity, day, item, n)``: the compact history
    the features are computed from (one row per entity, day and distinct item)."""
    return events.groupBy("entity", "day", "item").agg(F.count(F.lit(1)).alias("n"))


def features_at(history: DataFrame, cutoff) -> DataFrame:
    """Features from ``history(entity, day, item, n)`` before ``cutoff`` and the label
    ``label`` (active on ``cutoff``).  Distinct counts are aggregates, not collected sets,
    so a very busy entity costs no more than its distinct days and items."""
    cutoff = F.lit(cutoff)
    hist = history.where(F.col("day") < cutoff)
    feats = hist.groupBy("entity").agg(
        F.sum("n").cast("double").alias("visits"),
        F.count_distinct("day").cast("double").alias("active_days"),
        F.datediff(cutoff, F.max("day")).cast("double").alias("recency_days"),
        F.count_distinct("item").cast("double").alias("pages"),
        F.sum(F.when(F.col("day") >= F.date_sub(cutoff, 3), F.col("n")).otherwise(0)).cast("double")
        .alias("recent_visits"),
        F.datediff(F.max("day"), F.min("day")).cast("double").alias("span_days"),
    )
    label = history.where(F.col("day") == cutoff).select("entity").distinct().select("entity", F.lit(1.0).alias("label"))
    return feats.join(label, "entity", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def predict_return(history: DataFrame, last_day) -> DataFrame:
    """Train on the day before ``last_day``, predict ``last_day``: entity, p_return, returned."""
    from pyspark.ml.functions import vector_to_array

    train = features_at(history, F.date_sub(F.lit(last_day), 1))
    test = features_at(history, last_day)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    train_v = assembler.transform(train)
    scaler_model = scaler.fit(train_v)
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(scaler_model.transform(train_v))
    scored = model.transform(scaler_model.transform(assembler.transform(test)))
    return scored.select(
        "entity",
        vector_to_array("probability")[1].alias("p_return"),
        (F.col("label") > 0).alias("returned"),
    )
