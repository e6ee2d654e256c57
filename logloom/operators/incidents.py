"""Server incidents in the access log, with the application errors logged meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import floor_millis_ts, floor_ts
from logloom.operators.applog import timed_lines
from logloom.session import stored

WINDOW_S, MIN_FAILURES, MIN_SHARE_PERCENT = 600, 5, 20


def _first_most_frequent(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Per incident the most frequent ``text``, the first in code-point order on a tie."""
    counts = rows.groupBy("incident_start", text).agg(F.count("*").alias("n"))
    most = counts.groupBy("incident_start").agg(F.max("n").alias("n"))
    return counts.join(most, ["incident_start", "n"]).groupBy("incident_start").agg(F.min(text).alias(name))


def incident_windows(norm: DataFrame) -> DataFrame:
    """Ten-minute windows in which server failures abound: ``window_start`` and the incident's start and end.

    A window is bad from 5 failures that are a fifth of its requests. Bad windows next to each other are one incident.
    """
    failed = F.col("status").between(500, 599)
    windows = norm.where(F.col("ts_ms").isNotNull()).groupBy(floor_millis_ts("ts_ms", WINDOW_S).alias("window_start")).agg(
        F.count("*").alias("requests"), F.count_if(failed).alias("failures"))
    bad = windows.where((F.col("failures") >= MIN_FAILURES) & (100 * F.col("failures") >= MIN_SHARE_PERCENT * F.col("requests")))
    # A run of neighbours keeps the difference between a window's number and its rank. There are at most 144 windows a day.
    number = F.floor(F.unix_seconds("window_start") / WINDOW_S)
    run = number - F.row_number().over(Window.orderBy("window_start"))
    whole = Window.partitionBy("run")
    return bad.withColumn("run", run).select(
        "window_start", "requests", "failures", F.min("window_start").over(whole).alias("incident_start"),
        (F.max("window_start").over(whole) + F.expr(f"interval {WINDOW_S} seconds")).alias("incident_end"),
    )


def incident_report(norm: DataFrame, log_lines: DataFrame) -> DataFrame:
    """One row per incident: its requests, failures, clients and worst path, and the error lines logged during it.

    Incidents are made of whole windows, so records and log lines find theirs by the window that they lie in.
    ``norm`` holds normalised access records, ``log_lines`` application-log lines timed by what they carry.
    """
    windows = stored(incident_windows(norm), "incident-windows")
    place = windows.select("window_start", "incident_start")
    failures = norm.where(F.col("ts_ms").isNotNull() & F.col("status").between(500, 599)).select(
        floor_millis_ts("ts_ms", WINDOW_S).alias("window_start"), "remote_ip", "path").join(place, "window_start")
    errors = timed_lines(log_lines).where(F.lower("log_level") == "[error]").select(
        floor_ts("line_ts", WINDOW_S).alias("window_start"), "method").join(place, "window_start")
    incidents = windows.groupBy("incident_start", "incident_end").agg(F.sum("requests").alias("requests"), F.sum("failures").alias("failures"))
    return (
        incidents.join(failures.groupBy("incident_start").agg(F.count_distinct("remote_ip").alias("clients")), "incident_start")
        .join(_first_most_frequent(failures, "path", "worst_path"), "incident_start")
        .join(errors.groupBy("incident_start").agg(F.count("*").alias("log_errors")), "incident_start", "left")
        .join(_first_most_frequent(errors, "method", "worst_method"), "incident_start", "left")
        .select("incident_start", "incident_end", "requests", "failures", "clients", "worst_path",
                F.coalesce("log_errors", F.lit(0)).alias("log_errors"), "worst_method")
    )
