"""Who comes to the site, from where, and what becomes of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import utc_day, utc_day_of_millis
from logloom.operators.sequences import DEFAULT_CHUNK, sessions_summary
from logloom.operators.traffic import referrer_host
from logloom.session import stored

WEEK_MS = 7 * 86_400_000


def daily_report(norm: DataFrame) -> DataFrame:
    """Page views, clients, new clients, sessions, bounces, mean session length and failures of every day.

    Needs ``remote_ip, ts_ms, rec_id, status``. The parsed columns are written once, as sessions and counts both read them.
    """
    rows = norm.where(F.col("ts_ms").isNotNull()).select("remote_ip", "ts_ms", "rec_id", "status", F.lit("").alias("path"))
    rows = stored(rows, "daily-requests")
    day = utc_day_of_millis("ts_ms").alias("day")
    views = rows.groupBy(day).agg(
        F.count("*").alias("page_views"), F.count_distinct("remote_ip").alias("clients"), F.count_if(F.col("status").between(500, 599)).alias("failures"))
    first = rows.groupBy("remote_ip").agg(F.min("ts_ms").alias("ts_ms")).groupBy(day).agg(F.count("*").alias("new_clients"))
    length = F.unix_millis("session_end") - F.unix_millis("session_start")
    sessions = sessions_summary(rows).groupBy(utc_day("session_start").alias("day")).agg(
        F.count("*").alias("sessions"), F.count_if(F.col("hits") == 1).alias("bounces"), (F.sum(length) / F.count("*") / 1000).alias("avg_session_s"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return views.join(first, "day", "left").join(sessions, "day", "left").select(
        "day", "page_views", "clients", zero("new_clients"), zero("sessions"), zero("bounces"), "avg_session_s", "failures")


def with_latest_referral(rows: DataFrame, chunk_ms: int = 6 * DEFAULT_CHUNK) -> DataFrame:
    """``rows`` with ``referral`` (``ts_ms, rec_id, host``): the client's latest row at or before each one that has a ``host``.

    A client's rows are cut into stretches of time, each read by itself; what came before a stretch is carried over
    from one row for each of them. So a busy client doesn't fill one task.
    """
    own = F.when(F.col("host").isNotNull(), F.struct("ts_ms", "rec_id", "host"))
    rows = rows.withColumn("stretch", F.floor(F.col("ts_ms") / chunk_ms)).withColumn("own", own)
    upto = Window.partitionBy("remote_ip", "stretch").orderBy("ts_ms").rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("remote_ip").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy("remote_ip", "stretch").agg(F.max("own").alias("last"))
    carried = last.withColumn("carried", F.max("last").over(before)).drop("last")
    found = rows.withColumn("own", F.max("own").over(upto)).join(carried, ["remote_ip", "stretch"])
    return found.withColumn("referral", F.coalesce("own", "carried")).drop("stretch", "own", "carried")


def referral_conversions(norm: DataFrame, site_host: str, goal_path: str = "/shop/checkout", window_ms: int = WEEK_MS) -> DataFrame:
    """Conversions per day and outside site: each counts for the client's latest referral within ``window_ms`` before it.

    ``source`` is empty where there was none. Needs ``remote_ip, ts_ms, rec_id, status, path, referrer``.
    """
    host, converts = referrer_host(F.col("referrer")), (F.col("path") == goal_path) & F.col("status").between(200, 299)
    rows = norm.where(F.col("ts_ms").isNotNull()).select(
        "remote_ip", "ts_ms", "rec_id", F.when((host != "") & (host != site_host), host).alias("host"), converts.alias("converts"))
    found = with_latest_referral(rows.where("converts or host is not null")).where("converts")
    source = F.when(F.col("ts_ms") - F.col("referral.ts_ms") <= window_ms, F.col("referral.host"))
    return found.groupBy(utc_day_of_millis("ts_ms").alias("day"), F.coalesce(source, F.lit("")).alias("source")).agg(
        F.count("*").alias("conversions"), F.count_distinct("remote_ip").alias("clients"))
