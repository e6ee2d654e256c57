"""Named jobs over the access-log topic (``access_records``).

Each job is a function ``(spark, data_dir) -> DataFrame``.  Jobs that read the topic
as a stream live in ``logloom.streaming.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.times import utc_day
from logloom.operators import access as acc
from logloom.operators import audience, forecast, incidents, sequences, sketches, traffic
from logloom.operators.graph import pagerank
from logloom.sources.tables import read_table

SITE_HOST = "m.bikeshare.example"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_records")


def normalized(spark: SparkSession, data_dir: str, keep: list[str] | None = None, with_agent: bool = False) -> DataFrame:
    """Parsed access records of a data folder (the input of every access job)."""
    return acc.normalize_access(_records(spark, data_dir), keep=keep, with_agent=with_agent)


def access_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access records as 13 typed columns (unparsed records go to ``access_rejects``)."""
    return normalized(spark, data_dir)


def access_normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each normalised record delivered as one tab-separated line."""
    return acc.as_tsv(normalized(spark, data_dir))


def access_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose value does not parse, with reason null, empty or layout."""
    return acc.access_rejects(_records(spark, data_dir))


def user_agent_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """OS and browser family per distinct agent, with requests."""
    return traffic.user_agent_family(normalized(spark, data_dir, keep=[], with_agent=True))


def access_field_split(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """One row per normalised record and field, as the topic consumer prints them (a preview is shown)."""
    fields = acc.explode_fields(normalized(spark, data_dir))
    if show:
        fields.show(13, truncate=False)
    return fields


def access_field_counts(spark: SparkSession, data_dir: str, batch: str = "2 seconds") -> DataFrame:
    """Fields of parsed records per 2-second arrival batch."""
    n = normalized(spark, data_dir, keep=["ingest_ts"])
    return n.groupBy(F.window("ingest_ts", batch).end.alias("batch_end")).agg(
        (F.count(F.lit(1)) * F.lit(len(acc.ACCESS_FIELDS))).cast("long").alias("fields")
    )


def topic_record_decode(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Topic records as text with topic, partition, offset and key."""
    from logloom.operators.records import decode_topic

    recs = _records(spark, data_dir)
    if topics:
        recs = recs.where(F.col("topic").isin(topics))
    return decode_topic(recs)


def access_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered more than once, with first and last arrival."""
    return traffic.duplicate_values(_records(spark, data_dir))


def hourly_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and distinct client addresses per hour of request time."""
    return traffic.hourly_pv_uv(normalized(spark, data_dir))


def daily_path_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and distinct clients per day and path."""
    return traffic.daily_path_pv_uv(normalized(spark, data_dir))


def status_by_path_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, 4xx and 5xx per day and path."""
    return traffic.status_by_path_daily(normalized(spark, data_dir))


def top_paths_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most requested paths of each day."""
    return traffic.top_paths_daily(normalized(spark, data_dir), k)


def top_client_ips_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten busiest client addresses of each day, with their share."""
    return traffic.top_client_ips_daily(normalized(spark, data_dir), k)


def status_class_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per status class in five-minute windows."""
    return traffic.status_class_windows(normalized(spark, data_dir))


def error_rate_spikes(spark: SparkSession, data_dir: str, min_requests: int = 50, min_share: float = 0.2) -> DataFrame:
    """Minutes where 5xx make up an unusual share of requests."""
    return traffic.error_rate_spikes(normalized(spark, data_dir), min_requests, min_share)


def bytes_latency_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes, mean and max handling time per path."""
    return traffic.bytes_latency_by_path(normalized(spark, data_dir))


def latency_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank p50/p95/p99 of handling time per path."""
    return traffic.latency_quantiles_exact(normalized(spark, data_dir))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched p50/p95/p99 per path with bounded rank error."""
    return traffic.latency_quantiles_approx(normalized(spark, data_dir))


def approx_daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct clients per day."""
    return traffic.approx_daily_uv(normalized(spark, data_dir))


def referrer_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct clients per referring host."""
    return traffic.referrer_host_counts(normalized(spark, data_dir))


def request_rate_bursts(spark: SparkSession, data_dir: str, threshold: int = 30) -> DataFrame:
    """Client addresses over a request threshold within a minute."""
    return traffic.request_rate_bursts(normalized(spark, data_dir), threshold)


def agent_family_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and clients per day, OS and browser family."""
    return traffic.agent_family_daily(normalized(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per client address split at 30 minutes of inactivity."""
    return sequences.sessions_summary(normalized(spark, data_dir))


def path_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path-to-next-path transitions within sessions."""
    return sequences.path_transitions(normalized(spark, data_dir))


def ip_first_last_seen_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-client first/last seen, requests and paths, computed in batch."""
    return traffic.ip_first_last_seen(normalized(spark, data_dir))


def approx_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavily requested paths from bounded-memory summaries."""
    hh = sketches.heavy_hitters(normalized(spark, data_dir), "path", report_share=0.005, error_share=0.001)
    return hh.select("path", F.col("est_count").alias("est_requests"))


def watermarked_minute_counts(spark: SparkSession, data_dir: str, delay_minutes: int = 10) -> DataFrame:
    """Per-minute request counts with arrival-minute batches and a ten-minute watermark."""
    minutes = minutes_by_arrival(normalized(spark, data_dir, keep=["ingest_ts"]), delay_minutes)
    return minutes.where(~F.col("late")).groupBy("window_start").agg(F.sum("requests").cast("long").alias("requests"))


def minutes_by_arrival(norm: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """Requests per ``arrival_minute`` and request minute (``window_start``), and whether they came ``late``.

    The watermark of an arrival minute is the largest request time seen in all earlier arrival
    minutes, minus the delay. The log is read once and first counted per pair of minutes; the
    running maximum then works on those few rows, whose number follows the time span and not the traffic.
    """
    minute = 60_000
    counted = (
        norm.where(F.col("ts_ms").isNotNull() & F.col("ingest_ts").isNotNull())
        .groupBy(F.floor(F.unix_millis("ingest_ts") / minute).alias("arrival"), F.floor(F.col("ts_ms") / minute).alias("request"))
        .agg(F.count(F.lit(1)).alias("requests"), F.max("ts_ms").alias("max_ts"))
    )
    earlier = Window.orderBy("arrival").rangeBetween(Window.unboundedPreceding, -1)
    watermark = F.max("max_ts").over(earlier) - delay_minutes * minute
    return counted.withColumn("late", F.coalesce((F.col("request") + 1) * minute <= watermark, F.lit(False))).select(
        F.timestamp_millis(F.col("arrival") * minute).alias("arrival_minute"),
        F.timestamp_millis(F.col("request") * minute).alias("window_start"), "requests", "late",
    )


def referrer_link_rank(spark: SparkSession, data_dir: str, site_host: str = SITE_HOST) -> DataFrame:
    """PageRank of site paths over the internal referrer graph."""
    n = normalized(spark, data_dir)
    r = F.col("referrer")
    host = traffic.referrer_host(r)
    ref_path = F.regexp_extract(r, r"://[^/?:]*([^?]*)", 1)
    ref_path = F.when(ref_path == F.lit(""), F.lit("/")).otherwise(ref_path)
    edges = (
        n.where((F.instr(r, "://") > 0) & (host == F.lit(site_host.lower())))
        .select(ref_path.alias("src"), F.col("path").alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    return pagerank(spark, edges).select(F.col("node").alias("path"), "rank")


def hourly_pv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day hourly page-view forecast for the held-out last full day."""
    hourly = traffic.hourly_pv_uv(normalized(spark, data_dir)).select("hour_start", "pv")
    return forecast.seasonal_forecast(hourly)


def watermarked_minute_drops(spark: SparkSession, data_dir: str, delay_minutes: int = 10) -> DataFrame:
    """Records dropped as late by the arrival-minute watermark, per arrival minute."""
    minutes = minutes_by_arrival(normalized(spark, data_dir, keep=["ingest_ts"]), delay_minutes)
    return minutes.where("late").groupBy("arrival_minute").agg(F.sum("requests").cast("long").alias("dropped"))


def access_rejects_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined access records per arrival day and reason, to watch producer health."""
    rejects = acc.access_rejects(_records(spark, data_dir), keep=("ingest_ts",))
    return rejects.groupBy(utc_day("ingest_ts").alias("day"), "reason").agg(F.count(F.lit(1)).alias("records"))


def server_incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every server incident with the application errors logged meanwhile."""
    return incidents.incident_report(normalized(spark, data_dir, keep=[]), read_table(spark, data_dir, "app_log_lines"))


def site_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach, new clients, visits, bounces and failures of every day."""
    return audience.daily_report(normalized(spark, data_dir))


def referral_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts credited to the outside site that brought the client."""
    return audience.referral_conversions(normalized(spark, data_dir), SITE_HOST)
