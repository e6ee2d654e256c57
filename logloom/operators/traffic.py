"""Web-traffic metrics over normalised access records.

Inputs are DataFrames shaped like ``normalize_access`` output.  Every metric is a
``groupBy`` with partial (map-side) aggregation; distinct counts use Spark's
expand-and-dedupe plan, so a client address holding a large share of the traffic is
deduplicated map-side and never lands whole on one task.  Top-k reports use
``row_number() <= k``, which Spark plans with a partial group limit before the
shuffle, so only k rows per group and map task travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import floor_millis_ts, utc_day_of_millis


def with_time_keys(norm: DataFrame) -> DataFrame:
    """Records with a known request time, plus ``day`` (UTC date of ``ts_ms``)."""
    return norm.where(F.col("ts_ms").isNotNull()).withColumn("day", utc_day_of_millis("ts_ms"))


def hourly_pv_uv(norm: DataFrame) -> DataFrame:
    return (
        norm.where(F.col("ts_ms").isNotNull())
        .groupBy(floor_millis_ts("ts_ms", 3600).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("remote_ip").alias("uv"))
    )


def daily_path_pv_uv(norm: DataFrame) -> DataFrame:
    return (
        with_time_keys(norm)
        .groupBy("day", "path")
        .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("remote_ip").alias("uv"))
    )


def status_by_path_daily(norm: DataFrame) -> DataFrame:
    s = F.col("status")
    return (
        with_time_keys(norm)
        .groupBy("day", "path")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(s.between(400, 499), 1)).alias("client_errors"),
            F.count(F.when(s.between(500, 599), 1)).alias("server_errors"),
        )
    )


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (ties broken by the order itself, no shared ranks)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def top_paths_daily(norm: DataFrame, k: int = 10) -> DataFrame:
    daily = with_time_keys(norm).groupBy("day", "path").agg(F.count(F.lit(1)).alias("pv"))
    return top_k_per_group(daily, ["day"], [F.col("pv").desc(), F.col("path").asc()], k).select(
        "day", "rank", "path", "pv"
    )


def top_client_ips_daily(norm: DataFrame, k: int = 10) -> DataFrame:
    per_ip = with_time_keys(norm).groupBy("day", "remote_ip").agg(F.count(F.lit(1)).alias("requests"))
    # Day totals from the same per-address aggregate: one parse, the exchange is reused.
    totals = per_ip.groupBy("day").agg(F.sum("requests").cast("long").alias("day_requests"))
    top = top_k_per_group(per_ip, ["day"], [F.col("requests").desc(), F.col("remote_ip").asc()], k)
    # One row per day on the right side: bounded by the number of days, so broadcast is safe.
    return top.join(F.broadcast(totals), "day").select(
        "day", "rank", "remote_ip", "requests",
        (F.col("requests") / F.col("day_requests")).cast("double").alias("share"),
    )


def status_class_windows(norm: DataFrame, minutes: int = 5) -> DataFrame:
    return (
        norm.where(F.col("ts_ms").isNotNull())
        .groupBy(
            floor_millis_ts("ts_ms", minutes * 60).alias("window_start"),
            F.concat(F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx")).alias("status_class"),
        )
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def error_rate_spikes(norm: DataFrame, min_requests: int = 50, min_share: float = 0.2) -> DataFrame:
    per_minute = (
        norm.where(F.col("ts_ms").isNotNull())
        .groupBy(floor_millis_ts("ts_ms", 60).alias("minute_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("status").between(500, 599), 1)).alias("errors"),
        )
        .withColumn("share", (F.col("errors") / F.col("requests")).cast("double"))
    )
    return per_minute.where((F.col("requests") >= min_requests) & (F.col("share") >= min_share))


def bytes_latency_by_path(norm: DataFrame) -> DataFrame:
    return norm.groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        F.avg("handle_time").cast("double").alias("avg_ms"),
        F.max("handle_time").cast("long").alias("max_ms"),
    )


def latency_quantiles_exact(norm: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Nearest-rank percentiles per path, exact.

    Values are first counted per ``(path, handle_time)``, so the window that accumulates
    ranks sees one row per distinct latency of a path, not one per request; a very
    busy path costs no more than its number of distinct latencies.
    """
    hist = norm.where(F.col("handle_time").isNotNull()).groupBy("path", "handle_time").agg(
        F.count(F.lit(1)).alias("c")
    )
    w_cum = Window.partitionBy("path").orderBy("handle_time").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("path")
    ranked = hist.withColumn("cum", F.sum("c").over(w_cum)).withColumn("n", F.sum("c").over(w_all))
    aggs = [F.first("n").cast("long").alias("n")]
    for p in percents:
        # Smallest v with cum(v) >= p/100 * n, compared in integers to avoid rounding.
        reached = F.col("cum") * F.lit(100) >= F.col("n") * F.lit(p)
        aggs.append(F.min(F.when(reached, F.col("handle_time"))).cast("long").alias(f"p{p}"))
    return ranked.groupBy("path").agg(*aggs)


def latency_quantiles_approx(norm: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Percentiles per path from a mergeable quantile sketch (rank error about n/accuracy)."""
    q = F.percentile_approx("handle_time", [0.5, 0.95, 0.99], accuracy)
    return (
        norm.where(F.col("handle_time").isNotNull())
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("path", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def approx_daily_uv(norm: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per day."""
    return with_time_keys(norm).groupBy("day").agg(
        F.approx_count_distinct("remote_ip", rsd).cast("double").alias("uv_estimate")
    )


def referrer_host(referrer: Column) -> Column:
    """Lower-cased host after the first ``://`` up to ``/``, ``?``, ``:`` or the end; ``''`` without ``://``."""
    host = F.regexp_extract(referrer, r"://([^/?:]*)", 1)
    return F.when(F.instr(referrer, "://") > 0, F.lower(host)).otherwise(F.lit(""))


def referrer_host_counts(norm: DataFrame) -> DataFrame:
    r = F.col("referrer")
    return (
        norm.where(r.isNotNull() & (r != F.lit("-")) & (r != F.lit("")))
        .groupBy(referrer_host(r).alias("host"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("remote_ip").alias("clients"))
    )


def request_rate_bursts(norm: DataFrame, threshold: int = 30) -> DataFrame:
    return (
        norm.where(F.col("ts_ms").isNotNull())
        .groupBy("remote_ip", floor_millis_ts("ts_ms", 60).alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("path").alias("paths"))
        .where(F.col("requests") > threshold)
    )


def agent_family_daily(norm: DataFrame) -> DataFrame:
    return (
        with_time_keys(norm)
        .groupBy("day", "os", "browser")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("remote_ip").alias("clients"))
    )


def user_agent_family(norm_with_agent: DataFrame) -> DataFrame:
    return norm_with_agent.groupBy("agent").agg(
        F.first("os").alias("os"), F.first("browser").alias("browser"), F.count(F.lit(1)).alias("requests")
    )


def ip_first_last_seen(norm: DataFrame) -> DataFrame:
    return (
        norm.where(F.col("ts_ms").isNotNull())
        .groupBy("remote_ip")
        .agg(
            F.timestamp_millis(F.min("ts_ms")).alias("first_seen"),
            F.timestamp_millis(F.max("ts_ms")).alias("last_seen"),
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("path").alias("paths"),
        )
    )


def hourly_path_rollup(norm: DataFrame) -> DataFrame:
    """Per UTC hour and path: requests, server errors, bytes (the additive hourly rollup)."""
    return (
        norm.where(F.col("ts_ms").isNotNull())
        .groupBy(floor_millis_ts("ts_ms", 3600).alias("hour_start"), "path")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("status").between(500, 599), 1)).alias("errors"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        )
    )


def duplicate_values(records: DataFrame) -> DataFrame:
    """Values carried by two or more records, with their first and last arrival.

    Grouping whole lines would shuffle every line's text.  Instead a first aggregate
    finds the 64-bit hashes seen twice or more (8 bytes per distinct line travel); only
    records with such a hash are kept (a semi-join that AQE turns into a broadcast when
    the candidate set is small), and those few are grouped by their exact text, so hash
    collisions cannot merge different lines.
    """
    v = F.col("value")
    rows = records.where(v.isNotNull() & (v != F.lit(""))).select("value", "ingest_ts", F.xxhash64("value").alias("_h"))
    repeated = rows.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    return (
        rows.join(repeated, "_h", "left_semi")
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("ingest_ts").alias("first_ingest"),
            F.max("ingest_ts").alias("last_ingest"),
        )
        .where(F.col("copies") >= 2)
    )
