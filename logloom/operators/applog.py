"""Application-log lines: parse, filter, level counts and line-time metrics.

A line is ``[level]<TAB>method<TAB>Date:yyyyMMddHHmmss``.  Fields are cut at tabs only
and kept exactly as written; lines with fewer than three fields are rejected with a
reason rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.access import days_from_civil, days_in_month
from logloom.functions.times import floor_ts, utc_day

LINE_KEY = ["file_name", "line_no"]
DEFAULT_LEVELS = ["[error]"]

# Content of a line that carries its own time: 'Date:' and 14 digits yyyyMMddHHmmss, read as UTC.
LINE_TIME_PATTERN = r"^Date:(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def level_of(line: Column | str) -> Column:
    """Text before the first tab, or the whole line when it has none."""
    return F.substring_index(_col(line), "\t", 1)


def parse_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per input row: ``status`` ok/rejected, ``reason``, level, method, content."""
    keep = LINE_KEY if keep is None else keep
    parts = F.split(F.col("line"), "\t", -1)
    ok = F.size(parts) >= 3
    return lines.select(
        *keep,
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit("too_few_fields")).alias("reason"),
        F.when(ok, F.get(parts, 0)).alias("log_level"),
        F.when(ok, F.get(parts, 1)).alias("method"),
        F.when(ok, F.get(parts, 2)).alias("content"),
    )


def parsed_ok(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = LINE_KEY if keep is None else keep
    return parse_lines(lines, keep).where(F.col("status") == F.lit("ok")).select(*keep, "log_level", "method", "content")


def rejected(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = LINE_KEY if keep is None else keep
    return parse_lines(lines, keep + ["line"]).where(F.col("status") == F.lit("rejected")).select(*keep, "reason", "line")


def filter_levels(parsed: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """Parsed rows whose level equals one of ``levels`` exactly (case and brackets matter)."""
    return parsed.where(F.col("log_level").isin(list(levels or DEFAULT_LEVELS)))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): repeated rows are the same line read again."""
    return lines.dropDuplicates(LINE_KEY)


def line_time(content: Column | str) -> Column:
    """UTC timestamp written in the content as ``Date:yyyyMMddHHmmss``; null otherwise."""
    c = _col(content)
    digits = F.substring(c, 6, 14)
    # try_cast: the parts of non-matching content are evaluated too (shared subexpressions).
    y, mo, d = (F.substring(digits, 1, 4).try_cast("int"), F.substring(digits, 5, 2).try_cast("int"),
                F.substring(digits, 7, 2).try_cast("int"))
    h, mi, s = (F.substring(digits, 9, 2).try_cast("int"), F.substring(digits, 11, 2).try_cast("int"),
                F.substring(digits, 13, 2).try_cast("int"))
    possible = (
        c.rlike(LINE_TIME_PATTERN) & (mo >= 1) & (mo <= 12) & (d >= 1) & (d <= days_in_month(y, mo))
        & (h < 24) & (mi < 60) & (s < 60)
    )
    seconds = days_from_civil(y, mo, d) * F.lit(86400) + h * F.lit(3600) + mi * F.lit(60) + s
    return F.when(possible, F.timestamp_seconds(seconds))


def timed_lines(lines: DataFrame) -> DataFrame:
    """Distinct parsed lines with a readable line time ``line_ts``.

    Lines are parsed before re-read copies are removed, so the de-duplication shuffle
    carries the three fields, not free text after them.
    """
    parsed = parsed_ok(lines, LINE_KEY + ["arrived_ts"]).dropDuplicates(LINE_KEY)
    return parsed.withColumn("line_ts", line_time("content")).where(F.col("line_ts").isNotNull())


def level_method_hourly(lines: DataFrame) -> DataFrame:
    return (
        timed_lines(lines)
        .groupBy(floor_ts("line_ts", 3600).alias("hour_start"), "log_level", "method")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def arrival_lag(lines: DataFrame, late_after_s: int = 900) -> DataFrame:
    lag = F.floor((F.unix_micros("arrived_ts") - F.unix_micros("line_ts")) / F.lit(1_000_000)).cast("long")
    return (
        timed_lines(lines)
        .withColumn("lag_s", lag)
        .groupBy(utc_day("arrived_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("lag_s") > late_after_s, 1)).alias("late_lines"),
            F.max("lag_s").alias("max_lag_s"),
        )
    )


def error_bursts(lines: DataFrame, min_errors: int = 8) -> DataFrame:
    return (
        timed_lines(lines)
        .where(F.lower(F.col("log_level")) == F.lit("[error]"))
        .groupBy(floor_ts("line_ts", 60).alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("errors"), F.count_distinct("method").alias("methods"))
        .where(F.col("errors") >= min_errors)
    )


def level_counts(lines: DataFrame) -> DataFrame:
    """Lines per level over distinct lines (the batch form of the running count)."""
    return distinct_levels(lines).groupBy("log_level").agg(F.count(F.lit(1)).alias("count"))


def distinct_levels(lines: DataFrame) -> DataFrame:
    """Key, arrival and level of each distinct line; the level is cut before copies are
    removed, so the de-duplication shuffle does not carry the rest of the line."""
    return lines.select(*LINE_KEY, "arrived_ts", level_of("line").alias("log_level")).dropDuplicates(LINE_KEY)


def level_sliding(lines: DataFrame, length: str = "4 seconds", slide: str = "2 seconds",
                  reducer: Column | None = None) -> DataFrame:
    """Lines per level in sliding windows of arrival time (batch or stream input).

    ``lines`` holds either raw ``line`` text or an already cut ``log_level``.  ``reducer``
    replaces the count with another aggregate of the window's lines.
    """
    reducer = F.count(F.lit(1)) if reducer is None else reducer
    level = F.col("log_level") if "log_level" in lines.columns else level_of("line")
    return (
        lines.groupBy(F.window("arrived_ts", length, slide).alias("w"), level.alias("log_level"))
        .agg(reducer.alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "log_level", "count")
    )
