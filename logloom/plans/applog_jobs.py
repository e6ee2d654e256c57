"""Named jobs over application-log lines (``app_log_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import applog
from logloom.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_log_lines")


def app_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with status ok/rejected and, when ok, level, method and content."""
    return applog.parse_lines(_lines(spark, data_dir))


def app_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejects output of the parser: key, reason and the raw line."""
    return applog.rejected(_lines(spark, data_dir))


def app_log_level_filter(spark: SparkSession, data_dir: str, levels: list[str] | None = None) -> DataFrame:
    """Parsed lines whose level is in a list (default [error])."""
    return applog.filter_levels(applog.parsed_ok(_lines(spark, data_dir)), levels)


def log_preview(spark: SparkSession, data_dir: str, n: int = 10, show: bool = True) -> DataFrame:
    """Up to ``n`` parsed rows, as a console preview shows them (any rows, unordered)."""
    preview = applog.parsed_ok(_lines(spark, data_dir)).limit(n)
    if show:
        preview.show(n, truncate=False)
    return preview


def log_level_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per level in 4-second windows sliding by 2 seconds."""
    return applog.level_sliding(applog.distinct_levels(_lines(spark, data_dir)))


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per level over distinct lines (batch form of the running count)."""
    return applog.level_counts(_lines(spark, data_dir))


def log_level_method_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per hour of their own date, level and method."""
    return applog.level_method_hourly(_lines(spark, data_dir))


def log_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: lines, late lines and largest arrival lag."""
    return applog.arrival_lag(_lines(spark, data_dir))


def log_error_bursts(spark: SparkSession, data_dir: str, min_errors: int = 8) -> DataFrame:
    """Minutes with many error lines."""
    return applog.error_bursts(_lines(spark, data_dir), min_errors)


def log_error_archive_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines whose level is exactly ``[error]`` (the archive's content)."""
    parsed = applog.parsed_ok(_lines(spark, data_dir)).dropDuplicates(applog.LINE_KEY)
    return applog.filter_levels(parsed).select("file_name", "line_no", "log_level", "method", "content")


def log_lines_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (file_name, line_no) with its text."""
    return applog.distinct_lines(_lines(spark, data_dir)).select("file_name", "line_no", F.col("line"))
