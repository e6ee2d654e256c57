"""Word counts over text lines: per arrival batch, sliding windows, totals, file frequency.

All counts are ``explode`` + ``groupBy().count()``: partial aggregation combines a
frequent word map-side, so a skewed vocabulary does not skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import split_words
from logloom.operators.traffic import top_k_per_group


def tokens(lines: DataFrame, text_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence: ``keep`` columns plus ``word``."""
    keep = keep or []
    return lines.select(*keep, F.explode(split_words(text_col)).alias("word"))


def batch_word_count(lines: DataFrame, ts_col: str = "arrived_ts", batch: str = "2 seconds",
                     text_col: str = "line") -> DataFrame:
    """Counts per tumbling batch of ``ts_col``, labelled by the batch end."""
    return (
        tokens(lines, text_col, [ts_col])
        .groupBy(F.window(ts_col, batch).alias("b"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("b.end").alias("batch_end"), "word", "count")
    )


def sliding_word_count(lines: DataFrame, length: str = "30 seconds", slide: str = "10 seconds",
                       ts_col: str = "arrived_ts", reducer: Column | None = None) -> DataFrame:
    """Per sliding window and word: ``reducer`` over the word's occurrences (default: count)."""
    reducer = F.count(F.lit(1)) if reducer is None else reducer
    return (
        tokens(lines, "line", [ts_col])
        .groupBy(F.window(ts_col, length, slide).alias("w"), "word")
        .agg(reducer.alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")
    )


def top_words_sliding(lines: DataFrame, k: int = 3, length: str = "30 seconds", slide: str = "10 seconds") -> DataFrame:
    counts = sliding_word_count(lines, length, slide).where(F.col("word") != F.lit(""))
    return top_k_per_group(counts, ["window_start"], [F.col("count").desc(), F.col("word").asc()], k).select(
        "window_start", "rank", "word", "count"
    )


def word_totals(lines: DataFrame, text_col: str = "line") -> DataFrame:
    return tokens(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_file_frequency(lines: DataFrame) -> DataFrame:
    """Per word: distinct files, distinct lines, and all occurrences.

    Occurrences are first folded per line, so the distinct counts run on at most one row
    per (word, line) rather than one per token.
    """
    per_line = tokens(lines, "line", ["file_name", "line_no"]).groupBy("word", "file_name", "line_no").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_line.groupBy("word").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("n").cast("long").alias("occurrences"),
    )
