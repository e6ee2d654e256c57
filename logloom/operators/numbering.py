"""Line numbers for files that several tasks read in ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PLACE_BITS = 33  # of monotonically_increasing_id: the row's place in its partition


def range_counts(rows: DataFrame, before: DataFrame) -> DataFrame:
    """Per file and range: ``first``, the place of its first row, and ``earlier``, the file's lines before it.

    ``before`` holds the lines that each file had so far. A file that begins anew, at byte 0, has none.
    """
    counts = rows.groupBy("file_name", "part").agg(F.count("*").alias("n"), F.min("byte_pos").alias("at"), F.min("place").alias("first"))
    whole = Window.partitionBy("file_name")  # one row for each range
    so_far = F.sum("n").over(whole.orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    known = F.when(F.min("at").over(whole) > 0, F.col("lines"))
    return counts.join(before.select("file_name", "lines"), "file_name", "left").select(
        "file_name", "part", "first", "n", (F.coalesce(so_far, F.lit(0)) + F.coalesce(known, F.lit(0))).alias("earlier"))


def number_lines(batch: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The batch's lines with ``line_no``, and the lines that each file has by now.

    ``batch`` (``file_name, byte_pos, line``) comes from the log-tail source: a partition holds at most one range of a file, in order.
    Only the ranges' counts are gathered, so a long file is numbered by as many tasks as read it.
    """
    row_id = F.monotonically_increasing_id()
    rows = batch.withColumn("row_id", row_id).select(
        "file_name", "byte_pos", "line", F.shiftright("row_id", _PLACE_BITS).alias("part"),
        F.col("row_id").bitwiseAND((1 << _PLACE_BITS) - 1).alias("place"))
    counts = range_counts(rows, before)
    number = F.col("place") - F.col("first") + F.col("earlier") + 1
    lines = rows.join(counts, ["file_name", "part"]).select("file_name", number.cast("int").alias("line_no"), "line")
    new = counts.groupBy("file_name").agg(F.max(F.col("earlier") + F.col("n")).alias("lines"))
    kept = before.select("file_name", "lines").join(new, "file_name", "left_anti")
    return lines, new.unionByName(kept)
