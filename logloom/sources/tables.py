"""Readers for the raw tables, as batch DataFrames or as file streams.

Every table is a Parquet dataset named ``<name>.parquet`` inside a data folder.  The
batch reader relies on Catalyst for column pruning and filter pushdown, so callers
select only what they need.  The stream reader declares the schema up front (a file
stream never infers it) and reads the folder with a glob filter, so the same jobs run
over a folder into which new files of the table keep arriving.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logloom.session import pin_utc

# Declared schemas of the raw inputs, in column order.
SCHEMAS: dict[str, T.StructType] = {
    "access_records": T.StructType([
        T.StructField("rec_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]),
    "app_log_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_ts", T.TimestampType()),
    ]),
    "news_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_ts", T.TimestampType()),
    ]),
    "comments": T.StructType([
        T.StructField("msg_id", T.LongType()),
        T.StructField("user_key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("sent_ts", T.TimestampType()),
    ]),
    "comment_arrivals": T.StructType([
        T.StructField("delivery_id", T.LongType()),
        T.StructField("msg_id", T.LongType()),
        T.StructField("arrived_ts", T.TimestampType()),
    ]),
    "watch_terms": T.StructType([
        T.StructField("term_id", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]),
    "lexicon": T.StructType([
        T.StructField("word_id", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("freq", T.LongType()),
    ]),
    "tagged_records": T.StructType([
        T.StructField("rec_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("sent_ts", T.TimestampType()),
    ]),
    "visit_docs": T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("openid", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("visit_ts", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("extra", T.StringType()),
    ]),
    "profile_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table; session time zone pinned to UTC."""
    pin_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Structured Streaming read of a table's files, with the declared schema.

    ``data_dir`` may hold the table either as one file ``<name>.parquet`` or as a folder of that
    name into which new part files arrive.
    """
    pin_utc(spark)
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
