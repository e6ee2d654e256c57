"""Topic, socket and database readers and writers, configured by the caller.

These are thin builders over Spark's own sources and sinks.  Jobs in this package take
the DataFrames they produce; the connection settings always come from the caller.
Live connectors (Kafka, JDBC drivers) must be on the classpath of the deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic_stream(spark: SparkSession, servers: str, topics: list[str], starting: str = "latest",
                      max_offsets_per_trigger: int | None = None, extra: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one or more topics; start at ``starting`` when no position is saved.

    Returns topic records decoded to text: topic, partition, offset, key, value.
    Saved positions live in the query's checkpoint, so a restart resumes there.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ingest_ts"),
    )


def write_topic(records: DataFrame, servers: str, topic: str, extra: dict[str, str] | None = None) -> None:
    """Publish ``key, value`` rows to a topic, acknowledged by all in-sync replicas."""
    writer = (
        records.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
    )
    for k, v in (extra or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket with their arrival time (no replay: for demos and tests)."""
    return (
        spark.readStream.format("socket").option("host", host).option("port", port)
        .option("includeTimestamp", "true").load()
        .select(F.col("value"), F.col("timestamp").alias("arrived_ts"))
    )


def read_text_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files dropped into a folder, with the file they came from."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(F.input_file_name().alias("file_name"), "value")


def read_jdbc_words(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Distinct words of a dictionary table in a database."""
    return spark.read.jdbc(url, table, properties=properties).select("word").distinct()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000) -> None:
    """Append rows to a database table (the database assigns its own ids)."""
    df.write.mode("append").option("batchsize", str(batch_size)).jdbc(url, table, properties=properties)
