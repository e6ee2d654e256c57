"""Running Structured Streaming queries to the end of their input.

Jobs declare a streaming DataFrame and a sink, then ``run_available`` processes
everything available (``Trigger.AvailableNow``) and stops; a long-running deployment
uses ``processing_time`` instead.  Every query has its own checkpoint folder, which
holds source offsets and operator state: starting again with the same folder
continues where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep large keyed state (whole lines, client addresses) in RocksDB, off the JVM heap.

    Only set when the session has no provider configured; the provider of an existing
    checkpoint cannot change.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_available(writer: DataStreamWriter, checkpoint: str, processing_time: str | None = None,
                  timeout_s: float | None = None):
    """Start the query, process all available input, wait for it to finish, return the query."""
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    try:
        if processing_time:
            query.processAllAvailable()
            query.stop()
        else:
            query.awaitTermination(timeout_s)
    finally:
        if query.isActive:
            query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query


def dropped_by_watermark(query) -> int:
    """Rows the query's stateful operators dropped as late, over its recent progress."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []):
            total += int(op.get("numRowsDroppedByWatermark", 0))
    return total


def preview(batch: DataFrame, n: int = 10, title: str | None = None) -> None:
    """Print up to ``n`` rows of a batch on the driver console (an operator's view)."""
    if title:
        print(title)
    batch.show(n, truncate=False)
