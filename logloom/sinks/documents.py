"""Document collections: JSON-lines folders, or a document database through its connector.

``save_collection`` and ``load_collection`` keep every value: timestamps are written
with microseconds and read back through a declared schema, and missing fields come
back as nulls.  With ``format="mongodb"`` (and the connector on the classpath) the same
calls read and write a live collection; connection options come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def save_collection(df: DataFrame, target: str, mode: str = "overwrite", format: str = "json",
                    options: dict[str, str] | None = None) -> None:
    writer = df.write.mode(mode)
    if format == "json":
        writer.option("timestampFormat", _TS_FORMAT).option("ignoreNullFields", "true").json(target)
    else:
        writer.format(format).options(**(options or {})).save(target)


def load_collection(spark: SparkSession, source: str, schema: T.StructType | None = None, format: str = "json",
                    options: dict[str, str] | None = None) -> DataFrame:
    """Read a collection with a declared schema, or let the reader infer one (batch only)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if format == "json":
        return reader.option("timestampFormat", _TS_FORMAT).option("mode", "PERMISSIVE").json(source)
    return reader.format(format).options(**(options or {})).load(source)
