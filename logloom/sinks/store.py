"""Tables that a stream adds to, with one partition for each micro-batch.

A stream delivers a batch again after a failure, under the same id and with the same rows. Writing a batch replaces
its partition, so a repeated batch changes nothing. What a table holds is an ordinary aggregate over all partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, on any file system that Spark reads; none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in files.listStatus(folder) if s.isDirectory()] if files.exists(folder) else []


class BatchStore:
    """The table in folder ``path``. ``schema`` is that of its rows, so that an empty table reads as one."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Put a batch's rows in their partition. Errors go to the stream, which delivers the batch again."""
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COL}={int(batch_id)}")

    def frame(self) -> DataFrame:
        """All rows, with ``batch_id``."""
        if any(name.startswith(f"{BATCH_COL}=") for name in list_dirs(self.spark, self.path)):
            rows = self.spark.read.parquet(self.path)
            return rows.withColumn(BATCH_COL, F.col(BATCH_COL).cast("long"))
        if self.schema is None:
            raise ValueError(f"table {self.path} holds no batches yet")
        return self.spark.createDataFrame([], T.StructType([*self.schema.fields, T.StructField(BATCH_COL, T.LongType())]))

    def before(self, batch_id: int) -> DataFrame:
        """The rows of the last batch before ``batch_id``."""
        earlier = [int(n.split("=")[1]) for n in list_dirs(self.spark, self.path) if n.startswith(f"{BATCH_COL}=")]
        last = max((n for n in earlier if n < batch_id), default=None)
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{BATCH_COL}={last}")

    def read_sum(self, keys: list[str], values: list[str]) -> DataFrame:
        """Totals per key."""
        return self.read_fold(keys, lambda: [F.sum(v).cast("long").alias(v) for v in values])

    def read_latest(self, keys: list[str], values: list[str]) -> DataFrame:
        """Per key the values of its last batch."""
        last = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("last")
        return self.read_fold(keys, lambda: [last]).select(*keys, *[F.col(f"last.{v}").alias(v) for v in values])

    def read_fold(self, keys: list[str], merge: Callable[[], list[Column]]) -> DataFrame:
        """The aggregates of ``merge`` per key."""
        return self.frame().groupBy(*keys).agg(*merge())
