"""Writing the batches of a stream to a live target, through a client that the caller supplies.

Every task makes a client of its own, on the executor that runs it. A batch counts as written once all its tasks are
done. If one fails, Spark repeats the task or the whole batch, with the same id and rows, so a client must let rows that
it gets again replace the earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage


class TargetClient(Protocol):
    """A connection to a live target, for one task of one batch."""

    def write(self, rows: pa.RecordBatch) -> None:
        """Insert rows, or replace those of the same key."""

    def close(self) -> None:
        """Send what is still held back and end the connection."""


#: Makes the client for a batch and a task's number in it.
ClientFactory = Callable[[int, int], TargetClient]


def write_live(batch: DataFrame, batch_id: int, make_client: ClientFactory,
               commit: Callable[[int], None] | None = None) -> None:
    """Write a batch with one client for each partition, then call ``commit`` once, on Spark's driver.

    Nothing is committed if a task fails for good: the error reaches the stream, which delivers the batch again.
    """

    class Writer(DataSourceArrowWriter):
        def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
            from pyspark import TaskContext

            client = make_client(batch_id, TaskContext.get().partitionId())
            try:
                for rows in iterator:
                    client.write(rows)
            finally:
                client.close()
            return WriterCommitMessage()

    class Target(DataSource):
        @classmethod
        def name(cls) -> str:
            return "logloom_live"

        def writer(self, schema: T.StructType, overwrite: bool) -> Writer:
            return Writer()

    batch.sparkSession.dataSource.register(Target)
    batch.write.format("logloom_live").mode("append").save()
    if commit:
        commit(batch_id)


class FolderTarget:
    """A live target kept as Parquet files in a shared folder, one for each batch and task.

    A repeated task writes its file again, and a batch is read once it is committed. The last
    committed row of a key holds.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, key: str):
        self.spark, self.folder, self.schema, self.key = spark, folder.rstrip("/"), schema, key

    def client(self) -> ClientFactory:
        folder = self.folder

        class Client:
            def __init__(self, batch_id: int, task: int):
                self.path, self.rows = f"{folder}/rows/batch_id={batch_id}/task-{task:05d}.parquet", None

            def write(self, rows: pa.RecordBatch) -> None:
                if self.rows is None:
                    from logloom.sources.tail import _filesystem

                    files, path = _filesystem(self.path)
                    files.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    self.rows = pq.ParquetWriter(path, rows.schema, filesystem=files)
                self.rows.write_batch(rows)

            def close(self) -> None:
                if self.rows is not None:
                    self.rows.close()

        return Client

    def commit(self, batch_id: int) -> None:
        done = self.spark.createDataFrame([(batch_id,)], "batch long")
        done.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/committed/batch_id={batch_id}")

    def read(self) -> DataFrame:
        """The row of every key, from the last batch that held it."""
        from logloom.sinks.store import list_dirs

        if not list_dirs(self.spark, f"{self.folder}/rows"):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])).parquet(f"{self.folder}/rows")
        done = self.spark.read.parquet(f"{self.folder}/committed").select(F.col("batch").alias("batch_id"))
        last = F.max_by(F.struct(*self.schema.names), "batch_id").alias("last")
        return rows.join(done, "batch_id", "left_semi").groupBy(self.key).agg(last).select("last.*")
