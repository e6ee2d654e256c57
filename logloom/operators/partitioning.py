"""Partitioning for costly per-row work, and rows by group within a partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Session setting: how many tasks parse or segment rows; unset, rows stay in their source partitions.
SPREAD_CONF = "spark.logloom.spreadPartitions"


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows out evenly to ``partitions`` tasks, if the caller or the session asks for it.

    A table stored as a few large row groups, or a topic with few partitions, can leave most
    cores idle while regular expressions or a segmenter run. Spreading costs a shuffle of the raw rows.
    """
    partitions = partitions or int(df.sparkSession.conf.get(SPREAD_CONF, "0"))
    return df.repartition(partitions) if partitions else df


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, from Arrow batches that are sorted by it.

    For a great many small groups this is far cheaper than ``applyInArrow``, which starts anew for each.
    """
    held = None  # a group may go on in the next batch
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        keys = table.column(key).combine_chunks()
        cuts = [0, *np.flatnonzero(np.array(pc.not_equal(keys[1:], keys[:-1]))) + 1] if len(keys) else [0]
        yield from (table.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))
        held = table.slice(cuts[-1])
    if held is not None and len(held):
        yield held
