"""Uniform shuffle of a corpus into shards of equal row counts.

How many rows of each source partition go to each shard follows a multivariate hypergeometric law,
so the counts are drawn first and exactly: the communication matrix. Each partition then deals its
rows out by a random permutation of its row of the matrix, the rows are exchanged, and each shard is
permuted again. The result is a uniform random order with exact shard sizes.

The matrix is never built whole. Its rows come from halving the partitions again and again: at every
node the left half's share of each shard is drawn, seeded by the node. A task finds its own row in
as many steps as the number of partitions has binary digits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.storage import free_name, stored

#: Rows that are put in order in one task; a shard of more rows is ordered in slices.
SLICE_ROWS = 20_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items are good, exact for populations of any size.

    Inverts the distribution function over the support, or over the 14 standard deviations on each
    side of the mean that hold all but a part too small for a double.
    """
    low, high, n = max(0, drawn - bad), min(good, drawn), good + bad
    if low == high:
        return low
    mean = drawn * good / n
    reach = 14 * math.sqrt(mean * (bad / n) * (n - drawn) / max(1, n - 1)) + 14
    low, high = max(low, int(mean - reach)), min(high, int(mean + reach) + 1)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) / (k + 1) * (drawn - k) / (bad - drawn + k + 1))
    log_p = np.concatenate([[0.0], np.cumsum(steps)])
    total = np.cumsum(np.exp(log_p - log_p.max()))
    return low + int(np.searchsorted(total, rng.random() * total[-1], side="right"))


def matrix_row(partition: int, upto: np.ndarray, shards: np.ndarray, seed: int) -> np.ndarray:
    """Rows that ``partition`` sends to each shard.

    ``upto``: rows in all partitions before each one, and the total at the end. ``shards``: rows of each shard.
    """
    first, end, left = 0, len(upto) - 1, [int(x) for x in shards]
    while end - first > 1:
        middle = (first + end) // 2
        rng = np.random.default_rng([seed, first, end])
        to_draw, pool, drawn = int(upto[middle] - upto[first]), sum(left), []
        for size in left:
            pool -= size
            drawn.append(hypergeometric(rng, size, pool, to_draw))
            to_draw -= drawn[-1]
        if partition < middle:
            end, left = middle, drawn
        else:
            first, left = middle, [a - b for a, b in zip(left, drawn)]
    return np.array(left, dtype=np.int64)


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """All rows and columns of ``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, gapless).

    Shard sizes differ by one row at most. Columns already named ``shard`` or ``slot`` are replaced. Equal
    rows, nulls and empty texts are rows like any other; an empty table stays empty. The rows are
    written once with their partition and place, so a task that is run again deals them out alike.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    df = df.drop("shard", "slot")
    row = free_name(df, "row_id")
    held = stored(df.withColumn(row, F.monotonically_increasing_id()), "shuffle-rows")
    counts = sorted(
        (int(r[0]), int(r[1])) for r in held.groupBy(F.shiftright(row, 33)).count().collect()  # one short row per partition
    )
    numbers, upto = [p for p, _ in counts], np.cumsum([0, *(n for _, n in counts)])
    total = int(upto[-1])
    sizes = np.array([total // shards + (s < total % shards) for s in range(shards)])

    @F.pandas_udf("int")
    def deal(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dealt: dict[int, np.ndarray] = {}
        for ids in batches:
            ids = ids.to_numpy()
            out = np.empty(len(ids), dtype=np.int32)
            for number in np.unique(ids >> 33).tolist():
                if number not in dealt:
                    at = int(np.searchsorted(numbers, number))
                    targets = np.repeat(np.arange(shards, dtype=np.int32), matrix_row(at, upto, sizes, seed))
                    dealt = {number: np.random.default_rng([seed, 1, number]).permutation(targets)}
                own = ids >> 33 == number
                out[own] = dealt[number][ids[own] & ((1 << 33) - 1)]
            yield pd.Series(out)

    slices = max(1, math.ceil(total / shards / SLICE_ROWS))
    key, part, before = free_name(df, "order_key"), free_name(df, "slice"), free_name(df, "rows_before")
    dealt = (
        held.withColumn("shard", deal(F.col(row)))
        .withColumn(key, F.xxhash64(F.lit(seed), row))
        .withColumn(part, F.pmod(F.xxhash64(F.lit(seed + 1), row), F.lit(slices)).cast("int"))
    )
    earlier = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("shard", part).count()
        .select("shard", part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    )
    in_slice = Window.partitionBy("shard", part).orderBy(key, row)
    return (
        dealt.withColumn("slot", F.row_number().over(in_slice) - 1)
        .join(stored(offsets, "shuffle-offsets"), ["shard", part])
        .withColumn("slot", F.col("slot") + F.col(before))
        .select(*df.columns, "shard", "slot")
    )


def shard_assignment(spark, sf_dir: str) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle into 24 shards."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return shuffle_into_shards(docs, 24).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
