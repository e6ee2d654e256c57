"""Bounded-memory frequent items (Misra-Gries summaries, merged through a shuffle).

Each task keeps at most ``k`` counters over its partition; a counter set is folded
with every Arrow batch and trimmed by subtracting the (k+1)-th largest count
(the mergeable summary of Agarwal et al., 2012).  A summary undercounts an item by at
most ``n_p / (k + 1)`` for a partition of ``n_p`` items, so summing the per-task
summaries with ``groupBy(item).sum()`` undercounts by at most ``N / (k + 1)`` overall.
No task ever holds more than ``k`` counters plus one batch, and the merge is an
ordinary distributed aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _trim(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def misra_gries_partials(items: DataFrame, col: str, k: int) -> DataFrame:
    """Per-task summaries: rows ``(item, count)`` plus one row with a null item holding the
    task's number of items."""
    schema = T.StructType([
        T.StructField("item", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("is_total", T.BooleanType()),
    ])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            values = pdf[col]
            total += len(values)
            batch = values.value_counts(dropna=True)
            counts = _trim(counts.add(batch, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"item": counts.index.astype(object), "count": counts.values.astype("int64"),
                            "is_total": False})
        tot = pd.DataFrame({"item": [None], "count": [total], "is_total": [True]})
        yield pd.concat([out, tot], ignore_index=True)

    return items.select(F.col(col).cast("string").alias(col)).mapInPandas(run, schema)


def heavy_hitters(items: DataFrame, col: str, report_share: float, error_share: float) -> DataFrame:
    """Items holding at least ``report_share`` of all items, with counts within ``error_share``.

    ``k`` is chosen so the undercount bound ``N/(k+1)`` stays below half of ``error_share * N``.
    Every item at or above ``report_share`` is returned; an item is returned only if its
    lower-bound estimate reaches ``report_share - error_share``.
    Returns ``(item, est_count)``.
    """
    k = int(2.0 / error_share)
    partials = misra_gries_partials(items, col, k)
    # ``is_total`` is an aggregate, not a key: filters on it stay above the shuffle, which both uses below share.
    merged = partials.groupBy("item").agg(F.sum("count").alias("c"), F.max("is_total").alias("is_total"))
    # N as a scalar subquery over the same merged summaries (one shuffle, reused).
    n = merged.where(F.col("is_total")).select(F.sum("c")).scalar()
    bound = n / F.lit(k + 1)
    return merged.where(~F.col("is_total") & (F.col("c") >= n * F.lit(report_share) - bound)).select(
        F.col("item").alias(col), F.col("c").cast("long").alias("est_count")
    )
