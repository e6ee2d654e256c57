"""Ordered-sequence operators per key: sessions and consecutive-step transitions.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one task;
one client address can hold a third of all traffic, so that does not scale.  Here each
key's rows are cut into chunks, contiguous stretches of its sequence.  Rows are ordered
and sessionised inside ``(key, chunk)``, and a small per-chunk summary (first and last
row of each chunk) stitches sessions and transitions across chunk edges with a window
over ``key`` that sees one row per chunk.  The result is exact for any chunking.

Two chunkings are offered:

- time chunks (default): ``floor(t / width)``.  One pass, deterministic; a hot key is
  split into as many tasks as its activity spans widths.
- balanced ranges (``balanced=True``): ``repartitionByRange(key, t, tiebreak)``, whose
  sampled bounds cut the data into ranges of equal size, so even a burst of one key
  is spread evenly.  It costs a sampling pass and a checkpoint of the chunked rows.

"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import work_root

DEFAULT_CHUNK = 600_000  # time chunk width in units of the ordering column (ten minutes of ms)


def _order_struct(t: str, tiebreak: str) -> Column:
    return F.struct(F.col(t).alias("t"), F.col(tiebreak).alias("tb"))


def _chunked(df: DataFrame, key: str, t: str, tiebreak: str, chunk: int, balanced: bool) -> DataFrame:
    """Rows with ``_chunk``: their time chunk, or their balanced range of ``(key, t, tiebreak)``.

    Range bounds come from a sample seeded per shuffle, so two evaluations of the same
    range exchange can cut differently.  The chunked rows are therefore checkpointed once
    (to the session's checkpoint folder): the per-chunk summary and the rows it is joined
    back to see the same chunks, and the lineage is cut before the windows.
    """
    if not balanced:
        return df.withColumn("_chunk", F.floor(F.col(t) / F.lit(chunk)))
    work_root(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked = df.repartitionByRange(n, key, t, tiebreak).withColumn("_chunk", F.spark_partition_id())
    # Persisted while the checkpoint is written, so the rows are computed once, not twice.
    chunked = chunked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return chunked.checkpoint()
    finally:
        chunked.unpersist()


def _local_steps(df: DataFrame, key: str, t: str, tiebreak: str, value: str, gap: int | None,
                 chunk: int, balanced: bool = False) -> DataFrame:
    """Rows with ``_chunk``, a local session index, and the next row inside the chunk."""
    w = Window.partitionBy(key, "_chunk").orderBy(t, tiebreak)
    prev_t = F.lag(t).over(w)
    if gap is None:
        new_session = F.when(prev_t.isNull(), 1).otherwise(0)
    else:
        new_session = F.when(prev_t.isNull() | (F.col(t) - prev_t > F.lit(gap)), 1).otherwise(0)
    return (
        _chunked(df, key, t, tiebreak, chunk, balanced)
        .withColumn("_new", new_session)
        .withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_next_t", F.lead(t).over(w))
        .withColumn("_next_v", F.lead(value).over(w))
    )


def _chunk_summary(steps: DataFrame, key: str, t: str, tiebreak: str, value: str, gap: int | None) -> DataFrame:
    """One row per (key, chunk): session numbering offsets and edge rows for stitching."""
    order = _order_struct(t, tiebreak)
    summary = steps.groupBy(key, "_chunk").agg(
        F.min(t).alias("_first_t"),
        F.max(t).alias("_last_t"),
        F.max("_local").alias("_n_local"),
        F.min_by(F.col(value), order).alias("_first_v"),
        F.max_by(F.col(value), order).alias("_last_v"),
    )
    wc = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("_last_t").over(wc)
    if gap is None:
        merges = F.when(prev_last.isNotNull(), 1).otherwise(0)
    else:
        merges = F.when(prev_last.isNotNull() & (F.col("_first_t") - prev_last <= F.lit(gap)), 1).otherwise(0)
    return (
        summary.withColumn("_merges", merges)
        .withColumn("_prev_last_v", F.lag("_last_v").over(wc))
        .withColumn("_base", F.coalesce(F.sum("_n_local").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_merged_upto", F.sum("_merges").over(wc.rowsBetween(Window.unboundedPreceding, 0)))
    )


def sessionize(df: DataFrame, key: str, t: str, tiebreak: str, gap: int, chunk: int = DEFAULT_CHUNK,
               value: str | None = None, balanced: bool = False) -> DataFrame:
    """Adds ``session_no`` (1, 2, ... per key, in time order): a new session starts when the gap
    to the previous row of the key exceeds ``gap``."""
    value = value or tiebreak
    steps = _local_steps(df, key, t, tiebreak, value, gap, chunk, balanced)
    summary = _chunk_summary(steps, key, t, tiebreak, value, gap).select(
        key, "_chunk", "_base", "_merged_upto"
    )
    return (
        steps.join(summary, [key, "_chunk"])
        .withColumn("session_no", (F.col("_base") + F.col("_local") - F.col("_merged_upto")).cast("long"))
        .drop("_chunk", "_new", "_local", "_next_t", "_next_v", "_base", "_merged_upto")
    )


def transitions(df: DataFrame, key: str, t: str, tiebreak: str, value: str, gap: int | None = None,
                chunk: int = DEFAULT_CHUNK, balanced: bool = False) -> DataFrame:
    """Consecutive pairs per key in ``(t, tiebreak)`` order: ``key, from_v, to_v``.

    With ``gap`` set, a pair is kept only when both rows are in one session (the later row
    at most ``gap`` after the earlier one).
    """
    steps = _local_steps(df, key, t, tiebreak, value, gap, chunk, balanced)
    inner_ok = F.col("_next_t").isNotNull()
    if gap is not None:
        inner_ok = inner_ok & (F.col("_next_t") - F.col(t) <= F.lit(gap))
    inner = steps.where(inner_ok).select(key, F.col(value).alias("from_v"), F.col("_next_v").alias("to_v"))
    summary = _chunk_summary(steps, key, t, tiebreak, value, gap)
    edges = summary.where(F.col("_merges") == 1).select(
        key, F.col("_prev_last_v").alias("from_v"), F.col("_first_v").alias("to_v")
    )
    return inner.unionByName(edges)


def sessions_summary(norm: DataFrame, gap_ms: int = 30 * 60 * 1000, chunk_ms: int = DEFAULT_CHUNK,
                     balanced: bool = False) -> DataFrame:
    """Sessions per client address: start, end, hits and distinct paths."""
    timed = norm.where(F.col("ts_ms").isNotNull()).select("remote_ip", "ts_ms", "rec_id", "path")
    s = sessionize(timed, "remote_ip", "ts_ms", "rec_id", gap_ms, chunk_ms, balanced=balanced)
    return s.groupBy("remote_ip", "session_no").agg(
        F.timestamp_millis(F.min("ts_ms")).alias("session_start"),
        F.timestamp_millis(F.max("ts_ms")).alias("session_end"),
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("path").alias("paths"),
    ).select("remote_ip", "session_start", "session_end", "hits", "paths")


def path_transitions(norm: DataFrame, gap_ms: int = 30 * 60 * 1000, chunk_ms: int = DEFAULT_CHUNK,
                     balanced: bool = False) -> DataFrame:
    timed = norm.where(F.col("ts_ms").isNotNull()).select("remote_ip", "ts_ms", "rec_id", "path")
    pairs = transitions(timed, "remote_ip", "ts_ms", "rec_id", "path", gap_ms, chunk_ms, balanced)
    return pairs.groupBy(F.col("from_v").alias("from_path"), F.col("to_v").alias("to_path")).agg(
        F.count(F.lit(1)).alias("transitions")
    )
