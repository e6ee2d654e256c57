"""Documents drawn from a corpus so that they resemble a target collection.

Runs of words are hashed to buckets by their CRC-32. Buckets that are common in the target and rare in the corpus
raise a document's weight. Gumbel noise, drawn from a hash of the document's id, is added to it; the highest
sums are a sample without replacement in proportion to the weights' exponentials.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.crc_features import running_crcs, span_crcs
from logloom.llm.storage import free_name, stored
from logloom.llm.text import blocks, column_blocks, text_bytes, word_spans

BUCKETS, LONGEST_RUN, MIN_WORDS, PERCENT, SEED = 10_000, 2, 20, 25, 7

#: Digits, letters and everything beyond ASCII as they are, A-Z in lower case, all else as a space.
_WORD_BYTES = np.array([b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256)], dtype=np.uint8)


def word_run_buckets(column: pa.Array, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of every run of 1 to ``longest`` words, and the number of words in each row."""
    data, starts = text_bytes(column)
    data = _WORD_BYTES[data]
    begin, end, rows = word_spans(data, starts)
    keep = data != 32
    keep[1:] |= keep[:-1]  # one separator behind each word
    place = np.cumsum(keep) - keep
    running = running_crcs(data[keep])
    first = place[begin]
    last = first + end - begin
    found = []
    for more in range(min(longest, len(begin))):
        whole = np.flatnonzero(rows[: len(rows) - more] == rows[more:])
        found.append((span_crcs(running, first[whole], last[whole + more]) % np.uint32(buckets), rows[whole]))
    own, row = (np.concatenate(x).astype(np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    return own, row, np.bincount(rows, minlength=len(column))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """Word runs of all texts in each bucket. Every task adds up its own, and one row per bucket comes back."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in blocks(batches, "text"):
            total += np.bincount(word_run_buckets(batch.column("text"), buckets, longest)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share of the target and of the corpus, each count one higher."""
    whole, wanted = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = ((t + 1) * whole / ((s + 1) * wanted) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             buckets: int = BUCKETS, longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """``docs`` without ``text``, with ``n_features``, ``weight``, ``score`` and ``rank`` (null if not drawn).

    ``percent`` of the documents of at least ``min_words`` words are drawn, best score first, ties by smaller doc_id.
    Null and empty texts have no words, weigh 0 and aren't drawn unless ``min_words`` is 0. Rows that share an id share
    their noise and are ranked one by one; a null id counts as an empty one. An empty target weighs all buckets by their
    rarity in the corpus. Columns of the new names are replaced.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(text: pa.Array) -> pa.Array:
        parts = [[np.zeros(0, dtype=np.int64)] * 3]
        for part in column_blocks(text):
            own, row, n_words = word_run_buckets(part, buckets, longest)
            n = np.bincount(row, minlength=len(part))
            total = np.bincount(row, weights=gains[own], minlength=len(part)).astype(np.int64)
            parts.append([n_words, n, total // np.maximum(n, 1)])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts)], names=["n_words", "n_features", "weight"])

    kept = [c for c in docs.columns if c.lower() not in ("text", "n_features", "weight", "score", "rank")]
    own, found = free_name(docs, "own"), free_name(docs, "found")
    id_text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(id_text, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    rows = docs.select(F.struct(*kept).alias(own), noise.alias("noise"), weigh("text").alias(found)).select(
        F.col(own), f"{found}.*", (F.col(f"{found}.weight") + F.col("noise")).alias("score"))
    rows = stored(rows, "document-weights")

    # Scores are whole thousandths of logarithms, so there are about a hundred thousand different ones at most.
    heights = rows.where(F.col("n_words") >= min_words).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    above = heights["count"].cumsum() - heights["count"]
    wanted = int(heights["count"].sum()) * percent // 100
    reached = pd.DataFrame({"at": heights["score"], "above": above})[above < wanted].astype("int64")
    lowest = int(reached["at"].min()) if len(reached) else None
    offsets = F.broadcast(rows.sparkSession.createDataFrame(reached, "at long, above long"))
    drawable = (F.col("n_words") >= min_words) & (F.col("score") >= F.lit(lowest).cast("long"))
    drawable = F.coalesce(drawable, F.lit(False))
    in_order = Window.partitionBy("score").orderBy(F.col(f"{own}.doc_id"), "n_features", "weight")
    best = rows.where(drawable).withColumn("place", F.row_number().over(in_order)).join(offsets, F.col("score") == F.col("at"))
    rank = F.col("above") + F.col("place")
    best = best.select(own, "n_features", "weight", "score", F.when(rank <= wanted, rank).alias("rank"))
    rest = rows.where(~drawable).select(own, "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    return best.unionByName(rest).select(f"{own}.*", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn towards the benchmark's texts."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return resample(docs.select("doc_id", "text"), target)
