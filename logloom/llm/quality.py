"""Quality rules for documents, and a likelihood ratio against a trusted part of the corpus.

Two multinomials over hashed runs of three bytes are counted: one over every document, one over
documents labelled as good. A document's score is its log-likelihood ratio between the two, divided by its
length. Documents under a threshold, set once from labelled ones, fail.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.text import blocks, column_blocks, shingles, span_hashes, text_bytes, word_spans

BUCKETS = 1 << 16
#: The threshold is set between scores; those in the same step of one over this are told apart no further.
STEPS = 10_000
#: Added to a document's length, so that a few odd characters don't fail a short one.
SMOOTHING = 200
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))


def grams(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that begin at each place but the last two."""
    code = data.astype(np.uint32)
    code = code[:-2] << np.uint32(16) | code[1:-1] << np.uint32(8) | code[2:]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _per_row(values: np.ndarray, starts: np.ndarray, short: int = 0) -> np.ndarray:
    """Sums of ``values`` over each row's bytes, without its last ``short`` ones."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.where(starts[1:] - starts[:-1] > short, sums[np.maximum(starts[1:] - short, starts[:-1])] - sums[starts[:-1]], 0)


def figures(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each text: words, their characters, symbols, repeated lines, and words in repeated runs of five."""
    data, starts = text_bytes(column)
    n = len(column)
    begin, end, rows = word_spans(data, starts)
    hashes = span_hashes(data, begin, end)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(inside, begin, 1)
    np.subtract.at(inside, end, 1)
    characters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & (data & 0xC0 != 0x80)

    breaks = np.flatnonzero(data == 10)
    line_begin, line_end = np.sort(np.concatenate([starts[:-1], breaks + 1])), np.sort(np.concatenate([breaks, starts[1:]]))
    word = np.searchsorted(begin, line_begin)
    filled = word < len(begin)
    filled[filled] = begin[word[filled]] < line_end[filled]
    line_rows = rows[word[filled]]
    lines = np.stack([line_rows.astype(np.uint64), span_hashes(data, line_begin[filled], line_end[filled])])
    order = np.lexsort(lines[::-1])
    again = np.zeros(len(order), dtype=bool)
    again[1:] = (lines[:, order[1:]] == lines[:, order[:-1]]).all(axis=0)

    runs, at = shingles(hashes, rows, 5)
    order5 = np.lexsort((runs, rows[at]))
    same = (runs[order5[1:]] == runs[order5[:-1]]) & (rows[at[order5[1:]]] == rows[at[order5[:-1]]])
    repeated = np.zeros(len(order5), dtype=bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    cover = np.zeros(len(begin) + 1, dtype=np.int64)
    found = at[order5[repeated]]
    np.add.at(cover, found, 1)
    np.subtract.at(cover, found + 5, 1)
    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": _per_row(characters, starts),
        "n_symbols": _per_row(_SYMBOLS[data], starts),
        "n_dup_lines": np.bincount(line_rows[order[again]], minlength=n),
        "n_repeat_words": np.bincount(rows[np.cumsum(cover[:-1]) > 0], minlength=n),
    }


def scores(column: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """Length-normalised log-likelihood ratio of each text. ``ratios`` are whole millionths, so sums are exact."""
    data, starts = text_bytes(column)
    if len(data) < 3:
        return np.zeros(len(column))
    values = np.concatenate([ratios[grams(data)], [0, 0]])
    return _per_row(values, starts, short=2) / 1e6 / (starts[1:] - starts[:-1] + SMOOTHING)


def likelihood_ratios(docs: DataFrame, labelled: DataFrame) -> np.ndarray:
    """Log ratio of each bucket between good documents and all, in millionths. Every task sends its sums only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in blocks(batches, "text"):
            data, starts = text_bytes(batch.column("text"))
            if len(data) >= 3:
                own = np.ones(len(data), dtype=bool)
                own[np.maximum(starts[1:] - 1, 0)] = own[np.maximum(starts[1:] - 2, 0)] = False  # runs into the next text
                codes, good = grams(data), np.repeat(np.array(batch.column("good").fill_null(False)), np.diff(starts))[:-2]
                total[0] += np.bincount(codes[own[:-2]], minlength=BUCKETS)
                total[1] += np.bincount(codes[own[:-2] & good], minlength=BUCKETS)
        at = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[0][at]), pa.array(total[1][at])], names=["bucket", "n", "n_good"])

    # A hash join of shuffled rows sorts no texts, and needs memory for a part of the labels only.
    marked = docs.select("doc_id", "text").join(labelled.hint("shuffle_hash"), "doc_id", "left").select("text", "good")
    counted = marked.mapInArrow(count, "bucket int, n long, n_good long").groupBy("bucket").agg(F.sum("n"), F.sum("n_good"))
    totals = np.zeros((2, BUCKETS))
    for bucket, n, n_good in counted.collect():  # one row per bucket
        totals[:, bucket] = n, n_good
    if not totals[1].any():
        return np.zeros(BUCKETS, dtype=np.int64)
    prior = (totals[0] + 0.01) / (totals[0] + 0.01).sum()
    good = (totals[1] + 1000 * prior) / (totals[1].sum() + 1000)
    return np.round(1e6 * np.log(good / prior)).astype(np.int64)


def cut(low: np.ndarray, high: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score under which documents fail: most of the bad ones caught, where a lost good one counts as twenty missed.

    Scores come as ranges from ``low`` to ``high``, each with its numbers of good and bad documents.
    """
    low, high, good, bad = (np.append(v, 0) for v in (low, high, good, bad))
    order = np.lexsort((high, low))
    low, high, good, bad = (v[order] for v in (low, high, good, bad))
    edges = np.concatenate([[low[0] - 1], (low[1:] + high[:-1]) / 2])
    lost, missed = np.cumsum(good) - good, bad.sum() - np.cumsum(bad) + bad
    return float(edges[(20 * lost + missed).argmin()])


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with its counts, ``score``, ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); all of its documents
    fit the trusted model and the threshold. Corpus counts cover all documents. Fails by rule: fewer
    than 10 words, or over a fifth of the words in runs of five that occur again. Null and empty texts
    have no words and fail. Without labels only the rules decide. Columns of the new names are replaced.
    """
    labelled = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    )
    ratios = likelihood_ratios(docs, labelled)

    @F.arrow_udf("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,score:double>")
    def measure(text: pa.Array) -> pa.Array:
        parts = [figures(part) | {"score": scores(part, ratios)} for part in column_blocks(text)] or [figures(text) | {"score": np.zeros(0)}]
        arrays = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
        return pa.StructArray.from_arrays([pa.array(a, pa.float64() if k == "score" else pa.int64()) for k, a in arrays.items()], names=list(arrays))

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measure = measure.asNondeterministic()  # else a filter on the result runs it a second time
    known = docs.select("doc_id", measure("text").alias("m")).select("doc_id", "m.*").where(~failed)
    known = known.select("doc_id", "score").join(labelled, "doc_id")  # after measuring, so that no texts are shuffled
    ranges = known.groupBy(F.floor(F.col("score") * STEPS)).agg(
        F.min("score").alias("low"), F.max("score").alias("high"), F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    ranges = ranges.toPandas()
    limit = F.lit(cut(*(ranges[c].to_numpy() for c in ("low", "high", "good", "bad"))))

    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]
    docs = docs.drop(*added, "base_failed", "kept")
    return (
        docs.withColumn("_measured", measure("text"))
        .select(*docs.columns, *(F.col(f"_measured.{k}").alias(k) for k in added))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= limit))
    )


def quality_verdicts(spark, sf_dir: str) -> DataFrame:
    """Which documents are fit for training, with the counts behind the rules."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judge_quality(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
