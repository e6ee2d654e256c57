"""Document quality by a sparse set of rules, learned from labelled documents.

A few shallow trees over statistics of the texts supply candidate rules: every path from a root is a conjunction of
comparisons. A logistic regression with an L1 penalty gives most of them no weight. What is left is a sum of
weighted comparisons, which Spark evaluates as ordinary column expressions.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.llm.quality import figures
from logloom.llm.storage import free_name, stored
from logloom.llm.text import column_blocks, span_hashes, text_bytes, word_spans

#: Labelled documents that trees and weights are fitted on, at most.
LABELLED = 20_000
TREES, DEPTH, PENALTY = 16, 4, 0.001

#: Statistics of a text, most of them shares of its words or of its bytes.
STATISTICS = [
    "n_words", "word_length", "symbols", "capitals", "digits", "marks", "bars", "beyond_ascii", "marked_words", "words_per_line",
    "repeated_lines", "repeated_runs", "distinct_words", "longest_word", "byte_entropy",
]
#: A rule: comparisons (place in STATISTICS, whether above, threshold) that must all hold.
Rule = tuple[tuple[int, bool, float], ...]

_BYTES = np.arange(256)
_CAPITAL, _DIGIT = (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_CAPITAL & ~_DIGIT & ~((_BYTES >= 97) & (_BYTES <= 122))


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row for each text with its ``STATISTICS``; all 0 for null and empty ones."""
    n, counts = len(column), figures(column)
    data, starts = text_bytes(column)
    begin, end, rows = word_spans(data, starts)
    size, n_words = np.maximum(np.diff(starts), 1), np.maximum(counts["n_words"], 1)
    spread = np.bincount(np.repeat(np.arange(n) * 256, np.diff(starts)) + data, minlength=256 * n).reshape(n, 256)
    share = spread / size[:, None]
    lines = spread[:, 10] + 1
    ends_marked = _MARK[data[np.maximum(end - 2, begin)]] & _MARK[data[end - 1]] if len(begin) else np.zeros(0, dtype=bool)
    word = np.stack([rows.astype(np.uint64), span_hashes(data, begin, end, lower=True)])
    word = word[:, np.lexsort(word[::-1])]
    new = np.ones(len(begin), dtype=bool)
    new[1:] = (word[:, 1:] != word[:, :-1]).any(axis=0)
    longest = np.zeros(n)
    np.maximum.at(longest, rows, end - begin)
    return np.stack([
        counts["n_words"], counts["word_chars"] / n_words, counts["n_symbols"] / size, share[:, _CAPITAL].sum(axis=1),
        share[:, _DIGIT].sum(axis=1), share[:, _MARK].sum(axis=1), share[:, ord("|")], share[:, 128:].sum(axis=1),
        np.bincount(rows, weights=ends_marked, minlength=n) / n_words, counts["n_words"] / lines, counts["n_dup_lines"] / lines,
        counts["n_repeat_words"] / n_words, np.bincount(word[0, new].astype(np.int64), minlength=n) / n_words, longest,
        -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=1),
    ], axis=1).astype(np.float64)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def measured(text: pa.Array) -> pa.Array:
    parts = [text_statistics(part) for part in column_blocks(text)] or [np.zeros((0, len(STATISTICS)))]
    values = np.concatenate(parts)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * len(STATISTICS), pa.int32()), pa.array(values.ravel()))


def tree_rules(description: str) -> set[Rule]:
    """Every path from a root in the description that Spark prints of its trees."""
    found, path = set(), []
    for indent, place, sign, threshold in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        path = [step for step in path if step[0] < len(indent)] + [(len(indent), (int(place), sign == ">", float(threshold)))]
        found.add(tuple(sorted({comparison for _, comparison in path})))
    return found


def holds(rule: Rule, statistics: Column) -> Column:
    """Whether all comparisons of the rule hold."""
    out = F.lit(True)
    for place, above, threshold in rule:
        out = out & (statistics[place] > threshold if above else statistics[place] <= threshold)
    return out


def fit_rules(spark: SparkSession, statistics: np.ndarray, good: np.ndarray) -> tuple[float, list[tuple[float, Rule]]]:
    """Base weight and weighted rules from the ``statistics`` of known documents and whether each is ``good``.

    With documents of one kind only, or none, there are no rules and the base weight gives the share of good ones,
    counted with one more of each kind.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    base = float(np.log(share / (1 - share)))
    if good.all() or not good.any():
        return base, []

    def examples(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> DataFrame:
        flat = pa.array(np.ascontiguousarray(x, dtype=np.float64).ravel())
        rows = pa.FixedSizeListArray.from_arrays(flat, x.shape[1]).cast(pa.list_(pa.float64()))
        table = pa.table({"x": rows, "label": label.astype(np.float64), "weight": weight.astype(np.float64)})
        return spark.createDataFrame(table).select(array_to_vector("x").alias("x"), "label", "weight").coalesce(1)

    forest = RandomForestClassifier(featuresCol="x", numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, featureSubsetStrategy="onethird", seed=1)
    rules = sorted(tree_rules(forest.fit(examples(statistics, good, np.ones(len(good)))).toDebugString), key=lambda r: (len(r), r))
    if not rules:  # no statistic tells the documents apart
        return base, []
    compare = lambda place, above, threshold: (statistics[:, place] > threshold) == above
    matches = np.stack([np.logical_and.reduce([compare(*c) for c in rule]) for rule in rules], axis=1)
    _, first = np.unique(matches, axis=1, return_index=True)  # of rules that match the same documents, the shortest
    first.sort()
    alike, number = np.unique(np.column_stack([matches[:, first], good]), axis=0, return_counts=True)
    lasso = LogisticRegression(featuresCol="x", weightCol="weight", elasticNetParam=1.0, regParam=PENALTY, standardization=False)
    fitted = lasso.fit(examples(alike[:, :-1], alike[:, -1], number))
    return float(fitted.intercept), [(float(w), rules[k]) for w, k in zip(fitted.coefficients.toArray(), first) if w]


def probability(base: float, rules: list[tuple[float, Rule]], statistics: Column) -> Column:
    """The fitted probability of a good document, as one column expression."""
    total = F.lit(base)
    for weight, rule in rules:
        total = total + F.when(holds(rule, statistics), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_documents(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """``docs`` without ``text``, with ``score``: how likely a document is good, from 0 to 1.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; the lower one where an id has several). Only documents for
    which ``learn`` holds are learned from, ``LABELLED`` at most, chosen by hash. Null and empty texts have statistics of
    0 and a score like any other. Rows that share an id are scored one by one. A column ``score`` of ``docs`` is replaced.
    """
    own = free_name(docs, "own")
    kept = [c for c in docs.columns if c.lower() not in ("text", "score")]
    rows = stored(docs.select(F.struct(*kept).alias(own), F.coalesce(learn if learn is not None else F.lit(True), F.lit(False)).alias("learn"),
                              measured("text").alias("statistics")), "text-statistics")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("label"))
    examples = rows.where("learn").select(F.col(f"{own}.doc_id").alias("doc_id"), "statistics").join(known, "doc_id")
    examples = examples.orderBy(F.xxhash64("doc_id"), "doc_id", "statistics").limit(LABELLED).select("statistics", "label").toPandas()
    statistics = np.array(examples["statistics"].tolist(), dtype=np.float64).reshape(-1, len(STATISTICS))
    base, rules = fit_rules(docs.sparkSession, statistics, examples["label"].to_numpy(dtype=bool))
    return rows.select(f"{own}.*", probability(base, rules, F.col("statistics")).alias("score"))


def quality_scores(spark, sf_dir: str) -> DataFrame:
    """How likely each document is good; a third of the documents, by a checksum of the id, is never learned from."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_documents(docs.select("doc_id", "text"), labels, learn=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
