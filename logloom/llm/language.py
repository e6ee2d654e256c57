"""Language of each word and document by a linear-chain conditional random field.

A word's features are its affixes and inner character runs (byte n-grams that may touch the white space
around it) and the word itself as a lexicon entry, all hashed. Learned transitions tie neighbouring words,
so that a text may switch its language. Forward-backward gives each word's probabilities; a
document gets the language with the largest share of them.

The chain runs over the whole text. Words are handled in blocks of equal size: first each block's
transfer matrix, then the messages between blocks, then those inside, each for all texts at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.storage import free_name
from logloom.llm.text import column_blocks, span_hashes, text_bytes, word_spans

#: Labelled documents of each language that the model is fitted on, and the most bytes that one of them may have.
SAMPLE, SAMPLE_BYTES = 120, 20_000
UNKNOWN = "und"
_ORDERS = (2, 3, 4)
_BITS = 16
_BLOCK = 32
_SCALE = 1024  # weights are whole parts of this, so that their sums don't depend on how texts are batched
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # by order and bucket, and by language
    transitions: np.ndarray


def features(column: pa.Array) -> tuple[list[np.ndarray], list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Buckets at each byte for every order, and by word: its range in each, its row, whether it has a letter.

    The last range is that of the words themselves.
    """
    data, starts = text_bytes(column)
    begin, end, rows = word_spans(data, starts)
    spaced = np.full(len(data) + len(column) + 5, 32, dtype=np.uint8)  # a space before every text
    spaced[np.arange(len(data)) + np.repeat(np.arange(len(column)), np.diff(starts)) + 1] = _FOLD[data]
    code, codes, ranges = spaced.astype(np.uint32), [], []
    at, upto = begin + rows, end + rows + 2  # with the space on both sides
    packed = code[:-3] | code[1:-2] << np.uint32(8) | code[2:-1] << np.uint32(16) | code[3:] << np.uint32(24)
    for k, order in enumerate(_ORDERS):
        held = packed & np.uint32((1 << 8 * order) - 1)
        codes.append(((held * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)) + np.uint32(k << _BITS))
        ranges.append((at, np.maximum(at, upto - order + 1)))
    words = (span_hashes(data, begin, end, lower=True) >> np.uint64(64 - _BITS)).astype(np.uint32)
    codes.append(words + np.uint32(len(_ORDERS) << _BITS))
    ranges.append((np.arange(len(begin)), np.arange(len(begin)) + 1))
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    return codes, ranges, rows, letters[end] > letters[begin]


def _emissions(codes: list[np.ndarray], ranges: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray) -> np.ndarray:
    total = np.zeros((len(ranges[0][0]), weights.shape[1]), dtype=np.int64)
    for code, (at, upto) in zip(codes, ranges):
        for language in range(weights.shape[1]):
            sums = np.concatenate([[0], np.cumsum(weights[:, language][code])])
            total[:, language] += sums[upto] - sums[at]
    total = (total - total.max(axis=1, keepdims=True)) / _SCALE
    return np.exp(np.maximum(total, -30))


def messages(emissions: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Normalised forward messages of chains that follow one another, with ``counts`` words each."""
    size = emissions.shape[1]
    blocks = -(-counts // _BLOCK)
    first = np.concatenate([[0], np.cumsum(blocks)])
    place = np.arange(len(emissions)) - np.repeat(np.cumsum(counts) - counts, counts)
    block, place = np.repeat(first[:-1], counts) + place // _BLOCK, place % _BLOCK
    padded = np.ones((_BLOCK, int(first[-1]), size))
    padded[place, block] = emissions
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    transfer = np.broadcast_to(np.eye(size), (int(first[-1]), size, size))
    for values in padded:
        transfer = norm((transfer @ transitions) * values[:, None, :], (1, 2))
    state = np.full((int(first[-1]), size), 1 / size)  # before each block
    order = np.argsort(-blocks, kind="stable")
    longest = -np.sort(-blocks)
    for k in range(1, int(blocks.max(initial=0))):
        own = first[:-1][order[: np.searchsorted(-longest, -k)]] + k
        state[own] = norm(np.einsum("bi,bij->bj", state[own - 1], transfer[own - 1]), 1)
    out = np.empty_like(padded)
    for k, values in enumerate(padded):
        out[k] = state = norm((state @ transitions) * values, 1)
    return out[place, block]


def marginals(emissions: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's probabilities by forward-backward, with the forward and backward messages."""
    forward = messages(emissions, counts, transitions)
    backward = messages(emissions[::-1], counts[::-1], transitions.T)[::-1]
    both = forward * backward / emissions
    return both / both.sum(axis=1, keepdims=True), forward, backward


def fit(texts: list[str], languages: list[str], epochs: int = 6, seed: int = 3) -> Model:
    """Maximise the conditional likelihood of word labels. Training chains join pieces of different texts, so they switch."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    pieces = []
    for text, language in zip(texts, languages):
        words = text.split()
        pieces += [(" ".join(words[i : i + 40]), names.index(language), len(words[i : i + 40])) for i in range(0, len(words), 40)]
    weights, squares = np.zeros(((len(_ORDERS) + 1) << _BITS, len(names))), np.full((1, len(names)), 1e-6)
    squares = np.repeat(squares, len(weights), axis=0)
    scores = np.log(np.full((len(names), len(names)), 0.1 / len(names)) + 0.9 * np.eye(len(names)))
    for _ in range(epochs):
        order = rng.permutation(len(pieces))
        for at in range(0, len(order), 400):
            chain = [pieces[i] for i in order[at : at + 400]]
            chains = [chain[i : i + 8] for i in range(0, len(chain), 8)]
            codes, ranges, rows, _ = features(pa.array([" ".join(t for t, _, _ in c) for c in chains]))
            truth = np.concatenate([np.full(len(t.encode().split()), k) for t, k, _ in chain])
            counts = np.bincount(rows, minlength=len(chains))
            transitions = np.exp(scores)
            found, forward, backward = marginals(_emissions(codes, ranges, np.round(weights * _SCALE).astype(np.int64)), counts, transitions)
            error = np.eye(len(names))[truth] - found
            for code, (first, upto) in zip(codes, ranges):
                sizes = upto - first
                hit = code[np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
                for language in range(len(names)):
                    step = np.bincount(hit, np.repeat(error[:, language], sizes), minlength=len(weights))
                    squares[:, language] += step**2
                    weights[:, language] += 0.3 * step / np.sqrt(squares[:, language] + 1)
            inner = np.flatnonzero(rows[1:] == rows[:-1])
            pairs = forward[inner][:, :, None] * transitions * backward[inner + 1][:, None, :]
            expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            seen = np.zeros_like(expected)
            np.add.at(seen, (truth[inner], truth[inner + 1]), 1)
            scores += 2 * (seen - expected) / max(1, len(inner))
            scores = np.clip(scores - np.log(np.exp(scores).sum(axis=1, keepdims=True)), -9, 0)
    return Model(names, np.round(weights * _SCALE).astype(np.int32), np.exp(scores))


def word_languages(column: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of every word, its row, and whether it has letters."""
    codes, ranges, rows, letters = features(column)
    if not len(rows):
        return np.zeros((0, len(model.languages))), rows, letters
    return marginals(_emissions(codes, ranges, model.weights), np.bincount(rows, minlength=len(column)), model.transitions)[0], rows, letters


def train(docs: DataFrame, sample: int = SAMPLE, label: str = "lang") -> Model | None:
    """Fit on at most ``sample`` labelled documents of each language, chosen by hash; None without any."""
    usable = docs.where(F.col(label).isNotNull() & (F.octet_length("text") <= SAMPLE_BYTES) & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = usable.select("doc_id", label).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= sample).select("doc_id").distinct()
    ids = docs.sparkSession.createDataFrame(ids.collect(), "doc_id long")
    rows = sorted(usable.join(F.broadcast(ids), "doc_id").select("text", label).distinct().collect())
    return fit([r[0] for r in rows], [r[1] for r in rows]) if rows else None


def label_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (mean probability of that language over words with letters), ``certainty`` and ``words``.

    ``certainty`` is the mean over the same words of each one's likeliest language, so it is high for a clear text in
    several languages too. ``words`` lists each run of words of one language: ``lang`` and ``n``. A null text, or one
    without letters, is ``und`` with score and certainty 0, as is every text without a model. Columns of the new names
    are replaced.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double,certainty:double,words:array<struct<lang:string,n:long>>>")
    def predict(text: pa.Array) -> pa.Array:
        names, shares, certain, runs = [], [], [], []
        for part in column_blocks(text):
            if model is None:
                names, runs = names + [UNKNOWN] * len(part), runs + [[]] * len(part)
                shares, certain = shares + [0.0] * len(part), certain + [0.0] * len(part)
                continue
            found, rows, letters = word_languages(part, model)
            sums = np.stack([np.bincount(rows[letters], p[letters], minlength=len(part)) for p in found.T], axis=1)
            highest = np.bincount(rows[letters], found[letters].max(axis=1), minlength=len(part))
            total = np.bincount(rows[letters], minlength=len(part))
            best = found.argmax(axis=1)
            first = np.flatnonzero(np.concatenate([[True], (best[1:] != best[:-1]) | (rows[1:] != rows[:-1])])[: len(rows)])
            lengths = np.diff(np.concatenate([first, [len(rows)]]))
            own: list[list[dict]] = [[] for _ in range(len(part))]
            for row, language, n in zip(rows[first].tolist(), best[first].tolist(), lengths.tolist()):
                own[row].append({"lang": model.languages[language], "n": n})
            for i, n in enumerate(total.tolist()):
                # bytes over 127 may be signs; then the characters decide
                known = n > 0 and any(map(str.isalpha, part[i].as_py()))
                names.append(model.languages[int(sums[i].argmax())] if known else UNKNOWN)
                shares.append(min(1.0, float(sums[i].max()) / n) if known else 0.0)
                certain.append(min(1.0, float(highest[i]) / n) if known else 0.0)
            runs += own
        kind = pa.list_(pa.struct([("lang", pa.string()), ("n", pa.int64())]))
        columns = [pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(certain, pa.float64()), pa.array(runs, kind)]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "certainty", "words"])

    docs = docs.drop("lang_pred", "score", "certainty", "words")
    predict = predict.asNondeterministic()  # else a filter on the result runs it a second time
    found = free_name(docs, "found")
    return docs.withColumn(found, predict("text")).select(*docs.columns, f"{found}.*")


def keep_known_languages(docs: DataFrame, least: float = 0.4) -> DataFrame:
    """``docs`` with ``lang`` as predicted, without texts that have no letters or whose words are less certain than this.

    A text in several languages stays, with the one that has the largest share. The model learns from the labels in ``lang``. Without any, all rows stay as they are.
    """
    if (model := train(docs)) is None:
        return docs
    found = label_languages(docs.select(F.struct("*").alias("_row"), "text"), model)
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("certainty") >= least))
    return kept.withColumn("_row", F.col("_row").withField("lang", F.col("lang_pred"))).select("_row.*")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, which training leaves out."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned without the held-out third."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return label_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
