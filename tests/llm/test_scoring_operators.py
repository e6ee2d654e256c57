"""Vector codes, resampling towards a target, and learned quality rules. All rows are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logloom.llm import rule_classifier, target_resampling, vector_codes
from logloom.llm.crc_features import running_crcs, span_crcs


def test_crcs_of_spans_come_from_the_running_ones():
    data = np.frombuffer(random.Random(3).randbytes(5000), np.uint8)
    begin = np.array([0, 0, 17, 511, 512, 4999, 5000, 3])
    end = np.array([0, 5000, 23, 1025, 512, 5000, 5000, 4100])
    found = span_crcs(running_crcs(data), begin, end)
    assert found.tolist() == [zlib.crc32(data[a:b]) for a, b in zip(begin, end)]
    assert running_crcs(data[:0]).tolist() == [0]


def codes_by_hand(vectors, parts, entries, rounds):
    """Plain Lloyd's rounds that compare every part with every entry."""
    x = np.array(vectors).reshape(len(vectors), parts, -1)
    books = x[:entries].copy()
    for step in range(rounds + 1):
        away = ((x[:, None] - books[None]) ** 2).sum(axis=-1)
        code, error = away.argmin(axis=1), away.min(axis=1).sum(axis=1)
        for p in range(parts if step < rounds else 0):
            for k in range(len(books)):
                own = x[code[:, p] == k, p]
                if len(own):
                    books[k, p] = own.sum(axis=0) // len(own)
    return code.tolist(), error.tolist(), books.transpose(1, 0, 2)


@pytest.mark.parametrize("rounds", [0, 1, 2, 9])
def test_vector_codes_equal_full_rescans(spark, rounds):
    rng = random.Random(rounds)
    vectors = [[rng.choice([-9, -1, 0, 0, 1, 7, 300]) for _ in range(8)] for _ in range(300)]  # many ties and equal parts
    rows = [(k, v, "c") for k, v in enumerate(vectors)] + [(None, vectors[0], "c"), (900, None, "c"), (901, [1, None], "c")]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, code string").repartition(7)
    found, books = vector_codes.compress_vectors(df, parts=4, entries=10, rounds=rounds)
    code, error, expected = codes_by_hand(vectors + [vectors[0]], 4, 10, rounds)
    assert (books == expected).all()
    got = {r["vec_id"]: (r["code"], r["error"]) for r in found.collect()}
    assert got == {k if k < 300 else None: (code[k], error[k]) for k in range(301)}


def test_vector_codes_of_odd_vectors(spark):
    one = spark.createDataFrame([(1, [5, 6, 7]), (1, [5, 6, 7]), (2, []), (3, [1 << 60])], "vec_id long, vector array<long>")
    found, books = vector_codes.compress_vectors(one, parts=2, entries=64)
    rows = sorted((r["vec_id"], r["code"], r["error"]) for r in found.collect())
    assert [r[0] for r in rows] == [1, 1, 2, 3] and all(r[2] == 0 for r in rows)
    assert rows[0] == rows[1] and books.shape == (2, 4, 2) and books.max() == vector_codes.LARGEST
    found, books = vector_codes.compress_vectors(one.limit(0))
    assert found.count() == 0 and books.size == 0


def test_parts_with_an_unmoved_entry_take_a_moved_one_only_if_it_wins():
    entries, part = np.array([[0], [10], [4]]), np.array([[2], [2], [9]])
    code, held = vector_codes.nearest_entries(part, entries, np.array([0, 2, 1]), np.array([4, 4, 1]), np.array([False, False, True]))
    assert code.tolist() == [0, 0, 1] and held.tolist() == [4, 4, 1]  # a tie goes to the lower index


WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def features_by_hand(text, buckets, longest):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_resampling_equals_a_plain_version(spark, longest):
    rng = random.Random(longest)
    texts = [None, "", "-- !", "one", "É à ß x", "a" * 70_000, "Same same", "Same same"]
    texts += [" ".join(rng.choice(["alpha", "Beta", "c-d", "é", "1,5", "\t"]) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    rows = [(k, t, k % 3) for k, t in enumerate(texts)]
    target = ["alpha alpha é", None, "c d c d"]
    df = spark.createDataFrame(rows, "doc_id long, text string, own long").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in target_resampling.resample(df, wanted, 30, 5, 50, longest).collect()}

    docs = [features_by_hand(t, 50, longest) for t in texts]
    corpus, goal = Counter(b for _, f in docs for b in f), Counter(b for t in target for b in features_by_hand(t, 50, longest)[1])
    whole, aim = sum(corpus.values()) + 50, sum(goal.values()) + 50
    gain = [math.floor(1000 * math.log((goal[b] + 1) * whole / ((corpus[b] + 1) * aim))) for b in range(50)]
    expected = {}
    for k, (_, own) in enumerate(docs):
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        drawn = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        expected[k] = [k % 3, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None]
    order = sorted((k for k in expected if docs[k][0] >= 5), key=lambda k: (-expected[k][3], k))
    for rank, k in enumerate(order[: 30 * len(order) // 100], 1):
        expected[k][4] = rank
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_resampling_of_repeated_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (1, "d")], "doc_id long, text string")
    found = target_resampling.resample(df, df.limit(0), percent=100, min_words=0).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4]
    assert target_resampling.resample(df.limit(0), df).count() == 0


def test_statistics_of_texts():
    texts = ["Ab, ab!! ab\nab\nab", None, "", "é|é 12"]
    rows = [dict(zip(rule_classifier.STATISTICS, r)) for r in rule_classifier.text_statistics(pa.array(texts))]
    first, last = rows[0], rows[3]
    assert (first["n_words"], first["distinct_words"], first["words_per_line"]) == (5, 3 / 5, 5 / 3)
    assert first["repeated_lines"] == 1 / 3 and first["marked_words"] == 1 / 5 and first["capitals"] == 1 / 17
    assert last["digits"] == 2 / 8 and last["bars"] == 1 / 8 and last["beyond_ascii"] == 4 / 8 and last["word_length"] == 5 / 2
    assert not any(rows[1].values()) and not any(rows[2].values())
    counts = Counter(texts[0].encode()).values()
    assert first["byte_entropy"] == pytest.approx(-sum(n / 17 * math.log2(n / 17) for n in counts))


def test_rules_are_the_paths_of_the_trees():
    printed = """  Tree 0 (weight 1.0):
    If (feature 2 <= 0.5)
     If (feature 0 > 3.0)
      Predict: 0.0
     Else (feature 0 <= 3.0)
      Predict: 1.0
    Else (feature 2 > 0.5)
     Predict: 1.0
"""
    low, high = (2, False, 0.5), (2, True, 0.5)
    assert rule_classifier.tree_rules(printed) == {(low,), ((0, True, 3.0), low), ((0, False, 3.0), low), (high,)}


@pytest.fixture(scope="module")
def rated(spark):
    rng = random.Random(5)
    good = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 60)))
    junk = lambda: " ".join(rng.choice(["BUY!!", "$$$", "NOW!!"]) for _ in range(rng.randint(20, 60)))
    rows = [(k, good() if k % 3 else junk(), int(k % 3 > 0), "s") for k in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, score string").repartition(4)


def test_quality_rules_tell_held_out_documents_apart(spark, rated):
    labels = rated.select("doc_id", "quality").union(spark.createDataFrame([(None, 1), (7, None), (9999, 0)], "doc_id long, quality int"))
    odd = spark.createDataFrame([(None, None, None, "s"), (-1, "", None, "s"), (-1, "", None, "s")], rated.schema)
    found = rule_classifier.score_documents(rated.union(odd), labels, learn=F.col("doc_id") < 250).collect()
    assert len(found) == 403 and all(0 <= r["score"] <= 1 for r in found)
    late = [r for r in found if (r["doc_id"] or 0) >= 250]
    assert all((r["score"] >= 0.5) == bool(r["quality"]) for r in late)


def test_quality_without_labels_of_both_kinds(spark, rated):
    labels = rated.select("doc_id", "quality")
    score = lambda known: {r["score"] for r in rule_classifier.score_documents(rated, known).select("score").collect()}
    assert score(labels.limit(0)) == {0.5}
    (only_good,) = score(labels.where("quality = 1").limit(18))
    assert only_good == pytest.approx(19 / 20)
    assert rule_classifier.score_documents(rated.limit(0), labels).count() == 0
