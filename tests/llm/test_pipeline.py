"""The whole way from raw documents to packed sequences, on a small corpus made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logloom.llm.tokens import encoder, tokenizer_file

SYLLABLES = {"en": ["th", "ing", "er", "and", "wh"], "de": ["sch", "ung", "keit", "ä", "pf"]}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(11)
    word = lambda lang: "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))
    text = lambda lang, n: " ".join(word(lang) for _ in range(n))
    rows = [(k, text(lang := "en" if k % 3 else "de", rng.choice([12, 60, 400])), lang, f"s{k % 4}" if k % 5 else None) for k in range(160)]
    long = text("en", 5000)
    rows += [(200 + k, f"{long} {k}", "en", "s1") for k in range(5)]  # near copies, each longer than a sequence
    rows += [(300, f"{text('en', 40)} mail to someone@mail.example now", "en", "s2")]
    rows += [(400, None, "en", "s1"), (401, "", None, None), (402, "12 34", None, "s1"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long")).withColumn("copy", F.lit("kept as it is"))
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_every_stage_does_its_part(spark, corpus):
    docs = raw = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, corpus), f"test-{name}")
        kept[name] = docs
        if name != "packed_sequences":
            assert docs.columns == raw.columns
    ids = {name: [r["doc_id"] for r in df.select("doc_id").collect()] for name, df in kept.items()}
    assert set(ids["known_languages"]) == set(range(160)) | set(range(200, 205)) | {300}
    assert sorted(ids["one_of_each_group"]) == [*range(160), 200, 300]
    assert sorted(ids["without_personal_data"]) == sorted(ids["one_of_each_group"])
    texts = {r["doc_id"]: r["text"] for r in kept["without_personal_data"].collect()}
    assert "someone@mail.example" not in texts[300] and "[EMAIL]" in texts[300]
    assert max(ids["mixed_sources"].count(k) for k in set(ids["mixed_sources"])) <= 2

    pieces = kept["packed_sequences"].collect()
    own = encoder(tokenizer_file()).tokenizer
    sizes = {k: len(own.encode(t, add_special_tokens=False).ids) + 1 for k, t in texts.items()}
    assert sum(r["length"] for r in pieces) == sum(sizes[k] for k in ids["mixed_sources"])
    by_sequence = {}
    for r in pieces:
        assert len(np.frombuffer(r["ids"], "<u4")) == r["length"]
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 2048


def test_an_empty_table_gives_an_empty_result(spark, corpus, tmp_path):
    spark.read.parquet(f"{corpus}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
