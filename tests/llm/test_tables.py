"""Operators that place, mix, pack and search whole tables. All rows are made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm import mixing, packing, sharding, token_files, url_rules, vector_search
from logloom.llm.tokens import encoder, tokenizer_file


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7)))
    texts = [None, "", "same text", "same text"] + [" ".join(word() for _ in range(rng.choice([3, 40, 300, 3000]))) for _ in range(90)]
    rows = [(k if k else None, t, None if k % 7 == 3 else "big" if k % 3 else f"s{k % 4}", "s", "k") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-2:], "doc_id long, text string, source string, shard string, row_id string").repartition(5)


def test_shards_are_even_gapless_and_repeatable(docs):
    found = [tuple(r) for r in sharding.shuffle_into_shards(docs, 7).select("doc_id", "text", "shard", "slot").collect()]
    by_shard = {s: sorted(r[3] for r in found if r[2] == s) for s in range(7)}
    assert len(found) == docs.count()
    assert {len(x) for x in by_shard.values()} == {13, 14}
    assert all(x == list(range(len(x))) for x in by_shard.values())
    assert sharding.shuffle_into_shards(docs.limit(0), 7).count() == 0


def test_communication_matrix_has_exact_margins_and_the_right_law():
    upto, shards = np.cumsum([0, 5, 0, 17, 8, 30]), np.array([20, 20, 20])
    rows = np.array([[sharding.matrix_row(p, upto, shards, seed) for p in range(5)] for seed in range(2000)])
    assert (rows.sum(axis=2) == np.diff(upto)).all() and (rows.sum(axis=1) == shards).all()
    drawn = rows[:, 2, 0]  # 17 of 60 rows, 20 of them to the first shard
    assert abs(drawn.mean() - 17 / 3) < 0.15
    assert abs(drawn.var() - 17 * (1 / 3) * (2 / 3) * 43 / 59) < 0.3
    huge = sharding.hypergeometric(np.random.default_rng(1), 4 * 10**10, 4 * 10**10, 10**10)
    assert abs(huge - 5 * 10**9) < 10**6


def test_mix_fills_targets_and_never_exceeds_two_epochs(docs):
    found = mixing.mix_sources(docs).collect()
    assert len(found) == docs.count()
    total = sum(r["size"] for r in found)
    sources = {r["source"]: (r["source_size"], r["target"]) for r in found}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * total)
    level = None
    order = sorted(s for s in sources if s is not None) + [None]
    for k, source in enumerate(order):
        size, target = sources[source]
        own = [r for r in found if r["source"] == source]
        assert size == sum(r["size"] for r in own) and target <= 2 * size + 1e-6
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own)
        if target < 2 * size - 1e-6:  # sources under their limit share by weight
            share = target / (3, 1, 2)[k % 3]
            level = level or share
            assert share == pytest.approx(level)
    assert all(r["copies"] <= 2 for r in found)
    again = mixing.mix_sources(docs.repartition(3)).collect()
    key = lambda r: (str(r["doc_id"]), r["text"] or "", r["taken"])
    assert sorted(map(key, again)) == sorted(map(key, found))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_token_files_hold_every_text_in_order(spark, docs, scratch):
    path = f"{scratch}/tokens"
    token_files.write_token_files(docs, path, tokenizer_file())
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    own = encoder(tokenizer_file()).tokenizer
    texts = {}
    for r in docs.collect():
        texts.setdefault(r["doc_id"], r["text"] or "")
    at = 0
    for r in found:
        ids = own.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [2]
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["start"] == at and r["n_tokens"] == len(ids)
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    order = [-1 if r["doc_id"] is None else r["doc_id"] for r in found]
    assert order == sorted(order) and len(found) == docs.count()
    some = token_files.read_token_files(spark, path, [5, 77, 10**9]).collect()
    assert sorted(r["doc_id"] for r in some) == [5, 77]
    token_files.write_token_files(docs.limit(0), f"{scratch}/none", tokenizer_file())
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31, 32])
def test_packed_ids_unpack_from_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
    payload = token_files.pack(ids, bits)
    assert len(payload) == -(-1001 * bits // 8)
    for first, end in ((0, 1001), (0, 0), (13, 14), (500, 1001)):
        assert (token_files.unpack(payload, bits, first, end) == ids[first:end]).all()


def test_packed_sequences_are_whole_and_nearly_full(docs):
    found = packing.pack_documents(docs, tokenizer_file(), capacity=512).collect()
    sequences, pieces = {}, {}
    for r in found:
        assert len(r["ids"]) == 4 * r["length"] and r["ids_crc32"] == zlib.crc32(r["ids"])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], set()).add((r["piece"], r["start"], bytes(r["ids"])))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 512
    assert len(sequences) <= 1.03 * sum(r["length"] for r in found) / 512 + 1
    own = encoder(tokenizer_file()).tokenizer
    for r in docs.dropDuplicates(["doc_id"]).collect():
        parts = sorted(pieces[r["doc_id"]])
        ids = own.encode(r["text"] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(p[2] for p in parts), "<u4").tolist() == ids
        assert all(len(p[2]) == 4 * 512 for p in parts[1:])
    assert packing.pack_documents(docs.limit(0), tokenizer_file()).count() == 0


def test_configurations_hold_the_histogram():
    rng = np.random.default_rng(2)
    lengths, counts = np.unique(np.clip(rng.lognormal(5, 1, 100_000).astype(int), 1, 600), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist()))
    plan = packing.configurations(histogram, 600)
    held = {}
    for config, times in plan:
        assert sum(k * n for k, n in config.items()) <= 600
        for k, n in config.items():
            held[k] = held.get(k, 0) + n * times
    assert held == histogram
    assert sum(times for _, times in plan) <= 1.002 * sum(k * n for k, n in histogram.items()) / 600 + 1


@pytest.mark.parametrize("pieces", [400, 5_000, 200_000])
def test_the_program_places_nearly_all_pieces(pieces):
    rng = np.random.default_rng(pieces)
    lengths, left = np.unique(np.clip(rng.lognormal(5, 1, pieces).astype(int), 1, 599), return_counts=True)
    total, tokens = left.copy(), int((lengths * left).sum())
    plan = packing.rounded_program(lengths, left, 600)
    held = np.zeros_like(total)
    for config, times in plan:
        assert sum(int(lengths[k]) * n for k, n in config.items()) <= 600
        for k, n in config.items():
            held[k] += n * times
    assert (held + left == total).all() and held.sum() >= 0.9 * pieces
    plan += packing.best_fit(lengths, left, 600)
    assert not left.any() and sum(times for _, times in plan) <= 1.003 * tokens / 600 + 2


def test_url_rules_by_site_then_pattern(spark):
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"), "HTTP://WWW.Example.NET/en/1?q#t": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"), "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.org/fr/casino": ("x.org", "/fr/casino", "org/fr/", "allow"), "http://my-casino.org/": ("my-casino.org", "/", None, "block"),
        "http://casinos.org/": ("casinos.org", "/", None, "allow"), "http://a.net": ("a.net", "", None, "allow"), "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "a://b?c://d/e": ("b", "", None, "allow"), "x://y.com/a/Casino": ("y.com", "/a/Casino", None, "block"),
    }
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(cases)], "page_id long, url string, host string")
    found = url_rules.judge_urls(pages, url_rules.SITES + url_rules.UNWANTED).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["site_rule"], r["verdict"]) for r in found] == list(cases.values())
    assert url_rules.judge_urls(pages.limit(0), url_rules.SITES).count() == 0


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    rng = np.random.default_rng(3)
    x = rng.integers(-9, 10, (600, 5))
    x[100:300] = x[100]  # many ties
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(None, [1] * 5), (700, None), (720, [1, None, 2, 3, 4])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.nearest(df, F.col("vec_id") % 20 == 0, 7).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(0, 600, 20):
        scores = x @ x[q]
        order = [k for k in np.lexsort((np.arange(600), -scores)) if k != q][:7]
        assert got.pop(q) == [(k, scores[k]) for k in order]
    assert not got
    assert vector_search.nearest(df.limit(0), F.lit(True), 7).count() == 0
    assert vector_search.nearest(df.where("vec_id < 3"), F.lit(True), 7).count() == 6


def test_vectors_are_not_broadcast(spark, capsys):
    df = spark.range(50).selectExpr("id as vec_id", "array(id, 1L) as vector")
    vector_search.nearest(df, F.col("vec_id") % 5 == 0, 3).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
