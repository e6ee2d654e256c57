"""Operators on texts against plain versions. All rows are made up for the tests."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logloom.llm import language, near_duplicates, personal_data, quality, tokens
from logloom.llm.tokens import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, _key string"
LOWER = {c: c + 32 for c in range(65, 91)}


def table(spark, texts, langs=None, ids=None):
    """Documents with extra columns whose names the operators use too."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, (langs or ["en"] * len(texts))[k], f"s{k % 3}" if k % 5 else None, None, "x", "y") for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


def made_up(rng, n, words=400):
    return " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 5))) if rng.random() < 0.9 else "Zz" for _ in range(rng.randint(n // 2, n)))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    base = made_up(rng, 300)
    words = base.split()
    near = [" ".join(words[:k] + ["changed"] + words[k + 1 :]) for k in range(0, len(words), 9)]
    return [None, "", " \n\t", "one", "ONE", "two words", "two  words", base, base.upper(), *near, base + " " + made_up(rng, 400), made_up(rng, 40000), "é ü ñ", "a b c d a b c d", "\x00 x\x1fy"]


def plain_groups(texts, width, percent):
    sets = []
    for text in texts:
        w = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(w)} if 0 < len(w) < width else {tuple(w[i : i + width]) for i in range(len(w) - width + 1)})
    root = list(range(len(texts)))
    for _ in texts:
        before = list(root)
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    return [(i, len(s), r, i == r) for i, (s, r) in enumerate(zip(sets, root))]


def test_groups_of_near_duplicates_match_all_pairs(spark, odd_texts):
    found = near_duplicates.near_duplicates(table(spark, odd_texts), words=4).collect()
    assert sorted(map(tuple, found)) == plain_groups(odd_texts, 4, 80)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = table(spark, ["a b c d e f", "a b c d e f", "a b c d e f", "g h i j k l", "a b c d e f"], ids=[3, 3, None, 4, 9])
    kept = near_duplicates.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect()) == [(False, 3), (False, 4), (True, None)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_texts_are_shuffled_once_to_leave_out_copies(spark, monkeypatch, capsys):
    docs = table(spark, ["a", "a", "b", "b", "c"], ids=[1, 2, 3, 3, None])
    verdicts = spark.createDataFrame([(1, True), (2, False), (3, True), (3, True), (None, True)], "doc_id long, kept boolean")
    monkeypatch.setattr(near_duplicates, "near_duplicates", lambda *_: verdicts)
    kept = near_duplicates.without_copies(docs)
    kept.explain("formatted")
    assert len(re.findall(r"Exchange\nInput \[\d+\]: .*\btext#", capsys.readouterr().out)) == 1
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, "c"), (1, "a"), (3, "b")]


def test_dense_regions_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "REGION", 4)
    rng = random.Random(9)
    words = made_up(rng, 500).split()
    texts = [" ".join(words[:k] + ["other"] + words[k + 1 :]) for k in range(40)]
    found = near_duplicates.near_duplicates(table(spark, texts), words=4).collect()
    assert {r["component_id"] for r in found} == {0}


def test_looser_copies_join_a_large_group(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(200)]
    copy = lambda serial, changed=(): " ".join(f"x{serial}" if k == 50 or k in changed else w for k, w in enumerate(words))
    texts = [copy(k) for k in range(1000)] + [copy(k, [rng.randrange(60 + 40 * j, 95 + 40 * j) for j in range(3)]) for k in range(1000, 1040)]
    found = near_duplicates.near_duplicates(table(spark, texts), words=4).collect()
    assert [r["doc_id"] for r in found if r["component_id"] != 0] == []


def test_only_pairs_with_a_common_rare_shingle_can_be_links(spark):
    rng = random.Random(6)
    base = [rng.getrandbits(63) for _ in range(150)]
    changed = [0, 0, 5, 9, 15, 16, 17] + [30] * 30
    sets = [set(base[k:]) | {rng.getrandbits(63) for _ in range(k)} for k in changed] + [{1}, {1}, {2}, set(base[:130])]
    kept_order = [np.array(sorted(s), dtype=np.int64).tobytes() for s in sets]
    full = spark.createDataFrame([(k, bytearray(s)) for k, s in enumerate(kept_order)] * 2, "node long, shingles binary")  # an id may come twice
    pairs = [(a, b) for b in range(len(sets)) for a in range(b)]
    linked = {(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    found = {tuple(r) for r in near_duplicates.possible_links(spark.createDataFrame(pairs, "a long, b long"), full, 80).collect()}
    assert linked <= found
    assert not [p for p in found if min(p) >= 7 and max(p) < 37]  # of the loosest copies, none are linked


def test_loose_copies_do_not_bring_every_pair(spark, monkeypatch):
    base = " ".join(f"w{k}" for k in range(200))
    texts = [base + "".join(f" own{k}x{i}" for i in range(30)) for k in range(60)]  # made-up copies, each pair 77 percent alike
    texts += [" ".join(f"c{i}" for i in range(4 * k, 100 + 4 * k)) for k in range(3)]
    made, stored = [], near_duplicates.stored

    def kept(df, name):
        made.append((name, stored(df, name)))
        return made[-1][1]

    monkeypatch.setattr(near_duplicates, "stored", kept)
    found = near_duplicates.near_duplicates(table(spark, texts), words=4).collect()
    assert sorted(map(tuple, found)) == plain_groups(texts, 4, 80)
    assert sum(t.count() for name, t in made if name == "likely-pairs") <= 5 * len(texts)


def test_a_low_estimate_does_not_hide_a_link(spark):
    rng = random.Random(5548)  # the fingerprints of these texts agree in 68 percent, their sets in 82
    words = [f"{rng.getrandbits(32):x}" for _ in range(203)]
    texts = [" ".join(words), " ".join("other" if k in (20, 60, 100, 140, 180) else w for k, w in enumerate(words))]
    found = near_duplicates.near_duplicates(table(spark, texts), words=4).collect()
    assert {r["component_id"] for r in found} == {0}


def test_quality_figures_match_a_plain_count(spark):
    texts = [None, "", "a", "x y\nx y\n\n \nx y", "a b c d e f a b c d e q", "# $a%b\n<é> ü|", " ".join("abcde" * 9), "l 1\r\nl 1\r\nl 1", "w " * 5000, "\n\nz\nz"]
    labels = spark.createDataFrame([(0, 1), (3, 0), (None, 1), (4, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality.judge_quality(table(spark, texts), labels).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)} if len(runs) < 999 else set(range(len(words)))
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected, i
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])
    assert quality.judge_quality(table(spark, texts).limit(0), labels.limit(0)).count() == 0


def test_quality_ratio_tells_junk_from_prose(spark):
    rng = random.Random(2)
    texts = [made_up(rng, 200) if k % 4 else " ".join(f"{w}###$$$" for w in made_up(rng, 200).split()) for k in range(120)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(60)], "doc_id long, quality int")
    found = quality.judge_quality(table(spark, texts), labels).where("not base_failed").collect()
    assert all(r["kept"] == (r["doc_id"] % 4 > 0) for r in found)


def test_quality_learns_from_every_labelled_document(spark):
    rng = random.Random(4)
    prose, junk = made_up(rng, 30), " ".join(f"{w}###$$$" for w in made_up(rng, 30).split())
    ids = spark.range(20_100).orderBy(F.xxhash64("id"), "id").toPandas().id
    last = ids[20_000:].tolist()  # the only bad ones
    docs = spark.range(20_100).select(F.col("id").alias("doc_id"), F.when(F.col("id").isin(last), junk).otherwise(prose).alias("text"))
    labels = docs.select("doc_id", (F.col("text") == prose).cast("int").alias("quality"))
    found = quality.judge_quality(docs, labels).where("not base_failed and not kept").select("doc_id").collect()
    assert sorted(r["doc_id"] for r in found) == sorted(last)


def test_languages_on_held_out_and_mixed_texts(spark):
    rng = random.Random(3)
    speak = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))
    kinds = {"xa": "aeiklm", "xb": "oustrn", "xc": "éüöñgd"}
    names = [rng.choice(list(kinds)) for _ in range(90)]
    texts = [speak(kinds[k], 60) for k in names]
    model = language.train(table(spark, texts, names))
    fresh = [rng.choice(list(kinds)) for _ in range(30)]
    docs = table(spark, [speak(kinds[k], 200) for k in fresh] + [None, "", "12 34 !", "→ ∑", speak(kinds["xa"], 70) + " " + speak(kinds["xb"], 50)])
    found = [r for r in language.label_languages(docs, model).orderBy("doc_id").collect()]
    assert [r["lang_pred"] for r in found[:30]] == fresh
    assert [r["lang_pred"] for r in found[30:34]] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in found)
    assert [w["lang"] for w in found[34]["words"]] == ["xa", "xb"] and abs(found[34]["words"][0]["n"] - 70) <= 2
    kept = language.keep_known_languages(table(spark, texts + ["12 34"], names + ["xa"]))
    assert kept.count() == 90 and kept.columns == docs.columns
    assert language.keep_known_languages(docs.limit(0)).count() == 0


def test_clear_texts_in_several_languages_stay(spark):
    rng = random.Random(6)
    speak = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))
    kinds = {"xa": "aeiklm", "xb": "oustrn", "xc": "éüöñgd"}
    names = [name for name in kinds for _ in range(30)]
    texts = [speak(kinds[name], 60) for name in names]
    mixed, strange = " ".join(speak(letters, 50) for letters in kinds.values()), "vvv"
    kept = language.keep_known_languages(table(spark, texts + [mixed, strange], names + [None, None]))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(91))


def test_blocked_messages_equal_a_plain_forward_pass():
    rng = np.random.default_rng(1)
    counts = np.array([1, 70, 0, 33, 32, 5])
    emissions, transitions = rng.random((counts.sum(), 3)) + 0.01, rng.dirichlet(np.ones(3), 3)
    plain = []
    for n, end in zip(counts, np.cumsum(counts)):
        state = np.full(3, 1 / 3)
        for x in emissions[end - n : end]:
            state = (state @ transitions) * x
            plain.append(state := state / state.sum())
    assert np.allclose(language.messages(emissions, counts, transitions), plain)


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    find = lambda kind, pattern, ok: [(kind, *m.span()) for m in re.finditer(pattern, text) if ok(m.group())]
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(map(int, str(2 * int(c)))) for k, c in enumerate(reversed(d))) % 10 == 0
    return (
        find("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool)
        + find("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split(".")))
        + find("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s)))
        + find("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)
    )


def test_strict_personal_data_matches_the_plain_patterns():
    rng = random.Random(4)
    parts = ["a", "@", ".", "b.c", "x@y.z", "1", "4242424242424242", "-", " ", "+", "(", "+1 (988) 555-2485", "\n", "\xa0", "1.2.3.4", "é", "%", "99"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 12)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_model_adds_looser_forms_and_redacts(spark):
    rng = random.Random(6)
    n = lambda k: "".join(rng.choice("0123456789") for _ in range(k))  # numbers of no one
    texts = [f"{made_up(rng, 20)} +1 ({n(3)}) 555-{n(4)} and in {n(4)}, {made_up(rng, 9)} {n(2)}.{n(2)}.7.1 me{n(2)}@mail.example.com" for _ in range(120)]
    weights = personal_data.train(table(spark, texts))
    docs = table(spark, [None, "", "call (212) 555-0142 now", "in 2024, 17 of 40", "mail é@b me@mail.example.com!", "1" * 9000 + " @"])
    found = personal_data.find_personal_data(docs, weights).orderBy("doc_id").collect()
    assert [len(r["base_spans"]) for r in found] == [0, 0, 0, 0, 1, 0]
    assert [(s["kind"], s["start"], s["end"]) for s in found[2]["spans"]] == [("phone", 5, 19)]
    assert found[3]["spans"] == []
    redacted = [r["text"] for r in personal_data.redact(docs, weights).orderBy("doc_id").collect()]
    assert redacted[:5] == [None, "", "call [PHONE] now", "in 2024, 17 of 40", "mail é@b [EMAIL]!"]
    assert personal_data.train(docs.limit(0)) is not None


def test_word_by_word_encoding_equals_whole_texts():
    own = tokens.Encoder(tokenizer_file())
    rng = random.Random(8)
    parts = ["word", " ", "  ", "\n", "\n\n", "\t", ".", ",", "'s", "don't", "é", "12", "\xa0", "<|endoftext|>", "日本", "#", "\r\n", "\u2003", " x", "Hello"]
    texts = [None, ""] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 9))) for _ in range(3000)]
    for text, ids in zip(texts, own.encode(texts)):
        assert list(np.frombuffer(ids, "<u4")) == own.tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_components_of_paths_stars_and_pairs(spark):
    from logloom.operators.components import components

    rng = random.Random(7)
    names = rng.sample(range(1000), 90)
    path, star = sorted(names[:40], key=lambda _: rng.random()), names[40:80]
    links = [*zip(path, path[1:]), *((star[0], x) for x in star[1:]), (names[80], names[81]), (names[82], names[82])]
    df = spark.createDataFrame(links + links[:5], "a long, b long")
    roots = {x: min(group) for group in (path, star, names[80:82]) for x in group if x != min(group)}
    assert {r["node"]: r["root"] for r in components(df).collect()} == roots
    assert components(df.limit(0)).count() == 0


def test_token_ids_of_an_arrow_column_equal_those_of_whole_texts():
    own = tokens.Encoder(tokenizer_file())
    texts = ["left out", None, "", "\n", "Ab ab, ab.\nab\nAb, 12", "a  b", " a", "a ", "a\u00a0b", "don't\n's \u0120x", "x\ry", "a\u2003b"]
    whole = own.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert own.encode(pa.array(texts)[1:]) == [np.array(e.ids, dtype="<u4").tobytes() for e in whole][1:]
