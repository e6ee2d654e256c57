"""Operators checked against brute-force Python versions on small rows built here."""

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from logloom.operators import sequences, sketches, terms, traffic
from logloom.operators.graph import pagerank
from logloom.plans.access_jobs import minutes_by_arrival


def _brute_sessions(rows, gap):
    by_key = defaultdict(list)
    for k, t, tb, v in rows:
        by_key[k].append((t, tb, v))
    sessions, pairs = Counter(), Counter()
    for k, items in by_key.items():
        items.sort()
        start = prev = None
        members = []
        for t, tb, v in items:
            if prev is not None and t - prev[0] <= gap:
                pairs[(prev[2], v)] += 1
            if prev is None or t - prev[0] > gap:
                if members:
                    sessions[(k, members[0][0], members[-1][0], len(members), len({m[2] for m in members}))] += 1
                members = []
            members.append((t, tb, v))
            prev = (t, tb, v)
        sessions[(k, members[0][0], members[-1][0], len(members), len({m[2] for m in members}))] += 1
    return sessions, pairs


def test_sessions_and_transitions_match_brute_force_across_chunks(spark):
    rnd = random.Random(7)
    rows = []
    rec = 0
    for key in ["hot"] * 6 + ["a", "b", "c"]:
        t = rnd.randint(0, 50)
        for _ in range(rnd.randint(5, 40)):
            t += rnd.choice([0, 1, 3, 10, 29, 30, 31, 90])
            rec += 1
            rows.append((key, t, rec, rnd.choice(["/x", "/y", "/z"])))
    df = spark.createDataFrame(rows, "k string, t long, tb long, v string")
    want_sessions, want_pairs = _brute_sessions(rows, 30)
    for chunk, balanced in ((7, False), (25, False), (1000, False), (0, True)):
        s = sequences.sessionize(df, "k", "t", "tb", 30, chunk, balanced=balanced)
        got = Counter(
            (r.k, r.s, r.e, r.n, r.p) for r in s.groupBy("k", "session_no").agg(
                F.min("t").alias("s"), F.max("t").alias("e"), F.count("*").alias("n"),
                F.count_distinct("v").alias("p")).collect())
        assert got == want_sessions, chunk
        pairs = sequences.transitions(df, "k", "t", "tb", "v", 30, chunk, balanced)
        assert Counter((r.from_v, r.to_v) for r in pairs.collect()) == want_pairs, chunk


def test_segment_piece_longest_match():
    lex = {"ab", "abc", "c", "de"}
    assert terms.segment_piece("abcde", lex, terms.word_lengths(lex)) == ["abc", "de"]
    assert terms.segment_piece("xxabyy", lex, terms.word_lengths(lex)) == ["xx", "ab", "yy"]
    assert terms.segment_piece("zzz", lex, terms.word_lengths(lex)) == ["zzz"]
    assert terms.segment_text(" ab  xc\tde ", lex, terms.word_lengths(lex)) == ["ab", "x", "c", "de"]


def test_term_counts_count_messages_once(spark):
    lex = spark.createDataFrame([(1, "苹果", 1), (2, "香蕉", 1), (3, "果", 1)], "word_id long, word string, freq long")
    msgs = spark.createDataFrame([
        (1, "u1", "苹果苹果香蕉", "2024-02-20 00:00:01"),
        (2, "u2", "苹果 pie", "2024-02-20 00:00:02"),
        (3, "u1", "苹果苹果香蕉", "2024-02-20 00:00:04"),
        (4, "u3", "", "2024-02-20 00:00:04"),
        (5, "u3", None, "2024-02-20 00:00:04"),
    ], "msg_id long, user_key string, body string, sent_ts string").withColumn("sent_ts", F.to_timestamp("sent_ts"))
    watch = spark.createDataFrame([("苹果",), ("香蕉",), ("pie",), ("Pie",), ("",)], "word string")
    seg = terms.segment_messages(spark, terms.non_empty(msgs), lex, keep=["msg_id", "sent_ts", "user_key"])
    matched = terms.matched_words(seg, terms.watch_words(watch), ["msg_id", "sent_ts", "user_key"])
    got = Counter((r.word, r["count"]) for r in terms.batch_term_counts(matched, 3).collect())
    assert got == Counter({("苹果", 2): 1, ("香蕉", 1): 2, ("pie", 1): 1, ("苹果", 1): 1})
    pairs = {(r.word_a, r.word_b): r.messages for r in terms.cooccurrence(matched).collect()}
    assert pairs == {("苹果", "香蕉"): 2, ("pie", "苹果"): 1}


def test_service_retries_only_exceptions():
    # Made-up replies of a segmentation service, for the test.
    calls = []

    def flaky(text):
        calls.append(text)
        if len(calls) < 3:
            raise ConnectionError("down")
        return '{"ret": 0, "msg": "ok", "terms": "a b"}'

    assert terms.call_with_retry(flaky, "t") == (["a", "b"], 3, None)
    calls.clear()
    assert terms.call_with_retry(lambda t: '{"ret": 5, "msg": "busy", "terms": ""}', "t") == (None, 1, "ret=5: busy")
    never = terms.call_with_retry(lambda t: (_ for _ in ()).throw(TimeoutError("slow")), "t")
    assert never[0] is None and never[1] == 3 and "TimeoutError" in never[2]
    assert terms.call_with_retry(lambda t: '{"ret": "0", "msg": "ok", "terms": "a"}', "t")[2] == "bad_reply"


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(3)
    words = ["hot"] * 3000 + ["warm"] * 900 + [f"w{rnd.randint(0, 5000)}" for _ in range(20000)]
    rnd.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(5)
    exact = Counter(words)
    n = len(words)
    got = {r.word: r.est_count for r in sketches.heavy_hitters(df, "word", 0.02, 0.005).collect()}
    for w, c in exact.items():
        if c >= 0.02 * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.015 * n
        assert abs(est - exact[w]) <= 0.005 * n


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("c", "d", 3.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.node: r.rank for r in pagerank(spark, df).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = defaultdict(float)
    for s, d, w in edges:
        out[s] += w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = sum(r[idx[v]] for v in nodes if out[v] == 0)
        r = 0.15 / n + 0.85 * (m @ r + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-9


def test_exact_and_approx_quantiles(spark):
    rnd = random.Random(11)
    rows = [("/p", rnd.randint(1, 500)) for _ in range(2000)] + [("/q", v) for v in (5, 1, 3)]
    df = spark.createDataFrame(rows, "path string, handle_time long")
    exact = {r.path: r for r in traffic.latency_quantiles_exact(df).collect()}
    approx = {r.path: r for r in traffic.latency_quantiles_approx(df).collect()}
    for path in ("/p", "/q"):
        vals = sorted(v for p, v in rows if p == path)
        n = len(vals)
        for q, col in ((50, "p50"), (95, "p95"), (99, "p99")):
            rank = next(i for i in range(1, n + 1) if i * 100 >= q * n)
            assert exact[path][col] == vals[rank - 1]
            tol = max(1, n // 100)
            lo, hi = vals[max(0, rank - 1 - tol)], vals[min(n - 1, rank - 1 + tol)]
            assert lo <= approx[path][col] <= hi
        assert exact[path].n == n == approx[path].n


def test_service_receives_form_encoded_bodies(spark):
    msgs = spark.createDataFrame([(1, "苹果 a&b"), (2, None)], "msg_id long, body string")

    def make():
        def call(text):
            return '{"ret": 0, "msg": "ok", "terms": "' + text + '"}'
        return call

    got = {r.msg_id: r for r in terms.enrich_with_service(msgs, make, form_encode=True).collect()}
    assert got[1].terms == ["%E8%8B%B9%E6%9E%9C+a%26b"] and got[1].attempts == 1
    assert got[2].terms == [] and got[2].attempts == 0


def test_trending_needs_the_count_and_the_rise_over_the_day_before(spark):
    rows = [
        ("2024-01-01", "a", 10), ("2024-01-02", "a", 30), ("2024-01-03", "a", 89), ("2024-01-04", "a", 267),
        ("2024-01-01", "few", 19), ("2024-01-01", "new", 20), ("2024-01-01", "gap", 50), ("2024-01-03", "gap", 60),
    ]
    daily = spark.createDataFrame(rows, "day string, word string, count long").withColumn("day", F.to_date("day"))
    got = {(str(r.day), r.word, r["count"], r.prev_count) for r in terms.trending(daily).collect()}
    assert got == {
        ("2024-01-02", "a", 30, 10), ("2024-01-04", "a", 267, 89), ("2024-01-01", "new", 20, 0),
        ("2024-01-01", "gap", 50, 0), ("2024-01-03", "gap", 60, 0),
    }


def test_user_reach_counts_users_once_and_every_message(spark):
    rows = [("u1", "x", 0), ("u1", "x", 5), ("u2", "x", 9), (None, "x", 9), ("u1", "y", 1), ("u1", "x", 86_400)]
    matches = spark.createDataFrame(rows, "user_key string, word string, s long").withColumn("sent_ts", F.timestamp_seconds("s"))
    got = {(str(r.day), r.word): (r.users, r.messages) for r in terms.user_reach(matches).collect()}
    assert got == {("1970-01-01", "x"): (2, 4), ("1970-01-01", "y"): (1, 1), ("1970-01-02", "x"): (1, 1)}


def test_late_minutes_follow_the_largest_time_of_earlier_arrivals(spark):
    m = 60_000
    # (arrival, request) in ms; arrival minute 1 sets a watermark of minute 10 for those after it
    rows = [
        (m, 20 * m), (m, 0), (m + 1, 5 * m), (3 * m, 9 * m - 1), (3 * m, 9 * m + 500), (3 * m, 9 * m + 900),
        (3 * m, 10 * m), (3 * m, 60 * m), (4 * m, 49 * m), (4 * m, 50 * m), (4 * m, None),
    ]
    norm = spark.createDataFrame(rows, "arrived long, ts_ms long").withColumn("ingest_ts", F.timestamp_millis("arrived"))
    minute = lambda c: (F.unix_millis(c) / m).cast("int").alias(c)
    got = {(r[0], r[1]): (r[2], r[3]) for r in minutes_by_arrival(norm).select(minute("arrival_minute"), minute("window_start"), "requests", "late").collect()}
    assert got == {
        (1, 20): (1, False), (1, 0): (1, False), (1, 5): (1, False), (3, 8): (1, True), (3, 9): (2, True),
        (3, 10): (1, False), (3, 60): (1, False), (4, 49): (1, True), (4, 50): (1, False),
    }
