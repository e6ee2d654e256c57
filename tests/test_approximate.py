"""Approximate jobs on the given tables, checked against exact answers computed in DuckDB."""

import os
from collections import defaultdict

import numpy as np
import pytest

import oracle
from logloom.plans import access_jobs, text_jobs
from logloom.plans.expected_sql import NORMALIZED_ACCESS_SQL, _words


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.01")


def test_heavy_hitter_words_bounds(spark, data):
    con = oracle.duck(data)
    exact = dict(con.sql(f"SELECT word, count(*) FROM (SELECT unnest({_words('line')}) AS word FROM news_lines) GROUP BY word").fetchall())
    n = sum(exact.values())
    got = {r.word: r.est_count for r in text_jobs.approx_heavy_hitter_words(spark, data).collect()}
    assert all(w in got for w, c in exact.items() if c >= 0.001 * n)
    assert all(exact[w] >= 0.0008 * n and abs(e - exact[w]) <= 0.0001 * n for w, e in got.items())


def test_top_paths_bounds(spark, data):
    con = oracle.duck(data)
    exact = dict(con.sql(f"SELECT path, count(*) FROM ({NORMALIZED_ACCESS_SQL}) GROUP BY path").fetchall())
    n = sum(exact.values())
    got = {r.path: r.est_requests for r in access_jobs.approx_top_paths(spark, data).collect()}
    assert all(p in got for p, c in exact.items() if c >= 0.005 * n)
    assert all(exact[p] >= 0.004 * n and abs(e - exact[p]) <= 0.001 * n for p, e in got.items())


def test_daily_uv_within_two_percent(spark, data):
    con = oracle.duck(data)
    exact = dict(con.sql(
        f"SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE), count(DISTINCT remote_ip) FROM ({NORMALIZED_ACCESS_SQL}) "
        "WHERE ts_ms IS NOT NULL GROUP BY 1").fetchall())
    got = {r.day: r.uv_estimate for r in access_jobs.approx_daily_uv(spark, data).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def test_latency_quantiles_rank_error(spark, data):
    con = oracle.duck(data)
    values = defaultdict(list)
    for path, v in con.sql(f"SELECT path, handle_time FROM ({NORMALIZED_ACCESS_SQL})").fetchall():
        values[path].append(v)
    for r in access_jobs.latency_quantiles_approx(spark, data).collect():
        vals = sorted(values[r.path])
        n = len(vals)
        assert r.n == n
        tol = max(1, int(0.01 * n))
        for q, got in ((50, r.p50), (95, r.p95), (99, r.p99)):
            rank = next(i for i in range(1, n + 1) if i * 100 >= q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - rank) for k in ranks) <= tol


def test_link_rank_matches_dense_solution(spark, data):
    con = oracle.duck(data)
    edges = con.sql(
        f"""SELECT CASE WHEN p = '' THEN '/' ELSE p END AS src, path AS dst, count(*) AS w FROM (
              SELECT regexp_extract(referrer, '://[^/?:]*([^?]*)', 1) AS p, path, referrer FROM ({NORMALIZED_ACCESS_SQL}))
            WHERE contains(referrer, '://') AND lower(regexp_extract(referrer, '://([^/?:]*)', 1)) = 'm.bikeshare.example'
            GROUP BY 1, 2""").fetchall()
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    dangling = np.array([out[v] == 0 for v in nodes])
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        new = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        if np.abs(new - r).sum() < 1e-13:
            r = new
            break
        r = new
    got = {row.path: row.rank for row in access_jobs.referrer_link_rank(spark, data).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[idx[v]]) for v in nodes) < 1e-9
