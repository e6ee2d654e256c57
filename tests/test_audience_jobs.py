"""Jobs on visitors, clients, incidents and messages against plain Python versions over the same tables."""

import bisect
import datetime as dt
import os
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from logloom.operators import terms
from logloom.plans import access_jobs, record_jobs, text_jobs
from logloom.sources.tables import read_table
from logloom.streaming import jobs as stream_jobs

DAY_MS = 86_400_000
EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def data(request, data_root):
    inside = os.path.join(data_root, request.param)
    return inside if os.path.isdir(inside) else os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)


def rows(spark, data, table, *columns):
    return [tuple(r) for r in read_table(spark, data, table).select(*columns).collect()]


def access(spark, data):
    """Timed access records as tuples: client, time, id, status, path, referrer."""
    norm = access_jobs.normalized(spark, data).where("ts_ms is not null")
    return [tuple(r) for r in norm.select("remote_ip", "ts_ms", "rec_id", "status", "path", "referrer").collect()]


def at(ms):
    return EPOCH + dt.timedelta(milliseconds=ms)


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def expect(df, wanted):
    assert found(df) == sorted(wanted, key=repr)


def test_ride_funnel(spark, data):
    pages = ["pages/index/index", "pages/map/map", "pages/unlock/unlock", "pages/trip/detail"]
    visits = defaultdict(list)
    for who, page, ts in rows(spark, data, "visit_docs", "openid", "page", "visit_ts"):
        if who:
            visits[ts.date(), who].append((ts, page))
    counts = {(day, step): 0 for day, _ in visits for step in range(1, 5)}
    for (day, _), own in visits.items():
        last, step = dt.datetime.min, 0
        for ts, page in sorted(own):
            if step < 4 and page == pages[step] and ts > last:
                last, step = ts, step + 1
                counts[day, step] += 1
    expect(record_jobs.visit_ride_funnel(spark, data), [(day, step, pages[step - 1], n) for (day, step), n in counts.items()])


def test_visitor_retention(spark, data):
    days = defaultdict(set)
    for who, ts in rows(spark, data, "visit_docs", "openid", "visit_ts"):
        if who:
            days[who].add(ts.date())
    sizes = Counter(min(own) for own in days.values())
    counts = Counter((min(own), (day - min(own)).days) for own in days.values() for day in own)
    expect(record_jobs.visitor_retention(spark, data), [(first, after, n, sizes[first], n / sizes[first]) for (first, after), n in counts.items()])


def test_site_daily_report(spark, data):
    records = access(spark, data)
    by_client, days = defaultdict(list), defaultdict(lambda: [0, set(), 0, 0, 0, 0, 0])
    for ip, ts, _, status, *_ in records:
        by_client[ip].append(ts)
        day = days[at(ts).date()]
        day[0] += 1
        day[1].add(ip)
        day[6] += status is not None and 500 <= status <= 599
    for times in by_client.values():
        times.sort()
        days[at(times[0]).date()][2] += 1
        starts = [0] + [k for k in range(1, len(times)) if times[k] - times[k - 1] > 1_800_000] + [len(times)]
        for a, b in zip(starts, starts[1:]):
            day = days[at(times[a]).date()]
            day[3] += 1
            day[4] += b - a == 1
            day[5] += times[b - 1] - times[a]
    wanted = [(day, n, len(ips), new, s, bounces, round(ms / s / 1000, 6) if s else None, bad) for day, (n, ips, new, s, bounces, ms, bad) in days.items()]
    expect(access_jobs.site_daily_report(spark, data).withColumn("avg_session_s", F.round("avg_session_s", 6)), wanted)


def host_of(referrer):
    rest = referrer.split("://", 1)[1] if "://" in (referrer or "") else ""
    for end in "/?:":
        rest = rest.split(end, 1)[0]
    return rest.lower()


def test_referral_conversions(spark, data):
    referrals, counts = defaultdict(list), defaultdict(list)
    records = access(spark, data)
    for ip, ts, rec, _, _, referrer in records:
        if host_of(referrer) not in ("", access_jobs.SITE_HOST):
            referrals[ip].append((ts, rec, host_of(referrer)))
    for own in referrals.values():
        own.sort()
    for ip, ts, _, status, path, _ in records:
        if path == "/shop/checkout" and 200 <= (status or 0) <= 299:
            own = referrals[ip]
            k = bisect.bisect(own, (ts + 1,)) - 1
            counts[at(ts).date(), own[k][2] if k >= 0 and ts - own[k][0] <= 7 * DAY_MS else ""].append(ip)
    expect(access_jobs.referral_conversions(spark, data), [(*key, len(ips), len(set(ips))) for key, ips in counts.items()])


def most(texts):
    counts = Counter(texts)
    return min((t for t in counts if counts[t] == max(counts.values())), default=None)


def test_server_incident_report(spark, data):
    windows = defaultdict(list)
    for ip, ts, _, status, path, _ in access(spark, data):
        windows[ts // 600_000].append((ip, path, status is not None and 500 <= status <= 599))
    bad = sorted(w for w, own in windows.items() if sum(r[2] for r in own) >= 5 and 5 * sum(r[2] for r in own) >= len(own))
    errors = defaultdict(list)
    lines = {(f, n): text for f, n, text in rows(spark, data, "app_log_lines", "file_name", "line_no", "line")}
    for text in lines.values():
        level, method, content = (text.split("\t") + [""] * 3)[:3]
        if level.lower() == "[error]" and len(content) == 19 and content.startswith("Date:") and content[5:].isdigit():
            errors[int((dt.datetime.strptime(content[5:], "%Y%m%d%H%M%S") - EPOCH).total_seconds()) // 600].append(method)
    wanted = []
    while bad:
        n = next((k for k in range(1, len(bad)) if bad[k] != bad[0] + k), len(bad))
        own, bad = bad[:n], bad[n:]
        failed = [r for w in own for r in windows[w] if r[2]]
        logged = [m for w in own for m in errors[w]]
        wanted.append((at(own[0] * 600_000), at((own[-1] + 1) * 600_000), sum(len(windows[w]) for w in own), len(failed),
                       len({r[0] for r in failed}), most(r[1] for r in failed), len(logged), most(logged)))
    expect(access_jobs.server_incident_report(spark, data), wanted)


def test_sender_groups(spark, data):
    texts = defaultdict(set)
    for who, body in rows(spark, data, "comments", "user_key", "body"):
        if len(body or "") >= 10:
            texts[body].add(who)
    shared = [own for own in texts.values() if len(own) > 1]
    group = {who: {who} for own in shared for who in own}
    for own in shared:
        whole = set().union(*(group[who] for who in own))
        group.update(dict.fromkeys(whole, whole))
    counts = Counter(who for own in shared for who in own)
    expect(text_jobs.comment_sender_groups(spark, data), [(who, min(own), len(own), counts[who]) for who, own in group.items()])


def test_word_discovery(spark, data):
    bodies = dict(rows(spark, data, "comments", "msg_id", "body"))
    runs = ["".join(c if "一" <= c <= "鿿" else " " for c in body or "").split() for body in bodies.values()]
    count, before, after = Counter(), defaultdict(set), defaultdict(set)
    for run in (r for own in runs for r in own):
        for k in range(len(run)):
            for n in range(1, min(3, len(run) - k) + 1):
                count[run[k : k + n]] += 1
                if k:
                    before[run[k : k + n]].add(run[k - 1])
                if k + n < len(run):
                    after[run[k : k + n]].add(run[k + n])
    total, lexicon, wanted = sum(n for s, n in count.items() if len(s) == 1), {w for w, in rows(spark, data, "lexicon", "word")}, []
    for word, n in count.items():
        if len(word) > 1 and n >= 20:
            cohesion = min(Fraction(n * total, count[word[:k]] * count[word[k:]]) for k in range(1, len(word)))
            freedom = min(len(before[word]), len(after[word]))
            if cohesion >= 20 and freedom >= 5:
                wanted.append((word, n, round(float(cohesion), 6), freedom, word in lexicon))
    expect(text_jobs.comment_word_discovery(spark, data).withColumn("cohesion", F.round("cohesion", 6)), wanted)


def message_terms(spark, data):
    own = text_jobs.comment_segment(spark, data).groupBy("msg_id").agg(F.collect_set("term"))
    return dict(map(tuple, own.collect()))


def test_emerging_terms(spark, data):
    own = message_terms(spark, data)
    users, first = defaultdict(set), dt.date.max
    for msg, who, ts in rows(spark, data, "comments", "msg_id", "user_key", "sent_ts"):
        first = min(first, ts.date())
        for term in own.get(msg, ()):
            if len(term) > 1 and any(c.isalpha() for c in term):
                users[ts.date(), term].add(who)
    watched = rows(spark, data, "watch_terms", "word", "valid_from", "valid_to")
    ranked = defaultdict(list)
    for (day, term), who in users.items():
        start = dt.datetime.combine(day, dt.time())
        listed = any(w == term and a < start + dt.timedelta(1) and (b is None or b > start) for w, a, b in watched)
        if not listed and (day - first).days >= 7:
            prev = sum(len(users.get((day - dt.timedelta(k), term), ())) for k in range(1, 8))
            ranked[day].append((-Fraction(7 * (len(who) + 1), prev + 7), -len(who), term, prev))
    wanted = [(day, k, term, -n, prev, float(-rise)) for day, best in ranked.items() for k, (rise, n, term, prev) in enumerate(sorted(best)[:20], 1)]
    expect(text_jobs.comment_emerging_terms(spark, data), wanted)


def test_watch_list_reloaded_by_the_clock(spark, data, scratch):
    own, arrived = message_terms(spark, data), {}
    for msg, ts in rows(spark, data, "comment_arrivals", "msg_id", "arrived_ts"):
        arrived[msg] = min(arrived.get(msg, ts), ts)
    end = lambda ts: int((ts - EPOCH).total_seconds()) // 3 * 3 + 3
    first = min(map(end, arrived.values()))
    watched, wanted = rows(spark, data, "watch_terms", "word", "valid_from", "valid_to"), []
    for msg, ts in arrived.items():
        loaded = EPOCH + dt.timedelta(seconds=first + (end(ts) - first) // 303 * 303)
        listed = {w for w, a, b in watched if w is not None and a <= loaded and (b is None or b > loaded)}
        wanted += [(msg, word, loaded) for word in listed & set(own.get(msg, ()))]
    expect(stream_jobs.term_dictionary_refresh_processing_time(spark, data, scratch), wanted)


def test_matches_of_a_list_change_only_with_its_next_load(spark):
    second = lambda s: dt.datetime(2024, 3, 1) + dt.timedelta(seconds=s)
    seg = spark.createDataFrame([(k, second(t), ["new", "new"]) for k, t in enumerate([1, 302, 303, 306])], "msg_id long, arrived_ts timestamp, terms array<string>")
    listed = spark.createDataFrame([("new", second(100), None), (None, second(0), None)], "word string, valid_from timestamp, valid_to timestamp")
    # Loads at seconds 3 and 306; batches end at 3, 303, 306 and 309.
    expect(terms.loaded_list_matches(seg, listed, F.lit(second(1))), [(2, "new", second(306)), (3, "new", second(306))])
