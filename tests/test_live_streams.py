"""Streams with keyed state and live targets: late rows, restarts, and batches that fail half-way."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from logloom.sources.tables import SCHEMAS, read_table
from logloom.streaming import alerts, jobs

EPOCH = dt.datetime(1970, 1, 1)


def test_a_late_request_joins_two_episodes():
    episode = lambda *times: (times[0], times[-1], len(times), list(times)[:3], {f"/{t}" for t in times})
    early, late, between = episode(10, 15), episode(40, 45, 50), episode(25, 30)
    assert alerts.join_episodes([late, early], 10, 3) == [early, late]
    (whole,) = alerts.join_episodes([late, between, early], 10, 3)
    assert whole[:4] == (10, 50, 7, [10, 15, 25]) and len(whole[4]) == 7


def alerts_by_hand(records, min_requests=5, gap_ms=600_000):
    own = defaultdict(list)
    for ip, ts, path in records:
        own[ip].append((ts, path))
    for ip, requests in own.items():
        requests.sort()
        starts = [0] + [k for k in range(1, len(requests)) if requests[k][0] - requests[k - 1][0] > gap_ms] + [len(requests)]
        for a, b in zip(starts, starts[1:]):
            if b - a >= min_requests:
                at = lambda k: EPOCH + dt.timedelta(milliseconds=requests[k][0])
                yield ip, at(a), at(a + min_requests - 1), at(b - 1), b - a, len({p for _, p in requests[a:b]})


def record(k, ip, seconds, path="/admin", status=403):
    """A made-up refused request."""
    ts = dt.datetime(2024, 3, 1) + dt.timedelta(seconds=seconds)
    line = f'{ip} - - {status} 10 5 [{ts:%d/%b/%Y:%H:%M:%S} +0000] "GET {path} HTTP/1.1" "-" "curl/8"'
    return (k, "web-access", 0, k, ip, line, ts)


def test_alerts_come_while_the_stream_runs_and_survive_a_restart(spark, scratch):
    folder, published = f"{scratch}/data/access_records.parquet", []
    add = lambda *rows: spark.createDataFrame(rows, SCHEMAS["access_records"]).coalesce(1).write.mode("append").parquet(folder)
    publish = lambda rows: published.append([(r["key"], json.loads(r["value"])) for r in rows.collect()])
    run = lambda: sorted(tuple(r)[1:] for r in jobs.access_security_alerts(
        spark, f"{scratch}/data", f"{scratch}/job", min_requests=3, publish=publish, max_files_per_trigger=1).collect())
    at = lambda s: dt.datetime(2024, 3, 1) + dt.timedelta(seconds=s)

    add(*[record(k, "192.0.2.1", t) for k, t in enumerate([0, 0, 60])], record(3, "192.0.2.1", 70, status=200))
    assert run() == [(at(0), at(60), at(60), 3, 1)]
    add(*[record(k, "192.0.2.1", t, "/x") for k, t in enumerate([1100, 1200, 1200, 1300], 10)])
    assert run() == [(at(0), at(60), at(60), 3, 1), (at(1100), at(1200), at(1300), 4, 1)]
    add(record(20, "192.0.2.1", 600))  # late, and within ten minutes of both
    assert run() == [(at(0), at(60), at(1300), 8, 2)]
    assert run() == [(at(0), at(60), at(1300), 8, 2)]
    sent = [rows for rows in published if rows]
    assert [len(rows) for rows in sent] == [1, 1, 2] and {key for rows in sent for key, _ in rows} == {"192.0.2.1"}
    gone = [value for _, value in sent[2] if "alert_ms" not in value]
    assert [v["start_ms"] for v in gone] == [int((at(1100) - EPOCH).total_seconds()) * 1000]


@pytest.mark.parametrize("min_requests", [2, 5])
def test_alerts_equal_a_plain_version(spark, data_root, scratch, min_requests):
    from logloom.plans.access_jobs import normalized

    data = f"{data_root}/sf0.01"
    records = read_table(spark, data, "access_records")
    for part in range(3):  # dealt by id, so every file holds requests of all times
        records.where(f"pmod(rec_id, 3) = {part}").coalesce(1).write.mode("append").parquet(f"{scratch}/data/access_records.parquet")
    found = jobs.access_security_alerts(spark, f"{scratch}/data", f"{scratch}/job", min_requests, max_files_per_trigger=1)
    rows = normalized(spark, data).where("ts_ms is not null and status in (400, 401, 403, 404)").select("remote_ip", "ts_ms", "path").collect()
    wanted = sorted(alerts_by_hand(rows, min_requests))
    assert wanted and sorted(map(tuple, found.collect())) == wanted


def file_client(folder):
    """Clients of a made-up live target: a JSON file for each visitor. One fails half-way through a batch, once."""

    class Client:
        def __init__(self, batch_id, task):
            self.fails = batch_id == 1

        def write(self, rows):
            for row in rows.to_pylist():
                with open(f"{folder}/{row['openid'].encode().hex()}.json", "w") as out:
                    json.dump(row, out, default=str)
                if self.fails and not os.path.exists(f"{folder}/failed"):
                    open(f"{folder}/failed", "w").close()
                    raise OSError("connection lost for the test")

        def close(self):
            pass

    return Client


def profiles_by_hand(visits):
    finite = lambda *xs: all(x is not None and abs(x) < float("inf") for x in xs)
    own = defaultdict(list)
    for v in visits:
        if v["openid"]:
            own[v["openid"]].append(v)
    for who, rows in own.items():
        rows.sort(key=lambda v: (v["visit_ts"], v["_id"]))
        placed = [v for v in rows if finite(v["lat"], v["lng"]) and (v["lat"], v["lng"]) != (0, 0)]
        lat, lng = (placed[-1]["lat"], placed[-1]["lng"]) if placed else (None, None)
        yield who, len(rows), rows[0]["visit_ts"], rows[-1]["visit_ts"], rows[-1]["page"], lat, lng


def test_profiles_in_a_live_store_survive_a_crash(spark, data_root, scratch):
    visits = read_table(spark, f"{data_root}/sf0.001", "visit_docs")
    for part in range(3):
        visits.where(f"pmod(hash(_id), 3) = {part}").coalesce(1).write.mode("append").parquet(f"{scratch}/data/visit_docs.parquet")
    folder = f"{scratch}/store"
    os.makedirs(folder)
    run = lambda **more: jobs.visitor_profile_publish(spark, f"{scratch}/data", f"{scratch}/job", max_files_per_trigger=1, **more)
    with pytest.raises(Exception, match="connection lost"):
        run(make_client=file_client(folder))
    run(make_client=file_client(folder))
    stored = [json.load(open(f"{folder}/{name}")) for name in os.listdir(folder) if name.endswith(".json")]
    wanted = sorted(profiles_by_hand(visits.collect()))
    assert sorted((r["openid"], r["visits"], r["last_page"], r["lat"], r["lng"]) for r in stored) == [(w[0], w[1], w[4], w[5], w[6]) for w in wanted]


def test_profiles_read_back_from_the_jobs_own_store(spark, data_root, scratch):
    folder = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(f"{data_root}/odd") else f"{data_root}/odd"
    found = jobs.visitor_profile_publish(spark, folder, scratch)
    assert sorted(map(tuple, found.collect())) == sorted(profiles_by_hand(read_table(spark, folder, "visit_docs").collect()))


def test_a_batch_that_was_not_committed_is_not_read(spark, scratch):
    from logloom.sinks.live import FolderTarget, write_live

    rows = lambda n: spark.createDataFrame([("a", n)], "key string, n long")
    target = FolderTarget(spark, scratch, rows(0).schema, "key")
    assert target.read().count() == 0
    write_live(rows(1), 0, target.client(), target.commit)
    write_live(rows(2), 1, target.client())  # stopped before the commit
    assert [tuple(r) for r in target.read().collect()] == [("a", 1)]
    write_live(rows(2), 1, target.client(), target.commit)
    assert [tuple(r) for r in target.read().collect()] == [("a", 2)]
