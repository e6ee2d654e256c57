"""Alerts on client addresses that keep sending refused or misdirected requests.

Suspicious requests of one address that follow each other closely form an episode. Every task first folds its own
records into episodes, so a busy address sends a few rows and not all its requests through the shuffle.
Keyed state then joins them with the episodes that the address already has. A late record counts at its own
time: it may lengthen an episode or close the gap between two.

An episode is described by its first and last time, its number of requests, its first few times and its distinct
paths. Two descriptions join without looking at the requests again, so the state stays small however long an
episode runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Statuses of requests that are malformed, refused or aimed at missing pages.
SUSPICIOUS_STATUSES = [400, 401, 403, 404]
MIN_REQUESTS = 5
GAP_MS = 10 * 60 * 1000

#: An episode: first time, last time, requests, its earliest times in order, its distinct paths.
Episode = tuple[int, int, int, list[int], set[str]]

_FOLDED = "remote_ip string, start_ms long, end_ms long, requests long, first_ms array<long>, paths array<string>"
_STATE = "starts array<long>, ends array<long>, requests array<long>, first_ms array<array<long>>, paths array<array<string>>"
#: A change of an alert; without ``alert_ms`` the alert of that start no longer holds, as another one took it in.
CHANGES = "remote_ip string, start_ms long, alert_ms long, end_ms long, requests long, paths long"


def join_episodes(episodes: list[Episode], gap_ms: int, keep: int) -> list[Episode]:
    """Episodes in order of time, those at most ``gap_ms`` apart joined; each keeps its ``keep`` earliest times."""
    out: list[Episode] = []
    for start, end, requests, first, paths in sorted(episodes, key=lambda e: e[:2]):
        if out and start - out[-1][1] <= gap_ms:
            last = out[-1]
            out[-1] = (last[0], max(last[1], end), last[2] + requests, sorted(last[3] + first)[:keep], last[4] | paths)
        else:
            out.append((start, end, requests, first, paths))
    return out


def fold_requests(requests: DataFrame, gap_ms: int = GAP_MS, keep: int = MIN_REQUESTS) -> DataFrame:
    """``remote_ip, ts_ms, path`` rows folded into the episodes that each task sees."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values(["remote_ip", "ts_ms"], kind="stable")
            new = (batch["remote_ip"] != batch["remote_ip"].shift()) | (batch["ts_ms"].diff() > gap_ms)
            groups = batch.groupby(new.cumsum(), sort=False)
            yield pd.DataFrame({
                "remote_ip": groups["remote_ip"].first(), "start_ms": groups["ts_ms"].first(), "end_ms": groups["ts_ms"].last(),
                "requests": groups.size(), "first_ms": groups["ts_ms"].agg(lambda t: t.tolist()[:keep]),
                "paths": groups["path"].agg(lambda p: sorted(set(p))),
            })

    return requests.select("remote_ip", "ts_ms", "path").mapInPandas(fold, _FOLDED)


def alert_changes(requests: DataFrame, min_requests: int = MIN_REQUESTS, gap_ms: int = GAP_MS,
                  forget_after_ms: int | None = None) -> DataFrame:
    """Every change of an alert, from a stream of suspicious requests (``remote_ip, ts_ms, path``).

    The latest change of ``(remote_ip, start_ms)`` holds. Episodes stay in the state for good, so that a record counts
    however late it comes. With ``forget_after_ms`` a timer clears an address that sends nothing for so long;
    its alerts stand, and later records begin anew.
    """

    def update(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known: list[Episode] = []
        if state.exists:
            known = [(a, b, n, list(first), set(paths)) for a, b, n, first, paths in zip(*state.get)]
        before = {e[0]: e for e in known if e[2] >= min_requests}
        arrived = [
            (int(a), int(b), int(n), [int(t) for t in first], set(paths))
            for batch in batches
            for a, b, n, first, paths in batch[["start_ms", "end_ms", "requests", "first_ms", "paths"]].itertuples(index=False)
        ]
        episodes = join_episodes(known + arrived, gap_ms, min_requests)
        state.update(tuple([e[i] if i < 4 else sorted(e[i]) for e in episodes] for i in range(5)))
        if forget_after_ms:
            state.setTimeoutDuration(forget_after_ms)
        alerts = {e[0]: e for e in episodes if e[2] >= min_requests}
        rows = [(key[0], e[0], e[3][min_requests - 1], e[1], e[2], len(e[4])) for start, e in alerts.items() if before.get(start) != e]
        rows += [(key[0], start, None, None, None, None) for start in before if start not in alerts]
        if rows:
            names = ["remote_ip", "start_ms", "alert_ms", "end_ms", "requests", "paths"]
            yield pd.DataFrame(rows, columns=names).astype({n: "Int64" for n in names[1:]})

    timer = GroupStateTimeout.ProcessingTimeTimeout if forget_after_ms else GroupStateTimeout.NoTimeout
    return fold_requests(requests, gap_ms, min_requests).groupBy("remote_ip").applyInPandasWithState(update, CHANGES, _STATE, "update", timer)


def suspicious_requests(normalised: DataFrame) -> DataFrame:
    """Timed requests with one of the ``SUSPICIOUS_STATUSES``."""
    return normalised.where(F.col("ts_ms").isNotNull() & F.col("status").isin(SUSPICIOUS_STATUSES)).select("remote_ip", "ts_ms", "path")


def alert_messages(changes: DataFrame) -> DataFrame:
    """Changes as ``key`` and ``value`` for a topic: the client address, and a JSON object with times as epoch milliseconds."""
    return changes.select(F.col("remote_ip").alias("key"), F.to_json(F.struct(*[c for c in changes.columns if c != "remote_ip"])).alias("value"))


def current_alerts(changes: DataFrame, order: str) -> DataFrame:
    """The alerts that hold after all ``changes``, of which the one with the greatest ``order`` counts."""
    latest = F.max_by(F.struct("alert_ms", "end_ms", "requests", "paths"), F.col(order)).alias("last")
    found = changes.groupBy("remote_ip", "start_ms").agg(latest).where("last.alert_ms is not null")
    return found.select(
        "remote_ip", F.timestamp_millis("start_ms").alias("episode_start"), F.timestamp_millis("last.alert_ms").alias("alert_ts"),
        F.timestamp_millis("last.end_ms").alias("episode_end"), "last.requests", "last.paths",
    )
