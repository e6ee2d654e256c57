"""A lookup table reloaded while a stream runs, for use inside ``foreachBatch``.

``RefreshingTable`` holds the last loaded snapshot of a small table (a watch list, a
dictionary) and reloads it at the first batch after it has turned ``max_age_s`` old.
Each snapshot is materialised with ``checkpoint()`` in the session's checkpoint folder,
so a batch never re-reads a half-changed source and lost executors do not lose it.
A failed reload keeps the last good snapshot (and records the error); a failed first
load raises, because there is nothing good to fall back on.  Batches before a reload
were matched against the old snapshot and keep their counts.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame


class RefreshingTable:
    def __init__(self, load: Callable[[], DataFrame], max_age_s: float = 300.0,
                 clock: Callable[[], float] = time.time):
        self._load = load
        self.max_age_s = max_age_s
        self._clock = clock
        self.snapshot: DataFrame | None = None
        self.loaded_at: float | None = None
        self.last_error: str | None = None
        self.loads = 0

    def _materialise(self) -> DataFrame:
        return self._load().checkpoint()

    def get(self) -> DataFrame:
        """The snapshot to use for the current batch, reloading it when it is too old."""
        now = self._clock()
        if self.snapshot is None:
            self.snapshot = self._materialise()
            self.loaded_at = now
            self.loads += 1
        elif now - self.loaded_at >= self.max_age_s:
            try:
                self.snapshot = self._materialise()
                self.last_error = None
                self.loads += 1
            except Exception as exc:  # keep serving the last good snapshot
                self.last_error = f"{type(exc).__name__}: {exc}"
            self.loaded_at = now
        return self.snapshot
