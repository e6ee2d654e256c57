"""Pack tokenised documents into fixed-length sequences by a configuration linear program.

Only the histogram of piece lengths matters, and it has no more rows than a sequence has tokens. A
configuration is a set of lengths that fits one sequence; the program asks for the fewest
sequences whose configurations cover the histogram. Multiplicative weights solve it: lengths that lag
behind their share get dearer, and a knapsack by dynamic programming finds the best configurations
at the current prices. They are rounded to whole numbers as far as there are pieces, fullest first, and the
program is solved again for what is left, until it fills no more sequences. Best fit packs the last pieces. The pieces of each length then take their places in order of rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.storage import stored
from logloom.llm.text import blocks
from logloom.llm.tokens import ENCODED_BYTES, encoder, tokenizer_file

#: Pricing rounds of each linear program.
ROUNDS = 12
#: Share of a sequence that a configuration of the program may leave empty: at first, and at most when no fuller one is left.
EMPTY, MOST_EMPTY = 0.005, 0.04


def best_fillers(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> list[int]:
    """For every room up to the capacity, the last length (its index) of the dearest set that fits; -1 for one token left empty. ``lengths`` ascend."""
    best, last = np.zeros(capacity + 1), [-1] * (capacity + 1)
    usable = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if usable[room]:
            value = best[room - lengths[: usable[room]]] + prices[: usable[room]]
            if value[k := int(value.argmax())] > best[room]:
                best[room], last[room] = value[k], k
    return last


def solve(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> dict[tuple[tuple[int, int], ...], float]:
    """Configurations, as (index of a length, pieces), and how often the linear program uses each. Together they cover all counts.

    A round raises each length's coverage to the round's share. Where it lags behind, it gets the dearest configuration
    that holds it, which one knapsack finds for all lengths. What is covered beyond its share gets cheaper.
    """
    sizes, most, covered, used = lengths.tolist(), counts.tolist(), np.zeros(len(lengths)), {}
    for share in np.arange(1, rounds + 1) / rounds:
        last = best_fillers(lengths, lengths * np.exp(np.clip(share - covered / counts, -8, 8) / 2), capacity)
        for k in range(len(sizes) - 1, -1, -1):
            lag = share * counts[k] - covered[k]
            if lag <= 0:
                continue
            config, room = {k: 1}, capacity - sizes[k]
            while room > 0:
                if (i := last[room]) < 0 or config.get(i, 0) == most[i]:  # the knapsack doesn't count pieces
                    room -= 1
                else:
                    config[i] = config.get(i, 0) + 1
                    room -= sizes[i]
            times = lag / config[k]
            for i, n in config.items():
                covered[i] += n * times
            key = tuple(sorted(config.items()))
            used[key] = used.get(key, 0.0) + times
    return used


def _take(config: dict[int, int], most: int, left: np.ndarray) -> int:
    """Use a configuration up to ``most`` times, as far as there are pieces."""
    times = min([most, *(int(left[k]) // n for k, n in config.items())])
    for k, n in config.items():
        left[k] -= n * times
    return times


def rounded_program(lengths: np.ndarray, left: np.ndarray, capacity: int, rounds: int = ROUNDS) -> list[tuple[dict[int, int], int]]:
    """Configurations (index of a length: pieces) in whole numbers, fullest first; their pieces are taken from ``left``.

    The program is solved again for what is left, until it fills no more sequences.
    """
    plan, empty = [], EMPTY
    while (on := np.flatnonzero(left)).size:
        sizes, found = lengths[on].tolist(), len(plan)
        used = solve(lengths[on], left[on], capacity, rounds)
        room = {key: capacity - sum(sizes[k] * n for k, n in key) for key in used}
        for key, times in sorted(used.items(), key=lambda item: (room[item[0]], -item[1], item[0])):
            config = {int(on[k]): n for k, n in key}
            if room[key] <= empty * capacity and (times := _take(config, max(1, int(times)), left)):
                plan.append((config, times))
        if len(plan) == found:
            empty *= 2
            if empty > MOST_EMPTY:
                break
    return plan


def best_fit(lengths: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Configurations for all of ``left``: the largest piece, then what fits best beside it."""
    plan = []
    while left.any():
        config, room = {}, capacity
        free = left.copy()
        while room > 0:
            fitting = np.flatnonzero(free[: np.searchsorted(lengths, room, side="right")])
            if not len(fitting):
                break
            k = int(fitting[-1])
            if config:  # two pieces that fill the room exactly are better than the largest one alone
                other = room - lengths[fitting]
                at = np.searchsorted(lengths, other)
                exact = (at < len(lengths)) & (other > 0)
                exact[exact] = (lengths[at[exact]] == other[exact]) & (free[at[exact]] > (at[exact] == fitting[exact]))
                if lengths[k] < room and exact.any():
                    k = int(fitting[np.flatnonzero(exact)[-1]])
            n = 1 if config else max(1, min(int(free[k]), room // int(lengths[k])) if lengths[k] * 2 > capacity else 1)
            config[k] = config.get(k, 0) + n
            free[k] -= n
            room -= n * int(lengths[k])
        plan.append((config, _take(config, int(left.max()), left)))
    return plan


def configurations(histogram: dict[int, int], capacity: int, rounds: int = ROUNDS) -> list[tuple[dict[int, int], int]]:
    """Configurations (length: pieces) and the number of sequences of each; together they hold the histogram exactly."""
    full = histogram.get(capacity, 0)
    lengths = np.array(sorted(k for k, n in histogram.items() if n and k < capacity), dtype=np.int64)
    left = np.array([histogram[int(k)] for k in lengths], dtype=np.int64)
    plan = rounded_program(lengths, left, capacity, rounds) + best_fit(lengths, left, capacity)
    return [({capacity: 1}, full)] * (full > 0) + [({int(lengths[k]): n for k, n in config.items()}, times) for config, times in plan]


def places(plan: list[tuple[dict[int, int], int]]) -> dict[str, np.ndarray]:
    """Which ranks of each length the configurations take, and where their first sequence and offset are."""
    rows, first, taken = [], 0, {}
    for config, times in plan:
        offset = 0
        for length, n in sorted(config.items(), reverse=True):
            rows.append((length, taken.get(length, 0), n, first, offset))
            taken[length] = taken.get(length, 0) + n * times
            offset += n * length
        first += times
    rows.sort()
    return dict(zip(("length", "rank", "each", "sequence", "offset"), np.array(rows, dtype=np.int64).reshape(-1, 5).T))


PIECES = "doc_id long, piece int, start long, length int, ids binary, ids_crc32 long, part int, rank long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """The ids of each whole text and ``end_id``, cut into pieces of ``capacity`` where longer; the first takes the remainder.

    ``rank`` counts the pieces of a length within the task ``part``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, seen = encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in blocks(batches, "text", ENCODED_BYTES):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), own.encode(batch.column("text"))):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or min(n, capacity), n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, a, b - a, ids[4 * a : 4 * b], part, int(seen[b - a])))
                    seen[b - a] += 1
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), _TYPES)], names=_NAMES)

    columns = PIECES.replace("ids_crc32 long, ", "")
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, columns)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(*(c.split()[0] for c in PIECES.split(", ")))


_NAMES = ["doc_id", "piece", "start", "length", "ids", "part", "rank"]
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Returns ``doc_id``, ``piece``, ``start`` and ``length`` in the document, ``ids`` (little-endian 32-bit), their
    ``ids_crc32``, ``sequence_id`` and ``offset``; sequences have no gaps and at most ``capacity`` tokens. A null or
    empty text is a piece of ``end_id`` alone. Repeated rows and null ids are packed like any other. An
    empty table gives no rows. Other columns are left out.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "pack-pieces")
    by_part = pieces.groupBy("part", "length").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = stored(by_part.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "pack-ranks")
    histogram = {r["length"]: r["n"] for r in ranks.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # capacity rows at most
    table = places(configurations(histogram, capacity))
    width = int(table["rank"].max(initial=0)) + 1
    keys = table["length"] * width + table["rank"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        at = np.searchsorted(keys, length * width + np.minimum(rank, width - 1), side="right") - 1
        since = rank - table["rank"][at]
        return pd.DataFrame({
            "sequence_id": table["sequence"][at] + since // table["each"][at],
            "offset": table["offset"][at] + since % table["each"][at] * length,
        })

    placed = pieces.join(ranks.select("part", "length", "before"), ["part", "length"])
    return placed.withColumn("place", place("length", F.col("rank") + F.col("before"))).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "ids_crc32", "place.sequence_id", "place.offset"
    )


def packed_sequences(spark, sf_dir: str) -> DataFrame:
    """Where each piece of the corpus stands in training sequences of 2048 tokens."""
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file())
    return packed.drop("ids")
