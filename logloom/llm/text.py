"""Whole texts as byte arrays: words, shingles and lines of many documents at once.

Texts stay in Arrow's UTF-8 buffers. A word is a run of bytes other than space and
``\\t\\n\\v\\f\\r``; every word gets a 64-bit hash from running sums over the buffer, so no
Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at a time; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_powers: dict[int, np.ndarray] = {}


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the C library, where it has one


def release_memory() -> None:
    """Give freed memory back to the system: Python workers outlive their tasks and share an executor's memory."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts take at most ``limit`` bytes, or hold one row."""
    for batch in batches:
        _, starts = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(starts, starts[at] + limit, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
        release_memory()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes, and where each row's text starts (one entry more: the end)."""
    if column.type != pa.string():
        column = column.cast(pa.string())
    column = column.fill_null("") if column.null_count else column
    _, offsets, data = column.buffers()
    if not len(column) or data is None or offsets is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    starts = np.frombuffer(offsets, dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    held = _powers.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        held[0] = 1
        held = np.cumprod(held, dtype=np.uint64)
        if len(held) <= BLOCK_BYTES + 1:  # longer texts are rare, and their tables large
            _powers[base] = held
    return held[:n]


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of each byte range ``begin:end``; ``lower`` reads A-Z as a-z."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[begin]) * _power(_INVERSE, len(data) + 1)[begin] + (end - begin).astype(np.uint64))


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and the row that it is in."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cut = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(data))]
    cut = cut[inside[cut] & inside[cut + 1]]  # a text ends in a word and the next begins with one
    first[cut] = True
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    if len(cut):
        end = np.sort(np.concatenate([end, np.unique(cut)]))
    return begin, end, np.searchsorted(starts, begin, side="right") - 1


def shingles(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``width`` words within a row, and the word at which it begins."""
    if len(words) < width:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    at = np.flatnonzero(rows[: len(rows) - width + 1] == rows[width - 1 :])
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[at + k]
    return mix(total), at


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Per row the sorted distinct shingles of its lower-cased words.

    A text of fewer words has one shingle, its whole sequence; a null text or one without words has none.
    """
    data, starts = text_bytes(column)
    begin, end, rows = word_spans(data, starts)
    words = span_hashes(data, begin, end, lower=True)
    hashes, at = shingles(words, rows, width)
    counts = np.bincount(rows, minlength=len(column))
    word_at = np.concatenate([[0], np.cumsum(counts)])
    cuts = np.searchsorted(at, word_at)
    sets = []
    for i, n in enumerate(counts.tolist()):
        if 0 < n < width:
            own, total = words[word_at[i] : word_at[i + 1]], n
            for value in own.tolist():
                total = (total * _BASE + value) % (1 << 64)
            sets.append(mix(np.array([total], dtype=np.uint64)))
        else:
            sets.append(np.unique(hashes[cuts[i] : cuts[i + 1]]))
    return sets


def column_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of the column with at most ``limit`` bytes of text, or one row."""
    for part in blocks(iter([pa.RecordBatch.from_arrays([column], names=["text"])]), "text", limit):
        yield part.column(0)
