"""CRC-32 of many runs of words at once, from the running CRC of the text around them.

Words are joined by single separators and the running CRC after every byte is kept. CRCs are linear over
GF(2): the CRC of a run is the running CRC at its end, with the one at its beginning cancelled after a shift by the
run's length. So every run costs the same, however long it is and however many runs overlap.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Bytes that a column of running CRCs steps through.
LANE_BYTES = 512
_ONES = np.uint32(0xFFFFFFFF)


def _byte_steps() -> np.ndarray:
    """What one more byte does to the lowest byte of a running CRC (polynomial 0xEDB88320)."""
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, values >> 1 ^ np.uint32(0xEDB88320), values >> 1)
    return values


_STEP = _byte_steps()


def _through(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, from its effect on each of their four bytes."""
    return tables[0][values & 255] ^ tables[1][values >> 8 & 255] ^ tables[2][values >> 16 & 255] ^ tables[3][values >> 24]


def _shifts(count: int) -> list[np.ndarray]:
    """Maps that shift a CRC by 1, 2, 4, ... bytes."""
    byte = np.arange(256, dtype=np.uint32)
    one = [byte << np.uint32(8 * k) for k in range(4)]
    maps = [np.stack([_STEP[v & 255] ^ v >> 8 for v in one])]
    while len(maps) < count:
        maps.append(np.stack([_through(maps[-1], v) for v in maps[-1]]))
    return maps


_SHIFTS = _shifts(31)


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC shifted by so many bytes."""
    crcs = crcs.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        own = np.flatnonzero(lengths >> k & 1)
        crcs[own] = _through(_SHIFTS[k], crcs[own])
    return crcs


def running_crcs(data: np.ndarray) -> np.ndarray:
    """CRC-32 of the first 0, 1, 2, ... bytes of ``data``."""
    lanes = -(-len(data) // LANE_BYTES)
    padded = np.zeros(lanes * LANE_BYTES, dtype=np.uint8)
    padded[: len(data)] = data
    padded = padded.reshape(lanes, LANE_BYTES)
    state, crc = np.zeros(lanes, dtype=np.uint32), 0
    for lane in range(lanes):  # where each lane begins, from one scan of the text
        state[lane] = crc
        crc = zlib.crc32(padded[lane], crc)
    state ^= _ONES
    out = np.zeros((LANE_BYTES, lanes), dtype=np.uint32)
    for at, column in enumerate(np.ascontiguousarray(padded.T)):
        state = _STEP[(state ^ column) & 255] ^ state >> 8
        out[at] = state
    return np.concatenate([np.zeros(1, dtype=np.uint32), (out ^ _ONES).T.ravel()[: len(data)]])


def span_crcs(running: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte range ``begin:end`` of the text behind ``running``."""
    return running[end] ^ shifted(running[begin], end - begin)
