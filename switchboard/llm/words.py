"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_U = np.uint64
_STEP, _BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; different values stay different."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, dtype=_U)
        have[0] = 1
        _powers[base] = np.multiply.accumulate(have)
    return _powers[base][:n]


_VALUE = mixed(np.arange(1, 257, dtype=_U) * _U(_STEP))
_MARK = np.arange(256) < 128
_MARK[[*range(65, 91), *range(97, 123)]] = False
_LOWER = _VALUE.copy()
_LOWER[65:91] = _VALUE[97:123]


def run_hashes(values: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """Hashes of the runs ``values[start:end]``, the same wherever a run stands; one array for each of ``ends``."""
    total = np.zeros(len(values) + 1, dtype=_U)
    np.cumsum(values * _power(_STEP, len(values)), out=total[1:])
    back = _power(_BACK, len(values) + 1)[starts]
    return [mixed((total[e] - total[starts]) * back) for e in ends]


@dataclass
class Words:
    """Words of consecutive texts; text i has words first[i] to first[i + 1] - 1."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    prefixes: list[np.ndarray]


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False, letters: bool = False,
             prefixes: tuple[int, ...] = ()) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``.

    ``lower`` hashes A-Z as a-z; ``letters`` also ends words at ASCII digits and
    marks; ``prefixes`` asks for hashes of the first so many bytes of each word.
    """
    inside = ~(_MARK if letters else _SPACE)[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    begins[heads], stops[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes, *parts = run_hashes((_LOWER if lower else _VALUE)[data], starts, ends,
                                *(np.minimum(starts + n, ends) for n in prefixes))
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes, parts)


def text_blocks(column: pa.Array, most: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of blocks of whole texts, of about ``most`` bytes or one text; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, where, data = column.buffers()
    ends = np.frombuffer(where, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + most, side="right")) - 1)
        yield i, data[ends[i]:ends[j]], ends[i:j + 1] - ends[i]
        i = j
