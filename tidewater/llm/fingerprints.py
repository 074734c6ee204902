"""Hashes of words and of runs of words or bytes, for whole batches of texts with numpy.

Hashes are polynomials modulo 2**64 over random byte values, followed by a
mixing step.  The hash of any stretch is the difference of two running sums,
so every stretch costs the same whatever its length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 5
_RANDOM = np.random.default_rng(20240229)
BYTE_VALUES = _RANDOM.integers(1, 2**64, 256, dtype=U64)
#: Bytes that end a word: space, and tab to carriage return.
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each bit of a hash over all bits (a bijection)."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    return _powers(base % 2**64, 1 << max(16, n.bit_length()))[:n]


def running_sums(values: np.ndarray, base: int = BASE) -> np.ndarray:
    """Sums of values[i] * base**i over each prefix, from the empty one."""
    sums = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """Hash of each stretch [start, end) of the values behind ``sums``, wherever it stands."""
    return mix((sums[ends] - sums[starts]) * powers(pow(base, -1, 2**64), len(sums))[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and the border of each text in them; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[borders[0] : borders[-1]], borders - borders[0]


class Words:
    """Words of a batch of texts: byte ``starts`` and ``ends``, ``hashes``, and ``borders`` of texts among them."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, borders = text_bytes(texts)
        self.data, self.text_borders = data, borders
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~IS_SPACE[data]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        # Texts touch each other in the buffer, their words do not.
        first = borders[:-1][borders[:-1] < borders[1:]]
        begins[first] = inside[1:-1][first]
        last = borders[1:][borders[:-1] < borders[1:]] - 1
        stops[last] = inside[1:-1][last]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        sums = running_sums(BYTE_VALUES[LOWER[data] if lower else data])
        self.hashes = stretch_hashes(sums, self.starts, self.ends) if len(self.starts) else np.zeros(0, U64)
        self.borders = np.searchsorted(self.starts, borders)


def batches(array: pa.Array, size: int) -> list[pa.Array]:
    """Slices of a string array of about ``size`` bytes; a longer text is a slice by itself."""
    _, borders = text_bytes(array)
    cuts, start = [0], 0
    while start < len(array):
        start = max(start + 1, int(np.searchsorted(borders, borders[start] + size, side="right")) - 1)
        cuts.append(start)
    return [array.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]
