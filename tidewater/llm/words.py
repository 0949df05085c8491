"""Words of many texts at once, as flat numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts arrive as one Arrow column; words leave as
offsets into its bytes and 64-bit hashes that ignore the case of A-Z. Work
memory stays near ``PIECE`` bytes times a small factor, however long a text is.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE = 1 << 16
_BASE = 0x9E3779B97F4A7C15

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


class Words(NamedTuple):
    """Words of a batch of texts: text ``i`` owns words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_codes() -> np.ndarray:
    codes = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


def _power_series(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_CODES = _letter_codes()
_tables: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n - 1`` at least of an odd base and of its inverse modulo 2**64.

    They let one running sum give the hash of any span: the difference of two
    sums, times the inverse power at its start, depends on the span alone.
    """
    inverse = pow(_BASE, -1, 1 << 64)
    if n > PIECE * 2:
        return _power_series(_BASE, n), _power_series(inverse, n)
    if not _tables:
        _tables.extend([_power_series(_BASE, PIECE * 2), _power_series(inverse, PIECE * 2)])
    return _tables[0], _tables[1]


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and each text's offsets; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of spans of ``data``, all from one running sum."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=total[1:])
    return mix64((total[ends] - total[starts]) * down[starts])


def split_words(column: pa.Array) -> Words:
    """Find and hash every word of every text of an Arrow string column."""
    data, offsets = flat_bytes(column)
    starts, ends, hashes = [], [], []
    at, n = 0, len(data)
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    while at < n:
        stop = min(n, at + PIECE)
        while stop < n and not edge[stop]:
            gap = np.flatnonzero(SEPARATOR[data[stop : stop + 4096]] | edge[stop : min(n, stop + 4096)])
            if len(gap):
                stop += int(gap[0])
                break
            stop = min(n, stop + 4096)
        piece = data[at:stop]
        inside = ~SEPARATOR[piece]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edge[at + 1 : stop]
        last[:-1] &= ~inside[1:] | edge[at + 1 : stop]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        starts.append(s + at)
        ends.append(e + at)
        hashes.append(_hash_spans(piece, s, e))
        at = stop
    if not starts:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    first_bytes = np.concatenate(starts)
    return Words(first_bytes, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(first_bytes, offsets))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words of one text; of the whole text if it is shorter."""
    if len(hashes) == 0:
        return hashes
    size, short = min(size, len(hashes)), len(hashes) < size
    n = len(hashes) - size + 1
    total = np.full(n, size if short else 0, dtype=np.uint64)
    for k in range(size):
        total = (total ^ hashes[k : k + n]) * np.uint64(0x9FB21C651E98DF25)
        total ^= total >> np.uint64(29)
    return mix64(total)
