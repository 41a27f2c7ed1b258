"""Words of many texts at once, as numpy arrays of positions and 64-bit hashes.

Spark hands texts to Python tasks as Arrow columns, whose characters lie in
one buffer.  The functions here work on that buffer as a whole, so the cost
per character is that of a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_bytes = np.arange(256)
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
#: Words parted by ASCII white space.
SPACED = ~((_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13)))
#: Runs of ASCII letters, digits and characters beyond ASCII.
ALPHANUMERIC = (_bytes >= 128) | ((_bytes >= 48) & (_bytes <= 57)) | ((_bytes >= 65) & (_bytes <= 90)) | ((_bytes >= 97) & (_bytes <= 122))

_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    """Powers 0..n-1 of ``base`` modulo 2**64, kept between calls."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + (1 << 16)), base, np.uint64)
        steps[0] = 1
        have = _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all of them."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Parts of a string column of at most ``limit`` bytes, or one longer text: (first row, bytes, text bounds).

    A null text is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if not n:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, n)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


@dataclass
class Words:
    """Words of a slice in order: hash, byte range in the slice, and ``bounds`` of each text's words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(data: np.ndarray, text_bounds: np.ndarray, members: np.ndarray, lower: bool = True) -> Words:
    """The words of all texts of a slice: runs of bytes in ``members``, never across texts."""
    n = len(data)
    inside = np.zeros(n + 1, np.int8)
    inside[:n] = members[data]
    change = np.diff(inside, prepend=np.int8(0))
    starts, ends = change == 1, change == -1
    cuts = text_bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    joined = cuts[(inside[cuts] == 1) & (inside[cuts - 1] == 1)]
    starts[joined] = ends[joined] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    codes = _CODES[LOWER] if lower else _CODES
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * _power("up", _BASE, n), out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * _power("down", _INVERSE, n + 1)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, text_bounds))


def byte_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` bytes in a row."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * _power("up", _BASE, n), out=total[1:])
    return mixed((total[size:] - total[:-size]) * _power("down", _INVERSE, n + 1)[:n - size + 1])


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ascending byte ranges that do not overlap; ranges of equal bytes hash equally."""
    out = np.zeros(len(starts), np.uint64)
    for first in range(0, len(starts), 1 << 14):
        some = slice(first, first + (1 << 14))
        a, b = starts[some] - starts[first], ends[some] - starts[first]
        part = data[starts[first]:starts[first] + b[-1]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * _power("up", _BASE, len(part)), out=total[1:])
        out[some] = mixed((total[b] - total[a]) * _power("down", _INVERSE, len(part) + 1)[a])
    return out


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` words in a row; of all the words as one if there are fewer; none without words."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = out * _BASE + hashes[i:i + n]
    return mixed(out)


def as_long(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)
