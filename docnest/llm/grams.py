"""Hashing the words and characters of many texts at once with numpy.

A lot is a run of texts from an Arrow column, laid end to end as UTF-8 bytes. Every function
works on whole lots; lots are small unless a single text is long, so memory stays bounded
by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOT_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
BYTE_CODES = _rng.integers(0, 1 << 64, 256, np.uint64)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
BASE = 0x9E3779B97F4A7C15 | 3


def lots(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row of the first text, bytes, bounds) of each lot; NULL counts as an empty text."""
    texts = column.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + LOT_BYTES, side="right")) - 1)
        yield row, raw[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits look random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of a lot, and the first word of each text (one more at the end).

    Words are runs of anything but ASCII white space, with A-Z lower-cased. The hash of a word
    is a polynomial in its bytes' codes, taken from running sums over the whole lot.
    """
    inside = ~IS_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    cuts = bounds[1:-1]
    cuts = cuts[cuts < len(data)]
    starts[1:] &= ~inside[:-1]
    starts[cuts] = inside[cuts]
    ends[:-1] &= ~inside[1:]
    ends[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[LOWER[data]] * _powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), len(data))[starts])
    return hashes, np.searchsorted(starts, bounds)


def byte_grams(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, by doubling shorter hashes.

    The last ``length - 1`` positions have no complete gram and are left out.
    """
    grams, size = BYTE_CODES[data], 1
    while size < length:
        step = min(size, length - size)
        grams = mix(grams[:-step] * np.uint64(BASE) + grams[step:]) if len(grams) > step else grams[:0]
        size += step
    return grams
