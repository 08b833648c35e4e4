"""Words and word windows of whole columns of texts, as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; it bounds a worker's memory, not the length of a text.
PART_BYTES = 1 << 20

_rng = np.random.default_rng(20)
_BYTES = _rng.integers(1, 1 << 63, 256, np.uint64)
_BASE = int(_rng.integers(1, 1 << 62)) * 8 + 5
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, np.uint64(base & (1 << 64) - 1))
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_power, _inverse = _powers(1 << 16, _BASE), _powers(1 << 16, pow(_BASE, -1, 1 << 64))


def _grown(table: np.ndarray, n: int, base: int) -> np.ndarray:
    return table if len(table) >= n else _powers(2 * n, base)


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each text begins and the last ends; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """Hashes of the lower-cased words of several texts; text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``.

    Words are runs of characters other than ASCII white space, and only A-Z is lower-cased.
    """

    def __init__(self, texts: list[str] | tuple[np.ndarray, np.ndarray]):
        global _power, _inverse
        data, offsets = texts if isinstance(texts, tuple) else texts_of(pa.array(texts, pa.string()))
        white = _WHITE[data]
        inside = ~white
        begins = inside.copy()
        begins[1:] &= white[:-1]
        begins[offsets[:-1][offsets[:-1] < len(data)]] |= inside[offsets[:-1][offsets[:-1] < len(data)]]
        ends = inside.copy()
        ends[:-1] &= white[1:]
        lasts = offsets[1:] - 1
        lasts = lasts[lasts >= 0]
        ends[lasts] |= inside[lasts]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        _power, _inverse = _grown(_power, len(data) + 1, _BASE), _grown(_inverse, len(data) + 1, pow(_BASE, -1, 1 << 64))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[_LOWER[data]] * _power[: len(data)], out=sums[1:])
        self.hashes = mix((sums[last] - sums[first]) * _inverse[first] + (last - first).astype(np.uint64))
        self.bounds = np.searchsorted(first, offsets)

    @staticmethod
    def parts(column: pa.Array) -> Iterator[tuple[int, Words]]:
        """The words of a column in parts of about ``PART_BYTES``, each with the row it starts at."""
        data, offsets = texts_of(column)
        row = 0
        while row < len(column):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PART_BYTES, "right")) - 1)
            yield row, Words((data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]))
            row = end

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each text's ``n``-word windows and their bounds; a shorter text is one window."""
        sizes = np.diff(self.bounds)
        counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        text_of = np.repeat(np.arange(len(sizes)), counts)
        start = self.bounds[text_of] + np.arange(len(text_of)) - bounds[text_of]
        end = self.bounds[text_of + 1]
        padded = np.append(self.hashes, np.uint64(0))
        window = np.zeros(len(start), np.uint64)
        for k in range(n):
            at = start + k
            window = mix(window * np.uint64(0x9E3779B97F4A7C15) + padded[np.where(at < end, at, len(self.hashes))])
        return window, bounds


class ByteHashes:
    """Hashes of any byte strings inside one array, each in constant time."""

    def __init__(self, data: np.ndarray):
        global _power, _inverse
        _power, _inverse = _grown(_power, len(data) + 1, _BASE), _grown(_inverse, len(data) + 1, pow(_BASE, -1, 1 << 64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _power[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix((self.sums[starts + length] - self.sums[starts]) * _inverse[starts])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _inverse[starts] + (ends - starts).astype(np.uint64))
