"""Texts as flat numpy arrays.

Inside a task, a batch of texts is one run of UTF-8 bytes with offsets, which is how Arrow
holds it already. Words, shingles and substrings are then hashed for the whole batch at
once with prefix sums, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in runs of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 2_000_000

_ODD_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs get unrelated outputs (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and their n + 1 offsets; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts with at most ``limit`` bytes each (a longer text is alone)."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def take_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of many runs ``start .. start + length`` one after the other."""
    lengths = np.asarray(lengths, np.int64)
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(np.asarray(starts) - ends + lengths, lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order (sorting integers beats numpy's hashing by far)."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return values[first]


class Powers:
    """Powers of the hash base and of its inverse, grown when a longer batch needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            inverse = np.uint64(pow(int(_ODD_BASE), -1, 2 ** 64))
            self.up, self.down = (np.multiply.accumulate(
                np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base)]))
                for base in (_ODD_BASE, inverse))
        return self.up, self.down


_POWERS = Powers()


class SubstringHashes:
    """64-bit hashes of any substrings of ``data``, equal for equal content."""

    def __init__(self, data: np.ndarray) -> None:
        self._up, self._down = _POWERS.get(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._up[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from each position that has so many after it."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n]) if n > 0 \
            else np.empty(0, np.uint64)


SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Every ASCII character but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z as lower case; every other byte stays."""
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray,
          between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of anything but the bytes marked in ``between``),
    and how many words lie before each text: text i has words ``first[i] .. first[i + 1]``."""
    solid = ~between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins = solid & (cut[:-1] | ~np.concatenate([[False], solid[:-1]]))
    stops = solid & (cut[1:] | ~np.concatenate([solid[1:], [False]]))
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)
