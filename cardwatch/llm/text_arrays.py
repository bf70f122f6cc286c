"""Texts of an Arrow batch as flat NumPy byte arrays, with polynomial hashes of any substring.

All functions work on the UTF-8 bytes of many texts laid end to end, so that a
batch costs a few vector operations instead of a Python loop over texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column laid end to end, and each row's bounds
    (one more than rows). A null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(32)
    return values


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next call."""
    if len(_powers.get(base, ())) < n:
        out = np.full(1 << max(n - 1, 1).bit_length(), np.uint64(base), dtype=np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n]


class PrefixHashes:
    """Prefix polynomial hashes of a byte array: the hash of any substring in constant time.

    Equal substrings have equal hashes wherever they stand. Bytes are replaced by
    random 64-bit values first; the arithmetic is modulo 2 ** 64.
    """

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers(BASE, len(data)), dtype=np.uint64, out=self.sums[1:])
        self.shift = powers(INVERSE, len(data) + 1)

    def of(self, start, end) -> np.ndarray:
        """Raw hashes of the substrings [start, end), given as arrays or slices."""
        return (self.sums[end] - self.sums[start]) * self.shift[start]


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start of every word, and the words' bounds by text. Words are runs of bytes
    other than space and the controls 0x09 to 0x0D, with A-Z lower-cased."""
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    word = ~SPACE[data]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first = word.copy()
    first[1:] &= ~word[:-1]
    first[inner] = word[inner]
    last = word.copy()
    last[:-1] &= ~word[1:]
    last[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    words = mix(PrefixHashes(LOWER[data]).of(starts, ends) + (ends - starts).astype(np.uint64))
    return words, starts, np.searchsorted(starts, bounds)


def run_hashes(words: np.ndarray, left: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each word on, or of the ``left`` words that remain."""
    value = np.zeros(len(words), np.uint64)
    for k in range(size):
        step = np.zeros(len(words), np.uint64)
        step[:max(len(words) - k, 0)] = words[k:]
        value = np.where(left > k, mix(value * np.uint64(BASE) + step), value)
    return value


def shingle_hashes(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word-shingle hashes of each text and their bounds by text.

    A text with fewer than ``size`` words has its whole word sequence as its only
    shingle, and a text without words has none. Hashes of a text are sorted ascending.
    """
    rows = len(bounds) - 1
    words, _, word_bounds = word_hashes(data, bounds)
    counts = np.diff(word_bounds)
    owner = np.repeat(np.arange(rows), counts)
    left = word_bounds[1:][owner] - np.arange(len(words))  # words from here to the text's end
    value = run_hashes(words, left, size)
    short = (counts < size)[owner]
    keep = np.where(short, np.arange(len(words)) == word_bounds[:-1][owner], left >= size)
    value, owner = value[keep], owner[keep]
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[fresh], np.searchsorted(owner[fresh], np.arange(rows + 1))
