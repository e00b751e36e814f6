"""Words and word windows of many texts at once, on the bytes of an Arrow string column.

Words are maximal runs of *word bytes* in the UTF-8 text. All word definitions used here treat
every non-ASCII byte alike, so working on bytes gives the same words as working on characters.
A word, and a window of consecutive words, is represented by a 64-bit hash; equal word
sequences always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text taken at once. Hashing needs some 60 bytes of memory for each, and a table as long as the next power of two.
SLICE_BYTES = (1 << 20) - 1

_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1


def word_table(excluded: Iterable[int]) -> np.ndarray:
    """Which byte values belong to words: all but ``excluded``."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


#: Everything but ASCII white space.
NON_SPACE = word_table([0x20, *range(0x09, 0x0E)])
#: ASCII letters and digits, and every non-ASCII character (capitals only count after lower-casing).
ALPHANUMERIC = word_table([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(10, int(n - 1).bit_length())
            self.up, self.down = self._series(self.base, size), self._series(self.inverse, size)
        return self.up[:n], self.down[:n]

    @staticmethod
    def _series(base: int, size: int) -> np.ndarray:
        out = np.full(size, base & _MASK, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


_BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(_WINDOW_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, rows, bytes, offsets): row i of the run has bytes offsets[i] to
    offsets[i + 1]. NULL counts as the empty text. A text longer than the limit is a run alone.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count or not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8) if texts.buffers()[2] else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last - first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _LOWER[data]


def word_edges(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of each word in a run of texts, and the byte after its last one."""
    inside = table[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, lower: bool = False):
    """Words of a run of texts: (start byte, end byte, hash) per word, and word bounds per text."""
    if lower:
        data = lower_ascii(data)
    start, end = word_edges(data, offsets, table)
    up, down = _BYTE_POWERS.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return start, end, hashes, np.searchsorted(start, offsets)


def window_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all windows of ``k`` consecutive words (windows may span texts; see ``whole``)."""
    if len(words) < k:
        return np.empty(0, dtype=np.uint64)
    up, down = _WORD_POWERS.upto(len(words) + 1)
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:-1], out=total[1:])
    return mix((total[k:] - total[:-k]) * down[: len(words) - k + 1])


def sequence_hashes(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per text: of its whole word sequence."""
    up, down = _WORD_POWERS.upto(len(words) + 1)
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:-1], out=total[1:])
    return mix((total[bounds[1:]] - total[bounds[:-1]]) * down[bounds[:-1]])


def owners(bounds: np.ndarray) -> np.ndarray:
    """The text of each word."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def whole(bounds: np.ndarray, k: int) -> np.ndarray:
    """Start positions of the windows of ``k`` words that lie in one text."""
    owner = owners(bounds)
    if len(owner) < k:
        return np.empty(0, dtype=np.int64)
    return np.flatnonzero(owner[: len(owner) - k + 1] == owner[k - 1:])


def runs(lengths: np.ndarray) -> np.ndarray:
    """0..n-1 for every n in ``lengths``, concatenated."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
