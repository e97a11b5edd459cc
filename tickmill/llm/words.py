"""Words, word hashes and shingle sets of many texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE = 250_000
#: The characters between words: space, and those from tab to carriage return.
BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256, dtype=np.uint8) + np.uint8(32) * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)
#: Odd multipliers of the polynomial hashes, modulo 2^64.
BASE, STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2^64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        values = np.full(size, base, np.uint64)
        values[0] = 1
        out.append(np.cumprod(values, dtype=np.uint64))
    return out[0], out[1]


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors for hashing any run of bytes: the run from a to b has (sums[b] - sums[a]) * factors[a]."""
    up, down = powers(1 << max(18, (len(data) - 1).bit_length()) if len(data) else 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return sums, down


def slices(texts: pa.Array, limit: int = SLICE) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``limit`` bytes of text each."""
    begin = size = 0
    for row, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if size and size + length > limit:
            yield begin, row
            begin, size = row, 0
        size += length + 1
    if begin < len(texts):
        yield begin, len(texts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a line break, and where each text begins (and the end)."""
    kind = pa.large_string()
    own = pc.fill_null(texts, "").cast(kind)
    joined = pc.binary_join_element_wise(own, pa.scalar("", kind), pa.scalar("\n", kind))
    if not len(joined):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = joined.buffers()
    at = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


class Words:
    """All words of some texts: maximal runs without ``gaps``, A-Z in lower case, hashed to 64 bits."""

    def __init__(self, texts: pa.Array, gaps: np.ndarray = BLANK):
        data, self.text_starts = text_bytes(texts)
        blank = gaps[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], blank])))
        self.starts, self.ends = edges[::2], edges[1::2]
        self._sums, self._down = prefix_sums(LOWER[data])
        #: Number of the first word of each text (and the number of words).
        self.firsts = np.searchsorted(self.starts, self.text_starts)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """Hashes of all words, or of their first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._down[self.starts])


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its runs of ``words`` words.

    A text with fewer words has one run of all its words; a text without words has none.
    """
    found = Words(texts)
    hashes = found.hashes()
    runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for shift in range(words):
        runs = runs * np.uint64(STEP) + hashes[shift : shift + len(runs)]
    runs = mix(runs)
    for begin, end in zip(found.firsts, found.firsts[1:]):
        if end - begin >= words:
            yield np.unique(runs[begin : end - words + 1])
        elif end > begin:
            value = int(end - begin)
            for one in hashes[begin:end].tolist():
                value = (value * STEP + one) % (1 << 64)
            yield mix(np.array([value], np.uint64))
        else:
            yield np.empty(0, np.uint64)
