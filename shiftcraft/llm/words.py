"""Word hashes of whole texts, computed for blocks of documents with NumPy.

A word is a run of characters other than space and the ASCII controls 0x09-0x0D.
Its hash depends on its UTF-8 bytes alone, so it is the same wherever the word
stands and on every executor.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Workers receive this module's functions by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SEGMENT = 1 << 18          # bytes hashed at once; bounds the memory of long texts
BLOCK_BYTES = 1 << 19      # text held by one block of documents


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(buffer: bytes, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word of ``buffer`` (UTF-8).

    The hash is a polynomial over the word's bytes. Running sums give it for all
    words at once: the difference of two sums, divided by the power at the start.
    ``fold_case`` lower-cases A-Z.
    """
    data = np.frombuffer(buffer, dtype=np.uint8)
    blank = np.zeros(256, dtype=bool)
    blank[[0x20, *range(0x09, 0x0E)]] = True
    value = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
    size = min(SEGMENT, len(data)) + 1
    up, down = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        stop = min(at + SEGMENT, len(data))
        if stop < len(data):  # cut after a blank; a word longer than a segment is taken whole
            gaps = np.flatnonzero(blank[data[at:stop]])
            while not len(gaps) and stop < len(data):
                before, stop = stop, min(2 * stop - at, len(data))
                gaps = np.flatnonzero(blank[data[before:stop]]) + (before - at)
            stop = at + int(gaps[-1]) + 1 if len(gaps) else len(data)
        part = data[at:stop]
        if len(part) > len(up):
            up, down = powers(BASE, len(part)), powers(pow(BASE, -1, 1 << 64), len(part))
        inside = np.concatenate(([False], ~blank[part], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value[part] * up[:len(part)], dtype=np.uint64)))
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        ends.append(last + at)
        at = stop
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words (order counts)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out = out * np.uint64(BASE) + hashes[k:n + k]
    return mix(out)


def release_memory() -> None:
    """Give freed memory back to the system. A worker that waits for its next task would otherwise keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def text_blocks(texts: Iterable[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts in UTF-8, in blocks of at most ``limit`` bytes or one text; null becomes empty."""
    block, size, first = [], 0, 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if block and size + len(raw) > limit:
            yield first, block
            block, size, first = [], 0, i
        block.append(raw)
        size += len(raw)
    if block:
        yield first, block


class Words:
    """The words of a block of texts: hashes in order, and which text and line each belongs to."""

    def __init__(self, block: list[bytes], fold_case: bool = True):
        buffer = b"\n".join(block)
        self.starts, self.ends, self.hashes = word_hashes(buffer, fold_case)
        self.buffer = buffer
        lengths = np.fromiter(map(len, block), np.int64, len(block))
        self.text_starts = np.concatenate(([0], np.cumsum(lengths + 1)))[:-1]
        self.bounds = np.append(np.searchsorted(self.starts, self.text_starts), len(self.starts))

    def of(self, i: int) -> slice:
        """The positions of text ``i``'s words."""
        return slice(int(self.bounds[i]), int(self.bounds[i + 1]))
