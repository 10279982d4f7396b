"""64-bit hashes of the words, lines and shingles of many texts at once.

Texts stay in their Arrow buffers; NumPy finds the words and hashes them in
blocks of about a megabyte, so memory does not follow the batch size.
Two equal words always get equal hashes; two different ones collide with a
chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_SPACE = ~SPACES
NOT_NEWLINE = np.arange(256) != 0x0A
LOWER_OR_DIGIT = np.array([chr(b).isdigit() or "a" <= chr(b) <= "z" if b < 128 else True for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, modulo 2^64."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, factor in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(n, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash ``data[start:end]`` of every span; spans are ascending and apart."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(end, low + BLOCK_BYTES, "right")))
        part = data[low:end[j - 1]]
        up, down = _POWERS.upto(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=total[1:])
        s, e = start[i:j] - low, end[i:j] - low
        out[i:j] = mix((total[e] - total[s]) * down[s] + (e - s).astype(np.uint64) * np.uint64(_ODD))
        i = j
    return out


@dataclass
class Block:
    """Consecutive texts of a batch: bytes, text bounds and spans in them."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each run of bytes for which ``inside`` holds, and
        the number of the first run of each text (one more for the end)."""
        here = inside[self.data]
        starts, ends = here.copy(), here.copy()
        starts[1:] &= ~here[:-1]
        ends[:-1] &= ~here[1:]
        full = self.bounds[1:] > self.bounds[:-1]
        at = self.bounds[:-1][full]
        starts[at] = here[at]
        at = self.bounds[1:][full] - 1
        ends[at] = here[at]
        start = np.flatnonzero(starts)
        return start, np.flatnonzero(ends) + 1, np.searchsorted(start, self.bounds)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        out = np.zeros(len(self), np.int64)
        full = self.bounds[1:] > self.bounds[:-1]
        if full.any():
            out[full] = np.add.reduceat(flags, self.bounds[:-1][full], dtype=np.int64)
        return out


def blocks(column: pa.Array, lower: bool = False) -> Iterator[Block]:
    """A column of texts in blocks of whole texts; null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + BLOCK_BYTES, "right")) - 1)
        part = data[bounds[i]:bounds[j]]
        yield Block(i, LOWER[part] if lower else part, bounds[i:j + 1] - bounds[i])
        i = j


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``size`` consecutive words of each text.

    A text with fewer words, but not none, has one window: all its words.
    ``first`` is the number of each text's first word; the same for windows
    is returned along with their hashes.
    """
    words = np.diff(first)
    count = np.where(words >= size, words - size + 1, (words > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], count)
    factors = [np.uint64(pow(_ODD, k + 1, 1 << 64) | 1) for k in range(size)]
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k, factor in enumerate(factors):
        total += padded[at + k] * factor
    for i in np.flatnonzero((words > 0) & (words < size)):
        own = hashes[first[i]:first[i + 1]]
        total[bounds[i]] = np.sum(own * np.array(factors[:len(own)], np.uint64)) + np.uint64(len(own))
    return mix(total), bounds
