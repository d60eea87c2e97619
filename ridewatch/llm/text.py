"""Vectorised text helpers that run inside Arrow tasks.

A block is a run of texts laid end to end as bytes, each closed by a line feed,
so that no word or line crosses from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
WORD_SPAN = 4096
EMPTY, LINE_FEED = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))

_rng = np.random.default_rng(20240304)
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
PLACE_CODES = _rng.integers(1, 1 << 63, WORD_SPAN, dtype=np.uint64) | np.uint64(1)
SHINGLE_CODES = _rng.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)

#: Words are runs of anything but white space; letters and digits treat all other ASCII as breaks.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[128:] = True
for _low, _high in ((48, 57), (65, 90), (97, 122)):
    ALPHANUMERIC[_low:_high + 1] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_WORD_TABLES: dict[tuple[int, bool], np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (in place)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Block:
    """Texts ``first`` up to ``last`` of a batch as one byte array."""

    def __init__(self, texts: pa.Array, first: int, last: int):
        closed = pc.binary_join_element_wise(texts.slice(first, last - first), EMPTY, LINE_FEED)
        at = np.frombuffer(closed.buffers()[1], np.int64)[closed.offset:closed.offset + len(closed) + 1]
        self.first, self.last = first, last
        self.data = np.frombuffer(closed.buffers()[2], np.uint8)[at[0]:at[-1]]
        self.offsets = at - at[0]

    def __len__(self) -> int:
        return self.last - self.first

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        if not len(self):
            return np.zeros(0, np.int64)
        return np.add.reduceat(flags, self.offsets[:-1], dtype=np.int64)


class Words:
    """Byte range and 64-bit code of every word of a block; ``bounds[i]`` is the first word of text i."""

    def __init__(self, block: Block, kind: np.ndarray = NOT_SPACE, lower: bool = False):
        inside = kind[block.data]
        turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            turns = np.concatenate(([0], turns))
        self.starts, self.ends = turns[::2], turns[1::2]
        self.bounds = np.searchsorted(self.starts, block.offsets)
        self.inside = inside
        if not len(self.starts):
            self.codes = np.zeros(0, np.uint64)
            return
        key = (id(kind), lower)
        if key not in _WORD_TABLES:
            _WORD_TABLES[key] = np.where(kind, BYTE_CODES[LOWER] if lower else BYTE_CODES, np.uint64(0))
        codes = _WORD_TABLES[key][block.data[self.starts[0]:]]
        place = np.arange(len(codes), dtype=np.int32)
        place -= np.repeat((self.starts - self.starts[0]).astype(np.int32), np.diff(self.starts, append=len(block.data)))
        codes *= PLACE_CODES[place & WORD_SPAN - 1]
        if (self.ends - self.starts).max() > WORD_SPAN:  # tell the stretches of very long words apart
            codes *= 2 * (place // WORD_SPAN).astype(np.uint64) + np.uint64(1)
        self.codes = mix(np.add.reduceat(codes, self.starts - self.starts[0]))

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``size`` words, text after text, and where each text's begin.

    A text with fewer words, but at least one, has its whole sequence as its only run.
    """
    codes, bounds, n = words.codes, words.bounds, words.counts()
    padded = np.concatenate((codes, np.zeros(size, np.uint64)))
    runs = np.zeros(len(codes), np.uint64)
    for k in range(size):
        runs += padded[k:k + len(codes)] * SHINGLE_CODES[k]
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        own = np.zeros(len(short), np.uint64) + n[short].astype(np.uint64)
        for k in range(size - 1):
            own += np.where(k < n[short], padded[bounds[short] + k] * SHINGLE_CODES[k], np.uint64(0))
        runs[bounds[short]] = own
    sizes = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out = np.concatenate(([0], np.cumsum(sizes)))
    kept = np.repeat(bounds[:-1] - out[:-1], sizes) + np.arange(out[-1])
    return mix(runs[kept]), out


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """The texts of a batch, with null as the empty text."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a batch into blocks of about ``limit`` bytes; a longer text is a block of its own."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else []
    first = 0
    while first < len(texts):
        base = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, base + limit, "right")))
        yield Block(texts, first, last)
        first = last
