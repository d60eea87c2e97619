"""A compact trie of n-grams: monotone sequences in Elias-Fano form, with quantised log-probabilities.

Its levels are plain arrays that can be saved, sent and memory-mapped.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa

DISCOUNT = 0.75
STEP = 1 / 4096  # of quantised log-probabilities, which reach down to -16
WORD_BITS = np.uint64(32)
#: Nothing stands there; or what stands there is told by the context itself.
NONE, TOLD = np.uint32(0), np.uint32(1)


def packed(arrays: dict[str, np.ndarray]) -> pa.Buffer:
    """Named arrays as one Arrow file."""
    columns = [pa.LargeListArray.from_arrays(pa.array([0, len(a)], pa.int64()), pa.array(a)) for a in arrays.values()]
    batch, sink = pa.record_batch(columns, list(arrays)), pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as file:
        file.write_batch(batch)
    return sink.getvalue()


def memory_mapped(data: pa.Buffer) -> dict[str, np.ndarray]:
    """The arrays of a packed file as views of a mapped copy, which vanishes with them."""
    handle, path = tempfile.mkstemp()
    with os.fdopen(handle, "wb") as file:
        file.write(data)
    mapped = pa.memory_map(path)
    os.unlink(path)
    batch = pa.ipc.open_file(mapped).get_batch(0)
    return {name: column.values.to_numpy() for name, column in zip(batch.schema.names, batch.columns, strict=True)}


class EliasFano:
    """A rising sequence of distinct numbers under 2^64: low bits side by side, high bits in unary."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.lows, self.size, bits = arrays[f"{name}.lows"], int(arrays[f"{name}.shape"][0]), int(arrays[f"{name}.shape"][1])
        self.bits, self.mask = np.uint64(bits), np.uint64((1 << bits) - 1)
        self.highs = np.unpackbits(arrays[f"{name}.highs"], bitorder="little").view(bool)
        zeros = np.flatnonzero(~self.highs)
        self.ends = zeros - np.arange(len(zeros))  # entries up to each value of the high bits

    @staticmethod
    def encode(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        values = values.astype(np.uint64)
        most, n = int(values[-1]) if len(values) else 0, len(values)
        bits = min(56, max(0, ((most + 1) // max(n, 1)).bit_length() - 1))
        lows = np.zeros((n * bits + 7) // 8 + 8, np.uint8)
        for first in range(0, n, 1 << 16):  # a multiple of eight entries fills whole bytes
            part = values[first:first + (1 << 16), None].view(np.uint8).reshape(-1, 8)
            filled = np.packbits(np.unpackbits(part, axis=1, bitorder="little")[:, :bits].ravel(), bitorder="little")
            lows[first * bits // 8:first * bits // 8 + len(filled)] = filled
        highs = np.zeros(n + (most >> bits) + 1, bool)
        highs[(values >> np.uint64(bits)).astype(np.int64) + np.arange(n)] = True
        return {f"{name}.lows": lows, f"{name}.highs": np.packbits(highs, bitorder="little"), f"{name}.shape": np.array([n, bits])}

    def low(self, at: np.ndarray) -> np.ndarray:
        bit = at * int(self.bits)
        return np.ndarray(len(self.lows) - 7, "<u8", self.lows, 0, (1,))[bit >> 3] >> (bit & 7).astype(np.uint64) & self.mask

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = np.flatnonzero(self.highs)[at] - at
        return high.astype(np.uint64) << self.bits | self.low(at)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        if not self.size:
            return np.full(len(values), -1)
        high, low = (values >> self.bits).astype(np.int64), values & self.mask
        inside = high < len(self.ends)
        high = np.where(inside, high, 0)
        first, end = np.where(high > 0, self.ends[high - 1], 0), np.where(inside, self.ends[high], 0)
        last, open_ = end.copy(), np.flatnonzero(first < end)
        while len(open_):
            middle = first[open_] + last[open_] >> 1
            less = self.low(middle) < low[open_]
            first[open_[less]], last[open_[~less]] = middle[less] + 1, middle[~less]
            open_ = open_[first[open_] < last[open_]]
        found = first < end
        found[found] = self.low(first[found]) == low[found]
        return np.where(found, first, -1)


def quantised(probabilities: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-np.log10(probabilities) / STEP), 65535).astype(np.uint16)


def groups(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def build_trie(contexts: np.ndarray, before: np.ndarray, after: np.ndarray) -> dict[str, np.ndarray]:
    """A trie of all windows (context before, context, word after).

    Levels: contexts; the words after each; the contexts before each; and for these
    pairs the words after again, each as its place among the words after the
    context, so that the numbers stay small. Probabilities follow absolute discounting.
    """
    order = np.lexsort((before, after, contexts))
    contexts, before, after = (x[order] for x in (contexts, before, after))
    distinct = groups(contexts, before, after)
    times = np.diff(distinct, append=len(contexts))
    contexts, before, after = (x[distinct] for x in (contexts, before, after))
    first = groups(contexts)
    context = np.repeat(np.arange(len(first)), np.diff(first, append=len(contexts)))
    out = EliasFano.encode(contexts[first], "contexts") | {"counts": np.bincount(context, times, len(first)).astype(np.int64)}

    def shares(owner: np.ndarray, counts: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray]:
        """Discounted share of each entry in its owner's total, and what an owner leaves to others."""
        total = np.maximum(np.bincount(owner, counts, owners), 1)
        left = np.bincount(owner, minlength=owners) * DISCOUNT / total
        return quantised((counts - DISCOUNT) / total[owner]), quantised(np.where(left > 0, left, 1))

    follows = np.flatnonzero(after)
    begin = groups(context[follows], after[follows])
    owner = context[follows][begin]
    word = np.full(len(context), -1)
    word[follows] = np.repeat(np.arange(len(begin)), np.diff(begin, append=len(follows)))
    out |= EliasFano.encode(owner.astype(np.uint64) << WORD_BITS | after[follows][begin], "after")
    out["after.scores"], out["contexts.left"] = shares(owner, np.add.reduceat(times[follows], begin) if len(begin) else times[:0], len(first))
    pointers = np.searchsorted(owner, np.arange(len(first) + 1))
    out |= EliasFano.encode(pointers + np.arange(len(pointers)), "pointers")  # the places added keep them distinct

    preceded = np.flatnonzero(before > TOLD)
    preceded = preceded[np.lexsort((word[preceded], before[preceded], context[preceded]))]
    context, before, word, times = (x[preceded] for x in (context, before, word, times))
    begin = groups(context, before)
    out |= EliasFano.encode(context[begin].astype(np.uint64) << WORD_BITS | before[begin], "before")
    pair = np.repeat(np.arange(len(begin)), np.diff(begin, append=len(context)))
    room = np.concatenate(([0], np.cumsum(np.diff(pointers)[context[begin]] + 1)))
    out |= EliasFano.encode(room, "rooms")
    follows = np.flatnonzero(word >= 0)
    pair, word, context, times = (x[follows] for x in (pair, word, context, times))
    begin = groups(pair, word)
    out |= EliasFano.encode((room[pair] + word - pointers[context])[begin], "triples")
    out["triples.scores"], out["before.left"] = shares(pair[begin], np.add.reduceat(times, begin) if len(begin) else times, len(room) - 1)
    return out


class Trie:
    """Looks windows up in the levels of ``build_trie``."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        for name in ("contexts", "after", "before", "triples"):
            setattr(self, name, EliasFano(arrays, name))
        places = EliasFano(arrays, "pointers")
        self.pointers = places[np.arange(places.size)].astype(np.int64) - np.arange(places.size)
        rooms = EliasFano(arrays, "rooms")
        self.rooms = rooms[np.arange(rooms.size)].astype(np.int64)

    def look_up(self, contexts: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each window: how often its context was seen, whether after the one before, and the
        log-probability of the word after it, as far as the trie settles it.

        A word that wasn't seen after a context still needs its own probability.
        """
        new = groups(contexts)  # equal contexts mostly stand together
        place = np.repeat(self.contexts.find(contexts[new]), np.diff(new, append=len(contexts)))
        known = place >= 0
        own = np.where(known, place, 0)
        base = own.astype(np.uint64) << WORD_BITS
        pair = np.where(known & (before > TOLD), self.before.find(base | before), -1)
        word = np.where(known & (after > 0), self.after.find(base | after), -1)
        both = np.flatnonzero((pair >= 0) & (word >= 0))
        triple = np.full(len(place), -1)
        triple[both] = self.triples.find((self.rooms[pair[both]] + word[both] - self.pointers[own[both]]).astype(np.uint64))
        steps = np.zeros(len(place))
        for where, at, level in ((triple >= 0, triple, "triples.scores"), ((triple < 0) & (pair >= 0), pair, "before.left"),
                                 ((triple < 0) & (word >= 0), word, "after.scores"), (known & (word < 0), own, "contexts.left")):
            where = where & (after > 0)
            steps[where] += self.arrays[level][at[where]]
        return np.where(known, self.arrays["counts"][own] if len(self.arrays["counts"]) else 0, 0), (pair >= 0) | known & (before == TOLD), -STEP * steps
