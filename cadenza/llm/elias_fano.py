"""A word-pair model as a trie of Elias-Fano sequences in one block of memory.

The first level holds contexts, the second the successors of each. Every
sequence is monotone, so it takes little more than the bits that tell neighbours
apart: the low bytes of each number are stored as they are, and the rest as gaps
in a bit vector. All arrays lie in one buffer that is used where it lies, be it a
mapped file or a value of an Arrow table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_POPULATION = _BITS.sum(axis=1).astype(np.uint8)
# Place of the first, second, ... set bit of every byte.
_PLACE = np.argsort(1 - _BITS, axis=1, kind="stable").astype(np.uint8)
# Steps of a quantised count between a number and its double.
STEPS = 1024
# Bits looked up at a time, so that work arrays stay small.
CHUNK = 32768


@dataclass
class Monotone:
    """A non-decreasing sequence of 64-bit numbers."""

    low: np.ndarray  # the low bytes of each number
    high: np.ndarray  # a set bit for each number, a clear one for each step of the high part
    ones: np.ndarray  # set bits before each 64-bit word

    @staticmethod
    def build(values: np.ndarray) -> "Monotone":
        n = len(values)
        spread = (int(values[-1]) // n).bit_length() if n else 0
        width = min(8, -(-spread // 8))
        low = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(n, 8)[:, :width]
        steps = _shift(values, width)
        flags = np.zeros(-(-(int(steps[-1]) + n + 2 if n else 2) // 64) * 64, bool)
        flags[steps.astype(np.int64) + np.arange(n)] = True
        high = np.packbits(flags, bitorder="little").view(np.uint64)
        ones = np.zeros(len(high), np.int64)
        np.cumsum(np.bitwise_count(high[:-1]), out=ones[1:])
        return Monotone(np.ascontiguousarray(low), high, ones)

    def __len__(self) -> int:
        return len(self.low)

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Place of set (or clear) bit number ``k``."""
        before = self.ones if bit else np.arange(len(self.ones)) * 64 - self.ones
        parts = [self._select_some(k[i:i + CHUNK], before, bit) for i in range(0, len(k), CHUNK)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def _select_some(self, k: np.ndarray, before: np.ndarray, bit: int) -> np.ndarray:
        word = np.searchsorted(before, k, side="right") - 1
        rest = k - before[word]
        parts = (self.high[word] if bit else ~self.high[word]).view(np.uint8).reshape(-1, 8)
        sums = np.cumsum(_POPULATION[parts], axis=1, dtype=np.uint8)
        part = (sums <= rest[:, None]).sum(axis=1)
        rows = np.arange(len(k))
        rest = rest + _POPULATION[parts[rows, part]] - sums[rows, part]
        return word * 64 + part * 8 + _PLACE[parts[rows, part], rest]

    def _low(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(at), np.uint64)
        for i in range(self.low.shape[1]):
            out |= self.low[at, i].astype(np.uint64) << np.uint64(8 * i)
        return out

    def get(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        steps = (self._select(at, 1) - at).astype(np.uint64)
        width = self.low.shape[1]
        return self._low(at) | (steps << np.uint64(8 * width) if width < 8 else np.uint64(0))

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first number that isn't smaller than each value, and whether it equals the value.

        Numbers with the same high part lie between two clear bits; only their
        low parts are compared.
        """
        width, n = self.low.shape[1], len(self)
        if not n:
            return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        step = _shift(values, width)
        last = int(self._select(np.array([n - 1]), 1)[0]) - n + 1
        beyond = step > last
        step = np.minimum(step, last).astype(np.int64)
        ends = self._select(np.concatenate([np.maximum(step - 1, 0), step]), 0)
        start = np.where(step > 0, ends[:len(step)] - step + 1, 0)
        end = ends[len(step):] - step
        stop, target = end.copy(), values if width == 8 else values & np.uint64((1 << 8 * width) - 1)
        open_ = np.flatnonzero(start < end)
        while len(open_):
            middle = (start[open_] + end[open_]) // 2
            less = self._low(middle) < target[open_]
            start[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
            open_ = open_[start[open_] < end[open_]]
        found = (start < stop) & ~beyond
        found[found] = self._low(start[found]) == target[found]
        return np.where(beyond, n, start), found


def _shift(values: np.ndarray, width: int) -> np.ndarray:
    return values >> np.uint64(8 * width) if width < 8 else np.zeros(len(values), np.uint64)


def _pack(arrays: list[np.ndarray]) -> bytes:
    """Arrays one after the other, each with its type and shape before it and starting at a multiple of 8 bytes."""
    out = []
    for a in arrays:
        shape = [*a.shape, 1][:2]
        head = np.array([ord(a.dtype.char), a.ndim, *shape], np.int64).tobytes()
        out += [head, a.tobytes(), b"\0" * (-a.nbytes % 8)]
    return b"".join(out)


def _unpack(buffer) -> list[np.ndarray]:
    """The arrays of ``_pack`` as views of the buffer."""
    arrays, at, size = [], 0, memoryview(buffer).nbytes
    while at < size:
        kind, dimensions, *shape = np.frombuffer(buffer, np.int64, 4, at).tolist()
        count = shape[0] * shape[1]
        a = np.frombuffer(buffer, np.dtype(chr(kind)), count, at + 32)
        arrays.append(a.reshape(shape[:dimensions]))
        at += 32 + a.nbytes + -a.nbytes % 8
    return arrays


@dataclass
class PairTrie:
    """Exact counts of words, and quantised frequencies of word pairs.

    Words and contexts are 64-bit codes. A successor is a 32-bit code that is
    only unique within its context.
    """

    words: Monotone
    counts: np.ndarray
    contexts: Monotone
    pointers: Monotone
    successors: Monotone
    levels: np.ndarray

    @staticmethod
    def build(words: np.ndarray, counts: np.ndarray, contexts: np.ndarray, sizes: np.ndarray, successors: np.ndarray,
              frequencies: np.ndarray) -> "PairTrie":
        """From distinct sorted words and contexts, and ``sizes[i]`` distinct sorted successors of context ``i``.

        A pair's frequency is kept as a logarithm, rounded down, so that the
        frequencies of a context never add up to more than before.
        """
        pointers = np.concatenate([[0], np.cumsum(sizes)])
        # The largest successor of every context is added to all later ones, which makes the sequence increase.
        largest = successors[pointers[1:] - 1].astype(np.uint64) + np.uint64(1)
        base = np.cumsum(largest) - largest
        levels = np.floor(np.log2(frequencies) * STEPS).astype(np.uint16) + np.uint16(1)
        return PairTrie(Monotone.build(words), counts.astype(np.int64), Monotone.build(contexts), Monotone.build(pointers.astype(np.uint64)),
                        Monotone.build(np.repeat(base, sizes) + successors.astype(np.uint64) + np.uint64(1)), levels)

    def to_bytes(self) -> bytes:
        parts = [self.words, self.contexts, self.pointers, self.successors]
        return _pack([self.counts, self.levels, *[a for p in parts for a in (p.low, p.high, p.ones)]])

    @staticmethod
    def map(buffer) -> "PairTrie":
        """The trie that ``to_bytes`` wrote, read in place."""
        counts, levels, *rest = _unpack(buffer)
        words, contexts, pointers, successors = (Monotone(*rest[i:i + 3]) for i in range(0, 12, 3))
        return PairTrie(words, counts, contexts, pointers, successors, levels)

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        """How often each word occurs; 0 for unknown ones."""
        at, known = self.words.successor(words)
        out = np.zeros(len(words), np.int64)
        out[known] = self.counts[at[known]]
        return out

    def pair_levels(self, contexts: np.ndarray, sizes: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Quantised frequency of ``sizes[i]`` successors of context ``i``; 0 for unknown pairs."""
        at, known = self.contexts.successor(contexts)
        out = np.zeros(len(successors), np.uint16)
        first, last = (self.pointers.get(at[known] + i).astype(np.int64) for i in (0, 1))
        before = self.successors.get(np.maximum(first - 1, 0)) * (first > 0)
        base, end = np.zeros(len(contexts), np.uint64), np.zeros(len(contexts), np.int64)
        base[known], end[known] = before, last
        asked = np.flatnonzero(np.repeat(known, sizes))
        place, found = self.successors.successor(np.repeat(base, sizes)[asked] + successors[asked].astype(np.uint64) + np.uint64(1))
        # A larger successor than the context has would be found among those of the next one.
        found &= place < np.repeat(end, sizes)[asked]
        out[asked[found]] = self.levels[place[found]]
        return out


def frequency(levels: np.ndarray) -> np.ndarray:
    """The frequencies that quantised ones stand for."""
    return np.where(levels > 0, np.exp2((levels.astype(np.float64) - 1) / STEPS), 0.0)
