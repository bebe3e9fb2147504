"""A compact n-gram trie over bytes with Elias-Fano pointers.

Level k holds all kept runs of k bytes in sorted order: one byte for the last
symbol, a quantised log-probability, a quantised back-off weight, and pointers
to the children on the next level.  Pointers only grow, so Elias-Fano coding
stores them in about two bits plus their low bits.
"""

from __future__ import annotations

import mmap
import pickle
import tempfile

import numpy as np

UNITS = 4096  # quantisation steps per power of ten; probabilities are rounded down
DISCOUNT = 0.75
SYMBOLS = 256


class Pointers:
    """A non-decreasing integer sequence in Elias-Fano form."""

    def __init__(self, shift: int, low: np.ndarray, words: np.ndarray, before: np.ndarray, sample: np.ndarray):
        self.parts = shift, low, words, before, sample

    @classmethod
    def encode(cls, values: np.ndarray) -> Pointers:
        values = values.astype(np.int64)
        shift = max(0, int(values[-1] // len(values)).bit_length() - 1)
        low = (values & ((1 << shift) - 1)).astype(np.min_scalar_type((1 << shift) - 1))
        ones = (values >> shift) + np.arange(len(values))
        bits = np.zeros((int(ones[-1]) // 64 + 1) * 64, np.uint8)
        bits[ones] = 1
        words = np.packbits(bits, bitorder="little").view("<u8")
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]).astype(np.uint32)
        return cls(shift, low, words, before, (ones[::16] // 64).astype(np.uint32))

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        shift, low, words, before, sample = self.parts
        word = sample[index >> 4].astype(np.int64)
        while len(late := np.flatnonzero(before[word + 1] <= index)):
            word[late] += 1
        rest, bits, at = index - before[word], words[word], np.zeros(len(index), np.int64)
        for width in (32, 16, 8, 4, 2, 1):  # halve the word until one bit is left
            ones = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            right = rest >= ones
            rest = rest - np.where(right, ones, 0)
            at += np.where(right, width, 0)
            bits = np.where(right, bits >> np.uint64(width), bits)
        return ((word * 64 + at - index) << shift) | low[index]


class Trie:
    """Levels of (symbols, probabilities, back-offs, pointers); ``root`` is level 0's back-off."""

    def __init__(self, root: int, levels: list[tuple]):
        self.root, self.levels = root, levels

    def to_bytes(self) -> bytes:
        """All arrays one after the other, behind a small directory."""
        arrays = [a for s, p, b, q in self.levels for a in (s, p, b, *q.parts[1:])]
        places, data = [], bytearray()
        for a in arrays:
            data += bytes(-len(data) % 8)
            places.append((a.dtype.str, len(a), len(data)))
            data += a.tobytes()
        directory = pickle.dumps((self.root, [q.parts[0] for *_, q in self.levels], places))
        head = len(directory).to_bytes(8, "little") + directory
        return head + bytes(-len(head) % 8) + bytes(data)

    @classmethod
    def mapped(cls, data: bytes) -> Trie:
        """Open a serialised trie through a memory map of an unnamed file."""
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            view = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        size = int.from_bytes(view[:8], "little")
        root, shifts, places = pickle.loads(view[8:8 + size])
        base = 8 + size + -size % 8
        arrays = [np.frombuffer(view, kind, n, base + at) for kind, n, at in places]
        return cls(root, [(*arrays[7 * i:7 * i + 3], Pointers(shift, *arrays[7 * i + 3:7 * i + 7]))
                          for i, shift in enumerate(shifts)])

    def children(self, level: int, parent: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """For nodes of ``level`` (-1: none), the child for ``symbol`` one level on, or -1.

        The search runs within the parent's own children: the first one whose
        symbol is not smaller.
        """
        found = np.full(len(parent), -1, np.int64)
        if level >= len(self.levels):
            return found
        symbols, live = self.levels[level][0], np.flatnonzero(parent >= 0)
        if level:
            pointers = self.levels[level - 1][3]
            low, stop = pointers[parent[live]], pointers[parent[live] + 1]
        else:
            low, stop = np.zeros(len(live), np.int64), np.full(len(live), len(symbols))
        wanted, high = symbol[live], stop.copy()
        for _ in range(SYMBOLS.bit_length()):
            middle = (low + high) >> 1
            less = (low < high) & (symbols[np.minimum(middle, len(symbols) - 1)] < wanted)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        hit = (low < stop) & (symbols[np.minimum(low, len(symbols) - 1)] == wanted)
        found[live[hit]] = low[hit]
        return found

    def log10(self, data: np.ndarray) -> np.ndarray:
        """log10 probability of every byte after the bytes before it, as far as levels reach."""
        cost = np.full(len(data), self.root + round(UNITS * np.log10(SYMBOLS)) + 1, np.int64)
        context = np.zeros(len(data), np.int64)
        for level in range(len(self.levels)):
            node = self.children(level, context, data)
            known = node >= 0
            cost[known] = self.levels[level][1][node[known]]
            if level:
                missed = np.flatnonzero(~known & (context >= 0))
                cost[missed] += self.levels[level - 1][2][context[missed]]
            context = np.concatenate([[-1], node[:-1]])
        return cost / -UNITS


def quantised(probability: np.ndarray) -> np.ndarray:
    cost = np.ceil(-UNITS * np.log10(np.maximum(probability, 1e-15)) - 1e-9)
    return np.clip(cost, 0, 65535).astype(np.uint16)


def build_trie(grams: list[np.ndarray], counts: list[np.ndarray], start: int) -> Trie:
    """Smooth n-gram counts by interpolated absolute discounting and pack them.

    ``grams[k]`` holds runs of k + 1 bytes as big-endian integers, sorted, with all
    their prefixes and suffixes on the level before.  ``start`` is the symbol that
    begins a word: it is a context, but never predicted.
    """
    if not grams or not len(grams[0]):
        return Trie(0, [])
    levels, lower, spare = [], np.zeros(0), np.zeros(0)
    inner = grams[0] != start
    total = max(int(counts[0][inner].sum()), 1)
    root = 1 - float(np.maximum(counts[0][inner] - DISCOUNT, 0).sum()) / total
    for k, (gram, count) in enumerate(zip(grams, counts)):
        if k == 0:
            p = np.where(inner, np.maximum(count - DISCOUNT, 0) / total + root / SYMBOLS, 1e-15)
        else:
            parent = np.searchsorted(grams[k - 1], gram >> 8)
            suffix = np.searchsorted(grams[k - 1], gram & ((1 << 8 * k) - 1))
            p = (count - DISCOUNT) / counts[k - 1][parent] + spare[parent] * lower[suffix]
        if k + 1 < len(grams) and len(grams[k + 1]):
            above = np.searchsorted(gram, grams[k + 1] >> 8)
            used = np.bincount(above, counts[k + 1] - DISCOUNT, len(gram))
            spare = np.clip(1 - used / count, 0, 1)
            children = np.concatenate([[0], np.cumsum(np.bincount(above, minlength=len(gram)))])
        else:
            spare, children = np.ones(len(gram)), np.zeros(len(gram) + 1, np.int64)
        levels.append(((gram & 255).astype(np.uint8), quantised(p), quantised(spare), Pointers.encode(children)))
        lower = p
        if k + 1 < len(grams) and not len(grams[k + 1]):
            break
    return Trie(int(quantised(np.array([root]))[0]), levels)
