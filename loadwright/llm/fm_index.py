"""A compressed full-text index over word numbers, built and searched with arrays.

The index keeps the Burrows-Wheeler transform of a shard's words in a wavelet
tree. Backward search narrows all phrases at once, from their last word to
their first, to the rows of the suffix order that start with them. Where those
rows lie in the text follows from every few positions, which are stored.
"""

from __future__ import annotations

import numpy as np

# One text position in so many is stored, besides the first of each document.
POSITION_STEP = 8


class BitVector:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self._words.view(np.uint8)[:len(packed)] = packed
        counts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(counts) - counts

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        lower = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & lower)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self._words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)


class WaveletTree:
    """A sequence of numbers that counts any number before any position.

    Each level sorts the sequence by one more bit, from the highest, and keeps
    that bit for every element.
    """

    def __init__(self, sequence: np.ndarray, largest: int):
        self._levels = []
        for bit in range(max(1, int(largest).bit_length()) - 1, -1, -1):
            ones = (sequence >> bit & 1).astype(bool)
            zeros = sequence[~ones]
            self._levels.append((bit, BitVector(ones), len(zeros)))
            sequence = np.concatenate([zeros, sequence[ones]])

    def sink(self, numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where positions end up on the lowest level, following each number's bits."""
        for bit, ones, zeros in self._levels:
            before = ones.ones_before(at)
            at = np.where(numbers >> bit & 1, zeros + before, at - before)
        return at

    def get(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers at the positions, and where these end up on the lowest level."""
        numbers = np.zeros(len(at), np.int64)
        for bit, ones, zeros in self._levels:
            before, bits = ones.ones_before(at), ones.get(at)
            at = np.where(bits, zeros + before, at - before)
            numbers |= bits << bit
        return numbers, at


def suffix_order(ranks: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; the last element must be unlike all others.

    Suffixes are sorted by their first two elements, then four, eight and so
    on; each round sorts only those that are still tied.
    """
    size = len(ranks)
    bits = max(int(ranks.max()), size).bit_length()
    fits = 3 * bits <= 63
    order = np.empty(size, np.int64)
    rank = ranks.astype(np.int64)
    tied, slots, reach = np.arange(size), np.arange(size), 1
    while len(tied):
        key = rank[tied] << bits | rank[np.minimum(tied + reach, size - 1)]
        if fits:  # sorting key and position as one number is faster than an indirect sort
            packed = np.sort(key << bits | tied)
            tied, key = packed & (1 << bits) - 1, packed >> bits
        else:
            by_key = np.argsort(key, kind="stable")
            tied, key = tied[by_key], key[by_key]
        order[slots] = tied
        first = np.concatenate([[True], key[1:] != key[:-1]])
        heads = np.flatnonzero(first)
        lengths = np.diff(np.append(heads, len(tied)))
        if reach == 1:  # ranks become places in the order from here on
            rank = np.empty(size, np.int64)
            reach = 2
        else:
            reach *= 2
        rank[tied] = np.repeat(slots[heads], lengths)
        open_ = np.repeat(lengths > 1, lengths)
        tied, slots = tied[open_], slots[open_]
    return order


class FMIndex:
    """Search index over documents given as word numbers from 1 on."""

    def __init__(self, documents: list[np.ndarray], largest: int):
        ends = np.cumsum([len(d) + 1 for d in documents])
        self.starts = np.concatenate([[0], ends[:-1]])
        text = np.zeros(ends[-1], np.int64)  # 0 ends each document
        for start, words in zip(self.starts.tolist(), documents, strict=True):
            text[start:start + len(words)] = words
        ranks = text + len(documents)
        ranks[ends - 1] = np.arange(len(documents))
        order = suffix_order(ranks)
        transform = text[order - 1]
        self._tree = WaveletTree(transform, largest)
        counts = np.bincount(text, minlength=largest + 1)
        self._smaller = np.cumsum(counts) - counts
        # Where each number's stretch begins on the lowest level of the tree.
        self._base = self._tree.sink(np.arange(largest + 1), np.zeros(largest + 1, np.int64))
        stored = order % POSITION_STEP == 0
        stored |= transform == 0
        self._stored, self._positions = BitVector(stored), order[stored]
        self.size = len(text)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row (exclusive) of each phrase; rows of phrases are filled from the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for back in range(1, phrases.shape[1] + 1):
            rows = np.flatnonzero((lengths >= back) & (low < high))
            words = phrases[rows, -back]
            shift = self._smaller[words] - self._base[words]
            low[rows] = self._tree.sink(words, low[rows]) + shift
            high[rows] = self._tree.sink(words, high[rows]) + shift
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: walk back to the nearest stored position."""
        found, steps = np.empty(len(rows), np.int64), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            known = self._stored.get(rows) > 0
            found[waiting[known]] = self._positions[self._stored.ones_before(rows[known])] + steps
            waiting, rows = waiting[~known], rows[~known]
            words, sunk = self._tree.get(rows)
            rows, steps = sunk - self._base[words] + self._smaller[words], steps + 1
        return found
