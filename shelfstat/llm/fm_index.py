"""A full-text index over a sequence of numbers: where do given phrases occur?

The index is the Burrows-Wheeler transform of the sequence in a wavelet tree, with the
positions of some suffixes.  A phrase is sought from its last symbol to its first; each step
takes two ranks, however long the sequence is.  All phrases are sought at once, one NumPy
element each.

Zeros part the sequence: no phrase holds one, and each counts as a symbol of its own, so
suffixes are compared only up to the next zero.
"""

from __future__ import annotations

import numpy as np

# Every so many positions one is stored; others are found by steps back to a stored one.
POSITIONS_APART = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The positions of ``symbols``, which ends with a zero, in the order of their suffixes."""
    bits = int(symbols.max(initial=1)).bit_length()
    known = 63 // bits
    inside = symbols != 0
    keys = np.zeros(len(symbols) + 1, np.int64)
    for j in range(known):  # the first symbols up to a zero, as one number
        keys[:-1] = np.where(inside, (symbols.astype(np.int64) << (j * bits)) | keys[1:], 0)
    keys = keys[:-1]
    order = np.argsort(keys, kind="stable")
    rank = np.empty(len(symbols), np.int64)
    rank[order] = np.arange(len(symbols))
    # A suffix that reaches a zero within its key comes in the order of that zero's position.
    sorted_keys = keys[order]
    same = np.append(sorted_keys[1:] == sorted_keys[:-1], False) & (sorted_keys & ((1 << bits) - 1) != 0)
    while same.any():
        tied = np.flatnonzero(same | np.append(False, same[:-1]))
        starts = np.append(True, ~same[tied[1:] - 1] | (np.diff(tied) > 1))
        group = tied[starts][np.cumsum(starts) - 1]
        rank[order[tied]] = group
        following = rank[order[tied] + known]
        within = np.lexsort((following, group))
        order[tied] = order[tied][within]
        following = following[within]
        again = (following[1:] == following[:-1]) & (group[1:] == group[:-1])
        first = np.append(True, ~again)
        rank[order[tied]] = tied[first][np.cumsum(first) - 1]
        same = np.zeros(len(symbols), bool)
        same[tied[:-1][again]] = True
        known *= 2
    return order


class Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[: len(packed)] = packed
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class WaveletTree:
    """Counts the occurrences of any symbol before any position, one bit of it at a time.

    Each level holds one bit of all symbols, in an order in which those with a zero there
    come first on the next level."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels: list[tuple[int, Bits, int]] = []
        for level in range(int(size - 1).bit_length() - 1, -1, -1):
            one = (symbols >> level) & 1 == 1
            self.levels.append((level, Bits(one), len(one) - int(np.count_nonzero(one))))
            symbols = np.concatenate([symbols[~one], symbols[one]])
        every = np.arange(size)
        self.start = self._descend(every, np.zeros(size, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((symbols >> level) & 1 == 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        return self._descend(symbols, at) - self.start[symbols]

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position, and how often it occurs before."""
        symbols = np.zeros(len(at), np.int64)
        for level, bits, zeros in self.levels:
            ones = bits.ones(at)
            one = bits.ones(at + 1) > ones
            symbols |= one.astype(np.int64) << level
            at = np.where(one, zeros + ones, at - ones)
        return symbols, at - self.start[symbols]


class FmIndex:
    """An index over ``symbols``, numbers below ``size``, of which the last is a zero."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.length = len(symbols)
        order = suffix_order(symbols)
        previous = symbols[order - 1]
        self.ranks = WaveletTree(previous, size)
        counts = np.bincount(symbols, minlength=size)
        self.first = np.cumsum(counts) - counts
        stored = (order % POSITIONS_APART == 0) | (previous == 0)
        self.stored, self.positions = Bits(stored), order[stored]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with each row of ``phrases``: from one number up to another.

        Phrases end in the last column; shorter ones have zeros in front."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.length)
        for column in phrases.T[::-1]:
            going = np.flatnonzero((column != 0) & (low < high))
            symbols = column[going]
            low[going] = self.first[symbols] + self.ranks.rank(symbols, low[going])
            high[going] = self.first[symbols] + self.ranks.rank(symbols, high[going])
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """The positions at which suffixes start."""
        found = np.empty(len(suffixes), np.int64)
        waiting, at, steps = np.arange(len(suffixes)), suffixes, 0
        while len(waiting):
            before = self.stored.ones(at)
            here = self.stored.ones(at + 1) > before
            found[waiting[here]] = self.positions[before[here]] + steps
            waiting, at = waiting[~here], at[~here]
            symbols, rank = self.ranks.read(at)
            at = self.first[symbols] + rank
            steps += 1
        return found
